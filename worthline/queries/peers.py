"""Peer comparison queries based on the provider's trailing-twelve-month ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worthline.operators import issuers, peers, screening
from worthline.operators.neighbours import find_nearest_neighbours
from worthline.operators.profiles import get_current_profiles, get_current_ratios
from worthline.schemas.bronze import COMPANY_PROFILE, RATIOS_TTM
from worthline.sources.dataset import open_tables


def ratio_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Report which valuation, liquidity, leverage and return criteria each traded company fails."""
    source = open_tables(spark, folder)
    profiles = get_current_profiles(source.read(COMPANY_PROFILE))
    return screening.apply_ratio_screen(
        profiles, get_current_ratios(source.read(RATIOS_TTM))
    )


def peer_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sector and market percentile ranks of each company's multiples and profitability."""
    source = open_tables(spark, folder)
    sectors = get_current_profiles(source.read(COMPANY_PROFILE), "sector")
    return peers.compute_percentile_ranks(
        sectors.join(get_current_ratios(source.read(RATIOS_TTM)), "ticker")
    )


def peer_multiple_value(spark: SparkSession, folder: str) -> DataFrame:
    """Value each company at its peers' median price-to-earnings ratio."""
    source = open_tables(spark, folder)
    profiles = get_current_profiles(
        source.read(COMPANY_PROFILE), "sector", "industry", "current_price"
    )
    multiples = get_current_ratios(source.read(RATIOS_TTM), "pe_ratio")
    return peers.value_at_peer_multiple(profiles.join(multiples, "ticker"))


def sector_multiple_clipped(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sector's typical price-to-earnings ratio after sigma-clipping outliers."""
    source = open_tables(spark, folder)
    sectors = get_current_profiles(source.read(COMPANY_PROFILE), "sector")
    multiples = get_current_ratios(source.read(RATIOS_TTM), "pe_ratio")
    return peers.sigma_clip_sector_multiple(sectors.join(multiples, "ticker"))


def ratio_quantile_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate market-wide ratio quantiles per quarter, for setting screen thresholds."""
    return peers.estimate_quantile_bands(open_tables(spark, folder).read(RATIOS_TTM))


def nearest_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each company's five nearest neighbours by profitability and leverage."""
    features = peers.standardized_traits(
        get_current_ratios(open_tables(spark, folder).read(RATIOS_TTM))
    )
    return find_nearest_neighbours(features, "ticker", 5)


def issuer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group share classes and later listings by issuer to avoid double counting."""
    return issuers.group_by_issuer(open_tables(spark, folder).read(COMPANY_PROFILE))
