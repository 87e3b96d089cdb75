"""Queries that cross-check valuations against models, issuer groups and index membership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worthline.models.anomalies import score_statements
from worthline.models.forecasts import forecast_growth, forecast_losses
from worthline.operators import due_diligence, hindsight
from worthline.operators.issuers import group_by_issuer
from worthline.operators.pages import member_lists
from worthline.operators.profiles import get_current_profiles
from worthline.operators.statements import (
    Statements,
    accepted_years,
    build_yearly_history,
)
from worthline.operators.universe import get_listed_members, build_membership_intervals
from worthline.operators.valuation import value_from_bronze, value_companies
from worthline.schemas.bronze import COMPANY_PROFILE, CONSTITUENT_PAGES
from worthline.session import checkpoint
from worthline.sources.dataset import open_tables


def forecast_dcf_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each company's DCF value under forecast growth and under its three-year trend."""
    source = open_tables(spark, folder)
    yearly_history = checkpoint(build_yearly_history(Statements.of(source.read)))
    valuations = value_companies(
        get_current_profiles(source.read(COMPANY_PROFILE)), yearly_history
    )
    return due_diligence.value_at_forecast_growth(
        valuations, forecast_growth(yearly_history)
    )


def watchlist_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Return all companies that pass the screen, with loss risk and statement anomaly warnings."""
    source = open_tables(spark, folder)
    statements = Statements.of(source.read)
    profiles = checkpoint(get_current_profiles(source.read(COMPANY_PROFILE)))
    yearly_history = checkpoint(build_yearly_history(statements))
    sectors = profiles.select("ticker", "sector")
    anomalies = score_statements(statements.map(accepted_years), sectors)
    valuations = value_companies(profiles, yearly_history)
    return due_diligence.flag_screen_warnings(
        valuations, forecast_losses(yearly_history), anomalies
    )


def issuer_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the watchlist deduplicated to one share class or listing per issuer."""
    source = open_tables(spark, folder)
    issuers = group_by_issuer(source.read(COMPANY_PROFILE))
    return due_diligence.build_issuer_watchlist(value_from_bronze(source.read), issuers)


def member_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the screen on point-in-time index constituents."""
    source = open_tables(spark, folder)
    profiles = source.read(COMPANY_PROFILE)
    quarter_ends = hindsight.list_quarter_ends(profiles)
    history = hindsight.valuations_as_of(
        profiles, Statements.of(source.read), quarter_ends
    )
    membership_intervals = build_membership_intervals(
        member_lists(source.read(CONSTITUENT_PAGES))
    )
    return hindsight.backtest(
        hindsight.mask_non_members(history, membership_intervals, quarter_ends)
    )


def index_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each index's aggregate valuation from its current constituents."""
    source = open_tables(spark, folder)
    members = get_listed_members(member_lists(source.read(CONSTITUENT_PAGES)))
    return due_diligence.value_indexes(members, value_from_bronze(source.read))
