"""Queries backed by models trained on company fundamentals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worthline.models.anomalies import score_statements
from worthline.models.clusters import cluster_points
from worthline.models.fair_multiple import estimate_fair_multiples
from worthline.models.forecasts import forecast_growth, forecast_losses
from worthline.operators.peers import standardized_traits
from worthline.operators.profiles import get_current_profiles, get_current_ratios
from worthline.operators.statements import Statements, accepted, build_yearly_history
from worthline.schemas.bronze import COMPANY_PROFILE, RATIOS_TTM
from worthline.sources.dataset import open_tables


def growth_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted and actual next-year revenue growth for the holdout years."""
    return forecast_growth(
        build_yearly_history(Statements.of(open_tables(spark, folder).read))
    )


def loss_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of a next-year loss for the holdout years."""
    return forecast_losses(
        build_yearly_history(Statements.of(open_tables(spark, folder).read))
    )


def fair_multiple_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each company's price-to-sales ratio with that predicted from margins and leverage."""
    source = open_tables(spark, folder)
    sectors = get_current_profiles(source.read(COMPANY_PROFILE), "sector")
    return estimate_fair_multiples(
        sectors.join(get_current_ratios(source.read(RATIOS_TTM)), "ticker")
    )


def peer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group companies into eight clusters by profitability and leverage, regardless of sector."""
    features = standardized_traits(
        get_current_ratios(open_tables(spark, folder).read(RATIOS_TTM))
    )
    return cluster_points(features, "ticker")


def statement_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score anomalies per company and period, labelling unit errors, sign flips and jumps."""
    source = open_tables(spark, folder)
    sectors = get_current_profiles(source.read(COMPANY_PROFILE), "sector")
    return score_statements(Statements.of(source.read).map(accepted), sectors)
