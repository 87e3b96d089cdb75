"""Estimate a company's fair price-to-sales ratio within its sector from margins and leverage."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    exp,
    isnotnull,
    lit,
    log,
    when,
)

from worthline.functions.finance import as_double, ratio
from worthline.operators.joins import skew_safe_left_join
from worthline.operators.peers import clamp_features
from worthline.session import checkpoint

FEATURES = ("gross_margin", "net_margin", "debt_to_equity")

_TARGET = "log_ps"
_VARIABLES = (*FEATURES, _TARGET)
# A feature is collinear if earlier features leave less than this share of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-13
# Ratios have six decimals, so a variance below this is floating-point error around a constant.
_ZERO_VARIANCE_TOLERANCE = 1e-26


def estimate_fair_multiples(companies: DataFrame, min_companies: int = 10) -> DataFrame:
    """Regress log P/S on ``FEATURES`` in each sector with at least ``min_companies`` eligible rows.

    Least squares needs only each sector's means and covariances, so a single aggregation fits all
    sectors, however skewed their sizes are.
    """
    eligible = companies.filter(isnotnull("sector") & (col("ps_ratio") > 0))
    examples = checkpoint(
        clamp_features(eligible, FEATURES).select(
            "ticker",
            "sector",
            "ps_ratio",
            *FEATURES,
            log(as_double("ps_ratio")).alias(_TARGET),
        )
    )
    pairs = combinations_with_replacement(_VARIABLES, 2)
    moments = examples.groupBy("sector").agg(
        count("*").alias("companies"),
        *(avg(name).alias(f"mean_{name}") for name in _VARIABLES),
        *(covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs),
    )
    fits = _with_slopes(moments.filter(col("companies") >= min_companies))
    effects = (
        col(f"slope_{name}") * (col(name) - col(f"mean_{name}")) for name in FEATURES
    )
    fair_ps = exp(sum(effects, col(f"mean_{_TARGET}")))
    return (
        skew_safe_left_join(examples, fits, ["sector"])
        .filter(isnotnull("companies"))
        .select("ticker", "sector", "ps_ratio", fair_ps.alias("fair_ps"))
        .withColumn("price_to_fair", ratio("ps_ratio", "fair_ps"))
    )


def _with_slopes(moments: DataFrame) -> DataFrame:
    """Solve each row's normal equations by Gaussian elimination. Collinear features get slope 0."""

    def covariance(a: str, b: str) -> Column:
        return col(f"{a}_{b}")

    fits = moments.withColumns(
        {
            f"noise_{name}": covariance(name, name) * _COLLINEARITY_TOLERANCE
            + _ZERO_VARIANCE_TOLERANCE
            for name in FEATURES
        }
    )
    for index, name in enumerate(FEATURES):
        variance = covariance(name, name)
        weight = when(
            variance > col(f"noise_{name}"), ratio(lit(1), variance)
        ).otherwise(0)
        fits = fits.withColumn(f"weight_{name}", weight).withColumns(
            {
                f"{a}_{b}": covariance(a, b)
                - covariance(name, a) * covariance(name, b) * weight
                for a, b in combinations_with_replacement(_VARIABLES[index + 1 :], 2)
            }
        )
    for index, name in reversed(list(enumerate(FEATURES))):
        explained = sum(
            covariance(name, b) * col(f"slope_{b}") for b in FEATURES[index + 1 :]
        )
        slope = (covariance(name, _TARGET) - explained) * col(f"weight_{name}")
        fits = fits.withColumn(f"slope_{name}", slope)
    return fits
