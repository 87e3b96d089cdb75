"""Compare companies with their peers.

Most functions expect one row per company, with its current profile and ratio columns. Sectors can
be heavily skewed, so no operator moves a whole sector into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    min_by,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from worthline.functions.conditions import clamp
from worthline.functions.finance import as_double, ratio
from worthline.functions.times import truncate_to_period
from worthline.operators.joins import skew_safe_left_join
from worthline.operators.ordering import exact_median, with_sums_before
from worthline.operators.universe import with_normalized_ticker
from worthline.operators.versions import select_latest_version
from worthline.session import checkpoint, checkpoint_with_metrics

MULTIPLE_METRICS = ("pe_ratio", "pb_ratio", "ps_ratio")
PROFITABILITY_METRICS = ("roe", "net_margin")
QUANTILE_METRICS = (*MULTIPLE_METRICS, "debt_to_equity", *PROFITABILITY_METRICS)
# Ratios used as company features, with the bounds to which their outliers are clamped.
FEATURE_RANGES = {
    "gross_margin": (-1.0, 1.0),
    "net_margin": (-1.0, 1.0),
    "roa": (-1.0, 1.0),
    "debt_to_equity": (0.0, 5.0),
}
# Prevents floating-point error from excluding a value that lies exactly on a bound.
_ROUNDING_TOLERANCE = 1e-14
# A KLL sketch of this size has a rank error of at most about 0.15%.
_SKETCH_SIZE = 2048
_FIXED_POINT_SCALE = 1_000_000


def compute_percentile_ranks(companies: DataFrame) -> DataFrame:
    """Compute sector and market percentile ranks (share of peers with a lower value) per metric.

    Non-positive valuation multiples are excluded.
    """
    is_eligible = (col("metric_value") > 0) | col("metric").isin(*PROFITABILITY_METRICS)
    metrics = [*MULTIPLE_METRICS, *PROFITABILITY_METRICS]
    unpivoted = companies.unpivot(
        ["ticker", "sector"], metrics, "metric", "metric_value"
    )
    values = checkpoint(unpivoted.dropna().filter(is_eligible))
    key_cols = ["metric", "sector", "metric_value"]
    counts = values.groupBy(*key_cols).agg(count("*").alias("copies"))
    groupings = {"sector_below": ["metric", "sector"], "market_below": ["metric"]}
    ranks = with_sums_before(
        counts, ["metric", "metric_value"], col("copies"), groupings
    ).select(
        *key_cols,
        col("sector_below_total").alias("sector_peers"),
        *(
            zeroifnull(ratio(f"{scope}_below", col(f"{scope}_below_total") - 1)).alias(
                f"{scope}_percentile"
            )
            for scope in ("sector", "market")
        ),
    )
    return skew_safe_left_join(values, ranks, key_cols).select("ticker", *ranks.columns)


def value_at_peer_multiple(
    companies: DataFrame, min_industry_peers: int = 5
) -> DataFrame:
    """Value each company at its industry's median P/E, or its sector's if the industry is small."""
    is_eligible = (col("current_price") > 0) & (col("pe_ratio") > 0)
    # Cleaned text is never empty, so an empty industry is a safe sentinel for the whole sector.
    peers = checkpoint(
        companies.filter(isnotnull("sector") & is_eligible).select(
            "ticker",
            "sector",
            explode(array_compact(array("industry", lit("")))).alias("industry"),
            "current_price",
            "pe_ratio",
        )
    )
    group_cols = ["sector", "industry"]
    is_sector = col("industry") == ""
    medians = exact_median(
        peers, group_cols, "pe_ratio", "median_pe", count_as="peers"
    ).filter(is_sector | (col("peers") >= min_industry_peers))
    valuation = struct(
        when(is_sector, "sector").otherwise("industry").alias("peer_level"),
        "peers",
        "median_pe",
        ratio(as_double("current_price") * col("median_pe"), "pe_ratio").alias(
            "peer_value"
        ),
    )
    candidates = skew_safe_left_join(peers, medians, group_cols).filter(
        isnotnull("peers")
    )
    selected = candidates.groupBy("ticker").agg(
        min_by(valuation, is_sector).alias("offer")
    )
    return selected.select("ticker", "offer.*")


def sigma_clip_sector_multiple(
    companies: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute each sector's mean P/E, iteratively sigma-clipping outliers until none remain.

    A sector's remaining values always form a contiguous range, so each iteration needs only one row
    of state per sector and one aggregation over the values.
    """
    pe = col("pe")
    values = checkpoint(
        companies.filter(isnotnull("sector") & (col("pe_ratio") > 0)).select(
            "sector", as_double("pe_ratio").alias("pe")
        )
    )
    threshold = num_stddevs * stddev_pop(pe) + _ROUNDING_TOLERANCE * F.max(pe)
    low = greatest(F.min(pe), avg(pe) - threshold)
    high = least(F.max(pe), avg(pe) + threshold)
    has_outliers = ((low > F.min(pe)) | (high < F.max(pe))) & (F.min(pe) < F.max(pe))
    aggregations = [
        coalesce(F.max("companies"), count("*")).alias("companies"),
        count("*").alias("kept"),
        (F.max("rounds") + has_outliers.cast("int")).alias("rounds"),
        avg(pe).alias("mean_pe"),
        _population_stddev(pe).alias("stddev_pe"),
        when(has_outliers, low).otherwise(F.min(pe)).alias("low"),
        when(has_outliers, high).otherwise(F.max(pe)).alias("high"),
        has_outliers.alias("removes"),
    ]
    remaining = values.withColumns(
        {"companies": lit(None).cast("bigint"), "rounds": lit(0)}
    )
    while True:
        sector_stats, metrics = checkpoint_with_metrics(
            remaining.groupBy("sector").agg(*aggregations),
            count=count("*"),
            open=count_if("removes"),
        )
        if not metrics["open"]:
            return sector_stats.drop("low", "high", "removes")
        with_bounds = skew_safe_left_join(
            values, sector_stats, ["sector"], metrics["count"]
        )
        remaining = with_bounds.filter(pe.between(col("low"), col("high")))


def estimate_quantile_bands(ratios: DataFrame) -> DataFrame:
    """Estimate the quarterly p10, p50 and p90 of ``QUANTILE_METRICS`` from bronze ratio rows.

    Each company is counted once per quarter. The sketch stores fixed-point integers (millionths),
    so every estimate exactly matches an input value.
    """
    quarter = truncate_to_period("quarter", "fmp_fetch_date")
    with_quarter = with_normalized_ticker(ratios).withColumn("quarter_start", quarter)
    values = select_latest_version(
        with_quarter, ["ticker", "quarter_start"], QUANTILE_METRICS
    ).unpivot("quarter_start", list(QUANTILE_METRICS), "metric", "value")
    sketch = kll_sketch_agg_bigint(
        (col("value") * _FIXED_POINT_SCALE).cast("bigint"), _SKETCH_SIZE
    )
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    bands = (
        values.filter(isnotnull("value"))
        .groupBy("quarter_start", "metric")
        .agg(
            count("*").alias("companies"),
            kll_sketch_get_quantile_bigint(sketch, lit(list(quantiles.values()))).alias(
                "bands"
            ),
        )
    )
    estimates = {
        name: (col("bands")[index].cast("decimal(18,0)") / _FIXED_POINT_SCALE).cast(
            "decimal(18,6)"
        )
        for index, name in enumerate(quantiles)
    }
    return bands.withColumns(estimates).drop("bands")


def clamp_features(
    companies: DataFrame, features: Sequence[str] = tuple(FEATURE_RANGES)
) -> DataFrame:
    """Drop companies missing any of ``features``, and clamp each feature to its range."""
    return companies.dropna(subset=features).withColumns(
        {name: clamp(as_double(name), *FEATURE_RANGES[name]) for name in features}
    )


def standardized_traits(companies: DataFrame) -> DataFrame:
    """Return each ticker's features as market-wide z-scores, after :func:`clamp_features`."""
    moments = {
        name: array(avg(name), _population_stddev(name)) for name in FEATURE_RANGES
    }
    features, feature_stats = checkpoint_with_metrics(
        clamp_features(companies).select("ticker", *FEATURE_RANGES), **moments
    )
    return features.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in feature_stats.items()
        }
    )


def _population_stddev(column: Column | str) -> Column:
    """Return the population standard deviation, or exactly zero if all values are equal."""
    return when(F.min(column) < F.max(column), stddev_pop(column)).otherwise(0.0)
