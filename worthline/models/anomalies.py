"""Anomaly detection for financial statements: unit errors, flipped signs and implausible jumps.

Each checked amount is compared with a reference value derived from other figures. Baselines for
their agreement in magnitude and sign are fitted per sector from the data itself, using quantiles so
that the anomalies don't distort the baselines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    log10,
    median,
    nullifzero,
    posexplode,
    rint,
    struct,
    when,
    zeroifnull,
)

from worthline.functions.conditions import first_matching_label
from worthline.functions.finance import as_double, ratio
from worthline.operators.joins import skew_safe_left_join
from worthline.operators.metrics import PERIOD_SERIES_KEY
from worthline.operators.statements import Statements, merge_statements
from worthline.schemas.silver import PERIOD_KEY
from worthline.session import checkpoint

MIN_SECTOR_EXAMPLES = 100
# A sign mismatch is flagged only if the baseline mismatch rate is below this value.
RARE_SIGN_RATE = 0.05

_STABLE_AMOUNTS = ("revenue", "total_assets", "weighted_avg_shares_diluted")
_BASELINE_KEY = ["sector", "check"]
# Magnitudes are compared on a log10 scale.
_LOG10_THOUSAND = 3
_UNIT_TOLERANCE = 0.7
# Even in a low-variance sector, it takes a factor of about six to reach the default threshold.
_MIN_SPREAD = 0.1
# Distance between the 10% and 90% quantiles of a normal distribution, in standard deviations.
_INTERDECILE_SIGMAS = 2.563


def score_statements(
    cleaned: Statements, sectors: DataFrame, threshold: float = 8.0
) -> DataFrame:
    """Score each company and period by its most anomalous amount.

    ``anomaly_score`` is that amount's distance from the baseline in robust standard deviations. At
    or above ``threshold``, ``anomaly`` is ``unit_error``, ``flipped_sign`` or ``implausible_jump``,
    and ``suspect``, ``reported`` and ``expected`` hold the evidence. An amount with the expected
    magnitude but a rare sign scores exactly the threshold.
    """
    renamed_cashflow = cleaned.cashflow.withColumnRenamed(
        "net_income", "cashflow_net_income"
    )
    history = merge_statements(cleaned._replace(cashflow=renamed_cashflow))
    periods = checkpoint(_with_checks(history.join(sectors, "ticker", "left")))
    comparisons = _compute_check_gaps(periods)
    with_baselines = skew_safe_left_join(
        comparisons, _fit_baselines(comparisons), _BASELINE_KEY
    )

    deviation = F.abs(col("size_gap") - col("usual_gap"))
    z_score = deviation / col("spread")
    is_flipped = (
        col("sign_differs") & (col("sign_rate") < RARE_SIGN_RATE) & (z_score < 1)
    )
    unit_exponent = (
        greatest(rint(deviation / _LOG10_THOUSAND), lit(1)) * _LOG10_THOUSAND
    )
    is_unit_error = F.abs(deviation - unit_exponent) < _UNIT_TOLERANCE
    anomaly_type = first_matching_label(
        {"flipped_sign": is_flipped, "unit_error": is_unit_error}
    )
    score = when(is_flipped, threshold).otherwise(zeroifnull(z_score))
    evidence = struct(
        "check",
        anomaly_type.otherwise("implausible_jump").alias("anomaly"),
        "suspect",
        "reported",
        (col("yardstick") * F.pow(10, "usual_gap")).alias("expected"),
    )
    period_scores = with_baselines.groupBy(*PERIOD_KEY).agg(
        F.max(score).alias("anomaly_score"),
        F.min(when(score >= threshold, evidence)).alias("evidence"),
    )
    return period_scores.select(*PERIOD_KEY, "anomaly_score", "evidence.*").drop(
        "check"
    )


def _with_checks(history: DataFrame) -> DataFrame:
    """Pair each checked amount in a period with its reference value (``yardstick``).

    Checks that isolate a single amount come first, as the first failing check sets ``suspect``.
    """
    series_window = Window.partitionBy(*PERIOD_SERIES_KEY)

    def series_median(name: str) -> Column:
        amount = nullifzero(as_double(name))
        return when(
            count(amount).over(series_window) >= 3, median(amount).over(series_window)
        )

    def build_check(name: str, reference: Column) -> Column:
        reported = as_double(name).alias("reported")
        return struct(
            lit(name).alias("suspect"), reported, reference.alias("yardstick")
        )

    implied_earnings = as_double("eps") * col("weighted_avg_shares_diluted")
    implied_capex = as_double("free_cash_flow") - as_double("operating_cash_flow")
    checks = array(
        *(build_check(name, series_median(name)) for name in _STABLE_AMOUNTS),
        build_check("net_income", implied_earnings),
        build_check("cashflow_net_income", implied_earnings),
        build_check("capital_expenditure", implied_capex),
        build_check("gross_profit", as_double("revenue")),
        build_check("total_assets", as_double("revenue")),
    )
    return history.fillna({"sector": ""}).select(
        *PERIOD_KEY, "sector", checks.alias("checks")
    )


def _compute_check_gaps(periods: DataFrame) -> DataFrame:
    """Return the log10 gap and sign mismatch between amount and reference, per period and check."""
    quotient = nullifzero(ratio("pair.reported", "pair.yardstick"))
    pairs = periods.select(
        *PERIOD_KEY, "sector", posexplode("checks").alias("check", "pair")
    )
    return pairs.select(
        *PERIOD_KEY,
        *_BASELINE_KEY,
        "pair.*",
        (rint(100 * log10(F.abs(quotient))) / 100).alias("size_gap"),
        (quotient < 0).alias("sign_differs"),
    )


def _fit_baselines(comparisons: DataFrame) -> DataFrame:
    """Compute the median gap, spread and sign mismatch rate per sector and check.

    Sectors with too few examples fall back to the market-wide baseline. Gaps are rounded to two
    decimals, so a histogram with a few thousand bins gives their exact quantiles.
    """
    bin_key = [*_BASELINE_KEY, "size_gap"]
    histogram = comparisons.groupingSets(
        [bin_key, ["check", "size_gap"]], *bin_key
    ).agg(count("size_gap").alias("examples"), count_if("sign_differs").alias("flips"))
    window = Window.partitionBy(*_BASELINE_KEY)
    n_examples = F.sum("examples")
    cumulative_share = ratio(
        n_examples.over(window.orderBy("size_gap")), n_examples.over(window)
    )

    def quantile(level: float) -> Column:
        return F.min(when(col("share") >= level, col("size_gap")))

    spread = greatest(
        (quantile(0.9) - quantile(0.1)) / _INTERDECILE_SIGMAS, lit(_MIN_SPREAD)
    )
    baseline = struct(
        quantile(0.5).alias("usual_gap"),
        spread.alias("spread"),
        ratio(F.sum("flips"), n_examples).alias("sign_rate"),
    )
    is_market = isnull("sector")
    baselines = (
        histogram.withColumn("share", cumulative_share)
        .groupBy(*_BASELINE_KEY)
        .agg(
            when(is_market | (n_examples >= MIN_SECTOR_EXAMPLES), baseline).alias(
                "norm"
            )
        )
    )
    fallback = F.max(when(is_market, col("norm"))).over(Window.partitionBy("check"))
    return baselines.withColumn("norm", coalesce("norm", fallback)).select(
        *_BASELINE_KEY, "norm.*"
    )
