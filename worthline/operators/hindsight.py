"""Point-in-time valuations over earlier or later snapshots of the bronze tables.

All snapshots are valued in one pass. Each row's ``state`` is the first snapshot that contains it.
Deduplicating to the best version per snapshot bounds a company's rows before the forward fill.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    count_if,
    explode,
    get,
    lead,
    lit,
    quarter,
    sequence,
    size,
    to_date,
    when,
)

from worthline.functions.conditions import first_matching_label
from worthline.functions.finance import ratio
from worthline.operators.ordering import exact_median
from worthline.operators.profiles import clean_profiles
from worthline.operators.screening import Screen
from worthline.operators.statements import (
    Statements,
    accepted_years,
    flatten,
    align_statements,
)
from worthline.operators.valuation import Assumptions, value_companies
from worthline.schemas.silver import PERIOD_KEY
from worthline.session import checkpoint


def list_quarter_ends(profiles: DataFrame) -> list[date]:
    """List the calendar quarter ends from the first profile fetch to the last."""
    min_date, max_date = profiles.agg(
        F.min("fmp_fetch_date"), F.max("fmp_fetch_date")
    ).first()
    if min_date is None:
        return []
    quarter_ends = (
        date(year, month, day)
        for year in range(min_date.year, max_date.year + 1)
        for month, day in ((3, 31), (6, 30), (9, 30), (12, 31))
    )
    return [end for end in quarter_ends if min_date <= end <= max_date]


def valuations_as_of(
    profiles: DataFrame,
    statements: Statements,
    as_of_dates: Sequence[date],
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Value every company on each of ``as_of_dates``, using the bronze rows fetched by that date."""
    as_of_dates = sorted(set(as_of_dates))
    date_array = lit(as_of_dates).cast("array<date>")
    first_snapshot = size(
        F.filter(date_array, lambda as_of: as_of < col("fmp_fetch_date"))
    )

    def assign_snapshot(df: DataFrame) -> DataFrame:
        available = df.filter(col("fmp_fetch_date") <= array_max(date_array))
        return available.withColumn("state", first_snapshot)

    valuations = _value_states(
        assign_snapshot(profiles),
        statements.map(assign_snapshot),
        len(as_of_dates),
        assumptions,
    )
    return valuations.withColumn("as_of", get(date_array, "state")).drop("state")


def find_screen_changes(
    profiles: DataFrame,
    statements: Statements,
    new_profiles: DataFrame,
    new_statements: Statements,
    assumptions: Assumptions = Assumptions(),
    screen: Screen = Screen(),
) -> DataFrame:
    """List the companies that start or stop passing the screen once new bronze rows are added."""

    def union_snapshots(existing: DataFrame, new: DataFrame) -> DataFrame:
        return existing.withColumn("state", lit(0)).union(
            new.select(*existing.columns, lit(1))
        )

    def get_snapshot_value(snapshot: int, value: Column) -> Column:
        return F.max(when(col("state") == snapshot, value))

    all_statements = Statements(*map(union_snapshots, statements, new_statements))
    valuations = _value_states(
        union_snapshots(profiles, new_profiles), all_statements, 2, assumptions
    )
    margin = col("margin_of_safety")
    score = when(margin.isNotNull(), col("quality_score"))
    return (
        valuations.groupBy("ticker")
        .agg(
            count_if(screen.qualifies()).alias("passes"),
            when(get_snapshot_value(1, screen.qualifies()), "entered")
            .otherwise("left")
            .alias("movement"),
            get_snapshot_value(0, margin).alias("margin_before"),
            get_snapshot_value(1, margin).alias("margin_after"),
            get_snapshot_value(0, score).alias("score_before"),
            get_snapshot_value(1, score).alias("score_after"),
        )
        .filter(col("passes") == 1)
        .drop("passes")
    )


def backtest(history: DataFrame, screen: Screen = Screen()) -> DataFrame:
    """Compare next-quarter price returns across the ``safe``, ``fair`` and ``dear`` buckets.

    ``history`` is the output of :func:`valuations_as_of` for quarter-end dates.
    """
    quarter_window = Window.partitionBy("ticker").orderBy(
        F.year("as_of") * 4 + quarter("as_of")
    )
    margin = col("margin_of_safety")
    price_return = col("gain")
    bucket = first_matching_label(
        {"safe": screen.is_undervalued(), "fair": margin >= 0, "dear": margin < 0}
    )
    returns = checkpoint(
        history.withColumn(
            "later", F.max("current_price").over(quarter_window.rangeBetween(1, 1))
        )
        .filter(margin.isNotNull() & (col("later") > 0))
        .withColumn("gain", ratio("later", "current_price") - 1)
        .select("as_of", bucket.alias("bucket"), price_return)
    )
    group_key = ["as_of", "bucket"]
    summary = returns.groupBy(*group_key).agg(
        count("*").alias("companies"),
        avg(price_return).alias("mean_return"),
        count_if(price_return > 0).alias("gainers"),
    )
    return summary.join(
        exact_median(returns, group_key, "gain", "median_return"), group_key
    ).select(*group_key, "companies", "mean_return", "median_return", "gainers")


def mask_non_members(
    history: DataFrame, memberships: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Set the margin of safety to null on the ``as_of_dates`` when a company was not in any index.

    The price is kept so that :func:`backtest` still includes the quarter in which it dropped out.
    """

    def is_member_on(as_of: Column) -> Column:
        has_left = (to_date("member_to") <= as_of).eqNullSafe(True)
        return (to_date("member_from") <= as_of) & ~has_left

    member_dates = F.filter(lit(list(as_of_dates)).cast("array<date>"), is_member_on)
    members = memberships.select(
        "ticker", explode(member_dates).alias("as_of")
    ).distinct()
    flagged = history.join(
        members.withColumn("is_member", lit(True)), members.columns, "left"
    )
    margin = when(col("is_member"), col("margin_of_safety"))
    return flagged.withColumn("margin_of_safety", margin).drop("is_member")


def _value_states(
    profiles: DataFrame,
    statements: Statements,
    num_snapshots: int,
    assumptions: Assumptions,
) -> DataFrame:
    def forward_fill(tables: dict[str, DataFrame], key: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*key).orderBy("state")
        filled_cols = {name: F.max(name).over(window) for name in tables}
        return (
            align_statements(tables, [*key, "state"])
            .repartition("ticker")
            .withColumns(
                {
                    **filled_cols,
                    "until": lead("state", default=num_snapshots).over(window) - 1,
                }
            )
            .withColumn("state", explode(sequence("state", "until")))
            .drop("until")
        )

    company_key = ["ticker", "state"]
    profile_snapshots = forward_fill({"profile": clean_profiles(profiles)}, ["ticker"])
    annual_history = flatten(
        forward_fill(statements.map(accepted_years)._asdict(), PERIOD_KEY)
    )
    return value_companies(
        profile_snapshots.select(*company_key, "profile.*"),
        annual_history,
        assumptions,
        company_key,
    )
