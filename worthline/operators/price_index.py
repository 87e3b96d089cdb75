"""Build a daily chain-linked price index per sector and currency from irregular quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    least,
    lit,
    product,
    sequence,
    struct,
    when,
)

from worthline.functions.finance import ratio
from worthline.operators.profiles import clean_profiles
from worthline.operators.screening import UNKNOWN
from worthline.operators.versions import select_latest_version

_INDEX_KEY = ("sector", "currency")


def build_sector_index(profiles: DataFrame, max_quote_age: int = 90) -> DataFrame:
    """Chain-link the members' daily price ratios, weighted by the previous day's market cap.

    A quote is valid until the next one, for at most ``max_quote_age`` days. A company is a member
    on a given day if it has a valid quote on both that day and the previous one. Rather than being
    exploded into daily rows, each quote emits three change events, and only the aggregated indexes
    are expanded to one row per day.
    """
    max_date = profiles.select(F.max("fmp_fetch_date")).scalar()
    index_window = Window.partitionBy(*_INDEX_KEY).orderBy("since")
    next_event_date = lead("since").over(index_window)
    intervals = (
        _build_quote_events(profiles, max_quote_age)
        .groupBy(*_INDEX_KEY, "since")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("members", "weight", "requoted", "revalued")
            )
        )
        .withColumns(
            {name: F.sum(name).over(index_window) for name in ("members", "weight")}
        )
        .withColumn("until", least(date_sub(next_event_date, 1), max_date))
        .filter((col("members") > 0) & (col("since") <= col("until")))
    )
    unchanged_weight = (col("weight") - col("requoted")).cast("double")
    link_factor = ratio(unchanged_weight + col("revalued"), "weight")
    day_factor = when(col("index_date") == col("since"), link_factor).otherwise(1.0)
    index_level = 100 * product(link_factor).over(index_window)
    return (
        intervals.withColumn("index_level", index_level)
        .withColumn("index_date", explode(sequence("since", "until")))
        .select(
            *_INDEX_KEY,
            "index_date",
            "members",
            day_factor.alias("day_factor"),
            "index_level",
        )
    )


def _build_quote_events(profiles: DataFrame, max_quote_age: int) -> DataFrame:
    """Emit three events per quote: add its weight, reprice at the next quote, remove its weight."""
    cleaned = clean_profiles(profiles.filter("current_price > 0 AND market_cap > 0"))
    quote_cols = ("sector", "current_price", "market_cap", "currency")
    quotes = select_latest_version(
        cleaned.dropna(subset="currency"), ["ticker", "fmp_fetch_date"], quote_cols
    )

    window = Window.partitionBy("ticker").orderBy("fmp_fetch_date")
    fetch_date = col("fmp_fetch_date")
    is_contiguous = (
        datediff(lead(fetch_date).over(window), fetch_date) <= max_quote_age + 1
    )
    price_ratio = ratio(lead("current_price").over(window), "current_price")
    intervals = quotes.withColumns(
        {
            "end": when(is_contiguous, lead(fetch_date).over(window)).otherwise(
                fetch_date + max_quote_age
            ),
            "price_ratio": when(is_contiguous, price_ratio).otherwise(1.0),
        }
    )
    weight = col("market_cap").cast("decimal(20,0)")

    def make_event(event_date: Column, member_delta: int, reprice_flag: int) -> Column:
        return struct(
            event_date.alias("since"),
            lit(member_delta).alias("members"),
            (member_delta * weight).alias("weight"),
            (reprice_flag * weight).alias("requoted"),
            (reprice_flag * weight * col("price_ratio")).alias("revalued"),
        )

    end = col("end")
    events = inline(
        array(
            make_event(fetch_date + 1, 1, 0),
            make_event(end, 0, 1),
            make_event(end + 1, -1, 0),
        )
    )
    return intervals.select(
        coalesce("sector", lit(UNKNOWN)).alias("sector"), "currency", events
    )
