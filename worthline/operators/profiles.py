"""Process repeated snapshots of company profiles and the provider's trailing ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    lag,
    last,
    lead,
    row_number,
    struct,
)

from worthline.functions.text import clean_code, clean_text
from worthline.operators.universe import with_normalized_ticker
from worthline.operators.versions import select_latest_version

TRACKED_COLUMNS = ("company_name", "sector", "industry", "ceo", "is_actively_trading")
_TEXT_COLUMNS = ("company_name", "sector", "industry", "country", "website", "ceo")


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Clean the text columns of bronze profiles, and drop rows without a ticker."""
    cleaned = {name: clean_text(name) for name in _TEXT_COLUMNS} | {
        "currency": clean_code("currency")
    }
    return with_normalized_ticker(profiles).withColumns(cleaned)


def get_current_profiles(profiles: DataFrame, *columns: str) -> DataFrame:
    """Return each company's current, cleaned profile, or only its ticker and ``columns``."""
    return _select_current(clean_profiles(profiles), columns)


def get_current_ratios(ratios: DataFrame, *columns: str) -> DataFrame:
    """Return each company's current trailing ratios, or only its ticker and ``columns``."""
    return _select_current(with_normalized_ticker(ratios), columns)


def build_change_history(profiles: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each company's ``TRACKED_COLUMNS``.

    A null means that the provider didn't report the value, so the last known value is
    forward-filled. Rows are deduplicated to one per company and day before windowing.
    """
    snapshots = select_latest_version(
        clean_profiles(profiles), ["ticker", "fmp_fetch_date"]
    )
    window = Window.partitionBy("ticker").orderBy("valid_from")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_cols = (
        last(name, ignorenulls=True).over(window).alias(name)
        for name in TRACKED_COLUMNS
    )
    states = snapshots.withColumnRenamed("fmp_fetch_date", "valid_from").select(
        "ticker",
        "valid_from",
        struct(*filled_cols).alias("state"),
        row_number().over(window).alias("day"),
        count("*").over(full_window).alias("days"),
    )
    changes = states.withColumn("before", lag("state").over(window)).filter(
        ~equal_null("state", "before")
    )
    next_change_row = coalesce(lead("day").over(window), col("days") + 1)
    return changes.select(
        "ticker",
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
        "state.*",
        (next_change_row - col("day")).alias("fetch_days"),
    )


def _select_current(cleaned: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    current = select_latest_version(cleaned, ["ticker"], columns or None)
    return current.select("ticker", *columns) if columns else current.drop("load_ts")
