"""Timestamp helpers. Timestamps are ``timestamp_ntz`` in UTC, whatever the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import extract, hour, lit, minute, to_date, trunc


def utc_now() -> datetime:
    """Return the current naive UTC time. Call once per job so task retries use the same value."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def load_stamp(loaded_at: datetime) -> dict[str, Column]:
    """Return the audit columns shared by all rows of a load."""
    return {"load_date": lit(loaded_at.date()), "load_ts": timestamp_literal(loaded_at)}


def micros_since_midnight(timestamp: Column) -> Column:
    """Return the time of day in microseconds."""
    minutes = (hour(timestamp) * 60 + minute(timestamp)).cast("bigint")
    return minutes * 60_000_000 + (extract(lit("second"), timestamp) * 1_000_000).cast(
        "bigint"
    )


def truncate_to_period(period: str, timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start date of its ``day``, ``week``, ``month`` or ``quarter``."""
    return to_date(timestamp) if period == "day" else trunc(to_date(timestamp), period)
