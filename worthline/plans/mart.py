"""The dashboard's star schema: three fact tables, a calendar and an SCD Type 2 company dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    isnotnull,
    isnull,
    lag,
    month,
    quarter,
    unix_date,
    weekday,
    year,
    zeroifnull,
)

from worthline.operators.checks import require
from worthline.operators.hindsight import list_quarter_ends, valuations_as_of
from worthline.operators.ordering import with_row_index
from worthline.operators.prices import join_earnings_as_of
from worthline.operators.profiles import build_change_history, get_current_profiles
from worthline.operators.rows import union_by_name
from worthline.operators.statements import (
    Statements,
    accepted_years,
    build_period_history,
    with_company_profile,
)
from worthline.schemas.gold import (
    DIM_CALENDAR,
    DIM_COMPANY,
    FACT_QUOTE,
    FACT_STATEMENT,
    FACT_VALUATION,
)
from worthline.session import checkpoint, run_concurrently
from worthline.sources.warehouse import TableData, RowCounts, Warehouse

UNKNOWN_COMPANY_KEY = 0
# Each fact table's foreign key to the calendar dimension.
FACT_DATE_COLUMNS = {
    FACT_QUOTE: "price_date",
    FACT_STATEMENT: "statement_date",
    FACT_VALUATION: "as_of",
}

_VERSION_KEY = ["ticker", "valid_from"]


def build_mart(
    warehouse: Warehouse, profiles: DataFrame, statements: Statements
) -> RowCounts:
    """Rebuild the two dimensions and three fact tables together from bronze rows.

    Each fact references the company version in effect on its date. Surrogate keys are stable across
    builds. No table changes unless the referential integrity check passes.
    """
    current_profiles = get_current_profiles(profiles, "company_name", "sector")
    earnings = accepted_years(statements.income_statement)
    company_dim, *facts = run_concurrently(
        warehouse.spark,
        lambda: _build_company_dimension(warehouse, profiles),
        lambda: checkpoint(join_earnings_as_of(profiles, earnings)),
        lambda: checkpoint(
            with_company_profile(build_period_history(statements), current_profiles)
        ),
        lambda: checkpoint(
            valuations_as_of(profiles, statements, list_quarter_ends(profiles))
        ),
    )
    fact_data = dict(zip(FACT_DATE_COLUMNS, facts))
    keyed_facts = {
        t: _with_company_key(df, FACT_DATE_COLUMNS[t], company_dim)
        for t, df in fact_data.items()
    }
    dimensions = {
        DIM_COMPANY: company_dim,
        DIM_CALENDAR: _build_calendar_dimension(_collect_foreign_keys(fact_data)),
    }
    return warehouse.replace(dimensions | keyed_facts, _check_referential_integrity)


def _build_company_dimension(warehouse: Warehouse, profiles: DataFrame) -> DataFrame:
    existing_keys = warehouse.read(DIM_COMPANY).select(*_VERSION_KEY, "company_key")
    versions = checkpoint(
        build_change_history(profiles).join(existing_keys, _VERSION_KEY, "left")
    )
    surrogate_key = col("place") + warehouse.next_id(DIM_COMPANY)
    new_versions = with_row_index(
        versions.filter(isnull("company_key")), _VERSION_KEY, "place"
    )
    unknown_member = warehouse.spark.range(
        UNKNOWN_COMPANY_KEY, UNKNOWN_COMPANY_KEY + 1, numPartitions=1
    )
    return union_by_name(
        [
            versions.filter(isnotnull("company_key")),
            new_versions.withColumn("company_key", surrogate_key),
            unknown_member.toDF("company_key"),
        ]
    )


def _with_company_key(
    facts: DataFrame, date_column: str, company_dim: DataFrame
) -> DataFrame:
    """Look up the company key as of each fact's date. Earlier or null dates use the first version."""
    is_first = (
        lag("valid_from")
        .over(Window.partitionBy("ticker").orderBy("valid_from"))
        .isNull()
    )
    validity_ranges = company_dim.select(
        col("ticker").alias("company"),
        *("company_key", "valid_from", "valid_to", is_first.alias("is_first")),
    )
    has_started = col("is_first") | (col("valid_from") <= col(date_column))
    has_ended = (col("valid_to") <= col(date_column)).eqNullSafe(True)
    join_condition = (col("ticker") == col("company")) & has_started & ~has_ended
    return facts.join(validity_ranges, join_condition, "left").fillna(
        {"company_key": UNKNOWN_COMPANY_KEY}
    )


def _collect_foreign_keys(facts: TableData) -> DataFrame:
    return union_by_name(
        facts[t].withColumn("calendar_date", col(d))
        for t, d in FACT_DATE_COLUMNS.items()
    )


def _build_calendar_dimension(foreign_keys: DataFrame) -> DataFrame:
    """Generate one row per day from the earliest fact date to the latest."""
    epoch_day = unix_date("calendar_date")
    start, end = foreign_keys.agg(
        *map(zeroifnull, (F.min(epoch_day), F.max(epoch_day) + 1))
    ).first()
    day = date_from_unix_date(col("id").cast("int"))
    date_parts = (day, year(day), quarter(day), month(day), weekday(day) + 1)
    return (
        foreign_keys.sparkSession.range(start, end)
        .select(*date_parts)
        .toDF(*DIM_CALENDAR.columns)
    )


def _check_referential_integrity(staged: TableData) -> None:
    for dimension in (DIM_COMPANY, DIM_CALENDAR):
        foreign_keys = (
            _collect_foreign_keys(staged).select(*dimension.key).dropna().distinct()
        )
        orphan_count = foreign_keys.join(
            staged[dimension], list(dimension.key), "left_anti"
        ).count()
        require(
            not orphan_count,
            f"{dimension} lacks {orphan_count} keys that facts refer to",
        )
