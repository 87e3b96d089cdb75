"""Build and update the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit, struct, when

from worthline.operators import metrics
from worthline.operators.checks import require_count
from worthline.operators.profiles import build_change_history, get_current_profiles
from worthline.operators.records import to_bronze_rows, decode_answers
from worthline.operators.rows import union_by_name
from worthline.operators.statements import (
    Statements,
    accepted,
    filter_full_years,
    build_period_history,
    get_rejected_rows,
    with_company_profile,
)
from worthline.operators.versions import select_latest_version, version
from worthline.schemas import bronze, silver
from worthline.session import checkpoint, checkpoint_with_metrics, run_concurrently
from worthline.sources.provider import INCOME
from worthline.sources.warehouse import TableData, RowCounts, Warehouse

_HEADLINE_METRICS = ("revenue", "net_income", "eps")


def build_silver(
    warehouse: Warehouse,
    profiles: DataFrame,
    statements: Statements,
    universe: DataFrame | None = None,
) -> RowCounts:
    """Rebuild the silver tables from the bronze ``profiles`` and ``statements``.

    If ``universe`` is given, only its tickers are kept. No table changes unless all pass validation.
    """

    def filter_to_universe(df: DataFrame) -> DataFrame:
        return df if universe is None else df.join(universe, "ticker", "left_semi")

    current_profiles = checkpoint(filter_to_universe(get_current_profiles(profiles)))
    # Each ticker has few periods at this point, and both joins and all windows reuse this shuffle.
    history = filter_to_universe(build_period_history(statements).repartition("ticker"))
    scored = metrics.with_ratios(
        metrics.with_quality_score(metrics.with_growth(history))
    )
    periods = checkpoint(with_company_profile(scored, current_profiles))

    sources = [(bronze.COMPANY_PROFILE.name, profiles), *statements.items()]
    return warehouse.replace(
        {
            silver.REJECTED_ROWS: union_by_name(
                get_rejected_rows(name, df) for name, df in sources
            ),
            silver.PROFILE_CURRENT: current_profiles,
            silver.STATEMENT_HISTORY: periods,
            silver.STATEMENT_RATIOS: periods,
            silver.GROWTH_METRICS: periods,
            silver.QUALITY_SCORE: periods,
            silver.COMPANY_FEATURES: metrics.build_company_features(
                current_profiles, filter_full_years(periods)
            ),
        }
    )


def store_clean_statements(warehouse: Warehouse, statements: Statements) -> RowCounts:
    """Write every bronze statement row, including duplicates, as either cleaned or rejected."""

    def validate_row_count(staged: TableData) -> None:
        output_count, input_count = (
            union_by_name(df.select("load_ts") for df in dfs).count()
            for dfs in (staged.values(), statements)
        )
        require_count("accepted and rejected statements", input_count, output_count)

    table_data = dict(zip(silver.CLEAN_STATEMENTS, statements.map(accepted)))
    table_data[silver.REJECTED_STATEMENTS] = union_by_name(
        get_rejected_rows(*item) for item in statements.items()
    )
    return warehouse.replace(table_data, validate_row_count)


def store_profile_changes(warehouse: Warehouse, profiles: DataFrame) -> RowCounts:
    """Rebuild the SCD Type 2 history of company name, sector, industry, CEO and trading status."""
    return warehouse.replace({silver.PROFILE_CHANGES: build_change_history(profiles)})


def merge_income_pulls(
    warehouse: Warehouse, history: DataFrame, responses: DataFrame
) -> None:
    """Upsert the income statements in ``responses`` into the current table, one day at a time.

    If that table doesn't exist yet, it is seeded from the bronze ``history``.
    """

    def initialize_if_missing() -> None:
        if not warehouse.exists(silver.INCOME_CURRENT):
            initialize_current_income(warehouse, history)

    updates = to_bronze_rows(decode_answers(responses, [INCOME]), INCOME)
    _, (updates, stats) = run_concurrently(
        warehouse.spark,
        initialize_if_missing,
        lambda: checkpoint_with_metrics(updates, days=collect_set("pull_date")),
    )
    for day in sorted(stats["days"]):
        upsert_income(warehouse, updates.filter(col("pull_date") == day))


def initialize_current_income(warehouse: Warehouse, income: DataFrame) -> None:
    """Rebuild the current income statement table from bronze rows."""
    tracking_columns = {
        "first_stored": struct(*_HEADLINE_METRICS),
        "action": lit("unchanged"),
    }
    current = select_latest_version(accepted(income), silver.PERIOD_KEY).withColumns(
        tracking_columns
    )
    _store_rejected_rows(warehouse, income)
    warehouse.replace({silver.INCOME_CURRENT: current})


def upsert_income(warehouse: Warehouse, income: DataFrame) -> None:
    """Upsert bronze income rows into the current table. Idempotent and order-independent.

    ``action`` compares each row with the table's initial load: ``inserted``, ``updated`` if
    revenue, net income or EPS were restated, or ``unchanged``.
    """

    def merge_versions(df: DataFrame) -> DataFrame:
        action = (
            when(isnull("first_stored"), "inserted")
            .when(col("first_stored") == struct(*_HEADLINE_METRICS), "unchanged")
            .otherwise("updated")
        )
        return _deduplicate_income(df).withColumn("action", action)

    run_concurrently(
        warehouse.spark,
        lambda: _store_rejected_rows(warehouse, income),
        lambda: warehouse.merge(
            silver.INCOME_CURRENT, accepted(income), merge_versions
        ),
    )


def _deduplicate_income(df: DataFrame) -> DataFrame:
    row_version = version(df.select(*silver.CLEAN_INCOME.columns), silver.PERIOD_KEY)
    return (
        df.groupBy(*silver.PERIOD_KEY)
        .agg(
            F.max(row_version).alias("winner"),
            F.max("first_stored").alias("first_stored"),
        )
        .select(*silver.PERIOD_KEY, "winner.*", "first_stored")
    )


def _store_rejected_rows(warehouse: Warehouse, income: DataFrame) -> None:
    table = bronze.INCOME_STATEMENT
    rejected = get_rejected_rows(table.name, income.select(*table.columns))
    existing = warehouse.read(silver.REJECTED_UPSERTS)
    warehouse.load(
        {
            silver.REJECTED_UPSERTS: rejected.join(
                existing, rejected.columns, "left_anti"
            )
        }
    )
