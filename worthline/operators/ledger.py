"""The load ledger: tracks each table's pending responses and the rows added by loaded ones.

A run is the set of responses with the same ``fetch_date`` and ``run_id``. An entry records one load
from one run into one table, and a receipt identifies one response in that load. A receipt is valid
only if an entry has the same ``attempt``, so a load is uncommitted until its entries are written.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    every,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from worthline.functions.conditions import first_matching_label
from worthline.operators.joins import skew_safe_left_join
from worthline.operators.rows import union_by_name
from worthline.schemas.table import Table
from worthline.sources.provider import ENDPOINTS

RUN_KEY = ["fetch_date", "run_id"]
ACCOUNT_KEY = ["table_name", *RUN_KEY]

_RECEIPT_KEY = ["table_name", "fetch_date", "response_id"]
_ENDPOINT_BY_TABLE = {endpoint.table: endpoint.name for endpoint in ENDPOINTS}


def deliveries(responses: DataFrame) -> DataFrame:
    """Compute the row count and a checksum of response ids for each run and endpoint.

    Duplicates are included, which allows map-side aggregation and avoids shuffling the ids.
    """
    checksum = F.sum(xxhash64("response_id").cast("decimal(28,0)")).alias(
        "delivery_hash"
    )
    return responses.groupBy(*RUN_KEY, "endpoint").agg(
        count("*").alias("deliveries"), checksum
    )


def route_to_tables(df: DataFrame, tables: Collection[Table]) -> DataFrame:
    """Explode each row into one row per target table, identified by ``table_name``.

    Data tables receive their own endpoint's responses, valid or not. Other tables receive all.
    """
    target_names = [
        (
            when(col("endpoint") == _ENDPOINT_BY_TABLE[table], table.name)
            if table in _ENDPOINT_BY_TABLE
            else lit(table.name)
        )
        for table in tables
    ]
    return df.withColumn("table_name", explode(array(*target_names))).dropna(
        subset="table_name"
    )


def accounts(entries: DataFrame) -> DataFrame:
    """Aggregate ledger entries by table and run. The arrays have one element per load of the run."""
    return entries.groupBy(*ACCOUNT_KEY).agg(
        F.sum("responses").alias("responses"),
        F.sum("rows_added").alias("rows_recorded"),
        collect_set("attempt").alias("attempts"),
        collect_set(struct("deliveries", "delivery_hash")).alias("settled"),
    )


def find_open_accounts(
    delivery_stats: DataFrame, entries: DataFrame, tables: Collection[Table]
) -> DataFrame:
    """Return new or existing :func:`accounts` whose :func:`deliveries` match no committed load."""
    sums = (F.sum(name).alias(name) for name in ("deliveries", "delivery_hash"))
    source_totals = (
        route_to_tables(delivery_stats, tables).groupBy(*ACCOUNT_KEY).agg(*sums)
    )
    is_loaded = array_contains("settled", struct("deliveries", "delivery_hash"))
    joined = source_totals.join(accounts(entries), ACCOUNT_KEY, "left")
    return joined.filter(~is_loaded.eqNullSafe(True)).drop("settled", "responses")


def filter_valid_receipts(
    receipts: DataFrame, accounts_df: DataFrame, account_count: int | None = None
) -> DataFrame:
    """Keep the receipts whose attempt is among their account's committed ``attempts``."""
    joined = skew_safe_left_join(
        receipts,
        accounts_df.select(*ACCOUNT_KEY, "attempts"),
        ACCOUNT_KEY,
        account_count,
    )
    return joined.filter(array_contains("attempts", col("attempt"))).drop("attempts")


def find_pending_responses(
    routed_responses: DataFrame,
    tables: Collection[Table],
    receipts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per pending response, with the tables that still need it in ``owed_to``.

    ``routed_responses`` is the output of :func:`route_to_tables`.
    """
    df = routed_responses.withColumn("is_owed", lit(True))
    if receipts is not None:
        df = union_by_name([df, receipts.withColumn("is_owed", lit(False))])
    # Boolean flags allow hash aggregation. Collecting sets of names would sort all responses twice.
    table_names = [table.name for table in tables]
    flags = (
        every(when(col("table_name") == n, col("is_owed"))).alias(n)
        for n in table_names
    )
    flagged = df.groupBy(*RUN_KEY, "response_id").agg(*flags)
    pending_tables = array_compact(
        array(*(when(col(name), name) for name in table_names))
    )
    pending = flagged.filter(array_contains(array(*table_names), True))
    return pending.select(*RUN_KEY, "response_id", pending_tables.alias("owed_to"))


def with_stored_row_counts(
    receipts: DataFrame, tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add each response's ``rows_stored`` count to its receipt. ``tables`` must include lineage.

    Stored responses without a receipt are included, with a null ``run_id`` and ``attempt``.
    """
    lineage = union_by_name(
        df.select(
            lit(table.name),
            "pull_date" if table.lineage_ddl else "fetch_date",
            "response_id",
        ).toDF(*_RECEIPT_KEY)
        for table, df in tables.items()
    )
    row_counts = (
        lineage.dropna().groupBy(*_RECEIPT_KEY).agg(count("*").alias("rows_stored"))
    )
    return receipts.join(row_counts, _RECEIPT_KEY, "full").fillna({"rows_stored": 0})


def build_ledger_entries(
    open_accounts: DataFrame, stored_counts: DataFrame, attempt: str
) -> DataFrame:
    """Build one ledger entry per open account for a load attempt.

    ``stored_counts`` is the output of :func:`with_stored_row_counts`. ``is_balanced`` is true if
    the stored row count of earlier loads still matches their entries.
    """
    is_new = col("attempt") == attempt
    rows_stored = col("rows_stored")
    totals = stored_counts.groupBy(*ACCOUNT_KEY).agg(
        count_if(is_new).alias("responses"),
        F.sum(when(is_new, rows_stored)).alias("rows_added"),
        F.sum(when(~is_new, rows_stored)).alias("rows_found"),
    )
    entries = open_accounts.join(totals, ACCOUNT_KEY, "left").fillna(0)
    return entries.withColumn("is_balanced", col("rows_found") == col("rows_recorded"))


def reconcile_accounts(accounts_df: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Reconcile :func:`accounts` against the output of :func:`with_stored_row_counts`.

    The ``verdict`` is ``balanced``, or ``mismatch`` if the row or receipt counts differ. Rows
    written by a stream or an interrupted load are ``unrecorded`` until a load processes their run.
    """
    actuals = stored_counts.withColumn("receipts", isnotnull("attempt").cast("int"))
    count_cols = ("responses", "receipts", "rows_recorded", "rows_stored")
    sums = (zeroifnull(F.sum(name)).alias(name) for name in count_cols)
    status = first_matching_label(
        {
            "unrecorded": isnull("run_id"),
            "balanced": expr("responses = receipts AND rows_recorded = rows_stored"),
        }
    ).otherwise("mismatch")
    return (
        union_by_name([accounts_df, actuals])
        .groupBy(*ACCOUNT_KEY)
        .agg(*sums)
        .withColumn("verdict", status)
    )
