"""Mask API keys in the request log and stored responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    sha2,
    size,
    transform,
)

from worthline.functions.text import find_exposed_api_keys, redact_api_keys
from worthline.operators.checks import require, require_count
from worthline.operators.rows import union_by_name
from worthline.schemas.bronze import (
    API_RESPONSES,
    API_RUN_LOG,
    EXPOSED_KEYS,
    KEY_EXPOSURES,
)
from worthline.schemas.table import Table
from worthline.session import checkpoint_with_metrics
from worthline.sources.dataset import TableSource
from worthline.sources.warehouse import TableData, Warehouse

# Each table's id column, followed by the two columns that may contain API keys.
PURGE_COLUMNS = {
    API_RUN_LOG: ("log_id", "request_url", "error_message"),
    API_RESPONSES: ("response_id", "url", "error"),
}


def purge_api_keys(warehouse: Warehouse, history: TableSource | None = None) -> None:
    """Publish both tables with API keys masked, and report each key by its fingerprint.

    A table missing from the warehouse is read from ``history`` and masked before it is written, so
    no unmasked copy is created. Existing tables without keys are unchanged. The report is cumulative.
    """
    missing_tables = [
        table for table in PURGE_COLUMNS if history and not warehouse.exists(table)
    ]
    sources = {
        t: history.read(t) if t in missing_tables else warehouse.read(t, lineage=True)
        for t in PURGE_COLUMNS
    }
    detected_exposures, stats = checkpoint_with_metrics(
        union_by_name(_count_key_exposures(table, df) for table, df in sources.items()),
        tables=collect_set("table_name"),
    )
    masked = {
        table: df.withColumns(
            {name: redact_api_keys(name) for name in PURGE_COLUMNS[table][1:]}
        )
        for table, df in sources.items()
        if table in missing_tables or table.name in stats["tables"]
    }

    def validate_masked_tables(staged: TableData) -> None:
        for table in masked:
            row_count, exposed_count = (
                staged[table].agg(count("*"), count_if(_has_api_key(table))).first()
            )
            require_count(table, sources[table].count(), row_count)
            require(
                not exposed_count, f"{table}: {exposed_count} rows still hold a key"
            )

    if masked:
        exposures = (
            warehouse.read(KEY_EXPOSURES).unionByName(detected_exposures).distinct()
        )
        key_summary = exposures.groupBy("fingerprint").agg(
            count("*").alias("row_count"),
            F.min("run_ts").alias("first_used"),
            F.max("run_ts").alias("last_used"),
        )
        reports = {KEY_EXPOSURES: exposures, EXPOSED_KEYS: key_summary}
        warehouse.replace(reports | masked, validate_masked_tables)


def find_unmasked_copies(warehouse: Warehouse) -> list[str]:
    """List the superseded or unpublished folders that still contain API keys.

    The warehouse never deletes files, so a purge is complete only once its owner has removed these.
    """

    def contains_api_keys(table: Table, folder: str) -> bool:
        reader = warehouse.spark.read.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        return not reader.parquet(folder).filter(_has_api_key(table)).isEmpty()

    return [
        folder
        for table in PURGE_COLUMNS
        for folder in (*warehouse.superseded(table), *warehouse.unpublished(table))
        if contains_api_keys(table, folder)
    ]


def _extract_api_keys(table: Table) -> Column:
    return find_exposed_api_keys(concat_ws(" ", *PURGE_COLUMNS[table][1:]))


def _has_api_key(table: Table) -> Column:
    return size(_extract_api_keys(table)) > 0


def _count_key_exposures(table: Table, df: DataFrame) -> DataFrame:
    """Count each API key per distinct row. Keys are hashed before they can reach a shuffle file."""
    fingerprints = transform(_extract_api_keys(table), lambda key: sha2(key, 256))
    occurrences = df.select(
        lit(table.name).alias("table_name"),
        col(PURGE_COLUMNS[table][0]).alias("row_id"),
        "run_ts",
        posexplode(fingerprints).alias("place", "fingerprint"),
    )
    return occurrences.groupBy(*KEY_EXPOSURES.key).agg(
        F.min("run_ts").alias("run_ts"), count_distinct("place").alias("occurrences")
    )
