"""Bronze, silver and gold Parquet tables in Spark's catalog, loaded using write-audit-publish.

Parquet does not enforce keys, and a failed in-place overwrite loses the existing data. Each load is
therefore written to a staging directory, read back and validated, and only then renamed to
``<root>/<layer>/<table>/version=<n>/load=<m>`` and registered in the catalog. Published files are
never modified or deleted, so concurrent readers are unaffected. Each table has one writer at a time.

A load's name encodes its date range and the id high-water mark, so date-filtered reads and id
assignment do not need to open loads from other dates.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from datetime import date
from functools import cache, partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from worthline.functions.conditions import any_null
from worthline.operators.checks import require, require_count, require_valid_key
from worthline.operators.joins import LookupKeys
from worthline.operators.rows import keep_last
from worthline.schemas.table import FOLDER_DATE, REVISION, Table
from worthline.session import (
    checkpoint_with_metrics,
    new_scratch_folder,
    run_concurrently,
)
from worthline.sources import catalog
from worthline.sources.folders import HadoopFileSystem, stream_files
from worthline.sources.loads import LoadName

# An upserted table is compacted once it has this many loads.
LOADS_PER_COMPACTION = 64
# Up to this size, validating a load in a single task is faster than shuffling it.
SMALL_LOAD_ROWS = 50_000
SMALL_LOAD_FILES = 8

TableData = Mapping[Table, DataFrame]
RowCounts = dict[Table, int]

_log = logging.getLogger(__name__)


class _StagedLoad(NamedTuple):
    table: Table
    folder: str
    stored: DataFrame
    rows: int
    days: tuple[str, str] | None
    last_id: int | None


class Warehouse:
    """The tables under one root directory, registered as ``<schema_prefix><layer>.<table>``.

    Writes select the table's declared columns from the DataFrame and ignore any others.
    """

    def __init__(self, spark: SparkSession, root: str, schema_prefix: str = ""):
        self.spark = spark
        self.schema_prefix = schema_prefix
        self._folders = HadoopFileSystem(spark, str(root))
        self._published_children = cache(self._folders.children)
        self.root = self._folders.root

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(
            spark,
            new_scratch_folder(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def sql_name(self, table: Table) -> str:
        """Return a table's qualified SQL name."""
        return f"{self.schema_prefix}{table}"

    def exists(self, table: Table) -> bool:
        """Return whether a table has any published loads."""
        return bool(self._loads(table))

    def has_load(self, table: Table, label: str) -> bool:
        """Return whether a load with this label was published since the table was last replaced."""
        return any(LoadName.of(load).label == label for load in self._loads(table))

    def version(self, table: Table) -> int:
        """Return the version number, which increases each time an existing table is replaced."""
        return _parse_version_number(self._version(table))

    def read(
        self, table: Table, partitions: Collection | None = None, lineage: bool = False
    ) -> DataFrame:
        """Read a table's current rows. The result is empty if the table was never loaded.

        ``partitions`` limits the read to these values of the first partition column.
        """
        schema = table.schema_with_lineage if lineage else table.schema
        current_df = _drop_superseded_rows(table, self._scan(table, partitions))
        return current_df.selectExpr(*map(table.as_read, schema.names))

    def find(
        self, table: Table, keys: LookupKeys, partitions: Collection | None = None
    ) -> DataFrame:
        """Look up current rows by key, with lineage. Small lookups read few Parquet pages."""
        current_df = _drop_superseded_rows(
            table, keys.pick(self._scan(table, partitions))
        )
        return current_df.selectExpr(
            *map(table.as_read, table.schema_with_lineage.names)
        )

    def read_from(self, table: Table, first_id: int) -> DataFrame:
        """Read an append-only table from ``first_id`` on, with lineage, pruning earlier loads."""
        loads = [
            load for load in self._loads(table) if LoadName.of(load).may_reach(first_id)
        ]
        df = self._open(table, loads, recursiveFileLookup=True)
        return df.filter(col(table.numbered_by) >= first_id).drop(FOLDER_DATE)

    def read_built(self, table: Table) -> DataFrame:
        """Read a table, failing if an upstream job has not published it yet."""
        require(self.exists(table), f"{table} has not been built yet")
        return self.read(table)

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Stream the loads of an append-only table as they are published."""
        self._folders.make(self._version(table))
        return stream_files(
            self.spark, self._version(table), table.schema, files_per_batch, nested=True
        )

    def next_id(self, table: Table) -> int:
        """Return a table's maximum id plus one, or 1 for an empty table."""
        last_id = self._last_id(table, self._loads(table))
        return 1 if last_id is None else last_id + 1

    def superseded(self, table: Table) -> list[str]:
        """List the published directories that the table no longer reads, for a retention policy."""
        partition_paths = [] if table.accumulates else self._partitions(table).values()
        return self._versions(table)[:-1] + [
            path for paths in partition_paths for path in paths[:-1]
        ]

    def unpublished(self, table: Table) -> list[str]:
        """List the staging directories of failed, empty or in-progress loads."""
        return self._folders.children(f"{self._folder(table)}/staging", "")

    def create_layers(self, *layers: str) -> None:
        """Create each layer's schema if it does not exist."""
        for layer in layers:
            catalog.create_schema(
                self.spark, self.schema_prefix + layer, f"{self.root}/{layer}"
            )

    def create(self, *tables: Table) -> None:
        """Create any missing tables, and ensure that all are registered in the catalog."""
        for table in tables:
            self._folders.make(self._version(table))
        self._register(tables)

    def replace(
        self,
        table_data: TableData,
        check: Callable[[TableData], None] | None = None,
        redeclare: bool = False,
        label: str = "",
    ) -> RowCounts:
        """Fully overwrite the given tables. None changes unless all are written and validated.

        ``check`` receives the staged tables and can abort publication by raising. With
        ``redeclare``, the tables are also dropped from the catalog and recreated.
        """
        staged = self._stage_all(table_data, is_first=True)
        if check:
            check({load.table: load.stored for load in staged})
        with ExitStack() as rollback:
            for load in staged:
                staged_version_path, name = f"{load.folder}-version", LoadName(
                    1, label, load.days, load.last_id
                )
                self._folders.rename(load.folder, f"{staged_version_path}/{name}")
                number = (
                    max(
                        map(_parse_version_number, self._versions(load.table)),
                        default=0,
                    )
                    + 1
                )
                version_path = self._numbered_version(load.table, number)
                self._folders.rename(staged_version_path, version_path)
                rollback.callback(
                    self._folders.rename, version_path, staged_version_path
                )
            rollback.pop_all()
        for table in table_data:
            if redeclare or table.overwrites_partitions:
                catalog.drop_table(self.spark, self.sql_name(table), table)
        self._register(table_data)
        return _report_row_counts("replaced by", staged)

    def load(self, table_data: TableData, label: str = "") -> RowCounts:
        """Append to accumulating tables; in others, overwrite the partitions present in the data.

        Tables are created on first use and published in the order given. A table that already has
        a load with this ``label`` is skipped, which makes retries idempotent. Unlabeled no-op loads
        are not published.
        """
        pending = {
            t: df
            for t, df in table_data.items()
            if not (label and self.has_load(t, label))
        }
        staged = self._stage_all(pending)
        for table, staging_path, _, row_count, days, last_id in staged:
            if row_count or label or not (table.accumulates or table.folder_columns):
                self._folders.rename(
                    staging_path, self._next_load(table, label, days, last_id)
                )
        self._register(table_data)
        return dict.fromkeys(table_data, 0) | _report_row_counts("loaded with", staged)

    @contextmanager
    def load_in_parts(
        self, table: Table, day: date, last_id: int | None = None, label: str = ""
    ) -> Iterator[Callable[[DataFrame], int]]:
        """Yield a function that appends to a single load of an append-only, date-partitioned table.

        Each call validates and publishes its rows, and returns the row count. Rows must belong to
        ``day`` and have no id above ``last_id``. Directory listing and the catalog update happen
        only once, regardless of the number of parts.
        """
        load_path = self._next_load(table, label, (str(day), str(day)), last_id)
        undated_table = replace(table, dated_by="")

        def append_part(rows: DataFrame) -> int:
            part = self._stage(undated_table, rows)
            self._folders.rename(
                part.folder, f"{load_path}/{FOLDER_DATE}={day}/{uuid.uuid4().hex}"
            )
            return _report_row_counts("loaded with", [part])[undated_table]

        try:
            yield append_part
        finally:
            self.create(table)

    def merge(
        self,
        table: Table,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        label: str = "",
    ) -> None:
        """Upsert by appending one row per key in ``changes``. No other rows are written.

        ``combine`` receives the union of ``changes`` and the current rows for those keys, and
        returns the replacement rows. Loads are sorted by key, so a small batch scans little data.
        """
        changes, metrics = checkpoint_with_metrics(changes, rows=count("*"))
        current_df = self.find(
            table, LookupKeys(changes.select(*table.key), metrics["rows"])
        )
        self.load(
            {table: combine(current_df.unionByName(changes, allowMissingColumns=True))},
            label,
        )
        if len(self._loads(table)) >= LOADS_PER_COMPACTION:
            self.compact(table)

    def compact(self, table: Table) -> None:
        """Rewrite the current rows of a keyed, upserted table as a single sorted load.

        The new load inherits the latest load's label, so a replayed batch is still detected.
        """
        if len(loads := self._loads(table)) > 1:
            df = self.read(table).repartitionByRange(*table.key)
            self.replace({table: df}, label=LoadName.of(loads[-1]).label)

    def _scan(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read a table's data files, including every revision of upserted rows."""
        version_path = self._version(table)
        if table.accumulates and partitions is None:
            paths = [version_path] if self.exists(table) else []
        else:
            partition_filter = None if partitions is None else set(map(str, partitions))
            paths = [
                path
                for partition_paths in self._partitions(
                    table, partition_filter
                ).values()
                for path in (
                    partition_paths if table.accumulates else partition_paths[-1:]
                )
            ]
        options = (
            {"basePath": version_path}
            if table.partition_by
            else {"recursiveFileLookup": True}
        )
        return self._open(table, paths, **options)

    def _open(self, table: Table, paths: list[str], **options: object) -> DataFrame:
        if not paths:
            return _conform_to_schema(self.spark.range(0), table.stored_schema).limit(0)
        return (
            self.spark.read.schema(table.stored_schema)
            .options(**options)
            .parquet(*paths)
        )

    def _stage_all(
        self, table_data: TableData, is_first: bool = False
    ) -> list[_StagedLoad]:
        writes = (
            partial(self._stage, table, df, is_first)
            for table, df in table_data.items()
        )
        return run_concurrently(self.spark, *writes)

    def _stage(
        self, table: Table, df: DataFrame, is_first: bool = False
    ) -> _StagedLoad:
        """Write rows to a staging directory, then validate the output against the write metrics."""
        staging_path = f"{self._folder(table)}/staging/{uuid.uuid4().hex}"
        output_df = _conform_to_schema(
            df, table.schema_with_lineage, required=table.columns
        )
        if table.dated_by:
            output_df = output_df.withColumn(FOLDER_DATE, expr(table.dated_by))
        if table.upserted:
            revision = lit(0 if is_first else len(self._loads(table))).cast("bigint")
            sort_columns = (*table.folder_columns, *table.key, *table.sorted_by)
            output_df = output_df.withColumn(REVISION, revision).sortWithinPartitions(
                *sort_columns
            )
        observation = Observation()
        day = expr(table.day_column or "date(NULL)")
        # Cast after aggregating, so dates are formatted once per partition instead of once per row.
        distinct_days = when(
            count(day) == count("*"), collect_set(day).cast("array<string>")
        )
        observed_df = output_df.observe(
            observation,
            count("*").alias("rows"),
            count_if(any_null(table.required)).alias("unfilled"),
            distinct_days.alias("days"),
            expr(f"max(bigint({table.numbered_by or 'NULL'})) AS last_id"),
        )
        observed_df.write.partitionBy(*table.folder_columns).parquet(staging_path)

        expected_count, null_row_count, days, last_id = observation.get.values()
        require(
            not null_row_count,
            f"{table}: {null_row_count} rows have a null in {table.required}",
        )
        staged_df = self.spark.read.schema(table.schema).parquet(staging_path)
        is_small = (
            expected_count <= SMALL_LOAD_ROWS
            and len(staged_df.inputFiles()) <= SMALL_LOAD_FILES
        )
        audit_df = staged_df.coalesce(1) if is_small else staged_df
        row_count = (
            require_valid_key(table, audit_df, table.key)
            if table.key
            else audit_df.count()
        )
        require_count(table, expected_count, row_count)
        date_range = (min(days), max(days)) if days else None
        return _StagedLoad(
            table, staging_path, staged_df, row_count, date_range, last_id
        )

    def _next_load(
        self,
        table: Table,
        label: str,
        days: tuple[str, str] | None,
        last_id: int | None,
    ) -> str:
        loads = self._loads(table)
        number = LoadName.of(loads[-1]).number + 1 if loads else 1
        ids = [
            value
            for value in (last_id, self._last_id(table, loads))
            if value is not None
        ]
        return f"{self._version(table)}/{LoadName(number, label, days, max(ids, default=None))}"

    def _last_id(self, table: Table, loads: list[str]) -> int | None:
        """Return the maximum id from the latest load's name, falling back to a table scan."""
        if not (table.numbered_by and loads):
            return None
        id_from_name = LoadName.of(loads[-1]).last_id
        return (
            self.read(table).agg(F.max(table.numbered_by)).first()[0]
            if id_from_name is None
            else id_from_name
        )

    def _register(self, tables: Collection[Table]) -> None:
        self.create_layers(*{table.layer for table in tables})
        for table in tables:
            name = self.sql_name(table)
            version_path = self._version(table)
            if table.overwrites_partitions:
                catalog.register_partitions(
                    self.spark, name, table, version_path, self._partitions(table)
                )
            else:
                location = (
                    version_path
                    if table.accumulates
                    else max(self._loads(table), default=version_path)
                )
                catalog.register_table(self.spark, name, table, location)

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def _versions(self, table: Table) -> list[str]:
        return self._folders.children(self._folder(table), "version=")

    def _version(self, table: Table) -> str:
        return max(self._versions(table), default=self._numbered_version(table, 1))

    def _numbered_version(self, table: Table, number: int) -> str:
        return f"{self._folder(table)}/version={number:08d}"

    def _loads(self, table: Table) -> list[str]:
        return self._folders.children(self._version(table), "load=")

    def _partitions(
        self, table: Table, partition_filter: set[str] | None = None
    ) -> catalog.Partitions:
        """List each partition's directories, oldest first. Unpartitioned tables have one partition.

        ``partition_filter`` limits the result to these values of the first partition column.
        """
        entries = [
            ((), load)
            for load in self._loads(table)
            if partition_filter is None or LoadName.of(load).may_hold(partition_filter)
        ]
        for column in table.folder_columns:
            entries = [
                ((*values, unquote(child.rpartition("=")[2])), child)
                for values, path in entries
                for child in self._subfolders(path, column, is_load=not values)
            ]
            if partition_filter is not None:
                entries = [
                    (values, path)
                    for values, path in entries
                    if values[0] in partition_filter
                ]
        partitions = {}
        for values, path in entries:
            partitions.setdefault(values, []).append(path)
        return partitions

    def _subfolders(self, folder: str, column: str, is_load: bool) -> list[str]:
        if is_load and (day := LoadName.of(folder).only_day):
            return [f"{folder}/{column}={day}"]
        return self._published_children(folder, f"{column}=")


def _drop_superseded_rows(table: Table, rows: DataFrame) -> DataFrame:
    """Deduplicate an upserted table, keeping the latest revision of each row."""
    if dedup_key := table.identified_by:
        latest_df = keep_last(
            rows.filter(isnotnull(dedup_key)), [dedup_key], [REVISION]
        )
        return latest_df.union(rows.filter(isnull(dedup_key)))
    return keep_last(rows, table.key, [REVISION]) if table.upserted else rows


def _parse_version_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _conform_to_schema(
    df: DataFrame, schema: StructType, required: Collection[str] = ()
) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing optional columns with null."""
    source_columns = {name: name for name in (*df.columns, *required)}
    return df.selectExpr(
        *(
            f"CAST({source_columns.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in schema
        )
    )


def _report_row_counts(action: str, published: list[_StagedLoad]) -> RowCounts:
    for load in published:
        _log.info("%s: %s %d rows", load.table, action, load.rows)
    return {load.table: load.rows for load in published}
