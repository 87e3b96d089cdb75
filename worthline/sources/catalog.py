"""Register Parquet directories as external tables in the catalog. Data files are never modified.

If the files contain superseded rows or undeclared columns, they are registered as
``<name>_files``, and a view is created under the table's own name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from worthline.schemas.table import REVISION, Table

# Maps partition values to the directories written for that partition, oldest first.
Partitions = Mapping[tuple[str, ...], list[str]]


def create_schema(spark: SparkSession, name: str, path: str) -> None:
    """Create a schema if it does not exist."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_quote_literal(path)}")


def drop_table(spark: SparkSession, name: str, table: Table) -> None:
    """Drop an external table and its view, if any, from the catalog."""
    if _files(name, table) != name:
        spark.sql(f"DROP VIEW IF EXISTS {name}")
    spark.sql(f"DROP TABLE IF EXISTS {_files(name, table)}")


def register_table(spark: SparkSession, name: str, table: Table, path: str) -> None:
    """Create a table if it does not exist, and point it at all files under ``path``."""
    files_table = _files(name, table)
    location = f"LOCATION {_quote_literal(path)}"
    spark.sql(
        f"{_create_table_sql(name, table)} OPTIONS (recursiveFileLookup 'true') {location}"
    )
    if not _try_refresh_in_place(spark, files_table, path):
        spark.sql(f"ALTER TABLE {files_table} SET {location}")
    if table.upserted:
        _create_view(spark, name, table, _latest_rows_sql(files_table, table))


def register_partitions(
    spark: SparkSession, name: str, table: Table, path: str, partitions: Partitions
) -> None:
    """Create a table if it does not exist, and point each partition at its latest directory."""
    files_table = _files(name, table)
    columns = ", ".join(table.folder_columns)
    spark.sql(
        f"{_create_table_sql(name, table)} PARTITIONED BY ({columns}) LOCATION {_quote_literal(path)}"
    )
    _create_view(spark, name, table, files_table)
    if not partitions:
        return

    def partition_spec(values: tuple[str, ...]) -> str:
        pairs = (
            f"{column} = {_quote_literal(v)}"
            for column, v in zip(table.folder_columns, values)
        )
        return f"PARTITION ({', '.join(pairs)})"

    def get_load_path(partition_path: str) -> str:
        return partition_path.rsplit("/", len(table.folder_columns))[0]

    clauses = (
        f"{partition_spec(v)} LOCATION {_quote_literal(paths[-1])}"
        for v, paths in partitions.items()
    )
    spark.sql(f"ALTER TABLE {files_table} ADD IF NOT EXISTS {' '.join(clauses)}")
    latest_load = max(get_load_path(paths[-1]) for paths in partitions.values())
    for values, (*older_paths, latest_path) in partitions.items():
        if older_paths and get_load_path(latest_path) == latest_load:
            spark.sql(
                f"ALTER TABLE {files_table} {partition_spec(values)} SET LOCATION {_quote_literal(latest_path)}"
            )


def _try_refresh_in_place(spark: SparkSession, name: str, path: str) -> bool:
    """If a table's location is already ``path``, invalidate its file listing and return True.

    ``REFRESH TABLE`` and ``ALTER TABLE`` list files eagerly; this defers listing to the next query.
    """
    state = spark._jsparkSession.sessionState()
    session_catalog = state.catalog()
    identifier = state.sqlParser().parseTableIdentifier(name)
    location = spark._jvm.org.apache.hadoop.fs.Path(
        session_catalog.getTableMetadata(identifier).location()
    )
    if location.toString() != path:
        return False
    session_catalog.refreshTable(identifier)
    spark.catalog.refreshByPath(path)
    return True


def _latest_rows_sql(files_table: str, table: Table) -> str:
    dedup_key = table.identified_by or ", ".join(table.key)
    row_number = (
        f"row_number() OVER (PARTITION BY {dedup_key} ORDER BY {REVISION} DESC)"
    )
    ranked_sql = f"SELECT *, {row_number} AS _age FROM {files_table}"
    if table.identified_by:
        null_key_sql = f"SELECT *, 1 FROM {files_table} WHERE {dedup_key} IS NULL"
        ranked_sql += f" WHERE {dedup_key} IS NOT NULL UNION ALL {null_key_sql}"
    return f"({ranked_sql}) WHERE _age = 1"


def _files(name: str, table: Table) -> str:
    return f"{name}_files" if table.upserted or table.overwrites_partitions else name


def _create_table_sql(name: str, table: Table) -> str:
    files_table = _files(name, table)
    schema = table.schema if files_table == name else table.stored_schema
    return f"CREATE TABLE IF NOT EXISTS {files_table} ({schema.toDDL()}) USING parquet"


def _create_view(spark: SparkSession, name: str, table: Table, source: str) -> None:
    columns = ", ".join(map(table.as_read, table.columns))
    spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS SELECT {columns} FROM {source}")


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
