"""Input tables: standalone Parquet files, or the bronze layer of a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worthline.schemas.table import Table
from worthline.session import ALLOW_DUPLICATE_JSON_KEYS
from worthline.sources.folders import HadoopFileSystem, stream_files
from worthline.sources.warehouse import Warehouse


class Dataset:
    """A directory that stores each table as ``<name>.parquet``, either a file or a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, table: Table) -> DataFrame:
        """Read a full table with its declared schema."""
        return self.spark.read.schema(table.schema).parquet(
            f"{self.folder}/{table.name}.parquet"
        )

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's files as they arrive."""
        # A streaming source needs a directory or a glob. The braces let it match a single file too.
        pattern = f"{self.folder}/{{{table.name}.parquet}}"
        return stream_files(self.spark, pattern, table.schema, files_per_batch)


TableSource = Dataset | Warehouse


def open_tables(spark: SparkSession, path: str) -> TableSource:
    """Open ``path`` as a ``Warehouse`` if it has a bronze layer, otherwise as a ``Dataset``."""
    spark.conf.set(ALLOW_DUPLICATE_JSON_KEYS, "true")
    is_warehouse = HadoopFileSystem(spark, str(path)).exists(f"{path}/bronze")
    return (Warehouse if is_warehouse else Dataset)(spark, path)
