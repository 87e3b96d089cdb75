"""Spreadsheet-compatible CSV exports that round-trip without changing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}


def write_csv(df: DataFrame, output_dir: str, name: str) -> str:
    """Write ``df`` to ``<output_dir>/<name>.csv``, overwriting any previous export.

    Each part file has a header. Nulls are written as empty fields and empty strings as ``""``.
    Returns the export directory.
    """
    path = f"{str(output_dir).rstrip('/')}/{name}.csv"
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.options(**_CSV_OPTIONS, **whitespace_options).csv(path, mode="overwrite")
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by :func:`write_csv`."""
    # Empty fields are null regardless of nullValue. Spark's default would also read "" as null.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue="\0", mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)
