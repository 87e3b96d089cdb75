"""Read manually maintained CSV ticker lists from a directory or from a table's string column."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    from_csv,
    isnotnull,
    lit,
    posexplode,
    regexp_extract,
    split,
)

from worthline.functions.conditions import first_matching_label
from worthline.operators.universe import with_normalized_ticker
from worthline.sources.folders import HadoopFileSystem
from worthline.sources.stores import resolve_filesystem

HEADER = "Ticker"
_SCHEMA = "ticker string"
_CSV_OPTIONS = {"escape": '"'}


def read_ticker_folder(
    spark: SparkSession, folder: str, invalid_files: DataFrame | None = None
) -> DataFrame:
    """Count the lines per ``file_path`` and normalized ticker, excluding invalid files."""
    lines = spark.read.schema(_SCHEMA).options(**_CSV_OPTIONS).csv(folder, header=True)
    ticker_counts = _count_lines(
        lines.select("_metadata.file_path", "ticker"), "file_path"
    )
    excluded_files = (
        find_invalid_files(spark, folder) if invalid_files is None else invalid_files
    )
    return ticker_counts.join(excluded_files, "file_path", "left_anti")


def find_invalid_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invalid files, with ``problem`` set to ``empty`` or ``wrong_header``."""
    contents = spark.read.text(folder, wholetext=True)
    classified_files = contents.select(
        "_metadata.file_path", _classify_file_problem(col("value")).alias("problem")
    )
    zero_byte_files = _find_zero_byte_files(spark, folder).withColumn(
        "problem", lit("empty")
    )
    return classified_files.filter(isnotnull("problem")).union(zero_byte_files)


def read_ticker_texts(files: DataFrame) -> DataFrame:
    """Like :func:`read_ticker_folder`, but for a DataFrame of ``file_id`` and ``csv_text``."""
    text = col("csv_text")
    lines = files.filter(_classify_file_problem(text).isNull()).select(
        "file_id", posexplode(split(text, r"\r?\n")).alias("line_index", "line")
    )
    tickers = lines.filter(col("line_index") > 0).select(
        "file_id", _parse_first_field(col("line")).alias("ticker")
    )
    return _count_lines(tickers, "file_id")


def _find_zero_byte_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the directory on an executor to find zero-byte files, which Spark's readers skip."""
    root = HadoopFileSystem(spark, folder).root

    def scan_directory(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_filesystem(root)
        names = (
            f.base_name
            for f in filesystem.get_file_info(FileSelector(path))
            if f.size == 0
        )
        paths = [
            quote(f"{root}/{name}", safe="/:@") for name in names if name[0] not in "._"
        ]
        yield pa.record_batch({"file_path": pa.array(paths, pa.string())})

    return spark.range(1, numPartitions=1).mapInArrow(
        scan_directory, "file_path string"
    )


def _classify_file_problem(text: Column) -> Column:
    first_line = regexp_extract(text, r"\A\x{FEFF}?([^\r\n]*)", 1)
    return first_matching_label(
        {
            "empty": text.isNull() | text.rlike(r"\A\x{FEFF}?\s*\z"),
            "wrong_header": ~_parse_first_field(first_line).eqNullSafe(HEADER),
        }
    )


def _parse_first_field(line: Column) -> Column:
    return from_csv(line, _SCHEMA, _CSV_OPTIONS)["ticker"]


def _count_lines(tickers: DataFrame, file_column: str) -> DataFrame:
    return (
        with_normalized_ticker(tickers)
        .groupBy(file_column, "ticker")
        .agg(count("*").alias("line_count"))
    )
