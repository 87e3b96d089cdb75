"""Write web pages to WARC files, and read WARC records with their byte offsets.

Executors stream the files through PyArrow, so the directory must be accessible to all of them: a
shared mount, HDFS or an object store.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime
from itertools import count
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    last,
    least,
    lit,
    regexp_replace,
    sequence,
    when,
    zeroifnull,
)

from worthline.llm.tasks import map_partitions
from worthline.llm.warc_format import compress_record, iter_segments
from worthline.session import materialize_to_scratch
from worthline.sources.folders import HadoopFileSystem
from worthline.sources.stores import resolve_filesystem

_RECORD_FIELDS = """
    file string, offset long, length long, sha256 binary, part long, readable boolean,
    record_id string, record_type string, target_uri string, block binary
"""
_SPLIT_KEY = ["uri", "end"]
_HEADERS = ("warc-record-id", "warc-type", "warc-target-uri")
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    file_bytes: int = 2**30,
    compression_level: int = 1,
) -> DataFrame:
    """Write each row's ``html`` as a resource record in a new directory and return a file manifest.

    ``captured_at`` must be in UTC. Each task rolls over to a new file after ``file_bytes``. Files
    get their final name only once complete, and a retried task overwrites its own output. Pages may
    be text or binary, and their bytes are stored unchanged, even if they aren't valid UTF-8.

    A null page is stored as empty, a null ``url`` becomes "about:blank", and whitespace in URLs is
    percent-encoded. The record ID is derived from ``page_id``, the URL and the capture time, so
    duplicate rows produce identical records. Each page is one record, even if it exceeds
    ``file_bytes``. Other columns are dropped, and empty input produces an empty directory.
    """
    hadoop_fs = HadoopFileSystem(pages.sparkSession, output_dir)
    root = hadoop_fs.root
    if hadoop_fs.exists(root):
        raise FileExistsError(f"{root} exists already")
    hadoop_fs.make(root)

    def serialise_page(page: dict) -> bytes:
        uri = _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), page["url"] or "about:blank"
        )
        record_id = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{uri} {page['page_id']} {captured_at}"
        )
        headers = {
            "WARC-Type": "resource",
            "WARC-Record-ID": f"<{record_id.urn}>",
            "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": uri,
            "Content-Type": "text/html; charset=utf-8",
        }
        return compress_record(headers, page["html"] or b"", compression_level)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        task, (fs, path) = TaskContext.get(), resolve_filesystem(root)
        records = (
            serialise_page(page) for batch in batches for page in batch.to_pylist()
        )
        for file_index in count():
            if not (first_record := next(records, None)):
                return
            name = f"pages-{task.partitionId():06d}-{file_index:04d}.warc.gz"
            temp_path = f"{path}/.{name}.{task.taskAttemptId()}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=2**20
            ) as file:
                n_bytes, n_records = file.write(first_record), 1
                while n_bytes < file_bytes and (next_record := next(records, None)):
                    n_bytes, n_records = (
                        n_bytes + file.write(next_record),
                        n_records + 1,
                    )
            fs.move(temp_path, f"{path}/{name}")
            yield name, n_records, n_bytes

    input_df = pages.select("page_id", "url", col("html").cast("binary"))
    return materialize_to_scratch(
        map_partitions(
            input_df, "file string, n_records long, n_bytes long", write_partition
        )
    )


def read_warc(
    spark: SparkSession, input_dir: str, blocks: bool = True, split_bytes: int = 2**27
) -> DataFrame:
    """Return one row per record in the ``.warc`` and ``.warc.gz`` files under a directory.

    Each row has the relative ``file`` path, the ``offset``, ``length`` and ``sha256`` of the stored
    bytes, the main headers and, if ``blocks`` is set, the content. Corrupt data doesn't fail the
    read: the bytes up to the next valid record become one row with ``readable`` set to false, as
    does an empty file. Records in the same gzip member share its offset, length and hash, and are
    numbered from 0 in ``part``.

    Files larger than ``split_bytes`` are read by multiple tasks, and their rows are materialised to
    shared scratch storage. The result is identical to a single-task read.
    """
    if split_bytes < 1:
        raise ValueError("splits must have bytes")
    root = HadoopFileSystem(spark, input_dir).root

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, root_path = resolve_filesystem(root)
        for split in (split for batch in batches for split in batch.to_pylist()):
            uri = split["uri"]
            start = split["start"]
            end = split["end"]
            _, path = resolve_filesystem(unquote(uri))
            with fs.open_input_file(path) as file:
                name, stream = path.removeprefix(f"{root_path}/"), io.BufferedReader(
                    file, 2**20
                )
                segments = iter_segments(
                    stream, file.size(), uri.endswith(".gz"), start, end, blocks
                )
                for *segment_fields, headers, block, part in segments:
                    header_fields = (
                        headers is not None,
                        *map((headers or {}).get, _HEADERS),
                    )
                    yield uri, end, name, *segment_fields, part, *header_fields, block

    def read_records(splits: DataFrame) -> DataFrame:
        schema_ddl = f"uri string, end long, {_RECORD_FIELDS}"
        return map_partitions(
            splits, schema_ddl, read_partition, 64 if blocks else 4_096
        )

    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    listing = reader.format("binaryFile").load(root)
    files = listing.selectExpr(
        "_metadata.file_path AS uri", "0L AS start", "length AS end"
    )
    is_large = col("end") > split_bytes
    n_scanned, n_large = files.agg(F.count("*"), count_if(is_large)).first()
    records = read_records(files.filter(~is_large))
    if len(listed_uris := listing.inputFiles()) > n_scanned:
        records = records.unionByName(
            read_records(_find_empty_files(listed_uris, files))
        )
    if n_large:
        records = records.unionByName(
            _read_splits(files.filter(is_large), split_bytes, read_records)
        )
    return records.drop(*_SPLIT_KEY, *([] if blocks else ["block"]))


def _find_empty_files(listed_uris: list[str], scanned_df: DataFrame) -> DataFrame:
    """Find zero-byte files, which Spark lists but omits from the scan."""
    listed_df = scanned_df.sparkSession.createDataFrame(pa.table({"uri": listed_uris}))
    join_key = regexp_replace("uri", "/+", "/").alias("key")
    empty_files = listed_df.select("uri", join_key).join(
        scanned_df.select(join_key), "key", "left_anti"
    )
    return empty_files.selectExpr("uri", "0L AS start", "0L AS end")


def _read_splits(
    files: DataFrame, split_bytes: int, read_records: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Read splits in parallel, then re-read any that don't start where the previous one ended.

    Each split starts at the first valid record it finds. This is only wrong when that record is
    nested inside another, such as when a WARC file contains another WARC file.
    """
    starts = explode(sequence("start", col("end") - 1, lit(split_bytes)))
    ends = least(col("start") + split_bytes, "end")
    splits = materialize_to_scratch(
        files.withColumn("start", starts).withColumn("end", ends)
    )
    preceding_window = (
        Window.partitionBy("uri")
        .orderBy("end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_offset = when(col("start") < col("end"), col("start"))

    def read_to_scratch(pending_splits: DataFrame) -> DataFrame:
        return materialize_to_scratch(
            read_records(
                pending_splits.repartition(pending_splits.count(), *_SPLIT_KEY)
            )
        )

    records = read_to_scratch(splits)
    while True:
        read_ranges = records.groupBy(*_SPLIT_KEY).agg(
            F.min("offset").alias("first"),
            F.max(col("offset") + col("length")).alias("reach"),
        )
        misaligned_splits = materialize_to_scratch(
            splits.join(read_ranges, _SPLIT_KEY, "left")
            .withColumn(
                "start",
                zeroifnull(last("reach", ignorenulls=True).over(preceding_window)),
            )
            .filter(~col("first").eqNullSafe(expected_offset))
            .select(*splits.columns)
        )
        if misaligned_splits.isEmpty():
            return records
        records = records.join(misaligned_splits, _SPLIT_KEY, "left_anti").unionByName(
            read_to_scratch(misaligned_splits)
        )
