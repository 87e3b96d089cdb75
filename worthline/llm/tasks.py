"""Helpers for applying Python functions to Arrow batches, with invalid UTF-8 input sanitised."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType


def with_computed_columns(
    df: DataFrame,
    source_col: str,
    schema_ddl: str,
    compute: Callable[[pa.Array], Iterable[Sequence]],
    keep_source: bool = True,
) -> DataFrame:
    """Append the columns declared in ``schema_ddl``, replacing existing columns of the same name.

    ``compute`` receives a batch of ``source_col`` values and yields one tuple per value.
    """
    computed_schema = StructType.fromDDL(schema_ddl)
    names = [name.lower() for name in df.columns]
    dropped_names = {*computed_schema.names, *([] if keep_source else [source_col])}
    passthrough_indices = [
        i for i, name in enumerate(names) if name not in dropped_names
    ]
    source_index = names.index(source_col)
    arrow_schema = to_arrow_schema(computed_schema)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            computed_batch = to_record_batch(
                list(compute(batch.column(source_index))), arrow_schema
            )
            output_batch = batch.select(passthrough_indices)
            for field, column in zip(arrow_schema, computed_batch.columns):
                output_batch = output_batch.append_column(field, column)
            yield output_batch

    # Rename columns by position to support arbitrary column names.
    aliased_df = df.toDF(*(f"_{i}" for i in range(len(names))))
    aliased_df = _replace_invalid_utf8(aliased_df, [aliased_df.columns[source_index]])
    schema = StructType(
        [*(aliased_df.schema[i] for i in passthrough_indices), *computed_schema]
    )
    return aliased_df.mapInArrow(append_columns, schema).toDF(
        *(df.columns[i] for i in passthrough_indices), *computed_schema.names
    )


def map_partitions(
    df: DataFrame,
    schema_ddl: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    rows_per_batch: int = 256,
) -> DataFrame:
    """Apply ``compute`` to each partition's Arrow batches and return the yielded tuples as rows."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in iter_chunks(compute(batches), rows_per_batch):
            yield to_record_batch(rows, arrow_schema)

    return _replace_invalid_utf8(df, df.columns).mapInArrow(process_partition, schema)


def iter_chunks(values: Iterable, size: int) -> Iterator[list]:
    """Yield ``values`` in lists of at most ``size`` items."""
    iterator = iter(values)
    while chunk := list(islice(iterator, size)):
        yield chunk


def to_record_batch(rows: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch."""
    columns = [
        pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)
    ]
    return pa.record_batch(columns, schema=schema)


def _replace_invalid_utf8(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace invalid UTF-8, which Spark allows, with U+FFFD in the named string columns."""
    string_cols = (
        name for name in names if isinstance(df.schema[name].dataType, StringType)
    )
    return df.withColumns({name: make_valid_utf8(name) for name in string_cols})
