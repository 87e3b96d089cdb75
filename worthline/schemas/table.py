"""Table definition: schema, constraints, partitioning and write mode."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

LAYERS = ("bronze", "silver", "gold")

# Metadata columns that the warehouse stores alongside a table's declared columns.
FOLDER_DATE = "folder_date"
REVISION = "revision"


@dataclass(frozen=True)
class Table:
    """A table's schema and the constraints that a write must satisfy before it is published.

    Attributes:
        ddl: Column definitions in SQL DDL. ``not null`` marks a required column and
            ``varchar(n)`` a string column of at most n characters.
        key: Primary key columns, which must be non-null and unique in combination.
        partition_by: Partition columns.
        dated_by: Alternative to ``partition_by``: a SQL expression for a hidden partition date.
        append_only: Whether loads only append rows.
        upserted: Whether loads append row versions, with readers seeing the latest per key. If
            neither this nor ``append_only`` is set, a load overwrites the partitions it contains.
        identified_by: Lineage column used as the merge key of an upserted table with no ``key``.
            Rows where it is null are never replaced.
        sorted_by: Sort order within the files of a table with ``identified_by``, for fast lookups.
        defaults: (column, default value) pairs, applied when the source provides no value.
        lineage_ddl: DDL for extra columns that record a row's source; read only on request.
        numbered_by: Sequential ID column; new rows continue the sequence.
    """

    layer: str
    name: str
    ddl: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    dated_by: str = ""
    append_only: bool = False
    upserted: bool = False
    identified_by: str = ""
    sorted_by: tuple[str, ...] = ()
    defaults: tuple[tuple[str, str], ...] = ()
    lineage_ddl: str = ""
    numbered_by: str = ""

    def __post_init__(self) -> None:
        if self.partition_by and (self.accumulates or self.dated_by):
            raise ValueError(
                f"{self}: only partitions that loads replace can be named by columns"
            )

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @cached_property
    def _declared(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @cached_property
    def schema(self) -> StructType:
        """The declared schema as stored in Parquet: all nullable, with varchar as string."""
        return StructType(
            [
                StructField(
                    f.name, StringType() if f.name in self.limits else f.dataType
                )
                for f in self._declared
            ]
        )

    @cached_property
    def schema_with_lineage(self) -> StructType:
        """The schema that jobs can read and write: declared columns plus lineage columns."""
        lineage_fields = (
            StructType.fromDDL(self.lineage_ddl).fields if self.lineage_ddl else []
        )
        return StructType(self.schema.fields + lineage_fields)

    @cached_property
    def stored_schema(self) -> StructType:
        """The physical schema, including any revision and partition columns."""
        revision_fields = [StructField(REVISION, LongType())] if self.upserted else []
        partition_fields = (
            [StructField(FOLDER_DATE, DateType())] if self.dated_by else []
        )
        return StructType(
            self.schema_with_lineage.fields + revision_fields + partition_fields
        )

    @property
    def folder_columns(self) -> tuple[str, ...]:
        """The physical partition columns within a load."""
        return (FOLDER_DATE,) if self.dated_by else self.partition_by

    @property
    def day_column(self) -> str | None:
        """The first partition column if it is a date, otherwise None."""
        dates = (
            c
            for c in self.folder_columns[:1]
            if self.stored_schema[c].dataType == DateType()
        )
        return next(dates, None)

    @property
    def accumulates(self) -> bool:
        """Whether loads are incremental (append or upsert), so readers need all of them."""
        return self.append_only or self.upserted

    @property
    def overwrites_partitions(self) -> bool:
        """Whether a load overwrites the partitions it contains."""
        return bool(self.folder_columns) and not self.accumulates

    def as_read(self, column: str) -> str:
        """Return the SQL expression that reads a stored column.

        Partition paths can't distinguish an empty string from null, so nulls in required string
        partition columns are restored to empty strings.
        """
        is_str_partition = (
            column in self.partition_by and self.schema[column].dataType == StringType()
        )
        needs_coalesce = is_str_partition and column in self.required
        return f"coalesce({column}, '') AS {column}" if needs_coalesce else column

    @property
    def columns(self) -> list[str]:
        """The declared column names, in order."""
        return self._declared.fieldNames()

    @property
    def required(self) -> list[str]:
        """The columns that must never be null."""
        return [f.name for f in self._declared if not f.nullable or f.name in self.key]

    @property
    def limits(self) -> dict[str, int]:
        """The maximum length of each varchar column, in characters."""
        return {
            f.name: f.dataType.length
            for f in self._declared
            if isinstance(f.dataType, VarcharType)
        }
