"""Set up a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from worthline.operators.checks import build_column_report
from worthline.operators.rows import union_by_name
from worthline.schemas.bronze import CORE_TABLES
from worthline.schemas.table import LAYERS, Table
from worthline.sources.warehouse import RowCounts, Warehouse

TableReader = Callable[[Table], DataFrame]


def initialize_warehouse(
    warehouse: Warehouse,
    read_history: TableReader,
    tables: Sequence[Table] = CORE_TABLES,
) -> RowCounts:
    """Create the three layers, drop and recreate the bronze tables, and load the historical data.

    Existing table contents are discarded. Daily jobs use :func:`migrate_history` instead.
    """
    warehouse.create_layers(*LAYERS)
    return warehouse.replace(
        {table: read_history(table) for table in tables}, redeclare=True
    )


def migrate_history(
    warehouse: Warehouse,
    read_history: TableReader,
    tables: Sequence[Table] = CORE_TABLES,
) -> RowCounts:
    """Load historical data into tables that don't exist yet, leaving existing tables unchanged."""
    missing_tables = [table for table in tables if not warehouse.exists(table)]
    return warehouse.replace({table: read_history(table) for table in missing_tables})


def describe_tables(
    warehouse: Warehouse, tables: Sequence[Table] = CORE_TABLES
) -> DataFrame:
    """List every column of the stored tables, with its row and null counts."""
    return union_by_name(
        build_column_report(table, warehouse.read(table)) for table in tables
    )
