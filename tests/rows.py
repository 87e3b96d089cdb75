"""Helpers for building small test tables. All companies and API keys are fictional."""

from __future__ import annotations

import json
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from worthline.operators.statements import Statements
from worthline.schemas import bronze
from worthline.schemas.table import Table


def day(day_of_year: int) -> date:
    """Return the date for a 1-based day of the year 2025."""
    return date(2024, 12, 31) + timedelta(days=day_of_year)


def make_timestamp(day_of_year: int, seconds: float = 0) -> datetime:
    """Return the timestamp ``seconds`` after midnight on the given :func:`day`."""
    return datetime(2024, 12, 31) + timedelta(days=day_of_year, seconds=seconds)


_DEFAULTS = {
    "ticker": "AAA",
    "source": "Wikipedia",
    "fiscal_year": "2024",
    "period": "FY",
    "list_id": 1,
    "run_id": "daily",
    "url": "https://provider.example/",
    "status": 200,
    "endpoint_name": "profile",
    "success_flag": True,
    **dict.fromkeys(["load_date", "fetch_date", "fmp_fetch_date"], day(1)),
    **dict.fromkeys(["load_ts", "run_ts", "fetched_at"], make_timestamp(1)),
}
_ID_COLUMNS = ("page_id", "response_id", "log_id", "file_id")


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table, with sequential IDs from 1 and defaults for other required columns."""
    decimal_columns = {
        f.name for f in table.schema if isinstance(f.dataType, DecimalType)
    }
    records = [
        _DEFAULTS
        | dict.fromkeys(_ID_COLUMNS, row_number)
        | {
            k: Decimal(str(v)) if k in decimal_columns and v is not None else v
            for k, v in row.items()
        }
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def frame(table: Table, *rows: dict) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(table, list(rows)), table.schema
    )


def make_df_from_ddl(ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_input_file(
    input_dir: Path, table: Table, rows: pa.Table | list[dict]
) -> Path:
    """Append a Parquet file to a table under ``input_dir`` and return its path."""
    path = input_dir / f"{table.name}.parquet" / f"{uuid.uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows), path
    )
    return path


def make_statements(income=(), balance=(), cashflow=()) -> Statements:
    statement_rows = (income, balance, cashflow)
    return Statements(
        *(
            frame(table, *rows)
            for table, rows in zip(bronze.STATEMENT_TABLES, statement_rows)
        )
    )


def make_response(endpoint: str, *records: object, **overrides: object) -> dict:
    return {"endpoint": endpoint, "body": json.dumps(records)} | overrides


def make_page(*members: tuple[str, str], **overrides: object) -> dict:
    html_rows = "".join(
        f"<tr><td>{symbol}</td><td>{name}</td></tr>" for symbol, name in members
    )
    return {
        "html": f"<table><tr><th>Symbol</th><th>Security</th></tr>{html_rows}</table>"
    } | overrides


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_by_ticker(df: DataFrame, column: str) -> dict:
    return dict(df.select("ticker", column).collect())
