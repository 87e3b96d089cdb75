"""Build one wide row per company from its latest response for each endpoint.

The snapshot is built from raw responses, because the bronze tables keep only six decimals and only
one of the provider's three share counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, struct, transform, when
from pyspark.sql.types import DataType, DecimalType, DoubleType, LongType, NumericType

from worthline.functions.conditions import first_truthy
from worthline.functions.finance import ratio
from worthline.functions.json_values import decode_records
from worthline.functions.reuse import built_once
from worthline.operators.records import coalesce_keys
from worthline.operators.responses import is_http_ok
from worthline.operators.rows import repartition_small_scan, with_columns_evaluated_once
from worthline.sources.provider import (
    BALANCE,
    CASHFLOW,
    ENDPOINT_NAMES,
    INCOME,
    PROFILE,
    RATIOS,
    UNSTORED_FIELDS,
    Endpoint,
)

EndpointFields = Mapping[Endpoint, Sequence[str]]

FIELDS: EndpointFields = {
    PROFILE: (
        "company_name",
        "sector",
        "industry",
        "current_price",
        "market_cap",
        "listed_shares",
    ),
    INCOME: (
        "revenue",
        "gross_profit",
        "operating_income",
        "net_income",
        "eps",
        "weighted_avg_shares_diluted",
        "weighted_avg_shares_basic",
    ),
    CASHFLOW: ("operating_cash_flow", "free_cash_flow", "capital_expenditure"),
    BALANCE: (
        "cash_and_short_term_investments",
        "total_debt",
        "net_debt",
        "total_equity",
        "total_assets",
    ),
    RATIOS: tuple(RATIOS.fields),
}
_OPERAND_ONLY_FIELDS = ("weighted_avg_shares_basic", "total_assets")
_COLUMN_ALIASES = {
    "listed_shares": "shares_outstanding",
    "pb_ratio": "price_to_book",
    "ps_ratio": "price_to_sales",
}


def get_latest_responses(
    responses: DataFrame, fields: EndpointFields = FIELDS
) -> DataFrame:
    """Return each ticker's latest response per endpoint as a struct of typed ``fields``.

    The latest response is used even if it failed, leaving its fields null. Falling back to an older
    response would make stale data look current.
    """
    decoded = with_columns_evaluated_once(
        repartition_small_scan(
            responses.filter(col("endpoint").isin([e.name for e in fields]))
        ),
        **{e.name: _first_record(e, tuple(names)) for e, names in fields.items()},
    )
    response_structs = (
        when(
            col("endpoint") == endpoint.name,
            struct(
                "run_ts", "response_id", *(f"{endpoint.name}.{name}" for name in names)
            ),
        ).alias(endpoint.name)
        for endpoint, names in fields.items()
    )
    return merge_latest_responses(decoded.select("ticker", *response_structs))


def merge_latest_responses(responses: DataFrame) -> DataFrame:
    """Merge :func:`get_latest_responses` results, keeping the latest per ticker and endpoint."""
    latest_cols = (
        F.max(name).alias(name) for name in ENDPOINT_NAMES if name in responses.columns
    )
    return responses.groupBy("ticker").agg(*latest_cols)


def shares_outstanding() -> Column:
    """The profile's share count, falling back to the diluted and then the basic weighted average."""
    return first_truthy(
        col("profile.listed_shares"),
        col("income.weighted_avg_shares_diluted"),
        col("income.weighted_avg_shares_basic"),
    )


def return_on_equity() -> Column:
    """Net income divided by closing equity."""
    return ratio("income.net_income", "balance.total_equity")


def return_on_assets() -> Column:
    """Net income divided by closing assets."""
    return ratio("income.net_income", "balance.total_assets")


def snapshot_columns(fields: EndpointFields = FIELDS) -> dict[str, Column]:
    """Build snapshot columns from :func:`get_latest_responses`, copying provider ratios as is."""
    passthrough_cols = {
        _COLUMN_ALIASES.get(name, name): col(f"{endpoint.name}.{name}")
        for endpoint, names in fields.items()
        for name in names
        if name not in _OPERAND_ONLY_FIELDS
    }
    return passthrough_cols | {
        "shares_outstanding": shares_outstanding(),
        "roe": return_on_equity(),
        "roa": return_on_assets(),
    }


def build_company_snapshot(tickers: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one 30-column row per ticker, even if all of its requests failed."""
    joined = tickers.select("ticker").join(
        get_latest_responses(responses), "ticker", "left"
    )
    return joined.select(
        "ticker", *(c.alias(name) for name, c in snapshot_columns().items())
    )


def unpivot_snapshot(snapshot: DataFrame) -> DataFrame:
    """Unpivot the numeric columns to one row per ticker and metric, including null values."""
    metrics = [
        col(field.name).cast("double").alias(field.name)
        for field in snapshot.schema
        if isinstance(field.dataType, NumericType)
    ]
    return snapshot.unpivot("ticker", metrics, "metric", "metric_value")


@built_once
def _first_record(endpoint: Endpoint, names: tuple[str, ...]) -> Column:
    json_keys = {**endpoint.fields, **UNSTORED_FIELDS.get(endpoint, {})}
    types = {name: _field_type(endpoint, name) for name in names}

    def to_struct(record: Column) -> Column:
        return struct(
            *(
                coalesce_keys(record["typed"], json_keys[n], types[n]).alias(n)
                for n in names
            )
        )

    key_types = {key: types[name] for name in names for key in json_keys[name]}
    records = transform(decode_records("body", key_types, first_only=True), to_struct)
    return when((col("endpoint") == endpoint.name) & is_http_ok(), get(records, 0))


def _field_type(endpoint: Endpoint, name: str) -> DataType:
    data_type = (
        endpoint.table.schema[name].dataType if name in endpoint.fields else LongType()
    )
    return DoubleType() if isinstance(data_type, DecimalType) else data_type
