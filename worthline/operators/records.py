"""Parse response bodies into typed rows for the bronze data tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    map_filter,
    map_from_arrays,
    nullif,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, StringType

from worthline.functions.conditions import first_truthy
from worthline.functions.finance import decimal_ratio
from worthline.functions.json_values import decode_records, violation_reason
from worthline.functions.reuse import built_once
from worthline.operators.joins import skew_safe_left_join
from worthline.operators.responses import response_outcome, is_http_ok, mask_api_keys
from worthline.operators.rows import repartition_small_scan, union_by_name
from worthline.sources.provider import (
    BALANCE,
    CASHFLOW,
    ENDPOINT_NAMES,
    ENDPOINTS,
    INCOME,
    PROFILE,
    RATIOS,
    Endpoint,
)

PULL_KEY = ("ticker", "fmp_fetch_date")
_LINEAGE_COLUMNS = ("response_id", *PULL_KEY, "load_ts", "pull_date")
_RETURN_OPERAND_COLUMNS = {
    INCOME: ("net_income",),
    BALANCE: ("total_equity", "total_assets"),
}


def decode_responses(
    responses: DataFrame, endpoints: Sequence[Endpoint] = ENDPOINTS, audit: bool = False
) -> DataFrame:
    """Deduplicate responses and replace each body with its ``outcome`` and parsed records.

    Adds one column per endpoint, holding the typed records of its responses. With ``audit``, each
    record also lists its ``violations``. API keys are masked, so the result is safe to store.
    """
    decoded = repartition_small_scan(mask_api_keys(responses)).withColumns(
        {
            "outcome": response_outcome(),
            "fmp_fetch_date": col("fetch_date"),
            "pull_date": col("fetch_date"),
            "load_ts": col("run_ts"),
            **{
                endpoint.name: _endpoint_records(endpoint, audit)
                for endpoint in endpoints
            },
        }
    )
    return decoded.drop("body").dropDuplicates(["response_id"])


def decode_answers(responses: DataFrame, endpoints: Sequence[Endpoint]) -> DataFrame:
    """Run :func:`decode_responses`, keeping only the rows and columns needed to build records."""
    names = [endpoint.name for endpoint in endpoints]
    ok_responses = responses.filter(is_http_ok() & col("endpoint").isin(names))
    decoded = decode_responses(ok_responses, endpoints)
    return decoded.select(*_LINEAGE_COLUMNS, "fetch_date", "run_id", "endpoint", *names)


def to_bronze_rows(decoded: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Convert :func:`decode_responses` output to an endpoint's bronze rows, with lineage columns.

    A value that doesn't fit its column becomes null and the row is kept. The provider omits ROE and
    ROA, so ratio rows derive them from the financial statements of the same pull.
    """
    rows = own_rows(decoded, endpoint)
    return (
        with_return_ratios(rows, extract_return_operands(decoded))
        if endpoint is RATIOS
        else rows
    )


def own_rows(decoded: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the :func:`to_bronze_rows` columns that come directly from the endpoint's records."""
    records = _explode_records(decoded, _LINEAGE_COLUMNS, col(endpoint.name))
    return records.selectExpr(
        *_LINEAGE_COLUMNS, "record_pos", *(f"record.{c}" for c in endpoint.fields)
    )


def without_records(decoded: DataFrame) -> DataFrame:
    """Return the responses from decoded endpoints that produce no bronze rows."""
    names = [name for name in ENDPOINT_NAMES if name in decoded.columns]
    has_records = coalesce(*(exists(name, isnotnull) for name in names), lit(False))
    return decoded.filter(col("endpoint").isin(names) & ~has_records)


def value_violations(audited: DataFrame) -> DataFrame:
    """Return one row per value that violates its column's type, range or length constraint."""
    lineage_cols = ("response_id", "ticker", "endpoint", "pull_date")
    violations = coalesce(
        *(f"{e}.violations" for e in ENDPOINT_NAMES if e in audited.columns)
    )
    return _explode_records(audited, lineage_cols, violations).select(
        *lineage_cols, "record_pos", explode("record").alias("json_key", "violation")
    )


def extract_return_operands(decoded: DataFrame) -> DataFrame:
    """Extract the ROE and ROA operands for each ticker and pull.

    Uses the first record of the latest usable income statement and balance sheet responses.
    """

    def build_operand_struct(endpoint: Endpoint) -> Column:
        first_record = get(endpoint.name, 0)
        columns = _RETURN_OPERAND_COLUMNS[endpoint]
        version = struct(
            "load_ts", "response_id", *(first_record[c].alias(c) for c in columns)
        )
        return when(first_record.isNotNull(), version).alias(endpoint.name)

    statements = decoded.filter(col("endpoint").isin(INCOME.name, BALANCE.name))
    return newest_operands(
        statements.select(
            *PULL_KEY, *map(build_operand_struct, _RETURN_OPERAND_COLUMNS)
        )
    )


def get_stored_operands(income: DataFrame, balance: DataFrame) -> DataFrame:
    """Return the operand versions in bronze rows, in :func:`extract_return_operands` format.

    Both inputs must be read with lineage columns.
    """
    return union_by_name(
        df.filter(col("record_pos") == 1).select(
            *PULL_KEY, struct("load_ts", "response_id", *columns).alias(endpoint.name)
        )
        for df, (endpoint, columns) in zip(
            (income, balance), _RETURN_OPERAND_COLUMNS.items()
        )
    )


def newest_operands(operands: DataFrame) -> DataFrame:
    """Merge :func:`extract_return_operands` results, keeping the latest per ticker and pull."""
    latest_versions = (
        F.max(endpoint.name).alias(endpoint.name) for endpoint in (INCOME, BALANCE)
    )
    return operands.groupBy(*PULL_KEY).agg(*latest_versions)


def with_return_ratios(ratios: DataFrame, operands: DataFrame) -> DataFrame:
    """Set ``roe`` and ``roa`` on ratio rows from their pull's :func:`extract_return_operands`."""
    net_income = col("income.net_income")
    return_ratios = operands.select(
        *PULL_KEY,
        decimal_ratio(net_income, col("balance.total_equity")).alias("roe"),
        decimal_ratio(net_income, col("balance.total_assets")).alias("roa"),
    )
    return skew_safe_left_join(ratios.drop("roe", "roa"), return_ratios, PULL_KEY)


def find_changed_ratios(
    stored: DataFrame, incoming: DataFrame, operands: DataFrame
) -> DataFrame:
    """Return new ``incoming`` ratio rows, plus ``stored`` rows whose ROE or ROA has changed.

    Stored rows without a ``response_id`` keep their existing values.
    """
    return_ratios = struct("roe", "roa")
    existing = stored.filter(isnotnull("response_id")).withColumn(
        "stored_returns", return_ratios
    )
    candidates = union_by_name(
        [existing, incoming.join(existing, "response_id", "left_anti")]
    )
    changed = with_return_ratios(candidates, operands).filter(
        ~return_ratios.eqNullSafe(col("stored_returns"))
    )
    return changed.drop("stored_returns")


def count_fallback_usage(responses: DataFrame) -> DataFrame:
    """Count how often each column with two JSON keys falls back to the second key.

    Only the first record of each response is counted.
    """

    def build_fallback_map(endpoint: Endpoint) -> Column:
        fallback_fields = {
            column: keys for column, keys in endpoint.fields.items() if len(keys) > 1
        }
        types = {
            keys[0]: endpoint.table.schema[c].dataType
            for c, keys in fallback_fields.items()
        }

        def flag_fallbacks(record: Column) -> Column:
            primary_values = (
                nullif(record["typed"][k], lit(_empty_value(t)))
                for k, t in types.items()
            )
            flags = map_from_arrays(
                lit(list(fallback_fields)), array(*map(isnull, primary_values))
            )
            return when(record.isNotNull(), flags)

        first_flags = get(
            transform(decode_records("body", types, first_only=True), flag_fallbacks), 0
        )
        return when(col("endpoint") == endpoint.name, first_flags)

    fallback_flags = explode(
        coalesce(*map(build_fallback_map, (PROFILE, BALANCE, CASHFLOW)))
    )
    return (
        responses.filter(is_http_ok())
        .select("response_id", fallback_flags.alias("column_name", "falls_back"))
        .distinct()
        .groupBy("column_name")
        .agg(count("*").alias("records"), count_if("falls_back").alias("fallbacks"))
    )


def coalesce_keys(
    typed_record: Column, keys: Sequence[str], data_type: DataType
) -> Column:
    """Return the first non-empty typed value among a record's alternative keys."""
    return first_truthy(
        *(typed_record[key] for key in keys), blank=_empty_value(data_type)
    )


def _empty_value(data_type: DataType) -> int | str:
    return "" if isinstance(data_type, StringType) else 0


@built_once
def _endpoint_records(endpoint: Endpoint, audit: bool) -> Column:
    types = {field.name: field.dataType for field in endpoint.table.schema}
    limits = endpoint.table.limits
    key_to_column = {
        key: column for column, keys in endpoint.fields.items() for key in keys
    }

    def build_row(record: Column) -> Column:
        raw, typed = record["raw"], record["typed"]
        row = {
            c: coalesce_keys(typed, keys, types[c])
            for c, keys in endpoint.fields.items()
        }
        for column in row.keys() & limits.keys():
            row[column] = when(length(row[column]) <= limits[column], row[column])
        if audit:
            reasons = (
                violation_reason(
                    raw[key], typed[key], types[column], limits.get(column)
                )
                for key, column in key_to_column.items()
            )
            reasons_by_key = map_from_arrays(lit(list(key_to_column)), array(*reasons))
            row["violations"] = map_filter(
                reasons_by_key, lambda _, reason: reason.isNotNull()
            )
        return when(record.isNotNull(), struct(*(v.alias(c) for c, v in row.items())))

    key_types = {key: types[column] for key, column in key_to_column.items()}
    records = transform(
        decode_records("body", key_types, not endpoint.per_period), build_row
    )
    return when((col("endpoint") == endpoint.name) & is_http_ok(), records)


def _explode_records(
    decoded: DataFrame, lineage_cols: Sequence[str], records: Column
) -> DataFrame:
    exploded = decoded.select(
        *lineage_cols, posexplode(records).alias("index", "record")
    )
    return exploded.filter("record IS NOT NULL").selectExpr(
        "*", "index + 1 AS record_pos"
    )
