"""Classify raw provider responses and profile their JSON bodies.

A response may be delivered more than once. Rows are deduplicated on ``response_id`` after the body
has been parsed, to avoid shuffling the bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    nullif,
    posexplode,
    substring,
    transform_values,
    when,
    zeroifnull,
)

from worthline.functions.conditions import first_matching_label
from worthline.functions.json_values import decode_json, is_empty_body, json_type
from worthline.functions.text import redact_api_keys
from worthline.operators.joins import skew_safe_left_join
from worthline.operators.rows import (
    keep_last,
    repartition_small_scan,
    with_columns_evaluated_once,
)
from worthline.schemas.bronze import API_RUN_LOG
from worthline.session import checkpoint


def is_http_ok() -> Column:
    """Check for HTTP 200 with no error. Only these responses' bodies are trusted."""
    return isnull("error") & (col("status") == 200)


def response_outcome() -> Column:
    """Classify a response as ``error``, ``failed``, ``empty`` or ``success``.

    A success may still be unusable: plain text and error objects are also returned with HTTP 200.
    """
    return first_matching_label(
        {
            "error": isnotnull("error"),
            "failed": ~col("status").eqNullSafe(200),
            "empty": is_empty_body(col("body")),
        }
    ).otherwise("success")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome``, ``has_record`` and ``record_count``, then drop the body and deduplicate."""
    classified = with_columns_evaluated_once(
        responses, elements=_json_array_elements()
    ).withColumns(
        {
            "outcome": response_outcome(),
            "has_record": get("elements", 0).isNotNull(),
            "record_count": _record_count(col("elements")),
        }
    )
    return classified.drop("body", "elements").dropDuplicates(["response_id"])


def fullest_answers(responses: DataFrame) -> DataFrame:
    """Keep the response with the most records per ticker and endpoint, breaking ties by recency.

    Bodies are read once, and partial aggregation limits each task's output to one row per key.
    """
    order_by = ["_records", "run_ts", "response_id"]
    with_counts = responses.withColumn(
        "_records", _record_count(_json_array_elements())
    )
    return keep_last(with_counts, ["ticker", "endpoint"], order_by).drop("_records")


def mask_api_keys(responses: DataFrame) -> DataFrame:
    """Mask API keys in URLs and errors. Bodies are left unchanged."""
    return responses.withColumns(
        {name: redact_api_keys(name) for name in ("url", "error")}
    )


def log_entries(decoded: DataFrame) -> DataFrame:
    """Add the request log columns, except ``log_id``, to classified responses."""
    limits = API_RUN_LOG.limits
    error_message = coalesce("error", nullif("outcome", lit("success")))
    return mask_api_keys(decoded).withColumns(
        {
            "endpoint_name": col("endpoint"),
            "request_url": substring("url", 1, limits["request_url"]),
            "http_status_code": col("status"),
            "success_flag": col("outcome") == "success",
            "error_message": substring(error_message, 1, limits["error_message"]),
        }
    )


def profile_json_keys(responses: DataFrame) -> DataFrame:
    """Count records by endpoint, top-level JSON key and JSON type.

    ``is_new`` flags schema drift: a key or type first seen after the endpoint's first day of data.
    """
    records = repartition_small_scan(responses.filter(is_http_ok())).select(
        "response_id",
        "endpoint",
        "fetch_date",
        posexplode(decode_json("body", "array<map<string,variant>>")).alias(
            "index", "record"
        ),
    )
    field_types = map_entries(
        transform_values("record", lambda _, value: json_type(value))
    )
    record_schemas = (
        records.filter(isnotnull("record")).withColumn("record", field_types).distinct()
    )
    # Append a null sentinel field to each record to get the total record count in the same pass.
    field = inline(array_append("record", None)).alias("json_key", "json_type")
    key_occurrences = record_schemas.select("endpoint", "fetch_date", field)
    counts = checkpoint(
        key_occurrences.groupBy("endpoint", "json_key", "json_type").agg(
            count("*").alias("records"),
            F.min("fetch_date").alias("first_seen"),
            F.max("fetch_date").alias("last_seen"),
        )
    )
    totals = counts.filter(isnull("json_key")).select(
        "endpoint",
        col("records").alias("all_records"),
        col("first_seen").alias("first_day"),
    )
    return skew_safe_left_join(
        counts.filter(isnotnull("json_key")), totals, ["endpoint"]
    ).select(
        "endpoint",
        "json_key",
        "json_type",
        "records",
        (col("records") / col("all_records")).alias("record_share"),
        "first_seen",
        "last_seen",
        (col("first_seen") > col("first_day")).alias("is_new"),
    )


def _json_array_elements() -> Column:
    """Parse an HTTP 200 body as a JSON array. Elements that aren't objects become null."""
    return when(is_http_ok(), decode_json("body", "array<struct<_ int>>"))


def _record_count(elements: Column) -> Column:
    return zeroifnull(array_size(array_compact(elements)))
