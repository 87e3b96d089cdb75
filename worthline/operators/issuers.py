"""Entity resolution that groups share classes and later listings by issuer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, lower

from worthline.functions.text import clean_text
from worthline.operators.components import connected_components
from worthline.operators.joins import skew_safe_left_join
from worthline.operators.universe import with_normalized_ticker
from worthline.session import checkpoint

LINK_COLUMNS = ("company_name", "website")


def group_by_issuer(profiles: DataFrame) -> DataFrame:
    """Map each ticker to its issuer: the smallest ticker transitively linked by name or website.

    Tickers that share a value are linked to the smallest of them rather than pairwise, so the
    number of edges never exceeds the number of attribute rows.
    """
    distinct_profiles = with_normalized_ticker(
        profiles.select("ticker", *LINK_COLUMNS).distinct()
    )
    normalized = checkpoint(
        distinct_profiles.withColumns({n: lower(clean_text(n)) for n in LINK_COLUMNS})
    )
    match_key = ["kind", "value"]
    attributes = normalized.unpivot("ticker", None, *match_key).filter(
        isnotnull("value")
    )
    shared_values = (
        attributes.groupBy(*match_key)
        .agg(F.min("ticker").alias("b"), F.max("ticker").alias("last"))
        .filter(col("b") != col("last"))
    )
    edges = skew_safe_left_join(attributes, shared_values, match_key).select(
        col("ticker").alias("a"), "b"
    )
    components = connected_components(edges).withColumnRenamed("node", "ticker")

    issuers = components.groupBy("component").agg(
        F.min("ticker").alias("issuer"), count("*").alias("issuer_size")
    )
    ticker_issuers = skew_safe_left_join(components, issuers, ["component"])
    return (
        normalized.select("ticker")
        .distinct()
        .join(ticker_issuers, "ticker", "left")
        .select(
            "ticker",
            coalesce("issuer", "ticker").alias("issuer"),
            coalesce("issuer_size", lit(1)).alias("issuer_size"),
        )
    )
