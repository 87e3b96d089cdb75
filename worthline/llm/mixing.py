"""Temperature-based source mixing: weights are token shares raised to a power and normalised.

An exponent of 1 keeps the natural proportions and 0 weights all sources equally. Each source's
token budget is then filled with blocks of its documents, in a different order for each epoch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from worthline.operators.joins import skew_safe_left_join
from worthline.operators.ordering import with_sums_before
from worthline.operators.rows import quoted
from worthline.session import materialize_to_scratch

_BISECTION_STEPS = 50
_BLOCK_KEY = ["origin", "block"]


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for a source mixture.

    The weights are flattened until their entropy is ``entropy_share`` times that of uniform weights,
    subject to no source being read more than ``max_epochs`` times. ``token_budget`` defaults to the
    corpus size. Token counts come from ``token_column`` if it is set, and are word counts otherwise.
    """

    entropy_share: float = 0.98
    max_epochs: float = 4.0
    token_budget: int | None = None
    block_tokens: int = 2**16
    token_column: str | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (self.max_epochs, self.block_tokens, self.token_budget)
        if not 0 <= self.entropy_share <= 1 or any(
            n is not None and n <= 0 for n in sizes
        ):
            raise ValueError(
                "the entropy share must be from 0 to 1, and all sizes positive"
            )

    def tokens(self) -> Column:
        """Return a document's token count, plus one for the trailing separator."""
        word_count = regexp_count("text", lit(r"\S+"))
        token_count = col(self.token_column) if self.token_column else word_count
        return greatest(token_count, lit(0)).cast("long") + 1

    def lot(self) -> Column:
        """Return the sampling key, a hash that sets a document's block and its order within it."""
        doc_key = coalesce(col("doc_id").cast("string"), col("text"))
        return xxhash64(lit(self.seed), doc_key)


def choose_exponent(sources_by_size: Mapping[int, int], config: MixtureConfig) -> float:
    """Find the exponent by bisection, given the number of sources of each size in tokens."""
    if not sources_by_size:
        return 1.0
    total_tokens = sum(size * n for size, n in sources_by_size.items())
    budget = config.token_budget or total_tokens
    min_size = min(sources_by_size)
    if budget > config.max_epochs * total_tokens:
        raise ValueError(
            f"{config.max_epochs} epochs of {total_tokens} tokens can't fill {budget}"
        )
    target_entropy = config.entropy_share * math.log(sum(sources_by_size.values()))

    def meets_entropy_target(exponent: float) -> bool:
        norm = _normalising_constant(sources_by_size, exponent)
        weights = ((size**exponent / norm, n) for size, n in sources_by_size.items())
        return (
            -math.fsum(n * weight * math.log(weight) for weight, n in weights)
            >= target_entropy
        )

    def within_epoch_limit(exponent: float) -> bool:
        weight = min_size**exponent / _normalising_constant(sources_by_size, exponent)
        return budget * weight <= config.max_epochs * min_size

    return max(
        _bisect_boundary(meets_entropy_target, 0.0, 1.0),
        _bisect_boundary(within_epoch_limit, 1.0, 0.0),
    )


def compute_source_budgets(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return each ``source`` with ``tokens``, ``exponent``, ``weight`` and ``budget``."""
    budgets, _ = _compute_budgets(_assign_sampling_keys(docs, config), config)
    return budgets.select("origin.source", "tokens", "exponent", "weight", "budget")


def mix_sources(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Sample each source up to its budget, returning one row per sampled document and ``epoch``.

    Also adds or replaces ``n_tokens``, the source's ``weight``, the document's ``block``, and the
    block's ``position`` (0 to 1) within its source's budget. Sorting by position interleaves the
    sources in proportion to their weights. A source exceeds its budget by less than one document.

    Null is treated as a regular source, and a null or empty text counts as one token. Rows with the
    same id, or with a null id and the same text, are sampled together as one document. Other columns
    are preserved, empty input gives empty output, and partitioning doesn't affect the result.

    Sources of equal size get equal weights. Texts are never truncated: one longer than a block
    enlarges that block, and one longer than the remaining budget is still included in full.
    """
    sampling_keys = materialize_to_scratch(_assign_sampling_keys(docs, config))
    budgets, n_sources = _compute_budgets(sampling_keys, config)

    def assign_blocks(df: DataFrame) -> DataFrame:
        with_budgets = skew_safe_left_join(df, budgets, ["origin"], n_sources)
        n_blocks = ceil(col("tokens") / config.block_tokens)
        return with_budgets.withColumn("block", pmod("lot", n_blocks))

    added_columns = ("n_tokens", "weight", "block", "epoch", "position")
    passthrough_columns = map(quoted, docs.drop(*added_columns).columns)
    rows = assign_blocks(
        _assign_sampling_keys(docs, config, struct(*passthrough_columns).alias("row"))
    )
    return (
        skew_safe_left_join(
            rows, _plan_block_epochs(assign_blocks(sampling_keys), config), _BLOCK_KEY
        )
        .select("*", inline("visits"))
        .filter(isnull("last_lot") | (col("lot") <= col("last_lot")))
        .select("row.*", *added_columns)
    )


def sort_for_training(mixed: DataFrame) -> DataFrame:
    """Sort a mixture by position and source, with a new pseudorandom order in each block per epoch."""
    return mixed.orderBy("position", "source", xxhash64("doc_id", "text", "epoch"))


def _assign_sampling_keys(
    docs: DataFrame, config: MixtureConfig, *extra_columns: Column
) -> DataFrame:
    # Wrapping the source in a struct makes joins on it null-safe.
    source_key = struct(col("source").alias("source")).alias("origin")
    return docs.select(
        source_key,
        config.lot().alias("lot"),
        config.tokens().alias("n_tokens"),
        *extra_columns,
    )


def _compute_budgets(
    sampling_keys: DataFrame, config: MixtureConfig
) -> tuple[DataFrame, int]:
    """Return each source's weight and token budget, and the number of sources.

    Only distinct source sizes are collected to the driver; T tokens give fewer than sqrt(2T) of them.
    """
    sources = materialize_to_scratch(
        sampling_keys.groupBy("origin").agg(F.sum("n_tokens").alias("tokens"))
    )
    sources_by_size = dict(sources.groupBy("tokens").count().collect())
    exponent = choose_exponent(sources_by_size, config)
    total_budget = config.token_budget or sum(
        size * n for size, n in sources_by_size.items()
    )
    weight = try_divide(
        F.pow("tokens", exponent), lit(_normalising_constant(sources_by_size, exponent))
    )
    budget = F.round(weight * total_budget).cast("long")
    budgets = sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "budget": budget}
    )
    return budgets, sum(sources_by_size.values())


def _plan_block_epochs(sampling_keys: DataFrame, config: MixtureConfig) -> DataFrame:
    """List the epochs that sample each block, with a ``last_lot`` cutoff where the budget runs out."""
    epochs = sequence(lit(0), floor(col("budget") / col("tokens")).cast("int"))
    block_epochs = (
        sampling_keys.groupBy(*_BLOCK_KEY, "tokens", "budget")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("epoch", explode(epochs))
        .withColumn("turn", xxhash64(lit(config.seed), "epoch", *_BLOCK_KEY))
    )
    sort_keys = ["origin", "epoch", "turn", "block"]
    sampled_blocks = materialize_to_scratch(
        with_sums_before(block_epochs, sort_keys, col("size"), {"spent": ["origin"]})
        .withColumn("left", col("budget") - col("spent"))
        .filter(col("left") > 0)
        .select(
            *_BLOCK_KEY,
            "epoch",
            "size",
            "left",
            try_divide("spent", "budget").alias("position"),
        )
    )
    partial_blocks = sampled_blocks.filter(col("left") < col("size")).select(
        *_BLOCK_KEY, "epoch", "left"
    )
    cumulative_tokens = F.sum("n_tokens").over(
        Window.partitionBy(*_BLOCK_KEY).orderBy("lot")
    )
    cutoffs = (
        sampling_keys.select(*_BLOCK_KEY, "lot", "n_tokens")
        .join(partial_blocks, _BLOCK_KEY)
        .groupBy(*partial_blocks.columns, "lot")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("spent", cumulative_tokens)
        .filter(col("spent") >= col("left"))
        .groupBy(*_BLOCK_KEY, "epoch")
        .agg(F.min("lot").alias("last_lot"))
    )
    schedule = collect_list(struct("epoch", "position", "last_lot")).alias("visits")
    return (
        sampled_blocks.join(cutoffs, [*_BLOCK_KEY, "epoch"], "left")
        .groupBy(*_BLOCK_KEY)
        .agg(schedule)
    )


def _normalising_constant(sources_by_size: Mapping[int, int], exponent: float) -> float:
    return math.fsum(n * size**exponent for size, n in sources_by_size.items())


def _bisect_boundary(
    predicate: Callable[[float], bool], start: float, end: float
) -> float:
    """Find the furthest point from ``start`` towards ``end`` where a monotonic predicate holds."""
    if predicate(end):
        return end
    for _ in range(_BISECTION_STEPS):
        midpoint = (start + end) / 2
        start, end = (midpoint, end) if predicate(midpoint) else (start, midpoint)
    return start
