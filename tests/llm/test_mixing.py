import math
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, explode, lit, pmod, xxhash64

from tests.llm.corpus import TEXTS_SCHEMA, assert_native_plan, make_df
from worthline.llm.mixing import (
    MixtureConfig,
    choose_exponent,
    sort_for_training,
    mix_sources,
    compute_source_budgets,
)
from worthline.llm.queries import temperature_mix
from worthline.operators import joins

SOURCE_TEXTS_SCHEMA = f"{TEXTS_SCHEMA}, source string"
SOURCE_SIZES = (90_000, 9_000, 900, 100)


def weights(exponent):
    return [
        size**exponent / sum(other**exponent for other in SOURCE_SIZES)
        for size in SOURCE_SIZES
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(1)
    sources = ["web"] * 1_500 + ["books"] * 200 + [None] * 60
    rows = [
        (n, "word " * rng.randint(0, 40), source) for n, source in enumerate(sources)
    ]
    return make_df(spark, rows, SOURCE_TEXTS_SCHEMA)


def test_exponent_meets_entropy_target():
    exponent = choose_exponent(
        Counter(SOURCE_SIZES), MixtureConfig(entropy_share=0.8, max_epochs=1_000)
    )
    entropy = -sum(weight * math.log(weight) for weight in weights(exponent))
    assert entropy == pytest.approx(0.8 * math.log(4))


def test_max_epochs_overrides_entropy_target():
    exponent = choose_exponent(
        Counter(SOURCE_SIZES), MixtureConfig(entropy_share=1, max_epochs=3)
    )
    assert weights(exponent)[-1] * sum(SOURCE_SIZES) == pytest.approx(
        3 * SOURCE_SIZES[-1]
    )


def test_balanced_sources_are_not_reweighted():
    assert (
        choose_exponent({100: 3, 101: 1}, MixtureConfig())
        == choose_exponent({7: 1}, MixtureConfig())
        == 1
    )


def test_rejects_token_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="can't fill"):
        choose_exponent({100: 2}, MixtureConfig(max_epochs=2, token_budget=401))


def test_budgets_are_filled_by_permuted_blocks(docs, monkeypatch):
    config = MixtureConfig(entropy_share=0.8, block_tokens=200)
    budgets = {
        row.source: row for row in compute_source_budgets(docs, config).collect()
    }
    mixed = mix_sources(docs, config)
    assert_native_plan(mixed)
    rows = mixed.collect()
    assert sum(allocation.weight for allocation in budgets.values()) == pytest.approx(1)

    for source, allocation in budgets.items():
        source_rows = sorted(
            (row for row in rows if row.source == source), key=lambda row: row.position
        )
        assert 0 <= sum(row.n_tokens for row in source_rows) - allocation.budget <= 40
        epochs = allocation.budget / allocation.tokens
        assert set(Counter(row.doc_id for row in source_rows).values()) <= {
            int(epochs),
            int(epochs) + 1,
        }
        cumulative_tokens = 0
        blocks_by_epoch = defaultdict(list)
        for row in source_rows:
            if row.block not in blocks_by_epoch[row.epoch]:
                assert row.position == pytest.approx(
                    cumulative_tokens / allocation.budget
                )
                blocks_by_epoch[row.epoch].append(row.block)
            cumulative_tokens += row.n_tokens
        assert (
            blocks_by_epoch[0] != sorted(blocks_by_epoch[0])
            and blocks_by_epoch[0] != blocks_by_epoch[1]
        )
    assert budgets["web"].budget < budgets["web"].tokens < 30 * budgets[None].tokens
    assert budgets[None].budget > 2 * budgets[None].tokens

    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert Counter(mix_sources(docs.repartition(5), config).collect()) == Counter(rows)


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, None, "x"), (2, "", "x")]
    rows += [(3, "word " * 500_000, "x")]
    ddl = f"{SOURCE_TEXTS_SCHEMA}, epoch string, lot int, `a.b` int"
    edge_case_docs = make_df(spark, [(*row, "old", 7, 8) for row in rows], ddl)
    mixed = (
        mix_sources(edge_case_docs)
        .select("doc_id", "n_tokens", "epoch", "lot", "`a.b`")
        .orderBy("doc_id")
    )
    token_counts = [(None, 1), (1, 3), (1, 3), (2, 1), (3, 500_001)]
    assert [tuple(row) for row in mixed.collect()] == [
        (*pair, 0, 7, 8) for pair in token_counts
    ]
    assert mix_sources(edge_case_docs.limit(0)).collect() == []


def test_uses_precomputed_token_counts(spark):
    df = make_df(
        spark,
        [(1, "a", "x", 99), (2, "b", "y", None)],
        f"{SOURCE_TEXTS_SCHEMA}, size int",
    )
    budgets = compute_source_budgets(df, MixtureConfig(token_column="size")).select(
        "source", "tokens"
    )
    assert dict(budgets.collect()) == {"x": 100, "y": 1}


def test_mix_matches_sequential_sampling_up_to_each_source_budget(docs):
    config = MixtureConfig(entropy_share=0.8, block_tokens=200)
    budgets = compute_source_budgets(docs, config).collect()
    expected = []
    for allocation in budgets:
        block = pmod(
            config.lot(), lit(math.ceil(allocation.tokens / config.block_tokens))
        )
        block_sort_key = xxhash64(lit(config.seed), "epoch", "source", block)
        docs_by_epoch = (
            docs.filter(col("source").eqNullSafe(allocation.source))
            .withColumn("epoch", explode(lit(list(range(5)))))
            .select("epoch", block_sort_key, config.lot(), "doc_id", "text")
        )
        remaining_tokens = allocation.budget
        for epoch, _, _, doc_id, text in sorted(docs_by_epoch.collect()):
            expected += [(doc_id, epoch)] if remaining_tokens > 0 else []
            remaining_tokens -= len(text.split()) + 1

    ordered = sort_for_training(mix_sources(docs, config)).collect()
    assert sorted((row.doc_id, row.epoch) for row in ordered) == sorted(expected)
    assert [row.position for row in ordered] == sorted(row.position for row in ordered)


def test_report_downsamples_large_sources_and_upsamples_small_ones(spark, data_dir):
    report = temperature_mix(spark, data_dir / "sf0.01").collect()
    tokens_by_source = Counter()
    for row in report:
        tokens_by_source[row.source] += row.n_tokens
    doc_counts = Counter(row.doc_id for row in report)
    assert len(doc_counts) < 1_000 and max(doc_counts.values()) > 1
    shares = [count / tokens_by_source.total() for count in tokens_by_source.values()]
    assert -sum(share * math.log(share) for share in shares) > 0.999 * math.log(
        len(shares)
    )
