"""All documents in this module, including their PII and credentials, are synthetic test data."""

from collections import Counter
from hashlib import sha1
from itertools import groupby
from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS_SCHEMA, apply_random_edits, make_df, random_text
from worthline.llm import mixing
from worthline.llm.bpe import decode
from worthline.llm.vocabulary import Vocabulary
from worthline.session import materialize_to_scratch


def test_each_stage_processes_previous_stage_output(spark):
    rng = Random(1)
    texts = {n: random_text(rng, 120) for n in range(100)}
    expected_texts = dict(texts)
    texts |= {
        0: f"Home | About | Contact\n{texts[0]}",
        1: f"{texts[1]} Write to jo.doe@example.org today.",
        5: f'{texts[5]} Set token = "{sha1(b"made up").hexdigest()}" first.',
        100: "BUY!! " * 50,
        101: None,
        102: texts[2],
        103: apply_random_edits(rng, texts[3], 1),
    }
    expected_texts[1] += " Write to [EMAIL] today."
    expected_texts[5] += ' Set token = "[SECRET]" first.'
    rows = [
        (n, text, None, "web" if n >= 10 else None, None, 0)
        for n, text in texts.items()
    ]
    docs = make_df(spark, rows + rows[4:5], f"{DOCUMENTS_SCHEMA}, kept int")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_to_scratch(stage(spark, docs, ""))
        assert docs.schema == make_df(spark, [], DOCUMENTS_SCHEMA).schema
        outputs[name] = docs.collect()
        assert all(row.n_chars == len(row.text) for row in outputs[name])

    assert {row.doc_id for row in outputs["quality_rules"]} == set(texts) - {100, 101}
    assert sorted(row.doc_id for row in outputs["jaccard_join"]) == list(range(100))
    assert {row.doc_id: row.text for row in outputs["pii"]} == expected_texts
    source_counts = Counter(row.source for row in outputs["source_mixing"])
    assert 38 <= source_counts[None] <= 42 and 58 <= source_counts["web"] <= 62

    round_trip_rows = decode(
        corpus_pipeline.encode(spark, docs, ""), Vocabulary.read()
    ).collect()
    decoded = Counter(
        (row.doc_id, bytes(row.decoded).decode()) for row in round_trip_rows
    )
    assert decoded == Counter(
        (row.doc_id, row.text) for row in outputs["source_mixing"]
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        tokens.columns == ["doc_id", "token_ids", "n_tokens", "position"]
        and tokens.isEmpty()
    )


def test_encoding_preserves_interleaved_source_order(spark, many_partitions):
    rows = [
        (n, "a " * 16_000, None, "rare" if n < 10 else "web", None) for n in range(60)
    ]
    docs = make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(5)
    mixed = materialize_to_scratch(corpus_pipeline.mix(spark, docs, ""))
    tokens = corpus_pipeline.encode(spark, mixed, "").select("position", "doc_id")
    order = [doc_id for _, doc_id in sorted(tokens.collect())]
    expected = mixing.sort_for_training(mixing.mix_sources(docs)).select("doc_id")
    assert order == [row.doc_id for row in expected.collect()]
    assert order.count(0) > 1 and len(list(groupby(n < 10 for n in order))) > 6


def test_deduplication_jaccard_threshold_is_inclusive_at_80_percent(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    texts = [
        make_text("a", 100),
        make_text("a", 80),
        make_text("b", 100),
        make_text("b", 79),
    ]
    docs = make_df(
        spark, [(*row, None, None, None) for row in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    deduplicated = corpus_pipeline.deduplicate(spark, docs, "").collect()
    assert sorted(row.doc_id for row in deduplicated) == [0, 2, 3]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Return documents with nulls, duplicate rows and texts, a long text and column collisions."""
    rng = Random(2)
    a, b, c, long_text = (random_text(rng, size) for size in (60, 60, 60, 30_000))
    texts = [
        (1, a),
        (1, a),
        (2, b),
        (None, c),
        (3, None),
        (4, ""),
        (5, long_text),
        (6, b),
    ]
    colliding_cols = "kept clean_text component_id count redacted_text weight token_ids n_tokens".split()
    rows = [(*row, None, None, None, *colliding_cols) for row in texts]
    return make_df(
        spark,
        rows,
        ", ".join([DOCUMENTS_SCHEMA, *(f"{name} string" for name in colliding_cols)]),
    )


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_rules", [None, 1, 1, 2, 5, 6]),
        ("jaccard_join", [None, 1, 2, 3, 4, 5]),
        ("pii", [None, 1, 1, 2, 3, 4, 5, 6]),
        ("source_mixing", [None, 1, 1, 2, 3, 4, 5, 6]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, odd_docs, name, kept_ids):
    texts = {row.doc_id: row.text for row in odd_docs.collect()}
    result = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, "")
    assert tuple(result.columns) == corpus_pipeline.COLUMNS
    actual = Counter((row.doc_id, row.text) for row in result.collect())
    assert actual == Counter((doc_id, texts[doc_id]) for doc_id in kept_ids)


def test_encodes_all_edge_case_rows(spark, odd_docs):
    rows = decode(
        corpus_pipeline.encode(spark, odd_docs, ""), Vocabulary.read()
    ).collect()
    assert all(row.n_tokens == len(row.token_ids) for row in rows)
    decoded = Counter((row.doc_id, bytes(row.decoded).decode()) for row in rows)
    assert decoded == Counter(
        (row.doc_id, row.text or "") for row in odd_docs.collect()
    )


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    started_stages = []
    conditions = {"first": "doc_id > 0", "second": "raise_error('stopped') IS NULL"}

    def make_stage(name):
        def filter_docs(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(conditions[name])

        return name, filter_docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, conditions)))
    make_df(spark, [(n, "") for n in range(3)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    argv = ["--input", str(tmp_path), "--output", str(tmp_path / "out")]
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(argv)
    conditions["second"] = "doc_id < 2"
    corpus_pipeline.main(argv)
    assert started_stages == ["first", "second", "second"]
    assert spark.read.parquet(str(tmp_path / "out" / "2_second")).collect() == [(1, "")]
    with pytest.raises(ValueError, match="another input"):
        corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path / "elsewhere"), str(tmp_path / "out")
        )
