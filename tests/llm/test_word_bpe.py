import os
import weakref
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.corpus import TEXTS_SCHEMA, make_df, get_physical_plan, random_text
from worthline.llm import word_bpe
from worthline.llm.frames import read_table
from worthline.llm.queries import word_token_round_trip
from worthline.llm.word_bpe import (
    DEFAULT_FILE,
    MergeTable,
    WordTokenizer,
    decode,
    encode,
    merge_symbols,
)

# Contractions, whitespace variants, characters that compose or change length when normalized,
# and special tokens.
EDGE_CASE_FRAGMENTS = [
    *(
        "a",
        "Re",
        "'",
        "'S",
        "'ll",
        " ",
        "\n",
        "\x0b",
        "\xa0",
        "\x1c",
        "\x85",
        " ",
        "\x00",
    ),
    *("7", "½", "!", "e", "́", "̣", "İ", "ΑΣ", "ẞ", "語", "😀", "ᄀ", "ᅡ"),
    *(
        "\U00010d50",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|",
        ">",
        "</w>",
        "aaaaaaaaa",
    ),
]


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer.read()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


def reference_round_trip(reference_tokenizer, text):
    ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, reference_tokenizer.decode(ids, skip_special_tokens=False)


def round_trip(spark, tokenizer, texts):
    encoded_df = encode(make_df(spark, list(enumerate(texts))), tokenizer)
    rows = decode(encoded_df, tokenizer).toArrow().sort_by("doc_id").to_pylist()
    return [(row["token_ids"], row["decoded"]) for row in rows]


def test_priority_queue_merge_matches_brute_force():
    def merge_brute_force(symbols, merges):
        while candidates := [
            (merges[p], i) for i, p in enumerate(pairwise(symbols)) if p in merges
        ]:
            (_, merged), position = min(candidates)
            symbols = [*symbols[:position], merged, *symbols[position + 2 :]]
        return symbols

    rng = Random(1)
    for size in range(400):
        pairs = {(rng.randrange(n), rng.randrange(n)): n for n in range(2, 14)}
        ranks = rng.sample(range(len(pairs)), len(pairs))
        merges = {
            pair: (rank, merged) for (pair, merged), rank in zip(pairs.items(), ranks)
        }
        symbols = rng.choices(range(3), k=size % 40)
        ranked_merges = [
            (*pair, pairs[pair]) for pair in sorted(merges, key=merges.get)
        ]
        assert merge_symbols(
            symbols, MergeTable.of(ranked_merges, 14)
        ) == merge_brute_force(symbols, merges)


def test_edge_case_texts_match_reference_tokenizer(spark, tokenizer, library):
    rng = Random(2)
    texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n % 60)) for n in range(2_000)]
    assert round_trip(spark, tokenizer, texts) == [
        reference_round_trip(library, text) for text in texts
    ]


def test_long_texts_and_words_match_reference_tokenizer(spark, tokenizer, library):
    texts = [
        random_text(Random(3), 100_000),
        "ab" * 150_000,
        "1,語" * 30_000,
        " " * 1_000_000 + "z",
    ]
    assert round_trip(spark, tokenizer, texts) == [
        reference_round_trip(library, text) for text in texts
    ]


def test_fused_round_trip_matches_separate_encode_and_decode(spark, tokenizer):
    texts = [
        None,
        "",
        " ",
        "ab" * 50_000,
        "".join(EDGE_CASE_FRAGMENTS),
        *EDGE_CASE_FRAGMENTS,
    ]
    docs_df = make_df(
        spark, [(None, text, 0) for text in texts], f"{TEXTS_SCHEMA}, decoded int"
    ).coalesce(1)
    fused_df = word_bpe.round_trip(docs_df, tokenizer)
    assert "EvalPython" not in get_physical_plan(fused_df)
    unfused_df = decode(encode(docs_df, tokenizer), tokenizer)
    assert fused_df.collect() == unfused_df.select(fused_df.columns).collect()
    assert word_bpe.round_trip(docs_df.limit(0), tokenizer).collect() == []


def test_word_cache_is_garbage_collected_with_tokenizer():
    temp_tokenizer = WordTokenizer.read()
    temp_tokenizer.encode_text(b"Some words")
    cache_ref = weakref.ref(temp_tokenizer._runs)
    del temp_tokenizer
    assert cache_ref() is None


def test_cache_eviction_does_not_change_token_ids(library, monkeypatch):
    monkeypatch.setattr(word_bpe, "_REMEMBERED", 5)
    text = random_text(Random(4), 500)
    small_cache_tokenizer = WordTokenizer.read()
    assert (
        small_cache_tokenizer.encode_text(text.encode()).tolist()
        == reference_round_trip(library, text)[0]
    )
    assert len(small_cache_tokenizer._runs) <= 5


def test_word_is_merged_once_across_case_and_punctuation_variants(library, monkeypatch):
    def merge_symbols_spy(symbols, merges):
        merge_calls.append(symbols)
        return merge_symbols(symbols, merges)

    merge_calls = []
    text = "Unheardof (unheardof) UNHEARDOF, unheardof unheardof."
    monkeypatch.setattr(word_bpe, "merge_symbols", merge_symbols_spy)
    assert (
        WordTokenizer.read().encode_text(text.encode()).tolist()
        == reference_round_trip(library, text)[0]
    )
    assert len(merge_calls) == 1


def test_encode_handles_edge_case_rows_and_columns(spark, tokenizer, library):
    rows = [
        (1, b"One two"),
        (1, b"One two"),
        (None, b"cut \xe2\x82"),
        (2, None),
        (3, b""),
    ]
    ddl = "doc_id long, text binary, token_ids int, `a.b` int"
    docs_df = make_df(spark, [(*row, 0, 7) for row in rows], ddl)
    encoded_df = encode(
        docs_df.withColumn("text", col("text").cast("string")), tokenizer
    )
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert list(map(tuple, encoded_df.collect())) == [
        (
            doc_id,
            7,
            reference_round_trip(library, (text or b"").decode(errors="replace"))[0],
        )
        for doc_id, text in rows
    ]
    assert (
        decode(encode(make_df(spark, [], TEXTS_SCHEMA), tokenizer), tokenizer).collect()
        == []
    )


def test_decode_skips_unknown_ids_and_optionally_restores_words(
    spark, tokenizer, library
):
    ids, spaced_text = reference_round_trip(library, "Unheardof words")
    id_lists = [[-1, *ids, None, 10**6], None, [], [10**6], ids]
    encoded_df = make_df(
        spark,
        [(id_list, 0) for id_list in id_lists],
        "token_ids array<int>, decoded int",
    )
    for as_words, text in ((False, spaced_text), (True, "unheardof words")):
        decoded_rows = decode(encoded_df.coalesce(1), tokenizer, as_words).collect()
        assert [row.decoded for row in decoded_rows] == [text, None, "", "", text]


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="plain BPE"):
        WordTokenizer.read(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_report_hashes_token_ids_and_decoded_text(spark, data_dir, library):
    input_dir = data_dir / "sf0.01"
    expected = []
    for row in read_table(spark, input_dir, "documents").collect():
        ids, decoded = reference_round_trip(library, row.text)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert sorted(word_token_round_trip(spark, input_dir).collect()) == sorted(expected)
