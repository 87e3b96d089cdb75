import struct
from hashlib import sha256
from random import Random

import pytest
import tiktoken

from tests.llm.corpus import TEXTS_SCHEMA, make_df, random_text
from worthline.llm.bpe import ChunkingConfig, decode, encode
from worthline.llm.frames import read_table
from worthline.llm.queries import token_round_trip
from worthline.llm.vocabulary import SPLIT_PATTERN, Codec, Vocabulary, merge

# Includes contractions, whitespace variants and a letter defined only in recent Unicode versions.
EDGE_CASE_FRAGMENTS = [
    *(
        "a",
        "re",
        "ll",
        "'",
        "'s",
        "'re",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "\x1c",
        "\x85",
        "7",
    ),
    *(
        "!",
        "é",
        "語",
        "😀",
        "́",
        "\U00010d50",
        "<|endoftext|>",
        "aaaaaaaaaaaaaaaaaaaaaaaaa",
    ),
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


@pytest.fixture(scope="module")
def whole(vocabulary):
    """Return a reference tiktoken encoder that encodes a text without chunking."""
    return tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    ).encode_ordinary


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(7, 7), ChunkingConfig(16, 12), ChunkingConfig(40, 1)]
)
def test_chunked_encoding_matches_unchunked_encoding(
    spark, vocabulary, whole, chunking
):
    rng = Random(chunking.stride)
    texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n % 150)) for n in range(600)]
    encoded = encode(make_df(spark, list(enumerate(texts))), vocabulary, chunking)
    rows = sorted(decode(encoded, vocabulary).collect())
    assert [row.token_ids for row in rows] == list(map(whole, texts))
    assert [bytes(row.decoded) for row in rows] == [text.encode() for text in texts]


def test_heap_merge_matches_tiktoken(vocabulary, whole):
    rng, ranks = Random(1), vocabulary.ranks()
    for alphabet in ("a", "ab", "etaoin", "äß語e"):
        for size in (1, 2, 3, 50, 700):
            word = "".join(rng.choices(alphabet, k=size))
            assert merge(word.encode(), ranks) == whole(word)


def test_round_trip_preserves_very_long_texts_and_pre_tokens(spark, vocabulary, whole):
    texts = [
        random_text(Random(2), 200_000),
        "x " + "ab" * 60_000 + " y",
        " " * 1_100_000 + "z",
    ]
    encoded = encode(make_df(spark, list(enumerate(texts))), vocabulary)
    rows = decode(encoded, vocabulary).toArrow().sort_by("doc_id")
    assert rows["decoded"].to_pylist() == [text.encode() for text in texts]
    assert rows["token_ids"][0].as_py() == whole(texts[0])


@pytest.mark.parametrize("size", [60_000, 70_000])
def test_long_character_runs_do_not_affect_adjacent_tokens(vocabulary, whole, size):
    codec = Codec(vocabulary)
    for char in ("a", "7", " ", "\n", "\xa0", "\x1c"):
        for suffix in ("\u088f's the", ""):
            text = f"it's {char * size}{suffix}"
            assert codec.encode(text).tolist() == whole(text), (char, suffix)


def test_handles_edge_case_rows_and_column_name_collisions(
    spark, vocabulary, whole, many_partitions
):
    text_a = "one two three four five six"
    text_b = "seven eight nine ten eleven"
    rows = [
        (1, text_a),
        (1, text_a),
        (1, text_b),
        (2, text_a),
        (None, text_a),
        (3, None),
        (4, ""),
    ]
    docs = make_df(
        spark,
        [(*row, 0, 0) for row in rows],
        f"{TEXTS_SCHEMA}, token_ids int, chunk int",
    )
    encoded = encode(docs, vocabulary, ChunkingConfig(12, 12)).collect()
    expected = [(doc_id, whole(text or "")) for doc_id, text in rows]
    assert sorted(map(tuple, encoded), key=repr) == sorted(expected, key=repr)
    assert encode(docs.limit(0), vocabulary).collect() == []


def test_decode_preserves_incomplete_utf8_sequences(spark, vocabulary):
    lead_byte_id = vocabulary.ranks()[b"\xc3"]
    ids_df = make_df(spark, [([lead_byte_id],), ([],), (None,)], "token_ids array<int>")
    assert [row.decoded for row in decode(ids_df, vocabulary).collect()] == [
        b"\xc3",
        b"",
        None,
    ]


def test_report_contains_token_id_and_text_digests(spark, data_dir, whole):
    sf_dir = data_dir / "sf0.01"
    texts = dict(
        read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    )
    report = token_round_trip(spark, sf_dir).collect()
    assert len(report) == len(texts)
    for doc_id, n_tokens, ids_digest, text_digest in report:
        ids = whole(texts[doc_id])
        assert ids_digest == sha256(struct.pack(f"<{n_tokens}I", *ids)).hexdigest()
        assert text_digest == sha256(texts[doc_id].encode()).hexdigest()
