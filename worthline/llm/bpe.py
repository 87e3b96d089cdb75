"""Byte-level BPE over overlapping chunks, so that long texts are tokenized in parallel.

A chunk starts at an arbitrary character, so its first pre-tokens may be wrong. The pattern has no
lookbehind, though, so adjacent chunks agree from their first shared boundary onward. Texts are
split into pieces at these points (the ``seam`` column), which gives exactly the same token ids as
encoding the full text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    arrow_udf,
    coalesce,
    collect_list,
    count,
    explode,
    flatten,
    lag,
    lead,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    zeroifnull,
)

from worthline.llm.tasks import map_partitions, with_computed_columns
from worthline.llm.vocabulary import Codec, Vocabulary

_DOCUMENT_COLUMNS = ("doc_id", "digest", "copies")
# The end of a chunk can truncate its last pre-token and split a contraction just before it.
_UNSTABLE_TAIL_LENGTH = 2


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunks start every ``stride`` characters and extend ``overlap`` characters into the next."""

    stride: int = 32_768
    overlap: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.overlap <= self.stride:
            raise ValueError("the overlap must be positive and at most the stride")


def encode(
    docs: DataFrame, vocabulary: Vocabulary, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Tokenize documents, returning ``doc_id`` and ``token_ids`` for each row of ``docs``.

    Texts that fit in one chunk are encoded without a shuffle. If a pre-token spans an entire
    overlap, there is no split point and the adjacent chunks are merged into one piece. No special
    tokens are added. Null and empty texts yield no tokens. Null or duplicate ids and duplicate rows
    are encoded normally. Other columns are dropped, and empty input gives empty output.
    """
    texts_df = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    fits_one_chunk = length("text") <= chunking.stride
    pieces_df = _stitch_chunks(
        _pre_tokenise_chunks(texts_df.filter(~fits_one_chunk), vocabulary, chunking),
        chunking,
    )
    reassembled_df = (
        _encode_pieces(pieces_df.repartition(*_DOCUMENT_COLUMNS, "piece"), vocabulary)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(flatten(_collect_ordered("piece", "token_ids")).alias("token_ids"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("doc_id", "token_ids")
    )
    return _encode_pieces(texts_df.filter(fits_one_chunk), vocabulary).unionByName(
        reassembled_df
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` to raw bytes, adding or replacing the ``decoded`` column.

    Nulls are preserved, and an out-of-vocabulary id raises an error.
    """
    codec = Codec(vocabulary)

    @arrow_udf("binary")
    def decode_batch(token_id_lists: pa.Array) -> pa.Array:
        texts = (
            codec.decode(ids.values.to_numpy()) if ids.is_valid else None
            for ids in token_id_lists
        )
        return pa.array(texts, pa.binary())

    return encoded_df.withColumn("decoded", decode_batch("token_ids"))


def _pre_tokenise_chunks(
    texts_df: DataFrame, vocabulary: Vocabulary, chunking: ChunkingConfig
) -> DataFrame:
    """Distribute chunks across tasks and find the pre-token boundaries in both overlaps of each."""

    def split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            text = row["text"]
            digest = sha256(row["text"].encode()).digest()
            for chunk_index, start in enumerate(range(0, len(text), chunking.stride)):
                end = start + chunking.stride + chunking.overlap
                yield row["doc_id"], digest, chunk_index, text[start:end]

    def find_boundaries(chunks: pa.Array) -> Iterator[tuple]:
        pattern = regex.compile(vocabulary.pattern)
        for text in chunks.to_pylist():
            boundaries = [match.end() for match in pattern.finditer(text)][
                :-_UNSTABLE_TAIL_LENGTH
            ]
            tail = [
                end
                for end in boundaries
                if end >= chunking.stride and _is_safe_boundary(text, end)
            ]
            head = [end for end in boundaries if end < chunking.overlap]
            yield head, [end - chunking.stride for end in tail]

    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    chunks_df = (
        map_partitions(
            texts_df,
            f"doc_id {id_type}, digest binary, chunk int, text string",
            split_into_chunks,
            64,
        )
        .groupBy("doc_id", "digest", "chunk", "text")
        .agg(count("*").alias("copies"))
    )
    return with_computed_columns(
        chunks_df, "text", "head array<int>, tail array<int>", find_boundaries
    )


def _is_safe_boundary(text: str, boundary: int) -> bool:
    """Check whether the text can be split at ``boundary`` without changing its tokenization.

    Trailing whitespace in a piece would be grouped differently. Regex engines also disagree on the
    category of newer characters, so both adjacent characters must be assigned in Unicode 3.2.
    """
    categories = map(unicodedata.ucd_3_2_0.category, text[boundary - 1 : boundary + 1])
    return not text[boundary - 1].isspace() and "Cn" not in categories


def _stitch_chunks(chunks_df: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Trim each chunk to its split points, and merge adjacent chunks that share none."""
    doc_window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy("chunk")
    split_point = array_min(array_intersect(lag("tail").over(doc_window), "head"))
    start = zeroifnull("seam")
    end = chunking.stride + zeroifnull(lead("seam").over(doc_window))
    return (
        chunks_df.withColumn("seam", split_point)
        .withColumn("piece", count("seam").over(doc_window))
        .withColumn("text", substring("text", start + 1, end - start))
        .groupBy(*_DOCUMENT_COLUMNS, "piece")
        .agg(array_join(_collect_ordered("chunk", "text"), "").alias("text"))
    )


def _encode_pieces(pieces_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    codec = Codec(vocabulary)
    return with_computed_columns(
        pieces_df,
        "text",
        "token_ids array<int>",
        lambda texts: ((codec.encode(text),) for text in texts.to_pylist()),
        keep_source=False,
    )


def _collect_ordered(order_col: str, value_col: str) -> Column:
    """Collect a document's parts in order. The array is bounded by the size of that document's row."""
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]
