"""Word shingling and signatures for set similarity joins with prefix filtering."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from worthline.llm.tasks import map_partitions, with_computed_columns

_SKETCH_SLICES = 256
_NOISE_DEVIATIONS = 5
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size in ``words`` and the minimum Jaccard similarity ``percent`` for a match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )

    def shingles(self, text: str | None) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes in ascending order.

        Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter
        than the shingle size yields one shingle, and a text with no words yields none.
        """
        words = (text or "").encode().lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        count = max(1, len(words) - self.words + 1)
        hashes = word_hashes[:count]
        for offset in range(1, min(self.words, len(words))):
            hashes = (hashes ^ (hashes >> 32)) * _ODD_MULTIPLIER + word_hashes[
                offset : offset + count
            ]
        sorted_hashes = np.sort(hashes.view(np.int64))
        return np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two shingle sets meet the Jaccard threshold, using integer arithmetic."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def prefix_length(self, size: int) -> int:
        """Return the prefix length that guarantees an overlap with every matching set."""
        return size * (100 - self.percent) // 100 + 1


def compute_signatures(
    texts: DataFrame, similarity: SimilarityConfig, sketch_bits: int
) -> DataFrame:
    """Replace ``text`` with the signature columns used by the similarity join.

    These are the set size ``n_shingles``, a ``fingerprint``, a ``prefix`` of the rarest shingles, a
    ``group`` key hashed from size and prefix, and a ``parity`` bitmap. The Hamming distance between
    two bitmaps is a lower bound on the size of their sets' symmetric difference (Sandes, Teodoro
    and Melo, 2020).
    """
    broadcast_levels = texts.sparkSession.sparkContext.broadcast(
        _estimate_frequency_levels(texts, similarity, 2**sketch_bits)
    )

    def compute_batch_signatures(column: pa.Array) -> Iterator[tuple]:
        levels = broadcast_levels.value
        for shingles in map(similarity.shingles, column.to_pylist()):
            size = len(shingles)
            frequency_order = np.argsort(
                levels[shingles & (len(levels) - 1)], kind="stable"
            )
            n_bits = max(64, 2 << size.bit_length())
            parity = (
                np.bincount(shingles & (n_bits - 1), minlength=n_bits).astype(np.uint8)
                & 1
            )
            prefix = shingles[frequency_order[: similarity.prefix_length(size)]]
            yield size, xxh3_128_digest(shingles), prefix, np.packbits(parity).view(
                np.int64
            )

    schema_ddl = (
        "n_shingles long, fingerprint binary, prefix array<long>, parity array<long>"
    )
    signatures = with_computed_columns(
        texts, "text", schema_ddl, compute_batch_signatures, keep_source=False
    )
    return signatures.withColumn("group", xxhash64("n_shingles", "prefix"))


def _estimate_frequency_levels(
    texts: DataFrame, similarity: SimilarityConfig, n_buckets: int
) -> np.ndarray:
    """Count shingles in a fixed-size sketch and return a frequency level for each bucket.

    Buckets within the noise threshold get 0, and the rest get log2 of their excess over the median.
    Any global ordering gives the same matches; this one keeps common passages out of the prefixes.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counts = np.zeros(n_buckets, dtype=np.uint32)
        for text in (text for batch in batches for text in batch["text"].to_pylist()):
            counts[similarity.shingles(text) & (n_buckets - 1)] += 1
        for index, slice_counts in enumerate(np.split(counts, _SKETCH_SLICES)):
            if slice_counts.any():
                yield index, zlib.compress(slice_counts, 1)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        sums = defaultdict(lambda: np.zeros(n_buckets // _SKETCH_SLICES))
        for row in (row for batch in batches for row in batch.to_pylist()):
            sums[row["slice"]] += np.frombuffer(
                zlib.decompress(row["counts"]), np.uint32
            )
        return (
            (index, slice_counts.astype(np.float32).tobytes())
            for index, slice_counts in sums.items()
        )

    schema_ddl = "slice int, counts binary"
    partial_counts = map_partitions(texts.select("text"), schema_ddl, count_shingles)
    sketch = np.zeros((_SKETCH_SLICES, n_buckets // _SKETCH_SLICES), dtype=np.float32)
    for index, counts in map_partitions(
        partial_counts.repartition("slice"), schema_ddl, merge_counts
    ).collect():
        sketch[index] = np.frombuffer(counts, np.float32)

    median, median_plus_sigma = np.percentile(sketch, [50, 84])
    excess = sketch.ravel() - median
    is_frequent = excess > _NOISE_DEVIATIONS * (median_plus_sigma - median)
    return (is_frequent * np.log2(np.maximum(excess, 1))).astype(np.uint8)
