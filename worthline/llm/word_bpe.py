"""BPE tokenization with end-of-word suffixes, configured by a ``tokenizer.json`` file.

Each word is a doubly linked list of symbols. A priority queue holds the ranks of adjacent pairs;
merges leave stale entries in it, which are skipped when popped. Texts are never shuffled. Each
worker caches the words it has encoded, so most are merged only once.

Only normalization and pre-tokenization are delegated to the ``tokenizers`` package, because the
token ids depend on the exact versions of the Unicode tables it was built with.
"""

from __future__ import annotations

import json
import os
import pickle
import re
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from string import ascii_lowercase
from typing import NamedTuple
from weakref import WeakMethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, rtrim
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from worthline.llm.tasks import with_computed_columns

DEFAULT_FILE = "word_bpe_49k.json"

# These two limits cap each worker's cache at about 100 MB. Neither affects the token ids.
_REMEMBERED = 690_000
_MAX_CACHED_LENGTH = 32
_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_NO_SYMBOL = -1


class MergeTable(NamedTuple):
    """``ranks[left][right]`` is an id pair's 1-based rank; ``results[rank]`` is the merged id."""

    ranks: Sequence[Mapping[int, int]]
    results: Sequence[int]

    @classmethod
    def of(cls, merges: Sequence[tuple[int, int, int]], n_ids: int) -> MergeTable:
        """Index ``(left, right, result)`` merges given in rank order, with ids below ``n_ids``."""
        # The extra last entry stays empty and serves lookups of ``_NO_SYMBOL``.
        ranks = [{} for _ in range(n_ids + 1)]
        for rank, (left, right, _) in enumerate(merges, 1):
            ranks[left][right] = rank
        return cls(ranks, [_NO_SYMBOL, *(result for *_, result in merges)])


@dataclass(frozen=True)
class WordTokenizer:
    """A BPE tokenizer: its vocabulary (``ids``), merges, normalizer and pre-tokenizer.

    ``added`` holds the added tokens, such as special tokens, which match anywhere in a text.
    """

    ids: Mapping[str, int] = field(repr=False)
    merges: MergeTable = field(repr=False)
    added: Mapping[str, int]
    word_end: str
    normalizer: Normalizer | None
    splitter: PreTokenizer

    @classmethod
    def read(cls, path: str | Path | None = None) -> WordTokenizer:
        """Load a tokenizer file, by default from ``TOKENIZER_DIR``. Only the driver needs it.

        It must define plain BPE that drops whitespace, leaves lowercase ASCII words unchanged and
        has no decoder. Its truncation, padding and post-processor settings are ignored.
        """
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        config = json.loads(file.read_bytes())
        pipeline = Tokenizer.from_file(str(file))
        model = config["model"]
        added = config["added_tokens"]
        splitter = pipeline.pre_tokenizer
        probe = f" a\tb\n{ascii_lowercase} "
        normalized = (
            pipeline.normalizer.normalize_str(probe) if pipeline.normalizer else probe
        )
        probe_words = splitter and [
            word for word, _ in splitter.pre_tokenize_str(normalized)
        ]
        if (
            model["type"] != "BPE"
            or any(model.get(option) for option in _OPTIONS)
            or any(token[option] for token in added for option in _ADDED_TOKEN_OPTIONS)
            or any(re.search(r"\s", token["content"]) for token in added)
            or config["decoder"]
            or probe_words != probe.split()
        ):
            raise ValueError(
                f"{file} doesn't describe plain BPE over words without white space"
            )

        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = MergeTable.of(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs],
            max(vocab.values()) + 1,
        )
        added_vocab = {token["content"]: token["id"] for token in added}
        word_end = model.get("end_of_word_suffix") or ""
        return cls(vocab, merges, added_vocab, word_end, pipeline.normalizer, splitter)

    def strings(self) -> pa.Array:
        """Return the token strings indexed by id, with null for unused ids."""
        by_id = {
            token_id: token
            for token, token_id in (*self.ids.items(), *self.added.items())
        }
        return pa.array(map(by_id.get, range(max(by_id) + 1)), pa.string())

    def encode_text(self, text: bytes) -> np.ndarray:
        """Split a UTF-8 text on ASCII whitespace and encode each run of bytes."""
        return np.frombuffer(
            b"".join(map(self._runs.__getitem__, text.split())), np.int32
        )

    def encode_texts(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode a batch of texts, treating nulls as empty strings."""
        return [
            self.encode_text(text or b"")
            for text in texts.cast(pa.binary()).to_pylist()
        ]

    @cached_property
    def _runs(self) -> _BoundedCache:
        # Avoid a reference cycle so that a worker frees the cache together with the tokenizer.
        encode_run = WeakMethod(self._encode_run)
        return _BoundedCache(lambda run: encode_run()(run))

    @cached_property
    def _added_pattern(self) -> re.Pattern:
        longest_first = sorted(self.added, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    def _encode_run(self, run: bytes) -> bytes:
        """Encode a run, reusing cached a-z words across case and punctuation variants."""
        if _is_ascii_lowercase(run):
            return self._encode_word(run.decode())
        encoded = []
        for part in self._added_pattern.split(run.decode()):
            if part in self.added:
                encoded.append(array("i", [self.added[part]]))
                continue
            normalized = (
                self.normalizer.normalize_str(part) if self.normalizer else part
            )
            for word, _ in self.splitter.pre_tokenize_str(normalized):
                word_bytes = word.encode()
                encoded.append(
                    self._runs[word_bytes]
                    if _is_ascii_lowercase(word_bytes)
                    else self._encode_word(word)
                )
        return b"".join(encoded)

    def _encode_word(self, word: str) -> bytes:
        vocab = self.ids
        symbols = [
            vocab[char]
            for char in (*word[:-1], word[-1] + self.word_end)
            if char in vocab
        ]
        merged = merge_symbols(symbols, self.merges) if len(symbols) > 1 else symbols
        return array("i", merged).tobytes()


def encode(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Replace ``text`` with the ``token_ids`` of the full text.

    Special tokens are not inserted, but are recognized when they appear in the text. Null, empty
    and whitespace-only texts produce no ids. A word of ``n`` bytes takes ``O(n log n)`` time, so
    there is no length limit on texts or words.

    Rows are processed independently, so null ids and duplicate rows get no special handling, and
    empty input produces empty output. Other columns are preserved, except any named ``token_ids``.
    """
    # Workers keep broadcast values between tasks, so the word cache is reused too.
    broadcast = docs.sparkSession.sparkContext.broadcast(_PickleByValue(tokenizer))

    def encode_batch(texts: pa.Array) -> list[tuple]:
        return [(ids,) for ids in broadcast.value.encode_texts(texts)]

    return with_computed_columns(
        docs, "text", "token_ids array<int>", encode_batch, keep_source=False
    )


def decode(
    encoded: DataFrame, tokenizer: WordTokenizer, as_words: bool = False
) -> DataFrame:
    """Add or replace ``decoded``, the space-separated token strings for ``token_ids``.

    With ``as_words``, tokens are concatenated and only end-of-word suffixes become spaces. A null
    array decodes to null and an empty one to an empty string. Null and unknown ids are skipped.
    """
    text = arrow_udf(_make_decoder(tokenizer, as_words), "string")("token_ids")
    return encoded.withColumn("decoded", rtrim(text) if as_words else text)


def round_trip(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Run the equivalent of :func:`encode` then :func:`decode` with one Python worker per task.

    Separate calls use two workers, which swap roles between tasks, so both cache all common words.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(_PickleByValue(tokenizer))
    decode_batch = _make_decoder(tokenizer, as_words=False)

    def round_trip_batch(texts: pa.Array) -> Iterator[tuple]:
        ids = broadcast.value.encode_texts(texts)
        return zip(ids, decode_batch(pa.array(ids, pa.list_(pa.int32()))).to_pylist())

    schema = "token_ids array<int>, decoded string"
    return with_computed_columns(
        docs, "text", schema, round_trip_batch, keep_source=False
    )


def merge_symbols(symbols: list[int], merges: MergeTable) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost on ties, until no merge applies."""
    # One sentinel node both follows the last symbol and, as index -1, precedes the first.
    nodes = [*symbols, _NO_SYMBOL]
    size, (ranks, results) = len(nodes), merges
    prev_index = [*range(-1, size - 1)]
    next_index = [*range(1, size + 1)]
    # Current rank of each node paired with its successor. Heap entries pack rank and node index.
    pair_ranks = [ranks[first].get(second) for first, second in pairwise(nodes)]
    heap = [rank * size + left for left, rank in enumerate(pair_ranks) if rank]
    heapify(heap)
    while heap:
        rank, left = divmod(heappop(heap), size)
        if pair_ranks[left] != rank:
            continue
        previous = prev_index[left]
        right = next_index[left]
        following = next_index[left] = next_index[right]
        prev_index[following] = left
        merged = nodes[left] = results[rank]
        nodes[right], pair_ranks[right] = _NO_SYMBOL, None
        rank = pair_ranks[previous] = ranks[nodes[previous]].get(merged)
        if rank:
            heappush(heap, rank * size + previous)
        rank = pair_ranks[left] = ranks[merged].get(nodes[following])
        if rank:
            heappush(heap, rank * size + left)
    return [symbol for symbol in nodes if symbol != _NO_SYMBOL]


def _make_decoder(
    tokenizer: WordTokenizer, as_words: bool
) -> Callable[[pa.Array], pa.Array]:
    tokens, word_end = tokenizer.strings(), tokenizer.word_end
    if as_words and word_end:
        tokens = pc.replace_substring_regex(tokens, f"{re.escape(word_end)}$", " ")
    is_used = tokens.is_valid().to_numpy(zero_copy_only=False)

    def decode_batch(lists: pa.Array) -> pa.Array:
        ids = lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(is_used)) & is_used.take(ids, mode="clip")
        input_offsets = np.cumsum(np.append(0, lists.value_lengths().fill_null(0)))
        offsets = np.append(0, np.cumsum(in_vocab))[input_offsets].astype(np.int32)
        parts = pa.ListArray.from_arrays(
            offsets, tokens.take(ids[in_vocab]), mask=lists.is_null()
        )
        return pc.binary_join(parts, "" if as_words else " ")

    return decode_batch


def _is_ascii_lowercase(run: bytes) -> bool:
    """Return whether a run contains only the letters a-z."""
    return run.isalpha() and run.islower()


class _BoundedCache(dict):
    """A size-limited cache that memoizes a function for short keys.

    When full, it evicts the newer half of its entries, because common words tend to be seen first.
    """

    def __init__(self, compute: Callable[[bytes], bytes]):
        self._compute = compute

    def __missing__(self, key: bytes) -> bytes:
        result = self._compute(key)
        if len(key) <= _MAX_CACHED_LENGTH:
            if len(self) >= _REMEMBERED:
                while len(self) > _REMEMBERED // 2:
                    self.popitem()
            self[key] = result
        return result


@dataclass(frozen=True)
class _PickleByValue:
    """Unpickles as ``value``, code included. A plain broadcast pickles classes by reference."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
