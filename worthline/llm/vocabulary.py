"""A byte-level BPE vocabulary loaded from a rank file."""

from __future__ import annotations

import heapq
import os
import re
from base64 import b64decode
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
# Pre-tokeniser regex: contractions, then runs of letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pattern backtracks on whitespace, so a very long run overflows the stack in tiktoken's
# regex engine. Unlike letters, the set of whitespace characters is stable across Unicode versions.
_LONG_WHITESPACE_LENGTH = 2**16
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]{2,}")


@dataclass(frozen=True)
class Vocabulary:
    """Rank file contents (one Base64 token and its ID per line) and the pre-tokeniser pattern.

    The pattern must handle whitespace runs like ``SPLIT_PATTERN`` and must not use lookbehind.
    """

    rank_lines: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str | Path | None = None) -> Vocabulary:
        """Read a rank file, by default from ``TOKENIZER_DIR``. Only the driver needs the file."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)).read_bytes()
        )

    def ranks(self) -> dict[bytes, int]:
        """Map each token's bytes to its ID."""
        lines = map(bytes.split, self.rank_lines.splitlines())
        return {b64decode(token): int(rank) for token, rank in lines}


class Codec:
    """A per-task BPE encoder and decoder with lazily initialised lookup tables."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._ranks: dict[bytes, int] = {}
        self._built: tiktoken.Encoding | None = None

    def encode(self, text: str) -> np.ndarray:
        """Encode text that starts and ends on pre-token boundaries."""
        encode_ordinary = self._encoding().encode_ordinary
        ids = []
        offset = 0
        for run in (
            _WHITE_SPACE.finditer(text) if len(text) >= _LONG_WHITESPACE_LENGTH else ()
        ):
            if run.end() - run.start() >= _LONG_WHITESPACE_LENGTH:
                # A whitespace run is one pre-token, excluding its last character if text follows.
                end = run.end() - (run.end() < len(text))
                ids += encode_ordinary(text[offset : run.start()])
                ids += merge(text[run.start() : end].encode(), self._ranks)
                offset = end
        return np.array(ids + encode_ordinary(text[offset:]), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token IDs to bytes, which may contain incomplete UTF-8 sequences."""
        return self._encoding().decode_bytes(ids.tolist())

    def _encoding(self) -> tiktoken.Encoding:
        if self._built is None:
            self._ranks, pattern = self._vocabulary.ranks(), self._vocabulary.pattern
            self._built = tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
        return self._built


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """BPE-encode one pre-token in O(n log n), always merging the leftmost lowest-ranked pair."""
    size = len(word)
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = []

    def push_pair(start: int) -> None:
        if start >= 0 and ends[start] < size:
            end = ends[ends[start]]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

    for start in range(size):
        push_pair(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if 0 < middle < size and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_pair(prev_starts[start])
            push_pair(start)
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]
