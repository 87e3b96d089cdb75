"""Line-level quality filtering: remove non-prose lines, then flag documents that lose too much.

Frequent lines can be computed in one pass over the corpus. Each decision then depends only on that
set and the document itself, so cleaning is a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    length,
    make_valid_utf8,
    split,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from worthline.llm.tasks import with_computed_columns
from worthline.session import checkpoint_with_metrics

# Topic keywords for legal footers, consent banners and placeholder text, in four languages.
BOILERPLATE_TOPICS = r"""
    cookies? | javascript | newsletter | privacy | datenschutz\w* | confidentialité | privacidad
    | copyright | licen[cs]ed? | lizenz | licencia | lorem\ ipsum
    | terms\ (?:of\ use|of\ service|and\ conditions)
    | all\ rights | alle\ rechte | tous\ droits | todos\ los\ derechos
"""
# Supporting boilerplate signals: references to the page, user actions and legal phrases.
BOILERPLATE_PATTERNS = (
    r"(?:web)?site | webseite | sitio | browser | navigateur | this\ (?:page|work|file|text)",
    r"""click | accept | agree | consent | subscribe | enable | sign\ up | uses? | klicken
    | akzeptieren | verwende[nt] | cliquez | acceptez | utilise | acepta[rs]? | utiliza""",
    r"""reserved | vorbehalten | réservés | reservados | policy | inc | ltd | llc | gmbh | dolor
    | apache | gnu | gpl | cc\ by | mit(?=\ licen) | (?<=copyright\ )\d{4} | (?<=[©)]\ )\d{4}""",
    r"(?:licensed|released|distributed)\ under(?=.*\b(?:licen[cs]e|cc\ by)\b)",
)
# Link labels that count as navigation when they make up an entire line.
NAVIGATION_LABELS = frozenset(
    {
        "back to top",
        "home",
        "log in",
        "menu",
        "next",
        "previous",
        "read more",
        "skip to content",
    }
)

REPEAT_WINDOW = 8

_SYMBOLS = b"#*$%&|<>"
_MENU_SEPARATORS = ("|", "»", "›", "•", " · ")
_SUBJECT, *_WORDINGS = (
    re.compile(rf"\b(?:{words})\b", re.X)
    for words in (BOILERPLATE_TOPICS, *BOILERPLATE_PATTERNS)
)
_SPARK_HASH_SEED = 42
_SENTENCE_END = re.compile(r"""[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？]""")
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_navigation_lines long, n_boilerplate_lines long, n_punctuation_lines long,
    lost_share double, clean_text string
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters."""

    menu_entry_words: int = 3
    boilerplate_signs: int = 3
    boilerplate_line_chars: int = 200
    frequent_line_texts: int = 5
    frequent_line_share: float = 1e-5
    wrap_columns: range = range(30, 161)
    max_sentence_words: int = 150
    max_symbols_per_word: float = 0.5
    max_lost_share: float = 0.5
    min_words: int = 20
    max_repeat_percent: int = 30


def find_frequent_lines(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> frozenset[int]:
    """Return hashes of short lines that occur in many texts, counting exact duplicate texts once.

    A line must occur in at least ``frequent_line_texts`` texts and account for at least
    ``frequent_line_share`` of all short lines, which caps the result size at
    ``1 / frequent_line_share``.
    """
    lines = array_distinct(split(make_valid_utf8("text"), "\n"))
    short_lines = F.filter(
        lines, lambda line: length(line).between(1, rules.boilerplate_line_chars)
    )
    hashed = docs.select(
        xxhash64("text"), transform(short_lines, lambda line: xxhash64(line))
    )
    counts = (
        hashed.toDF("text", "lines").distinct().select(explode("lines").alias("line"))
    )
    counts, metrics = checkpoint_with_metrics(
        counts.groupBy("line").count(), total=F.sum("count")
    )
    min_count = max(
        rules.frequent_line_texts, rules.frequent_line_share * (metrics["total"] or 0)
    )
    return frozenset(
        row.line % 2**64 for row in counts.where(col("count") >= min_count).collect()
    )


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    frequent: Set[int] = frozenset(),
) -> DataFrame:
    """Add quality metrics, ``clean_text`` and a ``kept`` flag to each document.

    A line is removed by the first rule it fails and counted in ``n_<rule>_lines``:

    - navigation: it is a link label, or separators split it into short menu entries;
    - boilerplate: it is short and has at least three signals by default, one of which must be a
      ``BOILERPLATE_TOPICS`` match. The other signals are each matching ``BOILERPLATE_PATTERNS``
      entry, matched words making up at least half of the line, being the first or last non-blank
      line, and being in ``frequent``;
    - punctuation: it has too many symbols and repeated punctuation marks, or it has no sentence
      terminator and does not wrap onto a retained line.

    ``lost_share`` is the fraction of characters in non-blank lines that were removed.
    ``base_failed`` is true if the original text has too few words, or too many words in repeated
    8-grams. A document is kept unless ``base_failed`` is true or ``lost_share`` exceeds its limit.

    Words are split on ASCII whitespace. Null text is treated as empty and rejected. Each row is
    evaluated independently and in full, including duplicates, and a ratio exactly at its limit
    passes. Existing columns are preserved unless they share a name with an output column. Empty
    input produces empty output.
    """
    with_metrics = with_computed_columns(
        docs,
        "text",
        _METRICS_SCHEMA,
        lambda texts: (
            _compute_metrics(text or "", rules, frequent) for text in texts.to_pylist()
        ),
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_kept = ~base_failed & (col("lost_share") <= rules.max_lost_share)
    return with_metrics.withColumns({"base_failed": base_failed, "kept": is_kept})


def first_failed_rule(
    line: str,
    n_words: int,
    rules: QualityRules,
    frequent: Set[int] = frozenset(),
    is_first_or_last: bool = False,
    is_continued: bool = False,
) -> str | None:
    """Return the name of the first rule the line fails, or None if it passes them all."""
    if _is_navigation(line, n_words, rules):
        return "navigation"
    if len(line) <= rules.boilerplate_line_chars and _SUBJECT.search(
        lowercase_line := line.lower()
    ):
        is_frequent = xxh64_intdigest(line.encode(), _SPARK_HASH_SEED) in frequent
        if (
            _count_boilerplate_signals(lowercase_line) + is_first_or_last + is_frequent
            >= rules.boilerplate_signs
        ):
            return "boilerplate"
    noise_count = _count_symbols(line.encode()) + line.count("!!") + line.count("??")
    is_sentence = is_continued or _SENTENCE_END.search(line)
    return (
        None
        if is_sentence and noise_count <= rules.max_symbols_per_word * n_words
        else "punctuation"
    )


def _is_navigation(line: str, n_words: int, rules: QualityRules) -> bool:
    if (
        n_words <= rules.menu_entry_words
        and line.lower().strip(" \t\r.…") in NAVIGATION_LABELS
    ):
        return not (line.islower() and _SENTENCE_END.search(line))
    # A single ">" is a comparison and paired guillemets are quotes, so neither is a separator.
    n_angles = line.count(" > ")
    n_separators = (
        sum(map(line.count, _MENU_SEPARATORS))
        - line.count("«")
        + n_angles * (n_angles > 1)
    )
    return n_separators > 0 and n_words - n_separators <= rules.menu_entry_words * (
        n_separators + 1
    )


def _count_boilerplate_signals(lowercase_line: str) -> int:
    pattern_matches = [
        pattern.findall(lowercase_line) for pattern in (_SUBJECT, *_WORDINGS)
    ]
    matched_words = {
        word
        for matches in pattern_matches
        for match in matches
        for word in match.split()
    }
    return sum(map(bool, pattern_matches)) + (
        2 * len(matched_words) >= len(lowercase_line.split())
    )


def _evaluate_line_rules(
    lines: list[str], word_counts: list[int], rules: QualityRules, frequent: Set[int]
) -> list[str | None]:
    """Return each line's failed rule, working backwards as wrapped lines depend on the next one."""
    non_blank = [idx for idx, n_words in enumerate(word_counts) if n_words]
    failed_rules = [None] * len(lines)
    next_kept_idx = None
    unterminated_words = 0
    for idx in reversed(non_blank):
        line, n_words, is_first_or_last = (
            lines[idx],
            word_counts[idx],
            idx in (non_blank[0], non_blank[-1]),
        )
        unterminated_words = (
            0 if _SENTENCE_END.search(line) else unterminated_words + n_words
        )
        is_continued = (
            next_kept_idx == idx + 1
            and 0 < unterminated_words <= rules.max_sentence_words
            and _is_wrapped_line(line, lines[next_kept_idx], rules)
        )
        failed_rules[idx] = first_failed_rule(
            line, n_words, rules, frequent, is_first_or_last, is_continued
        )
        next_kept_idx = None if failed_rules[idx] else idx
    return failed_rules


def _is_wrapped_line(line: str, next_line: str, rules: QualityRules) -> bool:
    """Check whether both lines fit a typical wrap width that the next word would have exceeded."""
    width = max(len(line.rstrip()), len(next_line.rstrip()), rules.wrap_columns.start)
    next_word = next_line.lstrip().partition(" ")[0]
    return width in rules.wrap_columns and len(line) + 1 + len(next_word) > width


def _compute_metrics(text: str, rules: QualityRules, frequent: Set[int]) -> tuple:
    words, kept_lines, non_blank_lines = [], [], []
    failure_counts, removed_chars = Counter(), 0
    lines = text.split("\n")
    # bytes.split() uses only the six ASCII whitespace characters; str.split() uses Unicode too.
    words_by_line = [line.encode().split() for line in lines]
    failed_rules = _evaluate_line_rules(
        lines, list(map(len, words_by_line)), rules, frequent
    )
    for line, line_words, rule in zip(lines, words_by_line, failed_rules):
        if line_words:
            words += line_words
            non_blank_lines.append(line)
        if rule:
            failure_counts[rule] += 1
            removed_chars += len(line)
        else:
            kept_lines.append(line)
    word_bytes = b"".join(words)
    return (
        len(words),
        len(word_bytes.decode()),
        _count_symbols(word_bytes),
        len(non_blank_lines) - len(set(non_blank_lines)),
        _count_repeated_words(words),
        failure_counts["navigation"],
        failure_counts["boilerplate"],
        failure_counts["punctuation"],
        removed_chars / max(1, sum(map(len, non_blank_lines))),
        "\n".join(kept_lines),
    )


def _count_symbols(text: bytes) -> int:
    return len(text) - len(text.translate(None, _SYMBOLS))


def _count_repeated_words(words: list[bytes]) -> int:
    """Count words covered by repeated n-grams, using prefix doubling for collision-free IDs."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    ngram_ids, uniques = pd.factorize(np.array(words, dtype=object))
    width = 1
    while width < REPEAT_WINDOW:
        ngram_ids, uniques = pd.factorize(
            ngram_ids[:-width] * len(uniques) + ngram_ids[width:]
        )
        if len(uniques) == len(ngram_ids):
            return 0
        width *= 2
    is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW))))
