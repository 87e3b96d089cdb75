"""PII detection and redaction using boosted trees over high-recall candidate spans.

Well-formed email addresses, IP addresses, card numbers and phone numbers are always flagged. The
model classifies the rest: obfuscated or mistyped values, national formats, and adjacent numbers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from worthline.llm.boosting import NUM_BINS, BoostedTrees, fit_boosted_trees
from worthline.llm.frames import hash_uniform, sample_by_hash
from worthline.llm.pii_spans import (
    KINDS,
    Span,
    find_candidate_spans,
    find_strict_spans,
    features,
)
from worthline.llm.tasks import map_partitions, iter_chunks, with_computed_columns
from worthline.session import checkpoint

_CALIBRATION_FRACTION = 0.3
_CANDIDATE_BATCH_SIZE = 4_096
_RESULT_SCHEMA = """
    pii array<struct<kind: string, start: int, end: int, certain: boolean, probability: double>>,
    redacted_text string
"""


class Finding(NamedTuple):
    """A span to redact. ``certain`` is true for strict matches and false for model predictions."""

    kind: str
    start: int
    end: int
    certain: bool
    probability: float


@dataclass(frozen=True)
class Detector:
    """A calibrated boosted tree model and the redaction probability threshold for each PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_detector(
    annotated: DataFrame, precision: float = 0.98, max_candidates: int = 50_000
) -> Detector:
    """Train a detector on rows of ``text`` and ground-truth ``spans`` (kind, start, end).

    A candidate is positive if it exactly matches a ground-truth span. At most ``max_candidates``
    are sampled. Candidates from 30% of the texts are held out to calibrate the probabilities and
    choose each kind's threshold: the lowest that achieves ``precision``, with a minimum of 0.5.
    """
    texts = annotated.select(
        "text",
        "spans",
        (hash_uniform("text") < _CALIBRATION_FRACTION).alias("held_out"),
    )
    schema = (
        "kind string, features array<int>, label boolean, held_out boolean, start int"
    )
    labelled = checkpoint(map_partitions(texts, schema, _label_candidates))
    sample = sample_by_hash(labelled, max_candidates, "features", "start").toArrow()
    kinds, labels, held_out = (
        sample[name].to_numpy() for name in ("kind", "label", "held_out")
    )
    if held_out.all() or not held_out.any():
        raise ValueError("too few annotated texts to both fit and calibrate a detector")

    matrix = _to_feature_matrix(sample["features"].to_pylist())
    trees = fit_boosted_trees(matrix[~held_out], labels[~held_out]).calibrated(
        matrix[held_out], labels[held_out]
    )
    thresholds = {}
    for kind in KINDS:
        kind_mask = held_out & (kinds == kind)
        thresholds[kind] = _choose_threshold(
            trees.probabilities(matrix[kind_mask]), labels[kind_mask], precision
        )
    return Detector(trees, thresholds)


def detect_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Scan the full text of each document and add ``pii`` and ``redacted_text`` columns.

    Findings use code point offsets and are sorted by start, then by ``KINDS`` order. Strict matches
    of different kinds may overlap, in which case they are redacted as one span. A candidate is
    dropped if it overlaps a strict match or a selected candidate with a higher probability. Ties
    are broken by longest span, then earliest start.

    Null text has no findings and stays null. Rows are processed independently without a shuffle, so
    duplicate rows produce duplicate results and empty input produces empty output. Existing columns
    are preserved unless they share a name with an output column.
    """

    def scan_batch(column: pa.Array) -> Iterator[tuple]:
        texts = column.to_pylist()
        for text, accepted in zip(texts, _score_and_filter_candidates(texts, detector)):
            findings = _resolve_overlaps(text or "", accepted)
            yield findings, text and _redact_findings(text, findings)

    return with_computed_columns(docs, "text", _RESULT_SCHEMA, scan_batch)


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        true_spans = {
            Span(s["kind"], s["start"], s["end"]) for s in row["spans"] or () if s
        }
        for span in find_candidate_spans(row["text"] or ""):
            feature_vector = _to_feature_matrix(features(row["text"], span))
            yield span.kind, feature_vector, span in true_spans, row[
                "held_out"
            ], span.start


def _to_feature_matrix(rows: Sequence) -> np.ndarray:
    return np.minimum(np.array(rows, dtype=np.int32), NUM_BINS - 1)


def _choose_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    order = np.argsort(-probabilities, kind="stable")
    meets_precision = np.cumsum(labels[order]) >= precision * np.arange(
        1, len(order) + 1
    )
    is_last_in_tie = np.diff(probabilities[order], append=-1) != 0
    return max(
        0.5,
        float(
            probabilities[order][meets_precision & is_last_in_tie].min(initial=np.inf)
        ),
    )


def _score_and_filter_candidates(
    texts: list[str | None], detector: Detector
) -> list[list[Finding]]:
    """Score candidates in batches across texts and keep those that meet their kind's threshold."""
    accepted = [[] for _ in texts]
    candidates = (
        (row_idx, span)
        for row_idx, text in enumerate(texts)
        for span in find_candidate_spans(text or "")
    )
    for batch in iter_chunks(candidates, _CANDIDATE_BATCH_SIZE):
        matrix = _to_feature_matrix(
            [features(texts[row_idx], span) for row_idx, span in batch]
        )
        for (row_idx, span), probability in zip(
            batch, detector.trees.probabilities(matrix).tolist()
        ):
            if probability >= detector.thresholds[span.kind]:
                accepted[row_idx].append(Finding(*span, False, probability))
    return accepted


def _resolve_overlaps(text: str, accepted: list[Finding]) -> list[Finding]:
    strict_matches = [Finding(*span, True, 1.0) for span in find_strict_spans(text)]
    ranked_candidates = sorted(
        accepted, key=lambda f: (-f.probability, f.start - f.end, f.start)
    )
    covered = np.zeros(len(text), dtype=bool)
    selected = []
    for finding in strict_matches + ranked_candidates:
        if finding.certain or not covered[finding.start : finding.end].any():
            covered[finding.start : finding.end] = True
            selected.append(finding)
    return sorted(
        selected, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def _redact_findings(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])
