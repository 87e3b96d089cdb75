"""All addresses and numbers in this module are synthetic test data."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import size

from tests.llm.corpus import TEXTS_SCHEMA, make_df, random_text
from worthline.llm.boosting import fit_boosted_trees
from worthline.llm.frames import read_table
from worthline.llm.pii import Finding, _resolve_overlaps, detect_pii, fit_detector
from worthline.llm.pii_examples import generate_synthetic_examples
from worthline.llm.pii_spans import (
    KINDS,
    find_candidate_spans,
    find_strict_spans,
    features,
)
from worthline.llm.queries import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text):
    def is_valid(kind, value):
        digits = [int(c) for c in reversed(value) if c.isdigit()]
        luhn = sum(
            d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = (
        (kind, m) for kind in KINDS for m in re.finditer(PATTERNS[kind], text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def make_corpus(spark, seed):
    rng = Random(seed)
    return make_df(spark, [(seed * 1000 + n, random_text(rng, 40)) for n in range(200)])


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(make_corpus(spark, 1)))


def redact_texts(spark, detector, texts):
    result = detect_pii(make_df(spark, list(enumerate(texts))), detector)
    return [row.redacted_text for row in result.orderBy("doc_id").collect()]


def test_strict_spans_match_reference_regexes():
    rng = Random(1)
    fragments = [
        "a",
        "@",
        ".",
        "b.c",
        "1",
        "0255",
        "256",
        "1.2.",
        " ",
        "-",
        "+",
        "(",
        "é",
        "٣",
    ]
    fragments += ["4111", "4111111111111111", "+1 (555) 010-0199"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 12)))
        assert find_strict_spans(text) == reference_pii_spans(text), text


def test_candidate_spans_can_overlap():
    text = "+1 (555) 010-0199 4111 1111 1111 1111"
    candidates = {
        (span.kind, text[span.start : span.end]) for span in find_candidate_spans(text)
    }
    assert {
        ("phone", "+1 (555) 010-0199"),
        ("phone", "010-0199 4111"),
        ("card", "4111 1111 1111 1111"),
    } <= candidates


def test_boosted_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    rows = rng.integers(0, 8, (30_000, 3))
    true_probs = np.where((rows[:, 0] > 2) ^ (rows[:, 1] > 4), 0.8, 0.1)
    labels = rng.random(len(rows)) < true_probs
    model = fit_boosted_trees(rows[:20_000], labels[:20_000], trees=20, depth=2)
    calibrated = model.calibrated(rows[20_000:], labels[20_000:])
    assert np.abs(calibrated.probabilities(rows) - true_probs).mean() < 0.02


def test_model_detects_pii_missed_by_regexes_and_ignores_hard_negatives(
    spark, detector
):
    redactions = {
        "😀 write to jo.doe@example.org today": "😀 write to [EMAIL] today",
        "ask marlo [at] example [dot] com about it": "ask [EMAIL] about it",
        "please call (555) 210-0199 at noon": "please call [PHONE] at noon",
        "seen from 192[.]0[.]2[.]17 twice": "seen from [IP] twice",
        "both +1 (555) 010-0199 198.51.100.23 are his": "both [PHONE] [IP] are his",
        "my card 4111 1111 1111 1112 was refused": "my card [CARD] was refused",
    }
    unchanged = [
        "your order 4111 1111 1111 1112 has shipped",
        "it opened on 2021-03-14 at last",
        "the fund holds 2 500 000 shares now",
        "in 1984 1992 2001 2016 it flooded",
    ]
    assert redact_texts(spark, detector, [*redactions, *unchanged]) == [
        *redactions.values(),
        *unchanged,
    ]


def test_redaction_is_independent_of_surrounding_sentences(spark, detector):
    sentences = {
        "The report is available at example.com today.": None,
        "Look at setup.py first.": None,
        "Ask jo at example [dot] com first.": "Ask [EMAIL] first.",
        "Ask jo AT example DOT com first.": "Ask [EMAIL] first.",
    }
    contexts = [
        "{}",
        "Follow @news for more. {}",
        "Write to me. {} Join the dot com boom.",
    ]
    texts = [context.format(original) for original in sentences for context in contexts]
    expected = [
        c.format(redacted or original)
        for original, redacted in sentences.items()
        for c in contexts
    ]
    assert redact_texts(spark, detector, texts) == expected


def test_detector_generalizes_to_unseen_formats(spark, detector):
    pii_templates = [
        *("mail W{at}W{dot}de", "mail W-W AT W (DOT) net", "mail W## @ W.W.edu"),
        *("phone (0##) #### ####", "tel. 1-8##-###-####", "card 5### ######## ####"),
        *("call 0### ######", "host 1#.1#[.]2#.1##"),
    ]
    non_pii_templates = [
        *(
            "hosted at W.W.gov",
            "see W at index.php",
            "on 1#-0#-20##",
            "pi is 3.14#######",
        ),
        *(
            "isbn 0-###-#####-#",
            "invoice ####/######",
            "about 1# ### ### people",
            "took 0#:1#:2#",
        ),
    ]
    rng = Random(5)
    templates = (pii_templates + non_pii_templates) * 25

    def fill_placeholder(match):
        return str(rng.randrange(10)) if match[0] == "#" else random_text(rng, 1)[:-1]

    texts = [
        f"so {re.sub('[W#]', fill_placeholder, template)} it says"
        for template in templates
    ]
    flagged = [
        t
        for t, a, b in zip(templates, texts, redact_texts(spark, detector, texts))
        if a != b
    ]
    true_positives = sum(template in pii_templates for template in flagged)
    assert true_positives >= 0.9 * len(flagged) and true_positives >= 0.8 * 25 * len(
        pii_templates
    )


def test_span_selection_matches_greedy_reference(spark, detector):
    def score_span(text, span):
        return detector.trees.probabilities(np.minimum([features(text, span)], 63))[0]

    for row in detect_pii(
        generate_synthetic_examples(make_corpus(spark, 3), 200), detector
    ).collect():
        scores = {
            span: score_span(row.text, span) for span in find_candidate_spans(row.text)
        }
        remaining = [
            span for span in scores if scores[span] >= detector.thresholds[span.kind]
        ]
        selected = find_strict_spans(row.text)
        while remaining := [
            s
            for s in remaining
            if all(s.end <= a or b <= s.start for _, a, b in selected)
        ]:
            selected.append(
                max(remaining, key=lambda s: (scores[s], s.end - s.start, -s.start))
            )
        assert sorted(span[:3] for span in row.pii) == sorted(selected)


def test_score_ties_prefer_longer_then_earlier_span():
    tied = [
        Finding("phone", start, end, False, 0.9)
        for start, end in [(0, 2), (2, 5), (1, 4)]
    ]
    assert _resolve_overlaps("abcde", tied) == tied[2:]


def test_synthetic_examples_sample_context_from_entire_document(spark):
    docs = make_df(spark, [(1, "opening " * 500 + "middle " * 500 + "closing " * 500)])
    words = {
        word
        for row in generate_synthetic_examples(docs, 50).collect()
        for word in row.text.split()
    }
    assert {"opening", "middle", "closing"} <= words


def test_precision_and_recall_on_held_out_examples(spark, detector):
    rows = detect_pii(
        generate_synthetic_examples(make_corpus(spark, 2), 1_000), detector
    ).collect()
    true_spans = {(n, *span) for n, row in enumerate(rows) for span in row.spans}
    detected_spans = {(n, *span[:3]) for n, row in enumerate(rows) for span in row.pii}
    model_spans = {
        (n, *span[:3])
        for n, row in enumerate(rows)
        for span in row.pii
        if not span.certain
    }
    assert len(true_spans & detected_spans) > 0.98 * len(true_spans)
    # The strict rules also redact well-formed non-PII, so only check precision on the model's spans.
    assert (
        len(true_spans & model_spans) > 0.97 * len(model_spans) > 0.5 * len(true_spans)
    )


def test_redaction_merges_overlapping_strict_spans(spark, detector):
    assert redact_texts(spark, detector, ["root@192.0.2.1 logged in"]) == [
        "[EMAIL] logged in"
    ]


def test_scans_long_texts_without_truncation(spark, detector):
    fillers = [
        "a" * 500_000,
        "7" * 200_000,
        "1 " * 20_000,
        "a@" * 50_000,
        "a." * 50_000,
    ]
    redacted = redact_texts(
        spark, detector, [f"{filler}\nand jo@example.org" for filler in fillers]
    )
    assert all(text.endswith("\nand [EMAIL]") for text in redacted)


def test_handles_edge_case_rows_and_column_collisions(spark, detector):
    rows = [(1, "a@b.cd", 1), (1, "a@b.cd", 1), (None, None, None), (2, "", 2)]
    docs = make_df(spark, rows, f"{TEXTS_SCHEMA}, pii int")
    result = detect_pii(docs, detector).select("redacted_text", size("pii"))
    assert [tuple(row) for row in result.collect()] == [("[EMAIL]", 1)] * 2 + [
        (None, 0),
        ("", 0),
    ]
    assert detect_pii(docs.limit(0), detector).collect() == []


def test_fit_detector_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_detector(generate_synthetic_examples(make_df(spark, [])).limit(0))


def test_report_includes_all_strict_spans(spark, data_dir):
    sf_dir = data_dir / "sf0.01"
    report = personal_data(spark, sf_dir).join(
        read_table(spark, sf_dir, "documents"), "doc_id"
    )
    for row in report.collect():
        spans = sorted(reference_pii_spans(row.text), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{k}"] for k in KINDS] == [
            sum(s[0] == k for s in spans) for k in KINDS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", row.text) or not row.spans
