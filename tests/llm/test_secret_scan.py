"""All credentials in this module are random, synthetic test data."""

import re
import string
from hashlib import sha256
from random import Random

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import expr, lit

from tests.llm.corpus import TEXTS_SCHEMA, assert_native_plan, make_df, random_text
from worthline.llm import secret_scan
from worthline.llm.frames import read_table
from worthline.llm.queries import leaked_secrets
from worthline.llm.secret_examples import (
    fit_default_forest,
    generate_synthetic_findings,
)
from worthline.llm.secret_scan import (
    find_common_words,
    find_candidates,
    fit_forest,
    score_candidates,
    redact,
    scan,
)

FILES_SCHEMA = f"{TEXTS_SCHEMA}, path string"
REVIEWED_SCHEMA = (
    "path string, value string, before string, after string, is_secret boolean"
)
WORDS = ["garden", "window", "river", "stone", "paper", "cloud", "market"]


def random_key(rng, alphabet=string.ascii_letters + string.digits):
    return "".join(rng.choices(alphabet, k=rng.randint(24, 40)))


def make_reviewed_findings(spark, seed):
    """Return labeled findings, some separable only by dictionary words, context or file path."""
    rng, rows = Random(seed), []
    for _ in range(150):
        identifier = "".join(map(str.title, rng.choices(WORDS, k=5)))
        rows += [
            ("app/main.py", random_key(rng), 'api_key = "', '"', True),
            (None, random_key(rng, "0123456789abcdef"), "token: ", " and", True),
            ("app/main.py", identifier, 'api_key = "', '"', False),
            (None, random_key(rng, "0123456789abcdef"), "sha256: ", " and", False),
            ("tests/keys.py", random_key(rng), 'api_key = "', '"', False),
        ]
    return make_df(spark, rows, REVIEWED_SCHEMA)


@pytest.fixture(scope="module")
def forest(spark):
    invalid_findings = make_df(
        spark,
        [(None, None, None, None, True), ("", "x", "", "", None)],
        REVIEWED_SCHEMA,
    )
    return fit_forest(make_reviewed_findings(spark, 1).union(invalid_findings), WORDS)


def test_accuracy_on_held_out_findings(spark, forest):
    scored = score_candidates(make_reviewed_findings(spark, 2), forest).collect()
    assert sum((row.score >= 0.5) == row.is_secret for row in scored) >= 0.98 * len(
        scored
    )


def test_candidates_include_offsets_and_context(spark):
    rng = Random(3)
    values = [random_key(rng), "pa$$w0rd@home", "hunter2hunter2", random_key(rng)]
    text = "😀 {} é pwd = '{}' db://jo:{}@host\n{} short=1".format(*values)
    candidates = (
        find_candidates(make_df(spark, [(1, text, "a")], FILES_SCHEMA))
        .orderBy("start")
        .collect()
    )
    assert (
        [row.value for row in candidates]
        == [text[row.start : row.end] for row in candidates]
        == values
    )
    assert (candidates[1].before, candidates[2].after) == (" é pwd = '", "@host\n")


def test_dictionary_coverage_counts_each_letter_once(spark):
    expected = {
        "GardenStone": 11,
        "riverstonex9": 10,
        "stones": 6,
        "": 0,
        "x" * 58 + "ones": 4,
    }
    df = make_df(spark, [(value,) for value in expected], "value string")
    coverage = expr(secret_scan._dictionary_coverage_sql([*WORDS, "ones"], "value"))
    assert dict(df.select("value", coverage).collect()) == expected


def test_find_common_words_returns_most_frequent_words(spark):
    docs = make_df(
        spark,
        [(1, "river, stone river. of stone"), (2, None), (3, "river cloud paper")],
    )
    assert find_common_words(docs, 3) == ["river", "stone", "cloud"]


def test_scan_reports_secrets_and_filters_false_positives(spark, forest):
    rng = Random(4)
    key = random_key(rng)
    digest = random_key(rng, "0123456789abcdef")
    leak = f'api_key = "{key}"'
    long_text = f"{random_text(rng, 100_000)} {'a' * 300_000} {leak}"
    rows = [(1, leak, "app/main.py")] * 2 + [
        (None, leak, None),
        (2, long_text, "app/main.py"),
    ]
    rows += [(3, leak, "tests/keys.py"), (4, f"sha256: {digest} and", None)]
    rows += [(5, None, ""), (6, "", "")]
    docs = make_df(
        spark, [(*row, 0, 0) for row in rows], f"{FILES_SCHEMA}, value int, score int"
    )
    findings = scan(docs, forest)
    assert_native_plan(findings)
    fingerprint = sha256(key.encode()).hexdigest()
    reported = findings.orderBy("doc_id").collect()
    locations = [
        (row.doc_id, row.start) for row in reported if row.fingerprint == fingerprint
    ]
    assert locations == [(None, 11), (1, 11), (2, long_text.index(key))]
    assert {row.doc_id for row in reported} == {None, 1, 2}
    assert scan(docs.limit(0), forest).collect() == []


def test_forest_trained_without_negatives_keeps_all_candidates(spark):
    findings = make_reviewed_findings(spark, 5)
    for examples in (findings.limit(0), findings.filter("is_secret")):
        assert {
            row.score
            for row in score_candidates(findings, fit_forest(examples)).collect()
        } == {1.0}


def test_whitespace_aligned_and_short_passwords_are_candidates(spark):
    lines = [
        'password =        "a1"',
        "the_production_database_passwd    : x9!",
        "note: pwd=7",
    ]
    candidates = find_candidates(
        make_df(spark, [(n, line, "") for n, line in enumerate(lines)], FILES_SCHEMA)
    )
    assert [row.value for row in candidates.orderBy("doc_id").collect()] == [
        "a1",
        "x9!",
        "7",
    ]


def test_sql_scores_match_fitted_tree_votes(spark, monkeypatch):
    def fit_and_capture(classifier, df):
        models.append(original_fit(classifier, df))
        return models[0]

    models = []
    original_fit = RandomForestClassifier.fit
    monkeypatch.setattr(RandomForestClassifier, "fit", fit_and_capture)
    findings = generate_synthetic_findings(spark, WORDS, 520)
    forest = fit_forest(findings, WORDS, trees=4, depth=4, max_findings=200)
    features = array_to_vector(expr(secret_scan._features_sql(forest.dictionary)))
    scored = score_candidates(
        findings.withColumns({"features": features, "a.b": lit(1)}), forest
    ).collect()
    trees = models[0].trees
    votes = [
        sum(tree.predict(row.features) for tree in trees) / 4 for row in scored[:130]
    ]
    assert [row.score for row in scored[:130]] == votes and 0.5 in votes


def test_redaction_masks_scan_findings_on_tied_vote(spark):
    tied_forest = secret_scan.Forest(WORDS, ["0", "if(features[0] <= 5, 1, 0)"])
    texts = [
        "é pwd='a1b2' key=toolong; TOKEN: x",
        "é pwd='a1b2' key=toolong; TOKEN: x",
        None,
        "",
    ]
    docs = make_df(
        spark,
        [(None, t, None, 1, 2) for t in texts],
        f"{FILES_SCHEMA}, gaps int, `a.b` int",
    )
    masked = "é pwd='[SECRET]' key=toolong; TOKEN: [SECRET]"
    redacted = redact(docs, tied_forest)
    assert_native_plan(redacted)
    assert redacted.collect() == [
        (None, t, None, 1, 2) for t in (masked, masked, None, "")
    ]
    assert sorted(row.start for row in scan(docs, tied_forest).collect()) == [7, 33]


# Templates for the most common false positives, followed by formats held out from the default
# forest's training data. Each placeholder gives the length and alphabet of a random value.
FALSE_POSITIVES = (
    '<img src="data:image/png;base64,{90b}">',
    '"integrity": "sha512-{86b}=="',
    "https://video.example/watch?v={11a}",
    "https://docs.example/document/d/{44a}/edit",
    "ssh-rsa AAAAB3NzaC1yc2E{200b} jo@laptop",
)
HELD_OUT_NON_SECRETS = (
    "Donate to wallet 1{33a} today.",
    "The file is pinned as Qm{44a} now.",
    "image: registry.example/app@sha256:{64x}",
    '<script nonce="{24b}">',
    "Content-Type: multipart/mixed; boundary={28a}",
    "traceparent: 00-{32x}-{16x}-01",
    "Your tracking number is 1Z{20x}.",
    "background: url(/static/media/{22a}.png)",
    "password = os.environ",
    "fingerprint {40x} was shown",
)
HELD_OUT_SECRETS = (
    'db_password      =     "{14a}"',
    "smtp_pass: {6a}7",
    "export STRIPE=sk_live_{24a}",
    "push with glpat-{20a} next",
    "amqp://guest:{16a}@queue.example/",
    '{{"client_secret":"{32a}"}}',
    "X-Api-Key: {32x}",
    "aws_secret_access_key = {40b}",
    "wifi passphrase='{12a}'",
    "log in with hf_{34a} first",
)


def test_default_forest_generalizes_to_unseen_formats(spark):
    rng = Random(6)
    alphanumeric = string.ascii_letters + string.digits
    alphabets = {"a": alphanumeric, "b": alphanumeric + "+/", "x": "0123456789abcdef"}

    def fill_placeholder(match):
        return "".join(rng.choices(alphabets[match[2]], k=int(match[1])))

    groups = (FALSE_POSITIVES, HELD_OUT_NON_SECRETS, HELD_OUT_SECRETS)
    templates = [template for group in groups for template in group] * 20
    rows = [
        (n, re.sub(r"\{(\d+)(\w)\}", fill_placeholder, template), "")
        for n, template in enumerate(templates)
    ]
    docs = make_df(spark, rows, FILES_SCHEMA)
    findings = scan(docs, fit_default_forest(docs)).collect()
    flagged = [templates[n] for n in {row.doc_id for row in findings}]
    known_fp_rate, held_out_fp_rate, recall = (
        sum(t in group for t in flagged) / len(group) / 20 for group in groups
    )
    assert known_fp_rate <= 0.02 and held_out_fp_rate <= 0.1 and recall >= 0.9


def test_report_finds_all_tokens_without_false_positives(spark, data_dir):
    expected = {
        (row.doc_id, *match.span(1))
        for row in read_table(spark, data_dir / "sf0.1", "documents").collect()
        for match in re.finditer(r'(?i)token = "(\w+)"', row.text)
    }
    findings = leaked_secrets(spark, data_dir / "sf0.1").select(
        "doc_id", "start", "end"
    )
    assert expected and set(map(tuple, findings.collect())) == expected
