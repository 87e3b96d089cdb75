from collections import Counter
from random import Random
from textwrap import fill

import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import (
    TEXTS_SCHEMA,
    make_df,
    get_physical_plan,
    random_text,
    split_words,
)
from worthline.llm.frames import read_table
from worthline.llm.quality import (
    QualityRules,
    assess_quality,
    first_failed_rule,
    find_frequent_lines,
)
from worthline.llm.queries import line_quality

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_quality_metrics_match_reference(spark):
    rng = Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\t",
        "é\n",
        "\r\n",
        "#",
        " ",
        "\x1c",
        "\x00",
        "😀\x0b",
        "|\x0c",
    ]
    texts = [
        None,
        "",
        " \n ",
        "a " * 8,
        "a " * 9,
        "a\x00b a\x00c " * 4 + "a\x00d a\x00e",
    ]
    texts += ["".join(rng.choices(fragments[: 3 + n % 10], k=n)) for n in range(300)]
    texts.append(random_text(rng, 150_000) + " " + random_text(rng, 30) * 2)
    assessed = (
        assess_quality(make_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .select(*COUNT_COLUMNS)
    )
    assert [tuple(row) for row in assessed.collect()] == [
        reference_counts(t) for t in texts
    ]


@pytest.mark.parametrize(
    ("line", "rule"),
    [
        ("The harbour froze over in the second week of January.", None),
        ('She asked, "Is it far?"', None),
        ("It rose by 3%. Costs fell, and the rest of this line was cut", None),
        ("港は一月に凍った。", None),
        ("Use a | b to pipe the output of the first command into the second.", None),
        ("The prisoners were released under the amnesty of 1974.", None),
        ("Doctors must be licensed under state law.", None),
        ("She uses butter for her cookies.", None),
        ("If x > 3, stop.", None),
        ("« Bonjour », dit-il.", None),
        ("home.", None),
        ("Shop > Garden > Tools", "navigation"),
        ("Copyright 2024 Acme Inc.", "boilerplate"),
        ("Click here to accept all cookies.", "boilerplate"),
        ("Diese Website verwendet Cookies.", "boilerplate"),
        ("Released under the MIT License.", "boilerplate"),
        ("Please enable JavaScript in your browser.", "boilerplate"),
        ("Home | Products | About us | Contact.", "navigation"),
        ("News » World » Europe", "navigation"),
        ("Read more…", "navigation"),
        ("This site uses cookies.", "boilerplate"),
        ("© 2024 All Rights Reserved.", "boilerplate"),
        ("cheap flights hotels deals", "punctuation"),
        ("BUY!! NOW!! CHEAP!!", "punctuation"),
        ("win$$$ big### today.", "punctuation"),
    ],
)
def test_line_is_classified_by_first_failed_rule(line, rule):
    assert first_failed_rule(line, len(line.split()), QualityRules()) == rule


def test_rejects_document_only_when_too_much_text_is_removed(spark):
    valid_text = random_text(Random(2), 30)
    texts = [
        f"Home | About | Contact\n{valid_text}\n\nAll rights reserved.",
        f"{valid_text}\n{'x' * len(valid_text)}",
        f"{valid_text}\n{'x' * (len(valid_text) + 1)}",
        "Too short to keep.",
    ]
    rows = (
        assess_quality(make_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in rows] == [True, True, False, False]
    assert rows[0].clean_text == valid_text + "\n"
    assert (rows[0].n_navigation_lines, rows[0].n_boilerplate_lines) == (1, 1)
    assert (rows[1].lost_share, rows[1].n_punctuation_lines) == (0.5, 1)


def test_preserves_wrapped_prose_but_removes_headings_and_unpunctuated_lists(spark):
    rng = Random(4)
    sentences = (random_text(rng, 45).replace(".", "").title() + "." for _ in range(6))
    paragraph = " ".join(sentences)
    wrapped = [fill(paragraph, width) for width in (30, 72, 100, 160)]
    texts = [
        *wrapped,
        f"A heading\n{wrapped[1]}",
        fill(paragraph.replace(".", "") * 3 + ".", 72),
    ]
    rows = (
        assess_quality(make_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.clean_text for row in rows[:-1]] == [*wrapped, wrapped[1]]
    assert rows[-1].lost_share > 0.7


def test_ambiguous_line_is_classified_by_position_and_frequency(spark):
    rng = Random(5)
    banner = "We value your privacy – truly."
    quote = "So it goes."
    texts = [f"{quote}\n{random_text(rng, 30)}\n{banner}" for _ in range(5)]
    texts += [
        f"{random_text(rng, 30)}\n{banner}\n{quote}",
        *["He baked cookies for them all."] * 9,
    ]
    docs = make_df(spark, [*enumerate(texts), (99, None)])
    rows = (
        assess_quality(docs, frequent=find_frequent_lines(docs))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_boilerplate_lines for row in rows] == [1] * 5 + [0] * 11
    assert not find_frequent_lines(docs.limit(0))


def test_handles_edge_case_rows_and_column_collisions(spark):
    valid_text = random_text(Random(3), 40)
    rows = [
        (1, valid_text, "old", 7),
        (1, valid_text, "old", 7),
        (None, None, None, None),
    ]
    docs = make_df(spark, rows, f"{TEXTS_SCHEMA}, KEPT string, `odd.name` int")
    assessed = assess_quality(docs)
    assert "KEPT" not in assessed.columns and "Exchange" not in get_physical_plan(
        assessed
    )
    actual = [(row.doc_id, row["odd.name"], row.kept) for row in assessed.collect()]
    assert actual == [(1, 7, True), (1, 7, True), (None, None, False)]
    assert assess_quality(docs.limit(0)).collect() == []


def test_filter_results_agree_with_quality_labels(spark, data_dir):
    sf_dir = data_dir / "sf0.01"
    labeled = line_quality(spark, sf_dir).join(
        read_table(spark, sf_dir, "labels"), "doc_id"
    )
    pass_rate = avg(col("kept").cast("int"))
    pass_rate_by_label = dict(
        labeled.filter("NOT base_failed").groupBy("quality").agg(pass_rate).collect()
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.1
