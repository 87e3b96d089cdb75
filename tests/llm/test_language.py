import math
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import SYLLABLES, TEXTS_SCHEMA, make_df, random_text
from worthline.llm import language
from worthline.llm.frames import read_table
from worthline.llm.language import (
    Landmarks,
    TrainingConfig,
    fit_language_model,
    identify_languages,
    spectrum,
)
from worthline.llm.queries import document_languages

LABELLED_SCHEMA = f"{TEXTS_SCHEMA}, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    langs = ["en"] * 400 + ["de", "es"] * 40 + ["ru"] * 5
    rows = [
        (n, random_text(rng, rng.randint(5, 80), lang), lang)
        for n, lang in enumerate(langs)
    ]
    rows += [
        (None, random_text(rng, 9), "en"),
        (1, None, "xx"),
        (2, "123", "yy"),
        (3, "abc", None),
    ]
    return fit_language_model(
        make_df(spark, rows + rows[:9], LABELLED_SCHEMA),
        TrainingConfig(100, landmarks=48),
    )


def test_kernel_computes_normalised_ngram_overlap(monkeypatch):
    def get_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[n : n + size]
            for size in range(1, 5)
            for n in range(len(padded) - size + 1)
        }

    monkeypatch.setattr(language, "_GRAMS_PER_PRODUCT", 16)
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 5)
    texts = ["The cat", "the hat, the mat", "Straße", "語語語", "a", *"bcdefg"]
    spectra = list(map(spectrum, texts))
    ngram_sets = list(map(get_ngrams, texts))
    expected = [
        [len(a & b) / math.sqrt(len(a) * len(b)) for b in ngram_sets]
        for a in ngram_sets
    ]
    landmarks = Landmarks(spectra)
    weights = np.random.default_rng(0).normal(size=(len(texts), 2))
    assert np.allclose(landmarks.kernel(spectra), expected)
    model = language.LanguageModel(
        ["a", "b"], landmarks, landmarks.gram_weights(weights)
    )
    assert np.allclose(model.scores(spectra), expected @ weights)


def test_fit_matches_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rng, langs = Random(5), ["de", "en", "es"] * 6
    texts = [random_text(rng, 15, lang) for lang in langs]
    fitted_model = fit_language_model(
        make_df(spark, list(zip(range(18), texts, langs)), LABELLED_SCHEMA)
    )
    spectra = list(map(spectrum, texts))
    unseen_spectra = [spectrum(random_text(rng, 9, "es"))]
    kernel = Landmarks(spectra).kernel
    targets = np.equal.outer(langs, fitted_model.languages)
    weights = np.linalg.solve(
        kernel(spectra) + TrainingConfig.ridge * np.eye(18), targets
    )
    assert np.allclose(
        fitted_model.scores(unseen_spectra), kernel(unseen_spectra) @ weights, atol=1e-6
    )


def test_ties_resolve_to_first_language(spark):
    landmarks = Landmarks([spectrum("same")])
    tied_model = language.LanguageModel(
        ["aa", "bb"], landmarks, landmarks.gram_weights(np.ones((1, 2)))
    )
    assert (
        identify_languages(make_df(spark, [(1, "same")]), tied_model).first().lang_pred
        == "aa"
    )


def test_identifies_common_and_rare_languages_in_unseen_texts(spark, model):
    rng = Random(2)
    rows = [
        (n, random_text(rng, 12, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 50)
    ]
    predictions = identify_languages(
        make_df(spark, rows, LABELLED_SCHEMA), model
    ).collect()
    assert model.languages == sorted(SYLLABLES)
    assert all(row.lang_pred == row.lang and 0 <= row.score <= 1 for row in predictions)


def test_very_long_text_is_not_truncated(spark, model):
    text = "7 " * 500_000 + random_text(Random(3), 300, "de")
    assert (
        identify_languages(make_df(spark, [(1, text)]), model).first().lang_pred == "de"
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    text = random_text(Random(4), 30, "es")
    rows = [(1, None), (2, ""), (3, "12 + 3 😀"), (None, text), (None, text)]
    docs = make_df(
        spark, [(*row, "old") for row in rows], f"{TEXTS_SCHEMA}, score string"
    )
    results = [
        (row.lang_pred, row.score) for row in identify_languages(docs, model).collect()
    ]
    assert results[:3] == [("und", 0.0)] * 3
    assert results[3] == results[4] and results[3][0] == "es"
    assert identify_languages(docs.limit(0), model).collect() == []


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = fit_language_model(make_df(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(make_df(spark, [(1, "words")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_predicts_held_out_rows_without_label_leakage(spark, data_dir, tmp_path):
    docs = read_table(spark, data_dir / "sf0.01", "documents")
    true_labels = dict(docs.select("doc_id", "lang").collect())
    held_out_ids = {
        doc_id for doc_id in true_labels if crc32(str(doc_id).encode()) % 5 == 0
    }
    masked_lang = when(col("doc_id").isin(held_out_ids), "hidden").otherwise(
        col("lang")
    )
    docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = document_languages(spark, tmp_path).collect()
    assert {row.doc_id for row in report if row.held_out} == held_out_ids
    assert "hidden" not in {row.lang_pred for row in report}
    n_correct = sum(
        row.lang_pred == true_labels[row.doc_id] for row in report if row.held_out
    )
    assert n_correct >= 0.98 * len(held_out_ids)
