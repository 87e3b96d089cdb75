"""Language identification by kernel ridge regression over a string kernel.

The kernel counts the character n-grams of length one to four that two texts share, normalised so
that identical texts score one (Ionescu, Popescu and Cahill, 2014). The Nystroem approximation
(Williams and Seeger, 2001) compares texts with only a few hundred landmarks, so prediction is
linear in the corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, create_map, isnotnull, lit, row_number, size

from worthline.llm.frames import hash_uniform, sampling_threshold
from worthline.llm.tasks import map_partitions, iter_chunks, with_computed_columns
from worthline.session import materialize_to_scratch

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 1_000

# N-grams are hashed to this many bits, which bounds the size of each spectrum and of the model.
_NGRAM_HASH_BITS = 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_AT_ONCE = 2**19
_TEXTS_PER_BATCH = 128
_GRAMS_PER_PRODUCT = 8_192
_TRAINING_TASKS = 16


@dataclass(frozen=True)
class TrainingConfig:
    """The maximum sample size per language, and the model's hyperparameters."""

    texts_per_language: int = 2_000
    landmarks: int = 256
    ridge: float = 0.1


class Landmarks:
    """Landmark spectra stored as a bit-packed presence matrix, with one row per distinct n-gram."""

    def __init__(self, spectra: Sequence[np.ndarray]):
        self.grams = np.unique(np.concatenate([np.empty(0, np.int32), *spectra]))
        self.norms = np.sqrt([len(ngrams) for ngrams in spectra])
        self.bits = np.zeros((len(self.grams), (len(spectra) + 7) // 8), dtype=np.uint8)
        for index, ngrams in enumerate(spectra):
            self.bits[np.searchsorted(self.grams, ngrams), index // 8] |= (
                128 >> index % 8
            )

    def kernel(self, spectra: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return self.product(spectra, self._presence, len(self.norms)) / self.norms

    def gram_weights(self, weights: np.ndarray) -> np.ndarray:
        """Precompute n-gram weights from landmark weights, so scoring multiplies a narrow matrix."""
        blocks = (
            self._presence(block) / self.norms @ weights for block in self._bands()
        )
        return np.vstack([np.empty((0, weights.shape[1])), *blocks])

    def product(
        self,
        spectra: Sequence[np.ndarray],
        get_rows: Callable[[slice], np.ndarray],
        width: int,
    ) -> np.ndarray:
        """Multiply the texts' normalised presence matrix by a matrix with one row per n-gram."""
        ngram_to_column = np.full(2**_NGRAM_HASH_BITS, -1, dtype=np.int32)
        ngram_to_column[self.grams] = np.arange(len(self.grams))
        sizes = [len(ngrams) for ngrams in spectra]
        row_idx = np.repeat(range(len(spectra)), sizes)
        col_idx = ngram_to_column[np.concatenate(spectra)]
        result = np.zeros((len(spectra), width))
        for block in self._bands():
            rows = get_rows(block)
            in_block = (block.start <= col_idx) & (col_idx < block.stop)
            presence = np.zeros((len(spectra), len(rows)), dtype=rows.dtype)
            presence[row_idx[in_block], col_idx[in_block] - block.start] = 1
            result += presence @ rows
        return result / np.sqrt(np.maximum(sizes, 1))[:, None]

    def _bands(self) -> Iterator[slice]:
        starts = range(0, len(self.grams), _GRAMS_PER_PRODUCT)
        return (slice(start, start + _GRAMS_PER_PRODUCT) for start in starts)

    def _presence(self, block: slice) -> np.ndarray:
        return np.unpackbits(self.bits[block], 1, len(self.norms)).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``weights`` has a row per landmark n-gram and a column per language."""

    languages: list[str]
    landmarks: Landmarks
    weights: np.ndarray

    def scores(self, spectra: Sequence[np.ndarray]) -> np.ndarray:
        """Return the one-vs-rest regression score for each text and language."""
        return self.landmarks.product(
            spectra, lambda block: self.weights[block], len(self.languages)
        )


def spectrum(text: str | None) -> np.ndarray:
    """Return the sorted, distinct n-gram hashes of the lower-cased text; empty if it has no letters."""
    padded = f" {text.lower()} " if text and any(map(str.isalpha, text)) else ""
    ngrams = np.empty(0, dtype=np.int32)
    for start in range(0, len(padded), _CHARACTERS_AT_ONCE):
        chunk = padded[start : start + _CHARACTERS_AT_ONCE + MAX_NGRAM_LENGTH - 1]
        sorted_hashes = np.sort(np.concatenate([ngrams, *_hash_ngrams(chunk)]))
        ngrams = sorted_hashes[
            np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
        ]
    return ngrams


def fit_language_model(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``. ``doc_id`` is used only for sampling.

    Rows with a null language or no letters are ignored. The executors accumulate the normal
    equations, whose size depends on the number of landmarks rather than the number of rows.

    The model is sent to every task and takes up to 8 MB per language, so more than
    ``MAX_LANGUAGES`` languages raise a ``ValueError``; no language is ever dropped silently.
    """
    sample = _sample_training_ngrams(labelled, config.texts_per_language)
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    landmark_rows = sample.orderBy("turn", "lang").limit(
        max(config.landmarks, len(languages))
    )
    spectra = _to_numpy_arrays(landmark_rows.select("grams").toArrow()["grams"])
    landmarks = Landmarks(spectra)
    if not languages:
        return LanguageModel(languages, landmarks, np.empty((0, 0)))

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple]:
        sums = np.zeros((len(landmarks.norms), len(landmarks.norms) + len(languages)))
        for batch in batches:
            for offset in range(0, len(batch), _TEXTS_PER_BATCH):
                rows = batch.slice(offset, _TEXTS_PER_BATCH)
                kernel = landmarks.kernel(_to_numpy_arrays(rows["grams"]))
                targets = np.array(rows["lang"].to_pylist())[:, None] == np.array(
                    languages
                )
                sums += kernel.T @ np.hstack([kernel, targets])
        yield (sums.tobytes(),)

    partial_sums = map_partitions(
        sample.coalesce(_TRAINING_TASKS), "sums binary", accumulate_normal_equations
    )
    sums = sum(np.frombuffer(row.sums) for row in partial_sums.collect()).reshape(
        len(spectra), -1
    )
    normal_matrix, moments = np.hsplit(sums, [len(spectra)])

    # Whitening the landmark kernel reduces the problem to ordinary ridge regression.
    eigenvalues, eigenvectors = np.linalg.eigh(landmarks.kernel(spectra))
    above_tolerance = eigenvalues > 1e-6 * eigenvalues[-1]
    basis = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    regularised = basis.T @ normal_matrix @ basis + config.ridge * np.eye(
        basis.shape[1]
    )
    weights = basis @ np.linalg.solve(regularised, basis.T @ moments)
    return LanguageModel(languages, landmarks, landmarks.gram_weights(weights))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, predicted from the full text, and its regression ``score`` clipped to [0, 1].

    A text that is null or has no letters gets "und" and 0, as does every text if the model had no
    training data. Ties are broken alphabetically. No shuffle is needed, duplicate rows get identical
    results, and empty input gives empty output. Other columns are preserved, unless they have the
    same name as an output column.
    """

    def predict(texts: pa.Array) -> Iterator[tuple]:
        for spectra in iter_chunks(map(spectrum, texts.to_pylist()), _TEXTS_PER_BATCH):
            for ngrams, scores in zip(spectra, model.scores(spectra)):
                if len(ngrams) and model.languages:
                    yield model.languages[scores.argmax()], round(
                        min(max(scores.max(), 0), 1), 6
                    )
                else:
                    yield UNDETERMINED, 0.0

    return with_computed_columns(
        docs, "text", "lang_pred string, score double", predict
    )


def _sample_training_ngrams(labelled: DataFrame, max_texts: int) -> DataFrame:
    """Sample up to ``max_texts`` texts per language, with their rank (``turn``) and ``grams``."""
    valid_rows = labelled.select("doc_id", "lang", "text").filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    counts = valid_rows.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    thresholds = create_map(
        *(
            lit(x)
            for lang, n in counts
            for x in (lang, sampling_threshold(max_texts, n))
        )
    )
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(hash_uniform("doc_id"), "text")
    )
    sampled = (
        valid_rows.filter(
            hash_uniform("doc_id") < thresholds.cast("map<string, double>")[col("lang")]
        )
        .select("lang", "text", rank.alias("turn"))
        .filter(col("turn") <= max_texts)
        .repartition(_TRAINING_TASKS, "lang", "turn")
    )
    features = with_computed_columns(
        sampled,
        "text",
        "grams array<int>",
        lambda texts: ((spectrum(text),) for text in texts.to_pylist()),
        keep_source=False,
    )
    return materialize_to_scratch(features.filter(size("grams") > 0))


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    hashes = np.ones(len(code_points) + 1, dtype=np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[offset:]
        ) * _HASH_MULTIPLIER
        yield (hashes >> (32 - _NGRAM_HASH_BITS)).view(np.int32)


def _to_numpy_arrays(lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [item.values.to_numpy() for item in lists]
