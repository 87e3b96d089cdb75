"""Predefined queries over a folder containing ``documents`` and ``embeddings`` Parquet tables."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    col,
    concat,
    concat_ws,
    crc32,
    floor,
    from_json,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zeroifnull,
    zip_with,
)

from worthline.llm import (
    bpe,
    embeddings,
    jaccard,
    language,
    manifest,
    mixing,
    pii,
    quality,
    secret_scan,
    sharding,
    whitening,
    word_bpe,
)
from worthline.llm.frames import read_table
from worthline.llm.pii_examples import generate_synthetic_examples
from worthline.llm.pii_spans import KINDS
from worthline.llm.secret_examples import fit_default_forest
from worthline.llm.shingles import SimilarityConfig
from worthline.llm.vocabulary import Vocabulary
from worthline.session import limit_arrow_batches, new_scratch_folder

NUM_SHARDS = 64
NUM_FOLDS = 5
GRID_STEPS = 256
NUM_COMPONENTS = 4
NEAR_UNIFORM_MIXTURE = mixing.MixtureConfig(entropy_share=0.9999)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word counts, removed line counts by rule and ``kept`` flag."""
    texts = _read_texts(spark, folder)
    return quality.assess_quality(
        texts, frequent=quality.find_frequent_lines(texts)
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_navigation_lines", "n_boilerplate_lines"),
        *("n_punctuation_lines", "lost_share"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a hash of each document's strict PII matches, plus all spans to redact."""
    texts = _read_texts(spark, folder)
    detected = pii.detect_pii(
        texts, pii.fit_detector(generate_synthetic_examples(texts))
    )
    strict_spans = F.filter("pii", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        kind_spans = F.filter(strict_spans, lambda span: span["kind"] == kind)
        return size(kind_spans).cast("long").alias(f"n_{kind}")

    def serialise_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return detected.select(
        "doc_id",
        *map(count_spans, KINDS),
        sha2(serialise_spans(strict_spans), 256).alias("base_sha256"),
        serialise_spans(col("pii")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""

    @arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        packed = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
        return pa.array((sha256(ids).hexdigest() for ids in packed), pa.string())

    vocabulary = Vocabulary.read()
    return bpe.decode(
        bpe.encode(_read_texts(spark, folder), vocabulary), vocabulary
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    return jaccard.find_similarity_components(
        _read_texts(spark, folder), SimilarityConfig(words=4, percent=85)
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write shards to shared scratch storage and read back each document's slot, shard and size."""
    docs = _load_table(spark, folder, "documents")
    layout = sharding.ShardLayout.even(NUM_SHARDS)
    sharded = sharding.write_shards(docs, layout, new_scratch_folder(spark, "shards"))
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return sharded.select("doc_id", "slot", "shard", n_bytes.alias("n_bytes"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained with one of five folds held out."""
    fold = crc32(col("doc_id").cast("string")) % NUM_FOLDS
    model = language.fit_language_model(
        _load_table(spark, folder, "documents").filter(fold != 0)
    )
    return language.identify_languages(_read_texts(spark, folder), model).select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's same-label matches at cosine >= 0.93, cluster and whether it is kept."""
    return embeddings.find_near_duplicates(
        _load_table(spark, folder, "embeddings"), threshold=0.93
    )


def temperature_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document occurrence in a near-uniform, corpus-sized source mixture."""
    mixed = mixing.mix_sources(
        _load_table(spark, folder, "documents"), NEAR_UNIFORM_MIXTURE
    )
    return mixed.select(
        "doc_id", "source", "weight", "epoch", "block", "position", "n_tokens"
    )


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the documents for secrets, using the ``source`` column as the file path."""
    docs = _load_table(spark, folder, "documents")
    return secret_scan.scan(docs, fit_default_forest(docs), path="source")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first four whitened coordinates of each valid vector, after flooring it to a grid.

    ``deviation`` is the exact squared distance from the mean, multiplied by ``n`` squared. Above
    roughly ten million vectors it overflows a long and is null; use ``wide_deviation`` instead.
    """
    valid_vectors = _load_table(spark, folder, "embeddings").filter(
        whitening.is_valid_vector("embedding")
    )
    quantised = transform("embedding", lambda x: floor(GRID_STEPS * x.cast("double")))
    vectors = valid_vectors.select("vec_id", quantised.alias("embedding"))
    model = whitening.fit_whitening(vectors, components=NUM_COMPONENTS)
    with_deviation = vectors.withColumn(
        "wide_deviation", _scaled_squared_distance(model)
    )
    coordinates = whitening.whiten(with_deviation, model).select(
        "vec_id", "wide_deviation", posexplode("whitened").alias("place", "whitened")
    )
    return coordinates.select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        col("wide_deviation").try_cast("long").alias("deviation"),
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(model.identity_error).alias("identity_error"),
        "wide_deviation",
    )


def word_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's end-of-word BPE token count and digests of IDs and decoded text."""
    tokenizer = word_bpe.WordTokenizer.read()
    return word_bpe.round_trip(_read_texts(spark, folder), tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def manifest_report(docs: DataFrame, presented_text: str = "text") -> DataFrame:
    """Return each document's Merkle manifest entry and proof verification result.

    The manifest is built from ``text``. ``presented_text`` names the column to verify against it.
    """
    config = manifest.ManifestConfig()
    extra_columns = {"presented": config.leaf(text=col(presented_text))}
    doc_manifest = manifest.build_manifest(docs, config, extra_columns)
    siblings = transform("proof", lambda step: concat(step["left"], step["right"]))
    return manifest.verify_proofs(
        doc_manifest.entries, doc_manifest.root, col("presented")
    ).select(
        *("doc_id", "leaf", "subroot", "root"),
        sha2(concat_ws("", siblings), 256).alias("proof_sha256"),
        *("folded_root", "verified"),
    )


def _scaled_squared_distance(model: whitening.WhiteningModel) -> Column:
    """Sum ``(n * x - S) ** 2`` over an integer ``embedding``, returning null beyond 38 digits."""
    decimal_type = "decimal(38,0)"
    sums = from_json(lit(str([int(total) for total in model.sums])), "array<bigint>")

    def squared_deviation(x: Column, total: Column) -> Column:
        deviation = try_subtract(try_multiply(zeroifnull(x), lit(model.count)), total)
        return (deviation.cast("decimal(19,0)") * deviation.cast("decimal(19,0)")).cast(
            decimal_type
        )

    squares = zip_with("embedding", sums, squared_deviation)
    return aggregate(squares, lit(0).cast(decimal_type), try_add)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return _load_table(spark, folder, "documents").select("doc_id", "text")


def _load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    limit_arrow_batches(spark)
    return read_table(spark, folder, name)
