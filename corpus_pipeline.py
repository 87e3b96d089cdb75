"""Corpus pipeline from raw documents to token ids: clean, deduplicate, redact, mix and encode.

Each stage takes a Spark session, the previous stage's output and the input directory. Its result
is checkpointed to Parquet and read back, so no stage is recomputed.

Every stage processes texts of any length without truncation, returns an empty DataFrame for empty
input, and ignores columns outside ``COLUMNS``, regardless of their names. A null ``lang`` or
``source`` is passed through.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    regexp_extract,
    size,
    struct,
    zeroifnull,
)

from worthline.llm import bpe, jaccard, mixing, pii, quality, secret_scan
from worthline.llm.frames import read_table, replace_text
from worthline.llm.pii_examples import generate_synthetic_examples
from worthline.llm.secret_examples import fit_default_forest
from worthline.llm.vocabulary import Vocabulary
from worthline.session import get_session, limit_arrow_batches, new_scratch_folder
from worthline.sources.folders import HadoopFileSystem

# Output columns of every stage except the last.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_MAX_ROWS_PER_FILE = 2**33


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and filter out documents that fail the quality rules.

    Null and empty texts are dropped, and thresholds are inclusive. Null ids and duplicate rows get
    no special treatment. ``n_chars`` is recomputed.
    """
    limit_arrow_batches(spark)
    frequent_lines = quality.find_frequent_lines(docs)
    valid_df = quality.assess_quality(
        docs.select(*COLUMNS), frequent=frequent_lines
    ).filter("kept")
    return replace_text(valid_df, col("clean_text")).select(*COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Documents match when their five-word shingles have a Jaccard similarity of at least 80%.
    Duplicate rows collapse to one. Rows with a null id, a null text or no words never match and
    are all retained.
    """
    limit_arrow_batches(spark)
    return jaccard.drop_near_duplicates(docs.select(*COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets, then PII, with placeholders that name their type.

    All rows are retained, including duplicates and rows with a null id. Overlapping matches are
    merged before replacement. Null and empty texts are unchanged, and ``n_chars`` is recomputed.
    """
    limit_arrow_batches(spark)
    without_secrets = secret_scan.redact(
        docs.select(*COLUMNS), fit_default_forest(docs), "source"
    )
    pii_df = pii.detect_pii(
        without_secrets, pii.fit_detector(generate_synthetic_examples(docs))
    )
    return replace_text(pii_df, col("redacted_text")).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count.

    Rows are returned in training order, which interleaves permuted blocks from each source.

    Null is treated as a regular source, and equally sized sources get equal weights. A null or
    empty text counts as one token. Rows with the same id, or with a null id and the same text, are
    kept or dropped together.
    """
    return mixing.sort_for_training(mixing.mix_sources(docs.select(*COLUMNS))).select(
        *COLUMNS
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return ``doc_id``, ``token_ids``, ``n_tokens`` and ``position``.

    Duplicate rows and rows with a null id are included. Null and empty texts produce no tokens.
    Positions increase monotonically, with gaps, in the stored row order set by the mix stage.
    """
    limit_arrow_batches(spark)
    row_key = struct("doc_id", _input_row_position(docs).alias("position")).alias(
        "doc_id"
    )
    encoded = bpe.encode(docs.select(row_key, "text"), Vocabulary.read())
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id.doc_id", "token_ids", n_tokens, "doc_id.position")


def _input_row_position(docs: DataFrame) -> Column:
    """Return each row's position in the input.

    Spark orders input files by size, so file-backed rows are ordered by the part number in the
    file name, then by row index.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return monotonically_increasing_id()
    file_number = regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).try_cast(
        "long"
    )
    return zeroifnull(file_number) * _MAX_ROWS_PER_FILE + metadata["row_index"]


STAGES = [
    ("quality_rules", clean),
    ("jaccard_join", deduplicate),
    ("pii", redact),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``sf_dir``, by way of the shared folder."""
    return run_with_checkpoints(spark, sf_dir, new_scratch_folder(spark, "corpus"))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Checkpoint each stage to ``<output>/<number>_<name>`` and return the final result.

    A checkpoint is renamed into place only once it is fully written, and completed stages are
    skipped, so an interrupted run resumes on restart. An output directory is tied to one input
    directory and rejects any other. Also use a new output directory if the input documents change.
    """
    fs = HadoopFileSystem(spark, output)
    input_marker = (
        f"{fs.root}/_input-{uuid.uuid5(uuid.NAMESPACE_URL, str(sf_dir).rstrip('/'))}"
    )
    if set(fs.children(fs.root, "_input-")) - {input_marker}:
        raise ValueError(f"{output} holds the results of another input")
    fs.make(input_marker)

    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        checkpoint_path = f"{fs.root}/{number}_{name}"
        if not fs.exists(checkpoint_path):
            staging_path = f"{fs.root}/_unfinished/{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            fs.rename(staging_path, checkpoint_path)
        docs = spark.read.parquet(checkpoint_path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' results"
    )
    args = parser.parse_args(argv)
    run_with_checkpoints(get_session(), args.input, args.output)


if __name__ == "__main__":
    main()
