"""Secret scanning with a random forest classifier to filter out false positives.

A high-recall regex extracts long tokens and assigned values as candidates. The forest is trained on
labelled findings and compiled to a single SQL expression for inference.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    transform,
    when,
    xxhash64,
)

from worthline.llm.frames import sample_by_hash
from worthline.operators.rows import with_columns_evaluated_once
from worthline.session import checkpoint_with_metrics

MASK = "[SECRET]"

# Common words in identifiers and placeholders, always included in the dictionary.
CODE_WORDS = tuple("""
    access account api builder change class client config connection data default dummy env example
    factory file get handler here http index insert key manager name none null password path
    placeholder replace request response sample secret server service set string test token user
    value your
    """.split())

_CREDENTIAL_KEYWORD = "(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key)"
_NAME_END = r"""["']?[ \t]*+"""
_ASSIGNMENT_OPERATOR = r"[:=][ \t]*+"
_QUOTED = r"""["'][^\s"']"""
_BARE = r"""[^\s"',;:=?&@()<>]"""
# Treat a credential name in an assignment as context for its value, regardless of its length.
_NOT_CREDENTIAL_NAME = f"(?!(?<={_CREDENTIAL_KEYWORD}){_NAME_END}[:=])"
_TOKEN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
_CANDIDATE = "|".join(
    [
        f"{_CREDENTIAL_KEYWORD}{_NAME_END}{_ASSIGNMENT_OPERATOR}(?:{_QUOTED}++|{_BARE}++)",
        f"{_ASSIGNMENT_OPERATOR}(?:{_QUOTED}{{8,}}+|{_BARE}{{8,}}+{_NOT_CREDENTIAL_NAME})",
        _TOKEN + _NOT_CREDENTIAL_NAME,
    ]
)
_ASSIGNMENT = f"""^(?:{_CREDENTIAL_KEYWORD}{_NAME_END})?{_ASSIGNMENT_OPERATOR}["']?"""
_CONTEXT_CHARACTERS = 40

# Count features computed on the value: character classes, then character transitions.
_COUNT_FEATURE_PATTERNS = (
    *("[a-z]", "[A-Z]", "[0-9]", "[0-9a-fA-F]", "[^A-Za-z0-9]", "[/.]"),
    *("[a-z](?=[A-Z])|[A-Z](?=[a-z])", "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
    *("(?i)[aeiou](?=[b-df-hj-np-tv-z])", r"(.)(?=\1)"),
)
# Boolean features matched against the lowercased path, surrounding context and value.
_MATCH_FEATURE_PATTERNS = (
    ("path", "test|example|sample|fixture|mock|docs?/|readme"),
    ("path", r"\.env|config|settings|credential|secret|deploy"),
    ("path", r"lock|\.sum$|\.min\.|vendor"),
    ("before", rf"({_CREDENTIAL_KEYWORD}|bearer|basic|credentials?)( is)?\W*$"),
    ("before", "auth|private|login|access"),
    ("before", r"(sha\d*|md5|hash|digest|checksum|commit|etag|integrity|id)\W*$"),
    ("before", "example|sample|dummy|fake"),
    ("before", r"pub(lic)?[ _-]?key|ssh-\w+ $|base64,$"),
    ("before", r"[?&]\w+=$"),
    ("before", r"""[:=]\s*["']?$"""),
    ("after", "example|placeholder|replace"),
    ("after", "^@"),
    (
        "value",
        "^(akia|aiza|gh[opsru]_|github_pat_|glpat-|hf_|npm_|[rs]k[_-]|xox[abprs]-)",
    ),
    ("value", r"^(sha\d+[:-]|data:|(\w+:)?//)"),
    ("value", "^[$<{%]"),
)


@dataclass(frozen=True)
class Forest:
    """A trained model: its feature ``dictionary`` and one SQL expression over ``features`` per tree."""

    dictionary: Sequence[str]
    trees: Sequence[str]


def find_common_words(docs: DataFrame, size: int = 4_000) -> list[str]:
    """Return the most frequent words of 3 to 10 lowercase ASCII letters in the corpus.

    ``size`` caps the dictionary, which is embedded in the query plan. The cap drops no candidates,
    but identifiers made of rarer words look more random to the model than they are.
    """
    word = explode(regexp_extract_all("text", lit("[a-z]{3,}+"), 0)).alias("word")
    counts = docs.select(word).filter(F.length("word") <= 10).groupBy("word").count()
    return [row.word for row in counts.orderBy(desc("count"), "word").take(size)]


def find_candidates(docs: DataFrame, path: str = "path") -> DataFrame:
    """Extract candidate secrets from each document's full text, for labelling or for ``scan``.

    A candidate is any value assigned to a name ending in a credential keyword, any other assigned
    value of at least 8 characters, or any contiguous token of at least 20 characters.

    Each row has ``doc_id``, ``path``, ``value``, its ``start`` and ``end`` offsets in code points
    (end exclusive), and the ``before`` and ``after`` context, which stops at adjacent candidates.
    """
    texts = docs.select("doc_id", col(path).alias("path"), "text")
    split_df = _with_matches_and_gaps(
        texts.filter(_may_contain_candidates()).withColumn("version", xxhash64("text"))
    )
    document_key = ["doc_id", "path", "version"]
    candidates = split_df.select(
        "doc_id", "version", inline(_candidate_structs())
    ).distinct()
    end = F.sum("advance").over(Window.partitionBy(*document_key).orderBy("number"))
    start = (end - F.length("value")).alias("start")
    return candidates.select(
        "doc_id", "path", "value", start, end.alias("end"), "before", "after"
    )


def fit_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = (),
    trees: int = 25,
    depth: int = 7,
    max_findings: int = 20_000,
) -> Forest:
    """Train a random forest on at most ``max_findings`` candidates labelled with ``is_secret``.

    Findings with a null label or value are dropped. With no training data, the model classifies
    every candidate as a secret.
    """
    words = sorted(
        {word for word in (*CODE_WORDS, *dictionary) if re.fullmatch("[a-z]{3,}", word)}
    )
    labelled_df = findings.select("path", "value", "before", "after", "is_secret")
    sample_df = sample_by_hash(
        labelled_df.dropna(subset=["value", "is_secret"]),
        max_findings,
        *labelled_df.columns,
    )
    training_df, metrics = checkpoint_with_metrics(
        sample_df.select(
            array_to_vector(expr(_features_sql(words))).alias("features"),
            col("is_secret")
            .cast("double")
            .alias("label", metadata=_binary_label_metadata()),
        ),
        count=count("*"),
    )
    if not metrics["count"]:
        return Forest(words, ["1"])
    params = {"numTrees": trees, "maxDepth": depth, "featureSubsetStrategy": "onethird"}
    model = RandomForestClassifier(**params, seed=0).fit(training_df)
    return Forest(
        words,
        [_tree_to_sql(iter(t.toDebugString.splitlines()[1:])) for t in model.trees],
    )


def score_candidates(candidates: DataFrame, forest: Forest) -> DataFrame:
    """Add or replace ``score``, the fraction of trees that classify the candidate as a secret."""
    return candidates.withColumn("score", expr(_score_sql(forest)))


def scan(
    docs: DataFrame, forest: Forest, path: str = "path", min_score: float = 0.5
) -> DataFrame:
    """Return one row per detected secret: a candidate whose ``score`` is at least ``min_score``.

    The secret value is omitted. Use ``fingerprint`` to find other occurrences of the same secret.

    Texts are never truncated, and a tied vote counts as a secret at the default threshold. Null and
    empty texts yield no findings, a null path is treated as empty, and a null ``doc_id`` is
    preserved. Duplicate rows are reported once. Other columns are dropped, and empty input gives
    empty output.
    """
    scored_df = score_candidates(find_candidates(docs, path), forest)
    secrets = with_columns_evaluated_once(scored_df, score=col("score")).filter(
        col("score") >= min_score
    )
    fingerprint = sha2("value", 256).alias("fingerprint")
    return secrets.select("doc_id", "path", "start", "end", fingerprint, "score")


def redact(
    docs: DataFrame, forest: Forest, path: str = "path", min_score: float = 0.5
) -> DataFrame:
    """Replace each secret that ``scan`` would report in ``text`` with ``MASK``.

    Candidates are scored within their row, so no shuffle is needed. All rows and other columns are
    preserved. Texts without candidates, including null and empty texts, are unchanged.
    """
    # Rename columns by position to support arbitrary column names.
    name_by_alias = {f"_{i}": name for i, name in enumerate(docs.columns)}
    split_df = _with_matches_and_gaps(
        docs.select("*", "text", path).toDF(*name_by_alias, "text", "path")
    )
    scores = expr(f"transform(candidates, c -> {_score_sql(forest, 'c.')})")
    scored_df = with_columns_evaluated_once(
        split_df.withColumn("candidates", _candidate_structs()), scores=scores
    )

    def redact_and_append_gap(match: Column, i: Column) -> Column:
        masked = concat(regexp_extract(match, _ASSIGNMENT, 0), lit(MASK))
        replacement = when(get("scores", i) >= min_score, masked).otherwise(match)
        return concat(replacement, get("gaps", i + 1))

    text = concat(
        get("gaps", 0), concat_ws("", transform("matches", redact_and_append_gap))
    )
    columns = (
        text if name.lower() == "text" else alias
        for alias, name in name_by_alias.items()
    )
    return scored_df.select(*columns).toDF(*docs.columns)


def _may_contain_candidates() -> Column:
    """Build a cheap prefilter that rules out most texts before the full regex runs."""
    return (
        col("text").contains(":")
        | col("text").contains("=")
        | col("text").rlike(_TOKEN)
    )


def _with_matches_and_gaps(texts: DataFrame) -> DataFrame:
    """Split each text into candidate ``matches`` and the ``gaps`` around them."""
    gaps = when(_may_contain_candidates(), F.split("text", _CANDIDATE)).otherwise(
        array("text")
    )
    matches = when(F.size("gaps") > 1, regexp_extract_all("text", lit(_CANDIDATE), 0))
    return with_columns_evaluated_once(
        with_columns_evaluated_once(texts, gaps=gaps), matches=matches
    )


def _candidate_structs() -> Column:
    def build_candidate(match: Column, i: Column) -> Column:
        gap = get("gaps", i)
        assignment = regexp_extract(match, _ASSIGNMENT, 0)
        return struct(
            "path",
            i.alias("number"),
            regexp_replace(match, _ASSIGNMENT, "").alias("value"),
            (F.length(gap) + F.length(match)).alias("advance"),
            concat(F.right(gap, lit(_CONTEXT_CHARACTERS)), assignment).alias("before"),
            F.left(get("gaps", i + 1), lit(_CONTEXT_CHARACTERS)).alias("after"),
        )

    return transform("matches", build_candidate)


def _score_sql(forest: Forest, prefix: str = "") -> str:
    """Build SQL for a candidate's fraction of positive votes. ``prefix`` qualifies its fields."""
    votes = (
        f"aggregate(array({', '.join(forest.trees)}), 0, (total, vote) -> total + vote)"
    )
    vote_totals = f"transform(array({_features_sql(forest.dictionary, prefix)}), features -> {votes})"
    return f"{vote_totals}[0] / {len(forest.trees)}"


def _features_sql(dictionary: Sequence[str], prefix: str = "") -> str:
    value = f"{prefix}value"
    length = f"greatest(length({value}), 1)"
    features = [
        length,
        *(
            f"regexp_count({value}, {_sql_literal(pattern)}) / {length}"
            for pattern in _COUNT_FEATURE_PATTERNS
        ),
        f"{_dictionary_coverage_sql(dictionary, value)} / {length}",
        *(
            f"ifnull(lower({prefix}{name}), '') RLIKE {_sql_literal(pattern)}"
            for name, pattern in _MATCH_FEATURE_PATTERNS
        ),
    ]
    return f"array({', '.join(f'double({feature})' for feature in features)})"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _dictionary_coverage_sql(dictionary: Sequence[str], value: str) -> str:
    """Build SQL that counts the letters in a value that are covered by a dictionary word."""
    words = ", ".join(f"'{word}'" for word in dictionary)
    max_word_length = max(map(len, dictionary))
    # Bit i of the mask is set if letter i of the run is covered.
    mask = f"""
        aggregate(sequence(0, length(run) - 3), 0L, (mask, start) ->
            aggregate(sequence(3, least({max_word_length}, length(run) - start)), mask, (covered, size) ->
                if(substr(run, start + 1, size) IN ({words}),
                   covered | shiftleft(shiftleft(1L, size) - 1, start), covered)))
    """
    runs = f"regexp_extract_all(lower({value}), '[a-z]{{3,62}}', 0)"
    return f"aggregate({runs}, 0, (letters, run) -> letters + bit_count({mask}))"


def _binary_label_metadata() -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": 2}}


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert a tree's ``toDebugString`` lines to nested SQL conditionals that return 0 or 1."""
    line = next(lines).strip()
    if split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line):
        left = _tree_to_sql(lines)
        _ = next(lines)
        right = _tree_to_sql(lines)
        return f"if(features[{split[1]}] <= {split[2]}D, {left}, {right})"
    return str(round(float(line.removeprefix("Predict: "))))
