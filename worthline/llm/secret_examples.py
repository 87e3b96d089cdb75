"""Synthetic secret-scanning training data for unlabelled corpora, from hashes and corpus words.

None of the values is a real credential. High-entropy values appear with both labels, so the forest
has to learn from the surrounding context.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    col,
    concat_ws,
    expr,
    get,
    inline,
    lit,
    pmod,
    replace,
    reverse,
    sha2,
    split,
    struct,
    translate,
    unhex,
)

from worthline.llm.secret_scan import CODE_WORDS, Forest, find_common_words, fit_forest
from worthline.operators.rows import with_columns_evaluated_once
from worthline.session import checkpoint

# Text that precedes a value. W is a placeholder for any word.
_CREDENTIAL_PREFIXES = (
    *(
        'token = "',
        "api_key: ",
        "SECRET=",
        "password = '",
        "Authorization: Bearer ",
        'key="',
    ),
    *(
        "W_password =   ",
        '"W_secret": "',
        "passwd: ",
        "W_TOKEN=",
        "?access_token=",
        "pwd=",
    ),
    *("--password ", "Authorization: Basic ", "the API key is ", "PRIVATE KEY----- "),
)
_HASH_PREFIXES = (
    "commit ",
    "sha256: ",
    'checksum = "',
    "md5 ",
    'etag: "',
    "request_id=",
    'id = "',
)
_GENERIC_PREFIXES = (
    "",
    "W ",
    "W: ",
    'W = "',
    '"W": "',
    "W_W=",
    "?v=",
    "&W=",
    "see: ",
    'class="',
    "W_id: ",
)
_PUBLIC_PREFIXES = (
    "ssh-rsa ",
    "ssh-ed25519 ",
    'public_key = "',
    "PUBLIC KEY----- ",
    ";base64,",
)
_GENERIC_PATHS = (
    "",
    "",
    "",
    "src3",
    "src12",
    "web/page.html",
    "app/main.py",
    "config/settings.yml",
)
_SECRET_PATHS = (*_GENERIC_PATHS, ".env", "deploy/run.sh")
_NON_SECRET_PATHS = (
    *_GENERIC_PATHS,
    "docs/readme.md",
    "tests/fixture.py",
    "package-lock.json",
)

_HEX = "left(hex, 32 + 8 * (size % 5))"
_RANDOM = "left(if(size % 2 = 0, base64, translate(base64, '+/', '-_')), 8 + 2 * size)"
_PASSWORD = "left(letters, 4 + size % 12) || substr('!#$%*', 1 + size % 10, 1)"
_UUID = "regexp_replace(hex, '(.{8})(.{4})(.{4})(.{4})(.{12}).*', '$1-$2-$3-$4-$5')"

# Each template is (is_secret, SQL expression for the value, prefixes, suffix).
_EXAMPLE_TEMPLATES = (
    (True, _HEX, _CREDENTIAL_PREFIXES, ""),
    (True, _RANDOM, _CREDENTIAL_PREFIXES, ""),
    (True, _PASSWORD, _CREDENTIAL_PREFIXES, ""),
    (True, _UUID, _CREDENTIAL_PREFIXES, ""),
    (
        True,
        "if(size % 2 = 0, w1, initcap(w1)) || size * 67 || repeat('!', size % 2)",
        _CREDENTIAL_PREFIXES,
        "",
    ),
    (True, "left(letters, 8 + size)", ("W://W:", ":"), "@"),
    (
        True,
        "elt(1 + size % 4, 'ghp_', 'sk-', 'xoxb-', 'AIza') || left(letters, 20 + size)",
        (*_CREDENTIAL_PREFIXES, *_GENERIC_PREFIXES),
        "",
    ),
    (
        True,
        "left(w1, 3) || '_' || left(letters, 20 + size)",
        (*_CREDENTIAL_PREFIXES, "", ""),
        "",
    ),
    (
        True,
        "'AKIA' || upper(left(letters, 16))",
        (*_CREDENTIAL_PREFIXES, *_GENERIC_PREFIXES),
        "",
    ),
    (False, _HEX, (*_HASH_PREFIXES, *_GENERIC_PREFIXES), ""),
    (False, _RANDOM, (*_HASH_PREFIXES, *_GENERIC_PREFIXES), ""),
    (False, _UUID, (*_HASH_PREFIXES, *_GENERIC_PREFIXES), ""),
    (
        False,
        "upper(left(letters, 8 + size))",
        (*_HASH_PREFIXES, *_GENERIC_PREFIXES),
        "",
    ),
    (False, "left(base64 || reverse(letters), 24 + 4 * size)", _PUBLIC_PREFIXES, ""),
    (
        False,
        "'sha' || elt(1 + size % 3, '256', '384', '512') || '-' || base64",
        ('integrity="', '"integrity": "', ""),
        "",
    ),
    (
        False,
        "concat_ws('/', repeat('https:', size % 2) || '/', w1 || '.com', left(letters, size))",
        ("https:", 'href="', '"W": "'),
        "",
    ),
    (
        False,
        "concat_ws('/', '/', w1 || '.org', w2, w3, size)",
        ("https:", "path = ", *_CREDENTIAL_PREFIXES),
        "",
    ),
    (False, "'data:image/png;base64,' || base64", ('src="', '"W": "'), ""),
    (
        False,
        "left(w1 || w2 || w3 || w4 || w5 || w1 || w2, 20 + size % 8)",
        _GENERIC_PREFIXES,
        "",
    ),
    (
        False,
        "initcap(left(w1 || reverse(w2) || w3 || reverse(w4) || w5, 24))",
        _GENERIC_PREFIXES,
        "",
    ),
    (
        False,
        "w1 || initcap(w2) || initcap(w3) || initcap(w4)",
        (*_CREDENTIAL_PREFIXES, *_GENERIC_PREFIXES),
        "",
    ),
    (
        False,
        "elt(1 + size % 4, w1, initcap(w1), w1 || '.' || w2, string(size))",
        _CREDENTIAL_PREFIXES,
        "",
    ),
    (False, "upper(concat_ws('_', 'your', w1, 'key_here'))", _CREDENTIAL_PREFIXES, ""),
    (
        False,
        "if(size % 2 = 0, '$' || upper(w1), '{{' || w1 || '_' || w2 || '}}')",
        _CREDENTIAL_PREFIXES,
        "",
    ),
    (
        False,
        "repeat(substr('x0X*', 1 + size % 4, 1), 3 + size)",
        _CREDENTIAL_PREFIXES,
        "",
    ),
)


def fit_default_forest(docs: DataFrame) -> Forest:
    """Fit a forest on synthetic findings, using the common words in ``docs`` as its dictionary."""
    words = find_common_words(docs)
    return fit_forest(
        generate_synthetic_findings(docs.sparkSession, words), words, depth=10
    )


def generate_synthetic_findings(
    spark: SparkSession, words: Sequence[str], count: int = 5_200
) -> DataFrame:
    """Generate ``count`` labelled findings. The output is deterministic for the same ``words``."""

    def choose_by_hash(choices: Sequence[str], salt: str) -> Column:
        options = split(lit("\n".join(choices)), "\n")
        return get(options, pmod(F.hash("id", lit(salt)), lit(len(choices))))

    digest = sha2(col("id").cast("string"), 384)
    template_inputs = with_columns_evaluated_once(
        spark.range(count, numPartitions=1),
        hex=digest,
        base64=base64(unhex(digest)),
        letters=translate(base64(unhex(digest)), "+/", ""),
        size=pmod(F.hash("id"), lit(30)),
        **{
            f"w{n}": choose_by_hash((*CODE_WORDS, *words), f"word {n}")
            for n in range(1, 6)
        },
    )
    templates = [
        struct(
            choose_by_hash(
                _SECRET_PATHS if is_secret else _NON_SECRET_PATHS, "path"
            ).alias("path"),
            expr(value_sql).alias("value"),
            concat_ws(
                " ", "w5", _fill_word_placeholders(choose_by_hash(prefixes, "lead"))
            ).alias("before"),
            concat_ws(" ", lit(suffix), "w3", "w2").alias("after"),
            lit(is_secret).alias("is_secret"),
        )
        for is_secret, value_sql, prefixes, suffix in _EXAMPLE_TEMPLATES
    ]
    selected_template = F.slice(
        array(*templates), (col("id") % len(templates) + 1).cast("int"), 1
    )
    return checkpoint(template_inputs.select(inline(selected_template)))


def _fill_word_placeholders(prefix: Column) -> Column:
    return replace(prefix, lit("W"), reverse("w4"))
