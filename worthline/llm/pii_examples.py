"""Synthetic PII training data for unlabelled corpora, built by injecting fake values into text."""

from __future__ import annotations

import math
import re
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    concat_ws,
    count,
    explode,
    get,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    split,
    struct,
    transform,
    xxhash64,
)

from worthline.llm.frames import sample_by_hash
from worthline.llm.pii_spans import (
    CONTEXT_KEYWORDS,
    KINDS,
    NON_PII_KEYWORDS,
    UNITS,
    Span,
    luhn_sum,
)
from worthline.llm.tasks import with_computed_columns
from worthline.session import checkpoint, checkpoint_with_metrics

# Placeholders: # is a digit, N a digit from 2 to 9, O an octet, H four hex digits and W a word.
PII_TEMPLATES = {
    "email": (
        *(
            "W.W@W.com",
            "W##@W.W.org",
            "Wé@W.fr",
            "W@münW.de",
            "W @ W.net",
            "W(at)W.com",
        ),
        *(
            "W [at] W [dot] com",
            "W.W[at]W[.]org",
            "W at W dot com",
            "W dot W at W dot edu",
        ),
        *(
            "W at W [dot] com",
            "W (at) W (dot) W (dot) uk",
            "W_W@W dot org",
            "W [at] W.com",
        ),
    ),
    "ip": (
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "H:H:H:H:H:H:H:H",
        "2001:H::H:H",
        "fe80::H:H",
    ),
    "card": (
        *("################", "N### #### #### ####", "N###-####-####-####"),
        *("N###.####.####.####", "3### ###### #####", "3##############"),
    ),
    "phone": (
        *("+1 (###) ###-####", "+N# ## #### ####", "+N#/###/#######", "(N##) N##-####"),
        *(
            "N##-N##-####",
            "N##.N##.####",
            "0N ## ## ## ##",
            "0N# #### ####",
            "0N##/#######",
        ),
    ),
}
NON_PII_TEMPLATES = (
    *(
        "20##-0N-1#",
        "1#.0N.19##",
        "0N/1#/20##",
        "20##-0N-1# 1#:3#:0#",
        "19##-20##",
        "1#:2#:4#",
    ),
    *(
        "19## 19## 20## 20##",
        "## ## ### # ## ###",
        "N ### ###",
        "N.###.###.###",
        "N#.######",
    ),
    *(
        "978-#-###-#####-#",
        "978##########",
        "1#########",
        "1############",
        "N######",
        "N#######",
    ),
    *(
        "#.#.#.#.#",
        "N##.9##.#.##",
        "W@#.#.#",
        "W @ N#.##",
        "W at N.##",
        "N000000000000000",
    ),
    *(
        "W at W.com",
        "W at W.py",
        "W at www.W.org",
        "W at W.W",
        "W.W at W.io",
        "W at W-W.html",
    ),
)

_CONTEXT_WORDS = 32
_PLAIN_WORD = re.compile(r"[^\W\d_]+[.,]?")
_NON_PII_FRACTION = 0.4
_MISTYPED_CARD_FRACTION = 0.4


def generate_synthetic_examples(docs: DataFrame, size: int = 4_000) -> DataFrame:
    """Generate about ``size`` training rows of ``text`` and ground-truth ``spans``.

    Each example surrounds fake PII and hard negatives with words sampled from one document, with
    or without context keywords. An empty corpus produces examples with no corpus text.
    """
    words = split(make_valid_utf8("text"), r"\s+")
    word_samples = docs.select(
        "doc_id", transform(array(words), _sample_words)[0].alias("prose")
    )
    empty_context = docs.sparkSession.range(1, numPartitions=1).select(
        lit("").alias("prose")
    )
    contexts, metrics = checkpoint_with_metrics(
        sample_by_hash(word_samples, size - 1, "doc_id").unionByName(
            empty_context, allowMissingColumns=True
        ),
        count=count("*"),
    )
    repeat_index = explode(sequence(lit(1), lit(math.ceil(size / metrics["count"]))))
    seeded = contexts.withColumn("use", repeat_index).select(
        struct("prose", xxhash64("doc_id", "prose", "use").alias("seed")).alias(
            "carrier"
        )
    )
    examples = with_computed_columns(
        seeded,
        "carrier",
        "text string, spans array<struct<kind: string, start: int, end: int>>",
        lambda rows: (
            _inject_values(row["prose"] or "", Random(row["seed"]))
            for row in rows.to_pylist()
        ),
        keep_source=False,
    )
    # Checkpoint so that fitting runs in a separate task. Otherwise it would start a second Python
    # worker, which the executor then keeps alive.
    return checkpoint(examples)


def _sample_words(words: Column) -> Column:
    def sample_word(sample_index: Column) -> Column:
        return get(words, pmod(F.hash("doc_id", sample_index), array_size(words)))

    return concat_ws(" ", transform(sequence(lit(1), lit(_CONTEXT_WORDS)), sample_word))


def _inject_values(context: str, rng: Random) -> tuple[str, list[Span]]:
    # Use only alphabetic words so that real PII in the document isn't labelled as negative.
    words = [word for word in context.split() if _PLAIN_WORD.fullmatch(word)] or ["and"]
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        kind, keyword, value, unit = _generate_value(rng)
        text += "".join(
            f"{word} " for word in rng.choices(words, k=rng.choice((0, 3, 5)))
        )
        text += keyword and keyword + rng.choice((" ", ": ", " no. "))
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += (
            value + unit + rng.choice((" ", " ", " ", ", ", ". ", ".\n", "!! ", " | "))
        )
    return text + rng.choice(words), spans


def _generate_value(rng: Random) -> tuple[str | None, str, str, str]:
    """Return a random ``(kind, keyword, value, unit)``. The kind is None for a hard negative."""
    if rng.random() >= _NON_PII_FRACTION:
        kind = rng.choice(KINDS)
        value = _fill_template(rng.choice(PII_TEMPLATES[kind]), rng)
        if kind == "card" and rng.random() >= _MISTYPED_CARD_FRACTION:
            value = value[:-1] + str(
                -luhn_sum(re.sub(r"\D", "", value[:-1]) + "0") % 10
            )
        return kind, rng.choice(("", rng.choice(CONTEXT_KEYWORDS[kind]))), value, ""
    if rng.random() < 1 / 3:
        template = rng.choice(PII_TEMPLATES["card"] + PII_TEMPLATES["phone"])
        return (
            None,
            rng.choice(NON_PII_KEYWORDS),
            _fill_template(template.lstrip("+"), rng),
            "",
        )
    unit = rng.choice(("", "", f" {rng.choice(UNITS)}"))
    return None, "", _fill_template(rng.choice(NON_PII_TEMPLATES), rng), unit


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: str(rng.randrange(10)),
        "N": lambda: str(rng.randrange(2, 10)),
        "O": lambda: str(rng.randrange(256)),
        "H": lambda: f"{rng.randrange(2**16):04x}",
        "W": lambda: "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 9))),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
