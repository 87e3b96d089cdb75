"""Helpers for building and testing with small synthetic corpora."""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from worthline.llm.tasks import to_record_batch

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh ly".split(),
    "de": "sch ung ein ich keit ge ver ü ö pf tz ach lich ß".split(),
    "es": "ción ñ ado ll rr os as que mente ue ó í ja ez".split(),
    "ru": "ст но то на ен ов ни ра во ко ый щ".split(),
}


def make_df(
    spark: SparkSession, rows: list[tuple], ddl: str = TEXTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_batches([to_record_batch(rows, to_arrow_schema(schema))])
    return spark.createDataFrame(table, schema)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word(rng: Random, lang: str = "en") -> str:
    """Generate a random word from the language's syllables."""
    return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))


def random_text(rng: Random, n_words: int, lang: str = "en") -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    separators = (
        {0: ".\n", 10: ". ", 20: ". "}.get(n % 30, " ") for n in range(1, n_words + 1)
    )
    return "".join(word(rng, lang) + sep for sep in separators).rstrip(".\n ") + "."


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Randomly replace, insert or delete up to ``n_edits`` words."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"x{word(rng)}"] * rng.randint(0, 1)
    return " ".join(words)


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    """Assert that the plan runs entirely in the JVM and has no Cartesian or nested loop joins."""
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
