import re

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import get_physical_plan
from worthline.llm import frames


@pytest.mark.parametrize(
    ("how", "expected"), [("left_semi", [0, 1]), ("left_anti", [2, 3, 4])]
)
def test_deduplicates_ids_before_shuffle(spark, monkeypatch, how, expected):
    monkeypatch.setattr(frames, "BROADCAST_IDS", 10)
    ids_df = spark.range(100, numPartitions=4).select((col("id") % 2).alias("doc_id"))
    filtered_df = frames.filter_by_ids(spark.range(5).toDF("doc_id"), ids_df, how)

    assert re.search(
        r"Exchange hashpartitioning\(doc_id.*\n.*HashAggregate",
        get_physical_plan(filtered_df),
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == expected
