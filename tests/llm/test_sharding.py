from collections import Counter

import pytest
from pyspark.sql.functions import octet_length

from tests.llm.corpus import (
    TEXTS_SCHEMA,
    assert_native_plan,
    make_df,
    get_physical_plan,
)
from worthline.llm.frames import read_table
from worthline.llm.queries import NUM_SHARDS, document_shards
from worthline.llm.sharding import ShardLayout, find_shard_moves, place, write_shards


def test_slots_are_assigned_round_robin_by_shard_preference():
    layout = ShardLayout.even(7, slots=101)
    owners = {}
    for i in range(layout.slots):
        offset, step = layout.preference(i % 7)
        preferred_slots = (
            (offset + n * step) % layout.slots for n in range(layout.slots)
        )
        owners[next(slot for slot in preferred_slots if slot not in owners)] = i % 7
    assert layout.owners() == [owners[slot] for slot in range(layout.slots)]


def test_slot_counts_are_proportional_to_weights():
    slot_counts = Counter(ShardLayout({0: 1, 5: 1, 9: 2}, slots=1_009).owners())
    assert slot_counts == {0: 252, 5: 252, 9: 505}


@pytest.mark.parametrize(
    ("weights", "slots"), [({0: 1}, 100), ({}, 7), ({0: 0}, 7), ({0: 1}, 1)]
)
def test_rejects_invalid_layout(weights, slots):
    with pytest.raises(ValueError):
        ShardLayout(weights, slots)


def test_sharding_is_balanced_without_shuffle_and_adding_a_shard_moves_few_rows(spark):
    layout = ShardLayout.even(20)
    sharded = place(
        spark.range(100_000).selectExpr("id AS doc_id", "'same' AS text"), layout
    )
    assert_native_plan(sharded)
    assert "hashpartitioning" not in get_physical_plan(sharded)
    owners = layout.owners()
    assert all(owners[row.slot] == row.shard for row in sharded.limit(500).collect())
    assert all(4_700 < n < 5_300 for _, n in sharded.groupBy("shard").count().collect())
    move_counts = dict(
        find_shard_moves(sharded, ShardLayout.even(21))
        .groupBy("new_shard")
        .count()
        .collect()
    )
    assert 4_400 < move_counts[20] and sum(move_counts.values()) < 6_000


def test_write_shards_round_trips_edge_case_rows_with_column_collisions(
    spark, tmp_path
):
    rows = [(1, "a"), (1, "a"), (2, None), (3, ""), (4, "x" * 2_000_000), (None, None)]
    rows += [(None, str(n)) for n in range(50)]
    docs = make_df(
        spark,
        [(*row, "old", -1) for row in rows],
        f"{TEXTS_SCHEMA}, slot string, shard int",
    )
    stored = write_shards(docs, ShardLayout.even(4), str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in stored) == Counter(rows)
    assert len({row.shard for row in stored if row.doc_id == 1}) == 1
    assert {row.shard for row in stored if row.doc_id is None} == {0, 1, 2, 3}
    assert (
        write_shards(
            docs.limit(0), ShardLayout.even(4), str(tmp_path / "none")
        ).collect()
        == []
    )


def test_report_lists_each_document_once(spark, data_dir):
    sf_dir = data_dir / "sf0.01"
    report = document_shards(spark, sf_dir).collect()
    sizes = read_table(spark, sf_dir, "documents").select(
        "doc_id", octet_length("text")
    )
    assert sorted((row.doc_id, row.n_bytes) for row in report) == sorted(
        sizes.collect()
    )
    assert {row.shard for row in report} == set(range(NUM_SHARDS))
