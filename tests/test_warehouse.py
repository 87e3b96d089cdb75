from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, raise_error, struct
from pyspark.sql.types import ArrayType, DateType, StructType, TimestampNTZType

from tests.rows import day, frame, collect_sorted_rows, make_df_from_ddl
from worthline.operators import checks
from worthline.operators.checks import CheckFailed, require
from worthline.operators.joins import LookupKeys
from worthline.plans import setup
from worthline.schemas import bronze
from worthline.schemas.listing import TABLES
from worthline.schemas.table import Table
from worthline.session import get_shared_folder, run_concurrently
from worthline.sources import warehouse as storage
from worthline.sources.folders import HadoopFileSystem
from worthline.sources.loads import LoadName
from worthline.sources.warehouse import Warehouse

DDL = "name string, part string, amount bigint"
CURRENT_TABLE = Table("silver", "current", DDL + " not null", key=("name",))
OTHER_TABLE = Table("gold", "other", DDL)
EVENTS_TABLE = Table("bronze", "events", DDL, append_only=True)
PARTITIONED_TABLE = Table(
    "silver", "parted", DDL, key=("name", "part"), partition_by=("part",)
)
UPSERT_TABLE = Table("silver", "upserted", DDL, key=("name", "part"), upserted=True)


def rows(*values):
    return make_df_from_ddl(DDL, list(values))


def stored(warehouse, table):
    """Return the table's sorted rows, asserting that reading it through the catalog matches."""
    table_rows = collect_sorted_rows(warehouse.read(table))
    catalog_df = warehouse.spark.table(warehouse.sql_name(table))
    assert (catalog_df.columns, collect_sorted_rows(catalog_df)) == (
        table.columns,
        table_rows,
    ), table
    return table_rows


def add_up(df):
    return df.groupBy("name", "part").agg(F.sum("amount").alias("amount"))


def test_replace_overwrites_existing_rows(warehouse):
    warehouse.replace({CURRENT_TABLE: rows(("A", "x", 1), ("B", "x", 2))})
    snapshot_df = warehouse.read(CURRENT_TABLE)
    assert len(stored(warehouse, CURRENT_TABLE)) == 2
    assert warehouse.replace({CURRENT_TABLE: rows(("C", "x", 3))}) == {CURRENT_TABLE: 1}
    assert stored(warehouse, CURRENT_TABLE) == [("C", "x", 3)]
    assert snapshot_df.count() == 2


@pytest.mark.parametrize(
    "bad",
    [[("B", "x", 1), ("B", "y", 2)], [(None, "x", 1)], [("B", "x", None)]],
    ids=str,
)
@pytest.mark.parametrize("small_rows", [storage.SMALL_LOAD_ROWS, 0])
def test_failed_check_leaves_all_tables_unchanged(
    warehouse, monkeypatch, bad, small_rows
):
    monkeypatch.setattr(storage, "SMALL_LOAD_ROWS", small_rows)
    warehouse.replace(
        {OTHER_TABLE: rows(("A", "x", 1)), CURRENT_TABLE: rows(("A", "x", 1))}
    )
    with pytest.raises(CheckFailed):
        warehouse.replace({OTHER_TABLE: rows(("B", "x", 2)), CURRENT_TABLE: rows(*bad)})
    assert (
        stored(warehouse, OTHER_TABLE)
        == stored(warehouse, CURRENT_TABLE)
        == [("A", "x", 1)]
    )


def test_integer_key_validation_is_exact_without_grouping_by_key(monkeypatch):
    def validate_ids(*ids):
        return checks.require_valid_key(
            "ids", make_df_from_ddl("id bigint", [(n,) for n in ids]), ["id"]
        )

    ids = [-(2**63), *range(-130, 130), 2**63 - 1]
    with pytest.raises(CheckFailed, match=r"2 keys \(id\) repeat"):
        validate_ids(*ids, 63, -64)
    with pytest.raises(CheckFailed, match="1 rows have a null"):
        validate_ids(*ids, None)
    monkeypatch.delattr(checks, "key_report")
    assert (validate_ids(*ids), validate_ids()) == (262, 0)


def test_failed_write_or_custom_check_leaves_table_unchanged(warehouse):
    warehouse.replace({CURRENT_TABLE: rows(("A", "x", 1))})
    failing_df = (
        rows(("B", "x", 2)).repartition(2).withColumn("part", raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace({CURRENT_TABLE: failing_df})
    with pytest.raises(CheckFailed):
        warehouse.replace(
            {CURRENT_TABLE: rows()},
            lambda staged: require(staged[CURRENT_TABLE].count(), "empty"),
        )
    assert stored(warehouse, CURRENT_TABLE) == [("A", "x", 1)]


def test_failed_rename_rolls_back_earlier_tables(warehouse, monkeypatch):
    warehouse.replace(
        {OTHER_TABLE: rows(("A", "x", 1)), CURRENT_TABLE: rows(("A", "x", 1))}
    )
    original_rename = HadoopFileSystem.rename

    def fail_silver_rename(fs, source, target):
        if "/silver/" in target:
            raise OSError("refused")
        original_rename(fs, source, target)

    monkeypatch.setattr(HadoopFileSystem, "rename", fail_silver_rename)
    with pytest.raises(OSError, match="refused"):
        warehouse.replace(
            {OTHER_TABLE: rows(("B", "x", 2)), CURRENT_TABLE: rows(("B", "x", 2))}
        )
    assert (
        stored(warehouse, OTHER_TABLE)
        == stored(warehouse, CURRENT_TABLE)
        == [("A", "x", 1)]
    )


def test_labelled_append_is_idempotent(warehouse):
    for label in ("first", "a/b c", "first"):
        warehouse.load({EVENTS_TABLE: rows((label, "x", 1))}, label)
    assert stored(warehouse, EVENTS_TABLE) == [("a/b c", "x", 1), ("first", "x", 1)]


def test_load_overwrites_only_affected_partitions(warehouse):
    warehouse.load({PARTITIONED_TABLE: rows(("A", "x", 1), ("B", "it's 1:2/3", 2))})
    assert len(stored(warehouse, PARTITIONED_TABLE)) == 2
    warehouse.load({PARTITIONED_TABLE: rows(("C", "it's 1:2/3", 3))})
    assert stored(warehouse, PARTITIONED_TABLE) == [
        ("A", "x", 1),
        ("C", "it's 1:2/3", 3),
    ]
    assert collect_sorted_rows(warehouse.read(PARTITIONED_TABLE, ["x"])) == [
        ("A", "x", 1)
    ]


def test_merge_writes_only_affected_keys_and_is_idempotent_across_compaction(warehouse):
    def count_physical_rows():
        return warehouse.spark.table(
            f"{warehouse.sql_name(UPSERT_TABLE)}_files"
        ).count()

    expected = [("A", "x", 1), ("B", "y", 2), ("C", "y", 1)]
    warehouse.merge(UPSERT_TABLE, rows(("A", "x", 1), ("B", "y", 1)), add_up, "0")
    warehouse.merge(UPSERT_TABLE, rows(), add_up)
    for _ in range(2):
        warehouse.merge(
            UPSERT_TABLE, rows(("B", "y", 1), ("C", "y", 1)), add_up, "run 1"
        )
    assert (stored(warehouse, UPSERT_TABLE), count_physical_rows()) == (expected, 4)

    warehouse.compact(UPSERT_TABLE)
    warehouse.merge(UPSERT_TABLE, rows(("B", "y", 1), ("C", "y", 1)), add_up, "run 1")
    assert (stored(warehouse, UPSERT_TABLE), count_physical_rows()) == (expected, 3)
    warehouse.merge(UPSERT_TABLE, rows(("B", "y", -5)), add_up, "run 2")
    assert stored(warehouse, UPSERT_TABLE)[1] == ("B", "y", -3)


def test_merge_triggers_compaction_at_load_threshold(warehouse, monkeypatch):
    monkeypatch.setattr(storage, "LOADS_PER_COMPACTION", 3)
    for label in "abccd":
        warehouse.merge(UPSERT_TABLE, rows(("A", "x", 1)), add_up, label)
    assert stored(warehouse, UPSERT_TABLE) == [("A", "x", 4)]
    assert (
        warehouse.spark.table(f"{warehouse.sql_name(UPSERT_TABLE)}_files").count() == 2
    )


def test_rows_scanned_by_small_merge_do_not_grow_with_table_size(
    spark, warehouse, monkeypatch
):
    def record_rows_read(*args):
        pruned_df = original_near(*args)
        pruned_df.collect()
        scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        rows_read.append(scan.metrics().apply("numOutputRows").value())
        return pruned_df

    rows_read, original_near = [], LookupKeys.near
    monkeypatch.setattr(LookupKeys, "near", record_rows_read)
    for size in (200_000, 800_000):
        history_df = spark.range(size, numPartitions=1).selectExpr(
            "lpad(id, 6, '0')", "'x'", "1L"
        )
        warehouse.replace({UPSERT_TABLE: history_df.toDF(*UPSERT_TABLE.columns)})
        boundary_rows = [(f"{n % size:06d}", "x", 1) for n in range(-12, 12)]
        warehouse.merge(UPSERT_TABLE, rows(*boundary_rows), add_up)
    assert rows_read[0] == rows_read[1] < 50_000
    assert warehouse.read(UPSERT_TABLE).filter("amount = 2").count() == len(
        boundary_rows
    )


@pytest.mark.parametrize("days", [None, ("2025-01-01", "2025-01-09")])
@pytest.mark.parametrize("last_id", [None, 0, -5])
def test_load_name_round_trips_metadata(days, last_id):
    name = LoadName(7, "a/b_id1@c", days, last_id)
    assert LoadName.of(f"s3://bucket/load=1/{name}") == name
    assert name.may_hold({"2025-01-09"}) and name.may_hold({"2025-01-10"}) == (not days)


def test_next_id_and_date_filter_work_when_load_name_lacks_metadata(
    warehouse, tmp_path
):
    table = bronze.API_RESPONSES
    warehouse.load({table: frame(table, {"endpoint": "income", "response_id": 9})})
    [load_dir] = tmp_path.glob("warehouse/bronze/api_responses/version=*/load=*")
    load_dir.rename(load_dir.with_name(str(LoadName(1))))
    assert (warehouse.next_id(table), warehouse.read(table, [day(1)]).count()) == (
        10,
        1,
    )
    warehouse.load({table: frame(table, {"endpoint": "income", "response_id": 3})})
    assert warehouse.next_id(table) == 10


def test_catalog_matches_warehouse_read_for_all_declared_tables(spark, warehouse):
    def make_sample_df(table, number):
        def make_literal(data_type):
            if isinstance(data_type, StructType):
                return struct(*(make_literal(field.dataType) for field in data_type))
            if isinstance(data_type, ArrayType):
                return array(make_literal(data_type.elementType))
            is_temporal = isinstance(data_type, DateType | TimestampNTZType)
            return lit(f"2025-01-0{number}" if is_temporal else number).cast(data_type)

        single_row_df = spark.range(1, numPartitions=1)
        return single_row_df.select(
            *(make_literal(f.dataType).alias(f.name) for f in table.schema_with_lineage)
        )

    for number in (1, 2):
        warehouse.load({table: make_sample_df(table, number) for table in TABLES})
    rows_per_table = run_concurrently(
        spark, *(partial(stored, warehouse, table) for table in TABLES)
    )
    for table, table_rows in zip(TABLES, rows_per_table):
        assert len(table_rows) == (
            2 if table.accumulates or table.folder_columns else 1
        ), table
        assert None not in table_rows[0], table


def test_history_is_partitioned_by_month_and_empty_load_is_noop(warehouse, tmp_path):
    table = bronze.CASHFLOW
    warehouse.replace(
        {table: frame(table, *({"fmp_fetch_date": day(n)} for n in (5, 9, 40)))}
    )
    warehouse.load({table: frame(table)})
    assert collect_sorted_rows(warehouse.read(table, [day(32)]), "fmp_fetch_date") == [
        (day(40),)
    ]
    assert len(list(tmp_path.glob("warehouse/bronze/cashflow/version=*/load=*"))) == 1


def test_new_catalog_registers_existing_tables(spark, warehouse):
    warehouse.load({PARTITIONED_TABLE: rows(("A", "x", 1))})
    warehouse.load({PARTITIONED_TABLE: rows(("B", "x", 2))})
    reopened = Warehouse(spark, warehouse.root, f"again_{warehouse.schema_prefix}")
    reopened.create(PARTITIONED_TABLE, EVENTS_TABLE)
    assert stored(reopened, PARTITIONED_TABLE) == [("B", "x", 2)]
    assert stored(reopened, EVENTS_TABLE) == []


def test_published_files_are_never_deleted(warehouse, tmp_path):
    warehouse.replace({PARTITIONED_TABLE: rows(("A", "x", 1))})
    published_files = list(Path(tmp_path).rglob("*.parquet"))
    warehouse.load({PARTITIONED_TABLE: rows(("B", "x", 2))})
    [superseded_path] = warehouse.superseded(PARTITIONED_TABLE)
    assert collect_sorted_rows(
        warehouse.spark.read.parquet(superseded_path), "name"
    ) == [("A",)]
    warehouse.replace({PARTITIONED_TABLE: rows()}, redeclare=True)
    assert stored(warehouse, PARTITIONED_TABLE) == []
    assert published_files and all(path.exists() for path in published_files)


def test_migration_preserves_tables_and_initialization_resets_them(spark, warehouse):
    tables = [bronze.INDEX_TICKERS]
    setup.migrate_history(
        warehouse, lambda table: frame(table, {"ticker": "OLD"}), tables
    )
    setup.migrate_history(
        warehouse, lambda table: frame(table, {"ticker": "NEW"}), tables
    )
    assert collect_sorted_rows(warehouse.read(bronze.INDEX_TICKERS), "ticker") == [
        ("OLD",)
    ]

    setup.initialize_warehouse(warehouse, frame, tables)
    column_metadata = collect_sorted_rows(
        setup.describe_tables(warehouse, tables), "position", "required", "row_count"
    )
    assert column_metadata == [
        (1, True, 0),
        (2, False, 0),
        (3, True, 0),
        (4, True, 0),
        (5, True, 0),
    ]
    assert spark.catalog.databaseExists(f"{warehouse.schema_prefix}gold")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
