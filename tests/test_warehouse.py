"""Test that the warehouse commits atomically, preserves unaffected partitions and never deletes table data."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import input_file_name

from fairskies.plans.tables import BY_CITY
from fairskies.session import scratch_path
from fairskies.sources.folders import Folder
from fairskies.sources.warehouse import Partitioning, Table, Warehouse
from tests.builders import frame
from tests.comparing import values

SCHEMA = "city string, n int"
UNPARTITIONED_TABLE = Table("test/plain", SCHEMA)
PARTITIONED_TABLE = Table(
    "test/by_tens",
    SCHEMA,
    Partitioning("tens", "n div 10"),
    reduce=lambda df: df.distinct(),
)
CSV_TABLE = Table("test/as_csv", SCHEMA, csv=True)


def local(folder: str) -> Path:
    return Path(folder.removeprefix("file:"))


def overwrite_table(warehouse, table, rows):
    with warehouse.transaction() as transaction:
        transaction.replace(table, frame(warehouse.spark, rows, SCHEMA))


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    assert warehouse.read(UNPARTITIONED_TABLE).dtypes == [
        ("city", "string"),
        ("n", "int"),
    ]
    assert warehouse.read(UNPARTITIONED_TABLE).isEmpty()


def test_table_can_be_overwritten_from_itself_with_snapshot_isolation(warehouse):
    overwrite_table(warehouse, UNPARTITIONED_TABLE, [("A", 1)])
    original_df = warehouse.read(UNPARTITIONED_TABLE)
    with warehouse.transaction() as transaction:
        transaction.replace(
            UNPARTITIONED_TABLE,
            transaction.read(UNPARTITIONED_TABLE).selectExpr("city", "n + 1 AS n"),
        )
        assert values(transaction.read(UNPARTITIONED_TABLE)) == [("A", 2)]
        assert values(warehouse.read(UNPARTITIONED_TABLE)) == [("A", 1)]
    assert values(warehouse.read(UNPARTITIONED_TABLE)) == [("A", 2)]
    assert (
        values(original_df)
        == values(warehouse.snapshot(1).read(UNPARTITIONED_TABLE))
        == [("A", 1)]
    )


def test_failed_write_aborts_transaction(spark, warehouse):
    overwrite_table(warehouse, UNPARTITIONED_TABLE, [("A", 1)])
    with pytest.raises(PySparkException), warehouse.transaction() as transaction:
        transaction.replace(PARTITIONED_TABLE, frame(spark, [("B", 2)], SCHEMA))
        transaction.replace(
            UNPARTITIONED_TABLE,
            transaction.read(UNPARTITIONED_TABLE).selectExpr(
                "city", "int(raise_error('disk lost')) AS n"
            ),
        )
    assert values(warehouse.read(UNPARTITIONED_TABLE)) == [("A", 1)]
    assert not warehouse.snapshot().has(PARTITIONED_TABLE)


def test_conflicting_concurrent_commit_is_rejected(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as stale_transaction:
        overwrite_table(warehouse, UNPARTITIONED_TABLE, [("first", 1)])
        stale_transaction.replace(
            UNPARTITIONED_TABLE, frame(spark, [("second", 2)], SCHEMA)
        )
    assert values(warehouse.read(UNPARTITIONED_TABLE)) == [("first", 1)]


def test_upsert_updates_only_affected_partitions(spark, warehouse):
    overwrite_table(warehouse, PARTITIONED_TABLE, [("A", 1), ("B", 11), ("C", None)])
    with warehouse.transaction() as transaction:
        transaction.upsert(
            PARTITIONED_TABLE, frame(spark, [("B", 11), ("D", 12)], SCHEMA)
        )
    assert warehouse.snapshot().versions(PARTITIONED_TABLE) == {
        "0": 1,
        "1": 2,
        "none": 1,
    }
    assert values(warehouse.read(PARTITIONED_TABLE)) == [
        ("A", 1),
        ("B", 11),
        ("C", None),
        ("D", 12),
    ]


def test_empty_batch_creates_no_commit(spark, warehouse):
    overwrite_table(warehouse, PARTITIONED_TABLE, [("A", 1)])
    with warehouse.transaction() as transaction:
        transaction.upsert(PARTITIONED_TABLE, frame(spark, [], SCHEMA))
    assert warehouse.snapshot().version == 1


def test_appends_are_compacted_when_folder_limit_is_exceeded(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("fairskies.sources.warehouse.MAX_FOLDERS", 2)
    folder_counts = []
    for n in range(4):
        with warehouse.transaction() as transaction:
            transaction.append(PARTITIONED_TABLE, frame(spark, [("A", n)], SCHEMA))
        folder_counts.append(len(warehouse.snapshot().folders(PARTITIONED_TABLE)))
    assert folder_counts == [1, 2, 1, 2]
    assert values(warehouse.read(PARTITIONED_TABLE)) == [("A", n) for n in range(4)]


def test_compaction_deduplicates_upserted_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr("fairskies.sources.warehouse.MAX_FOLDERS", 2)
    for n in range(3):
        with warehouse.transaction() as transaction:
            transaction.upsert(
                PARTITIONED_TABLE, frame(spark, [("A", 0), ("A", n)], SCHEMA)
            )
    (folder,) = warehouse.snapshot().folders(PARTITIONED_TABLE)
    assert values(spark.read.parquet(folder)) == [("A", 0), ("A", 1), ("A", 2)]


@pytest.mark.parametrize("failing_move", [2, 3])
def test_committed_csv_table_is_recovered_after_failed_move(
    warehouse, monkeypatch, failing_move
):
    overwrite_table(warehouse, CSV_TABLE, [("old", 1)])
    original_move, move_targets = Folder.move, []

    def move_or_fail(folder, source, target):
        move_targets.append(target)
        if len(move_targets) == failing_move:
            raise OSError("machine lost")
        original_move(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="machine lost"):
        patch.setattr(Folder, "move", move_or_fail)
        overwrite_table(warehouse, CSV_TABLE, [("new", 2)])
    warehouse.recover()
    warehouse.recover()
    assert values(warehouse.read(CSV_TABLE)) == [("new", 2)]
    (superseded_folder,) = warehouse.unused_folders()
    assert values(
        warehouse.spark.read.csv(f"{superseded_folder}/*.csv", header=True)
    ) == [("old", "1")]


def test_city_bucket_count_is_fixed_by_first_commit(spark, warehouse):
    table = Table("test/by_city", SCHEMA, BY_CITY)
    rows = [(f"City {n}", n) for n in range(40)]
    overwrite_table(warehouse, table, rows)
    overwrite_table(Warehouse(spark, warehouse.root.path, city_buckets=16), table, rows)
    assert sorted(warehouse.snapshot().versions(table)) == ["0", "1", "2", "3"]


def test_unused_folders_are_listed_but_not_deleted(spark, warehouse):
    overwrite_table(warehouse, PARTITIONED_TABLE, [("A", 1), ("B", 11)])
    superseded = warehouse.snapshot().folders(PARTITIONED_TABLE, ["1"])
    with warehouse.transaction() as transaction:
        transaction.replace(PARTITIONED_TABLE, frame(spark, [("B", 12)], SCHEMA), ["1"])
        assert warehouse.unused_folders() == []
    assert warehouse.unused_folders() == superseded
    assert warehouse.unused_folders(keep_commits=2) == []
    assert local(superseded[0]).exists()


def test_staged_data_is_stored_in_checkpoint_dir_until_transaction_ends(
    spark, warehouse
):
    with warehouse.transaction() as transaction:
        staged_df = transaction.stage(spark.range(1, numPartitions=1))
        file = local(staged_df.select(input_file_name()).first()[0])
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "step")
