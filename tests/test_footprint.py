"""Tests for shuffle counts and per-task data volume in the weather jobs."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit, spark_partition_id

from fairskies import session
from fairskies.datasets import ARCHIVE, DATASETS, FORECAST
from fairskies.operators.cleaning import fill_date_gaps
from fairskies.plans.merge import merge_all_files, merge_rows
from fairskies.plans.retire import retire_unlisted
from fairskies.plans.retry import retry
from fairskies.plans.star import refresh_star
from fairskies.plans.tables import FACTS, HISTORY
from fairskies.sources.warehouse import Warehouse
from fairskies.streaming.readings import FORECAST_HISTORY
from fairskies.streaming.runner import backfill
from tests.builders import (
    RUN_DATE,
    archive_row,
    current_row,
    day,
    forecast_row,
    frame,
    readings,
    responses,
)
from tests.comparing import assert_tables_equal, get_physical_plan, values

CITIES = [f"City {number}" for number in range(40)]


@pytest.fixture
def small_tasks(monkeypatch) -> None:
    """Lower the target task size to 100 rows."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100, raising=False)


@pytest.fixture
def busy_cores(spark, monkeypatch):
    """Simulate a large table with small files, so scans are split by size rather than by core count."""
    monkeypatch.setattr(session, "BYTES_PER_SCAN_TASK", 8 * 2**10, raising=False)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.fixture
def writes(spark, monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each subsequent Parquet or CSV write, keyed by output path."""
    plans, writer_cls = {}, type(spark.range(0).write)

    def make_write_spy(original_write):
        def write_spy(self, path):
            plans[path] = self._df._jdf.queryExecution().executedPlan().toString()
            original_write(self, path)

        return write_spy

    for file_format in ("parquet", "csv"):
        monkeypatch.setattr(
            writer_cls, file_format, make_write_spy(getattr(writer_cls, file_format))
        )
    return plans


@pytest.fixture
def reads(spark, monkeypatch) -> list[str]:
    """Capture the paths of all subsequent Parquet reads."""
    read_paths, reader_cls = [], type(spark.read)
    original_read = reader_cls.parquet

    def read_spy(self, *paths):
        read_paths.extend(paths)
        return original_read(self, *paths)

    monkeypatch.setattr(reader_cls, "parquet", read_spy)
    return read_paths


def count_shuffles(write_plans: dict[str, str], folder: str) -> list[int]:
    return [
        plan.count(" Exchange ") for path, plan in write_plans.items() if folder in path
    ]


def max_partition_row_count(df) -> int:
    return (
        df.withColumn("task", spark_partition_id())
        .toPandas()["task"]
        .value_counts()
        .max()
    )


def merge_one_row_per_city(warehouse, batch_seq: int) -> None:
    builders = dict(zip(DATASETS, (archive_row, forecast_row, current_row)))
    batches = {
        d: readings(warehouse.spark, d, [build_row(batch_seq, city) for city in CITIES])
        for d, build_row in builders.items()
    }
    with warehouse.transaction() as transaction:
        merge_rows(transaction, batches)


def test_history_merge_and_read_use_bounded_partitions(spark, warehouse, small_tasks):
    for batch_seq in (1, 2):
        batch = readings(
            spark,
            ARCHIVE,
            [archive_row(batch_seq, "Hot", rain_sum=float(n)) for n in range(3_000)],
        )
        with warehouse.transaction() as transaction:
            merge_rows(transaction, {ARCHIVE: batch})
    rows_per_file = (
        warehouse.snapshot()
        .written_rows(HISTORY[ARCHIVE])
        .groupBy("_metadata.file_path")
        .count()
    )
    assert max(values(rows_per_file, "count")) <= (200,)
    merged = warehouse.read(HISTORY[ARCHIVE])
    assert (
        max_partition_row_count(merged) <= 200
        and "Aggregate" not in get_physical_plan(merged).partition("Exchange")[2]
    )
    assert_tables_equal(merged, batch)


def test_fill_date_gaps_scales_partitions_with_output_size(spark, small_tasks):
    boundary_rows = [
        archive_row(1, f"City {number}", day(offset))
        for number in range(400)
        for offset in (0, 9)
    ]
    filled = fill_date_gaps(readings(spark, ARCHIVE, boundary_rows))
    assert filled.count() == 4_000 and max_partition_row_count(filled) <= 250


def test_backfill_stages_batches_without_sort_or_shuffle(spark, warehouse, writes):
    forecasts = readings(spark, FORECAST, [forecast_row(1, city) for city in CITIES])
    backfill(FORECAST_HISTORY, warehouse, forecasts)
    staging_plans = [plan for path, plan in writes.items() if "/backfill-" in path]
    assert len(staging_plans) == 3 and not any(
        "Sort" in plan or "Exchange" in plan for plan in staging_plans
    )
    assert_tables_equal(warehouse.read(HISTORY[FORECAST]), forecasts)


def test_merge_shuffles_each_batch_once(warehouse, writes):
    merge_one_row_per_city(warehouse, 1)
    assert count_shuffles(writes, "/history/") == [1, 1, 1]


def test_file_merge_skips_history_scan_and_prunes_partitions_by_dataset(
    spark, warehouse, reads, writes
):
    merge_one_row_per_city(warehouse, 7)
    writes.clear()
    files = [
        (f"raw/{d.folder}/{RUN_DATE}/{d.name}_meteo_New.csv", "city\nNew\n")
        for d in DATASETS
    ]
    assert merge_all_files(
        warehouse, frame(spark, files, "path string, content string")
    ) == {RUN_DATE: "ok"}
    assert not any("/history/" in path for path in reads)
    merge_plans = [plan for path, plan in writes.items() if "/history/" in path]
    assert len(merge_plans) == 3 and all(
        "PartitionFilters: [isnotnull(dataset" in plan for plan in merge_plans
    )
    for table in HISTORY.values():
        assert values(warehouse.read(table).where("city = 'New'"), "batch_seq") == [
            (8,)
        ]


def test_retiring_cities_does_not_shuffle_retained_rows(spark, warehouse, writes):
    merge_one_row_per_city(warehouse, 1)
    writes.clear()
    assert (
        retire_unlisted(
            warehouse, spark.range(1).select(explode(lit(CITIES[1:])).alias("city"))
        )
        == 1
    )
    assert (
        count_shuffles(writes, "/history/") == [0] * 3
        and count_shuffles(writes, "_facts/") == [0] * 6
    )
    for table in HISTORY.values():
        assert values(warehouse.read(table), "city") == sorted(
            (city,) for city in CITIES[1:]
        )


def test_retiring_cities_does_not_sort_retained_rows(spark, warehouse, writes):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    merge_one_row_per_city(warehouse, 1)
    with warehouse.transaction() as transaction:
        refresh_star(transaction)
    writes.clear()
    warehouse.before_write = lambda table: writer_limits.append(
        int(spark.conf.get(conf_key))
    )
    assert (
        retire_unlisted(
            warehouse, spark.range(1).select(explode(lit(CITIES[1:])).alias("city"))
        )
        == 1
    )
    rewrite_plans = [
        plan
        for path, plan in writes.items()
        if "/history/" in path or "_facts/" in path
    ]
    assert len(rewrite_plans) == 6 and not any("Sort" in plan for plan in rewrite_plans)
    assert min(writer_limits) > 1 and spark.conf.get(conf_key, None) is None


def test_retiring_cities_from_overlapping_batches_sorts_in_bounded_partitions(
    spark, warehouse, small_tasks, busy_cores
):
    old_month_rows = [
        archive_row(1, city, day(-40), rain_sum=float(n))
        for city in ("Hot", "Gone")
        for n in range(1_000)
    ]
    for batch in ([*old_month_rows, archive_row(1, "Gone")], [archive_row(2, "Gone")]):
        with warehouse.transaction() as transaction:
            merge_rows(transaction, {ARCHIVE: readings(spark, ARCHIVE, batch)})
    assert retire_unlisted(warehouse, spark.sql("SELECT 'Hot' AS city")) == 1
    for table in (HISTORY[ARCHIVE], FACTS[ARCHIVE]):
        rows_per_file = (
            warehouse.snapshot()
            .written_rows(table)
            .groupBy("_metadata.file_path")
            .count()
        )
        row_counts = [count for (count,) in values(rows_per_file, "count")]
        assert sum(row_counts) == 1_000 and max(row_counts) <= 200


def test_merge_scans_input_batch_in_bounded_partitions(spark, warehouse, busy_cores):
    batch = readings(
        spark, ARCHIVE, [archive_row(1, "Hot", rain_sum=float(n)) for n in range(1_000)]
    )
    materialized = session.materialize(batch.repartition(10))
    with_partition_id = materialized.withColumn(
        "batch_seq", spark_partition_id().cast("bigint")
    )
    with warehouse.transaction() as transaction:
        merge_rows(transaction, {ARCHIVE: with_partition_id})
    row_counts = [
        count
        for (count,) in values(
            warehouse.read(HISTORY[ARCHIVE]).groupBy("batch_seq").count(), "count"
        )
    ]
    assert sum(row_counts) == 1_000 and max(row_counts) <= 200


def test_facts_are_sorted_and_written_in_bounded_partitions(
    spark, warehouse, small_tasks, busy_cores
):
    batches = {
        ARCHIVE: [archive_row(1, "Hot", rain_sum=float(n)) for n in range(1_000)],
        FORECAST: [
            forecast_row(1, "Hot", temperature_2m=float(n)) for n in range(1_000)
        ],
    }
    with warehouse.transaction() as transaction:
        merge_rows(
            transaction,
            {
                dataset: readings(spark, dataset, batch)
                for dataset, batch in batches.items()
            },
        )
        refresh_star(transaction)
    for dataset in batches:
        rows_per_file = (
            warehouse.snapshot()
            .written_rows(FACTS[dataset])
            .groupBy("_metadata.file_path")
            .count()
        )
        row_counts = [count for (count,) in values(rows_per_file, "count")]
        assert sum(row_counts) == 1_000 and max(row_counts) <= 200


@pytest.mark.parametrize(
    "own, during", [(None, "4194304"), ("1g", "4194304"), ("64k", "64k")]
)
def test_merge_caps_max_partition_bytes_and_restores_it_on_failure(
    spark, tmp_path, own, during
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    observed_values = []

    def fail_write(table):
        observed_values.append(spark.conf.get(conf_key))
        raise OSError("disk full")

    if own:
        spark.conf.set(conf_key, own)
    try:
        with pytest.raises(OSError, match="disk full"):
            merge_one_row_per_city(
                Warehouse(spark, str(tmp_path), before_write=fail_write), 1
            )
        assert observed_values == [during] * 3 and spark.conf.get(conf_key, None) == own
    finally:
        spark.conf.unset(conf_key)


def test_stored_tables_use_zstd_compression(warehouse):
    merge_one_row_per_city(warehouse, 1)
    with warehouse.transaction() as transaction:
        refresh_star(transaction)
    footers = map(
        pq.read_metadata,
        Path(warehouse.root.path.removeprefix("file:")).rglob("part-*.parquet"),
    )
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
