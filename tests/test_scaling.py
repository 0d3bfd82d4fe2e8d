"""Test the physical plan properties that determine how the jobs behave at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fairskies.datasets import ARCHIVE, CURRENT, DATASETS, FORECAST
from fairskies.operators.dimension import with_city_id
from fairskies.operators.distributions import histograms
from fairskies.operators.frames import join_skewed
from fairskies.operators.history import history
from fairskies.operators.quantiles import medians
from fairskies.operators.summaries import describe
from fairskies.plans.merge import merge_rows
from fairskies.plans.tables import HISTORY
from fairskies.queries import climate, exploration, extraction, histories, landing
from fairskies.sources.inputs import Inputs
from fairskies.sources.responses import ENDPOINTS, parse_responses
from tests.comparing import (
    assert_tables_equal,
    get_final_plan,
    get_physical_plan,
    settings,
)

# Simulate terabyte-scale planning on a few thousand rows: disable broadcast joins and lower partition size thresholds.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def skewed_rows(spark):
    """A skewed DataFrame in which one city accounts for a third of the rows."""
    return spark.range(60_000, numPartitions=16).selectExpr(
        "xxhash64(id) AS batch_seq",
        "if(id % 3 = 0, 'Hot', concat('City ', id % 2000)) AS city",
    )


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_deduplication_shuffles_once_after_partial_aggregation(
    spark, sample_dir, dataset
):
    plan = get_physical_plan(history(Inputs(spark, sample_dir).rows(dataset), dataset))
    assert plan.count("Exchange") == 1 and "partial_max" in plan


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_reading_multi_batch_history_shuffles_once(
    spark, warehouse, awkward_dir, dataset
):
    df = Inputs(spark, awkward_dir).rows(dataset)
    exchange_counts = []
    for _ in range(3):
        with warehouse.transaction() as transaction:
            merge_rows(transaction, {dataset: df})
        exchange_counts.append(
            get_physical_plan(warehouse.read(HISTORY[dataset])).count("Exchange")
        )
    assert exchange_counts == [0, 1, 1]
    assert_tables_equal(warehouse.read(HISTORY[dataset]), history(df, dataset))


def test_valid_response_bodies_are_parsed_once_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(parse_responses(Inputs(spark, sample_dir).responses()))
    conditional_parses = re.findall(r"if \(suspect#\d+\) \(?from_json", plan)
    assert (
        plan.count("from_json(") - len(conditional_parses) == len(ENDPOINTS)
        and "Exchange" not in plan
    )


def with_row_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_flattening_reads_each_response_once(spark, awkward_dir, monkeypatch):
    responses = Inputs(spark, awkward_dir).responses()
    instrumented_df, rows_read = with_row_counter(responses)
    monkeypatch.setattr(Inputs, "responses", lambda self: instrumented_df)
    extraction.flatten_forecast_hourly(spark, awkward_dir).collect()
    assert rows_read.value == responses.count()


@pytest.mark.parametrize("summarise", [describe, histograms, medians])
def test_summaries_with_materialised_value_counts_read_input_once(
    spark, awkward_dir, summarise
):
    archive = Inputs(spark, awkward_dir).rows(ARCHIVE)
    instrumented_df, rows_read = with_row_counter(archive)
    summarise(instrumented_df, ["city"], {"rain_sum": "median"}).collect()
    assert rows_read.value == archive.count()


def test_raw_files_are_scanned_once_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(landing.scan_raw_csv(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    assert "EqualTo(city,Port Velmarou)" in get_physical_plan(
        exploration.city_measure_series(spark, sample_dir), "formatted"
    )
    assert "GreaterThanOrEqual(date,2023-01-01)" in get_physical_plan(
        histories.filter_archive_range(spark, sample_dir), "formatted"
    )
    assert "ReadSchema: struct<path:string>" in get_physical_plan(
        landing.check_batch_complete(spark, sample_dir)
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert ", 10, Partial" in get_physical_plan(
        climate.top_destinations_by_month(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        exploration.describe_by_city,
        exploration.histogram_by_city,
        exploration.kde_by_city,
    ],
)
def test_distribution_queries_use_no_python_udfs(spark, sample_dir, query):
    plan = get_final_plan(query(spark, sample_dir))
    assert "Python" not in plan and "Arrow" not in plan


def test_kde_scans_input_once(spark, sample_dir):
    assert (
        get_final_plan(exploration.kde_by_city(spark, sample_dir)).count("FileScan")
        == 1
    )


def test_measure_filter_is_pushed_below_deduplication(spark, sample_dir):
    for dataset, measure in ((FORECAST, "rain"), (ARCHIVE, "rain_sum")):
        plan = get_physical_plan(
            history(Inputs(spark, sample_dir).rows(dataset), dataset).filter(
                f"xxhash64({measure}) = 0"
            )
        )
        assert plan.index("Exchange") < plan.index("xxhash64")


def test_joins_split_skewed_partitions_when_broadcast_is_disabled(spark, skewed_rows):
    dimension = spark.range(2000).selectExpr(
        "id AS city_id", "concat('City ', id) AS city"
    )
    with settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in get_final_plan(with_city_id(skewed_rows, dimension))
        assert "skew=true" in get_final_plan(
            join_skewed(skewed_rows, skewed_rows.groupBy("city").count(), ["city"])
        )


def test_inputs_force_skew_join_optimisation_unless_already_configured(
    spark, skewed_rows, sample_dir
):
    force_skew_join_conf = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    dimension = spark.range(2000).selectExpr(
        "id AS city_id", "concat('City ', id) AS city"
    )

    def uses_skew_join() -> bool:
        return "skew=true" in get_final_plan(
            with_city_id(skewed_rows, dimension).groupBy("city").max()
        )

    with settings(spark, {**LARGE_DATA_CONF, force_skew_join_conf: "false"}):
        Inputs(spark, sample_dir)
        assert not uses_skew_join()
        spark.conf.unset(force_skew_join_conf)
        Inputs(spark, sample_dir)
        assert uses_skew_join()


def test_skewed_city_is_written_by_multiple_tasks(spark, warehouse, skewed_rows):
    null_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in warehouse.read(HISTORY[CURRENT]).dtypes
    }
    df = skewed_rows.withColumns(
        {
            name: col
            for name, col in null_cols.items()
            if name not in skewed_rows.columns
        }
    )
    with settings(spark, LARGE_DATA_CONF), warehouse.transaction() as transaction:
        merge_rows(
            transaction,
            {CURRENT: df.withColumn("rain", F.col("batch_seq").cast("double"))},
        )
    rows_per_file = [
        n
        for _, n in warehouse.read(HISTORY[CURRENT])
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 60_000 and max(rows_per_file) < 3_000
