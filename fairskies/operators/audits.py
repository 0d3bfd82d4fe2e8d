"""Audits of how the merges handled ingested rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from fairskies.datasets import FORECAST, Dataset
from fairskies.operators.frames import union_datasets, union_all
from fairskies.operators.history import history, latest
from fairskies.operators.quantiles import medians
from fairskies.session import materialize

# A sketch of 2**14 registers has a standard error of about 0.8 percent.
_SKETCH_BITS = 14


def growth_by_run_date(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Count the rows, batches and cities ingested per run date, and the readings first and last seen on that date."""
    ingest_counts = (
        rows.groupBy("run_date", "batch_seq", "city")
        .count()
        .groupBy("run_date")
        .agg(
            F.sum("count").alias("n_rows"),
            count_distinct("batch_seq").alias("n_batches"),
            count_distinct("city").alias("n_cities"),
        )
    )
    order = (
        struct(*dataset.merge_order)
        if len(dataset.merge_order) > 1
        else col(dataset.merge_order[0])
    )
    reading_counts = (
        rows.groupBy(*dataset.history_key)
        .agg(
            min_by("run_date", order).alias("new"),
            max_by("run_date", order).alias("kept"),
        )
        .unpivot([], ["new", "kept"], "role", "run_date")
        .groupBy("run_date")
        .agg(
            expr("count_if(role = 'new') AS n_new"),
            expr("count_if(role = 'kept') AS n_kept"),
        )
    )
    return ingest_counts.join(reading_counts, "run_date", "left").fillna(
        0, ["n_new", "n_kept"]
    )


def _daily_sketches(rows: DataFrame, dataset: Dataset) -> DataFrame:
    # xxhash64 skips nulls, so hash a null flag per column too; otherwise (null, 1) and (1, null) would collide.
    key_hash = expr(
        f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in dataset.history_key)})"
    )
    return rows.groupBy("run_date").agg(
        count("*").alias("n_raw_rows"),
        hll_sketch_agg(key_hash, _SKETCH_BITS).alias("readings"),
        hll_sketch_agg(xxhash64("city"), _SKETCH_BITS).alias("cities"),
    )


def estimated_growth(frames: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return cumulative row counts and approximate distinct reading and city counts per dataset and run date.

    Only HyperLogLog sketches per task and run date are shuffled, whereas a merge would shuffle every reading.
    """
    cumulative_window = Window.partitionBy("dataset").orderBy("run_date")
    return union_datasets(
        {dataset: _daily_sketches(frames[dataset], dataset) for dataset in frames}
    ).select(
        "dataset",
        "run_date",
        F.sum("n_raw_rows").over(cumulative_window).alias("n_raw_rows"),
        hll_sketch_estimate(hll_union_agg("readings").over(cumulative_window)).alias(
            "est_history_rows"
        ),
        hll_sketch_estimate(hll_union_agg("cities").over(cumulative_window)).alias(
            "est_cities"
        ),
    )


def audit_key_without_time(forecast: DataFrame) -> DataFrame:
    """Count hours the forecast history drops or duplicates per city, and compare the history and latest medians."""
    history_rows = history(forecast, FORECAST).selectExpr(
        "city", "time", "1 AS in_history", "temperature_2m AS kept"
    )
    latest_rows = latest(forecast, FORECAST).selectExpr(
        "city", "time", "0 AS in_history", "temperature_2m AS newest"
    )
    combined = materialize(union_all([history_rows, latest_rows]))
    counts = (
        combined.groupBy("city", "time")
        .agg(F.sum("in_history").alias("copies"))
        .groupBy("city")
        .agg(
            count("*").alias("n_hours"),
            F.sum("copies").alias("n_history"),
            expr("count_if(copies = 0) AS n_hours_lost"),
            expr("count_if(copies > 1) AS n_hours_doubled"),
        )
    )
    return counts.join(
        medians(
            combined, ["city"], {"kept": "median_history", "newest": "median_latest"}
        ),
        "city",
    )
