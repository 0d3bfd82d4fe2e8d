"""DataFrame helpers shared by several operators."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit

from fairskies.datasets import DATASETS, Dataset
from fairskies.session import estimate_task_count


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_datasets(frames: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Union per-dataset DataFrames, adding the dataset name as the first column."""
    return union_all(
        rows.select(lit(dataset.name).alias("dataset"), "*")
        for dataset, rows in frames.items()
    )


def split_datasets(rows: DataFrame) -> dict[Dataset, DataFrame]:
    """Split rows into one DataFrame per dataset using the ``dataset`` column."""
    return {
        dataset: rows.filter(col("dataset") == dataset.name) for dataset in DATASETS
    }


def unpivot_measures(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot measures to long format: the keys, the ``measure`` name and its ``value`` as a double."""
    doubles = rows.selectExpr(
        *keys, *(f"double({measure}) AS {measure}" for measure in measures)
    )
    return doubles.unpivot(list(keys), list(measures), "measure", "value")


def aggregate_per_measure(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    agg_exprs: dict[str, str],
) -> DataFrame:
    """Return one row per group and measure with the given SQL aggregates, where ``{}`` is the measure placeholder."""

    def build_struct_sql(measure: str) -> str:
        fields = ", ".join(
            f"{sql.format(f'double({measure})')} AS {name}"
            for name, sql in agg_exprs.items()
        )
        return f"struct('{measure}' AS measure, {fields})"

    records = expr(f"array({', '.join(map(build_struct_sql, measures))})")
    return (
        rows.groupBy(*keys)
        .agg(records.alias("records"))
        .select(*keys, inline("records"))
    )


def with_null_columns(rows: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Add a null double column for each missing measure."""
    return rows.withColumns(
        {
            name: lit(None).cast("double")
            for name in measures
            if name not in rows.columns
        }
    )


def round_doubles(rows: DataFrame, decimals: int) -> DataFrame:
    """Round all double columns to hide floating-point noise caused by summation order."""
    return rows.withColumns(
        {
            name: F.round(name, decimals)
            for name, dtype in rows.dtypes
            if dtype == "double"
        }
    )


def join_skewed(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a DataFrame that was just aggregated by the join keys.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle. An aggregate on the
    join keys does not, so a rebalance hint adds one. Spark still decides whether it is small enough to broadcast.
    """
    return rows.join(aggregated.hint("rebalance"), list(keys), how)


def repartition_by_key_range(
    rows: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Range-partition cheap-to-scan rows into bounded partitions, so grouping by the keys needs no further shuffle.

    Range partitioning splits skewed cities too, and keeps each city's rows together for better compression.

    Args:
        n_rows: The row count, if the caller already knows it.
    """
    n_tasks = estimate_task_count(
        rows.sparkSession, rows.count() if n_rows is None else n_rows
    )
    return (
        rows.repartitionByRange(n_tasks, *keys)
        if n_tasks
        else rows.repartitionByRange(*keys)
    )


def count_rows_by_key(
    frames: Mapping[Dataset, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Count rows for every key found in any dataset, with one ``n_<dataset>`` column per dataset."""
    combined = union_datasets(
        {dataset: rows.select(*keys) for dataset, rows in frames.items()}
    )
    return combined.groupBy(*keys).agg(
        *(expr(f"count_if(dataset = '{d.name}') AS n_{d.name}") for d in frames)
    )


def with_row_counts(
    rows: DataFrame, keys: Sequence[str], frames: Mapping[Dataset, DataFrame]
) -> DataFrame:
    """Add the ``count_rows_by_key`` columns for each row's key, using 0 where a dataset has no matching rows."""
    counts = count_rows_by_key(frames, keys)
    return rows.join(counts, list(keys), "left").fillna(0, counts.columns[len(keys) :])


def get_run_dates(rows: DataFrame) -> list[date]:
    """Return the distinct run dates in ascending order. There is at most one per day, so collecting is safe."""
    return sorted(
        run_date
        for (run_date,) in rows.select("run_date").dropna().distinct().collect()
    )


def get_latest_run_date(rows: DataFrame) -> date | None:
    """Return the latest run date, or None if the DataFrame is empty."""
    return rows.agg(F.max("run_date")).first()[0]
