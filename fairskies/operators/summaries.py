"""Table profiling: size, row previews and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from fairskies.datasets import Dataset
from fairskies.operators.frames import (
    unpivot_measures,
    aggregate_per_measure,
    with_null_columns,
)
from fairskies.operators.ordering import take_first_rows
from fairskies.operators.quantiles import (
    QUARTILES,
    quantile,
    rank_value_counts,
    value_counts,
)
from fairskies.session import materialize


def shape(history: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row with the number of rows, published columns and cities in a history table."""
    return (
        history.groupBy("city")
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) AS n_rows",
            f"{len(dataset.columns)} AS n_columns",
            "count(city) AS n_cities",
        )
    )


def head(history: DataFrame, dataset: Dataset, limit: int = 5) -> DataFrame:
    """Return the first rows of a history table in stored order: by batch, city, and day or hour."""
    return take_first_rows(history, ["batch_seq", *dataset.slot_key], limit).select(
        "pos", *dataset.columns
    )


def first_cities(history: DataFrame, limit: int = 3) -> DataFrame:
    """Return the first cities to appear in a history table, with a 1-based ``city_rank``."""
    first_batches = (
        history.filter("city IS NOT NULL")
        .groupBy("city")
        .agg(F.min("batch_seq").alias("batch_seq"))
    )
    return take_first_rows(first_batches, ["batch_seq", "city"], limit).selectExpr(
        "pos + 1 AS city_rank", "city"
    )


def describe(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per group and ``measure``, ignoring nulls."""
    return describe_counts(materialize(value_counts(rows, keys, measures)), keys)


def describe_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the same statistics as ``describe`` from materialized ``value_counts``."""
    # Shift by the group maximum to keep the squares small and make the standard deviation of a constant exactly 0.
    shifted_sum = "sum(n * (value - greatest))"
    sum_squares = "sum(n * (value - greatest) * (value - greatest))"
    return (
        rank_value_counts(counts, keys)
        .groupBy(*keys, "measure")
        .agg(
            F.sum("n").alias("n_values"),
            expr(f"max(greatest) + try_divide({shifted_sum}, sum(n)) AS mean"),
            expr(
                f"sqrt(try_divide({sum_squares} - try_divide({shifted_sum} * {shifted_sum}, sum(n)), sum(n) - 1)) AS std"
            ),
            F.min("value").alias("min"),
            *(
                quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max("value").alias("max"),
        )
    )


def describe_approximately(
    rows: DataFrame, measures: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute the exact count, min and max per ``measure``, and quartiles from a fixed-size sketch, in one pass."""
    probabilities = ", ".join(f"{probability}D" for probability in QUARTILES.values())
    sketch = f"percentile_approx({{}}, array({probabilities}), {round(1 / rank_error)})"
    aggregations = {
        "n_values": "count({})",
        "min": "min({})",
        "quartiles": sketch,
        "max": "max({})",
    }
    quartiles = (
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    )
    return aggregate_per_measure(rows, [], measures, aggregations).selectExpr(
        "measure", "n_values", "min", *quartiles, "max"
    )


def measure_availability(
    history: DataFrame, cities: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return the non-null count and a ``status`` for each requested city and ``measure``.

    The status is 'ok', 'no_data', or 'column_absent' if the measure is missing from the history table's schema.
    """
    missing_columns = [
        measure for measure in measures if measure not in history.columns
    ]
    rows = with_null_columns(history, measures).join(cities, "city")
    status = (
        when(col("measure").isin(missing_columns), "column_absent")
        .when(col("n_values") == 0, "no_data")
        .otherwise("ok")
    )
    return aggregate_per_measure(
        rows, cities.columns, measures, {"n_values": "count({})"}
    ).withColumn("status", status)


def measure_series(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot measures to long format and drop null values. A null in one measure does not remove the others."""
    return unpivot_measures(rows, keys, measures).filter("value IS NOT NULL")
