"""Deduplicate ingested rows into either a history of distinct readings or the latest reading per slot key.

Both are aggregations, so duplicates are combined before the shuffle. Both give the same result whether rows arrive at
once, in batches, out of order or twice, which lets the jobs apply them incrementally.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from fairskies.datasets import Dataset
from fairskies.operators.frames import get_latest_run_date


def _last_values(columns: Sequence[str], order: str) -> list[Column]:
    return [expr(f"max_by({column}, {order}) AS {column}") for column in columns]


def keep_last(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order``. Null keys compare equal; tied rows must be identical.

    Args:
        within: Columns functionally dependent on the keys. Passing the input's partition columns avoids a shuffle.
    """
    keys = (*keys, *within)
    value_columns = [column for column in rows.columns if column not in keys]
    grouped = rows.groupBy(*keys)
    if len(order) == 1:
        # Aggregating each column separately allows a hash aggregate; a struct would force a sort aggregate.
        return grouped.agg(*_last_values(value_columns, order[0])).select(rows.columns)
    last_row = F.max(
        struct(*order, *(column for column in value_columns if column not in order))
    )
    return (
        grouped.agg(last_row.alias("last")).select(*keys, "last.*").select(rows.columns)
    )


def history(rows: DataFrame, dataset: Dataset, within: Sequence[str] = ()) -> DataFrame:
    """Return the last row for each distinct reading. Earlier versions of a revised day or hour are retained."""
    return keep_last(rows, dataset.history_key, dataset.merge_order, within)


def latest(rows: DataFrame, dataset: Dataset, within: Sequence[str] = ()) -> DataFrame:
    """Return the entire row from the latest batch for each slot key (city and day, city and hour, or city)."""
    return keep_last(rows, dataset.slot_key, ["batch_seq"], within)


def keep_last_with_origin(
    rows: DataFrame, keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest batch's row for each key, preserving the key's minimum ``first_batch_seq``."""
    keys = (*keys, *within)
    value_columns = [
        column for column in rows.columns if column not in (*keys, "first_batch_seq")
    ]
    first_batch_seq = F.min("first_batch_seq").alias("first_batch_seq")
    return (
        rows.groupBy(*keys)
        .agg(*_last_values(value_columns, "batch_seq"), first_batch_seq)
        .select(rows.columns)
    )


def exclude_existing_keys(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``existing``, using a null-safe anti join."""
    key = struct(*keys).alias("whole_key")
    return (
        rows.select("*", key)
        .join(existing.select(key), "whole_key", "left_anti")
        .drop("whole_key")
    )


def get_latest_batch_per_city(rows: DataFrame) -> DataFrame:
    """Return the rows with the highest ``batch_seq`` for each city."""
    latest_batches = rows.groupBy("city").agg(F.max("batch_seq").alias("batch_seq"))
    return rows.join(latest_batches, ["city", "batch_seq"], "left_semi").select(
        rows.columns
    )


def with_batch_seq(rows: DataFrame, dataset: Dataset, batch_seq: int) -> DataFrame:
    """Set ``batch_seq`` on every row and select the dataset's stored columns."""
    return rows.withColumn("batch_seq", lit(batch_seq).cast("bigint")).select(
        *dataset.stored_columns
    )


def split_latest_run(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those before the latest run date and those on it."""
    latest_run_date = lit(get_latest_run_date(rows))
    return rows.filter(col("run_date") < latest_run_date), rows.filter(
        col("run_date") == latest_run_date
    )
