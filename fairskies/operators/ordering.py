"""Skew-tolerant ordered calculations that avoid processing a whole group in one task.

A window function sends each group to a single task, and one city can hold a third of all rows. To avoid this, the
order column's range is split into slices with a bounded number of distinct values. Windows run within each slice, and
one summary row per group and slice propagates totals and neighbours across slice boundaries. A low-cardinality column
needs no slicing, so the plan falls back to a single window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from fairskies.session import Stage, materialize

SLICE_SIZE = 200_000
_SEARCH_STEPS = 14
_MAX_CUTS = 2**_SEARCH_STEPS - 1

# Fewer boundaries than this either occur by chance or split the data too little to justify the summary overhead.
_MIN_CUTS = 4

# monotonically_increasing_id stores the row index in this many low bits, and the partition id in the bits above.
_ROW_BITS = 33


def compute_slice_boundaries(
    rows: DataFrame, columns: Sequence[str], slice_size: int | None = None
) -> Column | None:
    """Return a sorted array of slice boundaries for the columns' values, or None if one slice is enough.

    A value is a boundary if its hash is a multiple of ``slice_size``, so slices average that many distinct values
    regardless of the distribution, and boundaries are deterministic. The predicate is a plain filter that Spark
    pushes down through aggregations to the scan. Beyond the cap of 16,383 boundaries, the slices grow instead.
    """

    def is_boundary(column: str) -> str:
        return f"pmod(xxhash64({column}), {slice_size or SLICE_SIZE}) = 0"

    candidates_sql = ", ".join(
        f"if({is_boundary(column)}, {column}, NULL)" for column in columns
    )
    boundaries = (
        rows.filter(" OR ".join(map(is_boundary, columns)))
        .selectExpr(f"explode(array_compact(array({candidates_sql}))) AS cut")
        .distinct()
        .orderBy(xxhash64("cut"))
        .limit(_MAX_CUTS)
        .agg(sort_array(collect_list("cut")).alias("cuts"))
    )
    n_boundaries, as_json = boundaries.select(size("cuts"), to_json("cuts")).first()
    return (
        None
        if n_boundaries < _MIN_CUTS
        else from_json(lit(as_json), boundaries.schema["cuts"].dataType)
    )


def find_slice_index(value: Column, boundaries: Column) -> Column:
    """Count the boundaries at or below the value using binary search. Nulls map to slice 0."""
    strides = expr(
        f"array({', '.join(str(2**step) for step in reversed(range(_SEARCH_STEPS)))})"
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            try_element_at(boundaries, index + stride) <= value, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)


def with_position_and_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    boundaries: Column | None,
    weight: str | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add each row's position and its previous and next rows within its key group.

    Args:
        order: The sort column. Its values must be unique within a group.
        boundaries: The result of ``compute_slice_boundaries`` for that column.
        weight: A column holding the number of rows that each row represents. If omitted, each row has weight 1.
        carry: Columns to include from the neighbouring rows, in addition to ``order``.

    Returns:
        The rows with ``position``, the cumulative weight including the current row; ``group_size``, the group's total
        weight; ``greatest``, the group's maximum ``order`` value; and the structs ``previous`` and ``next``, null at
        the ends of the group. Spark prunes any of these that are unused.
    """
    row_weight = col(weight) if weight else lit(1)
    row = struct(order, *carry)
    if boundaries is None:
        group_window = Window.partitionBy(*keys)
        ordered_window = group_window.orderBy(order)
        return rows.select(
            "*",
            F.sum(row_weight)
            .over(ordered_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("position"),
            F.sum(row_weight).over(group_window).alias("group_size"),
            F.max(order).over(group_window).alias("greatest"),
            lag(row).over(ordered_window).alias("previous"),
            lead(row).over(ordered_window).alias("next"),
        )

    # Wrapping the keys in a struct makes the join below null-safe, matching how windows partition null keys.
    sliced = rows.withColumn(
        "_slice",
        struct(*keys, find_slice_index(col(order), boundaries).alias("number")),
    )
    summaries = sliced.groupBy("_slice").agg(
        F.sum(row_weight).alias("size"),
        F.min(row).alias("first"),
        F.max(row).alias("last"),
    )
    group_window = Window.partitionBy(*(f"_slice.{key}" for key in keys))
    cross_slice_window = group_window.orderBy("_slice.number")
    slice_context = summaries.select(
        "_slice",
        (F.sum("size").over(cross_slice_window) - col("size")).alias("_offset"),
        F.sum("size").over(group_window).alias("group_size"),
        F.max(col("last")[order]).over(group_window).alias("greatest"),
        lag("last").over(cross_slice_window).alias("_before"),
        lead("first").over(cross_slice_window).alias("_after"),
    )
    slice_window = Window.partitionBy("_slice").orderBy(order)
    return sliced.join(slice_context, "_slice").select(
        *rows.columns,
        (
            col("_offset")
            + F.sum(row_weight).over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            )
        ).alias("position"),
        "group_size",
        "greatest",
        coalesce(lag(row).over(slice_window), "_before").alias("previous"),
        coalesce(lead(row).over(slice_window), "_after").alias("next"),
    )


def with_global_position(
    rows: DataFrame, order: Sequence[str], stage: Stage = materialize
) -> DataFrame:
    """Add a 1-based global ``position``. ``order`` must have no ties. Each task numbers its own range partition."""
    indexed = stage(
        rows.orderBy(*order).withColumn("_place", monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_range", shiftright("_place", _ROW_BITS))
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    partition_offsets = (
        indexed.groupBy("_range").count().select("_range", offset.alias("_before"))
    )
    position = col("_before") + col("_place") % 2**_ROW_BITS + 1
    return indexed.join(broadcast(partition_offsets), "_range").select(
        *rows.columns, position.alias("position")
    )


def take_first_rows(rows: DataFrame, order: Sequence[str], count: int) -> DataFrame:
    """Return the first ``count`` rows in ascending order with a 0-based ``pos``. Each task emits at most that many."""
    row_struct = struct(
        *order, *(column for column in rows.columns if column not in order)
    )
    head = (
        rows.orderBy(*order)
        .limit(count)
        .agg(sort_array(collect_list(row_struct)).alias("rows"))
    )
    return head.select(posexplode("rows")).select(
        "pos", *(f"col.{column}" for column in rows.columns)
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group with a 1-based ``rank``.

    Spark also applies rank limits of up to 1,000 before the shuffle, so a large group does not end up in one task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= count)


def with_run_id(rows: DataFrame, keys: Sequence[str], step: Column) -> DataFrame:
    """Add a ``run`` id shared by the rows in a group with consecutive ``step`` values (gaps and islands).

    Intended for tables with one row per key and day or hour, where the date range bounds the group size.
    """
    return rows.withColumn(
        "run", step - row_number().over(Window.partitionBy(*keys).orderBy(step))
    )
