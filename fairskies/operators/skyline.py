"""Per-group skyline (Pareto frontier) over three metrics, where lower is better.

The algorithm avoids a self-join and never loads a whole group into one task. The distinct points are range-partitioned
into slices twice, by the first metric and by the second. A dominating point lies either in earlier slices of both
orderings or in the same slice of one. The first case only needs the minimum third metric, kept in a grid with one row
per pair of slices. This prunes most points with built-in expressions; the rest are compared within their slices using
vectorized array operations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, explode, sequence

from fairskies.operators.frames import join_skewed
from fairskies.operators.ordering import with_global_position
from fairskies.session import Stage, materialize
from fairskies.sources.folders import staging


def _with_slices(points: DataFrame, axes: str, stage: Stage) -> DataFrame:
    """Add each point's slice index, ordered by ``axes``. Sorting on all axes keeps slices balanced despite ties.

    A slice size of ``n ** (2 / 3)`` makes the grid of slice pairs as large as one slice: a million rows for a billion
    points.
    """
    ordered = with_global_position(points, ["group", *axes], stage)
    slice_size = ceil(count("*") ** (2 / 3)).alias("size")
    group_stats = ordered.groupBy("group").agg(
        F.min("position").alias("first"), slice_size
    )
    slice_expr = f"(position - first) DIV size AS {axes[0]}_slice"
    return join_skewed(ordered, group_stats, ["group"]).selectExpr(
        *points.columns, slice_expr
    )


def _drop_dominated_within_groups(points: DataFrame, *keys: str) -> DataFrame:
    """Drop points dominated by another point with the same keys, using divide and conquer as in Bentley (1980)."""

    def drop_dominated(table: pa.Table) -> pa.Table:
        # After sorting, only earlier points can dominate later ones, and any two lie in opposite halves of one block.
        table = table.sort_by([(axis, "ascending") for axis in "xyz"])
        n_points = len(table)
        y_order = np.argsort(table["y"].to_numpy(), kind="stable")
        z_rank = np.unique(table["z"].to_numpy(), return_inverse=True)[1]
        is_dominated = np.zeros(n_points, bool)
        for level in range((n_points - 1).bit_length()):
            order = y_order[np.argsort(y_order >> (level + 1), kind="stable")]
            in_right_half = (order >> level) & 1 == 1
            # Offset each block below the previous one, so a single running minimum works across all blocks.
            offset = (order >> (level + 1)) * (n_points + 1)
            left_min = (
                np.minimum.accumulate(
                    np.where(in_right_half, n_points, z_rank[order]) - offset
                )
                + offset
            )
            is_dominated[order] |= in_right_half & (left_min <= z_rank[order])
        return table.filter(pa.array(~is_dominated))

    return points.groupBy(*keys).applyInArrow(drop_dominated, points.schema)


def _drop_dominated_across_slices(points: DataFrame) -> DataFrame:
    """Drop points dominated by a point that lies in an earlier slice of both orderings."""
    cell_keys = ["group", "x_slice", "y_slice"]
    cell_minima = points.groupBy(*cell_keys).agg(F.min("z").alias("least"))
    grid = (
        cell_minima.groupBy("group")
        .agg(
            *(sequence(F.min(axis), F.max(axis)).alias(axis) for axis in cell_keys[1:])
        )
        .withColumn("x_slice", explode("x_slice"))
        .withColumn("y_slice", explode("y_slice"))
        .join(cell_minima, cell_keys, "left")
    )
    for partition_key, sort_key in (("x_slice", "y_slice"), ("y_slice", "x_slice")):
        window = (
            Window.partitionBy("group", partition_key)
            .orderBy(sort_key)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        grid = grid.withColumn("least", F.min("least").over(window))
    return points.join(grid, cell_keys).filter("least IS NULL OR z < least")


def skyline(df: DataFrame, group_key: str, metrics: tuple[str, str, str]) -> DataFrame:
    """Return the rows that are not dominated by another row in the same group.

    A row dominates another if it is no greater in all three metrics and smaller in at least one, so rows with
    identical metrics do not dominate each other. The group key and the metrics must not be null.
    """
    with staging(df.sparkSession) as stage:
        df = stage(df)
        points = df.select(group_key, *metrics).toDF("group", "x", "y", "z").distinct()
        points = stage(_with_slices(_with_slices(points, "xyz", stage), "yxz", stage))
        points = _drop_dominated_across_slices(points)
        for slice_column in ("x_slice", "y_slice"):
            points = _drop_dominated_within_groups(points, "group", slice_column)
        frontier = points.select("group", *"xyz").toDF(group_key, *metrics)
        return materialize(df.join(frontier, [group_key, *metrics], "left_semi"))
