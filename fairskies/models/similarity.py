"""Find cities with a similar climate using approximate nearest neighbour search over annual profiles.

Each city is assigned to the cells of its two nearest random pivots, and oversized cells are split recursively with
new pivots. An exact search then runs within each cell. Several independent partitionings make it unlikely that two
close cities never share a cell. The top-level pivots are also candidates, so even a city that is alone in all its
cells gets a full neighbour list. The cost per city grows only with the partitioning depth.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    month,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from fairskies.functions.vectors import squared_distance
from fairskies.operators.frames import join_skewed
from fairskies.operators.ordering import top_per_group
from fairskies.session import Stage, materialize
from fairskies.sources.folders import staging

_MONTHS = 12
_PIVOTS_PER_CELL = 8
_CELLS_PER_PARTITIONING = 2
_PAIR_SCHEMA = "city string, similar_city string, distance double"


def climate_profiles(days: DataFrame) -> DataFrame:
    """Build each city's ``profile`` vector of monthly mean highs and rainfall, dropping cities with missing months.

    Args:
        days: The latest archive row per city and date.
    """
    return (
        days.groupBy("city", month("date").alias("month"))
        .agg(avg("temperature_2m_max").alias("high"), avg("rain_sum").alias("rain"))
        .dropna()
        .groupBy("city")
        .agg(expr("sort_array(collect_list(struct(month, high, rain))) AS months"))
        .filter(size("months") == _MONTHS)
        .selectExpr("city", "concat(months.high, months.rain) AS profile")
    )


def _with_pivots(members: DataFrame, n_pivots: int) -> DataFrame:
    """Add the ``pivots`` of each member's cell, nearest first. A hash breaks ties so identical profiles get split."""

    def score_pivot(pivot: Column, index: Column) -> Column:
        return struct(
            sqrt(squared_distance(col("profile"), pivot["profile"])).alias("distance"),
            xxhash64("cell", "city", index).alias("lot"),
            concat_ws("/", "cell", index).alias("part"),
            pivot["city"].alias("similar_city"),
        )

    sampled = top_per_group(
        members, ["cell"], [xxhash64("cell", "city"), "city"], n_pivots
    )
    pivots = sampled.groupBy("cell").agg(
        sort_array(collect_list(struct("city", "profile"))).alias("pivots")
    )
    return join_skewed(members, pivots, ["cell"]).withColumn(
        "pivots", sort_array(transform("pivots", score_pivot))
    )


def _split_oversized_cells(
    members: DataFrame, cell_size: int, stage: Stage
) -> DataFrame:
    """Split cells until each contains at most ``cell_size`` cities."""
    while True:
        oversized = stage(
            members.groupBy("cell").count().filter(col("count") > cell_size)
        )
        if oversized.isEmpty():
            return members
        reassigned = _with_pivots(
            members.join(oversized, "cell", "left_semi"), _PIVOTS_PER_CELL
        )
        reassigned = reassigned.selectExpr("city", "profile", "pivots[0].part AS cell")
        members = stage(
            reassigned.unionByName(members.join(oversized, "cell", "left_anti"))
        )


def _find_neighbours_in_cells(members: DataFrame, count: int) -> DataFrame:
    """Find each city's ``count`` nearest neighbours within each of its cells."""

    def search_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("city")
        points = (
            cell["profile"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
        )
        distance_scores = (points * points).sum(axis=1) - 2 * points @ points.T
        np.fill_diagonal(distance_scores, np.inf)
        k = min(count, len(cell) - 1)
        neighbour_idx = np.argpartition(distance_scores, k, axis=1)[:, :k].ravel()
        query_idx = np.repeat(np.arange(len(cell)), k)
        distances = np.linalg.norm(points[query_idx] - points[neighbour_idx], axis=1)
        names = cell["city"]
        return pa.table(
            {
                "city": names.take(query_idx),
                "similar_city": names.take(neighbour_idx),
                "distance": distances,
            }
        )

    return members.groupBy("cell").applyInArrow(search_cell, _PAIR_SCHEMA)


def assign_cells(profiles: DataFrame, count: int, divisions: int) -> DataFrame:
    """Return one row per city and partitioning, with its assigned ``cells`` and at least ``count`` other ``pivots``."""
    members = profiles.withColumn(
        "cell", explode(lit([str(division) for division in range(divisions)]))
    )
    assigned = _with_pivots(members, max(_PIVOTS_PER_CELL, count + 1))
    return assigned.select(
        "city",
        "profile",
        "pivots",
        F.slice("pivots.part", 1, _CELLS_PER_PARTITIONING).alias("cells"),
    )


def find_nearest_neighbours(
    profiles: DataFrame, count: int = 5, cell_size: int = 2048, divisions: int = 6
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours per city, with their exact ``distance`` and ``rank`` by distance.

    Args:
        cell_size: Maximum number of cities per cell.
        divisions: Number of independent partitionings. Higher values improve recall at proportional cost.
    """
    with staging(profiles.sparkSession) as stage:
        assigned = stage(assign_cells(stage(profiles), count, divisions))
        members = _split_oversized_cells(
            assigned.select("city", "profile", explode("cells").alias("cell")),
            cell_size,
            stage,
        )
        pivot_pairs = (
            assigned.select("city", inline("pivots"))
            .filter("city != similar_city")
            .drop("lot", "part")
        )
        pairs = _find_neighbours_in_cells(members, count).unionByName(pivot_pairs)
        deduped = (
            pairs.repartition("city")
            .groupBy("city", "similar_city")
            .agg(F.min("distance").alias("distance"))
        )
        ranked = top_per_group(deduped, ["city"], ["distance", "similar_city"], count)
        return materialize(ranked.select("city", "rank", "similar_city", "distance"))
