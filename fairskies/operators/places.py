"""Exact radius searches that avoid a cross join, even when a third of all places fall in one dense cluster.

Places are 3D points, binned into cubic grid cells as wide as the search diameter. Cells with too many places are
subdivided recursively. A search traverses the tree from the cells that its radius overlaps: a node whose bounding box
is fully inside the radius yields one row, a node fully outside is pruned, and only nodes on the boundary are expanded.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, concat_ws, count, element_at, expr

from fairskies.datasets import COORDINATE_COLUMNS
from fairskies.functions.geo import cartesian_km, chord_km, great_circle_km
from fairskies.operators.frames import join_skewed, union_all
from fairskies.session import materialize
from fairskies.sources.folders import staging

PLACE_COLUMNS = list(COORDINATE_COLUMNS)
OTHER_PLACE_COLUMNS = [f"other_{name}" for name in COORDINATE_COLUMNS]

PLACES_PER_CELL = 48
_SPLITS_PER_AXIS = 3
_AXES = "xyz"

# Distances are rounded to the millimetre. Bounding box checks use a wider tolerance, so rounding only affects leaves.
_DECIMALS = 6
_MARGIN_KM = 1e-5


def _per_axis(template: str, separator: str) -> str:
    """Render a SQL template for each axis, replacing ``@`` with x, y and z, and join the results."""
    return separator.join(template.replace("@", axis) for axis in _AXES)


def _bounding_box() -> list[Column]:
    return [
        expr(f"{bound}({axis}) AS {bound}_{axis}")
        for axis in _AXES
        for bound in ("min", "max")
    ]


# Minimum and maximum distance from a query point to a bounding box, and the index of the subcell containing a place.
_MIN_DISTANCE_TO_BOX = (
    f"sqrt({_per_axis('pow(greatest(min_@ - @, @ - max_@, 0), 2)', ' + ')})"
)
_MAX_DISTANCE_TO_BOX = (
    f"sqrt({_per_axis('pow(greatest(@ - min_@, max_@ - @), 2)', ' + ')})"
)
_SUBCELL_INDEX = _per_axis(
    f"least(floor(try_divide(@ - min_@, max_@ - min_@) * {_SPLITS_PER_AXIS}), {_SPLITS_PER_AXIS - 1})",
    ", ",
)


class PlaceIndex:
    """Spatial index over a DataFrame's distinct coordinates, for searches within ``radius_km`` of each of them.

    Every place has a ``path`` of nodes from its root grid cell to its leaf. A node has a bounded number of children.
    """

    def __init__(self, rows: DataFrame, radius_km: float):
        self._radius_km = radius_km
        self._reach = chord_km(radius_km)
        self._cube_km = 2 * (self._reach + _MARGIN_KM)
        self._depth = 1

        root_cell_id = (
            f"concat_ws(':', {_per_axis(f'floor(@ / {self._cube_km}D)', ', ')})"
        )
        places = (
            rows.select(PLACE_COLUMNS)
            .distinct()
            .withColumns(cartesian_km(*PLACE_COLUMNS))
        )
        with staging(rows.sparkSession) as stage:
            places = stage(places.withColumn("path", expr(f"array({root_cell_id})")))
            while (subdivided := self._split_crowded_cells(places)) is not None:
                places = stage(subdivided)
                self._depth += 1
            self._places = materialize(
                places.withColumn(
                    "path", array_append("path", concat_ws(",", *PLACE_COLUMNS))
                )
            )

    @staticmethod
    def _split_crowded_cells(places: DataFrame) -> DataFrame | None:
        """Append a subcell to the path of each place in an oversized cell. Return None if no cell needs splitting."""
        places_with_cell = places.withColumn("cell", element_at("path", -1))
        oversized_cells = (
            places_with_cell.groupBy("cell")
            .agg(count("*").alias("n_places"), *_bounding_box())
            .filter(
                f"n_places > {PLACES_PER_CELL} AND ({_per_axis('min_@ < max_@', ' OR ')})"
            )
        )
        if oversized_cells.isEmpty():
            return None
        path = expr(
            f"if(n_places IS NULL, path, array_append(path, concat(cell, '/', {_SUBCELL_INDEX})))"
        )
        subdivided = (
            join_skewed(places_with_cell, oversized_cells, ["cell"], "left")
            .withColumn("path", path)
            .select(places.columns)
        )
        # Repartition to avoid skew: the join may colocate a dense cluster, whose searches are the most expensive.
        return subdivided.repartition(
            places.sparkSession.sparkContext.defaultParallelism, *PLACE_COLUMNS
        )

    def _memberships(self, values: DataFrame | None = None) -> DataFrame:
        """Return one row per place and containing ``node``, with the node's ``parent`` and the place's values."""
        places = (
            self._places if values is None else self._places.join(values, PLACE_COLUMNS)
        )
        path_steps = places.selectExpr(
            "*", "explode(sequence(1, size(path) - 1)) AS step"
        )
        return path_steps.selectExpr(
            "*",
            "path[step - 1] AS parent",
            "path[step] AS node",
            "step = size(path) - 1 AS single",
        )

    def _nodes(self, memberships: DataFrame, *aggregations: Column) -> DataFrame:
        """Return one row per node with its bounding box. A leaf node (``single``) has its place's coordinates."""
        coordinates = (
            F.min(column).alias(alias)
            for column, alias in zip(PLACE_COLUMNS, OTHER_PLACE_COLUMNS)
        )
        nodes = memberships.groupBy("parent", "node", "single").agg(
            *_bounding_box(), *coordinates, *aggregations
        )
        return materialize(nodes) if self._depth > 1 else nodes

    def _start(self, queries: DataFrame) -> DataFrame:
        """Explode each query into the eight root cells (``parent``) that its radius can overlap."""
        cell_indices = ", ".join(
            f"floor({axis} / {self._cube_km}D - 0.5D) + getbit(corner, {bit})"
            for bit, axis in enumerate(_AXES)
        )
        corners = queries.selectExpr("*", "explode(sequence(0, 7)) AS corner")
        return corners.selectExpr(
            *queries.columns, f"concat_ws(':', {cell_indices}) AS parent"
        )

    def _open(self, queries: DataFrame, nodes: DataFrame) -> DataFrame:
        """Join each query to the children of its ``parent`` that overlap the search radius."""
        is_boundary_leaf = col("single") & (col("near") >= self._reach - _MARGIN_KM)
        return (
            queries.join(nodes, "parent")
            .selectExpr(
                "*", f"{_MIN_DISTANCE_TO_BOX} AS near", f"{_MAX_DISTANCE_TO_BOX} AS far"
            )
            .filter(col("near") <= self._reach + _MARGIN_KM)
            .withColumn(
                "distance_km",
                F.round(
                    great_circle_km(*PLACE_COLUMNS, *OTHER_PLACE_COLUMNS), _DECIMALS
                ),
            )
            .filter(~is_boundary_leaf | (col("distance_km") <= self._radius_km))
        )

    def surroundings(self) -> DataFrame:
        """For each place, return ``node`` rows that cover every place in its radius exactly once, including itself."""
        nodes = self._nodes(self._memberships())
        queries = self._start(self._places.drop("path"))
        is_inside = col("single") | (col("far") < self._reach - _MARGIN_KM)
        results = []
        for _ in range(self._depth):
            matches = materialize(
                self._open(queries, nodes).select(
                    *PLACE_COLUMNS, *_AXES, "node", is_inside.alias("inside")
                )
            )
            results.append(matches.filter("inside").select(*PLACE_COLUMNS, "node"))
            queries = matches.filter("NOT inside").selectExpr(
                *PLACE_COLUMNS, *_AXES, "node AS parent"
            )
        return union_all(results)

    def combine(
        self,
        covering_nodes: DataFrame,
        values: DataFrame,
        column: str,
        agg_func: Callable[[str], Column],
    ) -> DataFrame:
        """Aggregate a column of ``values`` over all places within the radius of each place.

        Args:
            covering_nodes: The output of ``surroundings``.
            values: At most one row per place.
            agg_func: An aggregate function that can merge its own partial results, such as ``sum`` or ``min``.
        """
        node_aggregates = (
            self._memberships(values)
            .groupBy("node")
            .agg(agg_func(column).alias(column))
        )
        return (
            join_skewed(covering_nodes, node_aggregates, ["node"])
            .groupBy(PLACE_COLUMNS)
            .agg(agg_func(column).alias(column))
        )

    def nearest_below(self, scores: DataFrame, score_column: str) -> DataFrame:
        """For each distinct place and score, find the nearest places within the radius that have a lower score.

        A place with several scores can match itself. Places that tie on ``distance_km`` are all returned.
        """
        query_keys = [*PLACE_COLUMNS, score_column]
        min_scores = scores.groupBy(PLACE_COLUMNS).agg(
            F.min(score_column).alias("lowest")
        )
        nodes = self._nodes(
            self._memberships(min_scores), F.min("lowest").alias("lowest")
        )
        queries = self._start(
            scores.select(query_keys)
            .distinct()
            .join(self._places.drop("path"), PLACE_COLUMNS)
        )
        results = []
        for _ in range(self._depth - 1):
            matches = materialize(
                self._open(queries, nodes).filter(col("lowest") < col(score_column))
            )
            # Every remaining node contains a match, so prune nodes whose minimum distance exceeds another's maximum.
            upper_bounds = matches.groupBy(query_keys).agg(
                (F.min("far") + _MARGIN_KM).alias("bound")
            )
            matches = matches.join(upper_bounds, query_keys).filter("near <= bound")
            results.append(matches.filter("single"))
            queries = matches.filter("NOT single").selectExpr(
                *query_keys, *_AXES, "node AS parent"
            )
        results.append(
            self._open(queries, nodes).filter(col("lowest") < col(score_column))
        )

        candidates = union_all(
            matches.select(*query_keys, *OTHER_PLACE_COLUMNS, "distance_km")
            for matches in results
        )
        distance_rank = expr(
            f"rank() OVER (PARTITION BY {', '.join(query_keys)} ORDER BY distance_km)"
        )
        return (
            candidates.withColumn("closeness", distance_rank)
            .filter("closeness = 1")
            .drop("closeness")
        )
