"""Group city names that share a match key using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fairskies.datasets import COORDINATE_COLUMNS
from fairskies.functions.names import normalize_city_name
from fairskies.operators.dimension import distinct_cities
from fairskies.operators.frames import join_skewed
from fairskies.session import Stage, materialize
from fairskies.sources.folders import staging


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each edge's ``high`` node to the minimum of its ``low`` node and that node's neighbours."""
    minima = edges.groupBy(col("high").alias("low")).agg(F.min("low").alias("least"))
    return (
        join_skewed(edges, minima, ["low"], "left")
        .selectExpr("high", "coalesce(least, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    minima = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (
        join_skewed(edges, minima, ["high"])
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root (only incoming edges) or a leaf (a single outgoing edge)."""
    by_node = edges.unpivot([], ["high", "low"], "end", "node").groupBy("node")
    return (
        by_node.agg(expr("count(*) > 1 AND bool_or(end = 'high') AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def find_connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Rewrite ``high``-to-``low`` edges until every node points to the minimum node of its component.

    This is the alternating star algorithm of Kiveris et al. (2014). The number of edges never grows, and the number of
    iterations is logarithmic in the path length.

    Args:
        stage: Materializes the edges after each iteration.
    """
    edges = stage(edges.filter("low < high").distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges


def _build_alias_edges(names: DataFrame, match_keys: list[str]) -> DataFrame:
    """Build an edge from each name to the minimum name with the same match keys, avoiding an all-pairs join."""
    min_names = names.groupBy(*match_keys).agg(F.min("city").alias("low"))
    return join_skewed(names, min_names, match_keys).selectExpr("city AS high", "low")


def find_alias_groups(cities: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Group names that may refer to the same place, returning each with its group's minimum name and size.

    Names are linked if their normalized forms match or they ever had identical coordinates. Links are transitive.

    Args:
        cities: Rows with a ``city``, covering all names.
        geocodes: Rows with a ``city`` and its coordinates.
    """
    names = materialize(
        distinct_cities(cities).withColumn("spelling", normalize_city_name(col("city")))
    )
    locations = geocodes.select("city", *COORDINATE_COLUMNS).distinct()
    with staging(names.sparkSession) as stage:
        components = find_connected_components(
            _build_alias_edges(names, ["spelling"]).union(
                _build_alias_edges(locations, list(COORDINATE_COLUMNS))
            ),
            stage,
        )
        members = materialize(
            components.selectExpr("high AS city", "low AS group_city")
        )
    sizes = members.groupBy("group_city").agg(expr("count(*) + 1 AS group_size"))
    grouped = names.join(members, "city", "left").selectExpr(
        "city", "coalesce(group_city, city) AS group_city"
    )
    return (
        join_skewed(grouped, sizes, ["group_city"], "left")
        .fillna({"group_size": 1})
        .select("city", *sizes.columns)
    )
