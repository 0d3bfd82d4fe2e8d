"""The city dimension, an insert-only mapping from exact names to surrogate keys, and the fact tables that use it.

The dimension grows with the number of cities, so these joins have no broadcast hint: Spark broadcasts it while its
runtime size allows, and otherwise shuffles and splits skewed partitions.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, lit, when

from fairskies.datasets import Dataset
from fairskies.operators.frames import union_all
from fairskies.operators.ordering import with_global_position
from fairskies.session import Stage, materialize


def distinct_cities(rows: DataFrame) -> DataFrame:
    """Return the distinct non-null city names. Comparison is sensitive to case, whitespace and Unicode form."""
    return rows.select("city").filter("city IS NOT NULL").distinct()


def find_unknown_cities(dimension: DataFrame, archive: DataFrame) -> DataFrame:
    """Return archive cities that are missing from the dimension. No other dataset adds cities."""
    return distinct_cities(archive).join(dimension, "city", "left_anti")


def get_next_surrogate_key(dimension: DataFrame) -> DataFrame:
    """Return one row with ``next_id``: the maximum id plus one, or 1 if empty. Gaps in the ids are never filled."""
    return dimension.agg(expr("coalesce(max(city_id), 0) + 1 AS next_id"))


def build_new_members(
    dimension: DataFrame, new_cities: DataFrame, stage: Stage = materialize
) -> DataFrame:
    """Build dimension rows for the output of ``find_unknown_cities``, with consecutive ids in code point order."""
    city_id = get_next_surrogate_key(dimension).scalar() + col("position") - 1
    return with_global_position(new_cities, ["city"], stage).select(
        city_id.alias("city_id"), "city"
    )


def extend_dimension(dimension: DataFrame, archive: DataFrame) -> DataFrame:
    """Append new archive cities to the dimension. Existing rows never change."""
    return dimension.unionByName(
        build_new_members(dimension, find_unknown_cities(dimension, archive))
    )


def filter_member_cities(
    rows: DataFrame, dimension: DataFrame, archive: DataFrame
) -> DataFrame:
    """Filter rows to the cities in the extended dimension, without computing their ids."""
    members = distinct_cities(dimension.select("city").union(archive.select("city")))
    return rows.join(members, "city", "left_semi")


def fact_columns(dataset: Dataset) -> tuple[str, ...]:
    """Return a dataset's fact table columns: the history columns except ``city``, followed by ``city_id``."""
    return (*(column for column in dataset.columns if column != "city"), "city_id")


def with_city_id(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add each row's ``city_id``. Rows with no match in the dimension are kept with a null id."""
    return rows.join(dimension, "city", "left")


def audit_city_status(
    city_list: DataFrame, dimension: DataFrame, frames: Mapping[Dataset, DataFrame]
) -> DataFrame:
    """Report which sources contain each city, and its status in the star schema.

    ``status`` is the first that applies: 'no_data' if it has no rows, 'known' if it is in the dimension, 'new' if the
    archive will give it an id, otherwise 'orphan'. An orphan's facts get no id, so it is excluded from the mart.
    """
    sources = {
        "list": city_list,
        "dimension": dimension,
        **{d.name: df.select("city") for d, df in frames.items()},
    }
    combined = union_all(
        df.withColumn("source", lit(name)) for name, df in sources.items()
    )
    counts = {
        f"n_{dataset.name}": count_if(col("source") == dataset.name)
        for dataset in frames
    }
    status = (
        when(sum(map(col, counts)) == 0, "no_data")
        .when(col("city_id").isNotNull(), "known")
        .when(col("n_archive") > 0, "new")
        .otherwise("orphan")
    )
    return (
        combined.filter("city IS NOT NULL")
        .groupBy("city")
        .agg(
            bool_or(col("source") == "list").alias("listed"),
            F.max("city_id").alias("city_id"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .withColumn("status", status)
    )
