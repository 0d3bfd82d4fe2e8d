"""Arithmetic on arrays of doubles."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, zip_with


def squared_distance(a: Column, b: Column) -> Column:
    """Return the squared Euclidean distance between two arrays of equal length."""
    return aggregate(
        zip_with(a, b, lambda x, y: x - y),
        lit(0.0),
        lambda acc, diff: acc + diff * diff,
    )
