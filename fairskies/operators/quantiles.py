"""Exact, interpolated quantiles for groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in one buffer that cannot spill. This module instead reduces
rows to value counts in a single pass before the shuffle, then ranks the counts in slices of bounded size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from fairskies.operators.frames import unpivot_measures
from fairskies.operators.ordering import (
    compute_slice_boundaries,
    with_position_and_neighbours,
)
from fairskies.session import Stage, materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def value_counts(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Count the occurrences (``n``) of each ``value`` per group and ``measure``.

    Null is included with a count of 0, so that all-null groups are preserved.
    """
    return (
        unpivot_measures(rows, keys, measures)
        .groupBy(*keys, "measure", "value")
        .agg(count("value").alias("n"))
    )


def rank_value_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``position`` and ``group_size`` columns required by ``quantile`` to materialized ``value_counts``."""
    return with_position_and_neighbours(
        counts,
        [*keys, "measure"],
        "value",
        compute_slice_boundaries(counts, ["value"]),
        "n",
    )


def quantile(probability: float) -> Column:
    """Build an aggregate expression for the quantile of one group and measure of ``rank_value_counts``.

    The result is interpolated linearly at index ``probability * (n - 1)`` of the sorted values, or null if there are
    no values.
    """
    index = f"{probability}D * (group_size - 1)"
    lower = f"min(if(position > floor({index}), value, NULL))"
    upper = f"min(if(position > ceil({index}), value, NULL))"
    fraction = f"max({index} - floor({index}))"
    return expr(
        f"if({lower} = {upper}, {lower}, (1 - {fraction}) * {lower} + {fraction} * {upper})"
    )


def medians(
    rows: DataFrame,
    keys: Sequence[str],
    names: Mapping[str, str],
    stage: Stage = materialize,
) -> DataFrame:
    """Return one row per group with each measure's exact median. ``names`` maps measures to output column names."""
    return medians_from_counts(
        stage(value_counts(rows, keys, list(names))), keys, names
    )


def medians_from_counts(
    counts: DataFrame, keys: Sequence[str], names: Mapping[str, str]
) -> DataFrame:
    """Compute the same output as ``medians`` from materialized ``value_counts``."""
    measure_medians = (
        rank_value_counts(counts, keys)
        .groupBy(*keys, "measure")
        .agg(quantile(0.5).alias("median"))
    )
    return measure_medians.groupBy(*keys).agg(
        *(
            expr(f"max(if(measure = '{measure}', median, NULL)) AS {name}")
            for measure, name in names.items()
        )
    )
