"""Compute data for distribution plots: histograms with automatic binning, and kernel density estimates.

Both start from value counts, so their cost scales with the number of distinct values rather than the number of rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead

from fairskies.operators.frames import join_skewed, aggregate_per_measure
from fairskies.operators.quantiles import quantile, rank_value_counts, value_counts
from fairskies.session import materialize

PLOTTED_MEASURES = ("temperature_2m_min", "temperature_2m_max", "rain_sum")

# Use the larger of the Sturges (1926) and Freedman-Diaconis (1981) bin counts, capping the latter at 2 * sqrt(n).
# Round first so floating-point error cannot push an exact integer quotient across an integer boundary.
_BIN_COUNT_SQL = """
    if(span = 0, 1, int(ceil(round(
        greatest(log2(total) + 1, least(try_divide(span * cbrt(total), 2 * iqr), 2 * sqrt(total))), 9))))
"""
_BIN_INDEX_SQL = "least(bins - 1, int(floor(round(bins * (value - start) / width, 9))))"

# Grid points evaluated per aggregation row. Batching reduces the rows to hash while staying within codegen limits.
_POINTS_PER_BLOCK = 25
_EPSILON = 1e-12


def histograms(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return one row per group, ``measure`` and equal-width ``bin``, with edges ``lo`` and ``hi`` and count ``n``.

    Empty bins are included, and the last bin contains the maximum. A constant measure gets one bin of width 1.
    """
    group_keys = [*keys, "measure"]
    counts = materialize(value_counts(rows, keys, measures))
    bin_specs = (
        rank_value_counts(counts, keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("total"),
            F.min("value").alias("minimum"),
            expr("max(value) - min(value) AS span"),
            (quantile(0.75) - quantile(0.25)).alias("iqr"),
        )
        .filter("total > 0")
        .selectExpr(
            *group_keys,
            f"{_BIN_COUNT_SQL} AS bins",
            "if(span = 0, minimum - 0.5D, minimum) AS start",
            "if(span = 0, 1, span) AS width",
        )
    )
    # The first and last bins are never empty, so each non-empty bin can generate the empty bins that follow it.
    next_filled = coalesce(
        lead("filled").over(Window.partitionBy(*group_keys).orderBy("filled")), "bins"
    )
    return (
        join_skewed(counts, bin_specs, group_keys)
        .groupBy(*bin_specs.columns, expr(_BIN_INDEX_SQL).alias("filled"))
        .agg(F.sum("n").alias("n"))
        .withColumn("next_filled", next_filled)
        .selectExpr("*", "explode(sequence(filled, next_filled - 1)) AS bin")
        .selectExpr(
            *group_keys,
            "bin",
            "round(start + bin * width / bins, 9) AS lo",
            "round(start + (bin + 1) * width / bins, 9) AS hi",
            "if(bin = filled, n, 0) AS n",
        )
    )


def density_curves(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str], points: int = 200
) -> DataFrame:
    """Estimate the Gaussian kernel ``density`` per group and ``measure`` at evenly spaced ``x`` from min to max.

    The bandwidth uses Scott's rule (1992). Groups with fewer than two distinct values produce no curve.
    """
    group_keys = [*keys, "measure"]
    stat_exprs = {
        "minimum": "min({0})",
        "span": "max({0}) - min({0})",
        "total": "count({0})",
        "bandwidth": "stddev_samp({0}) * pow(count({0}), -0.2D)",
    }
    kde_params = aggregate_per_measure(rows, keys, measures, stat_exprs).filter(
        "span > 0"
    )
    kernel_sums = ", ".join(
        f"sum(n * exp(-0.5D * (offset + {point} * stride) * (offset + {point} * stride)))"
        for point in range(_POINTS_PER_BLOCK)
    )
    return (
        value_counts(rows, keys, measures)
        .join(kde_params, group_keys)
        .selectExpr(
            "*",
            f"span / {points - 1} / bandwidth AS stride",
            f"explode(sequence(0, {points - 1}, {_POINTS_PER_BLOCK})) AS block",
        )
        .selectExpr("*", "(minimum - value) / bandwidth + block * stride AS offset")
        .groupBy(*group_keys, "block")
        .agg(
            expr(f"array({kernel_sums}) AS sums"),
            *(F.max(name).alias(name) for name in stat_exprs),
        )
        .selectExpr(
            *group_keys, *stat_exprs, "block", "posexplode(sums) AS (point, kernel_sum)"
        )
        .selectExpr(
            *group_keys,
            "block + point AS i",
            f"minimum + (block + point) * span / {points - 1} AS x",
            f"kernel_sum / (total * bandwidth * {math.sqrt(2 * math.pi)}D) AS density",
        )
        .filter(col("i") < points)
        .withColumns(
            {
                name: expr(f"if(abs({name}) < {_EPSILON}, 0, {name})")
                for name in ("x", "density")
            }
        )
    )
