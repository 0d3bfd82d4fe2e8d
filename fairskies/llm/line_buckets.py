"""Split the skewed buckets of a segment index, such as those holding lines generated from the same template.

Any ``k + 1`` segments that cover a line are enough to find its near-duplicates within ``k`` edits. Members of a bucket
have similar lengths, so they can be re-segmented with boundaries chosen for that bucket: each segment gets an equal
share of the entropy, and only lines that match on a segment share a sub-bucket. The boundaries affect the number of
comparisons, never which matches are found.

Bucket *entries* are rows with a ``bucket`` (a ``key`` and the maximum member ``length``), the line's location
(``place``), and a ``probing`` flag that distinguishes probes from indexed members.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    lit,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from fairskies.operators.frames import join_skewed, union_all
from fairskies.session import Stage

# A bucket is skewed above this many comparisons per line, at which point splitting is cheaper than comparing.
CROWDED_COMPARISONS = 128

# Number of equal-width slices per line used to measure entropy. Segment boundaries fall between slices.
_SLICES = 64


def _compute_bucket_sizes(entries: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_probes``, ``n_members`` and ``n_pairs`` for each bucket that pairs at least two distinct lines."""
    sizes = entries.groupBy("bucket", *keys).agg(
        count_if("probing").alias("n_probes"),
        count_if(~col("probing")).alias("n_members"),
        expr(
            "min(place.doc_id) < max(place.doc_id) OR min(place.number) < max(place.number) AS has_two"
        ),
    )
    sizes = sizes.withColumn("n_pairs", expr("double(n_probes) * n_members"))
    return sizes.filter("has_two AND n_pairs > 0").drop("has_two")


def _compute_segment_bounds(members: DataFrame, max_edits: Column) -> DataFrame:
    """Compute, per bucket, the boundaries of ``max_edits + 1`` segments with roughly equal collision entropy."""

    def get_slice_offset(slice_index: Column) -> Column:
        return floor(slice_index / _SLICES * col("bucket.length")).cast("int")

    start = get_slice_offset(col("slice"))
    end = get_slice_offset(col("slice") + 1)
    slices = (
        members.withColumn("slice", explode(sequence(lit(0), lit(_SLICES - 1))))
        .groupBy("bucket", "slice", xxhash64(substring("line", start + 1, end - start)))
        .count()
        .groupBy("bucket", "slice")
        .agg(
            expr(
                "greatest(ln(pow(sum(count), 2) / sum(pow(count, 2))), 1e-6) AS entropy"
            )
        )
    )
    window = Window.partitionBy("bucket")
    entropy = col("entropy")
    midpoint = (F.sum(entropy).over(window.orderBy("slice")) - entropy / 2) / F.sum(
        entropy
    ).over(window)
    assigned_slices = slices.withColumn("segment", floor(midpoint * (max_edits + 1)))
    layouts = assigned_slices.groupBy("bucket").agg(
        collect_list("segment").alias("segments")
    )

    def get_segment_start(segment_index: Column) -> Column:
        return get_slice_offset(
            size(F.filter("segments", lambda segment: segment < segment_index))
        )

    return layouts.select(
        "bucket",
        transform(sequence(lit(0), max_edits + 1), get_segment_start).alias("cuts"),
    )


def _split_buckets(
    lines: DataFrame, segment_bounds: DataFrame, max_edits: Column
) -> DataFrame:
    """Return the sub-bucket entries for the new segments, each tagged with its ``parent`` bucket.

    At least one intact segment is preceded by no more edits than segments, which bounds the shifts a probe must try.
    Segments may extend past the end of a line. This is equivalent to padding all lines, which adds no edits.
    """
    segment = col("segment")
    shift = col("shift")
    probing = col("probing")
    start = col("cuts")[segment]
    end = col("cuts")[segment + 1]
    max_shift = when(probing, segment).otherwise(0)
    key = xxhash64(
        "bucket", "segment", substring("line", start + shift + 1, end - start)
    )
    return (
        join_skewed(lines, segment_bounds, ["bucket"])
        .withColumn("segment", explode(sequence(lit(0), max_edits)))
        .withColumn("shift", explode(sequence(-max_shift, max_shift)))
        .select(
            col("bucket").alias("parent"),
            struct(key.alias("key"), "bucket.length").alias("bucket"),
            "place",
            "probing",
        )
    )


def divide_crowded(
    entries: DataFrame,
    lines: DataFrame,
    max_edits: Column,
    stage: Stage,
    prune_probes: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Repeatedly split skewed buckets for as long as each split at least halves the number of candidate pairs.

    On the first pass, only the largest sub-bucket must have at most half the parent's pairs, because that split may do
    no more than separate templates.

    Args:
        lines: The ``line`` text for each ``place``.
        max_edits: Maximum edit distance between a member and a near-duplicate, as an expression over ``bucket``.
        prune_probes: Takes the new sub-bucket entries and drops the probes that need no further comparison.

    Returns:
        Entries with their bucket's ``n_probes`` and ``n_members``. Every original probe-member pair within
        ``max_edits`` still shares a bucket, unless the probe was pruned.
    """
    results = []
    sizes = stage(_compute_bucket_sizes(entries))
    while not (
        skewed := sizes.filter(
            f"n_pairs > {CROWDED_COMPARISONS} * (n_probes + n_members)"
        )
    ).isEmpty():
        skewed_entries = stage(
            join_skewed(entries, skewed.select("bucket"), ["bucket"]).join(
                lines, "place"
            )
        )
        # Materialize the boundaries: floating-point sums are order-dependent, so a task retry could change them.
        segment_bounds = stage(
            _compute_segment_bounds(skewed_entries.filter("NOT probing"), max_edits)
        )
        child_entries = prune_probes(
            stage(_split_buckets(skewed_entries, segment_bounds, max_edits))
        )
        child_sizes = stage(_compute_bucket_sizes(child_entries, "parent"))
        n_remaining = F.sum("n_pairs") if results else F.max("n_pairs")
        remaining = child_sizes.groupBy(col("parent").alias("bucket")).agg(
            n_remaining.alias("n_left")
        )
        split_parents = (
            skewed.join(remaining, "bucket", "left")
            .filter("2 * coalesce(n_left, 0) <= n_pairs")
            .select("bucket")
        )
        results.append(
            join_skewed(
                entries, sizes.join(split_parents, "bucket", "left_anti"), ["bucket"]
            )
        )
        entries = child_entries.drop("parent")
        sizes = stage(
            child_sizes.join(split_parents.toDF("parent"), "parent").drop("parent")
        )
    return union_all([*results, join_skewed(entries, sizes, ["bucket"])]).drop(
        "n_pairs"
    )
