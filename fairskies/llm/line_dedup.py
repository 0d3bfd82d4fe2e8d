"""Exact and fuzzy line-level deduplication across a corpus, using only built-in Spark functions.

Implements the partition-based similarity join of Li et al. (2011). For a maximum edit distance of ``k``, each line is
indexed by ``k + 1`` segments, at least one of which appears unchanged in any near duplicate. Each line probes the index
with the few substrings that could match such a segment, and candidate pairs are verified with ``edit_distance``.

Lines of similar length use the same segment width, with segments aligned from both ends. They therefore share one
bucket per segment, which a line probes once regardless of how many lengths it contains. Exact duplicates are removed
first. Each line is then compared with the head (the earliest line of similar length) of every bucket it hits, which
resolves any number of near duplicates of that head in linear time. Only unmatched lines are compared with the rest of
their buckets: ``line_buckets`` splits oversized buckets, the head comparison is repeated for each sub-bucket, and the
remaining lines are compared in bounded-size tiles distributed across all tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    bit_count,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from fairskies.llm.edit_distance import char_parities, edit_distance, encode_fixed_width
from fairskies.llm.inputs import deduplicate_by_id, select_texts
from fairskies.llm.line_buckets import divide_crowded
from fairskies.llm.storage import shuffle_partitions, store, workspace
from fairskies.operators.frames import join_skewed, union_all
from fairskies.session import Stage

# Approximate number of characters per tile. Each line counts as at least 1/64 of a tile.
TILE_CHARS = 32_768

# Wide segments stay selective with a few characters less, so their widths are quantized to reduce the number of probes.
_WIDE, _WIDTH_STEP = 16, 4

# Blank lines are only formatting, so they are never treated as duplicates.
_HAS_WORDS = r"line RLIKE '\\S'"


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for treating a line as a duplicate.

    Non-blank exact matches are always duplicates, regardless of length. Near duplicates must be within ``max_edits``
    and both lines must have at least ``min_chars`` characters, since any two short words are only a few edits apart.
    An edit is a single-character insertion, deletion or substitution.
    """

    max_edits: int = 3
    min_chars: int = 16


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct non-blank ``line`` and its first position, ``place``, which sorts in corpus order."""
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("number", "line")
    )
    return (
        lines.filter(_HAS_WORDS)
        .groupBy("line")
        .agg(F.min(struct("doc_id", "number")).alias("place"))
    )


def _quantize_width(width: Column) -> Column:
    return when(width < _WIDE, width).otherwise(width - width % _WIDTH_STEP)


def _segment_width(length: Column, config: LineDedupConfig) -> Column:
    """Return the width of each of the ``max_edits + 1`` segments for a line of the given length."""
    return _quantize_width(floor(length / (config.max_edits + 1)).cast("int"))


def _generate_segment_keys(
    lines: DataFrame, config: LineDedupConfig, probing: bool
) -> DataFrame:
    """Generate a join ``key`` per segment or, if ``probing``, per substring that may match a near duplicate's segment.

    At least one unchanged segment has no more edits than segments on either side of it, so its shift is bounded by its
    ``rank``, its index from the end of the line that it is aligned to.
    """
    max_length_diff = config.max_edits if probing else 0
    layout = ", ".join(
        f"struct({segment} AS segment, {segment // 2} AS rank, {shift} AS shift)"
        for segment in range(config.max_edits + 1)
        for shift in (range(-(segment // 2), segment // 2 + 1) if probing else [0])
    )
    length = col("length")
    width = col("width")
    rank = col("rank")
    min_length = greatest(length - max_length_diff, lit(config.min_chars))
    widths = sequence(
        _segment_width(min_length, config),
        _segment_width(length + max_length_diff, config),
    )
    start = when(col("segment") % 2 == 0, rank * width).otherwise(
        length - (rank + 1) * width
    ) + col("shift")
    return (
        lines.withColumn("length", F.length("line"))
        .withColumn("width", explode(widths))
        .filter(width == _quantize_width(width))
        .select("*", expr(f"inline(array({layout}))"))
        .select(
            xxhash64("width", "segment", substring("line", start + 1, width)).alias(
                "key"
            ),
            "length",
            "place.*",
            ((col("shift") == 0) & (width == _segment_width(length, config))).alias(
                "is_own"
            ),
        )
    )


def _find_bucket_hits(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return one row per line and probed bucket that contains an earlier line of similar length.

    ``heads`` holds the earliest line of each matching length, and ``head`` is the earliest of those. Every line also
    probes its own buckets, so the rows flagged ``is_member`` cover all bucket members except the heads.
    """
    position = struct("doc_id", "number")
    index = _generate_segment_keys(lines, config, probing=False)
    buckets = index.groupBy("key", col("length").alias("indexed_length")).agg(
        F.min(position).alias("head")
    )
    length_diff = F.abs(col("length") - col("indexed_length"))
    width = _segment_width(col("indexed_length"), config)
    max_length = (width + when(width < _WIDE, 1).otherwise(_WIDTH_STEP)) * (
        config.max_edits + 1
    ) - 1
    return (
        _generate_segment_keys(lines, config, probing=True)
        .join(buckets.hint("shuffle_hash"), "key")
        .filter((length_diff <= config.max_edits) & (col("head") < position))
        .groupBy(
            struct("key", max_length.alias("length")).alias("bucket"),
            position.alias("place"),
        )
        .agg(
            collect_set("head").alias("heads"),
            bool_or(col("is_own") & (length_diff == 0)).alias("is_member"),
        )
        .withColumn("head", array_min("heads"))
    )


def _verify_candidate_pairs(
    tile_pairs: DataFrame, config: LineDedupConfig, every_link: bool
) -> DataFrame:
    """Return edges from lines in ``probes`` to their earlier near duplicates in ``members``.

    Unless ``every_link`` is set, each tile pair yields at most one edge per line. Pairs whose character parities
    already imply too many edits are skipped.
    """

    def encode_entry(entry: Column) -> Column:
        return entry.withField("line", encode_fixed_width(entry["line"]))

    def find_matches(probe: Column) -> Column:
        def is_match(member: Column) -> Column:
            max_edits = config.max_edits
            distance = edit_distance(probe["line"], member["line"], max_edits)
            n_flipped = bit_count(probe["parities"].bitwiseXOR(member["parities"]))
            return (
                (n_flipped <= 2 * max_edits)
                & (member["place"] < probe["place"])
                & (distance <= max_edits)
            )

        found = F.filter("members", is_match)["place"]
        return struct(
            probe["place"].alias("place"),
            (found if every_link else F.slice(found, 1, 1)).alias("found"),
        )

    encoded_pairs = tile_pairs.select(
        *(transform(tile, encode_entry).alias(tile) for tile in ("probes", "members"))
    )
    matched_probes = F.filter(
        transform("probes", find_matches), lambda line: size(line["found"]) > 0
    )
    lines = encoded_pairs.select(inline(matched_probes))
    return lines.select("place", explode("found").alias("earlier"))


def _build_head_pairs(hits: DataFrame, entries: DataFrame) -> DataFrame:
    """Pair each line, as a single-entry tile, with a tile of its candidate heads (at most one per bucket hit)."""
    heads = (
        hits.select("place", "head")
        .distinct()
        .join(entries.withColumnRenamed("place", "head"), "head")
    )
    tiles = heads.groupBy("place").agg(collect_list("entry").alias("members"))
    return tiles.join(entries.select("place", array("entry").alias("probes")), "place")


def _build_tile_pairs(sides: DataFrame, entries: DataFrame) -> DataFrame:
    """Build the cross product of probe tiles and member tiles within each bucket."""
    line_load = greatest(least(col("bucket.length") / TILE_CHARS, lit(1)), lit(1 / 64))
    grid = {
        "n_rows": ceil(col("n_probes") * line_load),
        "n_columns": ceil(col("n_members") * line_load),
    }
    tiles = (
        sides.withColumns(grid)
        .join(entries, "place")
        .withColumn(
            "tile", expr("pmod(xxhash64(place), if(probing, n_rows, n_columns))")
        )
        .groupBy(
            "bucket",
            "probing",
            "tile",
            expr("if(probing, n_columns, n_rows) AS n_opposite"),
        )
        .agg(sort_array(collect_list("entry")).alias("entries"))
        .withColumn("opposite", expr("explode(sequence(0, n_opposite - 1))"))
        .withColumn(
            "cell", expr("if(probing, array(tile, opposite), array(opposite, tile))")
        )
    )
    cells = tiles.repartition(
        shuffle_partitions(tiles.sparkSession), "bucket", "cell"
    ).groupBy("bucket", "cell")
    return cells.agg(
        max_by("entries", "probing").alias("probes"),
        min_by("entries", "probing").alias("members"),
    )


def _find_duplicate_edges(
    lines: DataFrame, config: LineDedupConfig, stage: Stage, every_link: bool
) -> DataFrame:
    """Return edges from each distinct line's position (``place``) to that of an ``earlier`` near duplicate."""
    lines = lines.filter(F.length("line") >= config.min_chars)
    hits = stage(_find_bucket_hits(lines, config))
    candidates = hits.select(
        explode(array_append("heads", col("place"))).alias("place")
    ).distinct()
    entry = struct("place", char_parities(col("line")).alias("parities"), "line").alias(
        "entry"
    )
    entries = stage(
        lines.join(candidates.hint("shuffle_hash"), "place").select("place", entry)
    )

    head_edges = [
        stage(
            _verify_candidate_pairs(
                _build_head_pairs(hits, entries), config, every_link
            )
        )
    ]

    def resolve_head_matches(sub_buckets: DataFrame) -> DataFrame:
        if every_link:
            return sub_buckets
        sub_members = sub_buckets.filter("NOT probing")
        sub_heads = sub_members.groupBy("bucket").agg(F.min("place").alias("head"))
        sub_hits = stage(
            join_skewed(sub_buckets.filter("probing"), sub_heads, ["bucket"])
            .filter("head < place")
            .distinct()
        )
        head_edges.append(
            stage(
                _verify_candidate_pairs(
                    _build_head_pairs(sub_hits, entries), config, every_link
                )
            )
        )
        return stage(
            sub_hits.join(head_edges[-1], "place", "left_anti")
            .select(sub_buckets.columns)
            .union(sub_members)
        )

    unresolved = hits if every_link else hits.join(head_edges[0], "place", "left_anti")
    # A line only needs comparing with the rest of a bucket if at least two of the bucket's lines precede it.
    members = hits.filter("is_member").select("bucket", "place")
    second_lines = members.groupBy("bucket").agg(F.min("place").alias("second"))
    pending = join_skewed(unresolved, second_lines, ["bucket"], "left").filter(
        "second < place OR size(heads) > 1"
    )
    heads = hits.select("bucket", explode("heads").alias("place")).distinct()
    probes = pending.select("bucket", "place", lit(True).alias("probing"))
    sides = stage(probes.union(members.union(heads).withColumn("probing", lit(False))))
    sides = divide_crowded(
        sides,
        entries.select("place", "entry.line"),
        lit(config.max_edits),
        stage,
        resolve_head_matches,
    )
    return union_all(
        [
            *head_edges,
            _verify_candidate_pairs(
                _build_tile_pairs(sides, entries), config, every_link
            ),
        ]
    )


def find_similar_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return all pairs of distinct lines within ``max_edits``, as the positions ``place`` and ``earlier``.

    A position is the ``doc_id`` and zero-based line ``number`` of a line's first occurrence. Exact duplicates do not
    produce additional pairs.
    """
    with workspace(docs.sparkSession) as stage:
        lines = stage(_distinct_lines(select_texts(docs)))
        return store(
            _find_duplicate_edges(lines, config, stage, every_link=True).distinct()
        )


def _strip_duplicate_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return each document as a ``row`` struct, with its deduplicated ``text`` and line counts."""
    docs = deduplicate_by_id(docs)
    with workspace(docs.sparkSession) as stage:
        lines = stage(
            _distinct_lines(docs.select("doc_id", col("text").cast("string")))
        )
        near_dups = _find_duplicate_edges(
            lines, config, stage, every_link=False
        ).select("place", lit(True).alias("is_near"))
        positions = lines.select("place", lit(False).alias("is_near")).union(near_dups)
        line_numbers = store(
            positions.groupBy(col("place.doc_id").alias("doc_id")).agg(
                expr("collect_list(if(is_near, NULL, place.number)) AS firsts"),
                expr("collect_set(if(is_near, place.number, NULL)) AS near"),
            )
        )
    rows = docs.select("doc_id", struct("*").alias("row")).join(
        line_numbers.hint("shuffle_hash"), "doc_id", "left"
    )
    blank_indices = f"array_compact(transform(lines, (line, number) -> if({_HAS_WORDS}, NULL, number)))"
    # Predicate pushdown inlines expressions, so filtering on the new text would re-split the original per kept line.
    had_words = f"exists(lines, line -> {_HAS_WORDS})"
    return (
        rows.selectExpr(
            "row",
            "if(string(row.text) <> '', split(row.text, '\\n'), array()) AS lines",
            "coalesce(array_except(firsts, near), array()) AS originals",
            "coalesce(size(near), 0) AS n_near",
        )
        .withColumn("kept", expr(f"sort_array(concat(originals, {blank_indices}))"))
        .selectExpr(
            "row",
            "if(row.text IS NULL, NULL, array_join(transform(kept, number -> lines[number]), '\\n')) AS text",
            "size(lines) AS n_lines",
            "size(lines) - size(kept) - n_near AS n_exact",
            "n_near",
            f"size(originals) = 0 AND {had_words} AS is_emptied",
        )
    )


def deduplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove every line that duplicates an earlier line, even if that earlier line is also removed.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. Blank lines are preserved. Null or empty
    texts have no lines and are returned unchanged. Texts are never truncated. Rows with a null ID are dropped, and
    duplicate IDs resolve to the maximum text. Other columns are ignored. Empty input returns an empty DataFrame.

    Returns:
        One row per document with ``doc_id``, the deduplicated ``text``, the original line count ``n_lines``, and the
        numbers of exact (``n_exact``) and near (``n_near``) duplicates removed.
    """
    cleaned = _strip_duplicate_lines(docs.select("doc_id", "text"), config)
    return cleaned.select("row.doc_id", "text", "n_lines", "n_exact", "n_near")


def drop_repeated_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove duplicate lines, preserving all columns, and drop documents that become blank as a result."""
    retained = _strip_duplicate_lines(docs, config).filter("NOT is_emptied")
    return retained.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
