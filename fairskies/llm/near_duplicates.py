"""Near-duplicate document clustering: ProbMinHash sketches, LSH banding, exact verification and connected components.

Documents with identical shingles are deduplicated first. The rest become candidates if they share a band. Each bucket
is verified in bounded-size tiles, and each tile emits a spanning forest rather than all matching pairs. In an oversized
bucket, every tile is first compared with the bucket's first document, which clusters a large group of duplicates in
linear time. Only documents still outside the bucket's largest cluster are then compared with the rest of the bucket,
so no connection within it is missed. If many remain, as in a bucket dominated by boilerplate, a shingle overlap filter
first prunes those that cannot reach the threshold.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    sort_array,
    xxhash64,
)

from fairskies.llm.arrays import sizes_to_row_indices, row_sums, run_bounds, to_binary
from fairskies.llm.batches import Batches, chunks, map_batches, rebatch_by_key
from fairskies.llm.inputs import deduplicate_by_id, select_texts
from fairskies.llm.probminhash import (
    TOLERANCE,
    band_keys,
    cluster_by_similarity,
    compute_signatures,
    weighted_shingles,
)
from fairskies.llm.storage import shuffle_partitions, store, workspace
from fairskies.operators.components import find_connected_components
from fairskies.operators.frames import join_skewed
from fairskies.session import Stage

# Comparing a document with up to this many tiles costs no more than counting its shingles.
FEW_TILES = 2


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        threshold: Minimum probability Jaccard similarity between two documents' weighted shingles.
        bands: Number of LSH bands, each with ``rows`` registers. The defaults miss one in 20,000 pairs at a similarity
            of 0.8, and fewer at higher similarities.
        tile_documents: Approximate number of documents per tile, unless ``tile_shingles`` is reached first.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    rows: int = 5
    tile_documents: int = 256
    tile_shingles: int = 1 << 17


def _compute_sketches(texts: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Compute each document's shingle ``fingerprint``, ``load`` (fraction of a tile it fills) and LSH ``bands``."""

    def sketch_batches(batches: Batches):
        for chunk in chunks(batches):
            shingles = weighted_shingles(chunk["text"], config.shingle_words)
            keys = band_keys(
                compute_signatures(shingles, config.bands * config.rows), config.bands
            )
            row_offsets = np.arange(len(shingles) + 1, dtype=np.int32)
            yield (
                chunk["doc_id"],
                to_binary(shingles.fingerprints().ravel(), 2 * row_offsets),
                np.clip(
                    np.diff(shingles.bounds) / config.tile_shingles,
                    1 / config.tile_documents,
                    1,
                ),
                pa.ListArray.from_arrays(config.bands * row_offsets, keys.ravel()),
            )

    return map_batches(
        texts,
        sketch_batches,
        "doc_id long, fingerprint binary, load double, bands array<long>",
    )


def _assign_lsh_buckets(representatives: DataFrame) -> DataFrame:
    """Return one row per document and non-singleton ``bucket``, with the bucket's ``head`` and tile count."""
    entries = representatives.select("doc_id", "load", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("head"),
        ceil(F.sum("load")).alias("n_tiles"),
        count("*").alias("size"),
    )
    return join_skewed(entries, buckets.filter("size > 1"), ["bucket"])


def _build_tiles_with_head(members: DataFrame) -> DataFrame:
    tiles = members.filter("doc_id > head").groupBy(
        "bucket", "head", expr("pmod(xxhash64(doc_id), n_tiles)")
    )
    return tiles.agg(expr("array_append(collect_list(doc_id), head) AS doc_ids"))


def _compute_cluster_sizes(crowded: DataFrame) -> DataFrame:
    """Return each bucket's ``largest`` cluster and the number of tiles inside and outside that cluster."""
    clusters = crowded.groupBy("bucket", "class_id").agg(F.sum("load").alias("load"))
    return clusters.groupBy("bucket").agg(
        expr("max_by(class_id, struct(load, class_id)) AS largest"),
        expr("ceil(max(load)) AS n_inside"),
        expr("ceil(sum(load) - max(load)) AS n_outside"),
    )


def _filter_cross_cluster_candidates(
    clustered_texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Return the documents that share enough shingle weight with other clusters to possibly reach the threshold.

    Similarity cannot exceed the fraction of either document's weight on shared shingles, so no match is missed.
    """

    def explode_shingles(batches: Batches):
        for chunk in chunks(batches):
            sets = weighted_shingles(chunk["text"], config.shingle_words)
            row_idx = sizes_to_row_indices(np.diff(sets.bounds))
            fractions = (
                sets.weights / row_sums(sets.weights, sets.bounds, np.float64)[row_idx]
            )
            yield chunk["doc_id"].take(row_idx), chunk["class_id"].take(
                row_idx
            ), sets.elements.view(np.int64), fractions

    shingles = map_batches(
        clustered_texts,
        explode_shingles,
        "doc_id long, class_id long, shingle long, share double",
    )
    common = (
        shingles.groupBy("shingle")
        .agg(expr("min(class_id) < max(class_id) AS is_common"))
        .filter("is_common")
    )
    overlap = (
        join_skewed(shingles, common, ["shingle"])
        .groupBy("doc_id")
        .agg(F.sum("share").alias("share"))
    )
    return overlap.filter(col("share") >= config.threshold - TOLERANCE).select("doc_id")


def _prune_oversized_buckets(
    crowded: DataFrame, texts: DataFrame, config: NearDedupConfig, stage: Stage
) -> DataFrame:
    """Apply ``_filter_cross_cluster_candidates`` to buckets with many documents outside their largest cluster."""
    diverse = stage(
        _compute_cluster_sizes(crowded)
        .filter(col("n_outside") > FEW_TILES)
        .select("bucket")
    )
    if diverse.isEmpty():
        return crowded
    members = join_skewed(crowded, diverse, ["bucket"])
    clustered_texts = texts.join(
        members.select("doc_id", "class_id").distinct(), "doc_id"
    )
    candidates = _filter_cross_cluster_candidates(
        clustered_texts.repartition(shuffle_partitions(texts.sparkSession), "doc_id"),
        config,
    )
    return stage(
        join_skewed(crowded, diverse, ["bucket"], "left_anti").unionByName(
            members.join(candidates, "doc_id")
        )
    )


def _tiles_with_outsiders(crowded: DataFrame) -> DataFrame:
    """Pair each tile outside a bucket's largest cluster with every other tile in that bucket."""
    # Tiles inside the largest cluster get negative IDs and do not need to be compared with each other.
    tile = "if(class_id = largest, -1 - pmod(xxhash64(doc_id), n_inside), pmod(xxhash64(doc_id), n_outside)) AS tile"
    return (
        join_skewed(
            crowded, _compute_cluster_sizes(crowded).filter("n_outside > 0"), ["bucket"]
        )
        .groupBy("bucket", "n_inside", "n_outside", expr(tile))
        .agg(collect_list("doc_id").alias("doc_ids"))
        .withColumn(
            "other",
            expr("explode(sequence(if(tile < 0, 0, -n_inside), n_outside - 1))"),
        )
        .filter("other <> tile")
        .groupBy("bucket", least("tile", "other"), greatest("tile", "other"))
        .agg(flatten(collect_list("doc_ids")).alias("doc_ids"))
    )


def _find_duplicate_edges(
    tiles: DataFrame, texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Return edges connecting similar documents in each tile. Identical tiles from several bands are verified once."""

    def verify_tiles(batches: Batches):
        for batch in rebatch_by_key(chunks(batches), "tile"):
            shingles, doc_ids = (
                weighted_shingles(batch["text"], config.shingle_words),
                batch["doc_id"].to_numpy(),
            )
            bounds = itertools.pairwise(run_bounds(batch["tile"].to_numpy()))
            roots = [
                start
                + cluster_by_similarity(shingles.part(start, end), config.threshold)
                for start, end in bounds
            ]
            yield doc_ids, doc_ids[np.concatenate(roots)]

    distinct_tiles = tiles.select(sort_array("doc_ids").alias("doc_ids")).distinct()
    tile_docs = distinct_tiles.select(
        xxhash64("doc_ids").alias("tile"), explode("doc_ids").alias("doc_id")
    )
    partitioned = tile_docs.join(texts, "doc_id").repartition(
        shuffle_partitions(texts.sparkSession), "tile"
    )
    return map_batches(
        partitioned.sortWithinPartitions("tile", "doc_id"),
        verify_tiles,
        "high long, low long",
    ).filter("low < high")


def _with_class_id(rows: DataFrame, components: DataFrame, key: str) -> DataFrame:
    clusters = components.select(col("high").alias(key), "low")
    return (
        rows.join(clusters, key, "left")
        .withColumn("class_id", coalesce("low", key))
        .drop("low")
    )


def cluster_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Cluster documents into the connected components of the near-duplicate graph.

    Matching ignores case and whitespace type. Texts shorter than one shingle are duplicates only if their words are
    identical, so null and blank texts form a single cluster. Texts are never truncated. Rows with a null ID are
    dropped, and duplicate IDs resolve to the maximum text. Other columns are ignored. Empty input returns an empty
    DataFrame.

    Returns:
        One row per document with ``doc_id``, ``class_id`` (the minimum ID in its cluster) and ``kept`` (whether the
        two are equal).
    """
    texts = select_texts(docs)
    with workspace(docs.sparkSession) as stage:
        sketches = stage(_compute_sketches(texts, config))
        representatives = stage(
            sketches.groupBy("fingerprint", "load", "bands").agg(
                F.min("doc_id").alias("doc_id")
            )
        )
        members = stage(_assign_lsh_buckets(representatives))
        candidates = stage(
            texts.join(
                members.select("doc_id").distinct().hint("shuffle_hash"), "doc_id"
            )
        )

        components = find_connected_components(
            _find_duplicate_edges(_build_tiles_with_head(members), candidates, config),
            stage,
        )
        oversized = stage(
            _with_class_id(members.filter("n_tiles > 1"), components, "doc_id")
        )
        if not oversized.isEmpty():
            tiles = _tiles_with_outsiders(
                _prune_oversized_buckets(oversized, candidates, config, stage)
            )
            components = find_connected_components(
                components.union(_find_duplicate_edges(tiles, candidates, config)),
                stage,
            )

        assignments = sketches.join(
            representatives.selectExpr("fingerprint", "doc_id AS representative"),
            "fingerprint",
        )
        clusters = _with_class_id(assignments, components, "representative")
        return store(
            clusters.selectExpr("doc_id", "class_id", "doc_id = class_id AS kept")
        )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster, preserving all columns."""
    duplicates = (
        cluster_near_duplicates(docs, config).filter("NOT kept").select("doc_id")
    )
    docs = deduplicate_by_id(docs)
    return docs.join(
        duplicates.hint("shuffle_hash"),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )
