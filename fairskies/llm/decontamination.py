"""Detect exact and near-duplicate benchmark items in a corpus using rare n-gram seeds and local alignment.

1. Count word frequencies over the corpus. An item's n-gram is a seed if its words are unlikely to co-occur by chance.
   Unlike the n-gram's own count, this estimate is robust to an item that has leaked many times.
2. Prefilter documents with a Bloom filter of the seeds, so the full corpus is never shuffled.
3. Join passages to items on the seeds, and score each candidate pair with Smith-Waterman alignment.

Text is tokenized into lowercase alphanumeric words.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    max_by,
    shiftright,
    shiftrightunsigned,
    struct,
)

from fairskies.llm.alignment import MATCH, align
from fairskies.llm.arrays import from_binary, to_binary
from fairskies.llm.batches import Batches, chunks, map_batches
from fairskies.llm.frequencies import bucket_counts
from fairskies.llm.inputs import deduplicate_by_id, select_texts
from fairskies.llm.storage import shuffle_partitions, store, workspace
from fairskies.llm.words import Words, plain_words

_WORD_TABLE_BITS = 18

# The Bloom filter has 256 bits per seed, capped at 32 MB. Three slices of a seed's hash index the bits to set.
_MAX_FILTER_BITS = 28
_PROBE_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for matching a passage to a benchmark item.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion. Half the score is its
    effective word count (the length of an equivalent exact match). Similarity is that count divided by the item length.

    Attributes:
        seed_words: Seed length in words. A match needs one intact seed, so shorter items are never detected.
        max_seed_chance: Maximum product of word frequencies for an n-gram to count as rare. The rarer half of an
            item's n-grams are always seeds, so that items made of common words are still detected.
        min_similarity: Minimum similarity for a match. The effective word count must also reach ``min_words`` or the
            item length, whichever is smaller.
        sure_words: Effective word count at which an alignment is a match regardless of item length.
    """

    seed_words: int = 3
    max_seed_chance: float = 1e-7
    min_similarity: float = 0.5
    min_words: int = 8
    sure_words: int = 13


def _build_seed_arrays(
    ids: pa.Array, words: Words, ngrams: Words, seed_indices: np.ndarray
) -> list[pa.Array]:
    """Build the id, word hash and seed (position, hash) columns for the texts that have at least one seed."""
    positions = pa.array(seed_indices - ngrams.bounds[ngrams.owners[seed_indices]])
    seeds = pa.StructArray.from_arrays(
        [positions, pa.array(ngrams.hashes[seed_indices].view(np.int64))],
        ["position", "seed"],
    )
    bounds = np.searchsorted(seed_indices, ngrams.bounds)
    columns = (
        ids,
        to_binary(words.hashes, words.bounds),
        pa.ListArray.from_arrays(bounds.astype(np.int32), seeds),
    )
    return [column.filter(pa.array(np.diff(bounds) > 0)) for column in columns]


def _build_seed_schema(id_col: str) -> str:
    return f"{id_col} long, words binary, seeds array<struct<position long, seed long>>"


def _extract_item_seeds(
    items: DataFrame, word_counts: np.ndarray, config: ContaminationConfig
) -> DataFrame:
    log_freqs = np.log((word_counts + 1) / (word_counts.sum() + 1))
    log_freqs_bc = items.sparkSession.sparkContext.broadcast(log_freqs)

    def select_seeds(batches: Batches):
        for chunk in chunks(batches):
            words = plain_words(chunk["text"])
            ngrams, starts = words.grams(range(config.seed_words)), words.gram_starts(
                config.seed_words
            )
            word_log_freqs = log_freqs_bc.value[words.buckets(_WORD_TABLE_BITS)]
            log_probs = sum(
                word_log_freqs[starts + offset] for offset in range(config.seed_words)
            )
            ranks = (
                np.argsort(np.lexsort((log_probs, ngrams.owners)))
                - ngrams.bounds[ngrams.owners]
            )
            is_rare = (log_probs <= math.log(config.max_seed_chance)) | (
                2 * ranks < ngrams.counts[ngrams.owners]
            )
            yield _build_seed_arrays(
                chunk["item_id"], words, ngrams, np.flatnonzero(is_rare)
            )

    return map_batches(items, select_seeds, _build_seed_schema("item_id"))


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    n_bits = 1 << min(seeds.count().bit_length() + 8, _MAX_FILTER_BITS)
    bit_indices = (
        shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
        for shift in _PROBE_SHIFTS
    )
    cells = (
        seeds.select(explode(array(*bit_indices)).alias("place"))
        .groupBy(shiftright("place", 6).alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(place & 63))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitset.view(np.uint8)


def _extract_document_seeds(
    texts: DataFrame, bloom_filter: np.ndarray, seed_words: int
) -> DataFrame:
    bloom_bc = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def probe_bloom_filter(batches: Batches):
        for chunk in chunks(batches):
            words = plain_words(chunk["text"])
            ngrams = words.grams(range(seed_words))
            candidates = np.arange(len(ngrams.hashes))
            for shift in _PROBE_SHIFTS:
                bit_indices = (ngrams.hashes[candidates] >> shift).view(np.int64) & (
                    8 * len(bloom_bc.value) - 1
                )
                candidates = candidates[
                    bloom_bc.value[bit_indices >> 3] >> (bit_indices & 7) & 1 == 1
                ]
            yield _build_seed_arrays(chunk["doc_id"], words, ngrams, candidates)

    return map_batches(texts, probe_bloom_filter, _build_seed_schema("doc_id"))


def _extract_candidate_passages(documents: DataFrame, seeds: DataFrame) -> DataFrame:
    """Extract the passage around each group of seed hits that imply a similar start offset for an item."""
    hits = documents.select("doc_id", inline("seeds")).join(seeds, "seed")
    return (
        hits.withColumn("origin", col("position") - col("item_position"))
        .groupBy(
            "doc_id", "item_id", "item_words", floor(col("origin") / col("item_words"))
        )
        .agg(
            expr("greatest(min(origin) - item_words, 0) AS start"),
            expr("max(origin) + 2 * item_words AS end"),
        )
        .join(documents, "doc_id")
        .withColumn(
            "passage",
            expr("substring(words, int(8 * start + 1), int(8 * (end - start)))"),
        )
        .select("doc_id", "item_id", "start", "passage")
    )


def _align_pairs(batches: Batches):
    for chunk in chunks(batches, "passage"):
        items, item_bounds = from_binary(chunk["words"], np.uint64)
        scores, starts, ends = align(
            items, item_bounds, *from_binary(chunk["passage"], np.uint64)
        )
        offsets = chunk["start"].to_numpy()
        yield chunk["doc_id"], chunk["item_id"], np.diff(
            item_bounds
        ), scores, offsets + starts, offsets + ends


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains a match for the item.

    Null and empty texts never match, and the result is empty if either input is. Both inputs are deduplicated by id,
    and rows with a null id are dropped. Items with identical text are reported separately.

    Args:
        benchmark: Benchmark items with ``item_id`` and ``text`` columns. May be arbitrarily large.

    Returns:
        ``doc_id``, ``item_id``, and the best alignment's ``score``, ``similarity``, and ``first_word`` and
        ``end_word`` offsets in the document. Ties go to the earliest alignment.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    word_counts = bucket_counts(
        texts, lambda column: [plain_words(column)], _WORD_TABLE_BITS
    )
    with workspace(spark) as stage:
        items = stage(
            _extract_item_seeds(select_texts(benchmark, "item_id"), word_counts, config)
        )
        item_words = expr("length(words) DIV 8 AS item_words")
        seeds = items.select(
            "item_id", item_words, inline("seeds").alias("item_position", "seed")
        )
        candidate_docs = stage(
            _extract_document_seeds(
                texts, _build_bloom_filter(seeds), config.seed_words
            )
        )
        pairs = _extract_candidate_passages(candidate_docs, seeds).join(
            items.select("item_id", "words"), "item_id"
        )
        alignments = map_batches(
            pairs.repartition(shuffle_partitions(spark), "doc_id", "item_id", "start"),
            _align_pairs,
            "doc_id long, item_id long, item_words long, score long, first_word long, end_word long",
        )
        effective_words = col("score") / MATCH
        length = col("item_words")
        is_similar = (effective_words >= config.min_similarity * length) & (
            effective_words >= least(length, lit(config.min_words))
        )
        alignment = struct(
            "score",
            (effective_words / length).alias("similarity"),
            "first_word",
            "end_word",
        )
        best = max_by(
            alignment, struct("score", -col("first_word"), -col("end_word"))
        ).alias("best")
        matches = alignments.filter(is_similar | (effective_words >= config.sure_words))
        return store(
            matches.groupBy("doc_id", "item_id")
            .agg(best)
            .select("doc_id", "item_id", "best.*")
        )


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each document's ``contaminated`` flag, number of matched items and highest-similarity match."""
    leak = struct(*(name for name in leaks.columns if name != "doc_id"))
    leak_summary = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        max_by(leak, struct("similarity", -col("item_id"))).alias("leak"),
    )
    report = (
        docs.select(col("doc_id").cast("long"))
        .dropna()
        .distinct()
        .join(leak_summary, "doc_id", "left")
    )
    report = report.select(
        "doc_id", col("leak").isNotNull().alias("contaminated"), "n_items", "leak.*"
    )
    return report.fillna(0, ["n_items", "score", "similarity"])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop documents that match any benchmark item, preserving all columns."""
    leaks = find_leaks(docs, benchmark, config).select("doc_id")
    docs = deduplicate_by_id(docs)
    return docs.join(leaks, docs["doc_id"] == leaks["doc_id"], "left_anti")
