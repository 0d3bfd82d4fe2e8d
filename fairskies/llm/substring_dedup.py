"""Exact substring deduplication: remove byte spans that also occur in an earlier document, as in Lee et al. (2022).

Duplicates are detected by prefix doubling. Most of a corpus is unique, so a prefilter excludes that part from sorting.
Each window is represented by its minimizer (Roberts et al., 2004), the minimum hash of its shorter substrings, which
about ten adjacent windows share. Equal windows have equal minimizers, so a window whose minimizer occurs only once in
the corpus is unique. The prefilter has no false negatives, and a hash collision only adds an extra candidate.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    sort_array,
    when,
)

from fairskies.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    run_bounds,
    to_binary,
    find_true_runs,
)
from fairskies.llm.batches import Batches, chunks, map_batches
from fairskies.llm.inputs import select_texts
from fairskies.llm.prefix_doubling import (
    Block,
    find_first_occurrences,
    split_with_overlap,
    find_duplicate_spans,
    sort_pairs,
    to_blocks,
)
from fairskies.llm.storage import shuffle_partitions, store, workspace
from fairskies.session import Stage

MAX_WINDOW = 1 << 16

# Minimum capacity of a sort pass, in pairs, regardless of corpus size.
MIN_PASS_PAIRS = 1 << 23

_MINIMIZER_MASK = (1 << 48) - 1
_NO_WINDOW = -1
_WINDOWS_IN_CACHE = 1 << 14
# Spark balances partitions by rows, not bytes, so candidates are split into parts of at most this many window lengths.
_PART_WINDOWS = 10
# Approximate size of a shuffled pair, used to limit the pairs on disk at any one time to the size of the text.
_PAIR_BYTES = 10


def _anchor_length(window: int) -> int:
    """Return the length of the hashed substrings: long enough to be rare, short enough to be shared across windows."""
    return 1 << (2 * window // 3).bit_length() - 1


def _sliding_min_hashes(
    hashes: np.ndarray, covered_bytes: int, window: int
) -> np.ndarray:
    """Compute the minimizer of each full window by repeatedly doubling the ``covered_bytes`` at each offset."""
    anchor_length = _anchor_length(window)
    hashes = mix64(hashes)
    while covered_bytes < anchor_length:
        hashes = mix64(
            hashes[:-covered_bytes] * GOLDEN_RATIO_64 + hashes[covered_bytes:]
        )
        covered_bytes *= 2
    while covered_bytes < window:
        step = min(covered_bytes - anchor_length + 1, window - covered_bytes)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered_bytes += step
    return (hashes & _MINIMIZER_MASK).view(np.int64)


def _minimizers(block: Block, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode a block's window minimizers, returning the run bounds and each run's minimizer."""
    prefix_length = min(_anchor_length(window), 8)
    prefixes = block.leading_bytes(prefix_length)
    minimizers = np.zeros(len(prefixes), np.int64)
    for start in range(0, len(prefixes) - window + 1, _WINDOWS_IN_CACHE):
        min_hashes = _sliding_min_hashes(
            prefixes[start : start + _WINDOWS_IN_CACHE + window - prefix_length],
            prefix_length,
            window,
        )
        minimizers[start : start + len(min_hashes)] = min_hashes
    minimizers[block.tails(window)] = _NO_WINDOW
    bounds = run_bounds(minimizers)
    return bounds, minimizers[bounds[:-1]]


def _distinct_minimizers(window: int, block: Block) -> np.ndarray:
    _, minimizers = _minimizers(block, window)
    zeros = np.zeros_like(minimizers)
    is_first = find_first_occurrences(minimizers, zeros) == np.arange(len(minimizers))
    runs = np.flatnonzero(is_first & (minimizers != _NO_WINDOW))
    return np.stack([minimizers[runs], zeros[runs], block.positions(runs)])


def _extract_candidate_pieces(window: int, batches: Batches):
    """Yield spans in which every window has a non-unique minimizer, each keyed by a hash of its smallest minimizer."""
    for block in Block.each(batches):
        bounds, minimizers = _minimizers(block, window)
        first_indices = find_first_occurrences(minimizers, np.zeros_like(minimizers))
        is_shared = np.bincount(first_indices) > 1
        is_shared[block.answers()[0]] = True
        start_runs, end_runs = find_true_runs(
            is_shared[first_indices] & (minimizers != _NO_WINDOW)
        )
        starts = bounds[start_runs]
        sizes = bounds[end_runs] - bounds[start_runs] + window - 1
        data = np.frombuffer(block["data"], np.uint8)[concat_ranges(starts, sizes)]
        min_hashes = np.minimum.reduceat(
            minimizers, np.stack([start_runs, end_runs], 1).ravel()
        )[::2]
        # The minimum of many hashes skews low. Rehash it so that long pieces do not all sort first.
        yield *block.locate(starts), to_binary(data, sizes_to_bounds(sizes)), mix64(
            min_hashes.view(np.uint64)
        ).view(np.int64)


def _prefilter_by_minimizers(
    blocks: DataFrame, window: int, n_bytes: int, max_pass_pairs: int, stage: Stage
) -> DataFrame:
    n_minimizers = 2 * n_bytes // (window - _anchor_length(window) + 2)
    annotated_blocks = sort_pairs(
        blocks,
        partial(_distinct_minimizers, window),
        n_minimizers,
        1,
        max_pass_pairs,
        stage,
    )
    schema = "doc_id long, start long, data binary, minimizer long"
    return map_batches(
        annotated_blocks, partial(_extract_candidate_pieces, window), schema
    )


def _remove_spans(batches: Batches):
    for chunk in chunks(batches, "data"):
        removed_spans, kept_bytes = [], []
        for data, duplicate_spans in zip(
            chunk["data"].to_pylist(), chunk["copies"].to_pylist()
        ):
            merged_spans: list[list[int]] = []
            for start, end in duplicate_spans:
                if merged_spans and start <= merged_spans[-1][1]:
                    merged_spans[-1][1] = max(end, merged_spans[-1][1])
                else:
                    merged_spans.append([start, end])
            bounds = [
                0,
                *(offset for span in merged_spans for offset in span),
                len(data),
            ]
            removed_spans.append(list(map(tuple, merged_spans)))
            kept_bytes.append(
                b"".join(
                    data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        yield chunk["doc_id"], removed_spans, kept_bytes


def remove_repeated_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs in a document with a smaller id.

    Texts are processed as UTF-8. Matches are found in the original input, may overlap, and never cross document
    boundaries; repeats within a single document are preserved. Null texts are treated as empty, texts shorter than the
    window are unchanged, and long texts are never truncated. Rows with a null id are dropped, and duplicate ids are
    resolved by keeping the maximum text. Other columns are ignored, and empty input produces no rows.

    Returns:
        One row per document with ``doc_id``; ``spans`` (the maximal removed ranges, each with a ``start`` and an
        ``end``); and ``kept`` (the remaining bytes, which may be cut in the middle of a multibyte character).
    """
    if not 2 <= window <= MAX_WINDOW:
        raise ValueError(f"The window must be from 2 to {MAX_WINDOW} bytes")
    spark = docs.sparkSession
    corpus = select_texts(docs).select(
        "doc_id", col("text").cast("binary").alias("data")
    )
    has_full_window = length("data") >= window
    with workspace(spark) as stage:
        with workspace(spark) as prefilter_stage:
            # Exact duplicates add no new substrings, so only process the first document with each distinct text.
            distinct_docs = (
                corpus.filter(has_full_window)
                .groupBy("data")
                .agg(F.min("doc_id").alias("doc_id"))
            )
            blocks = prefilter_stage(
                to_blocks(
                    distinct_docs.withColumn("start", lit(0).cast("long")), window
                )
            )
            canonical_ids = stage(blocks.select(explode("doc_ids").alias("doc_id")))
            n_bytes = (
                blocks.select(explode("sizes").alias("size"))
                .agg(F.sum("size"))
                .first()[0]
                or 0
            )
            max_pass_pairs = max(n_bytes // _PAIR_BYTES, MIN_PASS_PAIRS)
            candidates = stage(
                _prefilter_by_minimizers(
                    blocks, window, n_bytes, max_pass_pairs, prefilter_stage
                )
            )
        # Co-locate similar pieces so a block shuffles their common pairs only once. A frequent piece spans many blocks.
        sort_keys = "minimizer", "doc_id", "start"
        parts = split_with_overlap(candidates, window, _PART_WINDOWS * window)
        sorted_parts = parts.repartitionByRange(
            shuffle_partitions(spark), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        spans = find_duplicate_spans(
            sorted_parts, window, max_pass_pairs, stage
        ).select("doc_id", array("start", "end").alias("span"))
        spans = spans.unionByName(canonical_ids, allowMissingColumns=True)
        spans_by_doc = store(
            spans.groupBy("doc_id").agg(
                sort_array(collect_list("span")).alias("copies")
            )
        )

    default_spans = when(
        has_full_window, array(array(lit(0), length("data")))
    ).otherwise(array())
    docs_with_spans = corpus.join(spans_by_doc.hint("shuffle_hash"), "doc_id", "left")
    docs_with_spans = docs_with_spans.withColumn(
        "copies", coalesce("copies", default_spans)
    )
    return map_batches(
        docs_with_spans,
        _remove_spans,
        "doc_id long, spans array<struct<start long, end long>>, kept binary",
    )
