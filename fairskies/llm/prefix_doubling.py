"""Rank all fixed-length substrings using distributed prefix doubling (Manber and Myers, 1993).

Two positions have the same rank if the same substring starts at both. The initial rank is a position's next few bytes.
Each round pairs a position's rank with a later rank to cover a substring about twice as long. The pairs are shuffled
and sorted, and the minimum position with a given pair becomes the new rank of all positions sharing it. Positions with
a unique pair are discarded (Dementiev et al., 2008). Equality never relies on hashes, so the result is exact.

Text is stored in blocks, each with a single rank array. Pairs are deduplicated per block before the shuffle, so even
the most frequent substring costs one pair per block. Ranks are consecutive within a duplicated passage, so they
compress very well.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, collect_list, expr

from fairskies.llm import parcels
from fairskies.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    from_binary,
    mix64,
    concat_ranges,
    run_bounds,
    find_true_runs,
)
from fairskies.llm.batches import Batches, chunks, map_batches, rebatch_by_key
from fairskies.llm.storage import shuffle_partitions, workspace
from fairskies.operators.frames import union_all
from fairskies.session import Stage

BLOCK_BYTES = 1 << 20

# A global position packs the partition ID, the block index within the partition, and the offset within the block.
_OFFSET_BITS = 22
_BLOCK_BITS = 16
_DROPPED = -1
_MAX_PACKED_BYTES = 7
# Number of buckets, or blocks with their sort results, that one task sorts in memory.
_BUCKETS_PER_TASK, _BLOCKS_PER_TASK = 4, 32

_LAYOUT = "block long, doc_ids array<long>, starts array<long>, sizes array<long>"


@dataclass(frozen=True)
class Block:
    """One row of a blocks DataFrame, holding document pieces concatenated in ascending ``doc_id`` order."""

    row: pa.RecordBatch

    @classmethod
    def each(cls, batches: Batches) -> Iterator["Block"]:
        """Iterate over the blocks in a partition."""
        return (cls(batch.slice(i, 1)) for batch in batches for i in range(len(batch)))

    def __getitem__(self, column: str):
        value = self.row[column][0]
        return (
            value.values.to_numpy(zero_copy_only=False)
            if isinstance(value, pa.ListScalar)
            else value.as_py()
        )

    @property
    def layout(self) -> list[pa.Array]:
        """The metadata columns describing the block's pieces."""
        return [self.row[column] for column in ("block", "doc_ids", "starts", "sizes")]

    def positions(self, offsets: np.ndarray) -> np.ndarray:
        """Convert block-local offsets to global positions."""
        return offsets + (self["block"] << _OFFSET_BITS)

    def tails(self, length: int) -> np.ndarray:
        """Return the offsets at which a substring of ``length`` bytes would run past the end of its piece."""
        sizes = np.minimum(self["sizes"], length - 1)
        return concat_ranges(self["sizes"].cumsum() - sizes, sizes)

    def leading_bytes(self, count: int) -> np.ndarray:
        """Return the ``count`` bytes (at most eight) starting at each offset, packed into an integer."""
        data = self["data"]
        return (
            np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
            & (1 << 8 * count) - 1
        )

    def locate(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map block-local offsets to document IDs and offsets within those documents."""
        bounds = sizes_to_bounds(self["sizes"])
        piece_idx = np.searchsorted(bounds, offsets, "right") - 1
        return (
            self["doc_ids"][piece_idx],
            self["starts"][piece_idx] + offsets - bounds[piece_idx],
        )

    def answers(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets of pairs that ``sort_pairs`` also found in other blocks, and each pair's minimum value."""
        positions, min_values = np.hstack(
            [np.zeros((2, 0), np.int64), *map(parcels.unpack, self["answers"])]
        )
        return positions & (1 << _OFFSET_BITS) - 1, min_values


def split_with_overlap(pieces: DataFrame, length: int, size: int) -> DataFrame:
    """Split pieces into overlapping chunks, each containing at most ``size`` substrings of the given length."""
    splits = pieces.withColumn(
        "cut", expr(f"explode(sequence(0, length(data) - {length}, {size}))")
    )
    chunk_columns = {
        "start": expr("start + cut"),
        "data": expr(f"substring(data, cut + 1, {size + length - 1})"),
    }
    return splits.withColumns(chunk_columns).drop("cut")


def to_blocks(pieces: DataFrame, length: int) -> DataFrame:
    """Group (``doc_id``, ``start``, ``data``) rows into blocks, splitting long pieces with overlap."""
    size = BLOCK_BYTES

    def build_blocks(batches: Batches):
        block_ids = itertools.count(TaskContext.get().partitionId() << _BLOCK_BITS)
        for block_id, chunk in zip(block_ids, chunks(batches, "data", size)):
            chunk = chunk.sort_by("doc_id")
            data, bounds = from_binary(chunk["data"])
            row = (
                block_id,
                chunk["doc_id"].to_numpy(),
                chunk["start"].to_numpy(),
                np.diff(bounds),
                data.tobytes(),
            )
            yield [[value] for value in row]

    return map_batches(
        split_with_overlap(pieces, length, size),
        build_blocks,
        f"{_LAYOUT}, data binary",
    )


def find_first_occurrences(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each pair in a block.

    Sorting keys with a hash in the high bits and the index in the low bits is several times faster than sorting pairs.
    Hash collisions are resolved in further iterations.
    """
    first_idx = unresolved = np.arange(len(left))
    while len(unresolved):
        hashes = mix64(
            left[unresolved].view(np.uint64) * GOLDEN_RATIO_64
            + right[unresolved].view(np.uint64)
        )
        keys = np.sort(hashes.view(np.int64) << _OFFSET_BITS | unresolved)
        indices = keys & (1 << _OFFSET_BITS) - 1
        bounds = run_bounds(keys >> _OFFSET_BITS)
        first_idx[indices] = np.repeat(indices[bounds[:-1]], np.diff(bounds))
        unresolved = np.flatnonzero(
            (left != left[first_idx]) | (right != right[first_idx])
        )
    return first_idx


def _sort_buckets(batches: Batches) -> Iterator[np.ndarray]:
    for batch in rebatch_by_key(batches, "target"):
        for start, end in itertools.pairwise(run_bounds(batch["target"].to_numpy())):
            table = np.hstack(
                [
                    parcels.unpack(parcel)
                    for parcel in batch["parcel"][start:end].to_pylist()
                ]
            )
            order = np.argsort(table[0])
            # Most pairs are unique on their first element alone, so drop those before the full sort.
            sizes = np.diff(run_bounds(table[0][order]))
            table = table.take(order[np.repeat(sizes > 1, sizes)], axis=1)
            table = table.take(np.lexsort(table[1::-1]), axis=1)
            bounds = run_bounds(*table[:2])
            sizes = np.diff(bounds)
            results = np.stack(
                [
                    table[2],
                    np.repeat(np.minimum.reduceat(table[-1], bounds[:-1]), sizes),
                ]
            )
            results = results.compress(np.repeat(sizes > 1, sizes), axis=1)
            yield results.take(np.argsort(results[0]), axis=1)


def sort_pairs(
    blocks: DataFrame,
    get_pairs: Callable[[Block], np.ndarray],
    n_pairs: int,
    n_random: int,
    shuffle_budget: int,
    stage: Stage,
) -> DataFrame:
    """Sort the pairs of all blocks and attach each block's results as the ``answers`` column.

    Pairs are many times larger than their source text, so buckets are sorted in multiple passes. Each pass
    materializes its results, which frees its shuffle files before the next pass starts.

    Args:
        get_pairs: Returns a table of a block's distinct pairs: both elements, a position in the block, and an optional
            value to take the minimum of, which defaults to the position.
        n_pairs: Approximate total number of pairs, which determines the number of separately sorted buckets.
        n_random: Number of leading fields that do not increase steadily and so are not delta-encoded.
        shuffle_budget: Maximum number of pairs in shuffle files at once. A pair counts once per shuffle round.
    """
    n_tasks = shuffle_partitions(blocks.sparkSession)
    n_blocks = blocks.count()
    n_shuffles = parcels.count_shuffle_rounds(
        min(n_pairs, shuffle_budget) // parcels.TABLE_TUPLES + 1
    )
    n_passes = max(math.ceil(n_pairs * n_shuffles / shuffle_budget), 1)
    n_buckets = max(
        n_pairs // n_passes // parcels.TABLE_TUPLES + 1, min(n_tasks, parcels.FAN_OUT)
    )

    def assign_buckets(table: np.ndarray) -> np.ndarray:
        # Co-locate adjacent pairs of a passage, but spread pairs that only share a frequent first element.
        left, right = table[:2].view(np.uint64)
        return (
            mix64((left >> 8) * GOLDEN_RATIO_64 + right - left) % (n_buckets * n_passes)
        ).view(np.int64)

    def select_pass_pairs(pass_idx: int, batches: Batches) -> Iterator[np.ndarray]:
        for table in map(get_pairs, Block.each(batches)):
            yield (
                table.compress(assign_buckets(table) // n_buckets == pass_idx, axis=1)
                if n_passes > 1
                else table
            )

    def run_pass(pass_idx: int) -> DataFrame:
        packed = parcels.address(
            blocks,
            partial(select_pass_pairs, pass_idx),
            assign_buckets,
            n_buckets,
            n_random,
        )
        partitioned = packed.repartition(
            max(n_tasks, n_buckets // _BUCKETS_PER_TASK), "target"
        )
        buckets = partitioned.sortWithinPartitions("target")
        return stage(
            parcels.address(
                buckets, _sort_buckets, lambda table: table[0] >> _OFFSET_BITS, n_blocks
            )
        )

    def repartition_by_block(df: DataFrame) -> DataFrame:
        return df.repartition(max(n_tasks, n_blocks // _BLOCKS_PER_TASK), "block")

    results = union_all(map(run_pass, range(n_passes))).withColumnRenamed(
        "target", "block"
    )
    block_results = (
        repartition_by_block(results)
        .groupBy("block")
        .agg(collect_list("parcel").alias("answers"))
    )
    joined = repartition_by_block(blocks).join(
        block_results.hint("merge"), "block", "left"
    )
    return joined.withColumn("answers", coalesce("answers", array()))


def doubling_lengths(length: int) -> list[int]:
    """Return the substring lengths to rank in successive rounds, e.g. 7, 13, 25 and 50."""
    lengths = [(length + 1) // 2, length]
    while lengths[0] > _MAX_PACKED_BYTES:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _min_values_per_pair(
    block: Block, get_values: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of non-unique pairs and, for each, the minimum value across all positions with that pair."""
    first_idx = parcels.unpack(block["firsts"])[0]
    offsets = np.flatnonzero(first_idx != _DROPPED)
    is_shared = np.bincount(first_idx[offsets], minlength=len(first_idx)) > 1
    values = get_values(np.arange(len(first_idx)))
    matched_offsets, min_values = block.answers()
    is_shared[matched_offsets], values[matched_offsets] = True, min_values
    offsets = offsets[is_shared[first_idx[offsets]]]
    return offsets, values[first_idx[offsets]]


def _build_rank_pairs(known: int, wanted: int, is_first: bool, batches: Batches):
    """Pair ranks of ``known``-byte substrings to cover ``wanted`` bytes, and record each pair's first occurrence.

    A block's ``data`` holds its text in the first round, where ranks are derived from it, and packed ranks afterwards.
    """
    for block in Block.each(batches):
        if is_first:
            ranks = block.leading_bytes(known).view(np.int64)
        else:
            offsets, min_positions = _min_values_per_pair(block, block.positions)
            ranks = np.full(block["sizes"].sum(), _DROPPED)
            ranks[offsets] = min_positions
        is_active = (ranks != _DROPPED) & np.roll(ranks != _DROPPED, known - wanted)
        is_active[block.tails(wanted)] = False
        active = np.flatnonzero(is_active)
        first_idx = np.full(len(ranks), _DROPPED)
        first_idx[active] = active[
            find_first_occurrences(ranks[active], ranks[active + wanted - known])
        ]
        n_pairs = np.count_nonzero(first_idx[active] == active)
        data = block["data"] if is_first else parcels.pack(ranks[None])
        yield *block.layout, [data], [parcels.pack(first_idx[None])], [n_pairs]


def _distinct_pairs(
    known: int, wanted: int, is_first: bool, is_last: bool, block: Block
) -> np.ndarray:
    ranks = (
        block.leading_bytes(known).view(np.int64)
        if is_first
        else parcels.unpack(block["data"])[0]
    )
    first_idx = parcels.unpack(block["firsts"])[0]
    offsets = np.flatnonzero(first_idx == np.arange(len(first_idx)))
    fields = [ranks[offsets], ranks[offsets + wanted - known], block.positions(offsets)]
    return np.stack([*fields, block.locate(offsets)[0]] if is_last else fields)


def _extract_duplicate_spans(length: int, batches: Batches):
    for block in Block.each(batches):
        doc_id_by_offset = np.repeat(block["doc_ids"], block["sizes"])
        offsets, min_doc_ids = _min_values_per_pair(block, doc_id_by_offset.take)
        is_duplicate = np.zeros(len(doc_id_by_offset), bool)
        is_duplicate[offsets] = min_doc_ids < doc_id_by_offset[offsets]
        run_starts, run_ends = find_true_runs(is_duplicate)
        doc_ids, starts = block.locate(run_starts)
        yield doc_ids, starts, starts + run_ends - run_starts + length - 1


def find_duplicate_spans(
    pieces: DataFrame, length: int, shuffle_budget: int, stage: Stage
) -> DataFrame:
    """Return the (``doc_id``, ``start``, ``end``) spans covered by substrings that also occur in an earlier document.

    Spans may overlap. The last round computes each substring's minimum ``doc_id`` instead of its minimum position. Each
    round's ranks are deleted once the next round's are materialized. See ``sort_pairs`` for ``shuffle_budget``.
    """
    lengths = doubling_lengths(length)
    blocks = to_blocks(pieces, length)
    with ExitStack() as stack:
        for known, wanted in itertools.pairwise(lengths):
            is_first, is_last = known == lengths[0], wanted == length
            schema = f"{_LAYOUT}, data binary, firsts binary, n_pairs long"
            with stack.pop_all():
                round_stage = stack.enter_context(workspace(pieces.sparkSession))
                paired = round_stage(
                    map_batches(
                        blocks,
                        partial(_build_rank_pairs, known, wanted, is_first),
                        schema,
                    )
                )
            if not (n_pairs := paired.agg(F.sum("n_pairs")).first()[0]):
                blocks = paired.limit(0)
                break
            get_pairs = partial(_distinct_pairs, known, wanted, is_first, is_last)
            blocks = sort_pairs(
                paired,
                get_pairs,
                n_pairs,
                2 if is_first else 0,
                shuffle_budget,
                round_stage,
            ).drop("data")
        return stage(
            map_batches(
                blocks,
                partial(_extract_duplicate_spans, length),
                "doc_id long, start long, end long",
            )
        )
