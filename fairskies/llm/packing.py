"""Pack documents into training sequences, splitting only those that exceed the sequence length.

The whole corpus is treated as one bin-packing problem. Spark computes a histogram of piece lengths (at most
``capacity`` entries), the driver builds a packing plan from it, and Spark assigns each piece to a slot of its length.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from fairskies.llm.arrays import concat_ranges, sizes_to_row_indices, to_binary
from fairskies.llm.batches import Batches, map_batches
from fairskies.llm.bin_packing import best_fit_decreasing, reduce_by_dominance
from fairskies.llm.inputs import select_texts
from fairskies.llm.storage import store
from fairskies.llm.tokenizing import DocumentEncoder

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
    "by_dominance",
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    A null or empty text yields one piece of length 1. Texts are never truncated. Rows with a null ID are dropped, and
    duplicate IDs resolve to the maximum text. Other columns are ignored. Empty input returns an empty DataFrame.

    Returns:
        One row per piece with ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
        ``length`` and ``ids`` (token IDs as little-endian unsigned 32-bit integers).
    """
    encode = DocumentEncoder(docs.sparkSession, tokenizer_path, end_id)

    def split_documents(batches: Batches):
        for doc_ids, token_ids, bounds in encode(batches):
            n_pieces = -(-np.diff(bounds) // capacity)
            row_idx = sizes_to_row_indices(n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            offsets = np.append(bounds[row_idx] + piece_idx * capacity, len(token_ids))
            yield doc_ids[row_idx], piece_idx, piece_idx * capacity, np.diff(
                offsets
            ), to_binary(token_ids, offsets)

    return map_batches(
        select_texts(docs),
        split_documents,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _plan_slots(
    spark: SparkSession, counts: Mapping[int, int], capacity: int
) -> DataFrame:
    """Map rank ranges of each piece length to sequence slots. There are at most a few packing patterns per length."""
    fixed, remaining = reduce_by_dominance(counts, capacity)
    slots, n_assigned, sequence_id = [], Counter(), 0
    for i, (pattern, n_bins) in enumerate(
        [*fixed, *best_fit_decreasing(remaining, capacity)]
    ):
        offset = 0
        for length, copies in pattern:
            end_rank = n_assigned[length] + n_bins * copies
            slots.append(
                (
                    length,
                    n_assigned[length],
                    end_rank,
                    copies,
                    sequence_id,
                    offset,
                    i < len(fixed),
                )
            )
            n_assigned[length] = end_rank
            offset += length * copies
        sequence_id += n_bins
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))


def _rank_pieces_by_length(pieces: DataFrame, counts: DataFrame) -> DataFrame:
    """Assign a deterministic, zero-based rank to the pieces of each ``length``.

    The ``n`` pieces of a length are salted into ``sqrt(n)`` groups, keeping partitions of both windows near that size.
    """
    salt = pmod(xxhash64("row.doc_id", "row.piece"), ceil(sqrt("count")))
    salted = pieces.join(broadcast(counts), "length").select(
        "length", salt.alias("share"), "row"
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - col("count")
    offsets = (
        salted.groupBy("length", "share")
        .count()
        .select("length", "share", rank_offset.alias("before"))
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "share").orderBy("row.doc_id", "row.piece")
    )
    return salted.join(offsets, ["length", "share"]).select(
        "length", (col("before") + local_rank - 1).alias("rank"), "row"
    )


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Pack the pieces into as few sequences as possible. Empty input returns an empty DataFrame.

    Args:
        pieces: One row per ``doc_id`` and ``piece``, with its ``length``. Other columns are passed through, except
            that the three output columns below overwrite any with the same name.

    Returns:
        The pieces with ``sequence_id`` (consecutive from 0), ``offset`` (contiguous from 0) and ``by_dominance``
        (whether the sequence was fixed as provably optimal before best-fit packing).

    Raises:
        ValueError: If a length is not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    pieces = store(pieces.drop("sequence_id", "offset", "by_dominance"))
    histogram = pieces.groupBy("length").count().toArrow()
    counts = dict(zip(histogram["length"].to_pylist(), histogram["count"].to_pylist()))
    if not all(length in range(1, capacity + 1) for length in counts):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")

    ranked = _rank_pieces_by_length(
        pieces.select("length", struct("*").alias("row")),
        spark.createDataFrame(histogram),
    )
    with_slots = ranked.join(broadcast(_plan_slots(spark, counts, capacity)), "length")
    return with_slots.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
        "boolean(by_dominance) AS by_dominance",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, with ``doc_ids`` and boundary ``offsets`` for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(parts)
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids")
    return sequences.select(
        "sequence_id",
        ids,
        expr("parts.doc_id AS doc_ids"),
        expr("parts.offset AS offsets"),
    )
