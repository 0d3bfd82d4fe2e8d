"""Shuffle large numbers of small integer tuples as parcels: compressed blobs with thousands of tuples per Spark row.

A table is a 2D int64 array with one row per field.
"""

import itertools
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fairskies.llm.arrays import mix64, run_bounds
from fairskies.llm.batches import Batches, map_batches

# Maximum number of parcels a table is split into per round, so parcels stay large regardless of the number of targets.
FAN_OUT = 1024
TABLE_TUPLES = 1 << 20

_HEAD = struct.Struct("<BBI")


def pack(table: np.ndarray, n_random: int = 0) -> bytes:
    """Byte-shuffle and compress a table, delta-encoding all but its first ``n_random`` fields."""
    encoded = np.array(table, "<i8", order="C")
    encoded[n_random:, 1:] -= table[n_random:, :-1]
    planes = np.ascontiguousarray(encoded.view(np.uint8).reshape(-1, 8).T).ravel()
    return _HEAD.pack(len(table), n_random, table.shape[1]) + pa.compress(
        planes, "zstd", asbytes=True
    )


def unpack(parcel: bytes) -> np.ndarray:
    """Decode a table serialized by ``pack``."""
    n_fields, n_random, n_tuples = _HEAD.unpack_from(parcel)
    planes = np.frombuffer(
        pa.decompress(parcel[_HEAD.size :], 8 * n_fields * n_tuples, "zstd"), np.uint8
    )
    table = (
        np.stack(planes.reshape(8, -1), axis=1).view("<i8").reshape(n_fields, n_tuples)
    )
    np.cumsum(table[n_random:], axis=1, out=table[n_random:])
    return table


def _merge_by_target(batches: Batches) -> Iterator[np.ndarray]:
    tables, n_tuples = [], 0
    for parcel in (
        parcel for batch in batches for parcel in batch["parcel"].to_pylist()
    ):
        tables.append(unpack(parcel))
        n_tuples += tables[-1].shape[1]
        if n_tuples >= TABLE_TUPLES:
            yield np.hstack(tables)
            tables, n_tuples = [], 0
    if tables:
        yield np.hstack(tables)


def count_shuffle_rounds(n_targets: int) -> int:
    """Return the number of shuffles needed to route a tuple to one of ``n_targets`` targets."""
    return next(
        n_rounds for n_rounds in itertools.count(1) if FAN_OUT**n_rounds >= n_targets
    )


def address(
    rows: DataFrame,
    tables_of: Callable[[Batches], Iterable[np.ndarray]],
    target_of: Callable[[np.ndarray], np.ndarray],
    n_targets: int,
    n_random: int = 0,
) -> DataFrame:
    """Build tables from ``rows`` and partition their tuples by target into (``target``, ``parcel``) rows.

    If ``n_targets`` exceeds ``FAN_OUT``, tuples are shuffled to intermediate groups of targets and partitioned again.
    """

    def partition_tables(
        source: Callable[[Batches], Iterable[np.ndarray]],
        n_groups: int,
        batches: Batches,
    ):
        for table in source(batches):
            targets = target_of(table)
            if n_groups < n_targets:
                targets = (mix64(targets.view(np.uint64)) % n_groups).view(np.int64)
            codes = pa.array(targets).dictionary_encode().indices.to_numpy()
            order = np.argsort(
                codes.astype(np.min_scalar_type(codes.max(initial=0))), kind="stable"
            )
            table, bounds = table.take(order, axis=1), run_bounds(codes[order])
            yield targets[order[bounds[:-1]]], [
                pack(table[:, a:b], n_random) for a, b in zip(bounds, bounds[1:])
            ]

    n_groups, schema = FAN_OUT, "target long, parcel binary"
    parcels = map_batches(rows, partial(partition_tables, tables_of, n_groups), schema)
    while n_groups < n_targets:
        n_groups *= FAN_OUT
        shuffled = parcels.hint("rebalance", "target").sortWithinPartitions("target")
        parcels = map_batches(
            shuffled, partial(partition_tables, _merge_by_target, n_groups), schema
        )
    return parcels
