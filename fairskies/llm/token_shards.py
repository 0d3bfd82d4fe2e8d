"""Read and write a tokenized corpus as compressed binary shards, sorted by ascending ``doc_id``.

A shard is a sequence of independently decodable blocks, each containing whole documents. Integers are little-endian:

    magic "FSTB", first doc_id (i64), document count (u32), token count (u64), body size in bytes (u64),
    CRC-32 of the body (u32), CRC-32 of the decoded ids (u32), CRC-32 of the preceding header fields (u32)
    body: doc_ids (i64 each), per-document token counts (u32 each), token ids encoded by ``range_coder``
"""

import itertools
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from fairskies.llm import range_coder
from fairskies.llm.arrays import sizes_to_bounds, run_bounds, to_binary
from fairskies.llm.batches import Batches, map_batches
from fairskies.llm.files import list_files, open_file, write_files
from fairskies.llm.inputs import select_texts
from fairskies.llm.storage import shuffle_partitions
from fairskies.llm.tokenizing import DocumentEncoder

_MAGIC = b"FSTB"
_HEADER_STRUCT = struct.Struct("<4sqIQQII")
_CHECKSUM_STRUCT = struct.Struct("<I")
_HEADER_BYTES = _HEADER_STRUCT.size + _CHECKSUM_STRUCT.size


class CorruptShardError(ValueError):
    """Raised when a block is truncated or fails checksum validation."""


class _Header(NamedTuple):
    magic: bytes
    first_doc_id: int
    n_docs: int
    n_ids: int
    body_bytes: int
    body_crc: int
    ids_crc: int


def _serialize_block(
    doc_ids: np.ndarray, token_counts: np.ndarray, token_ids: np.ndarray
) -> bytes:
    body = (
        doc_ids.astype("<i8").tobytes()
        + token_counts.astype("<u4").tobytes()
        + range_coder.encode(token_ids)
    )
    fields = _HEADER_STRUCT.pack(
        _MAGIC,
        doc_ids[0],
        len(doc_ids),
        len(token_ids),
        len(body),
        zlib.crc32(body),
        zlib.crc32(token_ids),
    )
    return fields + _CHECKSUM_STRUCT.pack(zlib.crc32(fields)) + body


def _check_integrity(is_valid: bool, section: str, path: str, position: int) -> None:
    if not is_valid:
        raise CorruptShardError(
            f"The {section} of the block at byte {position} of {path} failed the checksum"
        )


def _read_header(shard: BinaryIO, path: str, position: int) -> _Header:
    shard.seek(position)
    fields = shard.read(_HEADER_STRUCT.size)
    checksum = shard.read(_CHECKSUM_STRUCT.size)
    _check_integrity(
        fields.startswith(_MAGIC)
        and checksum == _CHECKSUM_STRUCT.pack(zlib.crc32(fields)),
        "header",
        path,
        position,
    )
    return _Header(*_HEADER_STRUCT.unpack(fields))


def read_block(path: str, position: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Read the block at a byte offset in a shard and return its doc ids, per-document token counts and token ids."""
    with open_file(path) as shard:
        header = _read_header(shard, path, position)
        body = shard.read(header.body_bytes)
    _check_integrity(zlib.crc32(body) == header.body_crc, "body", path, position)
    doc_ids = np.frombuffer(body, "<i8", header.n_docs)
    token_counts = np.frombuffer(body, "<u4", header.n_docs, doc_ids.nbytes)
    token_ids = range_coder.decode(body[doc_ids.nbytes + token_counts.nbytes :])
    _check_integrity(zlib.crc32(token_ids) == header.ids_crc, "ids", path, position)
    return doc_ids, token_counts, token_ids


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 1 << 22,
) -> None:
    """Tokenize each document, append ``end_id``, and write one shard per ``doc_id`` range partition.

    A null or empty text is encoded as just ``end_id``. Rows with a null id are dropped, the rest are deduplicated by
    id, and other columns are ignored. Empty input produces no shards.

    Args:
        block_ids: Target number of tokens per block. A block ends no later than the document that exceeds this limit.

    Raises:
        FileExistsError: The output directory is not empty.
    """
    encoder = DocumentEncoder(docs.sparkSession, tokenizer_path, end_id)

    def encode_blocks(batches: Batches) -> Iterator[bytes]:
        for doc_ids, token_ids, bounds in encoder(batches):
            token_counts = np.diff(bounds)
            for start, end in itertools.pairwise(run_bounds(bounds[:-1] // block_ids)):
                yield _serialize_block(
                    doc_ids[start:end],
                    token_counts[start:end],
                    token_ids[bounds[start] : bounds[end]],
                )

    write_files(
        select_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id"),
        path,
        ".tokens",
        encode_blocks,
    )


def _index_shards(listing: Batches):
    """Build a block index for each shard by reading only the block headers."""
    for path in (path for batch in listing for path in batch["path"].to_pylist()):
        headers, positions = [], [0]
        with open_file(path) as shard:
            while positions[-1] < shard.size():
                headers.append(_read_header(shard, path, positions[-1]))
                positions.append(positions[-1] + _HEADER_BYTES + headers[-1].body_bytes)
        *token_offsets, n_tokens = itertools.accumulate(
            (header.n_ids for header in headers), initial=0
        )
        yield [path], [headers[0].first_doc_id], [n_tokens], [
            list(zip(positions, token_offsets))
        ]


def _decode_blocks(batches: Batches):
    for block in (block for batch in batches for block in batch.to_pylist()):
        doc_ids, token_counts, token_ids = read_block(block["path"], block["position"])
        bounds = sizes_to_bounds(token_counts)
        yield doc_ids, block["start"] + bounds[:-1], token_counts, to_binary(
            token_ids, bounds
        )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read documents from a directory of shards. Blocks are decoded in parallel, and a corrupt block fails the job.

    Returns:
        One row per document with ``doc_id``; ``start`` (global token offset); ``n_tokens`` (including the end token);
        and ``ids`` (token ids as little-endian unsigned 32-bit integers).
    """
    schema = "path string, first_doc_id long, n_ids long, blocks array<struct<position long, start long>>"
    shards = map_batches(list_files(spark, path, "*.tokens"), _index_shards, schema)
    # The unpartitioned window is cheap because there is only one row per shard.
    shard_offset = F.sum("n_ids").over(Window.orderBy("first_doc_id")) - col("n_ids")
    blocks = shards.withColumn("before", shard_offset).select(
        "path", "before", inline("blocks")
    )
    blocks = blocks.selectExpr(
        "path", "position", "before + start AS start"
    ).repartition(shuffle_partitions(spark))
    return map_batches(
        blocks, _decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )
