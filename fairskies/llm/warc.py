"""Read and write web pages as WARC archives, with support for segmented records, chunked responses and revisits.

A record's segments may be spread across files in any order. The reader groups them by origin record ID. Unsegmented
records are decoded during the scan and are not shuffled.
"""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    encode,
    length,
    sha2,
    sort_array,
    struct,
    when,
)

from fairskies.llm import warc_format
from fairskies.llm.batches import Batches, chunks, map_batches
from fairskies.llm.files import list_files, open_file, write_files
from fairskies.llm.inputs import deduplicate_by_id, text_or_empty
from fairskies.llm.storage import store, workspace
from fairskies.operators.frames import join_skewed
from fairskies.session import Stage

# The profile that the WARC standard defines for a revisit with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_NO_URL = "about:blank"
_BATCH_BYTES = 1 << 22
_CAPTURE_COLUMN_TYPES = {
    "record_id": "string",
    "record_type": "string",
    "page_id": "long",
    "url": "string",
    "refers_to": "string",
    "stated_digest": "string",
    "file": "string",
    "fault": "string",
    "payload": "binary",
}
_RECORD_COLUMN_TYPES = {
    **_CAPTURE_COLUMN_TYPES,
    "origin_id": "string",
    "segment": "long",
    "total_length": "long",
}


def _to_ddl_schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class ArchiveLayout:
    """Size thresholds for serializing pages as WARC records.

    Attributes:
        segment_bytes: Maximum block size per record. Larger blocks are split across continuation records.
        chunk_bytes: HTTP chunk size. Larger payloads use chunked transfer encoding.
        min_revisit_bytes: Minimum payload size to deduplicate. Below this, a revisit record would save no space.
    """

    segment_bytes: int = 8192
    chunk_bytes: int = 4096
    min_revisit_bytes: int = 100


def _record_id(crawl_id: uuid.UUID, page_id: int, segment: int = 1) -> str:
    return f"<urn:uuid:{uuid.uuid5(crawl_id, f'{page_id}/{segment}')}>"


def _build_page_records(
    page: dict, layout: ArchiveLayout, crawl_id: uuid.UUID, date: str
) -> Iterator[bytes]:
    """Yield a revisit record for a duplicate page, otherwise a response record and any continuation records."""
    page_id = page["page_id"]
    payload = page["payload"]
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or _NO_URL
    )
    base_fields = {"WARC-Date": date, "WARC-Target-URI": url}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": (origin_id := _record_id(crawl_id, page_id)),
        **base_fields,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
    }
    if page["original"] is not None:
        revisit_fields = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(crawl_id, page["original"]),
        }
        yield warc_format.format_record(
            {**fields, "WARC-Type": "revisit", **revisit_fields}, b""
        )
        return
    fields["Content-Type"] = "application/http; msgtype=response"
    block = warc_format.format_response(payload, layout.chunk_bytes)
    starts = range(0, len(block), layout.segment_bytes)
    for segment, start in enumerate(starts, 1):
        if segment > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(crawl_id, page_id, segment),
                **base_fields,
            }
            fields["WARC-Segment-Origin-ID"] = origin_id
        if len(starts) > 1:
            fields["WARC-Segment-Number"] = segment
        if segment == len(starts) > 1:
            fields["WARC-Segment-Total-Length"] = len(block)
        yield warc_format.format_record(
            fields, block[start : start + layout.segment_bytes]
        )


def _find_revisits(pages: DataFrame, min_bytes: int, stage: Stage) -> DataFrame:
    """Map each duplicate page to its ``original``, the lowest ID with the same payload. Only digests are shuffled."""
    digests = pages.filter(length("payload") >= min_bytes).select(
        "page_id", sha2("payload", 256).alias("digest")
    )
    digests = stage(digests)
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    )
    duplicates = join_skewed(digests, groups.filter("copies > 1"), ["digest"])
    return duplicates.filter("page_id > original").select("page_id", "original")


def write_archives(
    pages: DataFrame,
    path: str,
    layout: ArchiveLayout = ArchiveLayout(),
    crawled_at: datetime | None = None,
) -> None:
    """Write pages with ``page_id``, ``url`` and ``html`` as ``.warc.gz`` files, one gzip member per record.

    For pages with identical payloads, the lowest ID is stored in full and the rest become revisit records. A null
    ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Rows with a null ID are dropped, and
    the rest are deduplicated by ID, keeping the ``html`` that sorts last. Other columns are ignored. Empty input
    writes no files.

    Raises:
        FileExistsError: The output directory is not empty.
    """
    payload = encode(text_or_empty("html"), "UTF-8").alias("payload")
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    pages = deduplicate_by_id(pages, "page_id", "payload")
    crawl_id = uuid.uuid4()
    date = (
        (crawled_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def build_gzip_members(batches: Batches) -> Iterator[bytes]:
        for chunk in chunks(batches, "payload"):
            for page in chunk.to_pylist():
                for record in _build_page_records(page, layout, crawl_id, date):
                    yield gzip.compress(record, compresslevel=1, mtime=0)

    with workspace(pages.sparkSession) as stage:
        revisits = _find_revisits(pages, layout.min_revisit_bytes, stage)
        write_files(
            pages.join(revisits.hint("shuffle_hash"), "page_id", "left"),
            path,
            ".warc.gz",
            build_gzip_members,
        )


def _decode_capture(capture: dict) -> dict:
    """Extract the payload from a record's complete block and validate it against the declared digest."""
    if capture["fault"] or capture["record_type"] == "revisit":
        return {**capture, "payload": None}
    try:
        payload = warc_format.extract_response_payload(capture["payload"])
    except warc_format.MalformedRecordError as error:
        return {**capture, "payload": None, "fault": str(error)}
    if not warc_format.matches_digest(payload, capture["stated_digest"]):
        return {**capture, "payload": None, "fault": "wrong_digest"}
    return {**capture, "payload": payload}


def _record_to_row(fields: dict[str, str], block: bytes | None, file: str) -> dict:
    """Convert a record to a row. Unsegmented records are decoded; segments keep their raw block for reassembly."""
    page_id = fields.get("warc-page-id", "")
    row = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": (
            int(page_id)
            if re.fullmatch(r"-?[0-9]{1,19}", page_id) and int(page_id) >> 63 in (0, -1)
            else None
        ),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "stated_digest": fields.get("warc-payload-digest"),
        "file": file,
        "fault": "cut_off" if block is None else None,
        "payload": block,
        "segment": warc_format.parse_int_field(fields.get("warc-segment-number")),
        "total_length": warc_format.parse_int_field(
            fields.get("warc-segment-total-length")
        ),
    }
    is_continuation = row["record_type"] == "continuation"
    if row["fault"] or not (is_continuation or "warc-segment-number" in fields):
        return _decode_capture(row)
    origin_id = (
        fields.get("warc-segment-origin-id") if is_continuation else row["record_id"]
    )
    if not (origin_id and row["segment"]):
        return _decode_capture({**row, "fault": "missing_segment"})
    return {**row, "origin_id": origin_id}


def _read_file_rows(file: str) -> Iterator[dict]:
    with open_file(file) as source:
        stream = io.BufferedReader(source, 1 << 20)
        if stream.peek(2).startswith(b"\x1f\x8b"):
            stream = gzip.GzipFile(fileobj=stream)
        try:
            for fields, block in warc_format.parse_records(stream):
                if block is None or fields.get("warc-type") in (
                    "response",
                    "revisit",
                    "continuation",
                ):
                    yield _record_to_row(fields, block, file)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {"file": file, "fault": "bad_gzip"}


def _scan(listing: Batches):
    rows, buffered_bytes = [], 0
    for file in (file for batch in listing for file in batch["path"].to_pylist()):
        for row in _read_file_rows(file):
            rows.append(row)
            buffered_bytes += 1024 + len(row.get("payload") or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield [[row.get(name) for row in rows] for name in _RECORD_COLUMN_TYPES]
                rows, buffered_bytes = [], 0
    yield [[row.get(name) for row in rows] for name in _RECORD_COLUMN_TYPES]


def _concat_segments(record: dict) -> dict:
    """Concatenate a record's sorted segments, setting ``fault`` if their numbering or total length is invalid."""
    segment_numbers = [part["segment"] for part in record["parts"]]
    block = b"".join(part["payload"] for part in record["parts"])
    if len(set(segment_numbers)) < len(segment_numbers):
        fault = "conflicting_segments"
    elif segment_numbers[-1] > len(segment_numbers) or record["total_length"] is None:
        fault = "missing_segment"
    else:
        fault = None if len(block) == record["total_length"] else "wrong_total_length"
    return {**record, "payload": block, "fault": fault}


def _reassemble_records(segments: DataFrame) -> DataFrame:
    """Reassemble segments into one capture per origin ID.

    Each group holds a single record, and identical segments are deduplicated before the shuffle.
    """

    def assemble_captures(batches: Batches):
        for batch in batches:
            captures = [
                _decode_capture(_concat_segments(record))
                for record in batch.to_pylist()
            ]
            yield [
                [capture[name] for capture in captures]
                for name in _CAPTURE_COLUMN_TYPES
            ]

    header_columns = [
        name
        for name in _CAPTURE_COLUMN_TYPES
        if name not in ("record_id", "file", "fault", "payload")
    ]
    records = segments.groupBy(col("origin_id").alias("record_id")).agg(
        *(
            F.max(when(col("segment") == 1, col(name))).alias(name)
            for name in header_columns
        ),
        F.min("file").alias("file"),
        F.max("total_length").alias("total_length"),
        sort_array(collect_set(struct("segment", "payload"))).alias("parts"),
    )
    return map_batches(
        records, assemble_captures, _to_ddl_schema(_CAPTURE_COLUMN_TYPES)
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Stream the ``.warc`` and ``.warc.gz`` files under ``path`` into one row per response or revisit.

    Returns:
        A DataFrame with ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to`` (the record ID a revisit
        references), ``stated_digest``, ``file``, ``fault`` and ``payload`` (responses only). Corrupt input does not
        fail the job. It produces a row with a null payload and a ``fault`` of ``cut_off``, ``missing_segment``,
        ``conflicting_segments``, ``wrong_total_length``, ``bad_http``, ``bad_chunking``, ``wrong_digest``, or
        ``bad_gzip`` for the unreadable remainder of a file. Identical segments are deduplicated.
    """
    records = store(
        map_batches(
            list_files(spark, path, "*.{warc,warc.gz}"),
            _scan,
            _to_ddl_schema(_RECORD_COLUMN_TYPES),
        )
    )
    unsegmented = records.filter("origin_id IS NULL").select(*_CAPTURE_COLUMN_TYPES)
    return unsegmented.union(
        _reassemble_records(records.filter("origin_id IS NOT NULL"))
    )


def resolve_revisits(
    captures: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate ``columns`` and ``original_page_id`` for each revisit from the response it references.

    These columns are null if the referenced response is missing.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = captures.filter(is_revisit)
    non_revisits = captures.filter(~is_revisit)
    valid = non_revisits.filter("fault IS NULL").selectExpr(
        "record_id AS refers_to", "page_id AS original_page_id", *columns
    )
    originals = valid.join(revisits.select("refers_to").distinct(), "refers_to")
    resolved = join_skewed(
        revisits.drop(*columns),
        originals.dropDuplicates(["refers_to"]),
        ["refers_to"],
        "left",
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)
