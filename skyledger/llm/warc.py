"""Write pages to WARC archives, and read archives whose records may be segmented across files.

Writing: pages are deduplicated by payload. The page with the smallest id (nulls last, ties broken by URL) becomes a
response record and the others become revisit records. Bodies use chunked transfer encoding, and large records are split
into segments. Null HTML is written as an empty payload, and a null URL as about:blank. Duplicate rows produce identical
records with the same record id. An empty table produces no records. Extra columns are ignored regardless of name.

Reading: unsegmented records are decoded in the task that reads them. Only segments are shuffled, keyed by their origin
record id, so each group holds one record no matter how often its payload occurs. Spark sorts the segments, which are
then validated and decoded as a stream, so a record may exceed task memory. A corrupt record produces a row with a
`fault` and no payload instead of failing the job.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from io import BytesIO
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.columns import null_to_empty
from skyledger.llm.frames import broadcast_if_small
from skyledger.llm.rows import iter_batches, iter_rows
from skyledger.llm.warc_format import (
    BLANK_LINE,
    CorruptRecordError,
    decode_records,
    encode_chunked,
    encode_record,
    reassemble_segments,
    payload_digest,
    iter_payload_chunks,
)
from skyledger.storage import files
from skyledger.storage.scratch import materialize

_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
    + BLANK_LINE
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URI_CHAR_PATTERN = re.compile(r"[\s\x00-\x1f\x7f]")
_CHUNK_BYTES = 8192
_GZIP_WBITS = zlib.MAX_WBITS + 16

# WARC header fields exposed as columns.
_COLUMN_TO_HEADER = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "page_id": "page-id",
    "refers_to": "warc-refers-to",
}
_MEMBER_SCHEMA = pa.schema({"member": pa.binary()})
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(_COLUMN_TO_HEADER, pa.string())
    | {
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "fault": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    dict.fromkeys(["origin", "number", "total"], pa.string())
    | {"fields": pa.map_(pa.string(), pa.string()), "block": pa.binary()}
)


def _record_id(*key_parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr(key_parts)).urn}>"


def _segment_record(
    headers: dict[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    starts = range(0, len(block), segment_bytes)
    yield encode_record(
        headers | {"WARC-Segment-Number": 1 if len(starts) > 1 else None},
        block[:segment_bytes],
    )
    for number, start in enumerate(starts[1:], start=2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(headers["WARC-Record-ID"], number),
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(starts) else None,
        }
        yield encode_record(continuation_headers, block[start : start + segment_bytes])


def _encode_page_records(page: tuple, date: str, segment_bytes: int) -> Iterator[bytes]:
    page_id, url, payload, is_revisit, canonical_id, canonical_url = page
    digest = payload_digest([payload])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHAR_PATTERN.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(canonical_id, canonical_url, digest),
        }
    body = b"" if is_revisit else encode_chunked(payload, _CHUNK_BYTES)
    return _segment_record(headers, _HTTP_HEADER + body, segment_bytes)


def _compress_unterminated_member(record: bytes) -> bytes:
    """Compress a record as a gzip member, omitting the trailing zero byte (the high byte of its size field).

    The text writer restores that byte as the line separator.
    """
    member = zlib.compress(record, 1, _GZIP_WBITS)
    return (member + zlib.compress(b"", 1, _GZIP_WBITS) if member[-1] else member)[:-1]


def _mark_revisits(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payloads_df = pages_df.select(
        "page_id", "url", null_to_empty(F.col("html")).cast("binary").alias("payload")
    )
    page_key = F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url")
    hashed_df = payloads_df.withColumns(
        {"content": F.unhex(F.sha2("payload", 256)), "identity": page_key}
    )
    by_content = hashed_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    canonical_df = by_content.agg(
        F.min("identity").alias("first"), F.count("*").alias("copies")
    ).where("copies > 1")
    joined_df = hashed_df.join(
        broadcast_if_small(
            canonical_df, 128 + F.octet_length(null_to_empty(F.col("first.url")))
        ),
        "content",
        "left",
    )
    is_revisit = F.col("first").isNotNull() & ~F.col("identity").eqNullSafe(
        F.col("first")
    )
    canonical_cols = [
        F.col(f"first.{name}").alias(f"first_{name}") for name in ("page_id", "url")
    ]
    return joined_df.select(
        "page_id", "url", "payload", is_revisit.alias("revisits"), *canonical_cols
    )


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    *,
    segment_bytes: int = 16_384,
    min_revisit_bytes: int = 0,
) -> None:
    """Write one .warc.gz file per partition to a new directory, one gzip member per record. `captured_at` is in UTC.

    Payloads smaller than `min_revisit_bytes` are always written as responses. Using Spark's built-in writer means any
    supported file system works and task retries leave no duplicate output.
    """
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for page in iter_rows(batches)
            for record in _encode_page_records(page, date, segment_bytes)
        )
        return iter_batches(
            ((_compress_unterminated_member(record),) for record in records),
            _MEMBER_SCHEMA,
        )

    members_df = _mark_revisits(pages_df, min_revisit_bytes).mapInArrow(
        encode_batches, from_arrow_schema(_MEMBER_SCHEMA)
    )
    members_df.select(F.col("member").cast("string")).write.text(
        output_dir, compression="none", lineSep="\0"
    )
    files.change_suffixes(pages_df.sparkSession, output_dir, ".txt", ".warc.gz")


def _iter_raw_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    for _, rows in groupby(iter_rows(batches), key=lambda row: row[0]):
        yield from decode_records(fragment for _, fragment in rows)


def _get_declared_digest(headers: dict[str, str]) -> str | None:
    algorithm, _, digest = headers.get("warc-payload-digest", "").upper().partition(":")
    return digest if algorithm == "SHA1" and len(digest) == 32 else None


def _build_row_without_payload(headers: dict[str, str], fault: str | None) -> tuple:
    return (
        *map(headers.get, _COLUMN_TO_HEADER.values()),
        None,
        None,
        _get_declared_digest(headers),
        fault,
    )


def _decode_record_row(
    headers: dict[str, str], block: BinaryIO, max_payload_bytes: int
) -> tuple:
    buffered_chunks, size = [], 0

    def count_and_buffer(chunk: bytes) -> bytes:
        nonlocal size
        if (size := size + len(chunk)) <= max_payload_bytes:
            buffered_chunks.append(chunk)
        return chunk

    try:
        digest = payload_digest(
            map(count_and_buffer, iter_payload_chunks(headers, block))
        )
    except CorruptRecordError as error:
        return _build_row_without_payload(headers, str(error))
    if headers.get("warc-type") == "revisit":
        return _build_row_without_payload(headers, None)
    if _get_declared_digest(headers) not in (None, digest):
        return _build_row_without_payload(headers, "wrong digest")
    payload, fault = (
        (b"".join(buffered_chunks), None)
        if size <= max_payload_bytes
        else (None, "too large for a row")
    )
    return *map(headers.get, _COLUMN_TO_HEADER.values()), payload, size, digest, fault


def _origin(headers: dict[str, str]) -> str | None:
    """Return the id of the record that a segment belongs to."""
    return headers.get("warc-segment-origin-id") or headers.get("warc-record-id")


def _read_unsegmented_records(
    batches: Iterator[pa.RecordBatch], max_payload_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Decode unsegmented records and emit a fault row for each segment without an origin id.

    Those segments are reported here because a shuffle would collect them all under a single key.
    """

    def iter_records() -> Iterator[tuple]:
        for headers, block in _iter_raw_records(batches):
            if "warc-segment-number" in headers:
                if not _origin(headers):
                    yield _build_row_without_payload(headers, "no origin")
            elif block is None:
                yield _build_row_without_payload(headers, "cut off")
            else:
                yield _decode_record_row(headers, BytesIO(block), max_payload_bytes)

    return iter_batches(iter_records(), _RECORD_SCHEMA)


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read record segments, deduplicating them within each task to reduce shuffle volume."""

    def iter_segments() -> Iterator[tuple]:
        seen = set()
        for headers, block in _iter_raw_records(batches):
            if "warc-segment-number" in headers and _origin(headers):
                metadata = (
                    _origin(headers),
                    headers["warc-segment-number"],
                    headers.get("warc-segment-total-length"),
                )
                if (
                    dedup_key := (metadata, payload_digest([block or b""]))
                ) not in seen:
                    seen.add(dedup_key)
                    yield *metadata, (
                        None
                        if headers.get("warc-segment-origin-id")
                        else list(headers.items())
                    ), block or b""

    return iter_batches(iter_segments(), _SEGMENT_SCHEMA)


def _reassemble_records(
    batches: Iterator[pa.RecordBatch], max_payload_bytes: int
) -> Iterator[pa.RecordBatch]:
    def build_record(origin_id: str, rows: Iterator[tuple]) -> tuple:
        *_, headers, _ = first_row = next(rows)
        segments = (
            (number, total_length, block)
            for _, number, total_length, _, block in chain([first_row], rows)
        )
        return _decode_record_row(
            dict(headers or {"warc-record-id": origin_id}),
            reassemble_segments(segments),
            max_payload_bytes,
        )

    records = (
        build_record(origin_id, rows)
        for origin_id, rows in groupby(iter_rows(batches), key=lambda row: row[0])
    )
    return iter_batches(records, _RECORD_SCHEMA, at_once=1)


def read_archives(
    spark: SparkSession, input_dir: str, max_payload_bytes: int = 256 << 20
) -> DataFrame:
    """Read a directory of .warc.gz files into one row per record, reassembling segments and decoding chunked bodies.

    Columns: `record_id`, `record_type`, `url`, `page_id` (as a string), `refers_to`, `payload`, `payload_bytes`,
    `payload_digest` and `fault`. A payload larger than `max_payload_bytes` is still measured and verified in full, but
    its row has a `fault` and a null `payload`. Spark never splits a gzip file, so one task reads each file in order.
    """
    raw_df = spark.read.text(
        input_dir, lineSep=BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    fragments_df = raw_df.select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary")
    )
    segments_df = (
        fragments_df.mapInArrow(_read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
        .withColumns(
            {
                "number": F.col("number").try_cast("int"),
                "total": F.col("total").try_cast("long"),
            }
        )
        .repartition("origin")
        .sortWithinPartitions("origin", "number")
    )
    schema = from_arrow_schema(_RECORD_SCHEMA)
    unsegmented_df = fragments_df.mapInArrow(
        partial(_read_unsegmented_records, max_payload_bytes=max_payload_bytes), schema
    )
    return unsegmented_df.union(
        segments_df.mapInArrow(
            partial(_reassemble_records, max_payload_bytes=max_payload_bytes), schema
        )
    )


def build_page_index(records_df: DataFrame) -> DataFrame:
    """Build a page index with one row per distinct record.

    Columns: `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `fault`. For a revisit,
    `payload_bytes` and `refers_to` hold the payload size and page id of the referenced response.
    """
    typed_df = records_df.withColumn("page_id", F.col("page_id").try_cast("long"))
    index_df = materialize(typed_df.drop("payload", "url").distinct()).alias("record")
    responses_df = index_df.where("record_type = 'response'").alias("response")
    # Responses join on their own id to avoid skew: a null join key would send them all to one task.
    join_key = F.coalesce("record.refers_to", "record.record_id")
    reference_fault = F.when(
        F.isnotnull("record.refers_to") & F.isnull("response.payload_bytes"),
        "missing response",
    )
    return index_df.join(
        responses_df, join_key == F.col("response.record_id"), "left"
    ).select(
        "record.page_id",
        "response.payload_bytes",
        "record.payload_digest",
        "record.record_type",
        F.when(F.col("record.refers_to").isNotNull(), F.col("response.page_id")).alias(
            "refers_to"
        ),
        F.coalesce("record.fault", reference_fault).alias("fault"),
    )
