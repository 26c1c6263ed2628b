"""Tests for WARC round trips and for error reporting on synthetically corrupted archives."""

import base64
import gzip
import hashlib
import random
import tracemalloc
import zlib
from datetime import datetime
from io import BytesIO

import pytest
from pyspark import TaskContext

from skyledger.llm.warc import build_page_index, read_archives, write_archives
from skyledger.llm.warc_format import (
    CorruptRecordError,
    decode_chunked,
    encode_record,
    reassemble_segments,
    iter_payload_chunks,
)
from skyledger.operators.counting import create_small_dataframe
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support.results import assert_rows, collect_rows

HTTP_RECORD_HEADERS = {"content-type": "application/http"}
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\nTRANSFER-ENCODING: Chunked\r\n\r\n"
CHUNKED_RESPONSE_HEADERS += (
    b"4;note=x\r\nWiki\r\nA\r\npedia\r\n\r\n\xff\r\n0\r\nA: b\r\n\r\n"
)


def round_trip_archives(spark, output_dir, rows, **options):
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string, html string")
    )
    write_archives(
        pages_df, str(output_dir / "archives"), datetime(2024, 3, 7), **options
    )
    return read_archives(spark, str(output_dir / "archives"))


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_segment(name, number, block, total=None, **fields):
    if number == 1:
        fields |= {
            "WARC-Type": "response",
            "WARC-Record-ID": name,
            "Content-Type": "application/http",
        }
    else:
        fields |= {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": name}
    return encode_record(
        fields | {"WARC-Segment-Number": number, "WARC-Segment-Total-Length": total},
        block,
    )


@pytest.mark.parametrize("segment_bytes", [37, 16_384])
def test_round_trip_preserves_arbitrary_payloads(spark, tmp_path, segment_bytes):
    rng = random.Random(6)
    fragments = [
        "\r",
        "\n",
        "\r\n",
        "\r\n\r\n",
        "WARC/1.1\r\n",
        "Content-Length: 3",
        "0\r\n\r\n",
        "\0",
        "é😀",
        "text",
    ]
    texts = [
        f"{index}" + "".join(rng.choices(fragments, k=rng.randrange(80)))
        for index in range(200)
    ]
    texts.append(generate_text(1, 20_000))
    rows = [
        (page_id, f"http://a.example/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    records_df = round_trip_archives(spark, tmp_path, rows, segment_bytes=segment_bytes)
    expected = [
        (str(page_id), url, text.encode(), sha1(text.encode()), None)
        for page_id, url, text in rows
    ]
    assert_rows(
        records_df.select("page_id", "url", "payload", "payload_digest", "fault"),
        expected,
    )


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    round_trip_archives(
        spark,
        tmp_path,
        [(1, "http://a.example/x y\r\nFake: field", "x" * 150)],
        segment_bytes=100,
    )
    data = b"".join(
        path.read_bytes() for path in (tmp_path / "archives").glob("*.warc.gz")
    )
    records = []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        records.append(decompressor.decompress(data))
        data = decompressor.unused_data
    assert [record.split()[2] for record in records] == [
        b"response",
        b"continuation",
        b"continuation",
    ]
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )
    assert (
        b"WARC-Target-URI: http://a.example/x%20y%0D%0AFake:%20field\r\n" in records[0]
    )


def test_duplicates_become_revisits_of_min_id_and_edge_case_rows_are_kept(
    spark, tmp_path
):
    rows = [(7, "a", "é"), (3, None, "é"), (3, None, "é"), (None, "b", "é")]
    rows += [(5, "c", None), (6, "d", ""), (6, "d", "x")]
    assert_rows(
        build_page_index(round_trip_archives(spark, tmp_path, rows)).drop("fault"),
        [
            (3, 2, sha1("é".encode()), "response", None),
            (7, 2, sha1("é".encode()), "revisit", 3),
            (None, 2, sha1("é".encode()), "revisit", 3),
            (5, 0, sha1(b""), "response", None),
            (6, 0, sha1(b""), "revisit", 5),
            (6, 1, sha1(b"x"), "response", None),
        ],
    )


def test_task_retry_does_not_write_duplicate_records(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost by the test")

    pages_df = spark.range(30_000, numPartitions=2).selectExpr(
        "id AS page_id", "'u' AS url", "string(id) AS html"
    )
    write_archives(
        pages_df.mapInArrow(fail_first_attempt, pages_df.schema),
        str(tmp_path / "out"),
        datetime(2024, 3, 7),
    )
    assert (
        read_archives(spark, str(tmp_path / "out")).filter("fault IS NULL").count()
        == 30_000
    )


def test_duplicates_below_min_revisit_bytes_remain_responses(spark, tmp_path):
    rows = [(1, "", "ab"), (2, "", "ab"), (3, "", "abc"), (4, "", "abc")]
    records_df = round_trip_archives(spark, tmp_path, rows, min_revisit_bytes=3)
    assert collect_rows(records_df.filter("record_type = 'revisit'"), "page_id") == [
        ("4",)
    ]


def test_segments_are_reassembled_across_files_and_validated(spark, tmp_path):
    blocks = [
        CHUNKED_RESPONSE_HEADERS[start : start + 8]
        for start in range(0, len(CHUNKED_RESPONSE_HEADERS), 8)
    ]
    total_length = len(CHUNKED_RESPONSE_HEADERS)
    valid_segments = [
        encode_segment("whole", n, block, total_length if n == len(blocks) else None)
        for n, block in enumerate(blocks, 1)
    ]
    records = [
        *valid_segments,
        valid_segments[3],
        *(encode_segment("gap", 1, b"a"), encode_segment("gap", 3, b"b", 2)),
        *(encode_segment("short", 1, b"a"), encode_segment("short", 2, b"b", 3)),
        *(encode_segment("endless", 1, b"a"), encode_segment("headless", 2, b"b", 1)),
        encode_segment(
            "unframed", 1, CHUNKED_RESPONSE_HEADERS[:-20], total_length - 20
        ),
        encode_segment(
            "forged",
            1,
            CHUNKED_RESPONSE_HEADERS,
            total_length,
            **{"WARC-Payload-Digest": f"sha1:{sha1(b'')}"},
        ),
    ]
    random.Random(2).shuffle(records)
    for file_index in range(3):
        (tmp_path / f"{file_index}.warc.gz").write_bytes(
            gzip.compress(b"".join(records[file_index::3]))
        )
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(encode_record({"WARC-Record-ID": "cut"}, b"x" * 50)[:-30])
    )
    assert_rows(
        read_archives(spark, str(tmp_path)).select("record_id", "payload", "fault"),
        [
            ("whole", b"Wikipedia\r\n\r\n\xff", None),
            *(
                (record_id, None, "missing segment")
                for record_id in ("gap", "endless", "headless")
            ),
            ("short", None, "wrong total length"),
            ("unframed", None, "broken chunks"),
            ("forged", None, "wrong digest"),
            ("cut", None, "cut off"),
        ],
    )


def test_large_record_is_decoded_with_bounded_memory():
    segment_size, segment_count = 1 << 20, 200
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n%x\r\n" % (
        segment_size * segment_count
    )
    tail = b"\r\n0\r\n\r\n"

    def iter_segments():
        yield 1, None, head
        yield from (
            (number, None, bytes(segment_size))
            for number in range(2, segment_count + 2)
        )
        yield segment_count + 2, len(head) + segment_size * segment_count + len(
            tail
        ), tail

    tracemalloc.start()
    decoded_size = sum(
        map(
            len,
            iter_payload_chunks(
                HTTP_RECORD_HEADERS, reassemble_segments(iter_segments())
            ),
        )
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        decoded_size == segment_size * segment_count and peak_memory < 5 * segment_size
    )


def test_oversized_payload_reports_full_length_and_digest(spark, tmp_path):
    payload = generate_text(1, 2000).encode()
    round_trip_archives(
        spark,
        tmp_path,
        [(1, "", payload.decode()), (2, "", payload.decode())],
        segment_bytes=500,
    )
    records_df = read_archives(
        spark, str(tmp_path / "archives"), max_payload_bytes=1000
    )
    assert records_df.filter("payload IS NOT NULL").isEmpty()
    length_and_digest = len(payload), sha1(payload)
    expected = [
        (1, *length_and_digest, "response", None, "too large for a row"),
        (2, *length_and_digest, "revisit", 1, None),
    ]
    assert_rows(build_page_index(records_df), expected)


def test_segments_without_origin_id_are_not_reassembled(spark, tmp_path):
    orphan_segments = [
        encode_segment(None, 1, b"a"),
        encode_segment(None, 2, b"b", 2),
        encode_segment("", 2, b"c", 2),
    ]
    (tmp_path / "nameless.warc.gz").write_bytes(
        gzip.compress(b"".join(orphan_segments))
    )
    assert (
        collect_rows(read_archives(spark, str(tmp_path)), "payload", "fault")
        == [(None, "no origin")] * 3
    )


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (
            b"HTTP/1.1 200 OK\r\nTransfer-Encoding:\r\n chunked\r\n\r\n2\r\nab\r\n0\r\n\r\n",
            b"ab",
        ),
        (b"HTTP/1.1 200 OK\nTransfer-Encoding: chunked\n\n2\r\nab\r\n0\r\n\r\n", b"ab"),
        (b"HTTP/1.0 200 OK\nServer: old\n\na\r\n\r\nb", b"a\r\n\r\nb"),
        (b"HTTP/1.1 204 No Content\r\n", b""),
    ],
)
def test_parses_legacy_http_headers(message, payload):
    assert (
        b"".join(iter_payload_chunks(HTTP_RECORD_HEADERS, BytesIO(message))) == payload
    )


@pytest.mark.parametrize(
    "body",
    [b"", b"3\r\nab\r\n0\r\n\r\n", b"2\r\nab\r\n", b"-2\r\nab\r\n0\r\n\r\n", b"x\r\n"],
)
def test_malformed_chunked_encoding_raises(body):
    with pytest.raises(CorruptRecordError, match="broken chunks"):
        list(decode_chunked(BytesIO(body)))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert build_page_index(round_trip_archives(spark, tmp_path, [])).isEmpty()
