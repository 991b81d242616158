import gzip
import hashlib
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows
from tests.llm.helpers import create_df, run_duckdb_query
from threatlens.llm import queries, statements
from threatlens.llm.warc import payload_index, read_warc, write_warc
from threatlens.llm.warc_format import (
    format_record,
    encode_chunked,
    http_payload,
    parse_records,
)
from threatlens.session import session_settings

PAGE_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"

# Synthetic page body that mimics WARC record and HTTP chunk boundaries.
EDGE_CASE_BODY = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n\0字" * 20


def make_segment_record(origin_id, segment_number, block, total_length=None):
    headers = {"WARC-Type": "resource", "WARC-Record-ID": origin_id}
    if segment_number > 1:
        headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id}{segment_number}",
            "WARC-Segment-Origin-ID": origin_id,
        }
    return format_record(
        headers
        | {
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": total_length,
        },
        block,
    )


@given(payload=st.binary(), chunk_bytes=st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert (
        http_payload(CHUNKED_RESPONSE_HEADER + encode_chunked(payload, chunk_bytes))
        == payload
    )


@pytest.mark.parametrize(
    "response, payload",
    [
        (
            CHUNKED_RESPONSE_HEADER
            + b"A;note=x\r\n0123456789\r\n1\r\n!\r\n0\r\nExpires: never\r\n\r\n",
            b"0123456789!",
        ),
        (b"HTTP/1.0 200 OK\n\n5\r\nplain", b"5\r\nplain"),
        (CHUNKED_RESPONSE_HEADER + b"5\r\nabc\r\n0\r\n\r\n", None),
        (CHUNKED_RESPONSE_HEADER + b"3\r\nabc\r\n", None),
        (b"HTTP/1.1 200 OK", None),
    ],
)
def test_http_payload_handles_framing_edge_cases(response, payload):
    assert http_payload(response) == payload


def test_edge_case_pages_round_trip_when_segmented_across_files(spark, tmp_path):
    values = [
        (1, None, EDGE_CASE_BODY),
        (1, None, EDGE_CASE_BODY),
        (None, "a\r\nb", EDGE_CASE_BODY),
        (2, "b", None),
        (3, "c", ""),
    ]
    values += [
        (4, "d", "x" * 99),
        (5, "e", "x" * 99),
        (7, "f", "é" * 50),
        (6, "g", "é" * 50),
    ]
    pages_df = create_df(spark, values, PAGE_SCHEMA).withColumns(
        dict.fromkeys(["digest", "payload"], F.lit("clash"))
    )
    write_warc(
        pages_df,
        str(tmp_path / "out"),
        segment_bytes=101,
        chunk_bytes=7,
        records_per_file=5,
    )

    records_df = read_warc(spark, str(tmp_path / "out"))
    assert (
        rows(records_df.filter("page_id = 1"), "payload")
        == [(EDGE_CASE_BODY.encode(),)] * 2
    )
    original_page_ids = {None: 1, 7: 6}
    expected = [
        (
            page_id,
            len(data),
            hashlib.sha256(data).hexdigest(),
            original_page_ids.get(page_id),
            None,
        )
        for page_id, data in (
            (page_id, (html or "").encode()) for page_id, _, html in values
        )
    ]
    actual = rows(
        payload_index(records_df),
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "error",
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_writes_one_gzip_member_per_record_regardless_of_size(spark, tmp_path):
    pages_df = create_df(
        spark, [(1, "u", "x" * 2**24), (2, "v", "short")], PAGE_SCHEMA
    ).coalesce(1)
    write_warc(pages_df, str(tmp_path / "out"), segment_bytes=2**25)
    remaining = b"".join(
        file.read_bytes() for file in (tmp_path / "out").glob("part-*")
    )
    members = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [(member[:10], member[-4:]) for member in members if member] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 2


def test_reports_corruption_without_affecting_valid_records(spark, tmp_path):
    # These archives are intentionally corrupt.
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": "framing",
        "Content-Type": "application/http",
    }
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": "lonely",
        "WARC-Refers-To": "elsewhere",
    }
    first = [
        make_segment_record("whole", 3, b"c", 3),
        make_segment_record("whole", 2, b"b"),
    ]
    first += [
        make_segment_record("gap", 1, b"a"),
        make_segment_record("gap", 3, b"c", 2),
        make_segment_record("headless", 2, b"b", 1),
    ]
    second = [
        make_segment_record("whole", 2, b"b"),
        make_segment_record("whole", 1, b"a"),
        make_segment_record("open", 1, b"a"),
    ]
    second += [
        format_record(response_headers, CHUNKED_RESPONSE_HEADER + b"zz"),
        format_record(revisit_headers, b""),
    ]
    third = [
        make_segment_record("short", 1, b"a"),
        make_segment_record("short", 2, b"b", 3),
    ]
    third += [
        make_segment_record("torn", 1, b"a"),
        make_segment_record("torn", 2, b"b", 2),
        make_segment_record("torn", 2, b"B", 2),
    ]
    (tmp_path / "first.warc.gz").write_bytes(b"".join(first))
    (tmp_path / "second.warc").write_bytes(gzip.decompress(b"".join(second)))
    (tmp_path / "third.warc.gz").write_bytes(b"".join(third) + first[0][:30])

    records_df = read_warc(spark, str(tmp_path))
    assert rows(payload_index(records_df), "record_id", "payload_bytes", "error") == [
        ("framing", None, "bad_framing"),
        ("gap", None, "missing_segment"),
        ("headless", None, "missing_segment"),
        ("lonely", None, "missing_response"),
        ("open", None, "missing_segment"),
        ("short", None, "length_mismatch"),
        ("torn", None, "conflicting_segments"),
        ("whole", 3, None),
        (None, None, "damaged_archive"),
    ]


@given(
    blocks=st.lists(st.binary()),
    chunk_bytes=st.integers(1, 40),
    is_gzipped=st.booleans(),
)
def test_parse_records_handles_arbitrary_chunk_boundaries(
    blocks, chunk_bytes, is_gzipped
):
    archive = b"".join(format_record({}, block) for block in blocks)
    archive = archive if is_gzipped else gzip.decompress(archive)
    chunks = (
        chunk
        for offset in range(0, len(archive), chunk_bytes)
        for chunk in (b"", archive[offset : offset + chunk_bytes])
    )
    assert [block for _, block in parse_records(chunks)] == blocks


def test_streams_large_gzip_files_without_whole_file_reads(spark, tmp_path):
    blocks = {
        f"r{n:02}": (EDGE_CASE_BODY.encode() + bytes(range(256)) + b"\r\r\n\n") * n
        for n in range(20)
    }
    members = [
        format_record({"WARC-Type": "resource", "WARC-Record-ID": record_id}, data)
        for record_id, data in blocks.items()
    ]
    # This record's content block is intentionally truncated by one byte.
    truncated_record = gzip.compress(b"WARC/1.1\r\nContent-Length: 3\r\n\r\nab")
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join([*members[:10], make_segment_record("split", 2, b"b\n", 3)])
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join([*members[10:], truncated_record]))
    (tmp_path / "small.warc.gz").write_bytes(make_segment_record("split", 1, b"a"))

    settings = {
        "spark.sql.sources.binaryFile.maxLength": "500",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "77",
    }
    with session_settings(spark, settings):
        actual = rows(
            read_warc(spark, str(tmp_path), max_whole_file_bytes=500),
            "record_id",
            "payload",
            "error",
        )
    intact_records = [(record_id, data, None) for record_id, data in blocks.items()]
    assert actual == [
        *intact_records,
        ("split", b"ab\n", None),
        (None, None, "damaged_archive"),
    ]


def test_corrupt_gzip_in_streamed_file_fails_job(spark, tmp_path):
    # This archive is intentionally truncated.
    (tmp_path / "a.warc.gz").write_bytes(
        format_record({}, b"whole") + format_record({}, EDGE_CASE_BODY.encode())[:40]
    )
    with pytest.raises(Py4JJavaError, match="a.warc.gz"):
        read_warc(spark, str(tmp_path), max_whole_file_bytes=0).collect()


def test_empty_table_round_trips(spark, tmp_path):
    write_warc(create_df(spark, [], PAGE_SCHEMA), str(tmp_path / "out"))
    assert rows(payload_index(read_warc(spark, str(tmp_path / "out")))) == []


def test_warc_round_trip_query_matches_reference_sql(spark, data_dir):
    expected = run_duckdb_query(data_dir, "pages", statements.ARCHIVED_PAYLOADS_SQL)
    assert_same_rows(queries.warc_round_trip(spark, data_dir), expected)
