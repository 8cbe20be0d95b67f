"""WARC round-trip tests. The corrupt archives are synthetic."""

import gzip
from hashlib import sha256
from io import BytesIO

import pytest

from indicator_mart.llm import jobs, jobs_sql
from indicator_mart.llm.warc import (
    ArchiveLayout,
    list_archive_files,
    index_archives,
    read_archives,
    write_archives,
)
from indicator_mart.llm.warc_records import (
    encode_record,
    extract_http_payload,
    build_http_response,
    parse_records,
    split_into_segments,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import pages, generate_text, table


def test_archive_index_matches_sql_on_sample_data(spark, sample_dir):
    index = jobs.archive_pages(spark, sample_dir)
    assert index.filter("error IS NOT NULL").isEmpty()
    actual = index.drop("n_segments", "error")
    assert assert_matches_sql(actual, jobs_sql.ARCHIVED_PAYLOADS, sample_dir) > 0


@pytest.mark.usefixtures("large_cluster")
def test_edge_case_pages_round_trip_with_segmentation_chunking_and_file_rollover(
    spark, tmp_path
):
    duplicate_html = "é" * 50
    adversarial_html = (
        "WARC/1.1\r\n\r\n0\r\n\r\nTransfer-Encoding: chunked\r\n\0😀" * 40
    )
    rows = [
        *[
            (None, "u", duplicate_html),
            (1, None, None),
            (2, "http://a/\r\nx: y", ""),
            (3, "u", adversarial_html),
        ],
        *[
            (4, "u", "x" * 99),
            (4, "u", "x" * 99),
            (5, "u", "x" * 99),
            (6, "u", generate_text(1, 200_000)),
        ],
        *[(page_id, "u", duplicate_html) for page_id in range(7, 60)],
    ]
    layout = ArchiveLayout(file_bytes=40_000, segment_bytes=1000, chunk_bytes=77)
    write_archives(pages(spark, rows), str(tmp_path), layout)
    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(
        next(tmp_path.glob("*.gz")).read_bytes()
    )
    files = list_archive_files(spark, str(tmp_path))
    assert files.count() > 10

    responses = read_archives(files).filter("record_type = 'response'")
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    assert collect_sorted_rows(responses, "page_id", "payload") == payloads[1:9]
    assert collect_sorted_rows(responses.filter("page_id < 3"), "url") == [
        ("about:blank",),
        ("http://a/%0D%0Ax:%20y",),
    ]
    index = index_archives(files)
    assert collect_sorted_rows(
        index, "page_id", "payload_bytes", "payload_digest", "refers_to"
    ) == [
        (
            n,
            len(body),
            sha256(body).hexdigest(),
            7 if body == duplicate_html.encode() and n != 7 else None,
        )
        for n, body in payloads
    ]


def test_round_trip_preserves_duplicate_pages_regardless_of_size(spark, tmp_path):
    rows = [(1, "u", "short")] * 3 + [(2, "u", generate_text(2, 1000))] * 3
    files = write_archives(
        pages(spark, rows), str(tmp_path), ArchiveLayout(segment_bytes=1000)
    )
    assert collect_sorted_rows(read_archives(files), "page_id", "payload") == [
        (page_id, html.encode()) for page_id, _, html in rows
    ]


def test_parses_folded_header_fields():
    record = b"WARC/1.1\r\nNote: a\r\n \tb: c\r\n \r\nContent-Length:\r\n\t2\r\n\r\nok\r\n\r\n"
    headers = {"note": "a b: c", "content-length": "2"}
    assert list(parse_records(BytesIO(record))) == [(headers, b"ok")]


def test_reassembles_out_of_order_segments_and_reports_corruption(spark, tmp_path):
    def make_segments(
        record_id: str, block: bytes = build_http_response(b"0123456789" * 9, 16)
    ) -> list:
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            "WARC-Date": "2024-01-01T00:00:00Z",
            "WARC-Target-URI": "http://example.org/",
            "WARC-Payload-Digest": f"sha256:{sha256(b'0123456789' * 9).hexdigest()}",
            "Content-Type": "application/http",
        }
        return list(split_into_segments(headers, block, 18))

    gapped_segments = make_segments("gap")
    truncated_segments = make_segments("short")
    del gapped_segments[3]
    truncated_segments[2] = truncated_segments[2][0], b"cut"
    records = [
        *make_segments("sound")[::-1],
        *make_segments("sound")[2:4],
        *gapped_segments,
        *truncated_segments,
        *make_segments("unfinished")[:-1],
        *make_segments("framing", build_http_response(b"x" * 90, 16)[:-5]),
        *make_segments("altered", build_http_response(b"x" * 90, 16)),
    ]
    encoded = [encode_record(*record) for record in records]
    contents = {
        "a.warc": b"".join(encoded[::2]) + encoded[0][:-9],
        "b.warc.gz": gzip.compress(b"".join(encoded[1::2])),
        "c.warc.gz": gzip.compress(encoded[0])[:30],
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    locations = [(f"{tmp_path}/{name}",) for name in [*contents, "gone"]]
    files = table(spark, "location string", locations)
    actual = collect_sorted_rows(read_archives(files), "record_id", "error", "payload")
    assert [row[0] for row in actual[:3]] == [None] * 3
    assert actual[3:] == [
        ("altered", "the payload does not match its digest", None),
        ("framing", "the transfer framing is broken", None),
        ("gap", "segments are missing or in conflict", None),
        ("short", "the segments do not add up to the total length", None),
        ("sound", None, b"0123456789" * 9),
        ("unfinished", "the last segment is missing", None),
    ]


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (
            b"A;name=value\r\n0123456789\r\n1 \r\n!\r\n0\r\nTrailer: x\r\n\r\n",
            b"0123456789!",
        ),
        (b"0\r\n\r\n", b""),
        (b"5\r\nabc\r\n0\r\n\r\n", None),
        (b"-1\r\n\r\n", None),
    ],
)
def test_decodes_chunked_transfer_encoding(body, payload):
    assert (
        extract_http_payload(
            b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n" + body
        )
        == payload
    )
