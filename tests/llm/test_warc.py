"""Tests for reading and writing WARC archives. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
from datetime import datetime

import pytest

from tapeline.llm import warc_format
from tapeline.llm.warc import read_warc, resolve_revisits, write_warc
from tests.llm.texts import generate_prose
from tests.rows import values

FETCHED_AT = datetime(2025, 1, 1)
PAGE_SCHEMA = "page_id long, url string, html string, payload string, record_id long"


def archive(spark, output_dir, pages, **options):
    rows = [(*page, "clashes", 0) for page in pages]
    write_warc(
        spark.createDataFrame(rows, PAGE_SCHEMA).repartition(2),
        str(output_dir),
        FETCHED_AT,
        **options,
    )
    return read_warc(spark, str(output_dir))


def make_segments(record_id, payload=b"0123456789" * 20):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2025-01-01T00:00:00Z",
        "WARC-Target-URI": "http://example.com/",
        "Content-Type": "application/http;msgtype=response",
    }
    return list(
        warc_format.format_segments(
            headers, warc_format.format_response(payload, 7), 40
        )
    )


def test_reassembles_payloads_from_segments_across_files(spark, tmp_path):
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n0\r\n\r\n"
    htmls = [None, "é漢\U0001f600" * 40, warc_like_text, generate_prose(1, 3_000)]
    pages = [
        (n, "http://example.com/a b\r\nInjected: 1", html)
        for n, html in enumerate(htmls)
    ]
    output_dir = tmp_path / "with space"
    records_df = archive(
        spark, output_dir, pages, segment_bytes=50, chunk_bytes=7, file_bytes=9_000
    )
    assert len(list(output_dir.glob("*.warc.gz"))) > 10

    for record, html in zip(
        records_df.orderBy("page_id").collect(), htmls, strict=True
    ):
        digest = base64.b32encode(hashlib.sha1(record.payload).digest()).decode()
        assert (record.payload, record.fault) == ((html or "").encode(), None)
        assert record.headers["warc-payload-digest"] == f"sha1:{digest}"
        assert record.n_segments > 1 and "injected" not in record.headers


@pytest.mark.parametrize(("least_bytes", "empty_refers_to"), [(0, 6), (1, None)])
def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, as_if_huge, least_bytes, empty_refers_to
):
    pages = [(n, None, "same" * 50) for n in (1, 1, 9, 9, 3, None)] + [
        (5, "", None),
        (6, "u", ""),
    ]
    records_df = archive(
        spark, tmp_path, pages, least_revisit_bytes=least_bytes, segment_bytes=100
    )
    resolved_df = resolve_revisits(records_df, ["page_id"])
    assert values(
        resolved_df.selectExpr("page_id", "original.page_id AS response")
    ) == [
        *[(None, None), (1, 9), (1, 9), (3, 9)],
        *[(5, empty_refers_to), (6, None), (9, None), (9, None)],
    ]


def test_reports_corrupt_records_without_affecting_valid_records(spark, tmp_path):
    wrong_total = make_segments("wrong total")
    wrong_total[-1] = wrong_total[-1].replace(b"Total-Length: ", b"Total-Length: 1")
    segments = [
        *reversed(make_segments("sound")),
        make_segments("sound")[2],
        *make_segments("no first")[1:],
        *make_segments("no last")[:-1],
        *make_segments("no middle")[:3] + make_segments("no middle")[4:],
        *wrong_total,
        *make_segments("conflict") + make_segments("conflict", b"x" * 200)[3:4],
        *(
            record.replace(b"7\r\n0", b"9\r\n0")
            for record in make_segments("bad chunk")
        ),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(segments[::2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, segments[1::2])))
    assert values(read_warc(spark, str(tmp_path)), "record_id", "fault", "payload") == [
        ("bad chunk", "bad_http_framing", None),
        ("conflict", "conflicting_segments", None),
        ("no first", "missing_segment", None),
        ("no last", "missing_segment", None),
        ("no middle", "missing_segment", None),
        ("sound", None, b"0123456789" * 20),
        ("wrong total", "wrong_total_length", None),
    ]


@pytest.mark.parametrize(
    ("name", "pack"), [("cut.warc", bytes), ("cut.warc.gz", gzip.compress)]
)
def test_truncated_file_returns_complete_records_and_fault(spark, tmp_path, name, pack):
    record = pack(
        warc_format.format_record(
            {"WARC-Type": "resource"}, generate_prose(2, 50).encode()
        )
    )
    (tmp_path / name).write_bytes(record + record[:-30])
    assert values(read_warc(spark, str(tmp_path)), "fault") == [None, "bad_archive"]


def test_skips_chunk_extensions_and_trailers_and_preserves_unchunked_bodies():
    headers = b"HTTP/1.1 200 OK\r\nTRANSFER-ENCODING: Chunked\r\n\r\n"
    body = b"A;name=value\r\n0123456789\r\n2\n\r\n\n000\r\nExpires: never\r\n\r\n"
    assert warc_format.extract_http_payload(headers + body) == b"0123456789\r\n"
    assert warc_format.extract_http_payload(b"HTTP/1.0 200 OK\r\n\r\n" + body) == body
    for malformed_body in (
        b"5\r\nab",
        b"2\r\nab\r\n",
        b"-2\r\nab\r\n0\r\n\r\n",
        b"f" * 40 + b"\r\n",
    ):
        with pytest.raises(warc_format.FramingError):
            warc_format.extract_http_payload(headers + malformed_body)


def test_empty_input_writes_no_records_and_overwrite_is_rejected(spark, tmp_path):
    assert archive(spark, tmp_path, []).isEmpty()
    with pytest.raises(FileExistsError):
        archive(spark, tmp_path, [])
