"""Tests for writing and reading WARC archives. The corrupt archives are synthetic."""

import gzip
import random

import pytest

from flightstate.llm import frames, queries, warc, warc_format
from tests.llm.support import prose, run_sql, table, with_conflicting_columns
from tests.support import START, assert_same_rows, collect_tuples

CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def pages(spark, rows):
    return table(spark, "page_id bigint, url string, html string", rows)


def test_decodes_chunked_body_with_extensions_and_trailers():
    assert warc_format.extract_response_payload(
        CHUNKED_RESPONSE_HEADERS
        + b"A;x=1\r\n0\r\n\r\n56789\r\n1\r\n!\r\n0\r\nX: y\r\n\r\n"
    ) == (b"0\r\n\r\n56789!")
    assert (
        warc_format.extract_response_payload(b"HTTP/1.0 200 OK\n\n5\r\nplain")
        == b"5\r\nplain"
    )


@pytest.mark.parametrize(
    "body",
    [b"", b"5\r\nabc", b"2\r\nabc\r\n0\r\n\r\n", b"xyz\r\n", b"f" * 40 + b"\r\n"],
)
def test_malformed_chunks_raise_framing_error(body):
    with pytest.raises(warc_format.FramingError):
        warc_format.extract_response_payload(CHUNKED_RESPONSE_HEADERS + body)


def test_sample_round_trip_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.archive_round_trip(spark, data_dir),
        run_sql(queries.ARCHIVE_ROUND_TRIP_SQL, data_dir),
    )


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_round_trip_preserves_edge_case_pages(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    long_text = prose(100_000)
    warc_like_text = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n0\r\n"
    rows = [
        (3, "http://a/", long_text),
        (-2, "http://b/ x\r\nEvil: 1", long_text),
        (None, "http://c/", long_text),
        (4, None, None),
    ]
    rows += [
        (5, "", ""),
        (6, "http://é/", warc_like_text),
        (6, "http://é/", warc_like_text),
    ]
    archive_dir = str(tmp_path / "odd [name]")
    pages_df = with_conflicting_columns(
        pages(spark, rows), "payload content name"
    ).repartition(3)
    warc.write_archives(
        pages_df, archive_dir, START, segment_bytes=1001, min_revisit_bytes=1
    )
    captures_df = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir), ["page_id"]
    )
    assert collect_tuples(
        captures_df, "page_id", "url", "record_type", "original_page_id", "payload"
    ) == [
        (None, "http://c/", "revisit", -2, b""),
        (-2, "http://b/%20x%0D%0AEvil:%201", "response", None, long_text.encode()),
        (3, "http://a/", "revisit", -2, b""),
        (4, "about:blank", "response", None, b""),
        (5, "about:blank", "response", None, b""),
        *[(6, "http://é/", "response", None, warc_like_text.encode())] * 2,
    ]
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    )
    assert archive_bytes.count(b"WARC-Type: continuation") > 500
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, archive_dir, START)


def test_reassembles_segments_across_files_and_reports_each_error_status(
    spark, tmp_path
):
    payload = bytes(range(256))

    def make_segments(
        page_id,
        block=warc_format.build_chunked_response(payload),
        digest=warc_format.payload_digest(payload),
    ):
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": f"<urn:{page_id}>",
            "Page-ID": page_id,
        }
        headers |= {
            "WARC-Date": "2026-01-05T00:00:00Z",
            "WARC-Target-URI": "x",
            "WARC-Payload-Digest": f"sha1:{digest}",
        }
        return list(warc_format.serialize_records(headers, block, 100))

    segments = (
        make_segments(1)
        + make_segments(2) * 2
        + make_segments(3)[:-1]
        + make_segments(4)[::3]
        + make_segments(5)[1:]
    )
    segments += [
        segment.replace(b"Total-Length: 3", b"Total-Length: 4")
        for segment in make_segments(6)
    ]
    segments += [
        *make_segments(7),
        make_segments(7)[1].replace(b"ABC", b"XYZ"),
        *make_segments(8, digest="A" * 32),
    ]
    segments += make_segments(9, CHUNKED_RESPONSE_HEADERS + b"FFF\r\n" + payload)
    random.Random(1).shuffle(segments)
    (tmp_path / "a.warc").write_bytes(b"stray line\n" + b"".join(segments[::2]))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [*segments[1::2], make_segments(10)[0]]))[:-60]
    )
    assert collect_tuples(
        warc.read_archives(spark, str(tmp_path)), "record_id", "status", "payload"
    ) == [
        (None, "damaged_archive", None),
        ("<urn:1>", "ok", payload),
        ("<urn:2>", "ok", payload),
        *((f"<urn:{page_id}>", "missing_segment", None) for page_id in (3, 4, 5)),
        ("<urn:6>", "wrong_length", None),
        ("<urn:7>", "conflicting_segments", None),
        ("<urn:8>", "wrong_digest", None),
        ("<urn:9>", "bad_framing", None),
    ]
