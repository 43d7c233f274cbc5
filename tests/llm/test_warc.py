import gzip
import hashlib
from datetime import UTC, datetime

import pytest

from candlewick.llm.page_archive import read_pages, write_pages
from candlewick.llm.warc import assemble_captures, read_records
from tests.comparison import assert_rows_equal
from tests.llm.corpora import make_df, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2026, 1, 1, 12, tzinfo=UTC)


def record(kind, name, *concurrent_to, block=b"", media_type="text/plain"):
    """Build a synthetic WARC record as bytes."""
    lines = ["WARC/1.0", f"warc-type: {kind}", f"WARC-Record-ID:\r\n <{name}>"]
    lines += [f"WARC-Concurrent-To: <{related_id}>" for related_id in concurrent_to]
    lines += [f"Content-Type: {media_type}", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html, small_html = "é" * 50, "s" * 99
    # Synthetic page content and a URL that mimic WARC syntax.
    warc_like_html = record("response", "inner", block=b"x").decode() * 3
    pages = {
        (5, "http://a.example/", large_html): ("revisit", 3),
        (3, None, large_html): ("response", None),
        (None, "", large_html): ("revisit", 3),
        (6, "http://a.example/x y\r\nWARC-Type: request", small_html): (
            "response",
            None,
        ),
        (7, "http://b.example/?q#top", small_html): ("response", None),
        (8, "http://c.example", None): ("response", None),
        (8, "http://d.example", warc_like_html): ("response", None),
        (9, "http://e.example", "<p>\x00long</p>\r\n\r\n" * 300_000): (
            "response",
            None,
        ),
    }
    pages_df = make_df(spark, [*pages, (3, None, large_html)], PAGES_SCHEMA)
    output_dir = str(tmp_path / "crawl one")
    assert (
        write_pages(
            with_conflicting_columns(pages_df, "digest", "original", "record"),
            output_dir,
            NOON,
        )
        == 27
    )
    expected = []
    for (page_id, url, html), stored_as in pages.items():
        payload = (html or "").encode()
        digest = hashlib.sha256(payload).hexdigest()
        expected.append((page_id, url, html or "", len(payload), digest, *stored_as))
    assert_rows_equal(read_pages(spark, output_dir), expected)
    requests_df = read_records(spark, output_dir).filter(
        "target_uri LIKE '%top' AND record_type = 'request'"
    )
    assert requests_df.first().http_head == "GET /?q HTTP/1.1\r\nHost: b.example"
    with pytest.raises(FileExistsError):
        write_pages(pages_df, output_dir, NOON)


def test_empty_input(spark, tmp_path):
    output_dir = str(tmp_path / "crawl")
    assert write_pages(make_df(spark, [], PAGES_SCHEMA), output_dir, NOON) == 0
    assert read_pages(spark, output_dir).isEmpty()


def test_records_are_joined_in_either_direction_and_across_files(spark, tmp_path):
    http_kwargs = {
        "block": b"HTTP/1.1 200 OK\r\n\r\nbody",
        "media_type": "application/http",
    }
    first_file_records = [
        record("warcinfo", "info"),
        record("response", "a", **http_kwargs),
        record("response", "b", "b-request"),
        record("revisit", "c", "c-request"),
        record("request", "lost-request", "lost"),
        record("response", "crowded"),
    ]
    second_file_records = [
        record("request", "a-request", "a"),
        record("request", "a-request", "a"),
        record("metadata", "a-direct", "a", "a-request"),
        record("request", "b-request"),
        record("metadata", "b-indirect", "b-request"),
        record("request", "c-request", "c"),
        record("metadata", "lost-note", "lost"),
        *(record("metadata", f"note-{i}", "crowded") for i in range(200)),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_file_records))
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_file_records))
    )
    captures = assemble_captures(
        read_records(spark, str(tmp_path)), records_per_row=20
    ).collect()

    def get_record_ids(records):
        return [warc_record.record_id.strip("<>") for warc_record in records]

    assert {
        row.capture_id: (
            row.response and row.response.payload,
            get_record_ids(row.requests + row.metadata),
        )
        for row in captures
        if row.capture_id != "<crowded>"
    } == {
        "<a>": (b"body", ["a-request", "a-direct"]),
        "<b>": (b"", ["b-request", "b-indirect"]),
        "<c>": (b"", ["c-request"]),
        "<lost>": (None, ["lost-request", "lost-note"]),
    }
    parts = [row for row in captures if row.capture_id == "<crowded>"]
    assert sum(len(row.metadata) for row in parts) == 200
    assert max(len(row.metadata) for row in parts) < 40
    assert [row.part for row in parts if row.response] == [0]


def test_corrupt_records_are_reported_without_aborting_the_read(spark, tmp_path):
    # These archives are deliberately corrupted for the test.
    valid_record = record("response", "good", block=b"x" * 50)
    invalid_length_record = record("response", "bad").replace(
        b"Length: 0", b"Length: ?"
    )
    (tmp_path / "header.warc").write_bytes(invalid_length_record + valid_record)
    (tmp_path / "short.warc").write_bytes(valid_record[:-20])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
    )
    (tmp_path / "junk.warc.gz").write_bytes(b"not compressed")
    result_df = read_records(spark, str(tmp_path)).selectExpr(
        "substring_index(archive, '/', -1)", "position", "error IS NULL"
    )
    assert_rows_equal(
        result_df,
        [
            ("header.warc", 0, False),
            ("header.warc", 1, True),
            ("short.warc", 0, False),
            ("cut.warc.gz", 0, True),
            ("cut.warc.gz", 1, False),
            ("junk.warc.gz", 0, False),
        ],
    )
