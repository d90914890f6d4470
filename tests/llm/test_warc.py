import gzip
import hashlib
import io
from collections import Counter

import pytest

from tests.llm.support import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_row_multiset
from tillstream.llm import warc, warc_records

PAGES_SCHEMA = "page_id long, url string, html string"


def test_pages_round_trip_with_large_duplicates_as_revisits(spark, tmp_path):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    large_html = generate_text(1, 600_000)
    embedded_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
    rows = [
        (n, f"http://a.example/{n}", html)
        for n, html in enumerate(
            [
                at_threshold,
                at_threshold,
                below_threshold,
                below_threshold,
                None,
                "",
                large_html,
                embedded_header,
            ]
        )
    ]
    rows += [
        (9, None, at_threshold),
        (9, None, at_threshold),
        (None, "http://a.example/x y\r\nz: é", at_threshold),
    ]
    warc.write_archives(
        with_conflicting_columns(
            create_documents_df(spark, rows, PAGES_SCHEMA), "payload", "original"
        ),
        str(tmp_path / "a b"),
    )
    records = warc.read_archives(spark, str(tmp_path / "a b")).collect()

    def expected_record(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        stored_fields = (
            ("revisit", 9, None)
            if html == at_threshold and page_id != 9
            else ("response", None, payload)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *stored_fields

    actual = Counter(
        (
            r.page_id,
            r.payload_bytes,
            r.payload_digest,
            r.record_type,
            r.refers_to,
            r.payload,
        )
        for r in records
    )
    assert actual == Counter(
        expected_record(page_id, html) for page_id, _, html in rows
    )
    assert {
        "about:blank",
        "http://a.example/3",
        "http://a.example/x%20y%0D%0Az:%20é",
    } <= {r.url for r in records}


def test_archives_roll_over_and_store_one_gzip_member_per_record(spark, tmp_path):
    rows = [(n, "http://a.example/", generate_text(n, 200)) for n in range(60)]
    counts_by_archive = dict(
        warc.write_archives(
            create_documents_df(spark, rows, PAGES_SCHEMA),
            str(tmp_path),
            archive_bytes=5000,
        ).collect()
    )
    assert sum(counts_by_archive.values()) == 60 and 6 < len(counts_by_archive) < 20
    assert {path.name for path in tmp_path.iterdir()} == set(counts_by_archive)
    (tmp_path / ".left-by-a-lost-task.warc.gz").write_bytes(
        (tmp_path / min(counts_by_archive)).read_bytes()
    )
    records = warc.read_archives(spark, str(tmp_path)).collect()
    assert len(records) == 60
    for record in records:
        decompressed = gzip.decompress(
            (tmp_path / record.archive.rpartition("/")[2]).read_bytes()[record.offset :]
        )
        assert decompressed.startswith(
            f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {record.record_id}".encode()
        )


def test_parses_gzip_members_across_read_boundaries(monkeypatch):
    contents = [b"first", b"", b"third" * 50]
    for read_bytes in range(1, 60):
        monkeypatch.setattr(warc_records, "_READ_BYTES", read_bytes)
        stream = io.BytesIO(b"".join(map(gzip.compress, contents)))
        assert [
            content for _, content in warc_records.iter_gzip_members(stream)
        ] == contents


def test_corrupt_records_raise_in_strict_mode_and_are_reported_otherwise(
    spark, tmp_path
):
    # Synthetic records, deliberately corrupted for this test.
    valid_member = warc_records.build_gzip_member(
        {"WARC-Payload-Digest": f"sha256:{hashlib.sha256(b'abc').hexdigest()}"}, b"abc"
    )
    edits = [
        (b"\nabc", b"\nabd"),
        (b"Length: 3", b"Length: 2"),
        (b"sha256:b", b"sha256:c"),
        (b"WARC/", b"HTTP/"),
    ]
    corrupt_members = [
        gzip.compress(gzip.decompress(valid_member).replace(*edit)) for edit in edits
    ]
    (tmp_path / "damaged.warc.gz").write_bytes(
        b"".join([*corrupt_members, valid_member, valid_member[:-5]])
    )
    assert [
        row.error
        for row in warc.read_archives(spark, str(tmp_path), strict=False).collect()
    ] == [
        "warc-block-digest does not match",
        "the record does not end at its Content-Length",
        "warc-payload-digest does not match",
        "no WARC header with a Content-Length",
        None,
        "the gzip member is cut off or corrupt",
    ]
    with pytest.raises(Exception, match="damaged.warc.gz at byte 0"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    assert not to_row_multiset(
        warc.write_archives(
            create_documents_df(spark, [], PAGES_SCHEMA), str(tmp_path / "none")
        )
    )
    assert not to_row_multiset(warc.read_archives(spark, str(tmp_path / "none")))
