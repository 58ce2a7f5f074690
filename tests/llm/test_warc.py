"""Test reading WARC archives by index and sequentially, as a third-party reader would. The pages are synthetic."""

import base64
import gzip
import hashlib
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException

from tallyhouse.llm import warc
from tests.frames import to_multiset
from tests.llm.corpus import documents, prose

COLUMNS = "page_id long, url string, html string"
RECORD_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
LONG_TEXT = prose(1, 100_000)
PAGES = [
    (1, "https://example.com/1", "<p>same</p>"),
    (5, "https://example.com/5", "<p>same</p>"),
    (5, "https://example.com/5", "<p>same</p>"),
    (None, "https://example.com/none", "<p>same</p>"),
    (2, None, None),
    (3, "https://example.com/a b\r\nWARC-Type: forged", ""),
    (4, "https://example.com/é", RECORD_LIKE_PAYLOAD),
    (6, "https://example.com/long", LONG_TEXT),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("with space%")
    captured_at = datetime(2024, 1, 2, tzinfo=timezone.utc)
    warc.write_archive(
        documents(spark, PAGES, COLUMNS),
        str(archive_dir),
        captured_at=captured_at,
        file_bytes=1000,
    )
    return archive_dir


def records(spark, archive_dir, condition="true"):
    return warc.read_records(
        warc.read_index(spark, str(archive_dir)).filter(condition), str(archive_dir)
    )


def test_payloads_round_trip_and_duplicates_refer_to_max_page_id(spark, archive):
    assert to_multiset(
        records(spark, archive).select("page_id", "record_type", "refers_to", "payload")
    ) == to_multiset(
        [
            (1, "revisit", 5, None),
            (None, "revisit", 5, None),
            *[(5, "response", None, b"<p>same</p>")] * 2,
        ]
        + [(2, "revisit", 3, None), (3, "response", None, b"")]
        + [
            (4, "response", None, RECORD_LIKE_PAYLOAD.encode()),
            (6, "response", None, LONG_TEXT.encode()),
        ]
    )


def test_sizes_and_digests_match_full_payload(spark, archive):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    actual_df = warc.with_payload_sizes(records(spark, archive)).select(
        "page_id", "payload_bytes", "payload_digest"
    )
    assert to_multiset(actual_df) == to_multiset(
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        for page_id, payload in payloads
    )


def test_files_can_be_read_sequentially_without_index(archive):
    record_headers = []
    files = list(archive.glob("records/*.warc.gz"))
    for path in files:
        with gzip.open(path) as file:
            while version := file.readline():
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(file.readline, b"\r\n")
                )
                file.read(int(headers["Content-Length"]))
                assert (version, file.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                assert headers["WARC-Date"] == "2024-01-02T00:00:00Z"
                record_headers.append(headers)
    assert len(record_headers) == len(PAGES) + len(files) and len(files) > 1
    response_ids = {
        record["WARC-Record-ID"]
        for record in record_headers
        if record["WARC-Type"] == "response"
    }
    assert {
        record["WARC-Refers-To"]
        for record in record_headers
        if record["WARC-Type"] == "revisit"
    } < response_ids
    target_uris = {record.get("WARC-Target-URI") for record in record_headers}
    assert {
        "about:blank",
        "https://example.com/a%20b%0D%0AWARC-Type:%20forged",
    } < target_uris


def test_decodes_only_selected_records_and_keeps_small_duplicates_as_responses(
    spark, tmp_path
):
    warc.write_archive(
        documents(spark, PAGES[:2], COLUMNS), str(tmp_path), min_revisit_bytes=12
    )
    entry = warc.read_index(spark, str(tmp_path)).filter("page_id = 1").first()
    with (tmp_path / entry.file).open("r+b") as file:
        file.seek(entry.offset + entry.length // 2)
        file.write(b"damage")
    assert to_multiset(
        records(spark, tmp_path, "url LIKE '%/5'").select("page_id")
    ) == to_multiset([(5,)])
    assert entry.record_type == "response"
    with pytest.raises(PySparkException, match="CorruptDataError"):
        records(spark, tmp_path).collect()


def make_third_party_record(record_type, uri, block, *headers):
    """Build a gzipped WARC 1.0 record with mixed-case header names, as a third-party crawler might write."""
    fields = [
        f"WARC-Type: {record_type}",
        f"warc-record-id:<urn:test:{record_type}:{uri}>",
        f"WARC-Target-URI: {uri}",
    ]
    header_text = "\r\n".join(
        ["WARC/1.0", *fields, *headers, f"Content-Length: {len(block)}"]
    )
    return gzip.compress(header_text.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_scanned_index_matches_written_index(spark, archive):
    columns = (
        "regexp_extract(file, '[^/]+$', 0)",
        "offset",
        "length",
        "payload_digest",
        "record_type",
        "page_id",
    )
    scanned_df = warc.index_files(spark, f"{archive}/records")
    written_df = warc.read_index(spark, str(archive))
    assert to_multiset(scanned_df.selectExpr(*columns)) == to_multiset(
        written_df.selectExpr(*columns)
    )


def test_third_party_files_are_indexed_and_read_by_byte_range(spark, tmp_path):
    digest = f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(b'hi').digest()).decode()}"
    chunks = b"2\r\nhi\r\n0\r\n\r\n"
    gzip_members = [
        make_third_party_record(
            "request", "http://a.example", b"GET / HTTP/1.1\r\n\r\n"
        ),
        make_third_party_record(
            "response",
            "http://a.example",
            b"HTTP/1.1 200 OK\r\n\r\n\xff" + LONG_TEXT.encode(),
        ),
        make_third_party_record(
            "response",
            "http://b.example",
            b"HTTP/1.1 200\r\nTransfer-Encoding: chunked\r\n\r\n" + chunks,
            digest,
        ),
        make_third_party_record("revisit", "http://c.example", b"", digest),
    ]
    assert warc.index_files(spark, str(tmp_path)).isEmpty()
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(gzip_members))
    (tmp_path / "empty.warc.gz").touch()
    (tmp_path / "notes.txt").write_text("no archive")

    actual_df = warc.read_records(warc.index_files(spark, str(tmp_path)), str(tmp_path))

    assert to_multiset(actual_df.select("url", "payload")) == to_multiset(
        [
            ("http://a.example", b"\xff" + LONG_TEXT.encode()),
            ("http://b.example", chunks),
            ("http://c.example", None),
        ]
    )


@pytest.mark.parametrize(
    "content",
    [
        make_third_party_record("response", "http://a.example", b"\r\n\r\npage")[:-3],
        make_third_party_record(
            "response",
            "http://a.example",
            b"\r\n\r\npage",
            f"WARC-Payload-Digest: sha1:{'A' * 32}",
        ),
        b"not compressed",
    ],
    ids=["cut off", "wrong digest", "no gzip"],
)
def test_corruption_error_includes_file_name(spark, tmp_path, content):
    # The corruption is synthetic.
    (tmp_path / "damaged.warc.gz").write_bytes(content)
    with pytest.raises(PySparkException, match="CorruptDataError: damaged.warc.gz"):
        warc.index_files(spark, str(tmp_path)).collect()


def test_nearby_spans_are_coalesced_up_to_max_read_size():
    spans = [(0, 10), (10, 10), (25, 10), (50, 10), (60, 45), (105, 500), (605, 1)]
    span_groups = warc.coalesce_spans(spans, max_gap_bytes=5, max_read_bytes=50)
    assert list(span_groups) == [spans[:3], *([span] for span in spans[3:])]


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    warc.write_archive(documents(spark, [], COLUMNS), str(tmp_path))
    assert warc.with_payload_sizes(records(spark, tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_archive(documents(spark, PAGES, COLUMNS), str(tmp_path))
