"""Write web pages to indexed WARC archives, and read selected records through the index.

An archive is a folder with standard ``.warc.gz`` files under ``records`` and a Parquet table ``index``
that stores each record's file, offset, length, URL and payload digest. Readers filter the index first.
The selected records are then sorted by file and offset, and nearby records are fetched in one byte-range read.
Files from a crawler are read the same way, once ``index_files`` has indexed them.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import named
from tallyhouse.llm.frames import (
    as_utf8_bytes,
    as_long_id,
    salt_column,
    with_group_aggregates,
)
from tallyhouse.llm.storage import (
    CorruptDataError,
    create_file,
    make_unique_filename,
    open_file,
)
from tallyhouse.llm.tasks import map_rows
from tallyhouse.llm.warc_format import (
    REVISIT_PROFILE,
    compute_digest,
    build_http_headers,
    extract_http_payload,
    is_transfer_encoded,
    pack_record,
    scan_records,
    get_declared_digest,
    unpack_record,
)
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.shaping import get_shuffle_partitions
from tallyhouse.sources.files import Folder

INDEX_SCHEMA = "file string, offset long, length long, url string, payload_digest string, record_type string, page_id long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, payload_digest string, response_id string, refers_to long, "
    "payload binary"
)

# Control characters and spaces, which would break a header line.
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_DEFAULT_TARGET_URI = "about:blank"
_BYTES_PER_READ_TASK = 32 << 20


class _Capture(NamedTuple):
    """A page to archive. For a duplicate, ``original`` is the page whose record stores the payload."""

    page: dict
    original: dict | None
    fingerprint: bytes
    payload: bytes


def write_archive(
    pages: DataFrame,
    location: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
    compression_level: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row to a new archive. An existing archive is never overwritten.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id, then URL (nulls sort lowest),
    gets a ``response`` record, and the others get ``revisit`` records that refer to it. Rows that match
    on all three columns count as one capture, and each gets a copy of the same record. A null URL is
    written as ``about:blank``, and spaces and control characters are percent-encoded; the index keeps
    the original URLs. Empty input produces an empty index and no WARC files.
    """
    folder = Folder(pages.sparkSession, location)
    if folder.names("index"):
        raise FileExistsError(location)
    archive_uri = folder.uri
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        F.struct(
            as_long_id(id_column).alias("id"),
            named(url_column).cast("string").alias("url"),
        ).alias("page"),
        as_utf8_bytes(html_column).alias("payload"),
    )

    def write_partition(captures: Iterator[tuple]) -> Iterator[tuple]:
        for first in captures:
            name = make_unique_filename("records/pages", ".warc.gz")
            with create_file(archive_uri, name) as file:
                offset = file.write(
                    pack_record(*_build_warcinfo_record(name, date), compression_level)
                )
                for capture in map(_Capture._make, chain([first], captures)):
                    digest = compute_digest(capture.payload)
                    headers, block = _build_record(capture, digest, date)
                    length = file.write(pack_record(headers, block, compression_level))
                    yield name, offset, length, capture.page["url"], digest, headers[
                        "WARC-Type"
                    ], capture.page["id"]
                    offset += length
                    if offset >= file_bytes:
                        break

    index = map_rows(
        _mark_duplicate_payloads(payloads, min_revisit_bytes),
        write_partition,
        INDEX_SCHEMA,
    )
    index.write.mode("append").parquet(f"{folder.location}/index")


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read an archive's index, which can be filtered and passed to ``read_records``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{location.rstrip('/')}/index")


def index_files(spark: SparkSession, location: str) -> DataFrame:
    """Index the ``.warc.gz`` files in a folder. The result can be stored anywhere and passed to ``read_records``.

    Each file is streamed in a separate task, and nothing is written to the folder. Responses and
    revisits are indexed; requests and metadata are skipped. ``page_id`` is null unless the record has one.
    A corrupt or truncated file fails the job with an error naming the file. An empty folder yields no rows.
    """
    folder = Folder(spark, location)
    folder_uri = folder.uri
    filenames = [name for name in folder.names() if name.endswith(".warc.gz")]

    def index_partition(files: Iterator[tuple]) -> Iterator[tuple]:
        for _, name in files:
            try:
                with open_file(folder_uri, name) as file:
                    for offset, length, headers, block in scan_records(file):
                        if headers.get("warc-type") in ("response", "revisit"):
                            page_id, url, record_type, digest, *_ = _parse_record(
                                headers, block
                            )
                            yield name, offset, length, url, digest, record_type, page_id
            except CorruptDataError as error:
                raise CorruptDataError(f"{name}: {error}") from error

    numbered_files = spark.createDataFrame(
        list(enumerate(filenames)), "number int, file string"
    )
    return map_rows(
        numbered_files.repartitionById(max(1, len(filenames)), "number"),
        index_partition,
        INDEX_SCHEMA,
    )


def read_records(
    index_rows: DataFrame,
    location: str,
    *,
    max_gap_bytes: int = 256 << 10,
    max_read_bytes: int = 8 << 20,
) -> DataFrame:
    """Read the records referenced by ``index_rows`` as ``RECORD_SCHEMA``, parsing every field from the WARC files.

    ``response_id`` identifies the record that stores the payload: the record itself for a response, or
    the referenced response for a revisit, in which case ``refers_to`` is that response's page id.
    A revisit has a null payload. A corrupt record or digest mismatch fails the read. Records up to
    ``max_gap_bytes`` apart are coalesced into one read of at most ``max_read_bytes``; a larger record
    is read on its own.
    """
    archive_uri = Folder(index_rows.sparkSession, location).uri

    def read_partition(entries: Iterator[tuple]) -> Iterator[tuple]:
        for name, file_entries in groupby(entries, itemgetter(0)):
            with open_file(archive_uri, name) as file:
                for spans in coalesce_spans(
                    (entry[1:] for entry in file_entries), max_gap_bytes, max_read_bytes
                ):
                    start = spans[0][0]
                    data = memoryview(file.read_at(sum(spans[-1]) - start, start))
                    for offset, length in spans:
                        yield _parse_record(
                            *unpack_record(
                                data[offset - start : offset - start + length]
                            )
                        )

    offset_bucket = F.floor(F.col("offset") / _BYTES_PER_READ_TASK)
    # Set the partition count explicitly, because index rows are far smaller than the records they reference.
    partitioned = index_rows.select("file", "offset", "length").repartition(
        get_shuffle_partitions(index_rows.sparkSession), "file", offset_bucket
    )
    return map_rows(
        partitioned.sortWithinPartitions("file", "offset"),
        read_partition,
        RECORD_SCHEMA,
    )


def with_payload_sizes(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``payload_bytes``. A revisit gets its response's size, or null if that row is absent."""
    sizes = materialize(
        records.withColumn("own_bytes", F.octet_length("payload").cast("long")).drop(
            "payload"
        )
    )
    resolved_sizes = with_group_aggregates(
        sizes, "response_id", {"payload_bytes": F.max("own_bytes")}, "page_id"
    )
    return resolved_sizes.drop("own_bytes")


def coalesce_spans(
    spans: Iterable[tuple[int, int]], max_gap_bytes: int, max_read_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(offset, length)`` pairs into batches, one per byte-range read."""
    batch = []
    for offset, length in spans:
        if batch and (
            offset - sum(batch[-1]) > max_gap_bytes
            or offset + length - batch[0][0] > max_read_bytes
        ):
            yield batch
            batch = []
        batch.append((offset, length))
    if batch:
        yield batch


def _mark_duplicate_payloads(payloads: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Link each duplicate payload to its original page, returning the fields of ``_Capture``.

    Payloads are matched by SHA-256 because SHA-1 has publicly known collisions.
    """
    salted = payloads.withColumns(
        {
            "fingerprint": F.unhex(F.sha2("payload", 256)),
            "salt": salt_column(payloads, "page"),
        }
    )
    originals = (
        salted.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("fingerprint")
        .agg(
            F.max("page").alias("original"),
            F.count("*").alias("copies"),
            F.collect_set("salt").alias("salts"),
        )
        .filter(F.col("copies") > 1)
        .select("fingerprint", "original", F.explode("salts").alias("salt"))
    )
    referenced_page = F.when(F.col("original") != F.col("page"), F.col("original"))
    joined = salted.join(originals, ["fingerprint", "salt"], "left")
    return joined.select(
        "page", referenced_page.alias("original"), "fingerprint", "payload"
    )


def _build_warcinfo_record(name: str, date: str) -> tuple[dict, bytes]:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": name.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    return headers, b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n"


def _build_record(capture: _Capture, digest: str, date: str) -> tuple[dict, bytes]:
    headers = {
        "WARC-Type": "revisit" if capture.original else "response",
        "WARC-Record-ID": _make_record_id(capture.page, capture.fingerprint, date),
        "WARC-Date": date,
        "WARC-Target-URI": _to_target_uri(capture.page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": capture.page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not capture.original:
        return headers, build_http_headers(len(capture.payload)) + capture.payload
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(capture.original, capture.fingerprint, date),
        "WARC-Refers-To-Target-URI": _to_target_uri(capture.original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": capture.original["id"],
    }
    return headers | revisit_headers, build_http_headers(len(capture.payload))


def _make_record_id(page: dict, fingerprint: bytes, date: str) -> str:
    """Derive a deterministic id from the capture, so a revisit can reference a response written by another task."""
    capture_key = repr((page["id"], page["url"], fingerprint.hex(), date))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _to_target_uri(url: str | None) -> str:
    return (
        _UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else _DEFAULT_TARGET_URI
    )


def _parse_record(headers: dict[str, str], block: bytes) -> tuple:
    record_type = headers["warc-type"]
    digest = get_declared_digest(headers)
    payload = None
    if record_type == "response":
        declared_digest = digest
        payload = extract_http_payload(block)
        digest = compute_digest(payload)
        if declared_digest not in (None, digest) and not is_transfer_encoded(block):
            raise CorruptDataError(
                f"the payload of record {headers['warc-record-id']} does not match its digest"
            )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("warc-page-id", "warc-refers-to-page-id")
    )
    response_id = headers.get("warc-refers-to", headers["warc-record-id"])
    return (
        page_id,
        headers["warc-target-uri"],
        record_type,
        digest,
        response_id,
        refers_to,
        payload,
    )
