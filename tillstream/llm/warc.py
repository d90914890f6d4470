"""Read and write WARC archives, deduplicating large payloads with revisit records.

Tasks stream files one record at a time through Arrow file systems (``file``, ``hdfs``, ``s3``, ``gs``). Each archive
is read sequentially by a single task, so the output is split into many small archives for parallelism.
"""

import hashlib
import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.llm import warc_records
from tillstream.llm.arrays import CHUNK_BYTES, rebatch_by_bytes
from tillstream.llm.frames import checkpoint_to_scratch
from tillstream.operators.joins import broadcast_if_small
from tillstream.session import get_shuffle_partitions
from tillstream.storage import Folder

RECORDS_SCHEMA = """archive string, offset long, record_type string, record_id string, url string, date string, page_id long,
    refers_to long, payload_bytes long, payload_digest string, payload binary, error string"""

# Constants defined by the WARC standard.
_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 64 << 20,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to new archives under ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID becomes a
    response record and the rest become revisit records. All rows sharing that ID are responses, and a page with a
    null ID is never a revisit target. Null HTML becomes an empty payload, a missing URL becomes ``about:blank``, and
    whitespace in URLs is percent-encoded.

    Returns ``archive`` and ``records`` for each file; empty input writes no files. Tasks write to hidden staging
    files, and only those from attempts accepted by Spark are renamed, so retried or lost tasks cause no duplicates.
    """
    output_uri = Folder(pages.sparkSession, path).create().uri
    date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_staging_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(output_uri)
        members = (
            _serialize_page(page, date)
            for batch in rebatch_by_bytes(batches, "payload")
            for page in batch.to_pylist()
        )
        for first_member in members:
            name = f"{uuid.uuid4().hex}.warc.gz"
            record_count = 0
            with fs.open_output_stream(
                f"{root}/.{name}", compression=None, buffer_size=CHUNK_BYTES
            ) as archive:
                for member in itertools.chain([first_member], members):
                    archive.write(member)
                    record_count += 1
                    if archive.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"archive": [name], "records": [record_count]})

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(output_uri)
        for batch in batches:
            for name in batch["archive"].to_pylist():
                if fs.get_file_info(f"{root}/{name}").type == FileType.NotFound:
                    fs.move(f"{root}/.{name}", f"{root}/{name}")
            yield batch

    staged = checkpoint_to_scratch(
        _with_originals(pages, min_revisit_bytes).mapInArrow(
            write_staging_files, "archive string, records long"
        )
    )
    return checkpoint_to_scratch(staged.mapInArrow(commit_files, staged.schema))


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read all ``*.warc.gz`` files in ``path`` into a DataFrame with schema ``RECORDS_SCHEMA``.

    ``payload_bytes`` and ``payload_digest`` (unprefixed hex) describe the full payload, even for revisit records,
    which do not store it. A corrupt record fails the read, or becomes a row with ``error`` set if ``strict=False``.
    """
    schema = StructType.fromDDL(RECORDS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (
            name for batch in batches for name in batch["archive"].to_pylist()
        ):
            fs, file_path = FileSystem.from_uri(archive)
            with fs.open_input_stream(
                file_path, compression=None, buffer_size=CHUNK_BYTES
            ) as stream:
                for offset, content in warc_records.iter_gzip_members(stream):
                    rows.append(_parse_record_row(archive, offset, content, strict))
                    buffered_bytes += len(content or b"")
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    archives = listing.select(col("_metadata.file_path").alias("archive"))
    return archives.repartitionByRange(
        get_shuffle_partitions(spark), "archive"
    ).mapInArrow(read_partition, schema)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload`` and, for revisits, the ``original`` page it duplicates."""
    payload = coalesce("html", lit("")).cast("binary")
    payloads = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    )
    hashed = payloads.withColumn("content", unhex(sha2("payload", 256)))
    large_payloads_by_hash = hashed.where(
        octet_length("payload") >= min_revisit_bytes
    ).groupBy("content")
    originals = large_payloads_by_hash.agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("pages")
    )
    joined = hashed.join(
        broadcast_if_small(originals.where("pages > 1")), "content", "left"
    )
    is_revisit = col("original.page_id").isNotNull() & ~col(
        "original.page_id"
    ).eqNullSafe(col("page_id"))
    return joined.select(
        *payloads.columns, when(is_revisit, col("original")).alias("original")
    )


def _encode_target_uri(url: str | None) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _serialize_page(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = warc_records.labelled_digest(payload)

    def build_record_id(row: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((row['url'], row['page_id'], digest, date))).urn}>"

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
    }
    http_headers = _HTTP_HEADER_TEMPLATE % len(payload)
    if not original:
        return warc_records.build_gzip_member(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return warc_records.build_gzip_member(headers | revisit_headers, http_headers)


def _parse_record_row(
    archive: str, offset: int, content: bytes | None, strict: bool
) -> dict:
    try:
        headers, http_headers, payload = warc_records.parse(content)
        declared_digest = headers.get("warc-payload-digest")
        is_revisit = headers.get("warc-type") == "revisit"
        digest = (
            warc_records.decode_digest(declared_digest)
            if declared_digest
            else hashlib.sha1(payload).digest()
        )
    except ValueError as error:
        if strict:
            raise warc_records.CorruptRecordError(
                f"{archive} at byte {offset}: {error}"
            ) from error
        return {"archive": archive, "offset": offset, "error": str(error)}
    return {
        "archive": archive,
        "offset": offset,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "page_id": _parse_int(headers.get("warc-page-id")),
        "refers_to": _parse_int(headers.get("warc-refers-to-page-id")),
        "payload_bytes": (
            _parse_int(http_headers.get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "payload_digest": digest.hex(),
        "payload": None if is_revisit else payload,
    }


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None
