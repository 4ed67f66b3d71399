"""Write pages to WARC archives with revisit records, and read archives that may be corrupt.

Both use Spark's built-in file sources, so they work on any file system Spark supports, and failed or
retried tasks leave no partial archives behind.
"""

from __future__ import annotations

import logging
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2, struct, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickmere.llm.batches import SLICE_BYTES, Batches, map_batches, slice_text_batches
from tickmere.llm.byte_streams import file_streams, read_chunks
from tickmere.llm.columns import or_empty
from tickmere.llm.tables import checkpoint_and_maybe_broadcast, stored
from tickmere.llm.warc_records import (
    BLANK_LINE,
    Entry,
    build_record,
    scan_archive,
    format_sha1_digest,
)
from tickmere.sources.storage import FileSystemClient

ENTRY_SCHEMA = (
    "archive string, start long, end long, problem string, record_type string, record_id string, url string, "
    "captured_at string, page_id long, refers_to long, payload_bytes long, payload_digest string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_IN_RECORD_ID = re.compile(r"<urn:tickmere:[0-9a-f]+:(-?[0-9]{1,19}):")
_HTTP_LENGTH = re.compile(rb"(?im)^content-length: *([0-9]{1,18})\r?$")
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    revisit_from_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 32 * 2**20,
    compression_level: int = 1,
) -> None:
    """Write one gzipped record per row of ``page_id``, ``url`` and ``html`` to a new directory, ``output_dir``.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the lowest page id gets a response record and the
    rest get revisit records. Archives roll over at ``archive_bytes``. The directory is published once all are written.

    A null html becomes an empty payload and a null url becomes ``about:blank``; spaces and control characters in a
    url are percent-encoded. A page with a null id is always a response. Duplicate rows are each written, and other
    columns are ignored.
    """
    fs = FileSystemClient(pages.sparkSession, output_dir)
    if fs.exists(output_dir):
        raise FileExistsError(output_dir)
    payloads_df = pages.select(
        col("page_id").cast("long"), "url", or_empty("html").alias("text")
    )
    hashed_df = payloads_df.withColumn("digest", unhex(sha2("text", 256)))
    records_df = hashed_df.join(
        checkpoint_and_maybe_broadcast(_find_revisits(hashed_df, revisit_from_bytes)),
        ["page_id", "digest"],
        "left",
    ).drop("digest")

    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    build_members = partial(
        _build_gzip_members,
        uuid.uuid4().hex,
        warc_date,
        compression_level,
        archive_bytes,
    )
    members_df = map_batches(records_df, build_members, "segment long, member binary")

    def write_segments(staging_dir: str) -> None:
        # The text writer copies bytes unchanged, and the line separator restores each member's trailing zero byte.
        lines_df = members_df.select("segment", col("member").cast("string"))
        lines_df.write.partitionBy("segment").text(
            staging_dir, compression="none", lineSep="\0"
        )
        for segment_dir in (f"{staging_dir}/{name}" for name in fs.names(staging_dir)):
            for name in fs.names(segment_dir):
                fs.move(
                    f"{segment_dir}/{name}",
                    f"{segment_dir}/{name.removesuffix('.txt')}.warc.gz",
                )

    fs.publish(output_dir.rstrip("/"), write_segments)


def read_archives(
    spark: SparkSession, path: str, *, max_member_bytes: int = 2**30
) -> DataFrame:
    """Read all records and quarantined byte ranges from the ``*.warc`` and ``*.warc.gz`` files under ``path``.

    Rows follow :data:`ENTRY_SCHEMA`. A quarantined range has only ``archive``, its ``start`` and ``end`` offsets
    and the first ``problem`` found, and is also logged as a warning. A valid record has a null ``problem``. A revisit
    has no ``payload``, but reports the size and digest of the original. ``page_id`` and ``refers_to`` are
    populated for archives written by :func:`write_archives`.

    Each archive, regardless of size, is streamed through a single task one record at a time. A member or block over
    ``max_member_bytes`` is quarantined. A leading byte order mark is skipped and excluded from offsets.
    """
    schema = to_arrow_schema(StructType.fromDDL(ENTRY_SCHEMA))
    read_entries = partial(_read_entries, schema, max_member_bytes)
    return map_batches(
        read_chunks(spark, path, (".warc", ".warc.gz")), read_entries, ENTRY_SCHEMA
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page to the id and url of the lowest-id page with the same payload."""
    eligible_df = pages.where(
        col("page_id").isNotNull() & (octet_length("text") >= min_bytes)
    )
    digests_df = stored(
        eligible_df.select("digest", "page_id", "url"), "payload-digests"
    )
    first_page = F.min(
        struct(col("page_id").alias("first_id"), col("url").alias("first_url"))
    ).alias("first")
    originals_df = (
        digests_df.groupBy("digest")
        .agg(first_page, count("*").alias("size"))
        .where("size > 1")
        .select("digest", "first.*")
    )
    return (
        digests_df.drop("url")
        .join(checkpoint_and_maybe_broadcast(originals_df), "digest")
        .where("page_id != first_id")
        .distinct()
    )


def _build_gzip_members(
    run: str, warc_date: str, level: int, archive_bytes: int, batches: Batches
) -> Batches:
    """Yield each page's gzip member, minus its trailing zero byte, and its archive index within this task."""
    bytes_written = 0
    for batch in slice_text_batches(batches):
        segments, members = [], []
        pages = batch.drop_columns("text").to_pylist()
        for page, payload in zip(
            pages, batch["text"].cast(pa.large_binary()).to_pylist()
        ):
            member = zlib.compress(
                _build_page_record(page, payload, run, warc_date), level, wbits=31
            )
            # A member ends with the high byte of its uncompressed size. If that is nonzero, append an empty member.
            if member[-1]:
                member += zlib.compress(b"", wbits=31)
            segments.append(bytes_written // archive_bytes)
            members.append(member[:-1])
            bytes_written += len(member)
        yield pa.record_batch({"segment": segments, "member": members})


def _build_page_record(page: dict, payload: bytes, run: str, warc_date: str) -> bytes:
    digest = format_sha1_digest(payload)
    is_revisit = page["first_id"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:tickmere:{run}:{page['page_id']}:{digest}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<urn:tickmere:{run}:{page['first_id']}:{digest}>"
        fields["WARC-Refers-To-Target-URI"] = _escape_header_url(page["first_url"])
        fields["WARC-Refers-To-Date"] = warc_date
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    return build_record(
        fields, http_header + BLANK_LINE + (b"" if is_revisit else payload)
    )


def _escape_header_url(url: str | None) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url or "about:blank")


def _read_entries(
    schema: pa.Schema, max_member_bytes: int, batches: Batches
) -> Batches:
    rows, n_bytes = [], 0
    for archive, entry in _scan_archives(max_member_bytes, batches):
        rows.append(
            {"archive": archive, "start": entry.start, "end": entry.end}
            | _entry_to_row(entry)
        )
        n_bytes += entry.end - entry.start + len(entry.payload or b"")
        if n_bytes >= 4 * SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _scan_archives(
    max_member_bytes: int, batches: Batches
) -> Iterator[tuple[str, Entry]]:
    for path, chunks in file_streams(batches):
        for entry in scan_archive(chunks, max_member_bytes):
            if entry.problem:
                logger = logging.getLogger("tickmere.warc")
                logger.warning(
                    "quarantined bytes %d to %d of %s: %s",
                    entry.start,
                    entry.end,
                    path,
                    entry.problem,
                )
            yield path, entry


def _entry_to_row(entry: Entry) -> dict:
    if entry.problem:
        return {"problem": entry.problem}
    fields, payload = entry.fields, entry.payload
    if fields["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(entry.http_header)
        size = length_match and int(length_match[1])
        digest = fields.get("warc-payload-digest")
        payload = None
    else:
        size = len(payload)
        digest = format_sha1_digest(payload)
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "captured_at": fields["warc-date"],
        "page_id": _parse_page_id(fields["warc-record-id"]),
        "refers_to": _parse_page_id(fields.get("warc-refers-to", "")),
        "payload_bytes": size,
        "payload_digest": digest and digest.removeprefix("sha1:"),
        "payload": payload,
    }


def _parse_page_id(record_id: str) -> int | None:
    match = _PAGE_IN_RECORD_ID.match(record_id)
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None
