"""Serialise WARC 1.1 records (ISO 28500) and recover all valid records from a possibly corrupt archive."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_ENTRY_START_PATTERN = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_START_BYTES = len(b"WARC/1.1\r\n")
_FIELD = re.compile(r"([!-9;-~]+):([^\x00-\x08\x0a-\x1f]*)")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_USUAL_HEADER_BYTES = 2**10
_MAX_HEADER_BYTES = 2**24
_DECOMPRESS_CHUNK_BYTES = 2**14


class Entry(NamedTuple):
    """A record, or a quarantined byte range if ``problem`` is set. Entries in a gzip member use its offsets."""

    start: int
    end: int
    fields: Mapping[str, str] | None = None  # keyed by lowercase field name
    http_header: bytes = b""
    payload: bytes | None = None
    problem: str | None = None


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


class _ArchiveBuffer:
    """An offset-addressed buffer over a chunked archive. Bytes stay buffered from when they are read until released."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = iter(chunks)
        self._held = bytearray()
        self._offset = 0

    def read(self, start: int, n_bytes: int) -> bytes:
        """Read ``n_bytes`` from offset ``start``, or fewer at the end of the archive."""
        buffer_pos = start - self._offset
        while (
            len(self._held) < buffer_pos + n_bytes
            and (chunk := next(self._chunks, None)) is not None
        ):
            self._held += chunk
        return memoryview(self._held)[buffer_pos : buffer_pos + n_bytes].tobytes()

    def release(self, stop: int) -> None:
        """Discard the bytes before offset ``stop``, which must already have been read."""
        del self._held[: stop - self._offset]
        self._offset = stop


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC's ``sha1:<base32>`` format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a record with the given header fields, adding the block's length and digest."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in all_fields.items())]
    )
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def scan_archive(
    archive: bytes | Iterable[bytes], max_member_bytes: int = 2**30
) -> Iterator[Entry]:
    """Yield records and quarantined ranges that together cover every byte of a plain, gzipped or mixed archive.

    After a validation failure, scanning resumes at the next gzip member or version line that passes all checks.
    The archive may be streamed in chunks of any size; only those of the current record are buffered.
    """
    return _iter_entries(
        _ArchiveBuffer([archive] if isinstance(archive, bytes) else archive),
        max_member_bytes,
    )


def _iter_entries(
    archive: _ArchiveBuffer, max_bytes: int, in_member: bool = False
) -> Iterator[Entry]:
    start, bad_range = 0, None
    while magic := archive.read(start, len(_GZIP_MAGIC)):
        archive.release(start)
        try:
            if magic == _GZIP_MAGIC and not in_member:
                content, end = _decompress_member(archive, start, max_bytes)
                entries = (
                    entry._replace(start=start, end=end)
                    for entry in _iter_entries(content, max_bytes, True)
                )
            else:
                entries = [_parse_record(archive, start, max_bytes)]
                end = entries[0].end
        except _CorruptRecordError as error:
            end = _find_next_entry_offset(archive, start + 1)
            bad_range = (
                bad_range._replace(end=end)
                if bad_range
                else Entry(start, end, problem=str(error))
            )
        else:
            if bad_range:
                yield bad_range
            bad_range = None
            yield from entries
        start = end
    if bad_range:
        yield bad_range


def _find_next_entry_offset(archive: _ArchiveBuffer, start: int) -> int:
    """Return the offset of the next candidate gzip member or version line, or the end of the archive."""
    while True:
        archive.release(start)
        lookahead = archive.read(start, _DECOMPRESS_CHUNK_BYTES + _START_BYTES)
        if match := _ENTRY_START_PATTERN.search(lookahead):
            return start + match.start()
        if len(lookahead) <= _DECOMPRESS_CHUNK_BYTES:
            return start + len(lookahead)
        start += _DECOMPRESS_CHUNK_BYTES


def _decompress_member(
    archive: _ArchiveBuffer, start: int, max_bytes: int
) -> tuple[_ArchiveBuffer, int]:
    """Decompress a gzip member, verify its checksum, and return its content and end offset."""
    decompressor = zlib.decompressobj(wbits=31)
    parts = []
    size = 0
    end = start
    while not decompressor.eof:
        chunk = archive.read(end, _DECOMPRESS_CHUNK_BYTES)
        if not chunk:
            raise _CorruptRecordError("gzip member is cut off")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise _CorruptRecordError("gzip member is corrupt") from error
        size = size + len(parts[-1])
        end = end + len(chunk) - len(decompressor.unused_data)
        if max(size, end - start) > max_bytes:
            raise _CorruptRecordError("gzip member is too large")
    return _ArchiveBuffer(parts), end


def _read_header(archive: _ArchiveBuffer, start: int) -> bytes:
    """Read a record's header, up to the first blank line."""
    n_bytes = _USUAL_HEADER_BYTES
    while n_bytes <= _MAX_HEADER_BYTES:
        header, blank_line, _ = archive.read(start, n_bytes).partition(BLANK_LINE)
        if blank_line:
            return header
        n_bytes *= 4
    raise _CorruptRecordError("header has no end")


def _parse_record(archive: _ArchiveBuffer, start: int, max_bytes: int) -> Entry:
    if not _VERSION_LINE.match(archive.read(start, _START_BYTES)):
        raise _CorruptRecordError("no version line")
    header = _read_header(archive, start)
    fields = _parse_fields(header[_START_BYTES:])
    block_start = start + len(header) + len(BLANK_LINE)
    n_bytes = int(fields["content-length"])
    block_end = block_start + n_bytes
    if n_bytes > max_bytes:
        raise _CorruptRecordError("block is too large")
    if archive.read(block_end, len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("block does not have its stated length")

    block = archive.read(block_start, n_bytes)
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
    if "warc-block-digest" in fields:
        _check_digest(fields["warc-block-digest"], block)
    elif "warc-payload-digest" in fields and fields["warc-type"] != "revisit":
        _check_digest(fields["warc-payload-digest"], payload)
    return Entry(start, block_end + len(BLANK_LINE), fields, http_header, payload)


def _parse_fields(header: bytes) -> dict[str, str]:
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    ):
        match = _FIELD.fullmatch(line)
        if not match:
            raise _CorruptRecordError("header is malformed")
        name = match[1].lower()
        value = match[2].strip(" \t")
        ends_in_version = value.endswith(
            ("WARC/1.0", "WARC/1.1")
        ) and not name.endswith("-uri")
        if ends_in_version or (name in fields and name in _REQUIRED_FIELDS):
            raise _CorruptRecordError("header runs into the next record")
        fields[name] = value
    if not (
        fields.keys() >= _REQUIRED_FIELDS
        and re.fullmatch("[0-9]{1,18}", fields["content-length"])
    ):
        raise _CorruptRecordError("header lacks a required field")
    return fields


def _check_digest(digest_field: str, content: bytes) -> None:
    algorithm, _, expected = digest_field.lower().partition(":")
    if algorithm in ("sha1", "sha256", "sha512", "md5"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise _CorruptRecordError("digest does not match")
