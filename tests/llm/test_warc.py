"""Tests for writing and reading WARC archives, and for recovering records from deliberately corrupted ones."""

from __future__ import annotations

import gzip
import random
import tracemalloc
from collections import Counter
from datetime import UTC, datetime
from itertools import accumulate, chain, pairwise, repeat

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
)
from tickmere.llm.warc import read_archives, write_archives
from tickmere.llm.warc_records import build_record, scan_archive

PAGES = "page_id long, url string, html string"
PAYLOADS = [
    random_text(random.Random(n), 10 * n).encode()
    + b"\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08" * (n % 2)
    for n in range(6)
]


def make_warc_record(n: int, compressed: bool) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{n}>",
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    record = build_record(headers, PAYLOADS[n])
    return gzip.compress(record, mtime=0) if compressed else record


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(st.booleans(), min_size=6, max_size=6), st.integers(0, 5), st.data())
def test_corrupt_record_does_not_affect_other_records(compressed, corrupt_index, data):
    records = [make_warc_record(n, compressed[n]) for n in range(6)]
    start = data.draw(st.integers(0, len(records[corrupt_index])))
    stop = data.draw(
        st.sampled_from([start, start + 1, start + 40, len(records[corrupt_index])])
    )
    records[corrupt_index] = (
        records[corrupt_index][:start]
        + data.draw(st.binary(max_size=8))
        + records[corrupt_index][stop:]
    )
    archive = b"".join(records)
    offsets = list(accumulate(map(len, records), initial=0))

    entries = list(scan_archive(archive))
    payloads_by_offset = {
        entry.start: entry.payload for entry in entries if not entry.problem
    }
    assert all(
        payloads_by_offset.get(offsets[n]) == PAYLOADS[n]
        for n in range(6)
        if n != corrupt_index
    )
    assert set(payloads_by_offset.values()) <= set(PAYLOADS)
    assert entries[0].start == 0 and entries[-1].end == len(archive)
    assert all(entry.end == next_entry.start for entry, next_entry in pairwise(entries))


def test_gzip_member_supports_multiple_records_up_to_size_limit():
    archive = gzip.compress(
        make_warc_record(2, False) + b"noise" + make_warc_record(4, False)
    )
    assert [entry.payload for entry in scan_archive(archive)] == [
        PAYLOADS[2],
        None,
        PAYLOADS[4],
    ]
    assert [entry.problem for entry in scan_archive(archive, max_member_bytes=100)] == [
        "gzip member is too large"
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 5000])
@pytest.mark.parametrize("noise_bytes", [3, 2**14 - 4, 2**14 + 1, 2**14 + 6, 50_000])
def test_scan_is_independent_of_chunk_boundaries(chunk_bytes, noise_bytes):
    archive = b"".join(
        make_warc_record(n, n % 3 == 0) + bytes(noise_bytes) for n in range(6)
    )
    entries = list(
        scan_archive(
            archive[offset : offset + chunk_bytes]
            for offset in range(0, len(archive), chunk_bytes)
        )
    )
    assert entries == list(scan_archive(archive))
    assert [entry.payload for entry in entries[::2]] == PAYLOADS
    assert [entry.end - entry.start for entry in entries[1::2]] == [noise_bytes] * 6


def test_memory_is_bounded_for_large_archives_gaps_and_overstated_lengths():
    valid_record = build_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "<urn:test>", "WARC-Date": "2020"},
        bytes(2**16),
    )
    bad_length_record = valid_record.replace(
        b"Content-Length: ", b"Content-Length: 99999999"
    )
    chunks = chain(
        [bad_length_record],
        repeat(valid_record, 500),
        repeat(bytes(2**16), 500),
        repeat(gzip.compress(valid_record), 500),
    )
    tracemalloc.start()
    problems = Counter(entry.problem for entry in scan_archive(chunks))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert problems == {"block is too large": 1, "no version line": 1, None: 1000}
    assert peak < 2**20


def test_corrupt_byte_ranges_are_returned_as_rows(spark, tmp_path):
    first_record = make_warc_record(2, True)
    corrupt_record = make_warc_record(4, True)[:-12] + bytes(12)
    (tmp_path / "a.warc.gz").write_bytes(
        first_record + corrupt_record + make_warc_record(0, True)
    )
    (tmp_path / "b.warc").write_bytes(
        make_warc_record(2, False).replace(b"w", b"v") + make_warc_record(4, False)
    )
    entries_df = read_archives(spark, str(tmp_path))
    assert sorted_rows(entries_df.filter("problem IS NULL"), "record_id") == [
        (f"<urn:test:{n}>",) for n in (0, 2, 4)
    ]
    corrupt_ranges = sorted_rows(
        entries_df.filter("problem IS NOT NULL"), "start", "end"
    )
    assert corrupt_ranges == [
        (0, len(make_warc_record(2, False))),
        (len(first_record), len(first_record + corrupt_record)),
    ]


def test_pages_round_trip_through_standard_gzip_files(spark, tmp_path):
    rng = random.Random(16)
    out_dir = tmp_path / "archives"
    texts = (
        EDGE_CASE_TEXTS[1:]
        + [random_text(rng, 500) for _ in range(30)]
        + ["x\r\n\r\nWARC/1.1\r\n", "é" * 9_000_000]
    )
    pages_df = table(
        spark,
        [(n, f"http://example.org/{n}", text) for n, text in enumerate(texts)],
        PAGES,
    )
    write_archives(
        pages_df,
        str(out_dir),
        archive_bytes=5000,
        captured_at=datetime(2021, 2, 3, tzinfo=UTC),
    )
    actual = sorted_rows(
        read_archives(spark, str(out_dir)), "page_id", "url", "captured_at", "payload"
    )
    assert actual == [
        (n, f"http://example.org/{n}", "2021-02-03T00:00:00Z", t.encode())
        for n, t in enumerate(texts)
    ]
    files = list(out_dir.rglob("*.warc.gz"))
    assert len(files) > 6 and all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(out_dir))


@pytest.mark.parametrize("from_bytes, empty_refers_to", [(0, 1), (1, None)])
def test_revisit_records_and_edge_case_rows(
    spark, tmp_path, without_broadcasts, from_bytes, empty_refers_to
):
    rows = [
        (None, "a", "é"),
        (-5, "a b\r\nc", "é"),
        (1, None, None),
        (2, "b", ""),
        (3, "c", "é"),
        (3, "c", "é"),
    ]
    pages_df = with_conflicting_columns(
        table(spark, rows, PAGES), "text digest first_id segment"
    )
    write_archives(pages_df, str(tmp_path / "out"), revisit_from_bytes=from_bytes)
    entries_df = read_archives(spark, str(tmp_path / "out"))
    assert sorted_rows(entries_df, "page_id", "url", "payload_bytes", "refers_to") == [
        (None, "a", 2, None),
        (-5, "a%20b%0D%0Ac", 2, None),
        (1, "about:blank", 0, None),
        (2, "b", 0, empty_refers_to),
        *[(3, "c", 2, -5)] * 2,
    ]
    assert entries_df.filter(
        "(record_type = 'revisit') != (refers_to IS NOT NULL AND payload IS NULL)"
    ).isEmpty()


def test_empty_table(spark, tmp_path):
    write_archives(table(spark, [], PAGES), str(tmp_path / "out"))
    assert read_archives(spark, str(tmp_path / "out")).collect() == []
