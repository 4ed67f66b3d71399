"""Test that files are streamed to tasks byte for byte, regardless of how Spark splits them."""

from __future__ import annotations

import codecs
import gzip
import random

from pyspark.sql.functions import length, spark_partition_id

from tickmere.llm.byte_streams import file_streams, read_chunks


def read_streamed_files(spark, input_dir) -> dict[str, bytes]:
    batches = (
        read_chunks(spark, str(input_dir), (".bin", ".bin.gz"))
        .toArrow()
        .to_batches(max_chunksize=50)
    )
    return {
        path.rsplit("/", 1)[1]: b"".join(chunks)
        for path, chunks in file_streams(batches)
    }


def test_preserves_bytes_without_decompressing(spark, tmp_path):
    rng = random.Random(3)
    contents = [
        b"\n",
        b"\n\r",
        b"\n\r\n\r",
        b"a\n\n\r\r\n",
        b"\xff\n\r\0",
        gzip.compress(b"a\n\rb"),
    ]
    contents += [rng.randbytes(10**6), bytes(rng.choices(b"\n\n\rabc", k=10**6))]
    files = {
        f"{i}{suffix}": content
        for i, content in enumerate(contents)
        for suffix in (".bin", ".bin.gz")
    }
    for name, content in (files | {"empty.bin": b"", "other.gz": b"a"}).items():
        (tmp_path / name).write_bytes(content)
    assert read_streamed_files(spark, tmp_path) == files


def test_strips_bom_and_preserves_remaining_bytes(spark, tmp_path):
    files = {"open.bin": b"a\n\rb", "closed.bin": b"a\n\r"}
    for name, content in files.items():
        (tmp_path / name).write_bytes(codecs.BOM_UTF8 + content)
    assert read_streamed_files(spark, tmp_path) == files


def test_reads_large_file_as_small_chunks_in_one_partition(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 2**20)
    (tmp_path / "large.bin").write_bytes(random.Random(4).randbytes(2**24))
    rows = (
        read_chunks(spark, str(tmp_path), [".bin"])
        .select(spark_partition_id(), length("chunk"))
        .collect()
    )
    partition_ids, chunk_sizes = zip(*rows)
    assert len(set(partition_ids)) == 1 and max(chunk_sizes) < 2**20
