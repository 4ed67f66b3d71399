"""Stream files of any size through tasks as raw bytes, from any file system that Spark supports.

Spark's binary file source loads each file into one row, which is limited to 2 GB and needs several times that in
memory. Instead, the text source splits the bytes on a separator, and each task reassembles the chunks as a stream.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession

from tickmere.llm.batches import Batches

# The middle two bytes of a blank line (CRLF CRLF). Occurs about every 64 KiB in compressed data.
_SEPARATOR = b"\n\r"
# Files whose extension maps to this codec are neither decompressed nor split across tasks.
_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"


def read_chunks(spark: SparkSession, path: str, extensions: Iterable[str]) -> DataFrame:
    """Read the files under ``path`` that match any of ``extensions`` as chunk rows for :func:`file_streams`.

    Each file's rows are consecutive within a single task, so they must not be shuffled or filtered.
    """
    # The option's name differs between Hadoop's plain and shaded jars.
    extension_option = getattr(spark._jvm, _PASSTHROUGH_CODEC).OPT_EXTENSION

    def read_files(extension: str) -> DataFrame:
        codec_options = {
            "io.compression.codecs": _PASSTHROUGH_CODEC,
            extension_option: extension,
        }
        reader = spark.read.options(
            **codec_options, recursiveFileLookup=True, pathGlobFilter=f"*{extension}"
        )
        lines = reader.text(path, lineSep=_SEPARATOR.decode())
        return lines.selectExpr(
            "_metadata.file_path", "_metadata.file_size", "binary(value) AS chunk"
        )

    return reduce(DataFrame.union, map(read_files, extensions))


def file_streams(batches: Batches) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield the path and byte stream of each non-empty file in a task. Spark strips a leading byte order mark."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for (path, file_size), chunks in groupby(rows, itemgetter(0, 1)):
        yield path, _restore_separators(map(itemgetter(2), chunks), file_size)


def _restore_separators(
    chunks: Iterable[bytes], remaining_bytes: int
) -> Iterator[bytes]:
    separator = b""
    for chunk in chunks:
        yield separator + chunk
        remaining_bytes -= len(separator) + len(chunk)
        separator = _SEPARATOR
    # A trailing separator can only be detected from the file size.
    if remaining_bytes in (len(_SEPARATOR), len(codecs.BOM_UTF8 + _SEPARATOR)):
        yield _SEPARATOR
