"""Partition the pairwise comparisons within a group into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

TILE_KEY = ("low_block", "high_block")


def assign_tiles(
    df: DataFrame, group_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Hash each group's tickers into blocks of about ``block_size`` and replicate each block to its tiles.

    A tile pairs two blocks of a group, or a block with itself. Each pair of tickers in a group is
    covered by exactly one tile: the one that pairs their blocks. This splits a heavily skewed group
    into many small tasks. Groups with a single ticker are dropped. Adds ``block``, ``low_block``
    and ``high_block``.
    """
    group_sizes = (
        df.groupBy(*group_cols).agg(count("*").alias("_size")).filter("_size > 1")
    )
    n_blocks = f"CAST(ceil(_size / {int(block_size)}) AS int)"
    replicated = df.join(group_sizes, list(group_cols)).selectExpr(
        *df.columns,
        f"CAST(pmod(xxhash64(ticker), {n_blocks}) AS int) AS block",
        f"explode(sequence(0, {n_blocks} - 1)) AS _other",
    )
    return replicated.selectExpr(
        *df.columns,
        "block",
        "least(block, _other) AS low_block",
        "greatest(block, _other) AS high_block",
    )
