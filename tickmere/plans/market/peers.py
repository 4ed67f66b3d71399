"""Find tickers with correlated returns within each industry.

Results are exact, so every pair of tickers in an industry is compared. Correlations are computed by
matrix multiplication in tiles of bounded size, and each tile emits only a few rows per ticker.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, row_number

from tickmere.operators.bars import build_return_series
from tickmere.operators.companies import get_company_attribute
from tickmere.operators.components import (
    find_component_roots,
    find_local_component_roots,
)
from tickmere.operators.series import (
    BLOCK_SIZE,
    TileCorrelations,
    correlate_tile,
    top_n_per_row,
)
from tickmere.operators.tiles import TILE_KEY, assign_tiles
from tickmere.sources.prices import read_closes
from tickmere.sources.storage import materialise
from tickmere.sources.tables import Source, read_table

_INDUSTRY = "gics_sub_industry"


def closest_peers(
    spark: SparkSession,
    source: Source,
    *,
    top_n: int = 3,
    min_days: int = 60,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each ticker's ``top_n`` industry peers by return correlation.

    Each pair is compared over its overlapping days, of which there must be at least ``min_days``. Ties
    are broken by peer ticker in ascending order.
    """
    schema = f"ticker string, {_INDUSTRY} string, peer string, n_days bigint, correlation double, rounded double"
    tiles = _group_by_industry_tile(spark, source, min_days, block_size)
    candidates = tiles.applyInArrow(
        lambda tile: _find_top_peers_in_tile(correlate_tile(tile, min_days), top_n),
        schema,
    )
    rank = row_number().over(
        Window.partitionBy("ticker").orderBy(desc("rounded"), "peer")
    )
    ranked = candidates.select(
        "ticker", rank.alias("place"), "peer", _INDUSTRY, "n_days", "correlation"
    )
    return ranked.filter(col("place") <= top_n)


def _find_top_peers_in_tile(tile_corr: TileCorrelations, top_n: int) -> pa.Table:
    """Return each ticker's ``top_n`` peers in one tile. Its global top peers are among these per-tile results."""
    peer_tables = []
    for ticker_indices, peer_indices, n_days, correlation in tile_corr.sides():
        # Round so that equal correlations tie regardless of floating-point summation order.
        rounded = correlation.round(9)
        row, column = top_n_per_row(rounded, top_n)
        peers = {
            "ticker": tile_corr.tile["ticker"].take(ticker_indices[row]),
            _INDUSTRY: tile_corr.tile[_INDUSTRY].take(ticker_indices[row]),
            "peer": tile_corr.tile["ticker"].take(peer_indices[column]),
            "n_days": n_days[row, column],
            "correlation": correlation[row, column],
            "rounded": rounded[row, column],
        }
        peer_tables.append(pa.table(peers))
    return pa.concat_tables(peer_tables)


def comoving_groups(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = 0.75,
    min_days: int = 60,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find the connected components of each industry's return correlation graph.

    An edge is a correlation of at least ``threshold`` over at least ``min_days`` overlapping days. Returns one
    row per ticker that has an edge, and each component is identified by its minimum ticker.
    """
    schema = f"ticker string, {_INDUSTRY} string, linked_to string, n_links bigint"
    tiles = _group_by_industry_tile(spark, source, min_days, block_size)
    tile_components = tiles.applyInArrow(
        lambda tile: _find_components_in_tile(
            correlate_tile(tile, min_days), threshold
        ),
        schema,
    )
    edges = materialise(tile_components)

    roots = find_component_roots(edges.select("ticker", "linked_to")).toDF(
        "ticker", "root"
    )
    sizes = roots.groupBy(col("root").alias("group_ticker")).agg(
        (count("*") + 1).alias("group_size")
    )
    degrees = edges.groupBy("ticker", _INDUSTRY).agg(F.sum("n_links").alias("n_links"))
    members = degrees.join(roots, "ticker", "left").withColumn(
        "group_ticker", coalesce("root", "ticker")
    )
    return members.join(sizes, "group_ticker").select(
        "ticker", _INDUSTRY, "group_ticker", "group_size", "n_links"
    )


def _find_components_in_tile(tile_corr: TileCorrelations, threshold: float) -> pa.Table:
    """Return each connected ticker's degree and the minimum ticker of its component within one tile."""
    tickers = tile_corr.tile["ticker"]
    degrees = np.zeros(len(tickers), np.int64)
    for ticker_indices, _, _, correlation in tile_corr.sides():
        degrees[ticker_indices] = (correlation >= threshold).sum(axis=1)
    row, column = np.nonzero(tile_corr.correlation >= threshold)
    roots = tickers.take(
        find_local_component_roots(
            len(tickers), tile_corr.left[row], tile_corr.right[column]
        )
    )
    edges = {
        "ticker": tickers,
        _INDUSTRY: tile_corr.tile[_INDUSTRY],
        "linked_to": roots,
        "n_links": degrees,
    }
    return pa.table(edges).filter(degrees > 0)


def _group_by_industry_tile(
    spark: SparkSession, source: Source, min_days: int, block_size: int
) -> GroupedData:
    """Group non-constant return series with at least ``min_days`` returns by industry and tile."""
    series = build_return_series(read_closes(spark, source), min_days).filter("varies")
    industries = get_company_attribute(
        read_table(spark, source, "ticker_summary"), _INDUSTRY
    )
    # Assign tiles before joining the series, so the series are never shuffled by industry alone.
    tile_assignments = assign_tiles(industries, [_INDUSTRY], block_size)
    return (
        series.select("ticker", "returns")
        .join(tile_assignments, "ticker")
        .groupBy(_INDUSTRY, *TILE_KEY)
    )
