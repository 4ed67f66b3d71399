"""Clustering and sector classification of tickers by their valuation ratios."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, avg, broadcast, col, expr, lit, ln

from tickmere.operators.companies import latest_stats, get_ticker_sectors
from tickmere.operators.joins import cross_join_tickers
from tickmere.operators.moments import gram_sum
from tickmere.schemas import RATIO_METRICS
from tickmere.sources.storage import materialise
from tickmere.sources.tables import Source, read_table

PROFILE_RATIOS = (
    "trailing_p_over_e",
    "price_over_sales_ttm",
    "price_over_book_mrq",
    "enterprise_value_over_revenue_3",
)

_N_RATIOS = len(RATIO_METRICS)

# Layout of the "evidence" feature vector: log ratios (zero if missing), a presence flag per ratio, and a constant 1.
_VALUES = slice(0, _N_RATIOS)
_FLAGS = slice(_N_RATIOS, 2 * _N_RATIOS)
_WIDTH = 2 * _N_RATIOS + 1

# Prior variance of a log ratio, with the weight of one ticker.
_PRIOR_VARIANCE = 0.25


def valuation_clusters(
    spark: SparkSession, source: Source, *, n_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster tickers by valuation and compute each ticker's ``distance`` from its cluster centroid.

    Runs k-means on the standardised logs of the latest ``PROFILE_RATIOS``. Tickers for which
    any of these ratios is missing or non-positive are excluded.
    """
    stats = latest_stats(read_table(spark, source, "ticker_stats"))
    valid_stats = stats.filter(" AND ".join(f"{name} > 0" for name in PROFILE_RATIOS))
    log_ratios = materialise(
        valid_stats.select("ticker", *[ln(name).alias(name) for name in PROFILE_RATIOS])
    )
    scaling_exprs = [
        f"(avg({name}), stddev_pop({name}), min({name}) < max({name}))"
        for name in PROFILE_RATIOS
    ]
    scaling_stats = log_ratios.selectExpr(*scaling_exprs).first()
    if not any(has_variance for _, _, has_variance in scaling_stats):
        return log_ratios.selectExpr("ticker", "0 AS cluster", "0d AS distance")

    standardised = {
        name: (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(PROFILE_RATIOS, scaling_stats)
    }
    features = log_ratios.withColumns(standardised).withColumn(
        "features", array_to_vector(array(*PROFILE_RATIOS))
    )
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=100, tol=0.02, predictionCol="cluster"
    ).fit(features)
    clustered = model.transform(features)

    # Safe to broadcast: there are at most n_clusters centroids, regardless of table size.
    centroids = clustered.groupBy("cluster").agg(
        *[avg(name).alias(f"{name}_centre") for name in PROFILE_RATIOS]
    )
    squared_distance = " + ".join(
        f"pow({name} - {name}_centre, 2)" for name in PROFILE_RATIOS
    )
    with_centroids = clustered.join(broadcast(centroids), "cluster")
    return with_centroids.selectExpr(
        "ticker", "cluster", f"sqrt({squared_distance}) AS distance"
    )


def infer_sectors(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each ticker's sector from its seven ratios, alongside the known sector from the dimension table.

    Uses linear discriminant analysis on the log ratios, ignoring a ticker's missing or non-positive
    ratios. Predictions are leave-one-out, so a mismatch is independent evidence against the known
    sector. Only the statistics pooled over all sectors are collected to the driver.
    """
    stats = latest_stats(read_table(spark, source, "ticker_stats"))
    log_ratios = [f"coalesce(ln({name}), 0)" for name in RATIO_METRICS]
    presence_flags = [f"IF({name} > 0, 1d, 0d)" for name in RATIO_METRICS]
    tickers = materialise(
        stats.join(
            get_ticker_sectors(read_table(spark, source, "ticker_summary")),
            "ticker",
            "left",
        ).selectExpr(
            "ticker",
            "gics_sector AS known_sector",
            f"array({', '.join(log_ratios + presence_flags)}, 1d) AS evidence",
        )
    )
    labelled = tickers.filter("known_sector IS NOT NULL")
    grams = materialise(
        labelled.groupBy("known_sector").agg(gram_sum("evidence").alias("gram"))
    )
    sector_stats = grams.select(
        arrow_udf(_compute_flat_sufficient_stats, "array<double>")("gram").alias(
            "share"
        )
    )
    pooled_stats = (
        sector_stats.groupBy(lit(True))
        .agg(Summarizer.sum(array_to_vector("share")).alias("total"))
        .first()
    )
    if pooled_stats is None:
        return tickers.selectExpr(
            "ticker", "known_sector", "string(NULL) AS predicted_sector"
        )

    with_sector_gram = tickers.join(grams, "known_sector", "left").selectExpr(
        "ticker",
        "known_sector",
        "evidence",
        f"coalesce(gram, array_repeat(0d, {_WIDTH**2})) AS gram",
    )
    models = with_sector_gram.mapInArrow(
        partial(
            _fit_leave_one_out_models,
            pooled_stats.total.toArray().reshape(-1, _N_RATIOS),
        ),
        "ticker string, known_sector string, evidence array<double>, overall array<double>, whitening array<double>",
    )
    sector_sums = grams.selectExpr(
        "known_sector AS sector", f"slice(gram, -{_WIDTH}, {_WIDTH}) AS sums"
    )
    best_sector = expr(
        "min_by(sector, struct(-posterior, sector)) FILTER (WHERE posterior IS NOT NULL)"
    )
    scored_pairs = _with_posterior(cross_join_tickers(sector_sums, models))
    return scored_pairs.groupBy("ticker", "known_sector").agg(
        best_sector.alias("predicted_sector")
    )


def _compute_sufficient_stats(grams: np.ndarray) -> np.ndarray:
    """Compute each sector's scatter matrix, totals and counts from its Gram matrix, stacked in that order."""
    counts = grams[:, -1:, _FLAGS]
    totals = grams[:, -1:, _VALUES]
    means = totals / np.maximum(counts, 1)
    cross_terms = grams[:, _VALUES, _FLAGS] * means
    scatter = grams[:, _VALUES, _VALUES] - cross_terms - cross_terms.swapaxes(1, 2)
    scatter += grams[:, _FLAGS, _FLAGS] * means * means.swapaxes(1, 2)
    return np.concatenate([scatter, totals, counts], axis=1)


def _compute_flat_sufficient_stats(grams: pa.Array) -> pa.Array:
    return _to_list_array(
        _compute_sufficient_stats(
            grams.flatten().to_numpy().reshape(-1, _WIDTH, _WIDTH)
        )
    )


def _fit_leave_one_out_models(
    pooled_stats: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each ticker, compute the ``overall`` means and ``whitening`` matrix with that ticker held out."""
    identity = np.eye(_N_RATIOS)
    for batch in batches:
        features = batch["evidence"].flatten().to_numpy().reshape(-1, _WIDTH)
        grams = batch["gram"].flatten().to_numpy().reshape(-1, _WIDTH, _WIDTH)
        held_out = features * (grams[:, -1, -1:] > 0)
        train_stats = (
            pooled_stats
            - _compute_sufficient_stats(grams)
            + _compute_sufficient_stats(
                grams - held_out[:, :, None] * held_out[:, None, :]
            )
        )
        scatter = train_stats[:, :-2]
        totals = train_stats[:, -2]
        counts = train_stats[:, -1]
        covariance = (scatter + _PRIOR_VARIANCE * identity) / (counts.max(axis=1) + 1)[
            :, None, None
        ]
        # Dropping a missing ratio is equivalent to zeroing its offset and its covariance with the other ratios.
        observed_mask = features[:, _FLAGS, None] * features[:, None, _FLAGS]
        whitening = np.linalg.cholesky(
            np.linalg.inv(covariance * observed_mask + identity * (1 - observed_mask))
        )
        with_means = batch.drop_columns("gram").append_column(
            "overall", _to_list_array(totals / np.maximum(counts, 1))
        )
        yield with_means.append_column("whitening", _to_list_array(whitening))


def _to_list_array(values: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(values.reshape(-1), values[0].size).cast(
        pa.list_(pa.float64())
    )


def _with_posterior(pairs: DataFrame) -> DataFrame:
    """Add the log ``posterior`` of each ticker-sector pair, or null if the sector has no other ticker."""

    def leave_one_out_sum(index: int) -> str:
        return f"(sums[{index}] - IF(sector = known_sector, evidence[{index}], 0))"

    # Fall back to the overall mean when a sector has no values for a ratio.
    ratio_indices = range(_N_RATIOS)
    means = [
        f"coalesce(try_divide({leave_one_out_sum(n)}, {leave_one_out_sum(_N_RATIOS + n)}), overall[{n}])"
        for n in ratio_indices
    ]
    offsets = {
        f"offset_{n}": expr(f"(evidence[{n}] - {means[n]}) * evidence[{_N_RATIOS + n}]")
        for n in ratio_indices
    }
    whitened = [
        " + ".join(
            f"offset_{m} * whitening[{m * _N_RATIOS + n}]" for m in ratio_indices[n:]
        )
        for n in ratio_indices
    ]
    squared_distance = " + ".join(f"pow({component}, 2)" for component in whitened)
    return pairs.withColumns(offsets).withColumn(
        "posterior",
        expr(f"ln({leave_one_out_sum(_WIDTH - 1)}) - ({squared_distance}) / 2"),
    )
