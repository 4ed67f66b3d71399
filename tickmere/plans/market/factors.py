"""Common market factors and each ticker's exposure to them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, covar_pop, expr, lit

from tickmere.operators.bars import compute_daily_returns, build_return_series
from tickmere.operators.series import to_returns_matrix, split_batches
from tickmere.sources.prices import read_closes
from tickmere.sources.storage import materialise
from tickmere.sources.tables import Source

# Convergence tolerance for the eigenvector's residual norm, relative to its eigenvalue.
_TOLERANCE = 1e-11


def market_betas(
    spark: SparkSession, source: Source, *, min_returns: int = 30
) -> DataFrame:
    """Regress each ticker's returns on the market return, the equal-weighted daily mean across all tickers."""
    returns = compute_daily_returns(read_closes(spark, source))
    market = returns.groupBy("process_date").agg(avg("log_return").alias("market"))
    # Safe to broadcast at any input size: there is at most one row per date, and years have four digits.
    moments = (
        returns.join(broadcast(market), "process_date")
        .groupBy("ticker")
        .agg(
            count("*").alias("n_returns"),
            avg("log_return").alias("mean"),
            avg("market").alias("market_mean"),
            covar_pop("log_return", "market").alias("covariance"),
            expr(
                "IF(min(log_return) < max(log_return), var_pop(log_return), NULL) AS variance"
            ),
            expr(
                "IF(min(market) < max(market), var_pop(market), NULL) AS market_variance"
            ),
        )
    )
    return moments.filter(col("n_returns") >= min_returns).selectExpr(
        "ticker",
        "n_returns",
        "try_divide(covariance, market_variance) AS beta",
        "mean - try_divide(covariance, market_variance) * market_mean AS alpha",
        "try_divide(covariance, sqrt(variance * market_variance)) AS correlation",
    )


def principal_market_factor(
    spark: SparkSession, source: Source, *, min_returns: int = 60, width: int = 64
) -> DataFrame:
    """Compute each ticker's ``loading`` on the first principal component of the standardised returns.

    ``explained_share`` is the component's explained variance ratio. The return series stay distributed,
    and the component is a vector with one entry per day. Each pass over the tickers refines ``width``
    candidate vectors by block Lanczos iteration with thick restarts, until the leading one converges.
    """
    series = materialise(
        build_return_series(read_closes(spark, source), min_returns).filter("varies")
    )
    days, sum_of_squares = _get_days_and_sum_of_squares(series)
    if not len(days):
        return series.selectExpr(
            "ticker", "n_returns", "0d AS loading", "0d AS explained_share"
        )
    eigenvalue, eigenvector = _compute_leading_eigenpair(series, days, width)

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            loadings = (
                _standardise_returns(batch, days) @ eigenvector / np.sqrt(eigenvalue)
            )
            yield batch.select(["ticker", "n_returns"]).append_column(
                "loading", pa.array(loadings)
            )

    loadings = series.mapInArrow(
        compute_loadings, "ticker string, n_returns bigint, loading double"
    )
    return loadings.withColumn("explained_share", lit(eigenvalue / sum_of_squares))


def _get_days_and_sum_of_squares(series: DataFrame) -> tuple[np.ndarray, float]:
    """Return the days with returns and the sum of squared standardised returns (n - 1 for a ticker with n returns)."""
    entries = series.selectExpr(
        "explode(returns.day) AS day", "(n_returns - 1) / n_returns AS square"
    )
    per_day = entries.groupBy("day").agg(F.sum("square").alias("square")).toArrow()
    return np.sort(per_day["day"].to_numpy()), float(per_day["square"].to_numpy().sum())


def _standardise_returns(batch: pa.RecordBatch, days: np.ndarray) -> np.ndarray:
    matrix, _ = to_returns_matrix(batch["returns"], days)
    return np.nan_to_num(
        (matrix - batch["mean"].to_numpy()[:, None])
        / batch["deviation"].to_numpy()[:, None]
    )


def _compute_leading_eigenpair(
    series: DataFrame, days: np.ndarray, width: int
) -> tuple[float, np.ndarray]:
    """Return the leading eigenpair of the day-by-day Gram matrix, signed so the loadings have a non-negative sum."""
    basis = products = np.empty((len(days), 0))
    directions = np.random.default_rng(0).normal(size=(len(days), width))
    while True:
        new_basis = np.linalg.qr(np.hstack([basis, directions]))[0][:, basis.shape[1] :]
        new_products, day_sums = _multiply_by_gram(series, days, new_basis)
        basis = np.hstack([basis, new_basis])
        products = np.hstack([products, new_products])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ products)
        leading_vectors = eigenvectors[:, -2 * width :]
        basis = basis @ leading_vectors
        products = products @ leading_vectors
        directions = products[:, -width:] - basis[:, -width:] * eigenvalues[-width:]
        if np.linalg.norm(directions[:, -1]) <= _TOLERANCE * eigenvalues[-1]:
            return float(eigenvalues[-1]), (
                basis[:, -1] if day_sums @ basis[:, -1] >= 0 else -basis[:, -1]
            )


def _multiply_by_gram(
    series: DataFrame, days: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Gram matrix times ``basis`` and the daily sums of standardised returns in a single pass."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros((len(days), basis.shape[1] + 1))
        for batch in split_batches(batches):
            matrix = _standardise_returns(batch, days)
            partial_sum += matrix.T @ np.column_stack(
                [matrix @ basis, np.ones(len(matrix))]
            )
        yield pa.record_batch(
            {"place": np.arange(len(days)), "line": list(partial_sum)}
        )

    partial_sums = series.mapInArrow(
        multiply_partition, "place bigint, line array<double>"
    )
    summed_rows = (
        partial_sums.groupBy("place")
        .agg(Summarizer.sum(array_to_vector("line")).alias("line"))
        .collect()
    )
    total = np.array(
        [row.line.toArray() for row in sorted(summed_rows, key=lambda row: row.place)]
    )
    return total[:, :-1], total[:, -1]
