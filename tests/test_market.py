"""Validate peers, similar series, the market factor and quantile sketches against brute-force results."""

from __future__ import annotations

import itertools
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_matches_sql, connect_duckdb, sorted_rows
from tests.made_up import make_price_series, weekdays
from tickmere import jobs
from tickmere.plans.market.twins import LshParams
from tickmere.sql_checks import with_shared_ctes

DAYS = weekdays(date(2020, 1, 1), 200)


def query(source: str, statement: str) -> pd.DataFrame:
    return connect_duckdb(source).sql(with_shared_ctes(statement)).df()


def return_matrix(source: str) -> pd.DataFrame:
    """Build a date-by-ticker matrix of log returns for tickers with at least 60 returns."""
    matrix = query(source, "FROM log_returns").pivot(
        index="process_date", columns="ticker", values="r"
    )
    return matrix.loc[:, matrix.count() >= 60]


@pytest.fixture
def crowded(tables) -> str:
    """Create one industry with a ticker chain of decaying correlation, duplicate series, and one that goes flat."""
    rng = np.random.default_rng(8)
    chain_returns, rows = rng.normal(0, 0.02, len(DAYS)), []
    for ticker_id in rng.permutation(30):
        chain_returns = 0.93 * chain_returns + rng.normal(0, 0.0074, len(DAYS))
        rows += make_price_series(f"CHAIN{ticker_id:02d}", DAYS, chain_returns)
    shared_returns = rng.normal(0, 0.02, len(DAYS))
    for copy_id in range(12):
        rows += make_price_series(f"COPY{copy_id:02d}", DAYS, shared_returns)
    rows += (
        make_price_series("QUIET", DAYS, [*shared_returns[:100], *[0] * 100])
        + make_price_series("LATE", DAYS[120:], shared_returns)
        + make_price_series("BRIEF", DAYS[:50], shared_returns)
    )
    summary = [
        {"symbol": ticker, "gics_sub_industry": "Mills"}
        for ticker in {row["ticker"] for row in rows}
    ]
    return tables(stock_prices=rows, ticker_summary=summary)


@pytest.fixture
def decade(tables) -> str:
    """Create ten years of prices for uncorrelated tickers with no dominant principal component."""
    rng = np.random.default_rng(15)
    days = weekdays(date(2010, 1, 1), 2600)
    return tables(
        stock_prices=[
            row
            for n in range(12)
            for row in make_price_series(f"T{n}", days, rng.normal(0, 0.01, 2600))
        ]
    )


@pytest.mark.parametrize("job", [jobs.closest_peers, jobs.comoving_groups])
def test_tiling_preserves_results(spark, crowded, job):
    assert_matches_sql(spark, job, crowded, block_size=4)


@pytest.mark.parametrize(
    ("folder", "options"), [("sample", {}), ("odd", {}), ("crowded", {"block_size": 3})]
)
def test_similarity_search_has_no_false_positives_and_high_recall(
    spark, request, folder, options
):
    source = request.getfixturevalue(folder)
    matrix = return_matrix(source).fillna(0)
    unit_vectors = (matrix / np.linalg.norm(matrix, axis=0)).dropna(axis=1)
    cosines = unit_vectors.T @ unit_vectors
    expected = {
        pair: cosines.at[pair]
        for pair in itertools.combinations(sorted(unit_vectors), 2)
        if cosines.at[pair] >= 0.9
    }

    similar_pairs = sorted_rows(jobs.approx_twin_series(spark, source, **options))
    actual = {(a, b): similarity for a, b, similarity in similar_pairs}
    assert len(actual) == len(similar_pairs) >= 0.95 * len(expected) > 0
    assert actual == pytest.approx({pair: expected[pair] for pair in actual}, rel=1e-12)
    assert all(pair in actual for pair, cosine in expected.items() if cosine >= 0.97)


@pytest.mark.parametrize(
    ("folder", "options"),
    [("sample", {}), ("odd", {}), ("odd", {"width": 2}), ("decade", {})],
)
def test_market_factor_matches_leading_singular_vector(spark, request, folder, options):
    source = request.getfixturevalue(folder)
    matrix = return_matrix(source)
    matrix = matrix.loc[:, matrix.nunique() > 1]
    left_vectors, singular_values, _ = np.linalg.svd(
        ((matrix - matrix.mean()) / matrix.std()).fillna(0).T, full_matrices=False
    )

    result_pdf = (
        jobs.principal_market_factor(spark, source, **options)
        .toPandas()
        .set_index("ticker")
        .sort_index()
    )
    assert result_pdf["n_returns"].to_dict() == matrix.count().to_dict()
    assert result_pdf["loading"].to_numpy() == pytest.approx(
        left_vectors[:, 0] * np.sign(left_vectors[:, 0].sum()), abs=1e-10
    )
    assert result_pdf["explained_share"].to_numpy() == pytest.approx(
        singular_values[0] ** 2 / (singular_values**2).sum(), rel=1e-10
    )


@pytest.mark.parametrize("folder", ["sample", "odd"])
def test_approx_quantiles_are_observed_returns_within_rank_tolerance(
    spark, request, folder
):
    source = request.getfixturevalue(folder)
    returns_by_group = query(
        source,
        "SELECT coalesce(gics_sector, '') AS sector, year(process_date) AS year, list(r ORDER BY r) AS returns "
        "FROM log_returns LEFT JOIN companies USING (ticker) GROUP BY ALL",
    ).set_index(["sector", "year"])["returns"]
    result_rows = jobs.approx_return_quantiles(spark, source).collect()
    assert len(result_rows) == len(returns_by_group)
    for sector, year, n, *estimates in result_rows:
        returns = returns_by_group[sector or "", year]
        assert n == len(returns) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.01, 0.05, 0.5, 0.95, 0.99), estimates):
            ranks = (
                np.flatnonzero(np.isclose(returns, estimate, rtol=0, atol=1e-14)) + 1
            )
            assert np.abs(ranks - quantile * n).min() <= 0.002 * n + 1


@pytest.mark.parametrize("n_series", [10, 10**4, 10**7, 10**10])
def test_lsh_buckets_stay_sparse_as_series_count_grows(n_series):
    assert 2 ** LshParams.choose(n_series, 0.9, 0.99).band_bits >= 4 * n_series
