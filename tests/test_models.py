"""Test that the models are accurate out of sample and free of target leakage."""

from __future__ import annotations

import itertools
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from tests.comparing import connect_duckdb, sorted_rows
from tests.made_up import make_response
from tickmere import jobs
from tickmere.operators.moments import RidgeModel
from tickmere.plans.models.profiles import PROFILE_RATIOS
from tickmere.schemas import RATIO_METRICS, TABLE_SCHEMAS
from tickmere.sources.tables import read_table, small_table
from tickmere.sql_checks import with_shared_ctes


def query(source: str, statement: str):
    return connect_duckdb(source).sql(with_shared_ctes(statement)).df()


def with_replaced_column(spark, source: str, table: str, column: str, value) -> dict:
    """Return all tables in ``source``, with ``column`` of ``table`` replaced by ``value``."""
    tables = {name: read_table(spark, source, name) for name in TABLE_SCHEMAS}
    return {**tables, table: tables[table].withColumn(column, value)}


def test_held_out_prediction_matches_leave_one_out_fit(spark):
    rng = np.random.default_rng(10)
    features = rng.normal(size=(12, 2))
    targets = features @ [2, -1] + 5 + rng.normal(size=12)
    rows = [
        (index, *feature_row, target)
        for index, (feature_row, target) in enumerate(
            zip(features.tolist(), targets.tolist())
        )
    ]
    df = small_table(spark, rows, "place int, a double, b double, y double")
    predictions = sorted_rows(
        df.select("place", RidgeModel.fit(df, ["a", "b"], "y").held_out_prediction("y"))
    )

    design_matrix = np.column_stack([np.ones(12), features])
    for index, prediction in predictions:
        x_train = np.delete(design_matrix, index, 0)
        y_train = np.delete(targets, index)
        weights = np.linalg.solve(
            x_train.T @ x_train + np.diag([0, 1, 1]), x_train.T @ y_train
        )
        assert prediction == pytest.approx(design_matrix[index] @ weights, rel=1e-5)


@pytest.mark.parametrize("folder", ["sample", "odd"])
def test_clusters_have_low_inertia_and_exact_centroid_distances(spark, request, folder):
    source = request.getfixturevalue(folder)
    log_exprs = ", ".join(f"ln({name}::DOUBLE)" for name in PROFILE_RATIOS)
    positive_filter = " AND ".join(f"{name} > 0" for name in PROFILE_RATIOS)
    points = (
        query(
            source,
            f"SELECT ticker, {log_exprs} FROM latest_stats WHERE {positive_filter}",
        )
        .set_index("ticker")
        .sort_index()
    )
    points = (points - points.mean()) / points.std(ddof=0)

    result_pdf = (
        jobs.valuation_clusters(spark, source)
        .toPandas()
        .set_index("ticker")
        .sort_index()
    )
    assert list(result_pdf.index) == list(points.index)
    assert set(result_pdf["cluster"]) == set(
        range(min(6, len(points.drop_duplicates())))
    )
    distances = np.linalg.norm(
        points.to_numpy()[:, None]
        - points.groupby(result_pdf["cluster"]).mean().to_numpy(),
        axis=2,
    )
    assert result_pdf["distance"].to_numpy() == pytest.approx(
        distances[np.arange(len(result_pdf)), result_pdf["cluster"]], abs=1e-9
    )
    assert (distances.argmin(axis=1) == result_pdf["cluster"]).mean() >= 0.95
    assert (result_pdf["distance"] ** 2).sum() <= 0.4 * points.size


def test_tickers_with_identical_ratios_form_one_cluster(spark, tables):
    source = tables(
        ticker_stats=[
            {"ticker": ticker, **dict.fromkeys(PROFILE_RATIOS, "0.1")}
            for ticker in "ABC"
        ]
    )
    assert sorted_rows(jobs.valuation_clusters(spark, source)) == [
        (ticker, 0, 0) for ticker in "ABC"
    ]


def test_sector_inference_is_accurate_without_label_leakage(spark, sample):
    result_pdf = jobs.infer_sectors(spark, sample).toPandas().set_index("ticker")
    expected = query(sample, "SELECT ticker, gics_sector FROM latest_stats").set_index(
        "ticker"
    )["gics_sector"]
    assert (
        result_pdf["known_sector"].fillna("").to_dict() == expected.fillna("").to_dict()
    )
    labelled_pdf = result_pdf.dropna(subset="known_sector")
    assert result_pdf["predicted_sector"].isin(labelled_pdf["known_sector"]).all()
    assert (
        labelled_pdf["predicted_sector"] == labelled_pdf["known_sector"]
    ).mean() >= 0.8

    ticker = labelled_pdf.index.min()
    relabelled_sector = when(col("symbol") == ticker, "Invented").otherwise(
        col("gics_sector")
    )
    rerun_df = jobs.infer_sectors(
        spark,
        with_replaced_column(
            spark, sample, "ticker_summary", "gics_sector", relabelled_sector
        ),
    )
    assert (
        rerun_df.where(col("ticker") == ticker).first().predicted_sector
        == result_pdf.at[ticker, "predicted_sector"]
    )


def test_sector_inference_recovers_synthetic_sectors_and_corrects_wrong_label(
    spark, tables
):
    rng = np.random.default_rng(13)
    log_means = {"Food": 1.0, "Water": 2.0, "Chips": 3.0}
    true_sectors = {f"{sector}{i}": sector for sector in log_means for i in range(30)}
    stats = [
        {"ticker": ticker}
        | {
            name: f"{rng.lognormal(log_means[sector], 0.25):.2f}"
            for name in RATIO_METRICS
        }
        for ticker, sector in true_sectors.items()
    ]
    for row, invalid_value in zip(
        stats[::9], itertools.cycle(["N/A", None, "-3", "0"])
    ):
        row["trailing_p_over_e"] = invalid_value
    labels = true_sectors | {"Food0": None, "Water0": "Chips"}
    summary = [
        {"symbol": ticker, "gics_sector": sector} for ticker, sector in labels.items()
    ]

    result_df = jobs.infer_sectors(
        spark, tables(ticker_stats=stats * 2 + [{}], ticker_summary=summary * 2 + [{}])
    )
    assert sorted_rows(result_df) == sorted(
        (ticker, labels[ticker], sector) for ticker, sector in true_sectors.items()
    )


def test_sector_inference_handles_high_cardinality_labels(spark, tables):
    rng = np.random.default_rng(16)
    profiles = [
        dict(zip(RATIO_METRICS, map(str, rng.lognormal(8, 2, 7)))) for _ in range(1100)
    ]
    stats = [{"ticker": f"T{i}"} | profiles[i // 2] for i in range(2200)]
    summary = [
        {"symbol": f"T{i}", "gics_sector": f"Sector {i // 2}"} for i in range(2200)
    ]
    result_df = jobs.infer_sectors(
        spark, tables(ticker_stats=stats, ticker_summary=summary)
    )
    assert result_df.where("predicted_sector = known_sector").count() == 2200


def test_single_known_sector_is_predicted_only_for_other_tickers(spark, tables):
    stats = [
        {"ticker": "A", "trailing_p_over_e": "5"},
        {"ticker": "B"},
        {"ticker": "C", "price_over_book_mrq": "-1"},
    ]
    source = tables(
        ticker_stats=stats, ticker_summary=[{"symbol": "A", "gics_sector": "Food"}]
    )
    assert sorted_rows(jobs.infer_sectors(spark, source)) == [
        ("A", "Food", None),
        ("B", None, "Food"),
        ("C", None, "Food"),
    ]


def test_market_cap_estimates_are_accurate_without_target_leakage(spark, sample):
    result_pdf = (
        jobs.estimate_market_caps(spark, sample)
        .toPandas()
        .set_index("ticker")
        .astype(float)
    )
    assert (result_pdf["estimated_cap"] > 0).all()
    log_caps = np.log(result_pdf.dropna())
    assert (
        (log_caps["estimated_cap"] - log_caps["market_cap"]) ** 2
    ).mean() <= 0.2 * log_caps["market_cap"].var(ddof=0)

    ticker = log_caps.index.min()
    inflated_cap = when(col("ticker") == ticker, "900T").otherwise(
        col("market_cap_intraday_5")
    )
    rerun_df = jobs.estimate_market_caps(
        spark,
        with_replaced_column(
            spark, sample, "ticker_stats", "market_cap_intraday_5", inflated_cap
        ),
    )
    assert rerun_df.where(
        col("ticker") == ticker
    ).first().estimated_cap == pytest.approx(result_pdf.at[ticker, "estimated_cap"])


def test_missing_market_caps_are_estimated_when_proportional_to_net_income(
    spark, tables
):
    rng = np.random.default_rng(14)
    responses = [make_response("T0", feed="income_statement", error_text="timeout")]
    stats = [{}]
    held_out_caps = {}
    for i in range(200):
        ticker = f"T{i}"
        revenue = rng.lognormal(22, 1)
        margin = rng.lognormal(-2, 0.7)
        line_items = [
            ("total_revenue", [revenue, None]),
            (None, [1.0]),
            ("net_income", [np.nan, revenue * margin]),
        ]
        responses.append(
            make_response(ticker, feed="income_statement", line_items=line_items)
        )
        market_cap = 20 * revenue * margin
        if i % 10 == 0:
            held_out_caps[ticker] = market_cap
        stats.append(
            {
                "ticker": ticker,
                "market_cap_intraday_5": (
                    "N/A" if ticker in held_out_caps else f"{market_cap / 1e9:.4f}B"
                ),
            }
        )

    result_df = jobs.estimate_market_caps(
        spark, tables(statement_responses=responses, ticker_stats=stats * 2)
    )
    estimates = dict(
        sorted_rows(result_df.where("market_cap IS NULL"), "ticker", "estimated_cap")
    )
    assert estimates == pytest.approx(held_out_caps, rel=0.05)


def test_single_known_market_cap_yields_estimates_only_for_other_tickers(spark, tables):
    revenues = {
        "A": [1e9],
        "B": [None, 2e9],
        "LOSS": [-5.0],
        "ENDLESS": [np.inf, np.nan],
    }
    responses = [
        make_response(
            ticker, feed="income_statement", line_items=[("total_revenue", amounts)]
        )
        for ticker, amounts in revenues.items()
    ]
    stats = [
        {"ticker": "A", "market_cap_intraday_5": "3B"},
        {"ticker": "B", "market_cap_intraday_5": "-1B"},
    ]
    result_rows = sorted_rows(
        jobs.estimate_market_caps(
            spark, tables(statement_responses=responses, ticker_stats=stats)
        )
    )
    assert result_rows == [("A", 3e9, None), ("B", None, pytest.approx(6e9, rel=1e-3))]


@pytest.mark.parametrize("folder", ["sample", "odd"])
def test_volatility_forecast_beats_previous_month_baseline(spark, request, folder):
    source = request.getfixturevalue(folder)
    expected_pdf = query(
        source,
        """WITH months AS (
               SELECT ticker, date_trunc('month', process_date) AS month_start, stddev_samp(r) AS volatility
               FROM log_returns GROUP BY ALL HAVING count(*) >= 15 AND volatility > 0)
           SELECT earlier.volatility, this.volatility FROM months AS this JOIN months AS earlier USING (ticker)
           WHERE earlier.month_start = this.month_start - INTERVAL 1 MONTH AND year(this.month_start) >= 2021
           ORDER BY ticker, this.month_start""",
    )
    result_pdf = (
        jobs.forecast_monthly_volatility(spark, source)
        .toPandas()
        .sort_values(["ticker", "month_start"])
    )
    assert result_pdf[["previous", "actual"]].to_numpy() == pytest.approx(
        expected_pdf.to_numpy()
    )
    squared_log_errors = (
        np.log(result_pdf[["forecast", "previous"]].div(result_pdf["actual"], axis=0))
        ** 2
    )
    assert (
        squared_log_errors["forecast"].mean()
        <= 0.92 * squared_log_errors["previous"].mean()
    )


def test_volatility_forecast_has_no_lookahead_bias(spark, sample):
    def get_january_forecasts(source) -> dict:
        forecasts_df = jobs.forecast_monthly_volatility(spark, source).where(
            col("month_start") == date(2021, 1, 1)
        )
        return dict(sorted_rows(forecasts_df, "ticker", "forecast"))

    noisy_price_sql = (
        "string(try_cast(adjclose AS double) * (1 + pmod(hash(process_date), 9) / 100))"
    )
    perturbed_adjclose = expr(
        f"IF(process_date >= '2021', {noisy_price_sql}, adjclose)"
    )
    before = get_january_forecasts(sample)
    after = get_january_forecasts(
        with_replaced_column(
            spark, sample, "stock_prices", "adjclose", perturbed_adjclose
        )
    )
    assert len(before) > 50
    assert after == pytest.approx(before)
