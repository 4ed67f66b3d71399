"""Tests that stored bars give the same results as raw prices and let per-ticker jobs run without a shuffle."""

from __future__ import annotations

import pytest

from tests.comparing import assert_same_rows, connect_duckdb
from tickmere import WithBars, jobs, store_bars
from tickmere.sql_checks import build_check_sql

PER_TICKER_JOBS = [
    jobs.adjusted_bars,
    jobs.monthly_bars_in_range,
    jobs.monthly_growth_matrix,
    jobs.rolling_price_measures,
    jobs.ticker_performance,
    jobs.weekly_bars,
]


@pytest.fixture(scope="module")
def stored(spark, odd) -> WithBars:
    return store_bars(spark, odd, "odd_bars")


@pytest.mark.parametrize(
    "job",
    [
        *PER_TICKER_JOBS,
        jobs.serve_price_requests,
        jobs.closest_peers,
        jobs.stream_latest_stats,
    ],
)
def test_stored_bars_give_same_results_as_raw_prices(spark, odd, stored, job):
    assert_same_rows(
        job(spark, stored).toArrow(),
        connect_duckdb(odd).sql(build_check_sql(job)).to_arrow_table(),
    )


@pytest.mark.parametrize("job", PER_TICKER_JOBS)
def test_per_ticker_jobs_do_not_shuffle(spark, stored, capsys, job):
    job(spark, stored).explain()
    plan = capsys.readouterr().out
    assert "odd_bars" in plan and "Exchange" not in plan


def test_store_bars_does_not_overwrite_existing_directory(spark, odd, tmp_path):
    existing_file = tmp_path / "bars" / "kept.txt"
    existing_file.parent.mkdir()
    existing_file.write_text("earlier")
    with pytest.raises(FileExistsError):
        store_bars(spark, odd, "other_bars", out_dir=str(tmp_path))
    assert existing_file.exists()
