"""Tests that the scans, shuffles and joins in physical plans scale to large tables."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tests.made_up import make_bar, weekdays
from tickmere import jobs
from tickmere.operators.bars import current_bars, compute_daily_returns
from tickmere.operators.companies import latest_stats
from tickmere.schemas import BAR_COLUMNS
from tickmere.sources.prices import read_closes
from tickmere.sources.tables import read_table


@pytest.fixture
def plan_of(capsys, setting):
    """Disable automatic broadcast joins and return a function that captures a DataFrame's physical plan."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.maxMetadataStringLength", 1000)

    def capture_plan(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def scans_of(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def scan_of(plan: str, table: str) -> str:
    (scan,) = scans_of(plan, table)
    return scan


@pytest.mark.parametrize(
    ("view", "table"),
    [(jobs.stats_view, "ticker_stats"), (jobs.stock_prices_view, "stock_prices")],
)
def test_view_pushes_down_ticker_filter(spark, sample, plan_of, view, table):
    scans = scans_of(plan_of(view(spark, sample).filter("ticker = 'AAA'")), table)
    assert scans and all("EqualTo(ticker,AAA)" in scan for scan in scans)


def test_bars_in_range_pushes_down_date_and_ticker_filters(spark, sample, plan_of):
    plan = plan_of(
        jobs.bars_in_range(spark, sample, "1/1/2020", "6/30/2020", "1wk", ["A", "B"])
    )
    for pushed_filter in (
        "GreaterThanOrEqual(process_date,2020-01-01)",
        "LessThanOrEqual(process_date,2020-06-30)",
        "In(ticker",
    ):
        assert pushed_filter in scan_of(plan, "stock_prices")
    assert plan.count("Exchange") == 2


def test_daily_returns_read_four_columns_and_shuffle_twice(spark, sample, plan_of):
    plan = plan_of(compute_daily_returns(read_closes(spark, sample)))
    read_schema = "process_date:string,adjclose:string,ticker:string,create_date:string"
    assert f"struct<{read_schema}>" in scan_of(plan, "stock_prices")
    assert plan.count("Exchange") == 2


@pytest.mark.parametrize(
    ("operator", "table"),
    [(current_bars, "stock_prices"), (latest_stats, "ticker_stats")],
)
def test_raw_rows_are_partially_aggregated_before_shuffle(
    spark, sample, plan_of, operator, table
):
    _, before_shuffle = plan_of(operator(read_table(spark, sample, table))).split(
        "Exchange"
    )
    assert "partial_max" in before_shuffle


def shuffle_keys(plan: str) -> list[set[str]]:
    """Return the hash partitioning columns of each shuffle, ordered from the plan root down to the scans."""
    return [
        set(re.findall(r"(\w+)#", keys))
        for keys in re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    ]


def test_price_view_shuffles_full_rows_twice_on_composite_keys_before_join(
    spark, sample, plan_of
):
    _, *full_row_keys, block_summary_keys, last_value_keys, _ = shuffle_keys(
        plan_of(jobs.stock_prices_view(spark, sample))
    )
    assert full_row_keys == [{"ticker", "_block_0", "_block_1"}, set(BAR_COLUMNS)]
    assert {"ticker"} == block_summary_keys < last_value_keys


def test_interval_classification_rescans_prices_once_after_aggregation(
    spark, sample, plan_of
):
    assert (
        len(
            scans_of(
                plan_of(jobs.classify_bar_intervals(spark, sample)), "stock_prices"
            )
        )
        == 1
    )


def test_interval_classification_never_joins_on_ticker_alone(spark, sample, plan_of):
    join_keys = re.findall(
        r"Join \[(.*?)\]", plan_of(jobs.classify_bar_intervals(spark, sample))
    )
    assert [set(re.findall(r"(\w+)#", keys)) for keys in join_keys] == [
        {"ticker", "_salt"},
        {"ticker", "create_date"},
    ]


def test_closest_peers_shuffles_by_sub_industry_and_block_pair(spark, sample, plan_of):
    _, udf_input_plan = plan_of(jobs.closest_peers(spark, sample)).split(
        "FlatMapGroupsInArrow"
    )
    assert shuffle_keys(udf_input_plan)[0] == {
        "gics_sub_industry",
        "low_block",
        "high_block",
    }


def test_sector_medians_use_salted_join(spark, sample, plan_of):
    _, join_input_plan = plan_of(jobs.sector_valuation_rollup(spark, sample)).split(
        "SortMergeJoin"
    )
    assert "_salt" in shuffle_keys(join_input_plan)[0]


def test_symbol_conflicts_never_shuffles_raw_rows_by_ticker_alone(
    spark, sample, plan_of
):
    plan_above_price_scan, _ = plan_of(jobs.symbol_conflicts(spark, sample)).split(
        "stock_prices.parquet"
    )
    assert shuffle_keys(plan_above_price_scan)[-1] == set(BAR_COLUMNS)


def test_hot_ticker_triggers_skew_join_when_dimension_is_not_broadcast(
    spark, tables, setting, plan_of
):
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    days = weekdays(date(2021, 1, 4), 40)
    skewed_bars = [
        make_bar("HOT", day, price) for day in days for price in range(1, 100)
    ]
    other_bars = [make_bar(f"T{i}", days[0], 1) for i in range(40)]
    view_df = jobs.stock_prices_view(
        spark,
        tables(
            stock_prices=skewed_bars + other_bars, ticker_summary=[{"symbol": "HOT"}]
        ),
    )
    assert len(view_df.collect()) == len(skewed_bars + other_bars)
    assert "SortMergeJoin(skew=true)" in plan_of(view_df)


@pytest.mark.parametrize(
    "job",
    [
        jobs.stats_view,
        jobs.stock_prices_view,
        jobs.uncollected_tickers,
        jobs.resolve_ticker_requests,
        jobs.sector_daily_breadth,
        jobs.closest_peers,
        jobs.approx_twin_series,
    ],
)
def test_plan_has_no_broadcast_cartesian_product_or_single_partition(
    spark, sample, plan_of, job
):
    assert not re.search(
        "Broadcast|CartesianProduct|SinglePartition", plan_of(job(spark, sample))
    )


@pytest.mark.parametrize("job", [jobs.daily_top_movers, jobs.top_companies_by_sector])
def test_top_n_limit_is_applied_before_shuffle(spark, sample, plan_of, job):
    assert re.search("WindowGroupLimit .*Partial", plan_of(job(spark, sample)))
