"""Validate the distributed operators against naive implementations by forcing partitioning on small datasets."""

from __future__ import annotations

import itertools
import random
import statistics
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    map_keys,
    spark_partition_id,
    struct,
)

from tests.comparing import assert_matches_sql, sorted_rows
from tests.made_up import NOON, make_bar
from tickmere import jobs
from tickmere.operators import joins
from tickmere.operators.components import find_component_roots
from tickmere.operators.histories import compute_range_extrema
from tickmere.operators.joins import (
    broadcast_if_small,
    cross_join_tickers,
    join_as_of,
    salt_hot_keys,
)
from tickmere.operators.order_stats import (
    aggregate_with_medians,
    with_cumulative_counts,
)
from tickmere.operators.tiles import assign_tiles
from tickmere.operators.wide import collect_names_by_frequency, expand_map_to_columns
from tickmere.sources.tables import small_table


@pytest.fixture
def many_partitions(setting):
    setting("spark.sql.shuffle.partitions", 7)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.mark.parametrize("accuracy", [10, 100, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(
    spark, many_partitions, accuracy
):
    rng = random.Random(1)
    groups = {
        "even": [rng.random() for _ in range(20_000)],
        "odd": [rng.lognormvariate(0, 5) for _ in range(3001)],
        "ties": [float(rng.randint(1, 3)) for _ in range(5000)],
        "two values": [1.0] * 2000 + [2.0] * 2000,
        "nulls": [None, 3.0, None, 8.0],
        "only nulls": [None],
        None: [5.0],
    }
    df = small_table(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x double",
    )
    result_df = aggregate_with_medians(
        df.repartition(5),
        ["key"],
        {"middle": "x"},
        count("*").alias("n"),
        accuracy=accuracy,
    )
    non_null_values = {
        key: [value for value in values if value is not None]
        for key, values in groups.items()
    }
    assert {row.key: (row.n, row.middle) for row in result_df.collect()} == {
        key: (len(groups[key]), statistics.median(values) if values else None)
        for key, values in non_null_values.items()
    }


def test_cumulative_counts_span_range_partitions(spark, many_partitions):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 6 + ["cold", None]), sort_key, rng.randint(1, 3))
        for sort_key in rng.sample(range(9000), 900)
    ]
    result_df = with_cumulative_counts(
        small_table(spark, rows, "key string, x int, w int"), ["key"], ["x"], weight="w"
    )
    assert sorted(
        (row.x, row.n_before, row.n_group) for row in result_df.collect()
    ) == sorted(
        (
            x,
            sum(w for k, y, w in rows if k == key and y < x),
            sum(w for k, _, w in rows if k == key),
        )
        for key, x, _ in rows
    )


def test_connected_components_handle_long_chains_and_hubs(
    spark, many_partitions, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    rng = random.Random(3)
    chain = [f"c{i:03d}" for i in rng.sample(range(400), 400)]
    spokes = [f"s{i:03d}" for i in range(200)]
    edges = [
        *zip(chain, chain[1:]),
        *(("zhub", spoke) for spoke in spokes),
        ("é", "𝔸"),
        ("￮", "𝔸"),
        ("x", "x"),
        ("y", None),
    ]
    roots_df = find_component_roots(
        small_table(spark, edges * 2, "a string, b string").repartition(7)
    )
    expected = {
        node: min(component)
        for component in (chain, [*spokes, "zhub"], ["é", "𝔸", "￮"])
        for node in component
        if node != min(component)
    }
    assert sorted_rows(roots_df) == sorted(expected.items())


def test_each_ticker_pair_in_group_is_covered_by_exactly_one_tile(spark):
    tickers = [f"T{i}" for i in range(60)]
    df = small_table(
        spark,
        [("big", ticker) for ticker in tickers] + [("alone", "X")],
        "key string, ticker string",
    )
    tiles_df = (
        assign_tiles(df, ["key"], 10)
        .groupBy("low_block", "high_block")
        .agg(collect_list(struct("ticker", "block")))
    )
    pair_counts = Counter()
    for low_block, high_block, members in tiles_df.collect():
        assert len(members) < 40
        pair_counts.update(
            (a, b)
            for (a, i), (b, j) in itertools.combinations(sorted(members), 2)
            if i != j or low_block == high_block
        )
    assert pair_counts == Counter(itertools.combinations(sorted(tickers), 2))


@pytest.mark.parametrize("longest", [1, 7, 364])
def test_range_extrema_handle_variable_length_windows(longest):
    rng = np.random.default_rng(4)
    values = rng.integers(0, 1000, 600)
    ends = np.arange(600)
    starts = np.maximum(ends - rng.integers(0, longest, 600), 0)
    windows = [values[start : end + 1] for start, end in zip(starts, ends)]
    assert compute_range_extrema(values, starts, ends, np.maximum).tolist() == [
        window.max() for window in windows
    ]
    assert compute_range_extrema(values, starts, ends, np.minimum).tolist() == [
        window.min() for window in windows
    ]


@pytest.mark.parametrize(
    "job", [jobs.rolling_price_measures, jobs.exponential_averages]
)
def test_handles_price_histories_spanning_multiple_arrow_batches(
    spark, tables, setting, job
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    rng = random.Random(4)
    # HUGE's close prices differ only in digits beyond double precision.
    history_lengths = {
        "LONG": 300,
        "HUGE": 19,
        "EXACT": 64,
        **{f"SHORT{i}": i for i in range(1, 25)},
    }
    rows = [
        make_bar(
            ticker,
            date(1969, 1, 1) + timedelta(day),
            10**20 * (ticker == "HUGE") + rng.randint(0, 99),
        )
        for ticker, length in history_lengths.items()
        for day in rng.sample(range(1200), length)
    ]
    assert_matches_sql(spark, job, tables(stock_prices=rows))


def test_price_requests_match_sql_when_ranges_exceed_broadcast_limit(spark, odd):
    assert_matches_sql(spark, jobs.serve_price_requests, odd, max_broadcast_bytes=0)


@pytest.mark.parametrize(
    "job",
    [jobs.calendar_filled_prices, jobs.serve_price_requests, jobs.request_outcomes],
)
def test_handles_boundary_dates(spark, tables, job):
    days = ["0001-01-01", "1989-12-29", "2021-01-04", "2051-01-02", "9999-12-31"]
    date_ranges = [
        ("1/1/0001", "12/31/9999"),
        ("1/1/1900", "1/1/1950"),
        ("12/1/1989", "1/2/2051"),
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": NOON,
            "ticker": "default",
            "start_date": start,
            "end_date": end,
        }
        for request_id, (start, end) in enumerate(date_ranges)
    ]
    prices = [make_bar("A", day, 1) for day in days] + [
        make_bar("B", day, 2) for day in days[::4]
    ]
    source = tables(
        stock_prices=prices,
        ticker_summary=[{"symbol": "A"}, {"symbol": "B"}],
        ticker_requests=requests,
    )
    assert_matches_sql(spark, job, source)


def test_broadcasts_only_tables_within_size_limit(spark):
    df = small_table(spark, [("x" * 1000, 1), (None, 2)], "key string, n int")
    assert broadcast_if_small(df, max_bytes=1000) is None
    assert sorted_rows(broadcast_if_small(df, max_bytes=2000)) == sorted_rows(df)


@pytest.mark.parametrize(
    ("same_time", "facts"),
    [(True, [None, "x", None, None]), (False, [None, None, "x", None])],
)
def test_as_of_join_uses_latest_row_even_if_value_is_null(spark, same_time, facts):
    left_df = small_table(
        spark, [("a", 1), ("a", 2), ("a", 5), ("b", 9)], "key string, time int"
    )
    right_df = small_table(
        spark,
        [("a", 2, "x"), ("a", 5, None), ("c", 1, "y")],
        "key string, time int, fact string",
    )
    assert [
        row[2]
        for row in sorted_rows(
            join_as_of(left_df, right_df, "key", "time", same_time=same_time)
        )
    ] == facts


def test_cross_join_pairs_every_row_with_every_ticker(spark):
    tickers = [None, *"ABCDEFGHIJ"]
    joined_df = cross_join_tickers(
        spark.range(3),
        small_table(spark, [(ticker,) for ticker in tickers], "ticker string"),
    )
    assert sorted_rows(joined_df) == list(itertools.product(range(3), tickers))


def test_expands_all_map_keys_to_columns_beyond_pivot_limit(spark, setting):
    setting("spark.sql.pivotMaxValues", 2)
    df = spark.sql(
        "SELECT * FROM VALUES (1, map('a', 1, 'b', 2, 'rare', 3)), (2, map('a', 4, 'b', 5)) AS t(id, items)"
    )
    wide_df = expand_map_to_columns(
        df,
        "items",
        collect_names_by_frequency(df.select(explode(map_keys("items")))),
        always=["never"],
    )
    assert wide_df.columns == ["id", "never", "a", "b", "rare"]
    assert [tuple(row) for row in wide_df.orderBy("id").collect()] == [
        (1, None, 1, 2, 3),
        (2, None, 4, 5, None),
    ]


def test_salting_spreads_hot_key_join_across_partitions(
    spark, many_partitions, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    requests_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    bars_df = spark.range(200).selectExpr("id AS bar", "IF(id < 100, 0, id) AS key")
    salted_df, replicated_df = salt_hot_keys(requests_df, bars_df, ["key"])
    rows_per_partition = [
        n
        for _, n in salted_df.join(replicated_df, ["key", "_salt"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(rows_per_partition) == requests_df.join(bars_df, "key").count()
    assert max(rows_per_partition) < 0.4 * sum(rows_per_partition)


@pytest.mark.parametrize(
    "job", [jobs.serve_price_requests, jobs.request_outcomes, jobs.stream_paired_feeds]
)
def test_salting_preserves_results(spark, odd, monkeypatch, job):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    assert_matches_sql(spark, job, odd)
