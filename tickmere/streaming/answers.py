"""Streaming jobs that monitor vendor responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit, window

from tickmere.functions.dates import month_partition_sql
from tickmere.operators.joins import salt_hot_keys
from tickmere.session import run_concurrently
from tickmere.sources.storage import materialise
from tickmere.sources.tables import Source
from tickmere.streaming.job import StreamJob

# An outage is a window with at least this many responses, more than half of which are errors.
MIN_ALERT_RESPONSES = 5

_CALL_KEY = ("run_id", "ticker")
_RATES_SCHEMA = (
    "feed string, span_start timestamp_ntz, span_end timestamp_ntz, n_answers bigint, n_errors bigint, "
    "error_rate double, alert boolean"
)
_RESPONSES_SCHEMA = "run_id bigint, ticker string, is_price boolean, response_id bigint, fetched_at timestamp_ntz, n_bars int"
_PAIRS_SCHEMA = (
    "run_id bigint, ticker string, valuation_id bigint, price_id bigint, valuation_at timestamp_ntz, "
    "price_at timestamp_ntz, n_bars int"
)


def stream_fetch_error_rates(
    spark: SparkSession,
    source: Source,
    *,
    span: str = "10 minutes",
    slide: str = "5 minutes",
    **options,
) -> DataFrame:
    """Compute the vendor's error rate per feed over sliding windows, setting ``alert`` during outages.

    The state store holds two counts per feed and window. Windows updated by a batch are upserted into ``error_rates``.
    """
    job = StreamJob(spark, source, "error-rates", **options)
    rates_table = job.table(
        "error_rates", _RATES_SCHEMA, part=month_partition_sql("span_start")
    )

    def read_responses(table_name: str, feed: str) -> DataFrame:
        return job.read(table_name).select(
            lit(feed).alias("feed"), "fetched_at", "error_text"
        )

    responses = read_responses("valuation_responses", "stats").unionByName(
        read_responses("price_responses", "prices")
    )
    counts = responses.groupBy("feed", window("fetched_at", span, slide)).agg(
        count("*").alias("n_answers"), count("error_text").alias("n_errors")
    )
    window_rates = counts.selectExpr(
        "feed",
        "window.start AS span_start",
        "window.end AS span_end",
        "n_answers",
        "n_errors",
        "n_errors / n_answers AS error_rate",
        f"n_answers >= {MIN_ALERT_RESPONSES} AND 2 * n_errors > n_answers AS alert",
    )
    job.upsert(window_rates, rates_table, ["feed", "span_start"])
    return rates_table.read()


def stream_paired_feeds(
    spark: SparkSession, source: Source, *, minutes: int = 60, **options
) -> DataFrame:
    """Join valuation and price responses for the same run and ticker fetched within ``minutes`` of each other.

    An unmatched response gets its own row, which is retracted if a late match arrives. A stream-stream
    join cannot retract rows, so successful responses are stored in ``answers`` and each
    batch recomputes the join for the (run, ticker) keys it contains.
    """
    job = StreamJob(spark, source, "paired-feeds", **options)
    responses_table = job.table("answers", _RESPONSES_SCHEMA, part="run_id")
    pairs_table = job.table("pairs", _PAIRS_SCHEMA, part="run_id")

    def read_responses(table_name: str, is_price: str, n_bars: str) -> DataFrame:
        successful = job.read(table_name).filter("error_text IS NULL")
        return successful.selectExpr(
            "run_id",
            "ticker",
            f"{is_price} AS is_price",
            "response_id",
            "fetched_at",
            f"{n_bars} AS n_bars",
        )

    def upsert_pairs(batch: DataFrame, step: int) -> None:
        affected = materialise(
            batch.unionByName(
                responses_table.read_beside(batch, _CALL_KEY, before=step)
            )
        )
        run_concurrently(
            spark,
            lambda: responses_table.append(step, batch),
            lambda: pairs_table.upsert(
                step, join_responses_by_time(affected, minutes), _CALL_KEY
            ),
        )

    valuations = read_responses("valuation_responses", "false", "int(NULL)")
    job.run(
        valuations.unionByName(
            read_responses("price_responses", "true", "coalesce(array_size(bars), 0)")
        ),
        upsert_pairs,
    )
    return pairs_table.read()


def join_responses_by_time(responses: DataFrame, minutes: int) -> DataFrame:
    """Full outer join valuation and price responses on run, ticker and a time tolerance of ``minutes``.

    Timestamps are bucketed by ``minutes``, so a response is compared only with those in its own and
    the two adjacent buckets, however often its ticker was requested. Skewed buckets are salted.
    """
    bucket = expr(
        f"timestampdiff(MINUTE, TIMESTAMP_NTZ '0001-01-01', fetched_at) div {int(minutes)}"
    )
    valuations, prices = (
        responses.filter(side).withColumn("slot", bucket)
        for side in ("NOT is_price", "is_price")
    )
    join_condition = expr(
        "own.run_id = other.run_id AND own.ticker = other.ticker AND own.slot = other.slot AND own._salt = other._salt "
        f"AND abs(timestampdiff(MICROSECOND, own.fetched_at, other.fetched_at)) <= {int(minutes) * 60_000_000}"
    )

    def range_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        exploded_right = right.withColumn(
            "slot", expr("explode(array(slot - 1, slot, slot + 1))")
        )
        left, exploded_right = salt_hot_keys(left, exploded_right, [*_CALL_KEY, "slot"])
        return left.alias("own").join(
            exploded_right.alias("other"), join_condition, how
        )

    with_valuation = range_join(valuations, prices, "left").selectExpr(
        "own.run_id",
        "own.ticker",
        "own.response_id AS valuation_id",
        "other.response_id AS price_id",
        "own.fetched_at AS valuation_at",
        "other.fetched_at AS price_at",
        "other.n_bars",
    )
    unmatched_prices = range_join(prices, valuations, "left_anti").selectExpr(
        "run_id",
        "ticker",
        "response_id AS price_id",
        "fetched_at AS price_at",
        "n_bars",
    )
    return with_valuation.unionByName(unmatched_prices, allowMissingColumns=True)
