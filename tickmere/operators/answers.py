"""Extract feed rows and failed tickers from vendor responses (one response per attempt)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline

from tickmere.functions.labels import metric_position_sql
from tickmere.operators.picks import least_per_key
from tickmere.schemas import METRICS, PRICE_VALUES

# Maximum number of retries for a failed call.
DEFAULT_RETRIES = 3

# Use the second period listed in a statement, usually the fiscal year before the latest.
DEFAULT_STATEMENT_PERIOD = 2

# SQL predicates that a valid response must satisfy, in addition to having no error.
ANY_BODY_CONDITION = "true"
VALID_VALUATION_CONDITION = "array_size(periods) > 0 AND exists(line_items.line_label, label -> label IS NULL) IS NOT true"

_CALL_KEY = ("run_id", "ticker")


def has_period_sql(period_no: int) -> str:
    """Return a SQL predicate checking that a statement lists at least ``period_no`` periods."""
    if period_no < 1:
        raise ValueError("periods count from 1")
    return f"array_size(periods) >= {int(period_no)}"


def filter_valid_responses(
    responses: DataFrame, body_condition: str, retries: int
) -> DataFrame:
    """Keep responses within the retry limit that have no error and satisfy ``body_condition``."""
    return responses.filter(
        f"attempt <= {retries + 1} AND error_text IS NULL AND {body_condition}"
    )


def get_first_responses(responses: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return ``value_cols`` from the earliest attempt per run and ticker, with its fetch time as ``create_date``."""
    first_responses = least_per_key(
        responses, _CALL_KEY, ["attempt", "response_id", "fetched_at", *value_cols]
    )
    return first_responses.selectExpr(
        *_CALL_KEY, *value_cols, "fetched_at AS create_date"
    )


def summarise_outcomes(
    responses: DataFrame, body_condition: str, retries: int
) -> DataFrame:
    """Return the ``collected`` flag, response count (``n_answers``) and ``last_error`` per run and ticker."""
    retry_filter = f"FILTER (WHERE attempt <= {retries + 1})"
    flagged_df = responses.withColumn(
        "_usable", expr(f"error_text IS NULL AND {body_condition}")
    )
    return flagged_df.groupBy(*_CALL_KEY).agg(
        expr(f"count_if(_usable) {retry_filter} > 0 AS collected"),
        expr(f"count(*) {retry_filter} AS n_answers"),
        expr(
            f"max_by(coalesce(error_text, 'unusable answer'), (attempt, response_id)) {retry_filter} AS last_error"
        ),
    )


def failures(
    responses: DataFrame,
    body_condition: str,
    retries: int,
    expected_df: DataFrame | None = None,
) -> DataFrame:
    """Return the tickers that were requested but not collected in each run, with their last error.

    If ``expected_df`` (the distinct tickers of a single run) is given, tickers with no response are included too.
    """
    outcomes = summarise_outcomes(responses, body_condition, retries)
    if expected_df is not None:
        outcomes = (
            expected_df.join(outcomes, "ticker", "left")
            .fillna(0, ["n_answers"])
            .select(*outcomes.columns)
        )
    return outcomes.filter("collected IS NOT true").drop("collected")


def extract_stats_rows(
    responses: DataFrame, retries: int = DEFAULT_RETRIES
) -> DataFrame:
    """Return one stats row per run and ticker for the current valuation period, with one column per metric.

    Line items are matched by label rather than position, so a reordered response cannot misalign values.
    """
    indexed_df = filter_valid_responses(
        responses, VALID_VALUATION_CONDITION, retries
    ).withColumn(
        "_places",
        expr(
            f"transform(line_items.line_label, label -> {metric_position_sql('label')})"
        ),
    )
    metric_cols = {
        name: expr(
            f"get(get(line_items, int(array_position(_places, {position})) - 1).cells, 0)"
        )
        for position, name in enumerate(METRICS, 1)
    }
    metrics_df = indexed_df.withColumns(
        {"process_date": expr("periods[0]"), **metric_cols}
    )
    stats_df = get_first_responses(metrics_df, ["process_date", *METRICS])
    return stats_df.select("run_id", "process_date", *METRICS, "ticker", "create_date")


def extract_statement_rows(
    responses: DataFrame,
    period_no: int = DEFAULT_STATEMENT_PERIOD,
    retries: int = DEFAULT_RETRIES,
) -> DataFrame:
    """Return one row per run and ticker with the ``period`` at position ``period_no`` and a map of its ``items``.

    Duplicate items keep their first occurrence. Missing and NaN amounts become null.
    """
    amount_sql = f"nanvl(get(line.amounts, {period_no - 1}), NULL)"
    period_df = filter_valid_responses(
        responses, has_period_sql(period_no), retries
    ).withColumns(
        {
            "period": expr(f"periods[{period_no - 1}]"),
            "_names": expr("line_items.item_name"),
            "_amounts": expr(f"transform(line_items, line -> {amount_sql})"),
        }
    )
    statements = get_first_responses(period_df, ["period", "_names", "_amounts"])
    return statements.select(
        *_CALL_KEY,
        "period",
        map_from_arrays_keep_first("_names", "_amounts").alias("items"),
        "create_date",
    )


def extract_price_rows(
    responses: DataFrame, retries: int = DEFAULT_RETRIES
) -> DataFrame:
    """Return all bars with a non-null date from the first valid response per run and ticker. NaN becomes null."""
    first_responses = get_first_responses(
        filter_valid_responses(responses, ANY_BODY_CONDITION, retries), ["bars"]
    )
    bars = first_responses.select(*_CALL_KEY, "create_date", inline("bars")).filter(
        "bar_date IS NOT NULL"
    )
    price_exprs = [
        f"nanvl({name}, NULL) AS {name}" for name in PRICE_VALUES if name != "volume"
    ]
    return bars.selectExpr(
        "run_id",
        "bar_date AS process_date",
        *price_exprs,
        "volume",
        "ticker",
        "create_date",
    )


def map_from_arrays_keep_first(keys_col: str, values_col: str) -> Column:
    """Build a map from two parallel arrays, dropping null keys and keeping the first value for duplicate keys."""
    keys_sql = f"coalesce(array_distinct(array_compact({keys_col})), array())"
    value_sql = f"get({values_col}, CAST(array_position({keys_col}, name) AS int) - 1)"
    return expr(
        f"map_from_arrays({keys_sql}, transform({keys_sql}, name -> {value_sql}))"
    )
