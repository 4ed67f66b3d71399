"""Dividend and split adjustments derived from the ratio of adjusted close to close."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, lag

from tickmere.functions.dates import parse_date_prefix
from tickmere.functions.numbers import ratio
from tickmere.operators.bars import (
    BAR_KEY,
    MAX_LOG_RETURN,
    ticker_date_window,
    repartition_by_ticker,
)
from tickmere.operators.histories import history_start_offsets, map_histories
from tickmere.sources.prices import estimate_history_partitions, read_bars
from tickmere.sources.tables import Source

# Adjustment factor changes up to this size are treated as rounding noise in the vendor's prices.
BASIS_TOLERANCE = 0.001

# Largest log factor step attributed to a dividend. A larger step must also appear in the closes, as a split does.
_MAX_DIVIDEND = 0.1

# Split and reverse split ratios that are assumed when the close jumps by that much with no recorded adjustment.
_COMMON_SPLIT_RATIOS = (2, 3, 4, 5, 10)

# Maximum number of earlier bars used to confirm a factor step. Their collections must cover the day of the step.
_N_REFERENCE_BARS = 4


def adjusted_bars(spark: SparkSession, source: Source) -> DataFrame:
    """Scale open, high and low to the adjusted close's basis and flag the days on which that basis changes.

    Returns one row per current bar with a positive close and adjusted close; ``factor`` is ``adjclose / close``.
    """
    bars = read_bars(spark, source).where("close > 0 AND adjclose > 0")
    scaled = bars.withColumn("factor", ratio("adjclose", "close")).selectExpr(
        *BAR_KEY,
        "adjclose",
        "factor",
        *[f"double({name}) * factor AS adj_{name}" for name in ("open", "high", "low")],
    )
    changes = scaled.withColumn(
        "factor_change", col("factor") / lag("factor").over(ticker_date_window())
    )
    return changes.withColumn(
        "basis_changed", expr(f"(abs(factor_change - 1) > {BASIS_TOLERANCE}) IS true")
    )


def rebase_adjusted_closes(spark: SparkSession, source: Source) -> DataFrame:
    """Rebase each current bar's adjusted close to the ticker's latest collection and compute growth on that basis.

    An adjusted close reflects dividends and splits up to its collection date, so its ratio to the close
    is the adjustment between the bar date and the collection date. Chaining these ratios backwards from
    the latest day gives each day's ``factor``, which converts its close to ``rebased_adjclose``. A factor
    step is accepted only if earlier bars whose collections cover that day confirm it, and a split only if
    it explains the move in the close. A corrupt bar therefore does not affect other bars, and is itself
    rebased from whichever of its two prices is valid. A split between two collections appears in no ratio;
    it is detected from the jump in both prices and flagged as ``split_assumed``.
    """
    bars = (
        read_bars(spark, source)
        .where("close > 0 OR adjclose > 0")
        .select(
            *BAR_KEY,
            expr("IF(close > 0, double(close), NULL) AS close"),
            expr("IF(adjclose > 0, double(adjclose), NULL) AS adjclose"),
            expr("(close BETWEEN low * 0.9 AND high * 1.1) IS NOT false AS in_range"),
            greatest(parse_date_prefix("create_date"), "process_date").alias(
                "collected"
            ),
        )
    )
    schema = (
        "ticker string, process_date date, close double, adjclose double, "
        "factor double, rebased_adjclose double, adjclose_growth double, split_assumed boolean"
    )
    return map_histories(
        bars, _rebase, schema, estimate_history_partitions(spark, source)
    )


def infer_corporate_actions(spark: SparkSession, source: Source) -> DataFrame:
    """Infer dividends and splits from the price history, since no feed reports them.

    Each action is a step in the ``factor`` from :func:`rebase_adjusted_closes`, dated at the first bar after it.
    A small step is a ``dividend`` worth that fraction of the previous close. A large step is a split into
    ``split_ratio`` new shares per old share; the ratio is below one for a reverse split.
    """
    rebased = repartition_by_ticker(
        rebase_adjusted_closes(spark, source),
        estimate_history_partitions(spark, source),
    )
    lag_columns = {
        f"previous_{name}": lag(name).over(ticker_date_window())
        for name in ("factor", "close", "split_assumed")
    }
    steps = rebased.withColumns(lag_columns).withColumn(
        "step", expr("factor / previous_factor")
    )
    action_sql = f"""CASE WHEN abs(ln(step)) > {_MAX_DIVIDEND} THEN 'split'
                      WHEN step > 1 + {BASIS_TOLERANCE} THEN 'dividend' END"""
    actions = steps.withColumn("action", expr(action_sql)).where("action IS NOT NULL")
    return actions.selectExpr(
        "ticker",
        "process_date AS ex_date",
        "action",
        "IF(action = 'dividend', previous_close * (1 - 1 / step), NULL) AS dividend",
        "IF(action = 'split', step, NULL) AS split_ratio",
        "previous_split_assumed AS is_assumed",
    )


def _rebase(bars: pa.RecordBatch) -> pa.RecordBatch:
    """Rebase a batch of complete ticker histories, each to its latest adjustment basis."""
    start_offsets = np.unique(history_start_offsets(bars))
    input_columns = ("process_date", "collected", "close", "adjclose", "in_range")
    histories = zip(
        *(
            np.split(bars[name].to_numpy(zero_copy_only=False), start_offsets[1:])
            for name in input_columns
        )
    )
    factor, rebased, split_assumed = map(
        np.concatenate, zip(*(_rebase_history(*history) for history in histories))
    )
    previous = np.roll(rebased, 1)
    previous[start_offsets] = np.nan
    new_columns = {
        "factor": factor,
        "rebased_adjclose": pa.array(rebased, from_pandas=True),
        "adjclose_growth": pa.array(rebased / previous, from_pandas=True),
        "split_assumed": split_assumed,
    }
    return pa.record_batch(
        {name: bars[name] for name in (*BAR_KEY, "close", "adjclose")} | new_columns
    )


def _rebase_history(
    bar_date: np.ndarray,
    collection_date: np.ndarray,
    close: np.ndarray,
    adjclose: np.ndarray,
    in_range: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each bar's adjustment factor, its rebased adjusted close, and whether a split was assumed after it."""
    log_close = _mask_spikes(np.log(np.where(in_range, close, np.nan)))
    log_adjclose = np.log(adjclose)

    # Anchor each collection's basis to the last bar up to its date, or to the next if that bar adds no information.
    last_idx = np.searchsorted(bar_date, collection_date, side="right") - 1
    covers_next_bar = last_idx > np.arange(len(bar_date))
    is_valid_anchor = covers_next_bar & (
        (bar_date[last_idx] == collection_date)
        | (collection_date[last_idx] > collection_date)
    )
    anchor_idx = np.where(is_valid_anchor, last_idx, last_idx + 1)
    log_ratio = np.where(collection_date > bar_date, log_adjclose - log_close, np.nan)

    log_returns = _compute_log_returns(log_close)
    may_be_unrecorded_split = ~covers_next_bar & ~(
        np.abs(_compute_log_returns(log_adjclose) - log_returns) > _MAX_DIVIDEND
    )
    log_factor, split_assumed = _chain_adjustment_factors(
        log_ratio,
        anchor_idx,
        covers_next_bar,
        log_returns,
        _match_common_splits(log_returns) * may_be_unrecorded_split,
    )
    from_close = log_close + log_factor[:-1]
    from_adjclose = log_adjclose + log_factor[anchor_idx]
    use_adjclose = np.isnan(from_close) | (
        np.abs(from_adjclose - from_close) <= BASIS_TOLERANCE
    )
    return (
        np.exp(log_factor[:-1]),
        np.exp(np.where(use_adjclose, from_adjclose, from_close)),
        split_assumed,
    )


def _mask_spikes(log_close: np.ndarray) -> np.ndarray:
    """Replace a close with NaN if it is an outlier between two neighbours that are consistent with each other."""
    valid_idx = np.flatnonzero(~np.isnan(log_close))
    previous = log_close[valid_idx[:-2]]
    current = log_close[valid_idx[1:-1]]
    following = log_close[valid_idx[2:]]
    is_spike = (np.abs(current - previous) > MAX_LOG_RETURN) & (
        np.abs(following - previous) < 2 * _MAX_DIVIDEND
    )
    cleaned = log_close.copy()
    cleaned[valid_idx[1:-1][is_spike]] = np.nan
    return cleaned


def _compute_log_returns(log_prices: np.ndarray) -> np.ndarray:
    """Compute the forward log return from each non-NaN price to the next non-NaN price."""
    valid_idx = np.flatnonzero(~np.isnan(log_prices))
    log_returns = np.full(len(log_prices), np.nan)
    log_returns[valid_idx[:-1]] = np.diff(log_prices[valid_idx])
    return log_returns


def _match_common_splits(log_returns: np.ndarray) -> np.ndarray:
    """Return the log step of the common split ratio matching each return, or zero if none matches."""
    steps = np.log(_COMMON_SPLIT_RATIOS) * np.sign(np.nan_to_num(log_returns))[:, None]
    return (steps * (np.abs(log_returns[:, None] - steps) < _MAX_DIVIDEND)).sum(axis=1)


def _chain_adjustment_factors(
    log_ratio: np.ndarray,
    anchor_idx: np.ndarray,
    covers_next_bar: np.ndarray,
    log_returns: np.ndarray,
    unrecorded_splits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bar's log factor (plus a final zero for the latest basis) and whether a split was assumed after it.

    Iterates backwards over the bars that imply a step in the adjustment factor.
    """
    log_factor = np.zeros(len(log_ratio) + 1)
    split_assumed = np.zeros(len(log_ratio), bool)
    is_trusted = np.append(~np.isnan(log_ratio), True)
    idx = len(log_ratio)
    while True:
        implied_steps = log_ratio[:idx] + log_factor[anchor_idx[:idx]] - log_factor[idx]
        candidates = np.flatnonzero(
            (np.abs(implied_steps) > BASIS_TOLERANCE) | (unrecorded_splits[:idx] != 0)
        )
        if not len(candidates):
            return log_factor, split_assumed
        idx = candidates[-1]
        estimates = implied_steps[: idx + 1][
            (anchor_idx[: idx + 1] > idx) & is_trusted[: idx + 1]
        ][-_N_REFERENCE_BARS - 1 :]
        # Append a zero to break ties in favour of the smaller step.
        step = np.median(estimates if len(estimates) % 2 else np.append(estimates, 0))

        # The step occurs before the next trusted ratio. Place a split at the return that best matches it.
        residuals = np.abs(
            log_returns[idx : idx + 1 + is_trusted[idx + 1 :].argmax()] - step
        )
        offset = np.nan_to_num(residuals, nan=np.inf).argmin()
        if abs(step) > _MAX_DIVIDEND and residuals[offset] < min(
            abs(log_returns[idx + offset]), 2 * _MAX_DIVIDEND
        ):
            log_factor[: idx + offset + 1] += step
            continue
        if -_MAX_DIVIDEND <= step < -BASIS_TOLERANCE and (
            len(estimates) > 1 or covers_next_bar[idx]
        ):
            log_factor[: idx + 1] += step
        else:
            is_trusted[idx] = False
        log_factor[: idx + 1] += unrecorded_splits[idx]
        split_assumed[idx] = unrecorded_splits[idx] != 0
