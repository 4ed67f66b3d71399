"""Rule-based URL filtering, with a classifier as the fallback for URLs that match no rule.

Character-level models of accepted and rejected URLs give a per-character log-likelihood ratio. Platt scaling
on a holdout set (Platt, "Probabilistic Outputs", 1999) converts it to a rejection probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    exp,
    lit,
    octet_length,
    regexp_extract,
    row_number,
    struct,
    when,
    xxhash64,
)

from tickmere.llm.batches import slice_text_batches
from tickmere.llm.columns import ascii_lower, or_empty
from tickmere.llm.markov import MarkovModelPair, fit_markov_pair
from tickmere.sources.storage import materialise

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_SHORT_URL_BYTES = 16
_NEWTON_STEPS = 50


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Character-level models and the coefficients that map their log-likelihood ratio to rejection log-odds."""

    pair: MarkovModelPair
    slope: float
    intercept: float


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url`` by the longest matching rule, falling back to the model's rejection probability.

    If no ``model`` is given, one is fitted to the URLs labelled by the rules. If these do not cover both classes,
    unmatched URLs are allowed. Ties in rule length are broken by rule order.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability``, one row
    per input row, even for null or duplicate ids. A URL that is null or lacks ``://`` has an empty host and path
    and is classified by the model. URLs are never truncated, and other columns are dropped.
    """
    labelled_df = apply_rules(pages, rules)
    model = model or fit_url_model(
        labelled_df.select("url", (col("verdict") == BLOCK).alias("rejected"))
    )
    if model is None:
        log_ratio = probability = lit(None).cast("double")
    else:
        log_ratio = _log_ratio(model.pair, _normalise_url("url"))
        probability = 1 / (1 + exp(-model.slope * col("log_ratio") - model.intercept))
    scored_df = labelled_df.withColumn("log_ratio", log_ratio).withColumn(
        "block_probability", probability
    )
    model_verdict = when(col("block_probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored_df.withColumn("verdict", coalesce("verdict", model_verdict)).drop(
        "url"
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path`` and the longest matching ``rule`` and ``verdict`` (or nulls)."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a verdict is {ALLOW} or {BLOCK}")
    host, path = (
        regexp_extract(or_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed_df = pages.select(
        "page_id", "url", ascii_lower(host).alias("host"), path.alias("path")
    )
    rule_matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
    return parsed_df.withColumn("longest", longest_match).select(
        *parsed_df.columns, "longest.*"
    )


def fit_url_model(
    labelled_df: DataFrame, order: int = 4, sample_bytes: int = 400_000
) -> UrlModel | None:
    """Fit a model on ``url`` and ``rejected``, or return None if either class has fewer than two distinct URLs.

    Each class is deterministically sampled to at most ``sample_bytes``, which bounds the model size. A fifth of
    the sample is held out for calibration, with both classes weighted equally. Null labels are ignored.
    """
    urls = labelled_df.select(_normalise_url("url").alias("text"), "rejected").filter(
        col("rejected").isNotNull()
    )
    distinct_urls = urls.filter(octet_length("text") <= sample_bytes // 100).distinct()
    hash_order = xxhash64("text"), "text"
    window = Window.partitionBy("rejected").orderBy(*hash_order)
    # Limit the rows per class before the window shuffles each class into a single task.
    max_rows = sample_bytes // _SHORT_URL_BYTES
    class_dfs = [
        distinct_urls.filter(cond).orderBy(*hash_order).limit(max_rows)
        for cond in ("rejected", "NOT rejected")
    ]
    ranked_df = DataFrame.union(*class_dfs).withColumns(
        {
            "bytes_so_far": F.sum(octet_length("text")).over(window),
            "held_out": row_number().over(window) % 5 == 2,
        }
    )
    sample_df = materialise(ranked_df.filter(col("bytes_so_far") <= sample_bytes))

    holdout = (
        sample_df.filter("held_out")
        .select("text", "rejected")
        .toArrow()
        .sort_by("text")
    )
    is_rejected = holdout["rejected"].to_numpy()
    if is_rejected.all() or not is_rejected.any():
        return None
    model_pair = fit_markov_pair(
        sample_df.filter("NOT held_out").select("text", "rejected"), order
    )
    return UrlModel(
        model_pair,
        *_fit_logistic(
            model_pair.log_ratio(holdout["text"].combine_chunks()), is_rejected
        ),
    )


def _normalise_url(url_col: str) -> Column:
    return ascii_lower(or_empty(url_col))


def _log_ratio(model_pair: MarkovModelPair, text: Column) -> Column:
    @arrow_udf("double")
    def log_ratio(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [[], *(model_pair.log_ratio(batch["text"]) for batch in batches)]
            )
        )

    return log_ratio(text)


def _fit_logistic(scores: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit a logistic slope and intercept. Label smoothing keeps them finite when the classes are separable."""
    class_sizes = np.where(is_positive, is_positive.sum(), (~is_positive).sum())
    targets = np.where(is_positive, class_sizes + 1, 1) / (class_sizes + 2)
    design = np.column_stack([scores, np.ones(len(scores))])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T * (probs * (1 - probs) / class_sizes) @ design
        coefs += np.linalg.solve(
            hessian + 1e-6 * np.eye(2), design.T @ ((targets - probs) / class_sizes)
        )
    return float(coefs[0]), float(coefs[1])
