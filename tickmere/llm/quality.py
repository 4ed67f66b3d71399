"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Each rule scores a document between 0 and 1 and rejects it if the score exceeds a cutoff. The rules are fixed in
advance, so all labelled documents can serve as a holdout set.

Suppose a stratum has n documents labelled good and each of R rules rejects fewer than j of them. The probability
that the rules together reject more than a fraction a of all its good documents is then at most
P(Binomial(n, a) < R j), for any score distribution (Tukey, "Non-Parametric Estimation II", 1947). This exact
bound, with a Bonferroni correction across strata, gives the largest valid j. Any higher cutoff also satisfies
the bound, so the one with the fewest errors on the labels can be selected without further correction.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    ceil,
    col,
    create_map,
    desc,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)

from tickmere.llm.tables import checkpoint_and_maybe_broadcast, stored
from tickmere.llm.text_measures import TEXT_METRICS, compute_text_metrics
from tickmere.operators.joins import null_safe_join

# Each rule's score as a SQL expression over the text metrics. Only defined for documents with at least one word.
RULES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capital_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_phrases": "n_repeat_words / n_words",
    "long_words": "1 - n_words / word_chars",
}

# Documents that are too short to score or more than 20% repeated are rejected regardless of the labels.
BASE_FAILURE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Cutoffs are multiples of 1 / _N_SCORE_LEVELS, which caps the rows ranked per stratum regardless of its size.
_N_SCORE_LEVELS = 1000


@dataclass(frozen=True)
class FalseRejectionBound:
    """With probability ``confidence``, no stratum's false rejection rate exceeds ``false_rejection``."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
            )

    def allowance(self, n_good: int, n_strata: int) -> int:
        """Return the largest m with P(Binomial(``n_good``, false_rejection) < m) at most the per-stratum alpha."""
        alpha = (1 - self.confidence) / n_strata
        counts = range(math.ceil(n_good * self.false_rejection))
        return bisect_left(
            counts,
            True,
            key=lambda k: binomial_cdf(k, n_good, self.false_rejection) > alpha,
        )


def binomial_cdf(k: int, n: int, p: float) -> float:
    """Compute P(Binomial(n, p) <= k) for k up to the mean, omitting terms negligible at double precision."""
    log_binom_coeff = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    pmf_at_k = math.exp(log_binom_coeff + k * math.log(p) + (n - k) * math.log1p(-p))
    counts = np.arange(k, max(0, k - 50 - 10 * math.isqrt(k)), -1)
    return pmf_at_k * (1 + np.cumprod(counts * (1 - p) / ((n - counts + 1) * p)).sum())


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    bound: FalseRejectionBound = FalseRejectionBound(),
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Compute ``text`` metrics, calibrate cutoffs on ``labels`` per value of ``stratum_col`` and apply them.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Returns ``doc_id``, the metrics from
    :func:`~tickmere.llm.text_measures.compute_text_metrics`, ``stratum``, ``base_failed``, ``failed_rules`` and
    ``kept``. The bound applies to good documents not rejected by :data:`BASE_FAILURE` and assumes that the
    labelled ones are a random sample.

    Returns one row per input row, including null or duplicate ids; calibration deduplicates by id. Null or empty
    text fails the base rule. Null is treated as its own stratum. A stratum with too few good labels to satisfy
    the bound gets no cutoffs. Null and conflicting labels are ignored, and other columns are dropped.
    """
    metrics = stored(compute_text_metrics(docs, col(stratum_col)), "text-measures")
    return apply_cutoffs(
        metrics, calibrate_cutoffs(metrics, labels, bound, rules), rules
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    bound: FalseRejectionBound = FalseRejectionBound(),
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Select the ``cutoff`` with the fewest errors on ``labels`` for each ``stratum`` and ``rule``.

    Only cutoffs that satisfy ``bound`` and reject more bad labelled documents than good ones qualify.
    ``n_good``, ``good_rejected`` and ``bad_rejected`` report the supporting label counts.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("good"), F.max("quality").alias("best"))
        .filter("good = best")
    )
    levels = create_map(
        *[
            expr
            for name, score in rules.items()
            for expr in (lit(name), _quantise_score(score))
        ]
    )
    deduplicated = (
        metrics.filter(f"NOT ({BASE_FAILURE})")
        .groupBy("doc_id")
        .agg(F.min(struct("stratum", *TEXT_METRICS)))
    )
    holdout = (
        deduplicated.toDF("doc_id", "counts")
        .join(valid_labels, "doc_id")
        .select("counts.*", "good")
    )
    scored = holdout.select("stratum", "good", explode(levels).alias("rule", "level"))
    label_counts = F.sum("good").alias("n_good"), F.sum(1 - col("good")).alias("n_bad")
    histogram = stored(
        scored.groupBy("stratum", "rule", "level").agg(*label_counts), "score-histogram"
    )
    n_strata = histogram.select("stratum").distinct().count()

    @arrow_udf("long")
    def compute_allowance(n_good: pa.Array) -> pa.Array:
        sample_sizes = n_good.dictionary_encode()
        allowances = [
            bound.allowance(size, n_strata)
            for size in sample_sizes.dictionary.to_pylist()
        ]
        return pa.array(allowances, pa.int64()).take(sample_sizes.indices)

    rule_window = Window.partitionBy("stratum", "rule")
    level_desc_window = rule_window.orderBy(desc("level"))
    # Each candidate rejects scores at or above its level. Its cutoff is halfway to the next lower observed level.
    candidates = histogram.select(
        "stratum",
        "rule",
        (
            floor((col("level") + lead("level").over(level_desc_window)) / 2)
            / _N_SCORE_LEVELS
        ).alias("cutoff"),
        F.sum("n_good").over(rule_window).alias("n_good"),
        F.sum("n_good").over(level_desc_window).alias("good_rejected"),
        F.sum("n_bad").over(level_desc_window).alias("bad_rejected"),
    )
    effective = candidates.filter("cutoff IS NOT NULL AND bad_rejected > good_rejected")
    within_bound = effective.filter(
        len(rules) * (col("good_rejected") + 1) <= compute_allowance("n_good")
    )
    rank_window = rule_window.orderBy(
        col("good_rejected") - col("bad_rejected"), desc("cutoff")
    )
    return (
        within_bound.withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .drop("place")
    )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Flag documents using cutoffs from :func:`calibrate_cutoffs`, which may come from an earlier corpus."""
    cutoff_cols = {name: f"cutoff_{i}" for i, name in enumerate(rules)}
    pivot_exprs = [
        F.max(when(col("rule") == name, col("cutoff"))).alias(column)
        for name, column in cutoff_cols.items()
    ]
    joined = null_safe_join(
        metrics,
        checkpoint_and_maybe_broadcast(cutoffs.groupBy("stratum").agg(*pivot_exprs)),
        ["stratum"],
        "left",
    )

    violations = [
        when(_quantise_score(score) / _N_SCORE_LEVELS > col(cutoff_cols[name]), name)
        for name, score in rules.items()
    ]
    failed_rules = when(col("base_failed"), array()).otherwise(
        array_compact(array(*violations))
    )
    evaluated = joined.withColumn("base_failed", F.expr(BASE_FAILURE)).withColumn(
        "failed_rules", failed_rules
    )
    is_kept = ~col("base_failed") & (F.size("failed_rules") == 0)
    return evaluated.select(
        "doc_id",
        *TEXT_METRICS,
        "stratum",
        "base_failed",
        "failed_rules",
        is_kept.alias("kept"),
    )


def _quantise_score(score_expr: str) -> Column:
    return ceil(
        least(greatest(F.expr(score_expr), lit(0.0)), lit(1.0)) * _N_SCORE_LEVELS
    )
