"""Test text metrics against pure Python, and the false rejection bound against exact arithmetic and unlabelled data."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tickmere.llm.quality import (
    FalseRejectionBound,
    binomial_cdf,
    calibrate_cutoffs,
    evaluate_quality,
)
from tickmere.llm.text_measures import TEXT_METRICS, compute_text_metrics

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )


def exact_binomial_cdf(k: int, n: int, p: Fraction) -> Fraction:
    return sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))


def test_text_metrics_match_python_reference(spark):
    rng = random.Random(10)
    fragments = ["a ", "A ", "a ", "é#|", "\n", "\n", "\r\n", " "]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)
    ]
    texts.append(random_text(rng, 200_000, 12))
    actual = sorted_rows(
        compute_text_metrics(table(spark, enumerate(texts)), lit(None)),
        "doc_id",
        *TEXT_METRICS[:6],
    )
    assert actual == [(i, *reference_counts(text)) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    "n_good, n_strata", [(0, 1), (58, 1), (59, 1), (500, 1), (500, 20), (3000, 4)]
)
def test_allowance_matches_exact_binomial_bound(n_good, n_strata):
    allowance = FalseRejectionBound(0.05, 0.95).allowance(n_good, n_strata)
    alpha = Fraction(1, 20 * n_strata)
    max_rate = Fraction(1, 20)
    assert (
        exact_binomial_cdf(allowance - 1, n_good, max_rate)
        <= alpha
        < exact_binomial_cdf(allowance, n_good, max_rate)
    )
    assert binomial_cdf(allowance, n_good, 0.05) == pytest.approx(
        float(exact_binomial_cdf(allowance, n_good, max_rate))
    )


def test_false_rejection_bound_constrains_calibrated_cutoff(spark):
    rng = random.Random(11)
    schema = "doc_id long, stratum string, " + ", ".join(
        f"{name} long" for name in TEXT_METRICS
    )
    good_rows = [
        (i, "ab"[i % 2], 100, 1000, rng.randrange(500), 0, 0, 1, 0) for i in range(2000)
    ]
    bad_rows = [
        (i, "ab"[i % 2], 100, 1000, rng.randrange(300, 600), 0, 0, 1, 0)
        for i in range(2000, 8000)
    ]
    labels_df = table(spark, [(i, int(i < 2000)) for i in range(8000)], LABELS)
    cutoffs = calibrate_cutoffs(
        table(spark, good_rows + bad_rows, schema),
        labels_df,
        rules={"symbols": "n_symbols / word_chars"},
    ).collect()
    assert {row.stratum for row in cutoffs} == {"a", "b"}
    for row in cutoffs:
        assert (
            20 < row.good_rejected < FalseRejectionBound().allowance(1000, n_strata=2)
        )
        assert (0.5 - row.cutoff) / 0.5 <= 0.05


def test_calibrates_cutoffs_per_stratum_and_skips_strata_with_few_labels(
    spark, without_broadcasts
):
    rng, rows, labels = random.Random(12), [], []
    for lang, n_docs in (("prose", 900), ("code", 900), (None, 900), ("rare", 60)):
        for i in range(n_docs):
            is_low_quality = i % 5 == 0
            text = random_text(rng, 30)
            text = (
                text.replace(" ", "## ") if is_low_quality or lang == "code" else text
            )
            labels += [(len(rows), int(not is_low_quality))] * (i % 2)
            rows.append(
                (
                    len(rows),
                    text.upper() if is_low_quality and lang == "code" else text,
                    lang,
                )
            )
    quality_df = evaluate_quality(
        table(spark, rows, DOCS), table(spark, labels, LABELS)
    )
    assert sorted_rows(quality_df, "doc_id", "kept") == [
        (i, i % 5 != 0 or lang == "rare") for i, _, lang in rows
    ]


def test_applies_base_rules_to_edge_case_rows(spark):
    phrase, rng = "a b c d e", random.Random(13)
    at_limit, over_limit = (
        f"{phrase} {random_text(rng, n_filler_words)} {phrase}"
        for n_filler_words in (40, 39)
    )
    rows = [
        (None, at_limit, None),
        (1, over_limit, "en"),
        (2, None, "en"),
        (2, None, "en"),
        (3, random_text(rng, 9), "en"),
    ]
    labels_df = table(spark, [(None, 1), (1, None), (3, 0), (3, 1)], LABELS)
    docs = with_conflicting_columns(table(spark, rows, DOCS), "stratum kept n_words")
    quality_df = evaluate_quality(docs, with_conflicting_columns(labels_df, "good"))
    expected = [(None, False, True), *[(i, True, False) for i in (1, 2, 2, 3)]]
    assert sorted_rows(quality_df, "doc_id", "base_failed", "kept") == expected
    assert (
        evaluate_quality(table(spark, [], DOCS), table(spark, [], LABELS)).collect()
        == []
    )
