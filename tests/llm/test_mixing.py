"""Test source mixing against hand-computed targets and the expected weighted sampling distribution."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import array, col, get, lit

from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    max_partition_fraction,
    random_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tickmere.llm.mixing import (
    prose_quality_weight,
    plan_mix,
    apply_mix,
    weights_from_table,
    round_robin_weights,
    with_exclusive_running_total,
)

DOCS = "doc_id long, text string, source string"


def test_redistributes_excess_budget_and_takes_full_epochs_first(
    spark, without_broadcasts
):
    rng, rows = random.Random(17), []
    for source, n_docs in {"B": 10, "a": 50, "é": 640, None: 300}.items():
        rows += [
            (len(rows) + i, random_text(rng, 5 + i % 2 * 10), source)
            for i in range(n_docs)
        ]
    plan_df = plan_mix(table(spark, rows, DOCS), round_robin_weights([5, 2, 1]))
    # Of the 10,000-word budget, "B" is capped at 300. "a" then hits its cap of 1,500, and the rest is split 1:5.
    for source, target in {
        "B": 300,
        "a": 1500,
        "é": 8200 / 6,
        None: 8200 * 5 / 6,
    }.items():
        source_rows = plan_df.filter(col("source").eqNullSafe(source)).collect()
        epochs = target // source_rows[0].source_size
        assert (
            source_rows[0].target == pytest.approx(target)
            and abs(sum(row.taken for row in source_rows) - target) <= 7.5
        )
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 3)}
    reordered_plan_df = plan_mix(
        table(spark, reversed(rows), DOCS).repartition(5),
        round_robin_weights([5, 2, 1]),
    )
    assert sorted_rows(reordered_plan_df) == sorted_rows(plan_df)


def test_sampling_is_weighted_by_quality(spark):
    docs = table(spark, [(i, "word", "only") for i in range(15_000)], DOCS)
    quality = get(array(lit(None), lit(1), lit(4)), (col("doc_id") % 3).cast("int"))
    plan_df = plan_mix(docs, round_robin_weights([1]), quality, share=0.3)
    sample_counts = Counter(row.doc_id % 3 for row in plan_df.collect() if row.copies)
    # Both weight classes share a sampling key threshold t; a document of weight w is excluded with probability exp(-w t).
    assert sample_counts[0] == 0 and sample_counts.total() == 4500
    assert 1 - sample_counts[2] / 5000 == pytest.approx(
        (1 - sample_counts[1] / 5000) ** 4, abs=0.04
    )


def test_running_totals_carry_across_range_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(None if i < 700 else "small", i, i % 7) for i in range(1000)]
    result_df = with_exclusive_running_total(
        table(spark, rows, "source string, n int, size long"),
        ["source"],
        ["n"],
        col("size"),
    )
    expected = [
        total
        for group in (rows[:699], rows[700:-1])
        for total in accumulate((r[2] for r in group), initial=0)
    ]
    assert [
        running_total for _, running_total in sorted_rows(result_df, "n", "before")
    ] == expected


def test_applied_mix_matches_plan_for_edge_case_rows(spark):
    rows = [(i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "a b c", None)] * 3 + [
        (50, "a b c", None),
        (50, "d e f", None),
        (60, "never taken", "unlisted"),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, DOCS), "size key part copies row id mark weight"
    )
    weights = weights_from_table(
        table(
            spark,
            [("odd", 1.0), (None, 1.0), (None, 1.0)],
            "source string, weight double",
        )
    )
    plan_df = plan_mix(docs, weights, prose_quality_weight())
    assert Counter(sorted_rows(plan_df, "doc_id", "size")) == Counter(
        (i, len(split_words(text))) for i, text, _ in rows
    )
    assert plan_df.filter("(size = 0 OR doc_id = 60) AND copies > 0").isEmpty()

    mixed_df = apply_mix(docs, plan_df)
    assert mixed_df.columns == docs.columns
    planned_copies = Counter(
        row.doc_id for row in plan_df.collect() for _ in range(row.copies)
    )
    assert (
        Counter(row.doc_id for row in mixed_df.collect()) == planned_copies
        and planned_copies[None] >= 3
    )


def test_copies_are_spread_across_duplicate_rows_without_partition_skew(
    spark, small_tasks
):
    columns = (
        "7L AS doc_id",
        "'a b' AS text",
        "'only' AS source",
        "sha2(string(id), 256) AS note",
    )
    docs = spark.range(0, 4000, 1, 8).selectExpr(*columns)
    mixed_df = apply_mix(docs, plan_mix(docs, round_robin_weights([1]), share=1.25))
    assert Counter(Counter(row.note for row in mixed_df.collect()).values()) == {
        1: 3000,
        2: 1000,
    }
    assert max_partition_fraction(mixed_df) < 0.2


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_input_or_null_text_yields_empty_mix(spark, rows):
    docs = table(spark, rows, DOCS)
    plan_df = plan_mix(docs, round_robin_weights([5, 2, 1]))
    assert sorted_rows(plan_df, "source_size", "target", "taken") == [
        (0, 0.0, 0)
    ] * len(rows)
    assert apply_mix(docs, plan_df).collect() == []
