"""Mixing data sources to target weights using weighted sampling without replacement.

Each source first contributes as many full epochs as fit in its target. The remainder is sampled in order of
exponential random keys divided by document quality weights (Efraimidis and Spirakis, "Weighted random sampling
with a reservoir", 2006). Neither an individual source nor the list of sources has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    nullif,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tickmere.llm.columns import SYMBOL, WORD, count_matches
from tickmere.llm.tables import checkpoint_and_maybe_broadcast, stored
from tickmere.operators.joins import null_safe_join
from tickmere.sources.storage import materialise

# Adds a ``weight`` column to a DataFrame that has one row per ``source`` with its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign the weights round-robin to the sources, sorted by name with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_exclusive_running_total(
            sources, [], [asc_nulls_last("source")], lit(1)
        )
        weight_idx = (col("before") % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            get(lit([float(x) for x in weights]), weight_idx).alias("weight"),
        )

    return assign_weights


def weights_from_table(table: DataFrame) -> WeightFunction:
    """Look up weights in a table of ``source`` and ``weight``. Duplicates are summed; missing sources count as 0."""
    weights = table.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return lambda sources: null_safe_join(sources, weights, ["source"], "left")


def prose_quality_weight(text_col: str = "text") -> Column:
    """Return a quality weight that is 1 for plain prose and 0.5 when 1% of the characters are markup or spam."""
    return 1 / (
        1 + 100 * count_matches(text_col, SYMBOL) / greatest(length(text_col), lit(1))
    )


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    quality: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    The budget, ``share`` of the total word count, is allocated to sources by weight. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the others. Documents are never split, so a
    source can miss its target by up to half a document. The plan is deterministic for the same rows and ``seed``,
    regardless of partitioning.

    For each input row of ``doc_id``, ``text`` and ``source``, returns ``doc_id``, ``source``, ``text_hash``, ``size``
    (word count), ``source_size``, ``target``, ``copies`` and ``taken`` (words across all copies). Null sources and ids
    are treated as ordinary values, and duplicate rows are counted separately. Texts without words and sources without
    a positive weight get no copies. Documents without a positive ``quality`` are sampled last. Other columns are ignored.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError("share must not be negative and max_epochs must be at least 1")
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    sampling_key = -log(uniform) / _positive_or_null(
        lit(1.0) if quality is None else quality
    )
    columns = (
        xxhash64("text").alias("text_hash"),
        count_matches("text", WORD).alias("size"),
        sampling_key.alias("key"),
    )
    doc_sizes = stored(docs.select("doc_id", "source", *columns), "document-sizes")

    sources = materialise(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = _compute_source_targets(weight_fn(sources), share, max_epochs)
    running_totals = with_exclusive_running_total(
        doc_sizes,
        ["source"],
        [asc_nulls_last("key"), "doc_id", "text_hash"],
        col("size"),
    )
    with_targets = null_safe_join(
        running_totals, checkpoint_and_maybe_broadcast(targets), ["source"], "left"
    )

    full_epochs = floor(col("target") / col("source_size"))
    in_partial_epoch = col("before") + col("size") / 2 <= col(
        "target"
    ) - full_epochs * col("source_size")
    copies = (
        when(col("size") > 0, full_epochs + in_partial_epoch.cast("long"))
        .otherwise(0)
        .alias("copies")
    )
    plan = with_targets.select(
        "doc_id", "source", "text_hash", "size", "source_size", "target", copies
    )
    return plan.withColumn("taken", col("copies") * col("size"))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` as many times as :func:`plan_mix` specifies, keeping all columns.

    Rows with the same id, source and text split their total copies evenly. They are ranked only when the split
    leaves a remainder, and the ranking is range-partitioned so that no single task handles all duplicates of a row.
    """
    fingerprint = xxhash64(
        isnull("doc_id"), isnull("source"), "source", "text_hash"
    ).alias("mark")
    join_keys = [coalesce("doc_id", lit(0)).alias("id"), fingerprint]
    agg_exprs = F.sum("copies").alias("copies"), count("*").alias("n_rows")
    copy_counts = checkpoint_and_maybe_broadcast(
        plan.groupBy(*join_keys).agg(*agg_exprs).filter("copies > 0")
    )
    rows = docs.select(
        "doc_id",
        "source",
        xxhash64("text").alias("text_hash"),
        struct("*").alias("row"),
    )
    sampled = rows.select(*join_keys, "row").join(copy_counts, ["id", "mark"])
    base_copies = sampled.selectExpr(
        "row", "explode(array_repeat(0, int(copies DIV n_rows)))"
    ).select("row")
    has_remainder = "copies % n_rows > 0"
    if copy_counts.filter(has_remainder).isEmpty():
        return base_copies.select("row.*")
    duplicates = materialise(
        sampled.filter(has_remainder).withColumn("turn", monotonically_increasing_id())
    )
    extra_copies = with_exclusive_running_total(
        duplicates, ["id", "mark"], ["turn"], lit(1)
    ).filter("before < copies % n_rows")
    return base_copies.union(extra_copies.select("row")).select("row.*")


def with_exclusive_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value: Column,
) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the preceding rows of each group.

    To avoid processing a whole group in one task, the rows are range-partitioned and each partition's running
    total is offset by the totals of the preceding partitions.
    """
    partitioned = materialise(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "part", spark_partition_id()
        )
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    totals = partitioned.groupBy("part", *group_cols).agg(F.sum(value).alias("total"))
    offset = F.sum("total").over(
        Window.partitionBy(*group_cols).orderBy("part").rowsBetween(*preceding_frame)
    )
    # Only a partition's first group can continue from an earlier one, so there is at most one offset per partition.
    partition_offsets = totals.select(
        "part", *group_cols, offset.alias("carried")
    ).filter("carried IS NOT NULL")
    local_total = F.sum(value).over(
        Window.partitionBy("part", *group_cols)
        .orderBy(*order_cols)
        .rowsBetween(*preceding_frame)
    )
    joined = null_safe_join(
        partitioned, broadcast(partition_offsets), ["part", *group_cols], "left"
    )
    return joined.select(
        *df.columns,
        (zeroifnull("carried") + coalesce(local_total, lit(0))).alias("before"),
    )


def _compute_source_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each ``target`` as weight times a common scale, raised until capped sources' excess is redistributed."""
    weighted = materialise(
        sources.withColumn(
            "weight", coalesce(_positive_or_null(col("weight")), lit(0.0))
        )
    )
    budget = share * (weighted.select(F.sum("source_size")).first()[0] or 0)
    weight = col("weight")
    capacity = col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = weight * scale >= capacity
        capped_total, uncapped_weight = weighted.select(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight))
        ).first()
        next_scale = (
            (budget - (capped_total or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return weighted.select(
                "source", "source_size", least(weight * scale, capacity).alias("target")
            )
        scale = next_scale


def _positive_or_null(weight: Column) -> Column:
    return nullif(greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0)), lit(0.0))
