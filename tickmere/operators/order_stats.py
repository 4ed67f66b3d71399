"""Exact medians and ranks for groups that are too large for one task.

Spark's ``median`` and ranking window functions process each group in a single task, and a sector or
month can hold an arbitrarily large share of the ticker universe.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile_approx, spark_partition_id

from tickmere.operators.joins import null_safe_join, salted_lookup_join
from tickmere.sources.storage import materialise


def aggregate_with_medians(
    df: DataFrame,
    keys: Sequence[str],
    medians: Mapping[str, str],
    *extra_aggs: Column,
    accuracy: int = 10_000,
) -> DataFrame:
    """Group by ``keys`` and compute ``extra_aggs`` and exact ``medians``, a map of output name to double column.

    The first pass uses approximate percentiles to bound each group's median. The second counts the
    values at or below the lower bound and collects only those strictly between the bounds. At the default
    accuracy that is under 0.1% of the group, regardless of ties. Nulls are ignored; for an even count,
    the median is the mean of the two middle values.
    """
    margin = 3 / accuracy
    bounds = df.groupBy(*keys).agg(
        *[
            percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy).alias(
                f"_bracket_{name}"
            )
            for name, value_col in medians.items()
        ]
    )
    median_aggs = [
        expr(
            f"""named_struct(
                'n', count({value_col}),
                'n_to_low', count_if({value_col} <= _bracket_{name}[0]),
                'low', min(_bracket_{name}[0]),
                'high', min(_bracket_{name}[1]),
                'inside', sort_array(collect_list({value_col}) FILTER (
                    WHERE {value_col} > _bracket_{name}[0] AND {value_col} < _bracket_{name}[1]))) AS {name}"""
        )
        for name, value_col in medians.items()
    ]
    grouped = (
        salted_lookup_join(df, bounds, keys)
        .groupBy(*keys)
        .agg(*extra_aggs, *median_aggs)
    )
    return grouped.withColumns({name: _median_from_counts(name) for name in medians})


def _median_from_counts(stats: str) -> Column:
    def value_at_sql(rank: str) -> str:
        index = f"CAST({rank} - {stats}.n_to_low AS int)"
        return f"IF({rank} <= {stats}.n_to_low, {stats}.low, coalesce(get({stats}.inside, {index} - 1), {stats}.high))"

    return expr(
        f"({value_at_sql(f'({stats}.n + 1) div 2')} + {value_at_sql(f'{stats}.n div 2 + 1')}) / 2"
    )


def with_cumulative_counts(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Add ``n_before``, the total weight of the preceding rows in the group, and ``n_group``, the group's total.

    ``order_by`` must be unique within a group; to rank with ties, aggregate them into ``weight`` first.
    Rows are range-partitioned evenly, and only the partition totals are accumulated per group.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are sampled, so materialise to give both branches below the same partitioning.
    partitioned = materialise(
        partitioned.withColumn("_weight", expr(f"CAST({weight} AS bigint)"))
    )

    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum("_weight").alias("_total"))
        .select(
            *keys,
            "_range",
            (
                F.sum("_total").over(group_window.orderBy("_range")) - col("_total")
            ).alias("_offset"),
            F.sum("_total").over(group_window).alias("n_group"),
        )
    )
    local_offset = F.sum("_weight").over(
        Window.partitionBy(*keys, "_range").orderBy(*order_by)
    ) - col("_weight")
    joined = null_safe_join(
        partitioned.withColumn("_within", local_offset), offsets, [*keys, "_range"]
    )
    return joined.select(*df.columns, expr("_offset + _within AS n_before"), "n_group")
