"""Join helpers that Spark does not provide out of the box."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    count,
    desc,
    expr,
    last,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tickmere.sources.storage import materialise

# Maximum size of an explicitly broadcast table.
MAX_BROADCAST_BYTES = 128 * 2**20

# Spark's size estimate ignores rows replicated by salting, so cap the salts to keep the table safe to broadcast.
_MAX_SALTS = 1024

# A key is hot if it exceeds ROWS_PER_SALT rows. Keys outside the top _MAX_HOT_KEYS cannot hold a large share.
ROWS_PER_SALT, _MAX_HOT_KEYS = 500, 4096


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def salted_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], n_salts: int = 8
) -> DataFrame:
    """Left join ``rows`` to a much smaller lookup table with one row per key, using null-safe equality.

    Each key's rows are hashed into ``n_salts`` salts, and its lookup row is replicated for every salt.
    After a plain join, grouping by the same keys would reuse the join's partitioning, which prevents
    AQE from splitting skewed partitions. The salted join can still be split further.
    """
    salted = rows.withColumn("_salt", pmod(F.hash(*rows.columns), lit(n_salts)))
    replicated = lookup.withColumn(
        "_salt", expr(f"explode(sequence(0, {int(n_salts) - 1}))")
    )
    return null_safe_join(salted, replicated, [*keys, "_salt"], "left").drop("_salt")


def salt_hot_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both sides of a fan-out join, to be used as a join key alongside ``keys``.

    For each hot key, ``rows`` is spread over several salts and ``other`` is replicated for each. AQE would
    miss this skew because it only sees a join's input size. Triggers a Spark job to count ``rows`` by key.
    """
    n_salts = (
        least(ceil(count("*") / ROWS_PER_SALT), lit(_MAX_SALTS))
        .cast("int")
        .alias("_n_salts")
    )
    salt_counts = rows.groupBy(*keys).agg(n_salts).filter("_n_salts > 1")
    hot_keys = salt_counts.orderBy(desc("_n_salts")).limit(_MAX_HOT_KEYS).toArrow()
    if not hot_keys.num_rows:
        return rows.withColumn("_salt", lit(0)), other.withColumn("_salt", lit(0))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        counts = broadcast(
            df.sparkSession.createDataFrame(hot_keys, salt_counts.schema)
        )
        return (
            df.join(counts, list(keys), "left")
            .fillna(1, ["_n_salts"])
            .select(*df.columns, salt.alias("_salt"))
        )

    salted = add_salt(rows, pmod(xxhash64(*rows.columns), "_n_salts").cast("int"))
    return salted, add_salt(other, expr("explode(sequence(0, _n_salts - 1))"))


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` with a null-safe semi join on all columns of ``keys``, broadcast if small to avoid a shuffle."""
    broadcast_df = broadcast_if_small(keys.distinct())
    return null_safe_join(
        rows,
        keys.distinct() if broadcast_df is None else broadcast_df,
        keys.columns,
        "left_semi",
    )


def cross_join_tickers(work_items: DataFrame, tickers: DataFrame) -> DataFrame:
    """Cross join ``work_items``, such as runs or requests for the whole universe, with ``tickers``.

    The Cartesian product is intentional. Tickers are hashed into buckets and each work item is
    replicated to every bucket, so the load is spread evenly and neither side has to fit on a
    single executor.
    """
    n_buckets = min(
        int(work_items.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MAX_SALTS,
    )
    bucketed = tickers.withColumn(
        "_lane", expr(f"CAST(pmod(xxhash64(ticker), {n_buckets}) AS int)")
    )
    replicated = work_items.withColumn(
        "_lane", expr(f"explode(sequence(0, {n_buckets - 1}))")
    )
    return replicated.join(bucketed, "_lane").drop("_lane")


def join_as_of(
    left: DataFrame, right: DataFrame, key: str, time: str, *, same_time: bool = True
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    If ``same_time`` is False, only strictly earlier right rows match. Both sides are unioned and
    forward-filled per key, which takes one shuffle and avoids join fan-out. Deduplicate each side
    by key and time first.
    """
    value_cols = [name for name in right.columns if name not in (key, time)]
    right_packed = right.select(
        key, time, struct(*value_cols).alias("_fact"), lit(False).alias("_is_left")
    )
    timeline = left.withColumn("_is_left", lit(True)).unionByName(
        right_packed, allowMissingColumns=True
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy(time, asc("_is_left") if same_time else desc("_is_left"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = timeline.withColumn(
        "_fact", last("_fact", ignorenulls=True).over(fill_window)
    )
    return filled.filter("_is_left").select(*left.columns, "_fact.*")


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame | None:
    """Materialise a flat-schema DataFrame and return it with a broadcast hint, or None if it exceeds ``max_bytes``."""
    materialised = materialise(rows)
    sizes = [
        f"16 + coalesce(octet_length({name}), 0)" if dtype == "string" else "16"
        for name, dtype in rows.dtypes
    ]
    (n_bytes,) = materialised.selectExpr(
        f"coalesce(sum({' + '.join(sizes)}), 0)"
    ).first()
    return broadcast(materialised) if n_bytes <= max_bytes else None
