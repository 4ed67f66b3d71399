"""Build the typed table of current bars from raw prices and upsert delivered files into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit, struct, when

from tickmere.functions.dates import parse_iso_date, month_partition_sql
from tickmere.functions.numbers import DECIMAL
from tickmere.operators.bars import BAR_KEY, current_bars
from tickmere.schemas import PRICE_VALUES, PRICES
from tickmere.session import run_concurrently
from tickmere.shuffles import count_splits, sized_shuffles
from tickmere.sources.deliveries import (
    select_valid_rows,
    parse_file_lines,
    deduplicate_deliveries,
    filter_feed_deliveries,
)
from tickmere.sources.storage import job_folder, materialise, write_table
from tickmere.sources.stored import StoredTable
from tickmere.sources.tables import Source, read_table

_BAR_VALUES = (*PRICE_VALUES, "create_date")
MERGED_SCHEMA = (
    f"ticker string, process_date date, {', '.join(f'{name} {DECIMAL}' for name in PRICE_VALUES)}, "
    "create_date string, action string"
)


def compact_latest_bars(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate raw prices to the most recently collected typed bar per ticker and day, with its raw row count.

    Writes the result to ``bars``, partitioned by ``month`` (yyyyMM). Rows without a ticker or a valid date
    are quarantined in ``set_aside`` with the reason, so every raw row is accounted for.
    """
    folder = job_folder(spark, "compact-bars", out_dir)
    prices = read_table(spark, source, "stock_prices")
    bars = current_bars(prices).withColumn(
        "month", expr(month_partition_sql("process_date"))
    )
    reason = when(isnull("ticker"), "no_ticker").when(
        parse_iso_date("process_date").isNull(), "bad_date"
    )
    rejected = prices.withColumn("reason", reason).filter("reason IS NOT NULL")
    with sized_shuffles(spark, count_splits(prices)):
        written_bars, _ = run_concurrently(
            spark,
            lambda: write_table(bars, f"{folder}/bars", part="month"),
            lambda: write_table(rejected, f"{folder}/set_aside"),
        )
    return written_bars.drop("month")


def merge_landed_prices(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered price files into ``current_bars`` and return the table with each bar's ``action``.

    The first call builds the table from the raw prices. A delivered bar is inserted if its key is new
    and replaces the stored one if it was collected later, so merging the same files again changes no
    bar. Only the affected month partitions are rewritten.
    """
    path = f"{job_folder(spark, 'merge-prices', out_dir)}/current_bars"
    table = StoredTable(
        spark, path, MERGED_SCHEMA, part=month_partition_sql("process_date")
    )
    prices = read_table(spark, source, "stock_prices")
    landed = read_table(spark, source, "landed_files")
    initial_bars = current_bars(prices).withColumn("action", lit("kept"))
    files = deduplicate_deliveries(filter_feed_deliveries(landed, PRICES))

    def load_updates() -> tuple[DataFrame, set[int]]:
        bars = materialise(
            current_bars(select_valid_rows(parse_file_lines(files, PRICES), PRICES))
        )
        return bars, table.parts_of(bars)

    with sized_shuffles(spark, count_splits(prices, landed)):
        (updates, affected_months), _ = run_concurrently(
            spark, load_updates, lambda: table.replace(0, initial_bars)
        )
        step = table.next_step()
        table.replace_parts(step, merge_bars(table.read(affected_months), updates))
    unaffected_bars = table.read(table.parts() - affected_months).withColumn(
        "action", lit("kept")
    )
    return unaffected_bars.unionByName(table.read_step(step))


def merge_bars(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``target``, recording the merge ``action`` for each bar."""
    old = target.select(*BAR_KEY, struct(*_BAR_VALUES).alias("old"))
    new = updates.select(*BAR_KEY, struct(*_BAR_VALUES).alias("new"))
    action = expr("""CASE WHEN old IS NULL THEN 'inserted'
                WHEN new.create_date IS NOT NULL AND (new.create_date <= old.create_date) IS NOT true THEN 'updated'
                ELSE 'kept' END""")
    joined = old.join(new, list(BAR_KEY), "full").withColumn("action", action)
    return joined.withColumn("bar", expr("IF(action = 'kept', old, new)")).select(
        *BAR_KEY, "bar.*", "action"
    )
