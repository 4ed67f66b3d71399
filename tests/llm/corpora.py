"""Small synthetic corpora and reference implementations of logic shared by the corpus operators."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from tickmere.sources.tables import small_table

# Covers texts with no words, non-ASCII whitespace, and letters that only Unicode case folding changes.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "No\u00a0break\u2003here\x1cor\x85there\x00",
    "ÉCOLE école İstanbul STRASSE 🙂 𝔘nicode",
    "\n\nends\r\nwith breaks\n",
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    return small_table(spark, list(rows), schema).repartition(3)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a dummy column for each space-separated name, plus one whose name needs quoting."""
    return df.select(
        "*", *[lit("extra").alias(name) for name in [*column_names.split(), "odd.name"]]
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_counts = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_counts.values()) / partition_counts.total()


def reference_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
