"""Expand a map into columns whose names are derived from the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def collect_names_by_frequency(names: DataFrame) -> list[str]:
    """Collect all distinct non-null values of a one-column DataFrame, most frequent first, to build a schema."""
    counts = names.toDF("name").filter("name IS NOT NULL").groupBy("name").count()
    return [
        name
        for name, _ in sorted(
            counts.collect(), key=lambda row: (-row["count"], row["name"])
        )
    ]


def expand_map_to_columns(
    df: DataFrame, map_col: str, observed: Sequence[str], always: Sequence[str] = ()
) -> DataFrame:
    """Replace ``map_col`` with one column for each key in ``always`` and ``observed``.

    Keys are used as column names without sanitising. A key gets a numeric suffix if it is empty or collides,
    case-insensitively, with an existing column or an earlier (more frequent) key.
    """
    keys = [*always, *sorted(set(observed).difference(always))]
    used_names = {name.lower() for name in df.columns if name != map_col}
    column_names = {
        key: _unique_column_name(key, used_names)
        for key in dict.fromkeys([*always, *observed])
    }
    expanded_cols = [col(map_col)[lit(key)].alias(column_names[key]) for key in keys]
    map_index = df.columns.index(map_col)
    return df.select(
        *df.columns[:map_index], *expanded_cols, *df.columns[map_index + 1 :]
    )


def _unique_column_name(name: str, used_names: set[str]) -> str:
    candidate, suffix = name, 1
    while not candidate or candidate.lower() in used_names:
        suffix += 1
        candidate = f"{name}_{suffix}"
    used_names.add(candidate.lower())
    return candidate
