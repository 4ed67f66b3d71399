"""A skew-resistant alternative to a plain ``lag`` window."""

from __future__ import annotations

from collections.abc import Sequence


def lag_in_blocks_sql(
    table: str,
    columns: Sequence[str],
    key: str,
    block_exprs: Sequence[str],
    order_by: Sequence[str],
    value: str,
) -> str:
    """Build SQL that selects a table's distinct ``columns`` plus ``previous``, the lag of ``value`` per ``key``.

    ``order_by`` lists the sort columns (nulls last) and must include ``value``. ``block_exprs`` must split a key's
    rows into consecutive blocks in that order, so that no single task processes a whole key. A second scan over
    fewer columns finds each block's last value, which is prepended to the next block as a boundary row.
    """
    block_select = ", ".join(
        f"{expr} AS _block_{i}" for i, expr in enumerate(block_exprs)
    )
    block_cols = [f"_block_{i}" for i in range(len(block_exprs))]
    block_key = ", ".join([key, *block_cols])
    sort_fields = ", ".join(
        f"{name} IS NULL, {name}" for name in order_by[: order_by.index(value) + 1]
    )
    boundary_row = {
        key: key,
        value: f"lag(_last) OVER (PARTITION BY {key} ORDER BY {_nulls_last(block_cols)})",
    }
    return f"""
        SELECT {", ".join(columns)}, previous
        FROM (
            SELECT *, lag({value}) OVER (PARTITION BY {block_key} ORDER BY _is_own, {_nulls_last(order_by)}) AS previous
            FROM (
                SELECT *, {block_select}, true AS _is_own FROM (SELECT DISTINCT {", ".join(columns)} FROM {table})
                UNION ALL
                SELECT {", ".join(boundary_row.get(name, "NULL") for name in columns)}, {", ".join(block_cols)}, false
                FROM (SELECT {key}, {block_select}, max(struct({sort_fields})).{value} AS _last FROM {table} GROUP BY ALL)
            )
        )
        WHERE _is_own
    """


def _nulls_last(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} NULLS LAST" for name in columns)
