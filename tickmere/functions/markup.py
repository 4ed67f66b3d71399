"""Extraction of HTML tables, rows and cells using Spark's built-in string functions.

A single regex pass replaces all markup with short markers. Later steps split only on those markers,
so attributes, comments and tag case do not affect parsing. A Python UDF is needed only to decode
HTML entities, and it unescapes only cells that contain an ampersand.
"""

from __future__ import annotations

import html

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat,
    expr,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    when,
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
_MARKUP = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)"
    rf"|<(/?(?:table|tr|td|th))(?=[\s/>]){_ATTRIBUTES}"
    rf"|<[/!?]?[a-z]{_ATTRIBUTES}"
)
# Marker format: "<", NUL, the table/tr/td/th tag name (empty for other markup), ">".
_MARKER = "<\0$2>"
_OTHER_MARKER = "<\0>"
_ANY_MARKER = r"<\x00[^>]*>"
_CELL = r"(?is)<\x00td>(.*?)(?=<\x00|\z)"
_WHITE_SPACE = r"(?U)\s+"


def _accumulate_table_fragment(
    acc: Column, fragment: Column, table_number: int
) -> Column:
    """Update the nesting depth for a fragment starting at a table tag, and append it if it is in the target table."""
    opens_table = fragment.rlike(r"(?i)\A<\x00table>")
    depth = when(opens_table, acc.depth + 1).otherwise(greatest(acc.depth - 1, lit(0)))
    tables_seen = acc.seen + (opens_table & (depth == 1)).cast("int")
    fragment_text = when(depth == 1, fragment).otherwise(
        regexp_replace(fragment, _ANY_MARKER, "")
    )
    text = when(
        (tables_seen == table_number) & (depth > 0), concat(acc.text, fragment_text)
    ).otherwise(acc.text)
    return struct(depth.alias("depth"), tables_seen.alias("seen"), text.alias("text"))


def has_table(page: str) -> Column:
    """Check whether a page has an opening table tag outside comments and scripts, stopping at the first match."""
    open_tag_pattern = rf"<table(?=[\s/>]){_ATTRIBUTES}"
    return (
        col(page)
        .rlike(rf"(?is)\A(?:[^<]++|(?!{open_tag_pattern})(?>{_MARKUP}|<))*+<")
        .eqNullSafe(True)
    )


def extract_marked_table(page: str, table_number: int) -> Column:
    """Return table ``table_number`` (1-based) with its markup replaced by markers, or null if it does not exist.

    Nested tables are not counted: their text belongs to the enclosing cell.
    """
    fragments = split(regexp_replace(page, _MARKUP, _MARKER), r"(?i)(?=<\x00/?table>)")
    return aggregate(
        fragments,
        expr("named_struct('depth', 0, 'seen', 0, 'text', '')"),
        lambda acc, fragment: _accumulate_table_fragment(acc, fragment, table_number),
        lambda acc: when(acc.seen >= table_number, acc.text),
    )


def extract_data_rows(table: Column) -> Column:
    """Return the rows of a marked table that have at least one ``td``. Closing tags are optional."""
    return F.filter(
        split(table, r"(?i)<\x00/?tr>"), lambda row: row.rlike(r"(?i)<\x00td>")
    )


def extract_cells(row: str, n_cells: int) -> Column:
    """Return the text of the first ``n_cells`` ``td`` cells of a marked row, with HTML entities decoded."""
    cells = regexp_extract_all(replace(col(row), lit(_OTHER_MARKER)), lit(_CELL))
    # Mark the UDF as nondeterministic so that a downstream filter on a cell does not evaluate it again.
    return arrow_udf(_decode_entities, "array<string>").asNondeterministic()(
        F.slice(cells, 1, n_cells)
    )


def normalise_whitespace(cell: str) -> Column:
    """Collapse whitespace runs to single spaces and trim the ends, returning null if the result is empty."""
    return expr(f"nullif(trim(regexp_replace({cell}, r'{_WHITE_SPACE}', ' ')), '')")


def _decode_entities(rows: pa.Array) -> pa.Array:
    cells = rows.values
    has_ampersand = pc.match_substring(cells, "&")
    decoded = pa.array(
        [html.unescape(text) for text in cells.filter(has_ampersand).to_pylist()],
        cells.type,
    )
    return pa.ListArray.from_arrays(
        rows.offsets, pc.replace_with_mask(cells, has_ampersand, decoded)
    )
