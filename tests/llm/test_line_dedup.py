"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random

import pytest

from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    max_partition_fraction,
    random_text,
    table,
    with_conflicting_columns,
)
from tickmere.llm.columns import WHITE_SPACE
from tickmere.llm.line_dedup import dedup_lines


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    suffix_pairs = [(left[1:], right[1:]), (left[1:], right), (left, right[1:])]
    return (
        left == right
        or max_edits > 0
        and any(within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs)
    )


def brute_force(texts: list[str | None], max_edits: int, min_chars: int) -> list[tuple]:
    seen, rows = [], []
    for doc_id, text in enumerate(texts):
        retained_lines, statuses = [], []
        for line in (text or "").split("\n"):
            stripped = line.strip(WHITE_SPACE)
            is_near_dup = any(
                min(len(stripped), len(other)) >= min_chars
                and within_edit_distance(stripped, other, max_edits)
                for other in seen
            )
            status = (
                "blank"
                if not stripped
                else "exact" if stripped in seen else "near" if is_near_dup else "new"
            )
            retained_lines += [line] * (status in ("blank", "new"))
            seen += [stripped] * (status in ("near", "new"))
            statuses += [status] * (status != "blank")
        rows.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(statuses),
                statuses.count("exact"),
                statuses.count("near"),
            )
        )
    return rows


def apply_random_edits(rng: random.Random, line: str) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.choice(
            [0, 31, 32, len(line) - 1, len(line), rng.randrange(len(line) + 1)]
        )
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "🙂"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize("max_edits, min_chars", [(0, 20), (1, 20), (2, 1)])
def test_matches_brute_force(spark, without_python_workers, max_edits, min_chars):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("aab é", k=length))
        for length in (2, 5, 19, 20, 31, 32, 33, 64, 65, 70)
    ]
    texts = EDGE_CASE_TEXTS + [
        "\n".join(apply_random_edits(rng, rng.choice(base_lines)) for _ in range(4))
        for _ in range(45)
    ]
    expected = brute_force(texts, max_edits, min_chars)
    assert sum(row[4] for row in expected) >= 20 * max_edits
    assert (
        sorted_rows(dedup_lines(table(spark, enumerate(texts)), max_edits, min_chars))
        == expected
    )


def test_handles_long_lines_repeated_chars_many_lines_and_hot_keys(
    spark, without_broadcasts
):
    long_line = random_text(random.Random(1), 40_000)
    many_lines = "\n".join(f"row {i}" for i in range(20_000))
    texts = [
        long_line,
        f"{long_line[:99_999]}X{long_line[99_999:]}\nmine",
        many_lines,
        f"{many_lines}\nlast",
    ]
    texts += [f"Subscribe to our newsletter today\nitem {i}" for i in range(300)]
    texts += ["-" * 100_000, "-" * 100_001]
    actual = dict(
        sorted_rows(dedup_lines(table(spark, enumerate(texts)), counts=False))
    )
    assert [actual[304], actual[305]] == [texts[304], ""]
    assert [actual[i] for i in range(6)] == [
        long_line,
        "mine",
        many_lines,
        "last",
        texts[4],
        "item 1",
    ]


def test_handles_edge_case_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None, "shared\nown"),
        (7, "shared\nfirst"),
        (7, "shared\nfirst"),
        (-3, "other"),
        (9, "other"),
        (9, "new"),
    ]
    docs = with_conflicting_columns(
        table(spark, rows), "doc version row lines first near line n_lines"
    )
    deduped_df = dedup_lines(docs)
    assert deduped_df.columns == [*docs.columns, "n_exact_repeats", "n_near_repeats"]
    assert sorted_rows(deduped_df, "doc_id", "text", "n_lines", "row") == [
        (None, "own", 2, "extra"),
        (-3, "other", 1, "extra"),
        *[(7, "shared\nfirst", 2, "extra")] * 2,
        (9, "", 1, "extra"),
        (9, "new", 1, "extra"),
    ]


def test_heavily_duplicated_row_does_not_skew_partitions(spark, small_tasks):
    columns = (
        "IF(id % 3 = 0, NULL, id) AS doc_id",
        "concat_ws(' ', 'line', doc_id) AS text",
        "sha2(string(id), 256)",
    )
    assert (
        max_partition_fraction(
            dedup_lines(spark.range(0, 9000, 1, 8).selectExpr(*columns))
        )
        < 0.1
    )


def test_empty_table(spark):
    assert dedup_lines(table(spark, [])).collect() == []
