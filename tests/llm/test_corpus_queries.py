"""End-to-end tests for the corpus queries and pipeline."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows, connect_duckdb, sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
)
from tickmere.llm import queries
from tickmere.sources.storage import materialise
from tickmere.sql_checks import build_check_sql

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(
    spark, data_dir: Path, texts: list[str | None], labels: list[tuple] = ()
) -> str:
    rows = [
        (i, text, "en", "ab"[i % 2], text and len(text) or 0)
        for i, text in enumerate(texts)
    ]
    table(spark, rows, DOCS).write.parquet(str(data_dir / "documents.parquet"))
    table(spark, labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query, name",
    [(queries.near_duplicate_groups, "documents"), (queries.archived_pages, "pages")],
)
def test_query_matches_reference_sql(spark, sample, query, name):
    connection = connect_duckdb(sample)
    connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
    assert_same_rows(
        query(spark, sample).toArrow(),
        connection.sql(build_check_sql(query)).to_arrow_table(),
    )


def test_digests_match_known_values(spark, tmp_path):
    # These are dummy credentials.
    data_dir = write_corpus(
        spark, tmp_path, [None, "a a", f"é token={'ab' * 12} Bearer {'x' * 20}"]
    )
    assert sorted_rows(queries.piece_digests(spark, data_dir))[:2] == [
        (0, 1, sha256("2"), sha256("")),
        (1, 3, sha256("264 264 2"), sha256("a a")),
    ]
    assert sorted_rows(queries.secret_spans(spark, data_dir))[1:] == [
        (1, 0, 0, 0, sha256(""), ""),
        (
            2,
            1,
            0,
            1,
            sha256("assign:2:32,hex:8:32"),
            "assign:2:32,hex:8:32,bearer:33:60",
        ),
    ]


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(18)
    clean = [random_text(rng, 40) for _ in range(200)]
    noisy = [random_text(rng, 40).replace(" ", "### ") for _ in range(20)]
    texts = [
        *clean,
        *noisy,
        "too short",
        clean[0],
        f"{clean[2]} with more",
        clean[4],
        f"{clean[6]}\nits own line",
    ]
    labels = [(i, int(i < 200)) for i in range(210)]
    encoded = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, texts, labels)
    ).collect()

    source_a_ids, source_b_ids = (
        [row.doc_id for row in encoded if row.doc_id % 2 == parity] for parity in (0, 1)
    )
    assert set(source_a_ids) == {*range(0, 200, 2), 224} and set(source_b_ids) < set(
        range(200)
    )
    assert len(source_a_ids) / len(source_b_ids) == pytest.approx(5 / 2, rel=0.03)
    expected_texts = dict(enumerate(clean)) | {224: "its own line"}
    assert all(
        row.decoded_sha256 == sha256(expected_texts[row.doc_id]) and row.ids[-1] == 2
        for row in encoded
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, tmp_path, name, stage):
    rng = random.Random(19)
    data_dir = write_corpus(spark, tmp_path, [])
    rows = [
        (i, text, None, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, random_text(rng, 50_000)])
    ]
    rows += [
        (None, random_text(rng, 20), "en", None, 1),
        *[(50, random_text(rng, 20), "en", None, 1)] * 2,
    ]
    docs = with_conflicting_columns(
        table(spark, rows, DOCS), "kept unwanted_id n_lines copies ids"
    )
    result_df = materialise(stage(spark, docs, data_dir))
    first_retained_id = {"quality_rules": 7, "source_mixing": 3}.get(name, 0)
    assert sorted_rows(result_df, "doc_id") == [
        (i,) for i in (None, *range(first_retained_id, 8), 50, 50)
    ]
    assert name == "sentencepiece" or result_df.dtypes == table(spark, [], DOCS).dtypes
    assert stage(spark, table(spark, [], DOCS), data_dir).collect() == []
