"""Queries that run the corpus operators on a folder of tables with production settings and return flat results.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tickmere.llm.embedding_dedup import find_similar_embeddings
from tickmere.llm.line_dedup import dedup_lines
from tickmere.llm.lm_scoring import score_texts
from tickmere.llm.mixing import prose_quality_weight, plan_mix, round_robin_weights
from tickmere.llm.near_dedup import find_near_duplicates
from tickmere.llm.pieces import PieceModel, encode_texts, read_model
from tickmere.llm.quality import evaluate_quality
from tickmere.llm.secret_scan import BASE_RULES, scan_secrets
from tickmere.llm.tables import read_corpus_table
from tickmere.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from tickmere.llm.warc import read_archives, write_archives
from tickmere.sources.storage import job_folder, write_table

PIECE_MODEL = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and count the lines removed per document."""
    return dedup_lines(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )


def piece_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, folder, "documents")
    return encode_texts(docs, load_piece_model(tokenizer_dir), decode=True).select(
        "doc_id", *encoding_digests()
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts and span digest for the base rules, and all rules' spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Link same-label vectors with cosine similarity of at least 0.93, and return each vector's links and cluster."""
    return find_similar_embeddings(
        read_corpus_table(spark, folder, "embeddings"), threshold=0.93
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under language models trained on the corpus with a 20% holdout."""
    is_holdout = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(read_corpus_table(spark, folder, "documents"), is_holdout)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text metrics and quality filter result, with cutoffs calibrated per language."""
    evaluated = evaluate_quality(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "labels"),
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept", failed_rules)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to character models trained on rule-matched URLs."""
    return filter_urls(read_corpus_table(spark, folder, "pages"), URL_RULES)


def archived_pages(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, read them back, and return each record's payload metadata.

    ``out_dir`` receives the ``archives`` and an ``entries`` table indexing every record and quarantined byte range.
    """
    output_path = job_folder(spark, "archived-pages", out_dir)
    write_archives(
        read_corpus_table(spark, folder, "pages"),
        f"{output_path}/archives",
        revisit_from_bytes=0,
    )
    entries = write_table(
        read_archives(spark, f"{output_path}/archives").drop("payload"),
        f"{output_path}/entries",
    )
    valid_records = entries.filter("problem IS NULL")
    return valid_records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking documents that share 85% of their 3-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, folder, "documents"), shingle_words=3, threshold=0.85
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a data mix of the same size as the corpus."""
    plan = plan_standard_mix(read_corpus_table(spark, folder, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a data mix with round-robin source weights of 5, 2 and 1, at most three epochs, and plain prose first."""
    return plan_mix(
        docs,
        round_robin_weights(SOURCE_WEIGHTS),
        prose_quality_weight(),
        share=1.0,
        max_epochs=3,
    )


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the standard model from ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable."""
    return read_model(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def encoding_digests() -> list[Column]:
    """Return the ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns for comparing runs or tokenizers."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
