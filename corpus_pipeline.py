"""Turn raw documents into training tokens: filter, deduplicate lines and documents, mix sources and tokenize.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last return
the ``documents`` schema. Documents are keyed by ``doc_id``: rows with the same id are kept or dropped together,
as are all rows with a null id. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickmere.llm.line_dedup import dedup_lines
from tickmere.llm.mixing import apply_mix
from tickmere.llm.near_dedup import find_near_duplicates
from tickmere.llm.pieces import encode_texts
from tickmere.llm.quality import evaluate_quality
from tickmere.llm.queries import encoding_digests, load_piece_model, plan_standard_mix
from tickmere.llm.tables import read_corpus_table, stored, exclude_documents

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the quality rules, calibrated per language on ``labels``. Null and empty texts are dropped."""
    quality_df = evaluate_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    return exclude_documents(
        docs.select(*DOCUMENT_COLUMNS), quality_df.filter("NOT kept")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents that lose all their lines are dropped. Those that had no lines (e.g. null text) are kept.
    """
    deduped_df = dedup_lines(docs.select(*DOCUMENT_COLUMNS))
    retained_df = deduped_df.filter(
        "n_lines = 0 OR n_exact_repeats + n_near_repeats < n_lines"
    )
    return retained_df.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, Jaccard >= 0.8).

    Documents with no words are always kept.
    """
    clusters_df = find_near_duplicates(docs, shingle_words=5, threshold=0.8)
    return exclude_documents(
        docs.select(*DOCUMENT_COLUMNS), clusters_df.filter("NOT kept")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix, with one row per sampled copy. Documents with no words are dropped."""
    return apply_mix(docs.select(*DOCUMENT_COLUMNS), plan_standard_mix(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the ids and the decoded text.

    Null text is treated as an empty string.
    """
    return encode_texts(docs, load_piece_model(), decode=True).select(
        "doc_id", *encoding_digests(), "ids"
    )


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
