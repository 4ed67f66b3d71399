"""Scan text for credentials using a trigram index and only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    flatten,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tickmere.llm.columns import prefix_scan
from tickmere.llm.tables import checkpoint_and_maybe_broadcast
from tickmere.llm.trigrams import (
    bit_mask_for,
    block_id_for,
    build_index,
    search_index,
    build_trigram_query,
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match whose capture ``group`` is shorter than ``min_chars``
    is discarded, and its text is not rescanned.
    """

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=6,
        group=2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_chars=20),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer [\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s/:@]{1,128}:[^\s/@]{3,128}@"),
    SecretRule("forge_token", r"\bgh[pousr]_[A-Za-z0-9]{30,}"),
    SecretRule("chat_token", r"\bxox\w-[A-Za-z0-9-]{10,}"),
    SecretRule("service_key", r"\bsk[-_][\w-]{20,}"),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``: the ``kind``, ``start`` and ``end`` of every secret found in ``text``.

    Each span covers a full match, in zero-based code point offsets with an exclusive end. Spans are sorted by
    start, then by rule. Each rule runs only on the candidates from its trigram query, or on all documents if it
    has no required trigrams. ``index`` may be a precomputed :func:`~tickmere.llm.trigrams.build_index` result
    for the same documents. If omitted, an index is built for the trigrams that the rules need.

    Returns one row per input row, including null or duplicate ids. Null or empty text has no spans, text is never
    truncated, and other columns are dropped.
    """
    if not rules:
        raise ValueError("name at least one rule")
    rule_cols = [f"rule_{i}" for i in range(len(rules))]
    queries = {
        name: query
        for name, rule in zip(rule_cols, rules)
        if (query := build_trigram_query(rule.pattern))
    }
    texts = docs.select("doc_id", "text")
    if queries:
        if index is None:
            index = build_index(
                texts,
                {trigram for query in queries.values() for trigram in query.trigrams()},
            )
        texts = texts.select("*", block_id_for("doc_id")).join(
            checkpoint_and_maybe_broadcast(search_index(index, queries)),
            "block",
            "left",
        )

    rule_spans = []
    for rule_index, (name, rule) in enumerate(zip(rule_cols, rules)):
        is_candidate = (
            col(name).bitwiseAND(bit_mask_for("doc_id")) != 0
            if name in queries
            else lit(True)
        )
        rule_spans.append(
            when(
                is_candidate,
                when(col("text").rlike(rule.pattern), _find_spans(rule, rule_index)),
            )
        )
    sorted_spans = sort_array(flatten(array_compact(array(*rule_spans))))
    spans = transform(
        sorted_spans,
        lambda span: struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    return texts.select("doc_id", spans.alias("spans"))


def _find_spans(rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's match spans in ``text``. Offsets are prefix sums of the gap and match lengths."""
    matches = regexp_extract_all("text", lit(rule.pattern), 0)
    offset_deltas = zip_with(
        split("text", rule.pattern),
        matches,
        lambda gap, match: length(gap) + length(match),
    )
    secrets = regexp_extract_all("text", lit(rule.pattern), rule.group)
    hits = arrays_zip(
        matches.alias("match"),
        secrets.alias("secret"),
        prefix_scan(offset_deltas).alias("end"),
    )
    return transform(
        F.filter(hits, lambda hit: length(hit.secret) >= rule.min_chars),
        lambda hit: struct(
            (hit.end - length(hit.match)).alias("start"),
            lit(rule_index).alias("rank"),
            lit(rule.kind).alias("kind"),
            hit.end.alias("end"),
        ),
    )
