"""A trigram inverted index over documents, and Boolean trigram queries derived from regular expressions.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Building and searching
the index use only built-in Spark functions.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    substr,
    when,
)

# Character classes and subpatterns with more alternatives than these limits are not expanded. This only
# makes a query less selective.
_MAX_CLASS, _MAX_SPELLINGS = 8, 32
_PRINTABLE = range(0x20, 0x7F)
_PIECE_CHARS = 64


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query on the trigrams of lowercased text: an AND of ``parts`` if ``needs_all``, otherwise an OR."""

    needs_all: bool
    parts: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return {
            trigram
            for part in self.parts
            for trigram in ([part] if isinstance(part, str) else part.trigrams())
        }

    def evaluate(self, postings: Mapping[str, Column]) -> Column:
        """Combine per-trigram bitmaps into a bitmap of the documents that satisfy the query."""
        bitmaps = [
            postings[part] if isinstance(part, str) else part.evaluate(postings)
            for part in self.parts
        ]
        return reduce(
            lambda left, right: (
                left.bitwiseAND(right) if self.needs_all else left.bitwiseOR(right)
            ),
            bitmaps,
        )


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Build a query that every matching text satisfies, or return None if the pattern has no required trigrams.

    Only regex syntax common to Java and Python is supported. Any other syntax also returns None.
    """
    try:
        with warnings.catch_warnings(action="error"):
            return _to_query(_analyse_sequence(syntax.parse(pattern, re.ASCII)))
    except (re.error, ValueError, Warning):
        return None


def build_index(docs: DataFrame, trigrams: Iterable[str] | None = None) -> DataFrame:
    """Build postings for all trigrams in the lowercased texts, or only for the given ``trigrams``.

    Each row has a ``trigram``, a ``block`` of 64 consecutive ids and a ``docs`` bitmap of those containing it, so
    even frequent trigrams never produce a long list. Duplicate ids share a bit, and a null id is treated as 0.
    """
    texts = docs.select(
        block_id_for("doc_id"),
        bit_mask_for("doc_id").alias("bit"),
        lower("text").alias("text"),
    )
    if trigrams is None:
        occurrences = _explode_trigrams(texts)
    else:
        matches = array(
            *[
                when(col("text").contains(trigram), trigram)
                for trigram in sorted(trigrams)
            ]
        )
        occurrences = texts.withColumn("trigram", explode(matches)).filter(
            "trigram IS NOT NULL"
        )
    return occurrences.groupBy("trigram", "block").agg(bit_or("bit").alias("docs"))


def search_index(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each ``block`` with candidate documents, with one candidate bitmap column named after each query."""
    trigrams = sorted(
        {trigram for query in queries.values() for trigram in query.trigrams()}
    )
    postings = {
        gram: bit_or(when(col("trigram") == gram, col("docs")).otherwise(0))
        for gram in trigrams
    }
    bitmaps = [query.evaluate(postings).alias(name) for name, query in queries.items()]
    blocks = index.filter(col("trigram").isin(trigrams)).groupBy("block").agg(*bitmaps)
    return blocks.filter(
        reduce(lambda left, right: left | right, [col(name) != 0 for name in queries])
    )


def block_id_for(id_col: str) -> Column:
    """Return the index block that contains a document id."""
    return shiftright(coalesce(col(id_col).cast("long"), lit(0)), 6).alias("block")


def bit_mask_for(id_col: str) -> Column:
    """Return the bit mask for a document id within its block."""
    bit_position = pmod(coalesce(id_col, lit(0)), lit(64)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_position)


def _explode_trigrams(texts: DataFrame) -> DataFrame:
    """Emit one row per trigram position. Texts are split into overlapping chunks first, as substr is O(offset)."""
    pattern = f"(?s)(?=(.{{3,{_PIECE_CHARS + 2}}})).{{1,{_PIECE_CHARS}}}"
    chunks = texts.select(
        "block",
        "bit",
        explode(regexp_extract_all("text", lit(pattern), 1)).alias("piece"),
    )
    positions = chunks.withColumn(
        "start", explode(sequence(lit(1), length("piece") - 2))
    )
    return positions.withColumn("trigram", substr("piece", "start", lit(3)))


# Analysis result for a subpattern: the exact set of strings it matches, a query its matches satisfy, or None.
_MatchInfo = frozenset[str] | TrigramQuery | None
_EMPTY_MATCH = frozenset({""})


def _analyse_sequence(nodes: Sequence[tuple]) -> _MatchInfo:
    segments, exact_set = [], _EMPTY_MATCH
    for facts in (_analyse_node(*node) for node in nodes):
        if not isinstance(facts, frozenset):
            segments, exact_set = [*segments, exact_set, facts], _EMPTY_MATCH
        elif len(exact_set) * len(facts) > _MAX_SPELLINGS:
            segments, exact_set = [*segments, exact_set], facts
        else:
            exact_set = frozenset(
                prefix + suffix for prefix in exact_set for suffix in facts
            )
    if not segments:
        return exact_set
    subqueries = tuple(filter(None, map(_to_query, [*segments, exact_set])))
    return TrigramQuery(True, subqueries) if subqueries else None


def _analyse_node(opcode: object, argument) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyse_char_codes([argument])
        case syntax.IN:
            return _analyse_character_class(argument)
        case syntax.SUBPATTERN:
            return _analyse_sequence(argument[-1])
        case syntax.BRANCH:
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in argument[-1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = argument
            if min_count == 0:
                return (
                    _analyse_alternation([_EMPTY_MATCH, _analyse_sequence(body)])
                    if max_count == 1
                    else None
                )
            prefix_info = _analyse_sequence(list(body) * min(min_count, 3))
            return (
                prefix_info if min_count == max_count <= 3 else _to_query(prefix_info)
            )
    return None


def _analyse_character_class(members: Sequence[tuple]) -> _MatchInfo:
    if (syntax.LITERAL, ord("[")) in members:
        raise ValueError("Java may read this as a nested class")
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return None
    ranges = [
        (value, value) if opcode is syntax.LITERAL else value
        for opcode, value in members
    ]
    return _analyse_char_codes(
        [
            code
            for low, high in ranges
            for code in range(low, high + 1)[: _MAX_CLASS + 1]
        ]
    )


def _analyse_char_codes(codes: Sequence[int]) -> _MatchInfo:
    if len(codes) > _MAX_CLASS or any(code not in _PRINTABLE for code in codes):
        return None
    return frozenset(chr(code).lower() for code in codes)


def _analyse_alternation(branches: Sequence[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, frozenset) for branch in branches):
        return frozenset().union(*branches)
    subqueries = tuple(map(_to_query, branches))
    return TrigramQuery(False, subqueries) if all(subqueries) else None


def _to_query(facts: _MatchInfo) -> TrigramQuery | None:
    if not isinstance(facts, frozenset):
        return facts
    if any(len(literal) < 3 for literal in facts):
        return None
    clauses = {
        frozenset(literal[i : i + 3] for i in range(len(literal) - 2))
        for literal in facts
    }
    minimal = sorted(
        tuple(sorted(clause))
        for clause in clauses
        if not any(other < clause for other in clauses)
    )
    return TrigramQuery(False, tuple(TrigramQuery(True, clause) for clause in minimal))
