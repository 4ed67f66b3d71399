"""Tests for URL rule matching, character model scores against a reference formula, and classification of unseen hosts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.comparing import sorted_rows
from tests.llm.corpora import table, with_conflicting_columns
from tickmere.llm.markov import fit_markov_pair
from tickmere.llm.queries import URL_RULES
from tickmere.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    filter_urls,
    fit_url_model,
)

PAGES = "page_id long, url string"


def witten_bell_bits(examples: list[str], text: str, order: int) -> float:
    def get_ngrams(url: str) -> list[tuple]:
        symbols = [None] * order + [*url.encode(), None]
        return [
            (tuple(symbols[i - order : i]), symbols[i])
            for i in range(order, len(symbols))
        ]

    counts_by_context = defaultdict(Counter)
    bits = 0.0
    for context, symbol in (
        ngram for example in examples for ngram in get_ngrams(example)
    ):
        for size in range(order + 1):
            counts_by_context[context[order - size :]][symbol] += 1
    for context, symbol in get_ngrams(text):
        probability = 1 / 257
        for counts in filter(
            None,
            (counts_by_context[context[order - size :]] for size in range(order + 1)),
        ):
            probability = (counts[symbol] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        bits += math.log2(probability) / len(get_ngrams(text))
    return bits


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://Shop.EXAMPLE.com/en/a?b/c": (
            "shop.example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://badexample.com/en/#x": ("badexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "x://net/fr/://y": ("net", "/fr/://y", "net/fr/", BLOCK),
        "http://example.com?/en/": ("example.com", "", None, None),
        "http://É.com:80/\n": ("É.com:80", "/\n", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual = sorted_rows(apply_rules(table(spark, enumerate(cases), PAGES), URL_RULES))
    assert [row[2:] for row in actual] == list(cases.values())


def test_log_ratio_matches_witten_bell_formula(spark):
    accepted = ["abab", "abc", "", "é"]
    rejected = ["bbba", "cab", "ccc"]
    texts = ["", "ab", "cabé", "zzz"]
    rows = [(text, text in rejected) for text in accepted + rejected]
    pair = fit_markov_pair(table(spark, rows, "text string, rejected boolean"), order=2)
    expected = [
        witten_bell_bits(rejected, text, 2) - witten_bell_bits(accepted, text, 2)
        for text in texts
    ]
    assert pair.log_ratio(pa.array(texts)) == pytest.approx(expected)


def test_model_classifies_hosts_without_matching_rule(spark):
    rng = random.Random(14)
    topics = {
        ALLOW: ["library", "science", "museum", "history"],
        BLOCK: ["casino", "pills", "free-win", "jackpot"],
    }

    def make_url(verdict: str, tld: str) -> str:
        first, second, section = rng.choices(topics[verdict], k=3)
        return f"https://{first}{second}.{tld}/{section}/{rng.random()}"

    expected = [ALLOW, BLOCK] * 100
    urls = [make_url(verdict, "example") for verdict in expected]
    urls += [make_url(ALLOW, "test") for _ in range(600)] + [
        make_url(BLOCK, "invalid") for _ in range(200)
    ]
    result_df = filter_urls(
        table(spark, enumerate(urls), PAGES),
        [UrlRule(ALLOW, "test"), UrlRule(BLOCK, "invalid")],
    )
    unmatched = sorted_rows(result_df.filter("rule IS NULL"), "page_id", "verdict")
    assert (
        sum(verdict == expected[n] for n, verdict in unmatched)
        >= 0.95 * len(expected)
        == 0.95 * len(unmatched)
    )


def test_sample_bytes_limits_model_size(spark):
    rng = random.Random(15)
    labelled_df = table(
        spark,
        [(rng.randbytes(9).hex(), n % 2 == 0) for n in range(4000)],
        "url string, rejected boolean",
    )
    assert (
        len(fit_url_model(labelled_df, order=4, sample_bytes=2000).pair.grams)
        <= 5 * 2 * 2000
    )


def test_filter_urls_handles_edge_cases(spark):
    edge_case_rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "http://example.org/" + "é" * 700_000),
    ]
    single_class_df = filter_urls(
        with_conflicting_columns(
            table(spark, edge_case_rows, PAGES), "host rule verdict text longest"
        ),
        URL_RULES,
    )
    assert sorted_rows(single_class_df, "page_id", "verdict", "log_ratio") == [
        (n, ALLOW, None) for n, _ in edge_case_rows
    ]
    matched_rows = [
        (n, f"http://example.{tld}/fr/{n}")
        for n, tld in enumerate(["com", "net"] * 2, 10)
    ]
    actual = filter_urls(
        table(spark, edge_case_rows + matched_rows, PAGES), URL_RULES
    ).collect()
    assert len(actual) == 8 and all(
        row.verdict in (ALLOW, BLOCK) and 0 <= row.block_probability <= 1
        for row in actual
    )
    assert filter_urls(table(spark, [], PAGES), URL_RULES).collect() == []
