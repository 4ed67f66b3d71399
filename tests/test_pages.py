"""Tests for HTML table parsing and ticker universe history. All pages are synthetic, many deliberately malformed."""

from __future__ import annotations

from datetime import timedelta
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, sorted_rows
from tests.made_up import NOON, add_file, html_table, make_edge_case_tables, make_page
from tickmere import jobs
from tickmere.functions.markup import has_table, extract_marked_table
from tickmere.sources.pages import CONSTITUENT_CELLS, parse_html_table
from tickmere.sources.tables import small_table

PAGES = {
    "upper case and no end tags": (
        "<TABLE><TR><TH>h<TR><TD>a<TD>b<TR><TD>c</TABLE>after",
        [("a", "b"), ("c", None)],
    ),
    "table in a comment": (
        "<!-- <table><tr><td>x</table> --><table><tr><td>a<!-- <td>y -->b</table>",
        [("ab", None)],
    ),
    "bracket in an attribute": (
        "<table><tr><td title='a > <td>'>a<td><a href=\"x>y\">b</a></table>",
        [("a", "b")],
    ),
    "entities": (
        "<table><tr><td>&lt;td&gt; &amp;amp; &apos;<td>&euro;&#230;&#x1F600;&bogus;",
        [("<td> &amp; '", "€æ😀&bogus;")],
    ),
    "white space": (
        "<table><tr><td>\n a&nbsp; \t<i>b</i> <td> &nbsp; </table>",
        [("a b", None)],
    ),
    "heading cell in a data row": (
        "<table><tr><th>h</th><td>a</td>stray<td>b</td><td>c</td></table>",
        [("a", "b")],
    ),
    "table in a cell": (
        "<table><tr><td>a<table><tr><td>x<td>y</table><td>b<tr><td>c</table>",
        [("axy", "b"), ("c", None)],
    ),
    "script": (
        "<script>'<table><tr><td>x'</script><table><tr><td>1 < 2<td><track>b</table>",
        [("1 < 2", "b")],
    ),
    "no rows": ("<table></table><table><tr><td>second</table>", []),
    "no table": ("<p>Nothing here", []),
    "no page": (None, []),
}


@pytest.fixture(scope="module")
def first_tables(spark):
    pages_df = small_table(
        spark,
        [(name, html) for name, (html, _) in PAGES.items()],
        "name string, html string",
    )
    return sorted_rows(parse_html_table(pages_df, 1, ["a", "b"]))


@pytest.mark.parametrize("name", PAGES)
def test_parses_first_table(first_tables, name):
    assert [row[2:] for row in first_tables if row[0] == name] == PAGES[name][1]


def test_has_table_agrees_with_table_extraction(spark):
    pages_without_table = [
        "",
        "<!-- <table>",
        "<a title='<table>'>",
        "<tables>",
        "1 < 2 <table",
        "<STYLE><table></style>",
    ]
    trailing_table_page = "<p>1 < 2</p><!-- -->" * 50_000 + "<TABLE\nid=x>"
    html_pages = [
        *(html for html, _ in PAGES.values()),
        *pages_without_table,
        trailing_table_page,
    ]
    pages_df = small_table(spark, [(html,) for html in html_pages], "html string")
    results = pages_df.select(
        has_table("html"), extract_marked_table("html", 1).isNotNull()
    ).collect()
    assert [detected for detected, _ in results] == [
        extracted for _, extracted in results
    ]


def test_large_page_is_parsed_without_truncation(spark):
    html = html_table([f"S{i}", "x" * 500] for i in range(20_000))
    parsed_df = parse_html_table(
        small_table(spark, [(html,)], "html string"), 1, ["symbol"]
    )
    assert parsed_df.filter("symbol = concat('S', row_no)").count() == 20_000


class FirstTableParser(HTMLParser):
    """Reference parser that extracts a page's first table using the standard library."""

    def __init__(self, html: str):
        super().__init__()
        self.n_tables = 0
        self.rows = []
        self.in_cell = False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.n_tables += tag == "table"
        self.handle_endtag(tag)
        if self.n_tables == 1 and tag == "tr":
            self.rows.append([])
        if self.n_tables == 1 and tag == "td":
            self.rows[-1].append("")
            self.in_cell = True

    def handle_endtag(self, tag):
        self.in_cell &= tag not in ("td", "th", "tr", "table")

    def handle_data(self, data):
        if self.in_cell:
            self.rows[-1][-1] += data


def test_ticker_universe_matches_reference_parser(spark, sample):
    expected = {}
    for page in pq.read_table(f"{sample}/constituent_pages.parquet").to_pylist():
        for row_no, cells in enumerate(
            row for row in FirstTableParser(page["html"] or "").rows if row
        ):
            cell_values = [" ".join(cell.split()) or None for cell in cells] + [
                None
            ] * 9
            expected[page["page_id"], str(row_no)] = tuple(cell_values[:9])
    actual = sorted_rows(
        jobs.extract_ticker_universe(spark, sample),
        "page_id",
        "process_date",
        *CONSTITUENT_CELLS,
    )
    assert {row[:2]: row[2:] for row in actual} == expected


def test_pages_without_a_table_are_reported(spark, tables, tmp_path):
    pages = [
        make_page(None, url="none"),
        make_page("<!-- <table> -->", url="comment"),
        make_page("<table></table>"),
        make_page(html_table([["A"]])),
    ]
    jobs.extract_ticker_universe(
        spark, tables(constituent_pages=pages), out_dir=str(tmp_path)
    )
    reported_df = spark.read.parquet(f"{tmp_path}/pages_without_table")
    assert sorted_rows(reported_df, "url", "reason") == [
        ("comment", "no_table"),
        ("none", "no_html"),
    ]


@pytest.mark.parametrize(
    "arrival", [(5, 3, 4, 1), (3, 1, 5, 4)], ids=["in order", "out of order"]
)
def test_incremental_history_merge_matches_full_load(
    spark, odd, tables, tmp_path, arrival
):
    edge_case_tables = make_edge_case_tables()
    source = tables(update_runs=edge_case_tables["update_runs"])
    for run_id in arrival:
        add_file(
            source,
            "constituent_pages",
            [
                row
                for row in edge_case_tables["constituent_pages"]
                if row["run_id"] == run_id
            ],
        )
        history_df = jobs.universe_history(spark, source, out_dir=str(tmp_path))
    assert_same_rows(history_df.toArrow(), jobs.universe_history(spark, odd).toArrow())

    paths_before_rerun = sorted(tmp_path.rglob("*"))
    assert_same_rows(
        jobs.universe_history(spark, source, out_dir=str(tmp_path)).toArrow(),
        history_df.toArrow(),
    )
    assert sorted(tmp_path.rglob("*")) == paths_before_rerun


def test_missing_symbol_closes_validity_period(spark, tables):
    runs = [
        {"run_id": run_id, "started_at": NOON + timedelta(run_id), "start_over": False}
        for run_id in (1, 2, 3, 4, 5)
    ]
    html = html_table([["A", "Able"]])
    source = tables(
        update_runs=runs,
        constituent_pages=[
            make_page(html, 1),
            make_page(None, 2),
            make_page(html, 3),
            make_page(html, 5),
        ],
    )
    history_df = jobs.universe_history(spark, source)
    assert sorted_rows(history_df, "first_run_id", "valid_to", "n_runs") == [
        (1, NOON + timedelta(2), 1),
        (3, None, 2),
    ]
