"""Test the HTML page scanner. All markup is synthetic, including the intentionally malformed cases."""

import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.awkward import render_listing_page, render_listing_row
from tickerstar.operators.markup import (
    RowSelector,
    extract_html_rows,
    scan_page,
    scan_pages,
)

SELECTOR = RowSelector("companyInfo")
CELL_SELECTOR = RowSelector("companyInfo", text_tags=("td",), attributes=())


def table(inner_html):
    return f"<div id=companyInfo><table>{inner_html}</table></div>"


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (table("<tr><td> a </td><td></td><td><b>x</b></td></tr>"), [[" a "]]),
        (table("<tr><td>a<br>b<!-- c -->d<i>e</i>f</td></tr>"), [["a", "b", "d", "f"]]),
        (table("<tr><td>A &amp; B&nbsp;&#x27; < 3</td></tr>"), [["A & B ' < 3"]]),
        (table("<tr><td>a<td><b>b<tr><th>c<td>d"), [["a"], ["d"]]),
        (table("<thead><tr><td>a<tbody><tr><td>b<tfoot><tr><td>c"), [["b"]]),
        (
            table("<tr><td>a<table><tr><td>b</td></tr></table>c</td></tr>"),
            [["a", "b", "c"]],
        ),
        (table('<tr><td title="a > b" x=\'"\'>c</td></tr>'), [["c"]]),
        (table("<tr><td>a<script>'<td>b'</script></td></tr><!-- <tr> -->"), [["a"]]),
        (table("<tr><td>a</td></span></div></tr><tr></tr>"), [["a"], []]),
        (
            table("<tr><td>a") + "<table><tr><td>b</table>" + table("<tr><td>c"),
            [["a"], ["c"]],
        ),
        ("<P ID='companyInfo'><TABLE><TR><TD>a</TD></TR></TABLE>", [["a"]]),
        ("<div id=companyInfo><table><tr><td>a</td><td>cut", [["a", "cut"]]),
        ('<div id=companyInfo><table><tr><td>a<img alt="b > c', [["a"]]),
        ("<div id=companyInfo><table><tr><td>a<", [["a"]]),
        ("<div id=companyinfo><table><tr><td>a", []),
        ("<div data-id=companyInfo title='id=companyInfo'><table><tr><td>a", []),
        ("<div id=companyInfo><div><table><tr><td>a", []),
        ("<tr><td>a", []),
    ],
)
def test_extracts_cell_texts(html, expected):
    assert [cells for (cells,) in scan_page(html, CELL_SELECTOR)] == expected


def test_container_path_tags_and_attributes_are_configurable():
    selector = RowSelector("menu", ("ul/li",), ("a",), (("a", "href"), ("li", "class")))
    html = '<nav id="menu"><ul><li class=x><a href="/?a&amp;b&copy=1">One</a></li><li></li></ul>'
    assert selector.fields == ["a_texts", "a_href", "li_class"]
    assert scan_page(html, selector) == [
        (["One"], ["/?a&b&copy=1"], ["x"]),
        ([], [], []),
    ]


def scan_raw_fields(html):
    return [
        (
            *(next(iter(values), None) for values in (links, spans, images)),
            headings,
            cells,
        )
        for links, spans, headings, cells, images in scan_page(html, SELECTOR)
    ]


@given(
    record=st.lists(st.text("ab <>&\"'\r\né", max_size=4), min_size=11, max_size=11),
    length=st.integers(0, 600),
)
def test_truncated_page_matches_reference_parser(record, length):
    html = render_listing_page(render_listing_row(record), render_listing_row(record))[
        :length
    ]
    assert scan_raw_fields(html) == [
        brute_force.extract_raw_fields(row)
        for row in brute_force.find_listing_rows(html)
    ]


@pytest.mark.parametrize(
    "junk", ["<b>", "</i>", "<b></i>", "<b><td>", "<", "<!--", "<a x='", "<a ="]
)
def test_scans_repeated_malformed_markup_in_linear_time(junk):
    assert len(scan_page(junk * 200_000, SELECTOR)) == 0


def test_scan_pages_does_not_materialize_full_batch_as_python_objects():
    pages = pa.array(
        [None, *(table(f"<tr><td>{n:060}</td></tr>" * 20) for n in range(1_000))]
    )
    tracemalloc.start()
    rows = scan_pages(pages, SELECTOR)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 << 20
    cells = [[row["td_texts"] for row in page] for page in rows.to_pylist()]
    assert cells == [[], *([[f"{n:060}"]] * 20 for n in range(1_000))]


def test_udf_does_not_buffer_full_batch_output(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda schema: lambda func: lambda column: func)
    texts = [f"{n:02000}" for n in range(2_000)]
    pages = pa.array(
        [None, *(table(f"<tr><td>{text}</td></tr>" * 5) for text in texts), ""]
    )
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    cells = []
    for rows in extract_html_rows("html", CELL_SELECTOR)(
        iter([pages, pages[:0], pages[:2]])
    ):
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
        cells += [[row["td_texts"] for row in page] for page in rows.to_pylist()]
    assert peak_bytes < pages.nbytes / 10
    expected = [[], *([[text]] * 5 for text in texts), []]
    assert cells == expected + expected[:2]
