"""Tests for HTML parsing. All pages, including the malformed ones, are synthetic."""

import time
from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtmart.sources.markup import find_elements, table_parts
from tests.support import frame


def apply(spark, function, *pages):
    html_df = frame(spark, "html string", zip(pages)).coalesce(1)
    return [result for (result,) in html_df.select(function(F.col("html"))).collect()]


def cell_texts(page):
    return [[page.cells[position].text for position in row.cells] for row in page.rows]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<TABLE><Tr><TD>a<td> b\n<tr><td>c</table>after", [["a", " b\n"], ["c"]]),
        ("<table><td>a</td> between <td>b", [["a", "b"]]),
        (
            "<tr><td>a &amp; b&nbsp;&#233;&lt;td&gt; 1 < 2</td>",
            [["a & b\xa0é<td> 1 < 2"]],
        ),
        (
            "<!-- <td>x --><script>'<td>y'</SCRIPT><title><td></title><td>a<!--b-->c",
            [["ac"]],
        ),
        ("<tr><td title='a>b' class=it's>x<br>y</td></tr>", [["xy"]]),
        ("<div><table><tr><td><b>a</div></i>b<td>c</table>", [["ab", "c"]]),
        (
            "<table><tr><td>a<table><tr><td>b</table>c<td>d</table>",
            [["abc", "d"], ["b"]],
        ),
        ("<table><tr><form><td>a</td></form><td>b</tr></table>", [["a", "b"]]),
        ("<tr><td>cut off<td cl", [["cut off"]]),
        ("<td>a<textarea rows=2><td>&lt;b</TEXTAREA>c", [["a<td><bc"]]),
        pytest.param(
            f"<td>&#{'9' * 5000};&#{'0' * 5000}65;", [["\ufffdA"]], id="long references"
        ),
        ("<p>No table</p>", []),
        (None, []),
    ],
)
def test_cell_parsing_matches_browser_behaviour(spark, html, expected):
    assert cell_texts(*apply(spark, table_parts, html)) == expected


def test_table_parts_extracts_sections_classes_links_and_spans(spark):
    html = (
        "<table><thead><tr><th>H<td WIDTH=5>w<tbody><tr class='odd  small'>"
        "<td data-width=1><a>first</a><a>second</a><span>x<span>y</span></span>"
        "<tfoot><tr><td></tfoot><tr><td></table>"
    )
    (page,) = apply(spark, table_parts, html)
    assert page.headings == ["H"]
    assert [row.section for row in page.rows] == ["thead", "tbody", "tfoot", "tbody"]
    assert page.rows[1].classes == ["odd", "small"]
    assert page.cells[:2] == [
        ("w", None, None, True),
        ("firstsecondxy", "first", "xy", False),
    ]


def test_elements_are_found_by_class_and_ancestor(spark):
    html = (
        '<a href="out">0</a><ul><li class="small all"><b><a HREF="?a=1&copy=2&amp;b">1</a></b>'
        '<ul><li><a href=deep href=again>2</ul><li class="ball"><a href="other">3</a></ul>'
    )
    (links,) = apply(
        spark, lambda page: find_elements(page, "a", inside="li.all"), html
    )
    assert links == [("1", {"href": "?a=1&copy=2&b"}), ("2", {"href": "deep"})]


def test_unclosed_tags_are_parsed_in_linear_time(spark):
    html = f"<table><tr><td>{'<span><b>x</i><a>y' * 50_000}<td>z"
    start = time.monotonic()
    assert cell_texts(*apply(spark, table_parts, html)) == [["xy" * 50_000, "z"]]
    nested_html = f"<li class=all>{'<b><a>y</a></i>' * 50_000}"
    (links,) = apply(
        spark, lambda page: find_elements(page, "a", inside="li.all"), nested_html
    )
    assert len(links) == 50_000
    assert time.monotonic() - start < 30


def test_option_elements_are_closed_implicitly(spark):
    html = "<select><optgroup><option value>a<option>b<optgroup><option>c</select>d"
    (options,) = apply(spark, lambda page: find_elements(page, "option"), html)
    assert options == [("a", {"value": ""}), ("b", {}), ("c", {})]


CELLS = st.text(st.characters(exclude_categories=["Cs", "Cc"]), max_size=8)
TABLES = st.lists(st.lists(CELLS, max_size=4), max_size=4)


@settings(max_examples=15, deadline=None, database=None)
@given(tables=st.lists(TABLES, min_size=1, max_size=20), end_tags=st.booleans())
def test_tables_round_trip_through_html(spark, tables, end_tags):
    def render_element(tag, content):
        return f"<{tag}>{content}" + (f"</{tag}>" if end_tags else "")

    def render_table(table):
        rows = (
            "".join(render_element("td", escape(cell)) for cell in row) for row in table
        )
        return f"<table>{''.join(render_element('tr', row) for row in rows)}</table>"

    assert (
        list(map(cell_texts, apply(spark, table_parts, *map(render_table, tables))))
        == tables
    )
