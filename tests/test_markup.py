"""Tests for the HTML parser. All pages are synthetic, and some are deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from insiderlens.functions import markup
from insiderlens.functions.markup import target
from tests.brute_force.basics import parse
from tests.support.odd_tables import HTML_FRAGMENTS


def page(html):
    return markup.Page(html, markup.TagCache())


def texts(html, *wanted):
    return markup.element_texts(page(html), target(*wanted))


@pytest.mark.parametrize(
    "html, expected",
    [
        (None, []),
        ("<P>a<b>b</b>c</p>d", ["abc"]),
        ("<p>a<p>b", ["ab", "b"]),
        ("<div><p>a</div>b", ["a"]),
        ("<p>a</i>b<br>c</p>", ["abc"]),
        ("<p>1 < 2 &amp;&nbsp;3</p>", ["1 < 2 &\xa03"]),
        ("<p>&am<b></b>p;</p>", ["&amp;"]),
        (
            "<p>a<!-- <p>b</p> -->c<script>'</p>'</script><STYLE>p{}</style>d</p>",
            ["acd"],
        ),
        ("<p>a<!-- never closed </p>", ["a"]),
        ("<p>a<script>never closed </p>", ["a"]),
        ("<p title='a>b'>c</p>", ["c"]),
        ('<p>cut off<p class="x', ["cut off"]),
        ('<p>cut off<p title="a>', ["cut off"]),
    ],
)
def test_element_texts(html, expected):
    assert texts(html, "p") == expected
    assert page(html).has(target("p")) == bool(expected)


@pytest.mark.parametrize(
    "value, matches",
    [
        ("a", True),
        ("b", True),
        ("a b c", True),
        ("a b", False),
        ("c b a", False),
        ("A", False),
    ],
)
def test_class_selector_matches_single_token_or_all_tokens_in_order(value, matches):
    assert bool(texts('<p CLASS=" a  b\nc">x', "p", "class", value)) == matches


def test_non_class_attributes_match_on_full_value():
    html = "<p id='a b'>1</p><p id=a>2</p><p id=\"&#97;\">3</p>"
    assert texts(html, "P", "ID", "a") == ["2", "3"]


def test_href_preserves_query_params_that_resemble_entities():
    html = '<a href="?a=1&copy=2&amp;b">x</a><a name="n">y</a><a href>z</a>'
    assert markup.links(page(html), target("a")) == [("x", "?a=1&copy=2&b"), ("z", "")]


def test_row_includes_cells_of_nested_rows():
    html = "<tr><td>outer</td><tr><td>label</td><td>value</td><td>more</td></tr></tr><tr></tr>"
    pairs = markup.label_pairs(page(html), target("tr"), target("td"))
    assert pairs == [("outer", "label"), ("label", "value")]


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<!--", "<script ", "</x>", "<b>", "&a"]
)
def test_repeated_malformed_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    assert len(texts("<p>" + piece * 100_000, "p")) == 1
    assert time.process_time() - start_time < 5


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_matches_tree_built_by_stdlib_parser(html):
    for selector in [("p",), ("a",), ("br",), ("div", "class", "ad")]:
        nodes = parse(html).find(*selector)
        assert texts(html, *selector) == [node.raw_text() for node in nodes]
        sole_strings = [node.sole_string() for node in nodes if node.sole_string()]
        assert markup.sole_strings(page(html), target(*selector)) == sole_strings
        assert page(html).has(target(*selector)) == bool(nodes)
