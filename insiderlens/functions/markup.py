"""Lenient parser for finding elements in an HTML page. This is the only Python that runs per row.

Captured pages are often truncated or malformed, so Spark's XML functions reject them. The parsing
rules are minimal: an end tag closes the nearest open element with the same name and its open
descendants, void elements are empty, and everything else stays open until the end of the page.
Comments, scripts and styles contain no elements or text.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from functools import cached_property
from html import unescape
from html.entities import html5

VOID_ELEMENTS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)
_WITHOUT_CONTENT = frozenset([*VOID_ELEMENTS, "script", "style"])

_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+"""
_MARKUP = re.compile(
    rf"""(<(?:
        /[^>]*+>?
      | (?i:script(?=[\s/>]){_ATTRIBUTES}.*?(?:</script(?=[\s/>])[^>]*+>?|\Z))
      | (?i:style(?=[\s/>]){_ATTRIBUTES}.*?(?:</style(?=[\s/>])[^>]*+>?|\Z))
      | [a-zA-Z]{_ATTRIBUTES}>?
      | !--.*?(?:-->|\Z)
      | [!?][^>]*+>?
    ))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#?\w+[;=]?)", re.ASCII)

# An element selector: (tag,) or (tag, attribute, value).
Target = tuple[str] | tuple[str, str, str]


def target(tag: str, attribute: str = "", value: str = "") -> Target:
    """Build a selector for `tag` elements, optionally requiring `attribute` to have `value`."""
    return (tag.lower(), attribute.lower(), value) if attribute else (tag.lower(),)


def _decode_attribute_entity(found: re.Match) -> str:
    """Decode complete entities only, so that query strings like `?a=1&copy=2` stay intact."""
    return unescape(found[0]) if found[1] in html5 or found[1][0] == "#" else found[0]


class Tag:
    """A parsed markup token. Comments, declarations and truncated tags have no name."""

    __slots__ = ("name", "opens", "closes", "href", "targets")

    def __init__(self, source: str):
        match = _TAG.match(source)
        self.name = match[2].lower() if match else None
        self.closes = bool(match and match[1])
        self.opens = False
        self.href = None
        self.targets = set()
        if match is None or self.closes:
            return
        attributes = {
            key.lower(): _ENTITY.sub(_decode_attribute_entity, "".join(value))
            for key, *value in _ATTRIBUTE.findall(match[3])
        }
        self.opens = self.name not in _WITHOUT_CONTENT
        self.href = attributes.get("href")
        self.targets.add((self.name,))
        for key, value in attributes.items():
            variants = (
                [*value.split(), " ".join(value.split())] if key == "class" else [value]
            )
            self.targets.update((self.name, key, variant) for variant in variants)

    def attribute(self, key: str) -> str | None:
        """Return the value of an attribute other than `class`, or None if it is missing."""
        return next(
            (selector[2] for selector in self.targets if selector[1:2] == (key,)), None
        )


class TagCache(dict):
    """Cache of parsed tags keyed by source text, since pages from one site repeat the same tags."""

    def __missing__(self, source: str) -> Tag:
        tag = self[source] = Tag(source)
        return tag


class Page:
    """An HTML page, lazily parsed into flat lists. Elements are identified by start tag index."""

    def __init__(self, html: str | None, cache: TagCache):
        self._html = html or ""
        self._cache = cache

    @cached_property
    def tags(self) -> list[Tag]:
        """All markup tokens in document order."""
        return list(map(self._cache.__getitem__, self._pieces[1::2]))

    def has(self, wanted: Target) -> bool:
        """Check whether any element matches, stopping at the first match."""
        tokens = _MARKUP.finditer(self._html)
        return any(wanted in self._cache[token[0]].targets for token in tokens)

    def find(self, wanted: Target) -> list[int]:
        """Return the matching elements in document order."""
        return [
            element for element, tag in enumerate(self.tags) if wanted in tag.targets
        ]

    def below(self, element: int, found: list[int]) -> list[int]:
        """Return the elements in `found` that are descendants of `element`."""
        return found[
            bisect_right(found, element) : bisect_left(found, self._ends[element])
        ]

    def children(self, element: int) -> list[int]:
        """Return the direct children of an element, including comments."""
        children, index = [], element + 1
        while index < self._ends[element]:
            if not self.tags[index].closes:
                children.append(index)
            index = self._ends[index] + 1
        return children

    def text(self, element: int) -> str:
        """Return the text of an element and its descendants, with entities decoded."""
        text_nodes = self._pieces[2 * element + 2 : 2 * self._ends[element] + 1 : 2]
        text = "".join(text_nodes)
        return "".join(map(unescape, text_nodes)) if "&" in text else text

    def sole_string(self, element: int) -> str | None:
        """Return the text node at the end of a single-child chain, or None if there is none."""
        node, children = element, self.children(element)
        while len(children) == 1:
            node = children[0]
            children = self.children(children[0])
        text = "" if children else self.text(node)
        return text if text and text == self.text(element) else None

    @cached_property
    def _pieces(self) -> list[str]:
        """Alternating text and markup tokens, starting and ending with text."""
        return _MARKUP.split(self._html)

    @cached_property
    def _ends(self) -> list[int]:
        """The index of the tag that closes each element."""
        tags = self.tags
        ends = list(range(len(self.tags)))
        open_stack, open_counts = [], defaultdict(int)
        for index, tag in enumerate(tags):
            if tag.opens:
                open_stack.append(index)
                open_counts[tag.name] += 1
            elif tag.closes and open_counts[tag.name]:
                closed_name = None
                while closed_name != tag.name:
                    element = open_stack.pop()
                    ends[element], closed_name = index, tags[element].name
                    open_counts[closed_name] -= 1
        for element in open_stack:
            ends[element] = len(tags)
        return ends


def element_texts(page: Page, wanted: Target) -> list[str]:
    """Return the text of each matching element."""
    return [page.text(element) for element in page.find(wanted)]


def sole_strings(page: Page, wanted: Target) -> list[str]:
    """Return the `Page.sole_string` of each matching element that has one."""
    return list(filter(None, map(page.sole_string, page.find(wanted))))


def links(page: Page, wanted: Target) -> list[tuple]:
    """Return (text, href) for each matching element that has an href."""
    hrefs = ((element, page.tags[element].href) for element in page.find(wanted))
    return [(page.text(element), href) for element, href in hrefs if href is not None]


def label_pairs(page: Page, row: Target, cell: Target) -> list[tuple]:
    """Return (label, value) from the first two cells of each row that has at least one cell."""
    all_cells = page.find(cell)
    return [
        (page.text(cells[0]), page.text(cells[1]) if len(cells) > 1 else None)
        for element in page.find(row)
        if (cells := page.below(element, all_cells))
    ]


def table_rows(page: Page, wanted: Target) -> list[list[tuple]] | None:
    """Return the first matching table as rows of (tag, text, first link's href) cells."""
    tables = page.find(wanted)
    anchors = page.find(target("a"))
    if not tables:
        return None

    def parse_cell(cell: int) -> tuple:
        cell_links = page.below(cell, anchors)
        return (
            page.tags[cell].name,
            page.text(cell),
            page.tags[cell_links[0]].href if cell_links else None,
        )

    return [
        [
            parse_cell(cell)
            for cell in page.children(row)
            if page.tags[cell].name in ("td", "th")
        ]
        for row in page.below(tables[0], page.find(target("tr")))
    ]


def own_rows(page: Page, wanted: Target) -> list[tuple]:
    """Return (in `thead`, cells) for each row of the first matching table, skipping nested tables.

    Each cell is (tag, text, colspan, rowspan), with the spans left unparsed.
    """
    rows = page.find(target("tr"))
    tables = page.find(wanted)[:1]

    def find_rows_within(name: str) -> set[int]:
        parts = [
            part
            for table in tables
            for part in page.below(table, page.find(target(name)))
        ]
        return {row for part in parts for row in page.below(part, rows)}

    def parse_cells(row: int) -> list[tuple]:
        return [
            (
                tag.name,
                page.text(cell),
                tag.attribute("colspan"),
                tag.attribute("rowspan"),
            )
            for cell in page.children(row)
            if (tag := page.tags[cell]).name in ("td", "th")
        ]

    nested_rows = find_rows_within("table")
    header_rows = find_rows_within("thead")
    top_level_rows = [
        row
        for table in tables
        for row in page.below(table, rows)
        if row not in nested_rows
    ]
    return [(row in header_rows, parse_cells(row)) for row in top_level_rows]


def texts_by_target(page: Page) -> list[tuple]:
    """Return (tag, attribute, value, texts) for every selector that matches an element."""
    texts = defaultdict(list)
    for element, tag in enumerate(page.tags):
        for selector in tag.targets:
            texts[(*selector, "", "")[:3]].append(page.text(element))
    return [(*selector, matched_texts) for selector, matched_texts in texts.items()]
