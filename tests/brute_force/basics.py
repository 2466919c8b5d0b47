"""Shared helpers and a minimal DOM tree built with the standard library's HTML parser."""

import re
from collections import defaultdict
from functools import lru_cache
from html.parser import HTMLParser
from operator import itemgetter

VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return groups


def select_columns(rows, *columns):
    return [tuple(row[column] for column in columns) for row in rows]


def joined(texts):
    return "\n".join(texts).lstrip("\n")


def ascii_only(text):
    return text.encode("ascii", "ignore").decode()


def piece(text, delimiter, index):
    try:
        return text.split(delimiter)[index].strip()
    except (IndexError, TypeError):
        return ""


class Node:
    """An HTML element, or a comment if `name` is None. Children are nodes or text strings."""

    def __init__(self, name=None, attributes=()):
        self.name, self.children = name, []
        self.attributes = {key: value or "" for key, value in attributes}

    def find(self, name, key=None, value=None):
        matches = []
        for child in self.children:
            if isinstance(child, Node):
                if child.name == name.lower() and (
                    not key or child.has(key.lower(), value or "")
                ):
                    matches.append(child)
                matches += child.find(name, key, value)
        return matches

    def has(self, key, value):
        if key == "class" and key in self.attributes:
            tokens = self.attributes[key].split()
            return value in tokens or value == " ".join(tokens)
        return self.attributes.get(key) == value

    def raw_text(self):
        return "".join(c if isinstance(c, str) else c.raw_text() for c in self.children)

    def text(self):
        return self.raw_text().strip()

    def sole_string(self):
        if len(self.children) != 1:
            return None
        child = self.children[0]
        return child if isinstance(child, str) else child.sole_string()

    def texts(self, name, key=None, value=None, pattern=None, href=None):
        if href:
            links = [node for node in self.find(name) if "href" in node.attributes]
            return [
                node.text()
                for node in links
                if re.search(href, node.attributes["href"])
            ]
        nodes = self.find(name, key, value)
        if pattern:
            nodes = [
                n
                for n in nodes
                if n.sole_string() and re.search(pattern, n.sole_string())
            ]
        return [node.text() for node in nodes]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node("")]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs)
        self.path[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.path.append(node)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        if any(node.name == tag for node in self.path):
            while self.path.pop().name != tag:
                pass

    def handle_data(self, data):
        children = self.path[-1].children
        if self.path[-1].name in ("script", "style"):
            return
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)

    def handle_comment(self, data):
        self.path[-1].children.append(Node())

    handle_decl = handle_comment


@lru_cache(maxsize=None)
def parse(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    # Skip close() on an unterminated comment, as it would parse the comment's contents as elements.
    if not builder.rawdata.startswith("<!--"):
        builder.close()
    return builder.path[0]
