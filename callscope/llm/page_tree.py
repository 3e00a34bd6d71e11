"""Web pages as trees of block elements, and the figures that tell an article from what surrounds it."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SILENT = {"script", "style", "template", "noscript", "title", "textarea", "svg", "iframe", "object"}
# An element that ends where another of its kind, or any of the second set, begins.
ENDS_AT = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}

_tokens = re.compile(r"[a-z]{2,}").findall


class Node:
    __slots__ = ("tag", "parent", "names", "part", "depth", "own", "links", "stops", "chars", "link_chars", "all_stops", "nodes", "children", "place")

    def __init__(self, tag: str, parent: int, names: frozenset[str], part: str | None, depth: int):
        self.tag, self.parent, self.names, self.part, self.depth = tag, parent, names, part, depth
        self.own = self.links = self.stops = self.chars = self.link_chars = self.all_stops = self.children = self.place = 0
        self.nodes = 1


class PageTree(HTMLParser):
    """The block elements of a page in order, and its text as (element, text of one block)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("", -1, frozenset(), None, 0)]
        self.blocks: list[tuple[int, str]] = []
        self._open, self._run, self._link, self._silent = [0], [], False, 0
        self.feed(html)
        self.close()
        self._end_block()
        for node in reversed(self.nodes):
            node.chars += node.own
            node.link_chars += node.links
            node.all_stops += node.stops
            if node.parent >= 0:
                above = self.nodes[node.parent]
                above.chars += node.chars
                above.link_chars += node.link_chars
                above.all_stops += node.all_stops
                above.nodes += node.nodes

    def _end_block(self) -> None:
        text = " ".join("".join(self._run).split())
        self._run.clear()
        if text:
            node = self.nodes[self._open[-1]]
            node.own += len(text)
            node.stops += text.count(".") + text.count(",") + text.count("?") + text.count("!")
            self.blocks.append((self._open[-1], text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SILENT:
            self._silent += 1
        elif tag == "br":
            self._run.append(" ")
        elif tag in INLINE:
            self._link = self._link or tag == "a"
        elif tag not in VOID:
            self._end_block()
            self._link = False
            top = self.nodes[self._open[-1]].tag
            if top in ENDS_AT and (ENDS_AT[top] is None or tag in ENDS_AT[top]):
                self._open.pop()
            parent = self.nodes[self._open[-1]]
            marks = dict(attrs)
            words = " ".join(marks.get(a) or "" for a in ("class", "id", "role") if a in marks).lower()
            names = parent.names | {f"<{tag}>", *_tokens(words)}
            self.nodes.append(Node(tag, self._open[-1], names, marks.get("data-part"), len(self._open)))
            self.nodes[-1].place, parent.children = parent.children, parent.children + 1
            self._open.append(len(self.nodes) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in SILENT:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in SILENT:
            self._silent = max(0, self._silent - 1)
        elif tag == "a":
            self._link = False
        elif tag not in INLINE and tag not in VOID:
            self._end_block()
            for i in range(len(self._open) - 1, 0, -1):
                if self.nodes[self._open[i]].tag == tag:
                    del self._open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if not self._silent:
            self._run.append(data)
            if self._link:
                self.nodes[self._open[-1]].links += len(data)

    def figures(self) -> np.ndarray:
        """For each element: its text and density, links, punctuation, depth, and place among its siblings."""
        page, rows = max(self.nodes[0].chars, 1), []
        for n in self.nodes:
            above = self.nodes[max(n.parent, 0)]
            rows.append((n.depth, n.chars, n.own, n.chars / n.nodes, n.link_chars / (n.chars + 1), n.all_stops / (n.chars + 20),
                         n.nodes, n.children, n.place, above.children, n.chars / page, n.chars / max(above.chars, 1), above.link_chars / (above.chars + 1)))
        return np.array(rows, np.float32)
