"""The article of a web page, by boosted trees over its elements and a decision for the tree as a whole."""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from callscope.llm.boosted_trees import BoostedTrees
from callscope.llm.common import map_batches
from callscope.llm.page_layouts import Layouts
from callscope.llm.page_tree import PageTree

TRAINING_PAGES = 600


class ArticleModel:
    """Tells which elements of a page hold parts of its article."""

    def __init__(self, pages: int = TRAINING_PAGES, seed: int = 0):
        layouts = Layouts(seed)
        trees = [PageTree(layouts.page()) for _ in range(pages)]
        seen = Counter(name for tree in trees for node in tree.nodes for name in node.names)
        self.names = {name: i for i, name in enumerate(sorted(n for n, count in seen.items() if count >= 20))}
        self.model = BoostedTrees(self.features(trees), np.concatenate([self._truth(t) for t in trees]))

    @staticmethod
    def _truth(tree: PageTree) -> np.ndarray:
        """An element counts if it or anything in it is text of the article."""
        holds = np.zeros(len(tree.nodes))
        for at, _ in tree.blocks:
            part = at
            while part > 0 and tree.nodes[part].part is None:
                part = tree.nodes[part].parent
            if tree.nodes[part].part == "article":
                while at >= 0:
                    holds[at] = 1
                    at = tree.nodes[at].parent
        return holds

    def features(self, trees: list[PageTree]) -> np.ndarray:
        """Each element's figures and the tags and names that it or an element around it bears."""
        figures = np.concatenate([tree.figures() for tree in trees])
        marks = np.zeros((len(figures), len(self.names)), np.float32)
        known = {}
        for row, node in enumerate(node for tree in trees for node in tree.nodes):
            if node.names not in known:
                known[node.names] = [self.names[n] for n in node.names if n in self.names]
            marks[row, known[node.names]] = 1
        return np.concatenate((figures, marks), axis=1)

    def texts(self, pages: list[str]) -> list[str]:
        """The article of each page: its blocks in order, a line each."""
        trees = [PageTree(page) for page in pages]
        odds, begin, found = self.model.predict(self.features(trees)), 0, []
        for tree in trees:
            kept = decide([n.parent for n in tree.nodes], odds[begin : begin + len(tree.nodes)])
            begin += len(tree.nodes)
            found.append("\n".join(text for at, text in tree.blocks if kept[at]))
        return found


def decide(parents: list[int], odds: np.ndarray) -> list[bool]:
    """The likeliest choice of elements in which nothing is kept inside an element that is not.

    Parents come before their children. Keeping an element is worth its log-odds and the best of
    what it holds; an element worth less than nothing goes with all of that.
    """
    worth = odds.tolist()
    for at in range(len(parents) - 1, 0, -1):
        if worth[at] > 0:
            worth[parents[at]] += worth[at]
    kept = [True] * len(parents)
    for at in range(1, len(parents)):
        kept[at] = kept[parents[at]] and worth[at] > 0
    return kept


@lru_cache(1)
def trained_model() -> ArticleModel:
    return ArticleModel()


def extract_articles(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", *others: str) -> DataFrame:
    """Every page's id, the ``others`` named, and the ``text`` of its article.

    Blocks are joined by line feeds in page order; white space in a block is one space, character
    references are decoded. A null page counts as empty and a page without an article gives an
    empty text. Every row gives one row, repeated ones too.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trained_model())

    def convert(batch: pa.RecordBatch) -> dict:
        columns = dict(zip(batch.schema.names, batch.columns))
        html = columns.pop(html_col)
        return columns | {"text": pa.array(shared.value.texts([h or "" for h in html.to_pylist()]), pa.string())}

    chosen = pages.select(id_col, *others, html_col)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema if f.name != html_col)
    return map_batches(chosen, convert, f"{kept}, text string")
