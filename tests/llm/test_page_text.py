"""Article extraction: made-up pages held out from training, the page table's own articles, and broken markup."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np

from callscope.llm.common import read
from callscope.llm.page_layouts import Layouts
from callscope.llm.page_text import decide, extract_articles, trained_model
from callscope.llm.page_tree import PageTree


def test_decisions_are_the_best_that_agree():
    rng = np.random.default_rng(1)
    for _ in range(60):
        parents = [-1, *(int(rng.integers(0, i)) for i in range(1, 8))]
        odds = rng.normal(size=8)
        choices = [(True, *c) for c in product([True, False], repeat=7)]
        fine = [c for c in choices if all(not c[i] or c[parents[i]] for i in range(1, 8))]
        assert tuple(decide(parents, odds)) == max(fine, key=lambda c: sum(o for o, k in zip(odds, c) if k))


def test_held_out_layouts():
    model, layouts, right, blocks = trained_model(), Layouts(77), 0, 0
    for _ in range(150):
        tree = PageTree(layouts.page())
        truth = model._truth(tree)
        kept = decide([n.parent for n in tree.nodes], model.model.predict(model.features([tree])))
        right += sum(bool(truth[at]) == kept[at] for at, _ in tree.blocks)
        blocks += len(tree.blocks)
    assert right >= 0.98 * blocks


def test_pages(spark, sf001):
    pages = read(spark, sf001, "pages", "page_id", "html")
    found = {r.page_id: r.text for r in extract_articles(pages).collect()}
    for page_id, page in pages.collect():
        article = page[page.index("<article>") : page.index("</article>")]
        blocks = [" ".join(html.unescape(re.sub(r"<br>|</?b>", " ", b)).split()) for b in re.split(r"</?(?:article|p|h1)>", article)]
        assert found[page_id] == "\n".join(b for b in blocks if b)


def test_blocks_and_odd_pages(spark):
    tree = PageTree("<div>a &amp;\n b<br>c<p>d<p>e<b>f</b>g</div><script>var x='<p>';</script>h<!-- i --></p><li>j<li>k")
    assert [t for _, t in tree.blocks] == ["a & b c", "d", "efg", "h", "j", "k"]
    rows = [(1, None, 0), (2, "", 0), (3, "<", 0), (3, "<div" * 50, 0), (None, "<nav><a>x</a></nav>", 0), (5, "<article><p>" + "word, and more. " * 50_000, 0)]
    df = spark.createDataFrame(rows, "page_id long, html string, text int")
    found = extract_articles(df).collect()
    assert len(found) == 6 and all(r.text == "" for r in found if r.page_id in (1, 2))
    assert len(next(r.text for r in found if r.page_id == 5)) == 16 * 50_000 - 1
    assert extract_articles(df.limit(0)).count() == 0


def test_plain_articles_are_kept_whole():
    """Made-up pages whose article has no element of its own, one without a name, or one named in another language."""
    said = ["Flood", "The river rose by two metres on Monday night, and many streets were closed.", "Nobody was hurt, the mayor said.",
            "Schools stay shut until the water is gone, which may take a week or more."]
    inside = f"<h1>{said[0]}</h1>" + "".join(f"<p>{p}</p>" for p in said[1:])
    menu = '<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>'
    pages = [f"<body>{before}{begin}{inside}{end}{after}</body>" for begin, end in (("", ""), ("<div>", "</div>"), ('<div class="artikel">', "</div>"))
             for before, after in (("", ""), (menu, '<footer class="footer">&copy; 2025 The Paper</footer>'))]
    assert trained_model().texts(pages) == ["\n".join(said)] * len(pages)
