"""Made-up pages with known articles, in the many ways that sites arrange theirs, to learn extraction from."""

from __future__ import annotations

import random
import re

# Names that sites give the parts of a page: tags, and words of class and id.
ARTICLE = (["article", "main", "div", "section"], ["article", "content", "post", "entry", "story", "body", "main", "text", "page", "blog", "detail"])
AROUND = {
    "menu": (["nav", "div", "ul", "header"], ["nav", "menu", "navbar", "navigation", "breadcrumb", "topbar", "tabs", "toc"]),
    "header": (["header", "div"], ["header", "masthead", "banner", "logo", "site", "branding", "top"]),
    "footer": (["footer", "div"], ["footer", "copyright", "bottom", "legal", "imprint", "colophon"]),
    "sidebar": (["aside", "div", "section"], ["sidebar", "aside", "widget", "related", "recommended", "popular", "trending", "tags", "archive", "teaser"]),
    "notice": (["div", "section", "aside"], ["cookie", "consent", "notice", "gdpr", "alert", "popup", "modal", "overlay", "paywall", "disclaimer"]),
    "advert": (["div", "aside", "section"], ["ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "banner", "promotion"]),
    "form": (["form", "div"], ["form", "newsletter", "subscribe", "signup", "login", "search", "contact"]),
    "comments": (["div", "section", "ol", "ul"], ["comments", "comment", "disqus", "replies", "responses", "discussion", "reviews", "respond"]),
    "sharing": (["div", "ul"], ["share", "social", "sharing", "follow", "buttons"]),
}
BEFORE, WITHIN, AFTER = ["notice", "header", "menu", "advert", "form", "sidebar"], ["advert", "sharing", "sidebar", "form"], ["sharing", "advert", "sidebar", "comments", "form", "notice", "menu", "footer"]


class Layouts:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        """A made-up sentence."""
        rng = self.rng
        found = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
        return " ".join(w + ("," if rng.random() < 0.07 else "") for w in found).capitalize() + rng.choice([".", ".", ".", "?", ""])

    def sentences(self, most: int) -> str:
        return " ".join(self.words(1, 25) for _ in range(self.rng.randint(1, most)))

    def opening(self, tags: list[str], names: list[str], part: str) -> tuple[str, str]:
        rng, tag = self.rng, self.rng.choice(tags)
        found = rng.sample(names, rng.randint(1, 2)) if tag in ("div", "section", "ul", "ol") or rng.random() < 0.4 else []
        if part == "article" and rng.random() < 0.45:
            # Many sites leave the article's element without a name or name it in their own language.
            found = rng.choice([[], [self.words(1, 1).strip(".,?").lower()]])
        where = f' {rng.choice(["class", "class", "id"])}="{rng.choice(["-", " ", "_"]).join(found)}"' if found else ""
        return f'<{tag}{where} data-part="{part}">', f"</{tag}>"

    def links(self, most: int) -> str:
        items = [f'<a href="/x">{self.words(1, 4)}</a>' for _ in range(self.rng.randint(2, most))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if self.rng.random() < 0.7 else " | ".join(items)

    def around(self, kind: str) -> str:
        rng, (begin, end) = self.rng, self.opening(*AROUND[kind], kind)
        if kind in ("menu", "sharing"):
            inside = self.links(12)
        elif kind == "form":
            inside = f"<form><label>{self.words(1, 6)}</label><input><button>{self.words(1, 2)}</button></form>" + (f"<p>{self.words(3, 20)}</p>" if rng.random() < 0.5 else "")
        elif kind == "comments":
            one = ["<li><b>{}</b><p>{}</p></li>", "<div class=\"comment\"><span>{}</span><p>{}</p></div>", "<p>{}: {}</p>"]
            inside = (f"<h3>{self.words(1, 3)}</h3>" if rng.random() < 0.6 else "") + "".join(rng.choice(one).format(self.words(1, 2), self.sentences(5)) for _ in range(rng.randint(1, 7)))
        elif kind == "sidebar":
            inside = f"<h3>{self.words(1, 4)}</h3>" + rng.choice([self.links(8), f"<p>{self.sentences(3)}</p>", f"<div><p>{self.words(4, 25)}</p>{self.links(5)}</div>"])
        else:
            inside = rng.choice([self.words(1, 30), f"<p>{self.sentences(3)}</p>", f"<div>{self.words(2, 20)} <a href='/y'>{self.words(1, 3)}</a></div>", f"&copy; site &middot; {self.words(2, 15)}"])
        return begin + inside + end

    def article(self) -> str:
        rng, parts = self.rng, []
        if rng.random() < 0.25:
            # Some pages say little.
            return self.wrapped([f"<h1>{self.words(1, 5)}</h1>", *(f"<p>{self.words(1, 6)}</p>" for _ in range(rng.randint(0, 3)))])
        if rng.random() < 0.85:
            parts.append(f"<h1>{self.words(2, 14)}</h1>")
        for _ in range(rng.randint(1, 14)):
            kind = rng.random()
            if kind < 0.72:
                text = self.sentences(8)
                parts.append(f"<p>{text}</p>" if rng.random() < 0.9 else f"<p><b>{text}<br>")
            elif kind < 0.82:
                parts.append(f"<h2>{self.words(1, 8)}</h2>")
            elif kind < 0.90:
                parts.append("<ul>" + "".join(f"<li>{self.words(2, 20)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
            elif kind < 0.95:
                parts.append(f"<blockquote><p>{self.sentences(3)}</p></blockquote>")
            elif kind < 0.98:
                parts.append(f"<table><tr><th>{self.words(1, 2)}</th><td>{self.words(1, 5)}</td></tr></table>")
            else:
                parts.append(f"<pre>{self.words(2, 20)}</pre>")
        for kind in WITHIN:
            if rng.random() < 0.12:
                parts.insert(rng.randint(1, len(parts)), self.around(kind))
        return self.wrapped(parts)

    def wrapped(self, parts: list[str]) -> str:
        """The article's parts in an element of their own or, on plain pages, in none."""
        if self.rng.random() < 0.2:
            return "".join(part if "data-part" in part else re.sub(r"^<(\w+)", r'<\1 data-part="article"', part) for part in parts)
        begin, end = self.opening(*ARTICLE, "article")
        return begin + "".join(parts) + end

    def page(self) -> str:
        rng = self.rng
        before = [self.around(k) for k in BEFORE if rng.random() < 0.45]
        after = [self.around(k) for k in AFTER if rng.random() < 0.45]
        body = self.article()
        if rng.random() < 0.4:
            body = f'<div class="{rng.choice(["wrapper", "container", "row", "layout", "page", "site"])}">{body}{"".join(after[:2])}</div>'
            after = after[2:]
        return f"<html><head><title>{self.words(2, 8)}</title></head><body>{''.join(before)}{body}{''.join(after)}</body></html>"
