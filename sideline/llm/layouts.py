"""Labelled page layouts, on which the main-text extractor is fitted.

Each page is put together from regions in a seeded random way: semantic or plain
elements, telling or neutral class names, nested or flat, with an article of very
different lengths. ``data-keep="no"`` marks what is not main text.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

_SYLLABLES = "ka lo mi ren ta sul ve dor pin ja on er qua zim bo the al est ur fy".split()
_REGIONS = {
    "nav": ["nav", "div class=navbar", "ul class=main-menu", "div id=navigation", "div role=navigation class=nav"],
    "header": ["header", "div class=header", "div id=masthead", "div class=top-banner", "header class=site-header"],
    "footer": ["footer", "div class=footer", "div id=site-footer", "div class=copyright", "footer class=wrap"],
    "side": ["aside", "div class=sidebar", "div id=sidebar-right", "aside class=widget", "div class=related-posts"],
    "notice": ["div class=cookie-notice", "div id=consent-banner", "div class=alert", "div class=newsletter-popup", "dialog"],
    "advert": ["div class=ad", "div class=advert", "section class=sponsored", "div id=ad-top", "div class=promo-box"],
    "comments": ["section class=comments", "div id=comments", "div class=comment-list", "ol class=commentlist", "div id=disqus_thread"],
    "form": ["form", "form class=search-form", "form id=login", "div class=subscribe-form"],
    "share": ["div class=share-buttons", "ul class=social-links", "div class=sharing", "p class=tags"],
}
_ARTICLES = ["article", "article class=post", "main", "div class=article-body", "div id=content", "div class=entry-content", "section class=story", "div class=post-text", "div"]


class _Page:
    def __init__(self, random: Random):
        self.random = random

    def words(self, low: int, high: int) -> str:
        r = self.random
        return " ".join("".join(r.choices(_SYLLABLES, k=r.randint(1, 4))) + r.choice(["", "", "", ",", ".", "!!"]) for _ in range(r.randint(low, high)))

    def links(self) -> str:
        item = self.random.choice(["<li><a href='/x'>{}</a></li>", "<a href='/x'>{}</a> "])
        return "".join(item.format(self.words(1, 4)) for _ in range(self.random.randint(2, 9)))

    def element(self, opening: str, inside: str, mark: str = "") -> str:
        return f"<{opening}{mark}>{inside}</{opening.split()[0]}>"

    def other(self, kind: str) -> str:
        """A region without main text."""
        r = self.random
        prose = "".join(f"<p>{self.words(3, 30)}</p>" for _ in range(r.randint(1, 5)))
        inside = {
            "nav": f"<ul>{self.links()}</ul>",
            "header": r.choice([f"<h1>{self.words(1, 4)}</h1>", self.words(1, 6), f"<p>{self.words(1, 8)}</p>{self.links()}"]),
            "footer": r.choice([f"&copy; {self.words(2, 12)}", f"<p>{self.words(3, 20)}</p>", self.links()]),
            "side": f"<h3>{self.words(1, 4)}</h3>" + r.choice([prose, f"<ul>{self.links()}</ul>"]),
            "comments": "".join(f"<div class={r.choice(['comment', 'reply'])}><b>{self.words(1, 2)}</b>{prose}</div>" for _ in range(r.randint(1, 6))),
            "form": f"<label>{self.words(1, 3)}</label><input name=q><p>{self.words(1, 9)}</p>",
            "share": self.links(),
        }.get(kind, r.choice([self.words(3, 25), prose]))
        return self.element(r.choice(_REGIONS[kind]), inside, " data-keep=no")

    def block(self) -> str:
        """A block of main text."""
        r = self.random
        text = self.words(1, r.choice([6, 40, 200]))
        if r.random() < 0.3:
            text = f"<{r.choice(['b', 'em', 'span', 'a href=/y', 'strong'])}>{text}" + r.choice(["", "<br>"])
        kinds = ["<p>{}</p>"] * 8 + ["<h2>{}</h2>", "<blockquote><p>{}</p></blockquote>", "<ul><li>{}</li><li>{}</li></ul>", "<pre>{}</pre>", "<div>{}</div>", "<table><tr><td>{}</td></tr></table>", "<figure><figcaption>{}</figcaption></figure>", "<section><h3>{}</h3><p>{}</p></section>"]
        return r.choice(kinds).replace("{}", text)

    def html(self) -> str:
        r = self.random
        blocks = [self.block() for _ in range(r.choice([1, 2, 4, 8, 20]))]
        for kind in ("advert", "share", "side", "comments", "form"):
            if r.random() < 0.15:
                blocks.insert(len(blocks) if kind in ("comments", "share") else r.randint(0, len(blocks)), self.other(kind))
        title = r.choice([f"<h1>{self.words(1, 10)}</h1>", f"<header><h1>{self.words(1, 10)}</h1></header>", ""])
        article = self.element(r.choice(_ARTICLES), title + "".join(blocks))
        before = [self.other(k) for k in ("header", "nav", "notice", "advert", "side") if r.random() < 0.5]
        after = [self.other(k) for k in ("comments", "side", "share", "form", "advert", "footer", "notice") if r.random() < 0.45]
        for _ in range(r.choice([0, 0, 1, 2])):
            article = self.element(r.choice(["div", "div class=wrapper", "div id=page", "main", "div class=row"]), article)
        body = "".join([*before, article, *after])
        return f"<html><head><title>{self.words(1, 8)}</title></head><body>{body}</body></html>"


def labelled_pages(count: int, seed: int = 11) -> Iterator[str]:
    random = Random(seed)
    for _ in range(count):
        yield _Page(random).html()
