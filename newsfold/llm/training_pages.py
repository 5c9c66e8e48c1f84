"""Invented web pages whose article is known, to fit the extraction of main texts on.

The pages vary in layout, in how their parts are named, and in how carelessly
they are written. An attribute says where the article begins and where a part
that does not belong to it does.
"""

from __future__ import annotations

import random

#: 1 on the article's element, 0 on parts that are no article; holds for what lies below.
LABEL = "data-article"

SYLLABLES = "an be co di en for ga hi in jo ka li mo ne or pa qui ra se the un ver wi ya zo".split()
#: Names that sites give to their parts.
NAMES = {
    "article": ["article", "content", "main-content", "post", "entry-content", "story-body", "article__text", "post-body", "main", "page-text"],
    "nav": ["nav", "menu", "main-menu", "navbar", "breadcrumbs", "site-nav", "pagination"],
    "header": ["header", "site-header", "masthead", "topbar", "branding"],
    "footer": ["footer", "site-footer", "copyright", "legal", "page-footer"],
    "sidebar": ["sidebar", "related", "widget", "recommended", "trending", "related-stories"],
    "advert": ["ad", "ads", "advert", "advertisement", "promo", "sponsored", "banner", "ad-slot"],
    "notice": ["cookie-notice", "consent", "notice", "alert", "popup", "gdpr", "newsletter", "subscribe-box"],
    "comments": ["comments", "comment-list", "discussion", "replies", "user-comments", "respond"],
    "form": ["search", "login", "signup", "share", "social", "contact-form"],
}
#: Elements that sites use for their parts besides div.
ELEMENTS = {"article": ["article", "main", "section"], "nav": ["nav"], "header": ["header"], "footer": ["footer"], "sidebar": ["aside"], "comments": ["section"], "form": ["form"], "notice": ["section", "aside"], "advert": ["aside"]}


class _Page:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.closes = self.random.random() < 0.7

    def chance(self, p: float) -> bool:
        return self.random.random() < p

    def words(self, n: int) -> str:
        return " ".join("".join(self.random.choices(SYLLABLES, k=self.random.randint(1, 4))) for _ in range(n))

    def prose(self, most: int = 80) -> str:
        text = ". ".join(self.words(self.random.randint(1, 16)).capitalize() for _ in range(self.random.randint(1, max(1, most // 12)))) + "."
        return text.replace(" ", f" <a href='/x'>{self.words(1)}</a> ", 1) if self.chance(0.1) else text

    def links(self) -> str:
        items = [f'<a href="/{i}">{self.words(self.random.randint(1, 3))}</a>' for i in range(self.random.randint(2, 9))]
        return f"<ul><li>{'</li><li>'.join(items)}</li></ul>" if self.chance(0.7) else " | ".join(items)

    def part(self, kind: str, inner: str, label: int) -> str:
        """A part in an element that says what it is by its tag, its name, or both."""
        by_tag = self.chance(0.6)
        tag = self.random.choice(ELEMENTS[kind]) if by_tag else "div"
        name = self.random.choice(NAMES[kind]) if not by_tag or self.chance(0.4) else ""
        if name and self.chance(0.2):
            name += f" {self.random.choice(['col-8', 'x12', 'wide', 'clearfix'])}"
        attribute = f' {self.random.choice(["class", "class", "id"])}="{name}"' if name else ""
        return f'<{tag}{attribute} {LABEL}={label}>{inner}</{tag}>'

    def paragraph(self) -> str:
        kind = self.random.random()
        if kind < 0.8:
            text = f"<b>{self.prose(20)}<br>" if self.chance(0.15) else self.prose(self.random.choice([8, 40, 80, 200]))
            return f"<p>{text}" + "</p>" * self.closes
        if kind < 0.88:
            return f"<h2>{self.words(self.random.randint(1, 7))}</h2>"
        if kind < 0.94:
            return f"<ul><li>{self.prose(20)}</li><li>{self.prose(20)}</li></ul>"
        return f"<blockquote><p>{self.prose(40)}</p></blockquote>" if kind < 0.98 else f"<table><tr><td>{self.words(2)}</td><td>{self.words(3)}</td></tr></table>"

    def aside(self, kind: str) -> str:
        inner = {
            "nav": self.links,
            "header": lambda: f"<div>{self.words(2)}</div>" + self.links() * self.chance(0.5),
            "footer": lambda: f"&copy; {self.words(2)} &middot; {self.prose(20)}" + self.links() * self.chance(0.4),
            "sidebar": lambda: f"<h3>{self.words(2)}</h3>" + (self.links() if self.chance(0.6) else f"<p>{self.prose(40)}</p>"),
            "advert": lambda: self.prose(30) if self.chance(0.6) else f"<p>{self.prose(30)}</p><a href='/buy'>{self.words(2)}</a>",
            "notice": lambda: f"<p>{self.prose(30)}</p><button>{self.words(1)}</button>" if self.chance(0.6) else self.prose(30),
            "comments": lambda: f"<h3>{self.words(1)}</h3>" + "".join(f"<div><b>{self.words(1)}</b><p>{self.prose(60)}</p></div>" for _ in range(self.random.randint(1, 6))),
            "form": lambda: f"<label>{self.words(1)}</label><input><button>{self.words(1)}</button>",
        }[kind]()
        return self.part(kind, inner, 0)

    def html(self) -> str:
        body = [f"<h1>{self.words(self.random.randint(1, 14))}</h1>"] * self.chance(0.9)
        body += [self.paragraph() for _ in range(self.random.choice([1, 1, 2, 4, 8, 15, 30]))]
        for kind in ("advert", "form", "sidebar", "comments", "notice"):
            if self.chance(0.12):
                body.insert(self.random.randint(1, len(body)) if kind != "comments" else len(body), self.aside(kind))
        before = [self.aside(x) for x in ("notice", "header", "nav", "advert", "form") if self.chance(0.45)]
        after = [self.aside(x) for x in ("comments", "sidebar", "advert", "nav", "notice") if self.chance(0.3)]
        page = [*before, self.part("article", "".join(body), 1), *after, self.aside("footer") * self.chance(0.8)]
        inner = "".join(page)
        for _ in range(self.random.choice([0, 0, 1, 2])):
            inner = f'<div class="{self.random.choice(["page", "wrapper", "container", "row", "site"])}">{inner}</div>'
        end = "</body></html>" * self.chance(0.8)
        return f"<!DOCTYPE html><html><head><title>{self.words(5)}</title><script>var a = '</p>';</script></head><body>{inner}{end}"


def training_page(seed: int) -> str:
    """The same page for the same seed."""
    return _Page(seed).html()
