"""The main text of web pages.

Boosted trees judge every block element by its text, links, names, depth and
siblings. A page's elements are then decoded together: going down from the
root, elements are outside the article, then in it, then in a part that does
not belong to it, and never back. So no element contradicts those above it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newsfold.llm.boosting import BoostedTrees
from newsfold.llm.html_nodes import Node, read_page
from newsfold.llm.training_pages import LABEL, training_page
from newsfold.llm.words import slices

#: Invented pages that the trees are fitted on.
TRAINING_PAGES = 1500

TAGS = ("p", "h1", "h2", "li", "ul", "div", "article", "main", "section", "nav", "header", "footer", "aside", "form", "table", "blockquote", "pre", "body")
#: Parts of class names, ids and roles, by what they hint at.
HINTS = (
    ("article", "content", "main", "post", "story", "entry", "body", "text"),
    ("nav", "menu", "breadcrumb", "pagination", "tabs", "toolbar"),
    ("header", "masthead", "topbar", "branding"),
    ("footer", "copyright", "legal", "colophon"),
    ("sidebar", "aside", "related", "widget", "recommend", "trending", "complementary"),
    ("advert", "promo", "sponsor", "banner", "commercial"),
    ("cookie", "consent", "notice", "alert", "popup", "modal", "gdpr", "newsletter", "subscribe"),
    ("comment", "discuss", "replies", "respond", "disqus", "feedback"),
    ("share", "social", "login", "signup", "search", "form"),
)


@lru_cache(100_000)
def _hints(names: str) -> tuple[int, ...]:
    ad = any(x in ("ad", "ads", "adv") for x in names.replace("-", " ").replace("_", " ").split())
    return tuple(int(any(x in names for x in hint) or ad and i == 5) for i, hint in enumerate(HINTS))


def features(nodes: list[Node]) -> np.ndarray:
    """A row for each element: itself, what is below it, above it and beside it."""
    n = len(nodes)
    below = np.array([(x.chars, x.linked, x.tags + 1) for x in nodes], float)
    for i in range(n - 1, 0, -1):
        below[nodes[i].parent] += below[i]
    whole = max(below[0, 0], 1)
    place = [0] * n
    for x in nodes:
        for i, child in enumerate(x.children):
            place[child] = i
    rows = np.zeros((n, 12 + len(TAGS) + 2 * len(HINTS)))
    for i, x in enumerate(nodes):
        hints = _hints(x.names)
        chars, linked, tags = below[i]
        around = nodes[x.parent].children if i else [0]
        beside = below[x.parent, 0] if i else chars
        rows[i, :12] = (
            x.chars, chars, chars / whole, linked / (chars + 1), chars / tags, x.depth, len(x.children),
            len(around), chars / (beside + 1), beside / len(around), place[i] / len(around), x.linked / (x.chars + 1),
        )
        if x.tag in TAGS:
            rows[i, 12 + TAGS.index(x.tag)] = 1
        end = 12 + len(TAGS)
        rows[i, end : end + len(HINTS)] = hints
        if i:  # hints of the elements above, nearer ones counting more
            above = rows[x.parent]
            own_tag = above[end : end + len(HINTS)]
            rows[i, end + len(HINTS) :] = np.maximum(own_tag, 0.8 * above[end + len(HINTS) :])
    return rows


def in_article(nodes: list[Node], log_odds: np.ndarray) -> np.ndarray:
    """Elements in the article, by the best total of log odds over all labels without contradictions."""
    gain = np.clip(log_odds, -6, 6) * np.array([0.2 + min(x.chars, 400) ** 0.5 for x in nodes])
    inside, outside = gain.tolist(), [0.0] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        inside[nodes[i].parent] += max(inside[i], 0.0)
        outside[nodes[i].parent] += max(inside[i], outside[i])
    state = [0] * len(nodes)  # 0: outside, 1: in the article, 2: in a part that does not belong to it
    state[0] = int(inside[0] > outside[0])
    for i in range(1, len(nodes)):
        above = state[nodes[i].parent]
        state[i] = int(inside[i] > outside[i]) if above == 0 else 1 if above == 1 and inside[i] > 0 else 2
    return np.array(state) == 1


@lru_cache(1)
def article_model() -> BoostedTrees:
    """Trees fitted on invented pages of many layouts whose article is known."""
    x, y = [], []
    for seed in range(TRAINING_PAGES):
        nodes, _ = read_page(training_page(seed))
        labels: list[int] = []
        for node in nodes:
            mark = node.marks.partition(f"{LABEL}=")[2][:1]
            labels.append(int(mark) if mark else labels[node.parent] if labels else 0)
        x.append(features(nodes))
        y.append(labels)
    return BoostedTrees().fit(np.concatenate(x), np.concatenate(y).astype(float))


def main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """The article of each page, its blocks joined by line ends."""
    read = [read_page(page) for page in pages]
    odds = model.log_odds(np.concatenate([features(nodes) for nodes, _ in read]))
    found, at = [], 0
    for nodes, texts in read:
        chosen = in_article(nodes, odds[at : at + len(nodes)])
        at += len(nodes)
        found.append("\n".join(text for node, text in texts if chosen[node]))
    return found


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages(page_id, url, html, ...)``.

    ``text`` is the article without menus, headers, footers, sidebars,
    notices, adverts, forms and comments. Character references are decoded,
    white space within a block becomes one space, and blocks are joined by a
    line end. Null and empty pages have an empty text; repeated rows and null
    ids keep their rows. Other columns are not read.
    """
    model = pages.sparkSession.sparkContext.broadcast(article_model())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html", 1 << 20):
            texts = main_texts([x or "" for x in batch.column("html").to_pylist()], model.value)
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {id_type}, url string, text string")
