"""Tolerant HTML tree for captured pages.

Captured pages are rendered DOMs saved as text, often with loose markup:
unclosed tags, bare ``&``, a document cut off mid-tag. The standard
library's ``html.parser`` tokenises such text the way a browser does for
the cases that matter here (character references, script and style
content, comments); this module adds the few tree-building rules needed to
place elements where a browser would, and the three extractions the jobs
need: anchors, hub tabs and coverage-group candidates.

Everything here is plain Python on one document. Spark calls it from
``mapInArrow`` tasks, one Arrow batch of pages at a time.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urldefrag, urljoin

# Elements that never have content (the HTML "void" elements).
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose start tag closes an open paragraph, as browsers do.
CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
    "header hr main nav ol p pre section table ul".split()
)

_TRAILING_TAG = re.compile(r"<[A-Za-z/!?][^>]*\Z")


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "order")

    def __init__(self, tag, attrs, parent, order):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent
        self.order = order

    def element_children(self):
        return [c for c in self.children if not isinstance(c, str)]

    def iter(self):
        """Descendant elements in document order, self excluded."""
        stack = list(reversed(self.element_children()))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.element_children()))


def _text_of(node: Node) -> str:
    out, stack = [], list(reversed(node.children))
    while stack:  # pages can nest deeper than Python calls may
        child = stack.pop()
        if isinstance(child, str):
            out.append(child)
        else:
            stack.extend(reversed(child.children))
    return "".join(out)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None, -1)
        self.stack = [self.root]
        self.count = 0
        self.elements = []

    def _open(self, tag, attrs, push):
        parent = self.stack[-1]
        amap = {}
        for key, value in attrs:
            if key not in amap:
                amap[key] = "" if value is None else value
        node = Node(tag, amap, parent, self.count)
        self.count += 1
        parent.children.append(node)
        self.elements.append(node)
        if push:
            self.stack.append(node)
        return node

    def _close_to(self, tag) -> bool:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return True
        return False

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self._close_to("a")
        elif tag in CLOSES_P:
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t == "p":
                    del self.stack[i:]
                    break
                if t in CLOSES_P or t in ("td", "th", "li", "button"):
                    break
        self._open(tag, attrs, tag not in VOID_TAGS)

    def handle_startendtag(self, tag, attrs):
        # "<div/>" is a start tag in HTML; only void elements are self-closing.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in VOID_TAGS:
            return
        self._close_to(tag)

    def handle_data(self, data):
        if data:
            self.stack[-1].children.append(data)


def parse(html: str) -> _TreeBuilder:
    """Parse a document; a start tag or comment cut off at the end is dropped."""
    cut = _TRAILING_TAG.search(html)
    if cut is not None:
        html = html[: cut.start()]
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder


def document_base(tree: _TreeBuilder, page_url: str | None) -> str | None:
    """Base URL: the first ``base`` element with an href, resolved against the page."""
    for node in tree.elements:
        if node.tag == "base" and "href" in node.attrs:
            if page_url is None:
                return node.attrs["href"]
            return _joined(page_url, node.attrs["href"])
    return page_url


def _joined(base: str, href: str) -> str:
    """``href`` against ``base``; as it stands where either is no valid URL."""
    try:
        return urljoin(base, href)
    except ValueError:
        return href


def resolve_href(base: str | None, href: str | None) -> str | None:
    if href is None:
        return None
    if href == "":
        return urldefrag(base)[0] if base is not None else ""
    if base is None:
        return href
    return _joined(base, href)


def anchors(tree: _TreeBuilder, base: str | None):
    """Every ``a`` element in start-tag order as (href, text, rel)."""
    out = []
    for node in tree.elements:
        if node.tag == "a":
            out.append(
                (
                    resolve_href(base, node.attrs.get("href")),
                    _text_of(node).strip(),
                    node.attrs.get("rel"),
                )
            )
    return out


def hub_tabs(tree: _TreeBuilder):
    """Stripped names of the div children of the first ``div[data-scrollbar="true"]``.

    Returns None when the page has no tab strip.
    """
    for node in tree.elements:
        if node.tag == "div" and node.attrs.get("data-scrollbar") == "true":
            return [_text_of(c).strip() for c in node.element_children() if c.tag == "div"]
    return None


def _is_ham_div(node) -> bool:
    return node.tag == "div" and "data-n-ham" in node.attrs


def coverage_candidates(tree: _TreeBuilder, base: str | None):
    """Coverage-group candidates of a story page as (title, [href, ...]).

    Candidates are ``main>div[data-n-ham]>div>div[data-n-ham]`` in document
    order followed by ``main>div[data-n-ham]>div[data-n-ham]``. A candidate
    reading exactly "All coverage" takes the anchors that are children of
    ``article`` children of the outer divs. Others are titled by their first
    descendant ``div[data-n-ham]`` (dropped without one) and take every
    anchor inside an ``article`` inside them.
    """
    outers = [
        child
        for node in tree.elements
        if node.tag == "main"
        for child in node.element_children()
        if _is_ham_div(child)
    ]
    outers.sort(key=lambda n: n.order)
    nested = []
    direct = []
    for outer in outers:
        for child in outer.element_children():
            if child.tag == "div":
                nested.extend(g for g in child.element_children() if _is_ham_div(g))
            if _is_ham_div(child):
                direct.append(child)
    nested.sort(key=lambda n: n.order)
    direct.sort(key=lambda n: n.order)

    all_coverage_links = None
    result = []
    for cand in nested + direct:
        if _text_of(cand).strip() == "All coverage":
            if all_coverage_links is None:
                found = []
                for outer in outers:
                    for art in outer.element_children():
                        if art.tag == "article":
                            found.extend(a for a in art.element_children() if a.tag == "a")
                found.sort(key=lambda n: n.order)
                all_coverage_links = [resolve_href(base, a.attrs.get("href")) for a in found]
            result.append(("All coverage", list(all_coverage_links)))
            continue
        title_node = next((d for d in cand.iter() if _is_ham_div(d)), None)
        if title_node is None:
            continue
        links = []
        for node in cand.iter():
            if node.tag != "a":
                continue
            up = node.parent
            while up is not None and up is not cand:
                if up.tag == "article":
                    links.append(resolve_href(base, node.attrs.get("href")))
                    break
                up = up.parent
        result.append((_text_of(title_node).strip(), links))
    return result
