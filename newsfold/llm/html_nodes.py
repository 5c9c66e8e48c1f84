"""Loose HTML as a list of block elements with their text."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([A-Za-z][^\s/>]*)([^>]*)(?:>|\Z)"  # a quote or the tag is never closed
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
SPACE = re.compile(r"[ \t\n\r\f\v\xa0]+")

#: Elements whose content is not text of the page.
SILENT = frozenset("script style noscript template svg iframe object select textarea title annotation annotation-xml video audio canvas".split())
#: Those of them that often lack an end tag; they end with the element around them.
MEDIA = frozenset("object video audio canvas".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
FORMULA = frozenset("math menclose mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
INLINE = FORMULA | frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: An opening tag ends an open element of these names, unless one of BOUNDS lies between.
ENDS = {x: ("li",) for x in ("li",)} | {x: ("dt", "dd") for x in ("dt", "dd")} | {x: ("td", "th") for x in ("td", "th")} | {"tr": ("tr",), "option": ("option",)}
BOUNDS = frozenset("table ul ol dl td th body html article section div".split())


@dataclass
class Node:
    """A block element: its place in the tree, and the pieces of text directly in it."""

    tag: str
    names: str
    parent: int
    depth: int
    marks: str = ""
    children: list[int] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    tags: int = 0


def _names(attributes: str) -> str:
    return " ".join(x.strip("\"'") for x in ATTRIBUTE.findall(attributes)).lower() if attributes else ""


def _media_end(html: str, at: int, tag: str, parent: str) -> int:
    """Where the content of a media element ends: after its end tag, or before that of its parent."""
    inner = 0
    for found in re.compile(rf"<(/?)({tag}|{parent})\b[^>]*>", re.IGNORECASE).finditer(html, at):
        if found[2].lower() == tag:
            if found[1]:
                return found.end()
        elif not found[1]:
            inner += 1
        elif inner:
            inner -= 1
        else:
            return found.start()
    return at


def read_page(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The block elements of a page, parents first, and its texts in page order with their elements.

    A text is what stands between two borders of blocks, with character
    references decoded and white space made single. Unclosed and misnested
    tags end where a browser would end them in the usual cases.
    """
    nodes = [Node("html", "", -1, 0)]
    open_tags: list[tuple[str, int]] = [("html", 0)]
    texts: list[tuple[int, str]] = []
    pending: list[str] = []
    at, links = 0, 0

    def flush() -> None:
        if pending:
            text = SPACE.sub(" ", unescape("".join(pending))).strip()
            pending.clear()
            if text:
                texts.append((open_tags[-1][1], text))
                nodes[open_tags[-1][1]].chars += len(text)

    def close(to: int) -> None:
        """End the open elements from place ``to`` on; a text ends if one of them is a block."""
        nonlocal links
        gone = open_tags[to:]
        if any(tag not in INLINE for tag, _ in gone):
            flush()
        links -= sum(tag == "a" for tag, _ in gone)
        del open_tags[to:]

    while at < len(html):
        token = TOKEN.search(html, at)
        if piece := html[at : token.start() if token else len(html)]:
            pending.append(piece)
            if links:
                nodes[open_tags[-1][1]].linked += len(piece)
        if not token:
            break
        at = token.end()
        ending, tag, attributes = token.group(1, 2, 3) if token[2] else token.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if ending:
            place = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
            if place and not (tag in INLINE and any(x not in INLINE for x, _ in open_tags[place + 1 :])):
                close(place)
            elif tag not in INLINE:
                flush()
            continue
        if attributes.endswith("/") and (tag == "svg" or tag in FORMULA):
            continue  # only in drawings and formulas does the slash close an element
        if tag in MEDIA:
            at = _media_end(html, at, tag, open_tags[-1][0])
            continue
        if tag in SILENT:
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        here = open_tags[-1][1]
        nodes[here].tags += 1
        if tag in INLINE:
            if tag in ("br", "img", "wbr"):
                pending.append(" " if tag == "br" else "")
            else:
                open_tags.append((tag, here))
                links += tag == "a"
            continue
        ended = ENDS.get(tag, ()) if tag in ENDS else ("p",)
        for i in range(len(open_tags) - 1, 0, -1):
            if open_tags[i][0] in ended:
                close(i)
                break
            if open_tags[i][0] in BOUNDS:
                break
        flush()
        if tag in VOID or tag in ("html", "body") and any(x == tag for x, _ in open_tags[1:]):
            continue
        parent = open_tags[-1][1]
        nodes[parent].children.append(len(nodes))
        open_tags.append((tag, len(nodes)))
        nodes.append(Node(tag, _names(attributes), parent, nodes[parent].depth + 1, attributes))
    flush()
    return nodes, texts
