"""What the corpus operators return, worked out in plain Python over a few rows."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

ASCII_LOWER = {i: i + 32 for i in range(65, 91)}
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Base spans by start, then kind."""
    text, found = text or "", []
    for order, (kind, pattern, group, least) in enumerate([("assign", ASSIGN, 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]):
        found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _luhn(text: str) -> bool:
    total = 0
    for i, x in enumerate(reversed([int(x) for x in text])):
        total += x if i % 2 == 0 else (2 * x if x < 5 else 2 * x - 9)
    return total % 10 == 0


def personal(text: str | None) -> list[tuple[str, int, int]]:
    """Base spans by kind, then start."""
    text, digits = text or "", lambda x: re.sub("[^0-9]", "", x)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(y) <= 255 for y in x.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 13 <= len(digits(x)) <= 19 and _luhn(digits(x))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, holds in kinds for m in re.finditer(pattern, text) if holds(m[0])]


def joined(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


def leaks(docs: list[tuple], items: list[tuple], width: int = 10) -> dict:
    """``(n_words, n_hit, item ids)`` by document id."""
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = terms(text)
        for i in range(max(1, len(words) - width + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + width]), set()).add(str(item))
    sizes, found = {len(x) for x in windows}, {}
    for doc, text in docs:
        words, hit, ids = terms(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if names := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    ids |= names
        found[doc] = (len(words), len(hit), sorted(ids))
    return found


def groups(docs: list[tuple], size: int, percent: int) -> dict:
    """``(number of shingles, smallest id reachable)`` by document id."""
    sets = {}
    for doc, text in docs:
        words = spaced_words((text or "").translate(ASCII_LOWER))
        sets[doc] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    holders: dict[tuple, list] = {}
    for doc, own in sets.items():
        for x in own:
            holders.setdefault(x, []).append(doc)
    for a, b in {pair for x in holders.values() for pair in combinations(sorted(x), 2)}:
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {doc: (len(own), find(doc)) for doc, own in sets.items()}
