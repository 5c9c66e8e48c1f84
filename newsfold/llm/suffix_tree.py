"""Suffix trees over numbers, and how far two suffixes agree in constant time."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Suffix tree of a list of positive numbers, built online (Ukkonen).

    Position ``n`` is the end of the text, which is smaller than any number.
    ``common(i, j)`` gives the longest common extension of suffixes: the depth of
    the lowest common ancestor of their leaves, as the least depth that an
    Euler tour of the tree passes between them.
    """

    def __init__(self, text: list[int]):
        self.text = [*text, 0]
        self._build()
        self._tour()

    def _build(self) -> None:
        text, n = self.text, len(self.text)
        # By node: start and end of its edge in the text, children by first number (None: a leaf), suffix link.
        start, end, children, link = [0], [0], [{}], [0]
        node = at = length = pending = 0  # the active point: a node, its edge as a place in the text, and how far along
        for i, number in enumerate(text):
            pending += 1
            last = 0
            while pending:
                if not length:
                    at = i
                child = children[node].get(text[at])
                if child is None:
                    children[node][text[at]] = len(start)
                    start.append(i), end.append(n), children.append(None), link.append(0)
                    if last:
                        link[last] = node
                    last = 0
                else:
                    size = min(end[child], i + 1) - start[child]
                    if length >= size:
                        node, at, length = child, at + size, length - size
                        continue
                    middle = start[child] + length
                    if text[middle] == number:
                        if last:
                            link[last] = node
                        length += 1
                        break
                    split = len(start)
                    start.append(start[child]), end.append(middle), children.append({text[middle]: child, number: split + 1}), link.append(0)
                    start.append(i), end.append(n), children.append(None), link.append(0)
                    children[node][text[at]] = split
                    start[child] = middle
                    if last:
                        link[last] = split
                    last = split
                pending -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    at = i - pending + 1
        self._edges = start, end, [sorted(x.items()) if x else None for x in children]

    def _tour(self) -> None:
        """Depths along the tour, each suffix's place in it, and the suffixes in order."""
        start, end, children = self._edges
        n = len(self.text)
        tour, place, ordered = [], [0] * n, []
        stack = [(0, 0)]
        while stack:
            node, depth = stack.pop()
            if node < 0:  # back at an inner node, between two children
                tour.append(depth)
                continue
            depth += end[node] - start[node]
            below = children[node]
            if below is None:
                ordered.append(n - depth)
                place[n - depth] = len(tour)
                tour.append(depth)
                continue
            for _, child in reversed(below):
                stack += ((child, depth), (-1, depth))
        self.ordered, self._place = ordered, np.array(place)
        table = [np.array(tour, np.int32)]
        while 2 << (len(table) - 1) <= len(tour):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        self._least = table

    def ranks(self, descending: bool = False) -> list[int]:
        """Place of each suffix in order; ``descending`` turns the order of numbers, but not that of the end."""
        ordered = self.ordered
        if descending:
            ordered, stack, n = [], [(0, 0)], len(self.text)
            start, end, children = self._edges
            while stack:
                node, depth = stack.pop()
                depth += end[node] - start[node]
                below = children[node]
                if below is None:
                    ordered.append(n - depth)
                    continue
                stack += [(child, depth) for number, child in below if number]
                if not below[0][0]:
                    stack.append((below[0][1], depth))
        found = [0] * len(ordered)
        for rank, suffix in enumerate(ordered):
            found[suffix] = rank
        return found

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many numbers the suffixes from ``i`` and from ``j``, another place, have in common."""
        a, b = self._place[i], self._place[j]
        low, high = np.minimum(a, b), np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            here = level == k
            found[here] = np.minimum(self._least[k][low[here]], self._least[k][high[here] - (1 << k)])
        return found
