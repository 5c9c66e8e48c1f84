"""Stretches of text that repeat a passage over and over, as language models like to produce them.

All runs of a word sequence come from its Lyndon roots: at each word, the
longest Lyndon word that starts there, in the order of the alphabet and in the opposite
one, is extended in both directions as far as its period holds. How far that is
follows from suffix trees of the sequence and of its reversal. Python builds
these trees only for stretches that can hold a run: one of length four times
its period repeats every few words nearby.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newsfold.llm.suffix_tree import SuffixTree
from newsfold.llm.words import CASED, covered, hash_words, repeats, slices

#: Least length of a run, in words and in periods.
WORDS, PERIODS = 6, 4
#: Every word of such a run lies in a passage of this many words that the run has again, one period on or back.
PASSAGE = 5


def _next_smaller(rank: list[int]) -> list[int]:
    """For each suffix but the empty one, the next suffix that is smaller."""
    found = [0] * len(rank)
    for i in range(len(rank) - 2, -1, -1):
        j = i + 1
        while rank[j] > rank[i]:
            j = found[j]
        found[i] = j
    return found[:-1]


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in a sequence, by start, then period."""
    number: dict = {}
    text = [number.setdefault(x, len(number) + 1) for x in words]
    n = len(text)
    if n < WORDS:
        return []
    ahead, back = SuffixTree(text), SuffixTree(text[::-1])
    found = []
    for descending in (False, True):
        at, root_end = np.arange(n), np.array(_next_smaller(ahead.ranks(descending)))
        period = root_end - at
        right = ahead.common(at, root_end)
        left = back.common(n - at, n - root_end)
        length = left + period + right
        long = length >= np.maximum(WORDS, PERIODS * period)
        found += zip((at - left)[long].tolist(), length[long].tolist(), period[long].tolist())
    return sorted(set(found), key=lambda x: (x[0], x[2]))


def stretches(words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of all stretches of hashed words that can hold a run, each within one text.

    The copy of a passage that a run has nearby is one period away, which is at most a
    quarter of the stretch. Passages without such a copy are left out until all have one.
    """
    starts, gap = repeats(words, bounds, PASSAGE)
    while len(starts):
        inside = np.concatenate([[False], covered(starts, PASSAGE, len(words)), [False]])
        edge = np.flatnonzero(inside[1:] != inside[:-1])
        cuts = np.unique(np.concatenate([edge, bounds]))  # neighbouring texts may both be inside
        place = np.searchsorted(cuts, starts, "right")
        near = PERIODS * gap <= cuts[place] - cuts[place - 1]
        if near.all():
            used = np.unique(place)
            yield from zip(cuts[used - 1].tolist(), cuts[used].tolist())
            return
        starts, gap = starts[near], gap[near]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in slices(batches, "text"):
        hashes, bounds = hash_words(batch.column("text"), values=CASED)
        words = [(text or "").encode().split() for text in batch.column("text").to_pylist()]
        found: list[list[tuple]] = [[] for _ in words]
        for a, b in stretches(hashes, bounds):
            text = int(np.searchsorted(bounds, a, "right")) - 1
            first = a - int(bounds[text])
            found[text] += [(first + start, length, period) for start, length, period in runs_of(words[text][first : first + b - a])]
        collapsed = []
        for own, runs in zip(words, found):
            if runs:
                kept = np.ones(len(own), bool)
                for start, length, period in runs:
                    kept[start + period : start + length] = False
                own = [own[i] for i in np.flatnonzero(kept)]
            collapsed.append(b" ".join(own).decode())
        rows = [[dict(zip(("start", "length", "period"), x)) for x in runs] for runs in found]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, run), pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for each row of ``docs(doc_id, text, ...)``.

    ``runs`` is an array of ``(start, length, period)`` in words, numbered from
    0, by start, then period: all stretches of at least WORDS words and PERIODS
    periods that no neighbouring word extends. Runs may overlap. ``collapsed`` is the text with
    one period of each run, its words joined by single spaces. Words are
    parted by ASCII white space and compared exactly. Null counts as empty, which has no
    runs; repeated rows and null ids keep their rows. Other columns are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = "array<struct<start: bigint, length: bigint, period: bigint>>"
    return docs.select("doc_id", "text").mapInArrow(_find, f"doc_id {id_type}, runs {found}, collapsed string")
