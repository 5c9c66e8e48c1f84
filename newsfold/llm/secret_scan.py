"""Secrets in texts, found through an inverted index of trigrams.

Each rule's regular expression gives a Boolean query over trigrams that any
match must contain. Every batch of texts gets postings for the trigrams that
some rule asks for; the queries intersect and join them, and only the texts
left are searched for a rule. A rule without such trigrams searches all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import product
from re import _constants as sre  # the names of the parts of a parsed expression
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newsfold.llm.words import slices, text_bytes


class Rule(NamedTuple):
    """A kind of secret: an expression, and the fewest characters that the given group must have."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsru]_[A-Za-z0-9]+", 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

#: Strings that a part of an expression may stand for, before it counts as anything.
MOST_STRINGS = 16


def _strings(tree) -> tuple[set[str] | None, list[set[str]]]:
    """What part of an expression matches, if few strings, and clauses that any match fulfils.

    A clause is a set of strings of which a match contains at least one.
    """
    run, clauses, whole = {""}, [], True
    for op, value in tree:
        options: set[str] | None = None
        if op is sre.LITERAL:
            options = {chr(value).lower()}
        elif op is sre.IN and all(x[0] is sre.LITERAL for x in value):
            options = {chr(x[1]).lower() for x in value}
        elif op is sre.SUBPATTERN:
            options, inner = _strings(value[3])
            clauses += inner
        elif op is sre.BRANCH:
            branches = [_strings(x)[0] for x in value[1]]
            options = set().union(*branches) if None not in branches else None
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT):
            low, high, part = value
            unit, inner = _strings(part)
            clauses += inner if low else []
            if unit is not None and high is not sre.MAXREPEAT and high <= 3:
                options = {"".join(x) for n in range(low, high + 1) for x in product(unit, repeat=n)}
        if options is not None and len(run) * len(options) <= MOST_STRINGS:
            run = {a + b for a in run for b in options}
        else:
            clauses.append(run)
            run, whole = options if options is not None and len(options) <= MOST_STRINGS else {""}, False
    return (run, clauses) if whole else (None, [*clauses, run])


def trigram_query(pattern: str) -> list[list[list[bytes]]]:
    """An AND of ORs of ANDs of trigrams, in small letters, that every text with a match fulfils.

    An empty list says that the expression has no mandatory trigrams.
    """
    whole, clauses = _strings(parser.parse(pattern))
    texts = [sorted(x.encode() for x in clause) for clause in [*clauses, whole or {""}]]
    return [[[x[i : i + 3] for i in range(len(x) - 2)] for x in clause] for clause in texts if min(map(len, clause)) >= 3]


class TrigramIndex:
    """Postings of a batch of texts for the trigrams that some query asks for."""

    def __init__(self, trigrams: set[bytes]):
        self.number = {x: i for i, x in enumerate(sorted(trigrams), 1)}
        self.table = np.zeros(1 << 24, np.uint16)
        for x, i in self.number.items():
            self.table[int.from_bytes(x, "big")] = i
        self.fold = np.arange(256, dtype=np.uint32)
        self.fold[65:91] += 32

    def read(self, column: pa.Array) -> None:
        data, bounds = text_bytes(column)
        self.size, codes = len(column), self.fold[data]
        found = self.table[codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]] if len(codes) > 2 else np.zeros(0, np.uint16)
        at = np.flatnonzero(found)
        text = np.searchsorted(bounds, at, "right") - 1
        inside = at + 3 <= bounds[text + 1]
        pairs = np.unique(found[at[inside]].astype(np.int64) * self.size + text[inside])
        owner = pairs // max(self.size, 1)
        cuts = np.searchsorted(owner, np.arange(len(self.number) + 2))
        self.postings = [pairs[a:b] % max(self.size, 1) for a, b in zip(cuts[:-1], cuts[1:])]

    def search(self, query: list[list[list[bytes]]]) -> np.ndarray:
        """Texts that fulfil a query."""
        left = np.arange(self.size)
        for clause in query:
            either = []
            for trigrams in clause:
                lists = sorted((self.postings[self.number[x]] for x in trigrams), key=len)
                both = lists[0]
                for other in lists[1:]:
                    both = np.intersect1d(both, other, assume_unique=True)
                either.append(both)
            left = np.intersect1d(left, np.concatenate(either))
        return left


def _scan(batches: Iterator[pa.RecordBatch], rules: tuple[Rule, ...]) -> Iterator[pa.RecordBatch]:
    queries = [trigram_query(x.pattern) for x in rules]
    index = TrigramIndex({t for query in queries for clause in query for x in clause for t in x})
    searches = [x.compiled() for x in rules]
    for batch in slices(batches, "text"):
        index.read(batch.column("text"))
        texts = batch.column("text").to_pylist()
        spans: list[list[dict]] = [[] for _ in texts]
        for rule, query, search in zip(rules, queries, searches):
            for i in index.search(query):
                spans[i] += [
                    {"kind": rule.kind, "start": m.start(), "end": m.end()}
                    for m in search.finditer(texts[i] or "")
                    if m.end(rule.group) - m.start(rule.group) >= rule.least
                ]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        rest = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(spans, kind)], [*rest, "spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, spans`` for each row of ``docs(doc_id, text, ...)``.

    ``spans`` is an array of ``(kind, start, end)`` in the order of the rules,
    then of start: the leftmost matches of a rule that do not overlap, in code
    points of the whole text, end exclusive. Matches that are too short are
    dropped and not tried again from another start. Null counts as empty;
    repeated rows and null ids keep their rows. Other columns are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    spans = f"doc_id {id_type}, spans array<struct<kind: string, start: int, end: int>>"
    return docs.select("doc_id", "text").mapInArrow(partial(_scan, rules=tuple(rules)), spans)
