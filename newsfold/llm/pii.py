"""Personal data, found at anchors and expanded from there.

One pass of an Aho-Corasick automaton finds the few characters and cues
around which personal data lies. A parser for the kind of anchor then reads
outwards to the boundaries and checks what it has read. Text without anchors
costs nothing more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from newsfold.llm.words import slices

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "login", "iban")
#: Words before account numbers, in either case, and how many characters after them a number may start.
ACCOUNT = ("iban", "account", "acct", "konto")
REACH = 60
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGITS = "0123456789"

DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NUMBERS = re.compile(r"[0-9][\x20.0-9-]*")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"://([^\s/:@?#]+:[^\s/@?#]+)@")
IBAN_START = re.compile(r"[A-Z]{2}[0-9]{2}")
IBAN = re.compile(r"([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")


def _email(text: str, at: int, after: int) -> tuple[int, int] | None:
    """The address around an at-sign, not reaching back before ``after``."""
    start = at
    while start > after and text[start - 1] in LOCAL:
        start -= 1
    domain = DOMAIN.match(text, at + 1)
    return (start, domain.end()) if start < at and domain else None


def _is_address(text: str) -> bool:
    parts = [x.lstrip("0") for x in text.split(".")]
    return all(len(x) <= 3 and int(x or 0) <= 255 for x in parts)


def _is_card(text: str) -> bool:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = [int(x) for x in text if x in DIGITS] if len(text) < 40 else []
    doubled = (sum(divmod(2 * x, 10)) for x in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= sum(map(text.count, DIGITS)) <= 15


def _is_iban(text: str) -> bool:
    """An account number whose check digits hold."""
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(x, 36)) for x in plain[4:] + plain[:4])) % 97 == 1


def _ibans(text: str, at: int, after: int) -> Iterator[tuple[int, int]]:
    """Account numbers that start within REACH of a cue's end, not before ``after``."""
    for start in IBAN_START.finditer(text, at, at + REACH):
        begins = start.start() == at or not text[start.start() - 1].isalnum()
        if begins and start.start() >= after and (m := IBAN.match(text, start.start())) and _is_iban(m[1]):
            yield m.span(1)
            after = m.end(1)


def automaton() -> ahocorasick.Automaton:
    """Anchors and the parser each of them calls for."""
    found = ahocorasick.Automaton()
    cues = ["".join(x) for word in ACCOUNT for x in product(*zip(word, word.upper()))]
    for cue, parser in {"@": "email", "+": "phone", "://": "login", **dict.fromkeys(cues, "iban"), **dict.fromkeys(DIGITS, "number")}.items():
        found.add_word(cue, parser)
    found.make_automaton()
    return found


def personal_data(text: str, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data in a text, by kind, then start."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    email_end = number_end = iban_end = 0
    for last, parser in anchors.iter(text):
        if parser == "number":
            if last < number_end:
                continue
            # Addresses and cards lie within a run of digits and their separators.
            number_end = NUMBERS.match(text, last).end()
            found["ip"] += [m.span() for m in ADDRESS.finditer(text, last, number_end) if _is_address(m[0])]
            found["card"] += [m.span() for m in CARD.finditer(text, last, number_end) if _is_card(m[0])]
        elif parser == "email":
            if span := _email(text, last, email_end):
                found["email"].append(span)
                email_end = span[1]
        elif parser == "phone":
            if (m := PHONE.match(text, last)) and _is_phone(m[0]):
                found["phone"].append(m.span())
        elif parser == "login":
            if m := LOGIN.match(text, last - 2):
                found["login"].append(m.span(1))
        else:
            for span in _ibans(text, last + 1, iban_end):
                found["iban"].append(span)
                iban_end = span[1]
    return [(kind, *span) for kind, spans in found.items() for span in spans]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    anchors = automaton()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in slices(batches, "text"):
        spans = [[dict(zip(("kind", "start", "end"), x)) for x in personal_data(text or "", anchors)] for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for each row of ``docs(doc_id, text, ...)``.

    ``spans`` is an array of ``(kind, start, end)`` by kind in the order of
    ``KINDS``, then start; code points of the whole text, end exclusive. Spans
    of one kind do not overlap; those of different kinds may. What fails its
    check is dropped and not tried again from another start. Null counts as
    empty; repeated rows and null ids keep their rows. Other columns are not
    read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_scan, f"doc_id {id_type}, spans array<struct<kind: string, start: int, end: int>>")
