"""Word and shingle hashes of Arrow text columns, computed for a whole batch at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text is hashed in pieces of about this many bytes, which bounds the working memory.
PIECE = 1 << 20
#: Bytes that separate words: the space and the control characters from tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
#: Values of bytes in a word's hash: one table that tells capitals apart, and one that does not.
CASED = np.random.default_rng(7).integers(1, 2**63, 256, dtype=_U)
_BYTE_VALUES = CASED.copy()
for _upper in range(65, 91):
    _BYTE_VALUES[_upper] = _BYTE_VALUES[_upper + 32]
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, kept for the usual size."""
    size = PIECE + (1 << 16) if n <= PIECE + (1 << 16) else n
    if size not in _POWERS:
        inverse = pow(_BASE, -1, 2**64)
        found = []
        for base in (_BASE, inverse):
            steps = np.full(size, base, _U)
            steps[0] = 1
            found.append(np.cumprod(steps))
        if size != PIECE + (1 << 16):
            return found[0], found[1]
        _POWERS[size] = (found[0], found[1])
    return _POWERS[size]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and each text's bounds in them; null counts as empty."""
    column = column.fill_null(pa.scalar("", column.type)) if column.null_count else column
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def _pieces(space: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of pieces that end between words."""
    a, n = 0, len(space)
    while a < n:
        b, reach = a + PIECE, 1 << 12
        while b < n and not (space[b] or first[b]):
            ahead = np.flatnonzero(space[b : b + reach] | first[b : b + reach])
            b, reach = b + (int(ahead[0]) if len(ahead) else reach), reach * 4
        yield a, min(b, n)
        a = b


def hash_words(column: pa.Array, separators: np.ndarray = SPACES, values: np.ndarray = _BYTE_VALUES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, A-Z lower-cased unless ``values`` is CASED, and each text's bounds in them."""
    data, bounds = text_bytes(column)
    if not len(data):
        return np.zeros(0, _U), np.zeros(len(bounds), np.int64)
    space = separators[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    first = first[:-1]
    hashes, starts_all = [], []
    for a, b in _pieces(space, first):
        gap, new = space[a:b], first[a:b].copy()
        new[0] = True
        before = np.concatenate([[True], gap[:-1]])
        after = np.concatenate([gap[1:] | new[1:], [True]])
        starts, ends = np.flatnonzero(~gap & (before | new)), np.flatnonzero(~gap & after) + 1
        power, inverse = _powers(b - a)
        total = np.zeros(b - a + 1, _U)
        np.cumsum(values[data[a:b]] * power[: b - a], out=total[1:])
        hashes.append(mix((total[ends] - total[starts]) * inverse[starts]))
        starts_all.append(starts + a)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts_all), bounds)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and each text's bounds in them.

    A text with fewer words, but not none, has its whole sequence as one shingle.
    """
    count = np.diff(bounds)
    per_text = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    ends = np.concatenate([[0], np.cumsum(per_text)])
    text = np.repeat(np.arange(len(count)), per_text)
    at = np.arange(ends[-1]) - ends[text] + bounds[text]
    stop = bounds[text + 1]
    total = np.zeros(len(at), _U)
    padded = np.concatenate([words, np.zeros(size, _U)])
    for j in range(size):
        total += np.where(at + j < stop, padded[at + j] * _U(pow(_BASE, 2 * j + 1, 2**64)), _U(j + 1))
    return mix(total), ends


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted."""
    hashed, bounds = shingles(*hash_words(column), size)
    return [np.unique(hashed[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def repeats(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``size`` words that their text has more than once: where each starts, and the words to its nearest copy."""
    hashed, ends = shingles(words, bounds, size)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(ends))
    at = np.arange(len(hashed)) - ends[text] + bounds[text]
    order = np.argsort(mix(hashed + text.astype(_U) * _U(_BASE)), kind="stable")
    same = (hashed[order][1:] == hashed[order][:-1]) & (text[order][1:] == text[order][:-1])
    gap = np.where(same, np.diff(at[order]), np.iinfo(np.int64).max)
    nearest = np.full(len(hashed), np.iinfo(np.int64).max)
    nearest[order[1:]] = gap
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gap)
    found = nearest < np.iinfo(np.int64).max
    return at[found], nearest[found]


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a run of ``size`` words from one of ``starts``."""
    steps = np.bincount(starts, minlength=total + size + 1) - np.bincount(starts + size, minlength=total + size + 1)
    return np.cumsum(steps)[:total] > 0


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 * PIECE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, or of one row."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        a = 0
        while a < batch.num_rows:
            b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + most, "right")) - 1)
            yield batch.slice(a, b - a)
            a = b
