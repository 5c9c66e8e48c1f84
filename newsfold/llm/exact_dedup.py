"""Exact duplicates found by exchanging compressed fingerprints before any text moves.

Each partition sends the owners of the fingerprint ranges its sorted
fingerprints, Golomb-coded. An owner answers with one bit per fingerprint:
seen elsewhere or not. Only texts whose bit is set are shuffled, and grouped
by their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsfold.llm.sieve import bit_filter, has_bit, thin_out
from newsfold.llm.staging import stage
from newsfold.llm.words import text_bytes

#: Bits of a fingerprint; two different texts that share one are told apart by their bytes.
BITS = 48
#: Rows whose fingerprints one task compares, about.
OWNED = 1 << 23


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted integers as gaps in a Golomb code whose parameter is a power of two."""
    gaps = np.diff(values, prepend=0).astype(np.uint64)
    k = max(0, int(np.log2(float(values[-1]) / len(values) + 1)))
    quotients = (gaps >> np.uint64(k)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    rest = (gaps[:, None] >> np.arange(k, dtype=np.uint64)) & np.uint64(1)
    head = np.array([len(gaps), k, len(unary)], np.uint32).tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest.astype(np.uint8).ravel()).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    n, k, size = (int(x) for x in np.frombuffer(code, np.uint32, 3))
    cut = 12 + (size + 7) // 8
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(code[12:cut], np.uint8), count=size))
    quotients = (np.diff(ones, prepend=-1) - 1).astype(np.uint64)
    rest = np.unpackbits(np.frombuffer(code[cut:], np.uint8), count=n * k).reshape(n, k).astype(np.uint64)
    gaps = (quotients << np.uint64(k)) + (rest << np.arange(k, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum(gaps, dtype=np.uint64).astype(np.int64)


def _normalised(column: pa.Array) -> list[bytes]:
    """UTF-8 texts with A-Z lower-cased; null counts as empty."""
    data, bounds = text_bytes(column)
    return [data[a:b].tobytes().lower() for a, b in zip(bounds[:-1], bounds[1:])]


def _fingerprint(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "big") >> (64 - BITS)


def _send(batches: Iterator[pa.RecordBatch], owners: int) -> Iterator[pa.RecordBatch]:
    """A row for each document, then one coded message to each owner."""
    part, own = TaskContext.get().partitionId(), []
    for batch in batches:
        digests = [hashlib.sha256(text).digest() for text in _normalised(batch.column("text"))]
        prints = np.array([_fingerprint(x) for x in digests], np.int64)
        own.append(prints)
        n = len(digests)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, part, np.int32)), batch.column("doc_id"), batch.column("text_hash"), pa.array(prints), pa.array(digests, pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
            ["part", "doc_id", "text_hash", "fingerprint", "digest", "owner", "message"],
        )
        doc_type = batch.column("doc_id").type
    prints = np.sort(np.concatenate(own)) if own else np.zeros(0, np.int64)
    if not len(prints):
        return
    # Two of a fingerprint say as much as more.
    prints = prints[np.concatenate([np.ones(min(2, len(prints)), bool), prints[2:] != prints[:-2]])]
    to = _owner(prints, owners)
    cuts = np.flatnonzero(np.diff(to, prepend=-1))
    codes = [golomb_encode(x) for x in np.split(prints, cuts[1:])]
    n = len(codes)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(n, part, np.int32)), pa.nulls(n, doc_type), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()), pa.array(to[cuts].astype(np.int32)), pa.array(codes, pa.binary())],
        ["part", "doc_id", "text_hash", "fingerprint", "digest", "owner", "message"],
    )


def _owner(prints: np.ndarray, owners: int) -> np.ndarray:
    return (prints >> (BITS - 24)) * owners >> 24


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """An owner's bitmap for each sender: which of its fingerprints were sent more than once."""
    lists = [golomb_decode(x) for x in messages["message"]]
    _, place, count = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    repeated = np.split(count[place] > 1, np.cumsum([len(x) for x in lists])[:-1])
    answer = messages.assign(bitmap=[np.packbits(x).tobytes() for x in repeated])
    return answer[[x.any() for x in repeated]][["message", "bitmap"]]


def _read_answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fingerprints whose bit an owner has set."""
    for batch in batches:
        for code, bitmap in zip(batch.column("message").to_pylist(), batch.column("bitmap").to_pylist()):
            prints = golomb_decode(code)
            marked = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(prints)).astype(bool)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(prints[marked]))], ["fingerprint"])


def _suspects(batches: Iterator[pa.RecordBatch], marked) -> Iterator[pa.RecordBatch]:
    """Normalised texts whose fingerprint may be marked."""
    for batch in batches:
        texts = _normalised(batch.column("text"))
        prints = np.array([_fingerprint(hashlib.sha256(x).digest()) for x in texts], np.int64)
        keep = np.flatnonzero(has_bit(marked.value, prints))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(keep)), pa.array([texts[i] for i in keep], pa.binary())], ["doc_id", "text"])


def exact_copies(docs: DataFrame, owners: int | None = None) -> DataFrame:
    """For each row of ``docs(doc_id, text, ...)``, which row of its equal texts stays.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. Returns ``doc_id, keep_id, group_size, kept, text_sha256, text_hash``, where
    ``keep_id`` is the group's largest ``doc_id``. A null ``doc_id`` is never
    the largest unless the group has no other. Rows that repeat the kept
    ``doc_id`` and text are one document, and all say ``kept``. Other columns
    are not read. ``owners`` is the number of fingerprint ranges, by default
    enough for OWNED rows in each.
    """
    spark = docs.sparkSession
    owners = owners or max(256, -(-docs.count() // OWNED))
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sent = stage(docs.mapInArrow(partial(_send, owners=owners), f"part int, doc_id {id_type}, text_hash bigint, fingerprint bigint, digest binary, owner int, message binary"), "fingerprints")
    answers = sent.filter("owner is not null").groupBy("owner").applyInPandas(_answer, "message binary, bitmap binary")
    prints = stage(answers.mapInArrow(_read_answers, "fingerprint bigint").distinct(), "repeated-fingerprints")
    marked = spark.sparkContext.broadcast(bit_filter(prints))
    suspects = docs.mapInArrow(partial(_suspects, marked=marked), f"doc_id {id_type}, text binary")
    groups = (
        suspects.groupBy("text")  # compares the bytes, and counts copies before the shuffle
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
        .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size")
    )
    rows = sent.filter("owner is null").join(groups, "digest", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, by the rule of :func:`exact_copies`."""
    decided = exact_copies(docs).filter("group_size > 1")
    # Of a group's rows with the kept id, some may differ in case, or repeat: the one with the smallest hash stays, once.
    first = F.min(F.when(F.col("kept"), F.col("text_hash"))).alias("first")
    chosen = decided.groupBy("text_sha256").agg(first)
    left = (F.col("kept") & (F.col("text_hash") == F.col("first"))).cast("int").alias("left")
    return thin_out(docs, stage(decided.join(chosen, "text_sha256").select("doc_id", "text_hash", left).distinct(), "exact-copies"))
