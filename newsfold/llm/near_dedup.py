"""Near duplicates: SuperMinHash signatures, banding, exact verification and grouping.

SuperMinHash gives every shingle a random permutation of the signature's
slots and lets it bid for them in that order, each later slot with a higher
rank. The ranks of one shingle are correlated, which lowers the variance of
the signature, and a document is finished at the first rank by which all its
slots are taken: after one bid per shingle for most texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsfold.llm.components import connected_components
from newsfold.llm.sieve import texts_of, thin_out
from newsfold.llm.staging import stage
from newsfold.llm.words import hash_words, mix, shingle_sets, shingles, slices

#: Signature slots hashed into one band.
ROWS = 4
#: Chance that a pair just at the threshold shares no band.
MISS = 1e-5
#: Members of a bucket's block, and shingles in all their sets, about. A task compares two blocks at a time.
BLOCK = 4096
BLOCK_SHINGLES = 1 << 22

_U = np.uint64


def bands_for(similarity: float) -> int:
    """The fewest bands that keep the chance of missing a pair at ``similarity`` under MISS."""
    return math.ceil(math.log(MISS) / math.log(1 - similarity**ROWS))


def superminhash(elements: np.ndarray, owner: np.ndarray, n: int, slots: int) -> np.ndarray:
    """Signatures of ``n`` sets, given all their elements and the set each belongs to.

    The high byte of a value is the rank at which the slot was taken. Empty
    sets keep the largest value in all slots.
    """
    signature = np.full(n * slots, np.iinfo(_U).max, _U)
    order = None
    for rank in range(slots):
        if not len(elements):
            break
        bid = mix(elements + _U((2 * rank + 1) * 0xD1342543DE82EF95 % 2**64))
        pick = rank + (mix(bid) % _U(slots - rank)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            each = np.arange(len(elements))
            slot = order[each, pick].astype(np.int64)
            order[each, pick] = order[:, rank]
        np.minimum.at(signature, owner * slots + slot, (_U(rank) << _U(56)) | (bid >> _U(8)))
        open_sets = signature.reshape(n, slots).max(axis=1) >= _U(rank + 1) << _U(56)
        left = open_sets[owner]
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint8), (int(left.sum()), 1))
            order[np.arange(len(order)), pick[left]] = 0
        else:
            order = order[left]
        elements, owner = elements[left], owner[left]
    return signature.reshape(n, slots)


def _sketch(batches: Iterator[pa.RecordBatch], size: int, bands: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found, bounds = shingles(*hash_words(batch.column("text")), size)
        n = batch.num_rows
        sets = [np.unique(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        sizes = np.array([len(x) for x in sets], np.int64)
        elements = np.concatenate(sets) if sets else np.zeros(0, _U)
        signature = superminhash(elements, np.repeat(np.arange(n), sizes), n, bands * ROWS)
        keys = np.zeros((n, bands), _U)
        for row in range(ROWS):
            keys = mix(keys + signature[:, row::ROWS])
        flat = pa.array(keys.ravel().view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in ("row", "doc_id", "text_hash")),
                pa.array(sizes),
                pa.array([xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * bands), flat),
            ],
            ["row", "doc_id", "text_hash", "n_shingles", "set_digest", "bands"],
        )


def _compare(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets are similar enough."""
    for whole in batches:
        for batch in slices(iter([whole]), "text_a"):
            left, right = shingle_sets(batch.column("text_a"), size), shingle_sets(batch.column("text_b"), size)
            shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)], np.int64)
            total = np.array([len(x) + len(y) for x, y in zip(left, right)], np.int64) - shared
            yield batch.select(["a", "b"]).filter(pa.array(100 * shared >= percent * total))


def _verify(pairs: DataFrame, members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links among ``pairs(a, b)`` of rows, checked on the whole texts."""
    rows = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    wanted = stage(members.join(rows, "row", "left_semi").select("row", "doc_id", "text_hash"), "candidate-rows")
    texts = stage(texts_of(docs, wanted), "candidate-texts")
    both = pairs.join(texts.select(F.col("row").alias("b"), F.col("text").alias("text_b")), "b")
    both = both.join(texts.select(F.col("row").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(partial(_compare, size=size, percent=percent), "a bigint, b bigint")


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch.column("text"), size)
        sizes = pa.array([len(x) for x in sets], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("row"), sizes, pa.array([x.tobytes() for x in sets], pa.binary())], ["row", "n_shingles", "shingles"])


def _across(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that join the groups in two blocks of a bucket, checked on full sets.

    Groups are united as links are found, so two blocks give fewer links than
    they have groups, however many of their pairs are similar.
    """
    own, strays, found = block[block["home"] == block["high"]], block[block["home"] == block["low"]], []
    if len(own):
        sets = [np.frombuffer(x, _U) for x in own["shingles"]]
        known, codes = np.unique(np.concatenate(sets), return_inverse=True)
        sizes, rows, group = np.array([len(x) for x in sets]), own["row"].to_numpy(), own["root"].to_numpy().copy()
        starts, united = np.cumsum(sizes) - sizes, {}
        for row, root, shingles_of in zip(strays["row"], strays["root"], strays["shingles"]):
            one = np.frombuffer(shingles_of, _U)
            while root in united:
                root = united[root]
            at = np.minimum(np.searchsorted(known, one), len(known) - 1)
            marked = np.zeros(len(known), np.int32)
            marked[at[known[at] == one]] = 1
            shared = np.add.reduceat(marked[codes], starts)
            linked = 100 * shared >= percent * (sizes + len(one) - shared)
            while len(other := np.flatnonzero(linked & (group != root))):
                found.append((row, rows[other[0]]))
                united[group[other[0]]] = root
                group[group == group[other[0]]] = root
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _links_across(shared: DataFrame, members: DataFrame, docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the groups that meet in a bucket.

    Members outside the group of the bucket's first row, the strays, meet all
    members. Strays and others are dealt into blocks, strays first, and each
    block of strays meets itself and every later block in a task of its own.
    """
    placed = _labelled(shared.withColumn("set_row", F.col("row")), groups)
    main = F.max(F.when(F.col("row") == F.col("first"), F.col("root"))).alias("main")
    split = placed.groupBy("band", "key").agg(F.min("root").alias("least"), F.max("root").alias("most"), main)
    split = split.filter("least <> most").select("band", "key", "main")
    met = placed.join(split, ["band", "key"]).select("band", "key", "row", "root", (F.col("root") != F.col("main")).alias("stray"))
    met = stage(met, "split-buckets")
    wanted = stage(members.join(met.select("row").distinct(), "row", "left_semi").select("row", "doc_id", "text_hash"), "split-rows")
    kinds = "row bigint, n_shingles bigint, shingles binary"
    sets = stage(texts_of(docs, wanted).mapInArrow(partial(_sets, size=words), kinds), "split-sets")

    def blocks(side: Column) -> Column:
        return F.ceil(F.greatest(F.count_if(side) / BLOCK, F.sum(F.when(side, F.col("n_shingles"))) / BLOCK_SHINGLES)).cast("int")

    dealt = met.join(sets.select("row", "n_shingles"), "row").groupBy("band", "key")
    dealt = dealt.agg(blocks(F.col("stray")).alias("stray_blocks"), blocks(~F.col("stray")).alias("other_blocks"))
    place = lambda n: F.pmod(F.xxhash64("row"), F.col(n)).cast("int")
    home = F.when(F.col("stray"), place("stray_blocks")).otherwise(F.col("stray_blocks") + place("other_blocks"))
    partners = F.col("stray_blocks") + F.when(F.col("stray"), F.col("other_blocks")).otherwise(0)
    spread = (
        met.join(dealt, ["band", "key"])
        .select("band", "key", "row", "root", home.alias("home"), F.explode(F.sequence(F.lit(0), partners - 1)).alias("partner"))
        .withColumns({"low": F.least("home", "partner"), "high": F.greatest("home", "partner")})
        .join(sets.select("row", "shingles"), "row")
        .select("band", "key", "low", "high", "home", "row", "root", "shingles")
    )
    return spread.groupBy("band", "key", "low", "high").applyInPandas(lambda x: _across(x, percent), "a bigint, b bigint").distinct()


def _labelled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` with the ``root`` of the group that their set belongs to."""
    roots = groups.select(F.col("node").alias("set_row"), "root")
    return members.join(roots, "set_row", "left").withColumn("root", F.coalesce("root", "set_row"))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near duplicates in ``docs(doc_id, text, ...)``, one returned row for each row.

    A text's set is its distinct shingles of ``words`` words, A-Z lower-cased;
    a shorter text has its whole sequence as one. Two texts are linked when
    the shared part of their sets is at least ``percent`` % of all of both;
    empty and null texts are linked with nothing. Returns ``doc_id,
    n_shingles, component_id, kept, text_hash``; ``component_id`` is the
    smallest ``doc_id`` reachable over links. A null ``doc_id`` is never the
    smallest unless a group has no other. Rows that repeat a ``doc_id`` and a
    text share their values. Other columns are not read.

    Equal sets are grouped first, so thousands of copies count once. In a
    bucket of a band every member is checked against the smallest. Buckets
    whose members then still lie in several groups have the members outside
    the smallest one's group compared with all others, so no link depends on
    the choice of the first.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    bands = bands_for(percent / 100)
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), "text")
    kinds = f"row bigint, doc_id {id_type}, text_hash bigint, n_shingles bigint, set_digest binary, bands array<bigint>"
    sketches = stage(numbered.mapInArrow(partial(_sketch, size=words, bands=bands), kinds), "sketches")

    sets = sketches.filter("n_shingles > 0").groupBy("set_digest").agg(F.min("row").alias("set_row"))
    members = sketches.select("row", "doc_id", "text_hash", "n_shingles", "set_digest").join(sets, "set_digest", "left")
    members = stage(members.withColumn("set_row", F.coalesce("set_row", "row")).drop("set_digest"), "set-members")

    distinct = members.filter("row = set_row and n_shingles > 0").select("row")
    banded = sketches.join(distinct, "row", "left_semi").select("row", F.posexplode("bands").alias("band", "key"))
    buckets = banded.groupBy("band", "key").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = stage(banded.join(buckets, ["band", "key"]), "shared-buckets")

    pairs = shared.filter("row <> first").select(F.col("first").alias("a"), F.col("row").alias("b")).distinct()
    links = stage(_verify(stage(pairs, "candidate-pairs"), members, docs, words, percent), "verified-links")
    groups = connected_components(links)

    more = stage(_links_across(shared, members, docs, groups, words, percent), "links-across")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    rows = _labelled(members, groups)
    least = rows.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "root").select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash"
    )


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the row of the smallest ``doc_id`` of each group of near duplicates."""
    dropped = near_copies(docs, words, percent).filter("not kept").select("doc_id", "text_hash", F.lit(0).alias("left"))
    return thin_out(docs, stage(dropped.distinct(), "near-copies"))
