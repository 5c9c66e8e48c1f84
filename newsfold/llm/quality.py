"""Quality selection by importance resampling.

Two bags of hashed word n-grams are counted: one over target texts, one over
all texts. A document's weight is the ratio of its probabilities under the two
models. Gumbel noise added to the log weights makes the largest k of them a
sample drawn by weight without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsfold.llm.staging import stage
from newsfold.llm.words import SPACES, hash_words, mix, slices, text_bytes

#: Hash buckets that the n-grams share.
BUCKETS = 1 << 16
#: Labelled documents that the models and the cut are fitted on, at most.
LABELLED = 200_000
#: N-grams that a text's mean weight stands for in the draw, whatever its length: texts a fiftieth apart differ by a factor of e.
EVIDENCE = 50
#: Parts of the labelled documents. Each is judged by a model of the others, as documents without a label are.
FOLDS = 5

_U = np.uint64


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, word pairs and character shapes of a column, and the text each belongs to.

    Two equal words in a row are one pair whatever the word. A shape is a
    byte with the one before it, where either is no letter, or both are
    capitals: it tells markup, tables and shouting apart from prose.
    """
    words, bounds = hash_words(column)
    text = np.repeat(np.arange(len(column)), np.diff(bounds))
    same = text[1:] == text[:-1]
    pairs = np.where(words[1:] == words[:-1], _U(1), mix(words[:-1] * _U(3) + words[1:]))
    data, ends = text_bytes(column)
    kind = np.ones(256, np.uint8)
    kind[:128] = np.arange(128)
    kind[97:123] = 1
    kind[65:91] = 2
    kind[48:58] = 3
    kind[SPACES] = 4
    shape = kind[data]
    odd = np.flatnonzero((shape[1:] != 1) & (shape[:-1] != 4) & (shape[1:] != 4)) + 1
    owner = np.searchsorted(ends, odd, "right") - 1
    inside = ends[owner] < odd
    shapes = mix(shape[odd].astype(_U) * _U(256) + shape[odd - 1])[inside]
    found = np.concatenate([words, pairs[same], shapes])
    return (found % _U(BUCKETS)).astype(np.int64), np.concatenate([text, text[1:][same], owner[inside]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of a partition, of the target texts in each fold and of all texts, by place in a table of FOLDS + 1 rows."""
    counts = np.zeros((FOLDS + 1, BUCKETS), np.int64)
    for batch in slices(batches, "text"):
        gram, text = _grams(batch.column("text"))
        counts[FOLDS] += np.bincount(gram, minlength=BUCKETS)
        fold = np.where(batch.column("target").to_numpy(zero_copy_only=False), batch.column("fold").to_numpy(), FOLDS)[text]
        wanted = fold < FOLDS
        np.add.at(counts, (fold[wanted], gram[wanted]), 1)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts.ravel()[seen])], ["place", "n"])


def _score(batches: Iterator[pa.RecordBatch], ratios) -> Iterator[pa.RecordBatch]:
    """Rows with the log weights of their text in place of the text."""
    for batch in slices(batches, "text"):
        gram, text = _grams(batch.column("text"))
        total = np.bincount(text, ratios.value[FOLDS][gram], minlength=batch.num_rows)
        unseen = np.bincount(text, ratios.value[batch.column("fold").to_numpy()[text], gram], minlength=batch.num_rows)
        size = np.bincount(text, minlength=batch.num_rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(total), pa.array(unseen), pa.array(size.astype(np.int64))],
            ["doc_id", "text_hash", "log_weight", "unseen_weight", "n_grams"],
        )


def importance_weights(docs: DataFrame, graded: DataFrame) -> DataFrame:
    """``doc_id, text_hash, log_weight, unseen_weight, n_grams`` for each row of ``docs(doc_id, text, ...)``.

    ``graded(doc_id, quality)`` grades at most LABELLED documents, each once; those
    graded 1 are like what is wanted. The models are counted over all rows;
    only the counts of the ``BUCKETS`` n-grams reach the driver. A graded
    document's ``unseen_weight`` is by the target texts of the other folds,
    so its own n-grams do not raise it; it is NaN if they have none. For other
    documents it is the ``log_weight``. Empty and null texts weigh 0.
    """
    spark = docs.sparkSession
    marks = graded.select(F.col("doc_id").alias("_id"), (F.col("quality") == 1).alias("_target"))
    # Equal texts share a fold, whatever their ids.
    fold = F.when(F.col("_id").isNotNull(), F.pmod(F.xxhash64("text"), F.lit(FOLDS))).otherwise(FOLDS).cast("int")
    # Bounded: the graded documents are at most LABELLED.
    marked = docs.select("doc_id", "text").join(F.broadcast(marks), F.col("doc_id") == F.col("_id"), "left").withColumn("fold", fold)
    targets = marked.select("text", "fold", F.coalesce("_target", F.lit(False)).alias("target"))
    grams = targets.mapInArrow(_count, "place int, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((FOLDS + 1) * BUCKETS)
    counts[grams["place"].to_numpy()] = grams["n"].to_numpy()
    counts = counts.reshape(FOLDS + 1, BUCKETS)
    whole = counts[:FOLDS].sum(axis=0)
    wanted = np.vstack([whole - counts[:FOLDS], whole])
    # Smoothed towards the model of all texts, so that n-grams the target lacks by chance weigh little.
    shared = (counts[FOLDS] + 0.5) / (counts[FOLDS] + 0.5).sum()
    models = (wanted + 10 * shared * BUCKETS / 100) / (wanted.sum(axis=1, keepdims=True) + 10 * BUCKETS / 100)
    ratios = np.log(models / shared)
    ratios[:FOLDS][wanted[:FOLDS].sum(axis=1) == 0] = np.nan
    hashed = marked.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", "fold")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    kinds = f"doc_id {id_type}, text_hash bigint, log_weight double, unseen_weight double, n_grams bigint"
    return hashed.mapInArrow(partial(_score, ratios=spark.sparkContext.broadcast(ratios)), kinds)


def drawn(log_weight: Column, seed: Column) -> Column:
    """``log_weight`` plus Gumbel noise for a row's ``doc_id`` and ``text_hash``.

    The k rows for which it is largest are k draws by weight without replacement.
    """
    uniform = (F.pmod(F.xxhash64(seed, F.col("doc_id").cast("string"), "text_hash"), F.lit(2**40)) + 0.5) / 2**40
    return log_weight - F.log(-F.log(uniform))


def _largest(scores: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``score``, by narrowing down the value that the last of them has."""
    low, high = scores.agg(F.min("score"), F.max("score")).first()
    while k > 0 and low is not None and low < high:
        step = (high - low) / 1024
        if low + step <= low:
            break
        slot = F.least(F.floor((F.col("score") - low) / step), F.lit(1023))
        counts = scores.filter(F.col("score").between(low, high)).groupBy(slot.alias("slot")).count().orderBy(F.desc("slot")).collect()
        above = scores.filter(F.col("score") > high).count()
        for row in counts:
            if above + row["count"] >= k:
                break
            above += row["count"]
        low, high, found = low + row["slot"] * step, low + (row["slot"] + 1) * step, row["count"]
        if above + found == k or found <= 1:
            break
    return scores.filter(F.col("score") >= low) if k > 0 and low is not None else scores.limit(0)


def resample(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """Which rows of ``docs(doc_id, text, ...)`` a sample by importance takes.

    ``labels(doc_id, quality)`` grades some documents 1 or 0. Those graded 1
    are the target. The sample's size k is the number of documents whose
    weight per n-gram lies above the value that best parts the two grades,
    where a good document lost counts ten times a bad one kept. For this, graded
    documents weigh what they would without a grade. The k documents are drawn
    without replacement, each by the weight that EVIDENCE n-grams like its own
    have. So chance decides near the cut and hardly ever far from it. Returns ``doc_id, text_hash,
    log_weight, n_grams, score, kept``. Without usable labels (both grades,
    and good texts in two folds), all are kept;
    texts without words are not. A ``doc_id`` graded twice counts as 0 if any
    grade is. Other columns are not read.
    """
    graded = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    graded = stage(graded.orderBy(F.xxhash64("doc_id")).limit(LABELLED), "labels")
    weights = stage(importance_weights(docs, graded), "weights")
    weights = weights.withColumn("per_gram", F.col("log_weight") / F.greatest("n_grams", F.lit(1)))
    judged = weights.filter("n_grams > 0 and not isnan(unseen_weight)").join(F.broadcast(graded), "doc_id")
    judged = judged.select((F.col("unseen_weight") / F.col("n_grams")).alias("value"), "quality").toArrow()
    value, good = judged["value"].to_numpy(), judged["quality"].to_numpy() == 1
    cut = float("-inf")
    if good.any() and not good.all():
        order = np.argsort(value)
        # Cost of a cut just below each value: good ones under it, bad ones not.
        lost = np.concatenate([[0], np.cumsum(good[order])[:-1]])
        kept = (~good).sum() - np.concatenate([[0], np.cumsum(~good[order])[:-1]])
        best = int(np.argmin(10 * lost + kept))
        cut = float(value[order[best]]) if best == 0 else float(value[order[best - 1 : best + 1]].mean())
    score = drawn(EVIDENCE * F.col("per_gram"), F.lit(seed))
    scored = stage(weights.withColumn("score", score).drop("per_gram", "unseen_weight"), "scores")
    able = scored.filter("n_grams > 0")
    k = able.filter(F.col("log_weight") / F.col("n_grams") >= cut).count()
    last = _largest(able, k).agg(F.min("score")).first()[0]
    kept = (F.col("n_grams") > 0) & (F.col("score") >= F.lit(last)) if last is not None else F.lit(False)
    return scored.withColumn("kept", kept)
