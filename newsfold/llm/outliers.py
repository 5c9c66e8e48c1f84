"""Quality rules that learn what is usual: documents far from the bulk of their group are rejected.

Every document is a vector of a few statistics. For each language and source,
the half or more of the documents with the smallest covariance determinant
says what is usual there, however odd the others are. Concentration steps find
it over all documents at once: each step takes the nearest ones by the present
estimate and estimates anew from these. A step sums moments by group and
distance, so that no task ever holds a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsfold.llm.staging import stage
from newsfold.llm.words import CASED, covered, hash_words, repeats, slices, text_bytes

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\x0b\x0c\r"
#: Words of a passage that counts as repeated.
PASSAGE = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")
#: Statistics are whole numbers of this fraction, so that sums over any order of rows agree.
UNIT = 1 / 1024
#: Spread that every statistic is granted at least: log of word length, then roots of symbols a word, capitals a character, and repeated lines and words.
FLOOR = np.array([0.05, 0.05, 0.05, 0.1, 0.1])
#: Share of a group that its estimate rests on, and how much larger the spread of normal data is than that of this share.
CENTRAL, WIDER = 0.5, 1.9
#: A document of this many words counts half of its distance: the statistics of short ones vary more.
SHORT = 50
#: Squared distance beyond which a document is rejected; of normal vectors, one in a million lies there.
FAR = 36.0
#: Buckets of distance for each doubling.
FINE = 8
#: Fall of a log determinant that is worth another step.
GAIN = 0.05


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of every text."""
    symbols, capitals, starts_char = np.zeros(256, bool), np.zeros(256, bool), np.ones(256, bool)
    symbols[list(SYMBOLS)], capitals[65:91], starts_char[0x80:0xC0] = True, True, False
    starts_char[list(SPACE)] = False
    for batch in slices(batches, "text"):
        data, ends = text_bytes(batch.column("text"))
        words, bounds = hash_words(batch.column("text"), values=CASED)
        starts, _ = repeats(words, bounds, PASSAGE)

        def per_text(marks: np.ndarray, cuts: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(marks)])
            return total[cuts[1:]] - total[cuts[:-1]]

        lines = [[x for x in data[a:b].tobytes().split(b"\n") if x.strip()] for a, b in zip(ends[:-1], ends[1:])]
        n_lines = np.array([len(x) for x in lines], np.int64)
        counts = [
            np.diff(bounds), per_text(starts_char[data], ends), per_text(symbols[data], ends), per_text(capitals[data], ends),
            n_lines, n_lines - np.array([len(set(x)) for x in lines], np.int64), per_text(covered(starts, PASSAGE, len(words)), bounds),
        ]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), *[pa.array(x, pa.int64()) for x in counts]], ["doc_id", "part", *COUNTS])


def _statistics() -> list[Column]:
    rate = lambda count, of: F.sqrt(F.col(count) / F.greatest(F.lit(1), F.col(of)))
    found = [
        F.log(F.greatest(F.lit(1), F.col("word_chars")) / F.greatest(F.lit(1), F.col("n_words"))),
        rate("n_symbols", "n_words"), rate("n_capitals", "word_chars"), rate("n_dup_lines", "n_lines"), rate("n_repeat_words", "n_words"),
    ]
    return [F.round(x / UNIT).cast("long").alias(f"x{i}") for i, x in enumerate(found)]


D = len(FLOOR)
PAIRS = [(i, j) for i in range(D) for j in range(i, D)]


def _distance() -> Column:
    """Squared distance of a row from the ``center`` that is joined to it, by ``precision``."""
    away = [F.col(f"x{i}") * UNIT - F.col("center")[i] for i in range(D)]
    total = sum((F.col("precision")[k] * away[i] * away[j] * (1 if i == j else 2) for k, (i, j) in enumerate(PAIRS)), F.lit(0.0))
    return F.greatest(F.lit(0.0), total) * F.col("n_words") / (F.col("n_words") + SHORT)


def _estimate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Center, inverse covariance and log determinant of each group's sums."""
    for frame in frames:
        if not len(frame):
            continue
        sums = np.stack(frame["sums"]) / frame["n"].to_numpy()[:, None]
        center = sums[:, :D] * UNIT
        spread = np.empty((len(frame), D, D))
        for k, (i, j) in enumerate(PAIRS):
            spread[:, i, j] = spread[:, j, i] = sums[:, D + k] * UNIT**2 - center[:, i] * center[:, j]
        spread += np.diag(FLOOR**2)
        inverse = np.linalg.inv(spread)
        found = frame[["part", "start"]].copy()
        found["center"] = list(center)
        found["precision"] = list(np.stack([inverse[:, i, j] for i, j in PAIRS], 1))
        found["log_det"] = np.linalg.slogdet(spread)[1]
        yield found


def _concentrate(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """New estimates from the nearest rows of each group by the present ones."""
    near = F.floor(F.log2(_distance() + 1) * FINE).cast("int").alias("near")
    columns = [F.col(f"x{i}") for i in range(D)]
    products = [*columns, *[columns[i] * columns[j] for i, j in PAIRS]]
    moments = rows.join(estimates, "part").select("part", "start", near, *[x.alias(f"s{k}") for k, x in enumerate(products)])
    names = [f"s{k}" for k in range(len(products))]
    moments = moments.groupBy("part", "start", "near").agg(F.count(F.lit(1)).alias("n"), *[F.sum(x).alias(x) for x in names])
    group = Window.partitionBy("part", "start")
    nearer = F.coalesce(F.sum("n").over(group.orderBy("near").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    central = moments.withColumn("nearer", nearer).withColumn("all", F.sum("n").over(group)).filter(F.col("nearer") < F.col("all") * CENTRAL)
    sums = central.groupBy("part", "start").agg(F.sum("n").alias("n"), F.array(*[F.sum(x).cast("double") for x in names]).alias("sums"))
    schema = "part string, start int, center array<double>, precision array<double>, log_det double"
    return stage(sums.mapInPandas(_estimate, schema), "estimates")


def usual_statistics(rows: DataFrame) -> DataFrame:
    """``part, center, precision``: the minimum covariance determinant estimate of each part of ``rows(part, n_words, x0, ...)``.

    Steps start from all rows, and from those around the medians, and go on for
    each group while its determinant falls. The smallest one counts.
    """
    # Written, so that Spark knows its size: a small table is sent to the rows, which then stay where they are.
    medians = stage(rows.groupBy("part").agg(F.array(*[F.median(f"x{i}") * UNIT for i in range(D)]).alias("center")), "medians")
    flat = [0.0] * len(PAIRS)
    round_ = [float(FLOOR[i] ** -2) if i == j else 0.0 for i, j in PAIRS]
    starts = F.explode(F.array(*[F.struct(F.lit(k).alias("start"), F.array(*map(F.lit, x)).alias("precision")) for k, x in enumerate((flat, round_))]))
    falling = _concentrate(rows, medians.select("part", "center", starts.alias("s")).select("part", "center", "s.*"))
    found = falling
    while not falling.isEmpty():
        better = _concentrate(rows, falling)
        before = falling.select("part", "start", F.col("log_det").alias("before"))
        found = found.unionByName(better)
        falling = better.join(before, ["part", "start"]).filter(F.col("log_det") < F.col("before") - GAIN).drop("before")
    return found.groupBy("part").agg(F.min_by(F.struct("center", "precision"), F.struct("log_det", "start")).alias("best")).select("part", "best.*")


def judge_documents(docs: DataFrame, by: tuple[str, ...] = ("lang", "source"), least_words: int = 10, repeat_percent: int = 20) -> DataFrame:
    """Counts of each row of ``docs(doc_id, text, lang, source, ...)``, and whether it is fit to keep.

    Returns ``doc_id``, the counts in COUNTS, ``base_failed`` (fewer than
    ``least_words`` words, or more than ``repeat_percent`` of them in passages
    that the text has more than once), ``distance`` (squared, from what is usual
    in the document's group) and ``kept``: neither that nor farther than FAR.
    Words are parted by ASCII white space. Null texts have no words, and so fail; null
    languages and sources are groups of their own; repeated rows keep their
    rows. A group of one document has nothing to differ from. Other columns are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    named = docs.select("doc_id", "text", F.to_json(F.struct(*[F.col(x) for x in by])).alias("part"))
    counted = named.mapInArrow(_measure, f"doc_id {id_type}, part string, " + ", ".join(f"{x} bigint" for x in COUNTS))
    rows = stage(counted.select("*", *_statistics()), "document-statistics")
    usual = usual_statistics(rows)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    judged = rows.join(usual, "part").select("doc_id", *COUNTS, failed.alias("base_failed"), (_distance() / WIDER).alias("distance"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= FAR))
