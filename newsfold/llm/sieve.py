"""Picking few documents out of many without shuffling the others."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Smallest and largest number of bits of a filter. The largest takes 16 MB, however many values there are.
BITS = (1 << 16, 1 << 27)


def bit_filter(values: DataFrame) -> np.ndarray:
    """A bit for the low end of every value of a frame with one column of longs, of a size within BITS."""
    name = values.columns[0]
    size = 1 << int(np.ceil(np.log2(16 * values.count() + 1)))
    size = min(max(size, BITS[0]), BITS[1])
    word = F.shiftright(F.col(name).bitwiseAND(size - 1), 5).alias("word")
    found = values.groupBy(word).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(`{name}` & 31 as int))")).alias("bits")).toArrow()
    bits = np.zeros(size // 32, np.uint32)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    return bits


def has_bit(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether values may be among those of the filter: never wrong about one that is."""
    low = values & (len(bits) * 32 - 1)
    return ((bits[low >> 5] >> (low & 31).astype(np.uint32)) & 1).astype(bool)


def _may_match(docs: DataFrame, hashes: DataFrame) -> Column:
    """Whether the hash of a row's text may be one of ``hashes``; only the hash goes to Python."""
    bits = docs.sparkSession.sparkContext.broadcast(bit_filter(hashes))

    @F.pandas_udf("boolean")
    def listed(values: pd.Series) -> pd.Series:
        return pd.Series(has_bit(bits.value, values.to_numpy()))

    return listed(F.xxhash64(docs["text"]))


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``row, text`` of the rows listed in ``wanted(row, doc_id, text_hash)``."""
    near = docs.filter(_may_match(docs, wanted.select("text_hash")))
    same = near["doc_id"].eqNullSafe(wanted["doc_id"]) & (F.xxhash64(near["text"]) == wanted["text_hash"])
    return near.join(wanted, same).select("row", near["text"]).dropDuplicates(["row"])


def thin_out(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """``docs`` with at most ``left`` rows of each document in ``marks(doc_id, text_hash, left)``.

    Rows that are not marked stay, and only the others are shuffled. A
    document is known by its id and its text, so rows that share an id are
    told apart; nulls match nulls.
    """
    listed = _may_match(docs, marks.select("text_hash"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    near = docs.filter(listed).select(row, F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    joined = near.join(marks, near["id"].eqNullSafe(marks["doc_id"]) & (near["hash"] == marks["text_hash"]), "left")
    place = F.row_number().over(Window.partitionBy("hash", "id").orderBy("id"))
    few = joined.withColumn("place", place).filter("left is null or place <= left").select("row.*")
    return docs.filter(~listed).unionByName(few)
