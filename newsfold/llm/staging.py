"""Intermediate tables, and small plan pieces that several corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsfold.session import shared_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def new_folder(spark, name: str) -> str:
    """A folder name that no other run uses, under the cluster's shared folder."""
    return f"{shared_dir(spark)}/newsfold-corpus/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a rerun of
    what made the rows, and row numbers assigned before it stay as they are.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    return F.translate(text, UPPER, UPPER.lower())


def words_of(text: Column) -> Column:
    """Words of digits, small letters and anything beyond ASCII, A-Z lower-cased; null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def drop_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows listed in ``dropped(doc_id, text_hash)``; nulls match nulls."""
    keys = dropped.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = docs["doc_id"].eqNullSafe(keys["_id"]) & (F.xxhash64(docs["text"]) == keys["_hash"])
    return docs.join(keys, same, "left_anti")
