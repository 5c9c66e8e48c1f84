"""From raw documents to a training mix, in stages that are each written and read again.

All stages but the last keep the columns of their documents, whatever these are
called. Repeated rows are copies like any other. A null text is an empty one, and
the first stage drops both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsfold.llm.decontamination import drop_contaminated
from newsfold.llm.exact_dedup import drop_exact_copies
from newsfold.llm.mixing import mix_sources, word_count
from newsfold.llm.near_dedup import drop_near_copies
from newsfold.llm.quality import resample
from newsfold.llm.sieve import thin_out
from newsfold.llm.staging import new_folder, stage


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality sample takes, by the grades in ``labels``. Without usable grades, all that have words."""
    sample = resample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rejected = sample.filter("not kept").select("doc_id", "text_hash", F.lit(0).alias("left"))
    return thin_out(docs, stage(rejected.distinct(), "rejected"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id; null is the smallest."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: shingles of five words, a similarity of 80 %. Texts without words stay."""
    return drop_near_copies(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the items in ``benchmark``. Items without text match nothing."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes words from.

    ``size`` is a document's number of words and ``taken`` how many the mix has of
    it, more than ``size`` where it repeats them. Columns of the documents with the names of
    these, or ``source_size`` and ``target``, are replaced. A null source is a source of its own.
    """
    return mix_sources(docs.withColumn("size", word_count(F.col("text")))).filter("taken > 0")


STAGES = [
    ("quality", select_quality),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("benchmark leaks", remove_benchmark_leaks),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one reads what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        function(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
