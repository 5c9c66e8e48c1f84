"""One function for each corpus operator: it reads a folder of tables and returns the operator's report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsfold.llm import decontamination, exact_dedup, html_text, infilling, licenses, mixing, near_dedup, outliers, periodic_runs, pii, quality, secret_scan, token_counts
from newsfold.llm.staging import stage


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _span_report(found: DataFrame, base: list[str], by_start: bool) -> DataFrame:
    """Counts and a digest of the spans of the ``base`` kinds, and all spans.

    Spans come by kind, then start; ``by_start`` orders them by start, then kind.
    """
    if by_start:
        place = lambda x: F.struct(x["start"].alias("start"), F.array_position(F.array(*map(F.lit, base)), x["kind"]).alias("order"), x["kind"].alias("kind"), x["end"].alias("end"))
        # Kinds that are not listed have place 0; they go after the others.
        late = lambda x: F.struct(x["start"].alias("start"), F.when(x["order"] == 0, len(base) + 1).otherwise(x["order"]).alias("order"), x["kind"].alias("kind"), x["end"].alias("end"))
        found = found.withColumn("spans", F.array_sort(F.transform(F.transform("spans", place), late)))
    own = F.filter("spans", lambda x: x["kind"].isin(base))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, base), F.sha2(_joined(own), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    docs = _table(spark, tables_dir, "documents")
    sizes = stage(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "document-sizes")
    return mixing.mix_sources(sizes).select("doc_id", "size", "source_size", "target", "taken")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in every document."""
    return _span_report(secret_scan.find_secrets(_table(spark, tables_dir, "documents")), ["assign", "access", "hex"], by_start=True)


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of every document against the well-graded ones, and whether the sample has it."""
    found = quality.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return found.select("doc_id", "log_weight", "n_grams", "score", "kept")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    found = decontamination.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near",
    )


def token_report(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, limit: int = 512, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(_table(spark, tables_dir, "documents"), tokenizer, cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which of them stays."""
    return exact_dedup.exact_copies(_table(spark, tables_dir, "documents")).drop("text_hash")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near duplicates of every document, by shingles of three words and a similarity of 85 %."""
    return near_dedup.near_copies(_table(spark, tables_dir, "documents"), words=3, percent=85).drop("text_hash")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses, cards, phones and other personal data in every document."""
    return _span_report(pii.find_personal_data(_table(spark, tables_dir, "documents")), ["email", "ip", "card", "phone"], by_start=False)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document, and whether it is fit to keep and usual for its language and source."""
    return outliers.judge_documents(_table(spark, tables_dir, "documents"))


def fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form and digest of every document's fill-in-middle text, and of the text rebuilt from it."""
    found = infilling.fill_in_middle(_table(spark, tables_dir, "documents"))
    output, form = F.col("output"), F.col("form")
    part = infilling.parts(output, form)
    return found.select(
        "doc_id", "n", "form", F.char_length(part["prefix"]).cast("long").alias("prefix_chars"), F.char_length(part["middle"]).cast("long").alias("middle_chars"),
        F.sha2(output, 256).alias("output_sha256"), F.sha2(infilling.restored(output, form), 256).alias("restored_sha256"),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Number and digest of each document's periodic runs, the run with most periods, and a digest of the collapsed text."""
    more = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    order = lambda a, b: F.when(more(a, b) != 0, -F.signum(more(a, b))).otherwise(F.signum(a["start"] - b["start"])).cast("int")
    # Sorting keeps the order of equals, which is by start, then period.
    most = F.get(F.array_sort("runs", order), F.lit(0))
    lines = F.array_join(F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n"))), "")
    return periodic_runs.periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), most["start"].alias("start"), most["length"].alias("length"), most["period"].alias("period"),
        F.call_function("div", 1000 * most["length"], most["period"]).alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
