"""The snapshot store: daily index, coverage cache, snapshot and manifest tables.

The store replaces the collector's folder of JSON files with Parquet tables
partitioned by edition and day, so a job touches only the days it writes:

* ``index``, ``snapshot`` and ``published`` hold one JSON document per
  (edition, run_date). The last write of a day counts, every other day is
  untouched. A day rebuilt to nothing holds ``{}`` rather than its old content.
* ``coverage`` holds one document per (edition, run_date, story_id). Stories
  of one day are saved in several runs (a run can stop half way), so the
  table is append-only and a later write of the same story wins on read.
* ``manifest`` lists the artifacts written, appended only after the data
  they describe has been committed.
* ``quarantine`` lists input documents that could not be loaded. Like other
  tables that are replaced whole, each version has a folder of its own, and
  ``versions`` says which one counts.

No write changes or removes a file, so a frame that a job has returned stays
readable, with the same rows, whatever runs afterwards.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAY = ["edition", "run_date"]

DAY_DOC_SCHEMA = "doc string, write_id bigint, edition string, run_date date"
COVERAGE_SCHEMA = "story_id string, doc string, write_id bigint, edition string, run_date date"
COVERAGE_ROWS_SCHEMA = (
    "edition string, run_date date, story_id string, story_url string, group_pos bigint, group_title string, "
    "link_pos bigint, wrapper_url string, article_url string, status string"
)
COVERAGE_ROWS_SCHEMA_COLUMNS = [c.split()[0] for c in COVERAGE_ROWS_SCHEMA.split(", ")]
REPORT_SCHEMA = "edition string, run_date date, action string, input bigint, rows_written bigint, write_id bigint"
VERSIONS_SCHEMA = "name string, write_id bigint"
#: Status of a row that says that a story's earlier coverage no longer counts.
FORGOTTEN = "forgotten"
MANIFEST_SCHEMA = "edition string, run_date date, artifact string, action string, write_id bigint"


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _read(self, table: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], schema)

    @staticmethod
    def _write_id() -> int:
        return time.time_ns() // 1000

    def new_write_id(self) -> int:
        """A fresh id for one write: microseconds since the epoch, increasing between writes."""
        return self._write_id()

    # ------------------------------------------------------------------
    # Day documents (index, snapshot)

    def write_day_docs(self, table: str, docs: DataFrame, days: DataFrame | None = None,
                       action: str = "write") -> DataFrame:
        """Replace the documents of ``days`` (default: the days in ``docs``).

        Days without a document are stored as ``{}``. Returns what the store
        holds for the written days once the write has committed. Documents
        are one row per day, so they are written as they come, without a
        shuffle; row tables are written through a rebalance on the day
        (adaptive execution splits a large day over several files and packs
        small days together).
        """
        days = (days if days is not None else docs).select(*DAY).distinct()
        write_id = self._write_id()
        rows = days.join(docs.select(*DAY, "doc"), DAY, "left").select(
            F.coalesce("doc", F.lit("{}")).alias("doc"), F.lit(write_id).alias("write_id"), *DAY
        )
        rows.write.mode("append").partitionBy(*DAY).parquet(self.path(table))
        written = self._read(table, DAY_DOC_SCHEMA).filter(F.col("write_id") == write_id).select(*DAY, "doc")
        self.append_manifest(written, table, action)
        return written

    def read_day_docs(self, table: str) -> DataFrame:
        """The last document of each day."""
        rows = self._read(table, DAY_DOC_SCHEMA)
        return rows.groupBy(*DAY).agg(F.max_by("doc", "write_id").alias("doc"))

    # ------------------------------------------------------------------
    # Tables that are replaced whole

    def write_version(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace a table; returns the rows written."""
        write_id = self._write_id()
        path = self.path(f"{table}/{write_id}")
        rows.write.parquet(path)
        pointer = self.spark.createDataFrame([(table, write_id)], VERSIONS_SCHEMA)
        pointer.coalesce(1).write.mode("append").parquet(self.path("versions"))
        return self.spark.read.schema(rows.schema).parquet(path)

    def read_version(self, table: str) -> DataFrame:
        """The table as last replaced."""
        last = self._read("versions", VERSIONS_SCHEMA).filter(F.col("name") == table).agg(F.max("write_id")).first()[0]
        return self.spark.read.parquet(self.path(f"{table}/{last}"))

    # ------------------------------------------------------------------
    # Coverage cache

    def append_coverage(self, docs: DataFrame) -> DataFrame:
        """Save (edition, run_date, story_id, doc) rows; a story written again replaces the old one."""
        write_id = self._write_id()
        rows = docs.select("story_id", "doc", F.lit(write_id).alias("write_id"), *DAY)
        rows.hint("rebalance", *DAY).write.mode("append").partitionBy(*DAY).parquet(self.path("coverage"))
        return self.read_coverage().join(docs.select(*DAY, "story_id"), [*DAY, "story_id"], "left_semi")

    def read_coverage(self) -> DataFrame:
        """Latest saved document per (edition, run_date, story_id)."""
        rows = self._read("coverage", COVERAGE_SCHEMA)
        latest = rows.groupBy(*DAY, "story_id").agg(F.max_by(F.struct("doc"), "write_id").alias("last"))
        return latest.select(*DAY, "story_id", "last.doc").filter(F.col("doc").isNotNull())

    def forget_coverage(self, days: DataFrame) -> None:
        """Let all coverage saved for ``days`` count no more; what is saved later does."""
        write_id = F.lit(self._write_id())
        docs = self.read_coverage().join(days, DAY, "left_semi")
        docs = docs.select("story_id", F.lit(None).cast("string").alias("doc"), write_id.alias("write_id"), *DAY)
        docs.write.mode("append").partitionBy(*DAY).parquet(self.path("coverage"))
        known = self.read_coverage_rows()
        gone = known.join(days, DAY, "left_semi").select(*DAY, "story_id").distinct()
        blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in known.schema if f.name not in (*DAY, "story_id", "status")]
        gone = gone.select(*DAY, "story_id", *blank, F.lit(FORGOTTEN).alias("status"), write_id.alias("write_id"))
        gone.write.mode("append").partitionBy(*DAY).parquet(self.path("coverage_rows"))

    # ------------------------------------------------------------------
    # Report of refreshed days

    def append_report(self, rows: DataFrame) -> None:
        """Record (edition, run_date, action, input, rows_written) of produced days."""
        rows = rows.select(*DAY, "action", "input", F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"))
        rows.withColumn("write_id", F.lit(self._write_id())).write.mode("append").parquet(self.path("refresh_report"))

    def read_report(self) -> DataFrame:
        """The last record of each (edition, run_date, action)."""
        rows = self._read("refresh_report", REPORT_SCHEMA)
        last = rows.groupBy(*DAY, "action").agg(F.max_by(F.struct("input", "rows_written"), "write_id").alias("last"))
        return last.select(*DAY, "action", "last.*")

    def append_coverage_rows(self, rows: DataFrame) -> None:
        """Append flat coverage rows (one per story, group and link) under a new write id."""
        out = rows.withColumn("write_id", F.lit(self._write_id()))
        out.hint("rebalance", *DAY).write.mode("append").partitionBy(*DAY).parquet(self.path("coverage_rows"))

    def read_coverage_rows(self) -> DataFrame:
        """Rows of the latest write of each (edition, run_date, story_id)."""
        rows = self._read("coverage_rows", f"{COVERAGE_ROWS_SCHEMA}, write_id bigint")
        latest = rows.groupBy(*DAY, "story_id").agg(F.max("write_id").alias("write_id"))
        return rows.join(latest, [*DAY, "story_id", "write_id"], "left_semi").select(*COVERAGE_ROWS_SCHEMA_COLUMNS).filter(
            F.col("status").isNull() | (F.col("status") != FORGOTTEN)
        )

    def saved_coverage_keys(self) -> DataFrame:
        return self.read_coverage().select(*DAY, "story_id")

    # ------------------------------------------------------------------
    # Manifest and quarantine

    def append_manifest(self, days: DataFrame, artifact: str, action: str = "write") -> None:
        """Record ``artifact`` for ``days``; a plain write already recorded is not repeated."""
        rows = days.select(*DAY).distinct().select(
            *DAY, F.lit(artifact).alias("artifact"), F.lit(action).alias("action"),
            F.lit(self._write_id()).alias("write_id"),
        )
        if action == "write":
            rows = rows.join(self.read_manifest(), [*DAY, "artifact", "action"], "left_anti")
        rows.write.mode("append").parquet(self.path("manifest"))

    def read_manifest(self) -> DataFrame:
        return self._read("manifest", MANIFEST_SCHEMA)
