"""Spark session settings the jobs are designed for, and where durable state lives."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings the plans rely on: adaptive execution re-plans joins and splits
# skewed partitions at run time, which the redirect log needs (one live
# wrapper can hold a large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "newsfold", **conf) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for stores, stream checkpoints and lineage cuts.

    Taken from ``spark.checkpoint.dir``, else the context's checkpoint
    directory, else the session's warehouse folder (which a cluster keeps on
    shared storage). The library never picks a machine-local folder itself.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def store_root(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Folder of one job's durable output for one input folder.

    Stores are keyed by the input folder so that two datasets never share
    state (a stream checkpoint of one would otherwise skip the other). The
    path counts as given, so the store is the same from every working folder.
    """
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/newsfold/{key}/{job}"
