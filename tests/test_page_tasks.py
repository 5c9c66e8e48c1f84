"""How pages are dealt over tasks and parsed, on made-up pages."""

from __future__ import annotations

from pyspark.sql import functions as F

from newsfold.operators import pages as pg


def _pages(spark, n):
    rows = [(i, "https://news.example/", f'<a href="/{i}">{i}</a><a>x</a>') for i in range(n)]
    return spark.createDataFrame(rows, "capture_id long, final_url string, html string")


def test_tasks_grow_with_the_html(spark, monkeypatch):
    monkeypatch.setattr(pg, "TASK_BYTES", 100)
    pages = _pages(spark, 200).repartition(8)  # as many splits as a small table needs
    size = sum(len(r.html) for r in pages.collect())
    assert pg.spread(pages).rdd.getNumPartitions() == -(-size // 100)
    monkeypatch.setattr(pg, "TASK_BYTES", 10**6)
    assert pg.spread(pages).rdd.getNumPartitions() == 8


def test_pages_of_one_row_group_are_dealt_over_tasks(spark, monkeypatch, scratch):
    _pages(spark, 2000).coalesce(1).write.parquet(scratch + "/pages")
    monkeypatch.setattr(pg, "TASK_BYTES", 20_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        scanned = spark.read.parquet(scratch + "/pages")
        sizes = lambda pages: [r.n for r in pages.groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length("html")).alias("n")).collect()]
        assert scanned.rdd.getNumPartitions() >= 8 and len(sizes(scanned)) == 1
        assert max(sizes(pg.spread(scanned))) <= 2 * pg.TASK_BYTES
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_task_holds_the_rows_of_few_pages(spark, monkeypatch):
    pages = _pages(spark, 500)
    monkeypatch.setattr(type(pages), "mapInArrow", lambda self, run, schema: run)
    batch = pages.select("capture_id", "final_url", "html").toArrow().combine_chunks().to_batches()
    found = list(pg.extract_links(pages)(batch))
    assert max(b.num_rows for b in found) <= 2 * pg.PAGES_AT_ONCE
    assert [i for b in found for i in b["capture_id"].to_pylist()] == [i for i in range(500) for _ in range(2)]
