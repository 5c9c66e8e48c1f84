"""Inputs of any layout and markup, strict modes whatever is selected, and one truth per day in the store."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from newsfold import jobs
from newsfold.functions import html
from newsfold.operators import coverage, redirects, stories

DAY = dt.date(2026, 1, 2)


def test_malformed_links_and_deep_nesting():
    page = html.parse('<base href="http://[bad/"><a href="http://[bad/x">' + "<b>" * 5000 + "deep")
    base = html.document_base(page, "https://news.example/")
    assert base == "http://[bad/"
    assert html.anchors(page, base)[0][:2] == ("http://[bad/x", "deep")


def test_streams_read_tables_of_many_files(spark, data_dir, tmp_path):
    source, folder = f"{data_dir}/sf0.001", str(tmp_path / "tables")
    os.makedirs(folder)
    for name in os.listdir(source):
        if name != "captures.parquet" and os.path.isfile(f"{source}/{name}"):
            shutil.copy(f"{source}/{name}", folder)
    spark.read.parquet(f"{source}/captures.parquet").repartition(3).write.parquet(f"{folder}/captures.parquet")
    got, want = (sorted(map(tuple, jobs.stream_capture_counts(spark, x).collect())) for x in (folder, source))
    assert got == want and got


def test_strict_modes_fail_whatever_is_selected(spark):
    sections = spark.createDataFrame([("e", DAY, "s", "https://other.example/")], "edition string, run_date date, section string, section_url string")
    with pytest.raises(Exception, match="outside"):
        stories.validate_section_urls(sections, strict=True).select("section").collect()
    rows = [("e", DAY, 0, "s", 0, "https://news.example/stories/a", None, None, None, None, "missing_coverage")]
    kinds = "edition string, run_date date, section_pos long, section string, story_pos long, story_url string, group_pos long, group_title string, link_pos long, article_url string, status string"
    with pytest.raises(Exception, match="no coverage"):
        coverage.assemble_snapshot(spark.createDataFrame(rows, kinds), strict=True).count()


def test_fragments_hold_no_parameters(spark):
    url = "https://consent.example/x#?next_url=https%3A%2F%2Fa.example"
    row = redirects.unwrap_urls(spark.createDataFrame([(url,)], "url string")).first()
    assert (row.unwrapped, row.changed) == (url, False)


def test_latency_counts_all_attempts(spark):
    at = lambda ms: dt.datetime(2026, 1, 2, 12) + dt.timedelta(milliseconds=ms)
    hops = spark.createDataFrame([(1, at(0)), (1, at(30.5)), (1, at(30.5)), (2, at(5)), (3, at(0)), (3, at(10))], "request_id long, logged_at timestamp")
    decided = spark.createDataFrame([(i, DAY, "resolved") for i in (1, 2, 3)], "request_id long, run_date date, status string")
    row = redirects.resolution_latency_daily(decided, hops).first()
    assert tuple(row)[2:] == (3, pytest.approx(13.5), 10.0, 30.5, 30.5)


def _files(folder: str) -> set[str]:
    return {os.path.join(d, x) for d, _, names in os.walk(folder) for x in names}
