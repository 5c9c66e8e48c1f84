"""Refreshing days after new input, and frames that outlive later runs."""

from __future__ import annotations

import datetime as dt

from newsfold import jobs

from .crawl import  STO, T, story_page, write_crawl


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_frames_still_read_after_the_next_run(spark, tmp_path):
    docs = [(1, "data/en-E00/headlines_2026-01-05.json", T, '{"Top": []} broken off'), (2, "data/en-E00/headlines_2026-01-04.json", T, "{}")]
    uploads = [(1, T, '[{"query": "q", "domain": "d", "n": 1.0}, 5]'), (2, T, "[")]
    tables = write_crawl(spark, str(tmp_path / "tables"), archive_docs=docs, search_batches=uploads)
    names = ["quarantine_archive_docs", "archive_import", "batch_search", "write_search_responses", "write_story_index", "write_snapshot",
             "write_coverages", "story_index_build", "daily_snapshot_build", "coverage_build"]
    first = {name: getattr(jobs, name)(spark, tables) for name in names}
    rows = {name: _rows(df) for name, df in first.items()}
    for name in names:
        getattr(jobs, name)(spark, tables)
    for name in names:
        assert sorted(map(str, _rows(first[name]))) == sorted(map(str, rows[name])), name
    assert [r.reason for r in first["quarantine_archive_docs"].collect()] == ["unparsable"]
    assert [r.response_json for r in first["batch_search"].collect()] == ['{"query": "q", "domain": "d", "n": 1.0}']
    assert len(rows["write_snapshot"]) == len(rows["write_story_index"]) == 1
    assert {r.story_id for r in first["write_coverages"].collect()} == {"S1", "S2"}


def test_story_page_helper_is_read_as_a_page(spark):
    from newsfold.operators import pages as pg

    from .test_daily import CAPTURE_SCHEMA

    page = spark.createDataFrame([story_page(9, "S9", T, "A1", "A2")], CAPTURE_SCHEMA)
    assert [(r.group_title, r.href.rsplit("/")[-1]) for r in pg.extract_coverage_groups(page).orderBy("occ_pos").collect()] == [("Top", "A1"), ("Top", "A2")]
