"""Archive readers, the store's sinks and their round trips."""

from __future__ import annotations

import datetime as dt
import json
from newsfold.sources.store import SnapshotStore

DOC_SCHEMA = "doc_id long, path string, modified_at timestamp, doc string"
T = dt.datetime(2026, 1, 4, 17, 0)


def _docs(spark, rows):
    return spark.createDataFrame(rows, DOC_SCHEMA)


# Archive files below are made up for the tests.
INDEX = '{"World": ["https://news.example/stories/A", "https://news.example/stories/B"], "Empty": [], "Sport": ["https://news.example/stories/A"]}'
SNAP = '{"World": [{"url": "https://news.example/stories/A", "articles": {"Top": ["u1", "u2", "u1"], "None": []}}, {"url": "https://news.example/stories/B", "articles": {}}], "Empty": []}'


def test_day_overwrite_replaces_only_written_days_and_empties_to_braces(spark, scratch):
    store = SnapshotStore(spark, scratch)
    schema = "edition string, run_date date, doc string"
    d1, d2 = dt.date(2026, 1, 5), dt.date(2026, 1, 6)
    store.write_day_docs("snapshot", spark.createDataFrame([("e", d1, '{"a":[]}'), ("e", d2, '{"b":[]}')], schema))
    days = spark.createDataFrame([("e", d1)], "edition string, run_date date")
    store.write_day_docs("snapshot", spark.createDataFrame([], schema), days)
    held = {r.run_date: r.doc for r in store.read_day_docs("snapshot").collect()}
    assert held == {d1: "{}", d2: '{"b":[]}'}
    manifest = store.read_manifest().collect()
    assert sorted((r.run_date, r.artifact) for r in manifest) == [(d1, "snapshot"), (d2, "snapshot")]


def test_coverage_cache_appends_and_replaces(spark, scratch):
    store = SnapshotStore(spark, scratch)
    schema = "edition string, run_date date, story_id string, doc string"
    d = dt.date(2026, 1, 5)
    store.append_coverage(spark.createDataFrame([("e", d, "S1", "{}"), ("e", d, "S2", '{"T":["a"]}')], schema))
    store.append_coverage(spark.createDataFrame([("e", d, "S2", '{"T":["b"]}')], schema))
    held = {r.story_id: r.doc for r in store.read_coverage().collect()}
    assert held == {"S1": "{}", "S2": '{"T":["b"]}'}
