"""Headlines, searches among them, and resumed days, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math

from newsfold.operators.coverage import SNAPSHOT_COLUMNS, resumed_coverage
from .test_daily import STO

WRAPPER = "https://news.example/articles/"
PUBLISHED = "https://www.pub.example/one"
SNAPSHOT = "edition string, run_date date, section_pos long, section string, story_pos long, story_url string, story_id string, group_pos long, group_title string, link_pos long, article_url string, status string"


def _at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 1, 5, hour)


def test_broken_off_stories_take_the_next_whole_coverage(spark):
    day = lambda n: dt.date(2026, 1, n)
    place = lambda n, pos, story: ("en-E00", day(n), 0, "World", pos, STO + story, story)
    nothing = (None, None, None, None)
    rows = [
        (*place(1, 0, "S1"), 0, "Top", 0, "https://pub.example/old", "ok"), (*place(1, 0, "S1"), 0, "Top", 1, None, "unresolved"),
        (*place(2, 0, "S1"), *nothing, "missing_coverage"),
        (*place(3, 1, "S1"), 0, "Late", 0, "https://pub.example/late", "ok"),
        (*place(3, 0, "S1"), 0, "Top", 0, "https://pub.example/new", "ok"),
        (*place(1, 1, "S2"), *nothing, "missing_coverage"), (*place(2, 1, "S2"), *nothing, "excluded"),
        (*place(1, 2, ""), *nothing, "missing_coverage"), (*place(2, 2, ""), *nothing, "ok"),
    ]
    found = resumed_coverage(spark.createDataFrame(rows, SNAPSHOT)).collect()
    assert found[0].__fields__ == [*SNAPSHOT_COLUMNS, "source_day"]
    new = (0, "Top", 0, "https://pub.example/new", "ok", day(3))
    expected = [(*r, r[1]) for r in rows[3:7]] + [(*rows[8], day(2))]
    expected += [(*place(1, 0, "S1"), *new), (*place(2, 0, "S1"), *new), (*place(1, 2, ""), *nothing, "ok", day(2))]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
