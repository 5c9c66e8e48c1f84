"""Threads, pairs of publishers, outages and the article catalogue against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations
from newsfold.operators import reports as rp

D = dt.date(2026, 1, 5)
SCHEMA = "edition string, run_date date, story_id string, group_title string, article_url string, status string"


def _day(n: int) -> dt.date:
    return D + dt.timedelta(n)


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def _threads(rows, max_df, min_shared):
    """Union-find over all pairs of stories that share enough articles."""
    articles, days = defaultdict(set), defaultdict(set)
    for edition, day, story, _, url, status in rows:
        if status == "ok" and url is not None:
            articles[edition, story].add(url)
            days[edition, story].add(day)
    holders = defaultdict(set)
    for story, urls in articles.items():
        for url in urls:
            holders[url].add(story)
    kept = {s: {u for u in urls if len(holders[u]) <= max_df} for s, urls in articles.items()}
    root = {s: s for s in articles}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sorted(articles), 2):
        if len(kept[a] & kept[b]) >= min_shared:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    members = defaultdict(list)
    for s in articles:
        members[find(s)].append(s)
    return sorted((*s, *r, len(all_), min(min(days[x]) for x in all_), max(max(days[x]) for x in all_)) for r, all_ in members.items() for s in all_)


def test_outages_count_collected_days_only(spark):
    shown = {  # day 3 was not collected; day 9 is the last one
        "Top": range(10), "Posts": [0, 1, 5, 9], "Blank": [1, 2, 4, 5], "": [9], "Late": [8, 9],
    }
    rows = [("e", _day(d), "s", title, "https://p.example/", "ok") for title, days in shown.items() for d in days if d != 3]
    rows += [("e", _day(3), "s", "Posts", None, "unresolved"), ("f", _day(20), "s", "Top", "https://p.example/", "ok")]
    assert _rows(rp.coverage_group_outages(spark.createDataFrame(rows, SCHEMA))) == [
        ("e", "Blank", _day(6), _day(9), 4, True, 4),
        ("e", "Posts", _day(2), _day(4), 2, False, 4),
        ("e", "Posts", _day(6), _day(8), 3, False, 4),
    ]
