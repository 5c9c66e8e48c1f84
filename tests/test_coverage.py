"""Coverage groups: distinct links, last-wins titles, empty groups and resolution."""

from __future__ import annotations

import datetime as dt

from newsfold.operators import coverage as cov

D = dt.date(2026, 1, 5)
CAND = "capture_id long, edition string, run_date date, story_url string, cand_pos long, group_title string, occ_pos long, href string"


def _cands(spark, rows):
    return spark.createDataFrame([(7, "e", D, "s", *r) for r in rows], CAND)


# Candidate rows below are made up for the tests.
ROWS = [
    (0, "Top", 0, "w1"), (0, "Top", 1, "w2"), (0, "Top", 2, "w1"),
    (1, "Posts", None, None),
    (2, "Top", 0, "w3"), (2, "Top", 1, ""), (2, "Top", 2, None), (2, "Top", 3, "w3"),
    (3, "Mixed", 0, None), (3, "Mixed", 1, ""),
]


def test_groups_dedupe_links_and_merge_titles_last_wins(spark):
    out = sorted(
        (r.group_pos, r.group_title, -1 if r.link_pos is None else r.link_pos, r.link_url)
        for r in cov.distinct_group_links(_cands(spark, ROWS)).collect()
    )
    assert out == [(0, "Top", 0, "w3"), (1, "Posts", -1, None), (2, "Mixed", -1, None)]


def test_applying_twice_changes_nothing(spark):
    once = cov.distinct_group_links(_cands(spark, ROWS))
    again_in = once.selectExpr(
        "capture_id", "edition", "run_date", "story_url", "group_pos as cand_pos", "group_title",
        "link_pos as occ_pos", "link_url as href",
    )
    twice = cov.distinct_group_links(again_in)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_resolution_keeps_positions_and_duplicates(spark):
    groups = cov.distinct_group_links(_cands(spark, [(0, "Top", 0, "w1"), (0, "Top", 1, "w2"), (0, "Top", 2, "w9")]))
    resolved = spark.createDataFrame(
        [(D, "w1", "https://p.example/a", "resolved"), (D, "w2", "https://p.example/a", "resolved")],
        "run_date date, wrapper_url string, resolved_url string, status string",
    )
    out = sorted((r.link_pos, r.article_url, r.status) for r in cov.attach_resolved_urls(groups, resolved).collect())
    assert out == [(0, "https://p.example/a", "ok"), (1, "https://p.example/a", "ok"), (2, None, "unresolved")]
