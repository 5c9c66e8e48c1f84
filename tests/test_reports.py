"""Reports over the daily snapshot, checked against brute-force Python over the same rows."""

from __future__ import annotations

import itertools
from collections import defaultdict

import pytest

from newsfold import jobs
from newsfold.operators import reports as rp


@pytest.fixture(scope="module")
def snapshot(spark, data_dir):
    df = jobs.daily_snapshot_build(spark, f"{data_dir}/sf0.01").cache()
    yield df
    df.unpersist()


def _article_sets(rows, status_ok=False):
    sets = defaultdict(set)
    for r in rows:
        if r.article_url is not None and (not status_ok or r.status == "ok"):
            sets[(r.edition, r.run_date, r.story_id)].add(r.article_url)
    return sets


@pytest.mark.parametrize("max_df,min_shared", [(50, 2), (50, 1), (3, 1)])
def test_story_article_overlap_matches_brute_force(snapshot, max_df, min_shared):
    sets = _article_sets(snapshot.collect(), status_ok=True)
    by_day = defaultdict(dict)
    for (e, d, s), arts in sets.items():
        by_day[(e, d)][s] = arts
    want = {}
    for (e, d), stories in by_day.items():
        df = defaultdict(int)
        for arts in stories.values():
            for a in arts:
                df[a] += 1
        kept = {s: {a for a in arts if df[a] <= max_df} for s, arts in stories.items()}
        for sa, sb in itertools.combinations(sorted(kept), 2):
            shared = len(kept[sa] & kept[sb])
            if shared >= min_shared:
                want[(e, d, sa, sb)] = (shared, round(shared / len(kept[sa] | kept[sb]), 9))
    got = {(r.edition, r.run_date, r.story_a, r.story_b): (r.shared, round(r.jaccard, 9))
           for r in rp.story_article_overlap(snapshot, max_df, min_shared).collect()}
    assert got == want


def test_coverage_diff_matches_brute_force(snapshot):
    sets = _article_sets(snapshot.collect())
    per_story = defaultdict(list)
    for (e, d, s), arts in sets.items():
        per_story[(e, s)].append((d, arts))
    want = {}
    for (e, s), days in per_story.items():
        days.sort()
        prev = None
        for d, arts in days:
            if prev is None:
                want[(e, s, d)] = (None, len(arts), 0, 0)
            else:
                pd, parts = prev
                want[(e, s, d)] = (pd, len(arts - parts), len(parts - arts), len(arts & parts))
            prev = (d, arts)
    got = {(r.edition, r.story_id, r.run_date): (r.prev_day, r.added, r.removed, r.kept)
           for r in rp.coverage_diff_daily(snapshot).collect()}
    assert got == want


def test_approx_distinct_is_close_and_exact_when_small(snapshot):
    rows = snapshot.collect()
    exact = defaultdict(set)
    for r in rows:
        if r.article_url is not None:
            exact[(r.edition, r.run_date)].add(r.article_url)
    got = {(r.edition, r.run_date): r.articles for r in rp.approx_distinct_articles_daily(snapshot).collect()}
    assert set(got) == set(exact)
    for key, urls in exact.items():
        n = len(urls)
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_section_churn_matches_brute_force(spark, data_dir):
    from newsfold.operators import stories as st

    index = jobs._index(jobs._t(spark, f"{data_dir}/sf0.01"))
    sets = defaultdict(set)
    for r in index.collect():
        if r.story_url is not None:
            sets[(r.edition, r.section, r.run_date)].add(r.story_id)
    by_section = defaultdict(list)
    for (e, s, d), ids in sets.items():
        by_section[(e, s)].append((d, ids))
    want = {}
    for (e, s), days in by_section.items():
        days.sort()
        prev = None
        for d, ids in days:
            if prev is None:
                want[(e, s, d)] = (None, len(ids), len(ids), 0, 0)
            else:
                pd, pids = prev
                want[(e, s, d)] = (pd, len(ids), len(ids - pids), len(pids - ids), len(ids & pids))
            prev = (d, ids)
    got = {(r.edition, r.section, r.run_date): (r.prev_day, r.listed, r.entered, r.left, r.stayed)
           for r in st.section_churn_daily(index).collect()}
    assert got == want


def test_publisher_lead_time_matches_brute_force(spark, data_dir, snapshot):
    from urllib.parse import urlsplit

    index = jobs._index(jobs._t(spark, f"{data_dir}/sf0.01"))
    listed = {}
    for r in index.collect():
        if r.story_url is not None:
            key = (r.edition, r.story_id)
            listed[key] = min(listed.get(key, r.run_date), r.run_date)
    covered = {}
    for r in snapshot.collect():
        if r.article_url is None or urlsplit(r.article_url).scheme.lower() not in ("http", "https"):
            continue
        host = urlsplit(r.article_url).hostname or ""
        host = host[4:] if host.startswith("www.") else host
        key = (r.edition, r.story_id, host)
        covered[key] = min(covered.get(key, r.run_date), r.run_date)
    leads = defaultdict(list)
    for (e, s, h), d in covered.items():
        if (e, s) in listed:
            leads[(e, h)].append((d - listed[(e, s)]).days)
    want = {k: (len(v), round(sum(v) / len(v), 9), max(v)) for k, v in leads.items()}
    got = {(r.edition, r.host): (r.stories, round(r.avg_lead_days, 9), r.max_lead_days)
           for r in rp.publisher_lead_time(index, snapshot).collect()}
    assert got == want
