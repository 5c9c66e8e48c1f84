"""Reports over the redirect log and searches over captured result pages, on small made-up tables."""

from __future__ import annotations

import datetime as dt

from newsfold.operators import redirects as rd

D = dt.date(2026, 1, 5)
T = dt.datetime(2026, 1, 5, 16, 0)
HOPS = "hop_id long, request_id long, run_date date, wrapper_url string, attempt int, hop_no int, url string"


def test_wrapper_load_counts_repeated_log_rows_once(spark):
    rows = [(1, 1, D, "A", 1, 1, "A"), (1, 1, D, "A", 1, 1, "A"), (2, 1, D, "A", 1, 2, "x"), (3, 2, D, "A", 1, 1, "A"),
            (4, 3, D, "B", 1, 1, "B")]
    out = rd.wrapper_request_load(spark.createDataFrame(rows, HOPS), k=1).collect()
    assert [tuple(r) for r in out] == [(D, 1, "A", 2, 3, 0.75)]


def test_loops_give_the_first_repeat_and_its_distance(spark):
    chains = {1: "abcbca", 2: "abc", 3: "aa"}
    rows = [(10 * r + i, r, D, "A", 1, i, url) for r, urls in chains.items() for i, url in enumerate(urls, 1)]
    out = rd.redirect_loop_detection(spark.createDataFrame(rows + rows[:2], HOPS)).orderBy("request_id").collect()
    assert [tuple(r) for r in out] == [(1, 1, "A", "b", 2, 6), (3, 1, "A", "a", 1, 2)]
