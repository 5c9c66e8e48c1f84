"""Redirect chains: chain ends, recovered URLs, the deciding attempt and one result per wrapper."""

from __future__ import annotations

import datetime as dt

import pytest

from newsfold.operators import redirects as rd

HOPS_SCHEMA = (
    "hop_id long, request_id long, run_date date, wrapper_url string, attempt int, hop_no int, url string, "
    "location string, status int, error_kind string, error_text string, logged_at timestamp"
)
D = dt.date(2026, 1, 5)
W = "https://news.example/articles/W1"
W2 = "https://news.example/articles/W2"
T0 = dt.datetime(2026, 1, 5, 10, 0, 0)


def _t(sec):
    return T0 + dt.timedelta(seconds=sec)


# Log rows below are made up for the tests.
ROWS = [
    # request 1: attempt 1 stays at the wrapper, attempt 2 reaches a publisher in two hops
    (1, 1, D, W, 1, 1, W, None, 200, None, None, _t(0)),
    (2, 1, D, W, 2, 1, W, "https://pub.example/a", 302, None, None, _t(1)),
    (3, 1, D, W, 2, 2, "https://pub.example/a", None, 200, None, None, _t(2)),
    (3, 1, D, W, 2, 2, "https://pub.example/a", None, 200, None, None, _t(2)),  # copy of a row
    # request 2: same wrapper, logged later, ends in an unsupported scheme
    (4, 2, D, W, 1, 1, W, "intent://x", 302, None, None, _t(5)),
    (5, 2, D, W, 1, 2, "intent://x", None, None, "invalid_schema",
     "No connection adapters were found for 'intent://x'", _t(6)),
    # request 3: a wrapper that never leaves the wrapper host, three attempts
    (6, 3, D, W2, 1, 1, W2, None, 200, None, None, _t(7)),
    (7, 3, D, W2, 2, 1, W2, None, 200, None, None, _t(8)),
    (8, 3, D, W2, 3, 1, W2, None, 200, None, None, _t(9)),
    # request 4: a request that fails without a URL decides at once
    (9, 4, D, W2, 1, 1, W2, None, None, "no_request", "boom", _t(10)),
]


@pytest.fixture()
def hops(spark):
    return spark.createDataFrame(ROWS, HOPS_SCHEMA)


def test_chain_end_counts_distinct_hops(hops):
    rows = {(r.request_id, r.attempt): r for r in rd.follow_redirects(hops).collect()}
    assert rows[(1, 2)].hops == 2 and rows[(1, 2)].last_url == "https://pub.example/a"
    assert rows[(2, 1)].error_kind == "invalid_schema"


def test_attempt_results_recover_urls(hops):
    rows = {(r.request_id, r.attempt): r for r in rd.attempt_results(rd.follow_redirects(hops)).collect()}
    assert rows[(1, 1)].wrapped is True
    assert rows[(1, 2)].result_url == "https://pub.example/a"
    assert rows[(2, 1)].result_url == "intent://x" and rows[(2, 1)].wrapped is False
    assert rows[(4, 1)].failed is True and rows[(4, 1)].wrapped is False


def _decisions(spark, hops, tolerated, strict=False):
    tol = spark.createDataFrame([(u,) for u in tolerated], "url string")
    return rd.first_resolved_attempt(rd.attempt_results(rd.follow_redirects(hops)), tol, strict=strict)


def test_first_resolved_attempt_statuses(spark, hops):
    rows = {r.request_id: r for r in _decisions(spark, hops, [W2]).collect()}
    assert (rows[1].status, rows[1].decided_attempt, rows[1].resolved_url) == ("resolved", 2, "https://pub.example/a")
    assert rows[3].status == "tolerated" and rows[3].resolved_url == W2 and rows[3].decided_attempt is None
    assert rows[4].status == "error" and rows[4].resolved_url is None
    rows = {r.request_id: r for r in _decisions(spark, hops, []).collect()}
    assert rows[3].status == "unresolved"


def test_strict_mode_fails_on_unresolvable_links(spark, hops):
    with pytest.raises(Exception, match="unresolvable link"):
        _decisions(spark, hops, [], strict=True).collect()


def test_one_resolution_per_wrapper_from_the_earliest_request(spark, hops):
    out = {r.wrapper_url: r for r in rd.resolve_wrappers(_decisions(spark, hops, [W2])).collect()}
    assert out[W].request_id == 1 and out[W].n_requests == 2 and out[W].resolved_url == "https://pub.example/a"
    assert out[W2].request_id == 3 and out[W2].n_requests == 2


def test_loop_detection(spark):
    # A made-up chain that returns to an earlier URL.
    rows = [
        (1, 9, D, W, 1, 1, W, "https://a.example/1", 302, None, None, _t(0)),
        (2, 9, D, W, 1, 2, "https://a.example/1", "https://a.example/2", 302, None, None, _t(1)),
        (3, 9, D, W, 1, 3, "https://a.example/2", "https://a.example/1", 302, None, None, _t(2)),
        (4, 9, D, W, 1, 4, "https://a.example/1", None, None, "request_error", "too many", _t(3)),
    ]
    out = rd.redirect_loop_detection(spark.createDataFrame(rows, HOPS_SCHEMA)).collect()
    assert [(r.first_repeat, r.cycle_len, r.hops) for r in out] == [("https://a.example/1", 2, 4)]


def test_unwrap_consent_urls(spark):
    # Made-up consent and error-page URLs.
    urls = spark.createDataFrame(
        [("https://consent.pub.example/c?next_url=https%3A%2F%2Fpub.example%2Fa%3Fb%3D1",),
         ("https://consent.pub.example/c?next_url=%ZZbad",),
         ("https://consent.pub.example/c?other=1",),
         ("https://pub.example/x?next_url=https%3A%2F%2Fy",)],
        "url string",
    )
    got = {r.url: (r.unwrapped, r.changed) for r in rd.unwrap_urls(urls).collect()}
    assert got["https://consent.pub.example/c?next_url=https%3A%2F%2Fpub.example%2Fa%3Fb%3D1"] == (
        "https://pub.example/a?b=1", True)
    assert got["https://consent.pub.example/c?next_url=%ZZbad"][1] is False
    assert got["https://consent.pub.example/c?other=1"][1] is False
    assert got["https://pub.example/x?next_url=https%3A%2F%2Fy"][1] is False


def test_error_pages_and_publisher_access(spark):
    messages = spark.createDataFrame([("about:neterror?e=x&u=a%2Bb+c%20d&c=U",), ("no address",), ("?u=%E9",), ("?u=",)], "message string")
    assert [r.target_url for r in rd.unwrap_error_pages(messages).collect()] == ["a+b+c d", None, "\ufffd", ""]
    day = dt.date(2026, 1, 5)
    schema = "result_url string, wrapped boolean, end_location string, error_kind string, http_status int, run_date date"
    rows = [
        ("https://www.a.example/1", False, None, None, 200, day), ("https://A.example:443/2", False, None, None, 404, day + dt.timedelta(1)),
        ("https://consent.www.a.example/", False, None, "timeout", None, day), ("https://u@a.example/", False, None, None, 403, day),
        ("https://a.example/", False, None, "timeout", None, day), ("https://a.example/", False, None, "request_error", 200, day),
        ("https://a.example/", False, "https://b.example/", None, 302, day), ("https://a.example/", True, None, None, 200, day),
        ("ftp://a.example/", False, None, None, 200, day), (None, False, None, "no_request", None, day), ("http://b.example", False, None, None, 451, day),
    ]
    found = sorted(map(tuple, rd.publisher_access_report(spark.createDataFrame(rows, schema)).collect()))
    assert found == [("a.example", 6, 2, 1, 1, 1, 1, day + dt.timedelta(1)), ("b.example", 1, 0, 1, 0, 0, 0, None)]
