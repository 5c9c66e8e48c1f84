"""The whole daily job on one hand-built crawl day, from HTML to the nested snapshot."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from newsfold.operators import coverage as cov
from newsfold.operators import pages as pg
from newsfold.operators import redirects as rd
from newsfold.operators import stories as st

D = dt.date(2026, 1, 5)
T = dt.datetime(2026, 1, 5, 16, 0)
E = "en-E00"
BASE = '<html><head><base href="https://news.example/"></head><body>{}</body></html>'
HUB = "https://news.example/headlines/section"
TOP = "https://news.example/topics/"
STO = "https://news.example/stories/"
ART = "https://news.example/articles/"

# Every page, tab target and log row below is made up for the test.
HUB_HTML = BASE.format(
    '<div data-scrollbar="true"><div> World </div><div> </div><div>Sport</div><div>World</div><div>Empty</div></div>'
)
WORLD_HTML = BASE.format(
    '<a href="./stories/S1?x=1">a</a><a href="./stories/S1?x=1">again</a><a href="./stories/S2">b</a>'
    '<a href="./topics/other">not a story</a><a>no href</a>'
)
SPORT_HTML = BASE.format('<a href="./stories/S2">b</a><a href="./stories/S1?x=2">variant</a>')
EMPTY_HTML = BASE.format("<p>nothing today</p>")
S1_HTML = BASE.format(
    '<main><div data-n-ham><div><div data-n-ham><div data-n-ham>Top</div>'
    '<article><a href="./articles/A1">1</a></article><article><a href="./articles/A2">2</a></article>'
    '<article><a href="./articles/A1">1 again</a></article></div></div></div></main>'
)
S2_HTML = BASE.format("<main><p>no groups</p></main>")

CAPTURES = [
    (1, D, E, "hub", HUB, HUB, HUB_HTML, T),
    (2, D, E, "section", TOP + "W", TOP + "W", WORLD_HTML, T),
    (3, D, E, "section", TOP + "SP2", TOP + "SP2", SPORT_HTML, T),
    (4, D, E, "section", TOP + "E", TOP + "E", EMPTY_HTML, T),
    (5, D, E, "story", STO + "S1?x=1", STO + "S1?x=1", S1_HTML, T),
    (6, D, E, "story", STO + "S1?x=1", STO + "S1?x=1", "<html><iframe src=x></iframe></html>", T + dt.timedelta(1)),
    (7, D, E, "story", STO + "S2", STO + "S2", S2_HTML, T),
]
CAPTURE_SCHEMA = ("capture_id long, run_date date, edition string, kind string, url string, final_url string, "
                  "html string, fetched_at timestamp")
TABS = [(1, 0, TOP + "W"), (1, 0, TOP + "W"), (1, 2, TOP + "SP"), (1, 3, TOP + "W2"), (1, 4, TOP + "E"), (1, 2, TOP + "SP2")]
HOPS = [
    (1, 1, D, ART + "A1", 1, 1, ART + "A1", "https://pub.example/one", 302, None, None, T),
    (2, 1, D, ART + "A1", 1, 2, "https://pub.example/one", None, 200, None, None, T),
    (3, 2, D, ART + "A2", 1, 1, ART + "A2", None, None, "timeout", "slow", T),
]
HOPS_SCHEMA = (
    "hop_id long, request_id long, run_date date, wrapper_url string, attempt int, hop_no int, url string, "
    "location string, status int, error_kind string, error_text string, logged_at timestamp"
)


@pytest.fixture(scope="module")
def day(spark):
    captures = spark.createDataFrame(CAPTURES, CAPTURE_SCHEMA)
    tabs = spark.createDataFrame(TABS, "capture_id long, tab_pos long, section_url string")
    hops = spark.createDataFrame(HOPS, HOPS_SCHEMA)
    tolerated = spark.createDataFrame([], "url string")
    excluded = spark.createDataFrame([(STO + "S1?x=2",)], "url string")
    return captures, tabs, rd.resolved_wrappers(hops, tolerated), excluded


def test_sections_take_first_position_and_last_url(day):
    captures, tabs, _, _ = day
    rows = sorted((r.section_pos, r.section, r.section_url) for r in pg.extract_sections(captures, tabs).collect())
    assert rows == [(0, "World", TOP + "W2"), (1, "Sport", TOP + "SP"), (2, "Empty", TOP + "E")]


def test_story_index_marks_missing_and_empty_sections(day):
    captures, tabs, _, _ = day
    rows = sorted(
        (r.section_pos, r.section_state, r.story_pos if r.story_pos is not None else -1, r.story_url)
        for r in st.story_index_build(captures, tabs).collect()
    )
    # World now points at W2, which was not captured; Sport's smallest target SP was not captured either.
    assert rows == [(0, "missing_page", -1, None), (1, "missing_page", -1, None), (2, "empty", -1, None)]


def test_snapshot_of_the_day(day, spark):
    captures, _, resolved, excluded = day
    # Point the tabs at the captured pages to get stories (the repeated World tab too: its URL wins).
    tabs = spark.createDataFrame([(1, 0, TOP + "W2"), (1, 2, TOP + "SP2"), (1, 3, TOP + "W"), (1, 4, TOP + "E")],
                                 "capture_id long, tab_pos long, section_url string")
    snap = cov.daily_snapshot_build(captures, tabs, resolved, excluded)
    rows = sorted(
        (r.section, r.story_pos, r.story_id, -1 if r.group_pos is None else r.group_pos,
         -1 if r.link_pos is None else r.link_pos, r.article_url, r.status)
        for r in snap.collect()
    )
    assert rows == [
        ("Sport", 0, "S2", -1, -1, None, "ok"),
        ("Sport", 1, "S1", -1, -1, None, "excluded"),
        ("World", 0, "S1", 0, 0, "https://pub.example/one", "ok"),
        ("World", 0, "S1", 0, 1, None, "unresolved"),
        ("World", 1, "S2", -1, -1, None, "ok"),
    ]
    doc = json.loads(cov.assemble_snapshot(snap).first().doc)
    assert list(doc) == ["World", "Sport"]
    assert doc["World"][0] == {"url": STO + "S1?x=1", "articles": {"Top": ["https://pub.example/one"]}}
    assert doc["Sport"][1] == {"url": STO + "S1?x=2", "articles": {}}
