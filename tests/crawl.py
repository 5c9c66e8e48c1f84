"""A small made-up crawl, written as the input tables of the jobs."""

from __future__ import annotations

import datetime as dt

from .test_daily import BASE, CAPTURE_SCHEMA, CAPTURES, HOPS, HOPS_SCHEMA, STO, TOP, T

D = dt.date(2026, 1, 5)
TABS = [(1, 0, TOP + "W"), (1, 2, TOP + "SP2"), (1, 3, TOP + "W"), (1, 4, TOP + "E")]
SCHEMAS = {
    "captures": CAPTURE_SCHEMA,
    "tab_targets": "capture_id long, tab_pos long, section_url string",
    "redirect_hops": HOPS_SCHEMA,
    "search_batches": "batch_id long, submitted_at timestamp, doc string",
    "archive_docs": "doc_id long, path string, modified_at timestamp, doc string",
    "excluded_stories": "url string",
    "tolerated_links": "url string",
}


def write_crawl(spark, folder: str, **rows) -> str:
    """All input tables: those of the hand-built day, or the given rows."""
    usual = {"captures": CAPTURES, "tab_targets": TABS, "redirect_hops": HOPS}
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, usual.get(name, [])), schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def story_page(capture_id: int, story: str, fetched: dt.datetime, *links: str, day: dt.date = D, edition: str = "en-E00") -> tuple:
    """A story page with one group of article links."""
    articles = "".join(f'<article><a href="./articles/{x}">{x}</a></article>' for x in links)
    html = BASE.format(f"<main><div data-n-ham><div><div data-n-ham><div data-n-ham>Top</div>{articles}</div></div></div></main>")
    return capture_id, day, edition, "story", STO + story, STO + story, html, fetched
