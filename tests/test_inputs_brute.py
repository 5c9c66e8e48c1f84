"""Archive readers and search request parsing, checked against plain Python over the real tables."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from newsfold import jobs

from .compare import normalise, spark_rows

INDEX_RE = re.compile(r"^data/([^/]+)/full_coverage_by_category_(\d{4}-\d{2}-\d{2})\.json$")
SNAP_RE = re.compile(r"^data/([^/]+)/headlines_(\d{4}-\d{2}-\d{2})\.json$")
COV_RE = re.compile(r"^data/([^/]+)/tmp/cov_(.*)\.json$")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _latest_files(spark, folder):
    rows = spark.read.parquet(f"{folder}/archive_docs.parquet").collect()
    best = {}
    for r in rows:
        key = (r.modified_at, r.doc_id)
        if r.path not in best or key > best[r.path][0]:
            best[r.path] = (key, r)
    return [v[1] for v in best.values()]


def _obj(doc):
    try:
        value = json.loads(doc, object_pairs_hook=list)
    except ValueError:
        return None
    return value if isinstance(value, list) and (not value or isinstance(value[0], tuple)) else None


def _string_array(v):
    return isinstance(v, list) and all(isinstance(x, str) for x in v) and not any(isinstance(x, tuple) for x in v)


def _groups(doc_pairs):
    if doc_pairs is None or not all(_string_array(v) for _, v in doc_pairs):
        return None
    return doc_pairs


def test_read_story_index(spark, folder):
    want = []
    for f in _latest_files(spark, folder):
        m = INDEX_RE.match(f.path)
        groups = _groups(_obj(f.doc)) if m else None
        if groups is None:
            continue
        day = dt.date.fromisoformat(m.group(2))
        for sp, (section, urls) in enumerate(groups):
            if not urls:
                want.append({"edition": m.group(1), "run_date": day, "section_pos": sp, "section": section,
                             "story_pos": None, "story_url": None})
            for i, u in enumerate(urls):
                want.append({"edition": m.group(1), "run_date": day, "section_pos": sp, "section": section,
                             "story_pos": i, "story_url": u})
    got, cols = spark_rows(jobs.read_story_index(spark, folder))
    assert got == normalise(want, cols)


def test_read_coverages(spark, folder):
    want = []
    for f in _latest_files(spark, folder):
        m = COV_RE.match(f.path)
        groups = _groups(_obj(f.doc)) if m else None
        if groups is None:
            continue
        base = {"edition": m.group(1), "story_id": m.group(2), "saved_on": f.modified_at.date()}
        if not groups:
            want.append({**base, "group_pos": None, "group_title": None, "link_pos": None, "article_url": None})
        for gp, (title, urls) in enumerate(groups):
            if not urls:
                want.append({**base, "group_pos": gp, "group_title": title, "link_pos": None, "article_url": None})
            for i, u in enumerate(urls):
                want.append({**base, "group_pos": gp, "group_title": title, "link_pos": i, "article_url": u})
    got, cols = spark_rows(jobs.read_coverages(spark, folder))
    assert got == normalise(want, cols)


def test_read_snapshots(spark, folder):
    want = []
    for f in _latest_files(spark, folder):
        m = SNAP_RE.match(f.path)
        doc = _obj(f.doc) if m else None
        if doc is None:
            continue
        ok = True
        for _, stories in doc:
            if not isinstance(stories, list):
                ok = False
                break
            for s in stories:
                d = dict(s) if isinstance(s, list) and (not s or isinstance(s[0], tuple)) else None
                if d is None or not isinstance(d.get("url"), str) or _groups(
                        d.get("articles") if isinstance(d.get("articles"), list) else None) is None:
                    ok = False
        if not ok:
            continue
        day = dt.date.fromisoformat(m.group(2))
        for sp, (section, stories) in enumerate(doc):
            for st, s in enumerate(stories):
                d = dict(s)
                base = {"edition": m.group(1), "run_date": day, "section_pos": sp, "section": section,
                        "story_pos": st, "story_url": d["url"]}
                if not d["articles"]:
                    want.append({**base, "group_pos": None, "group_title": None, "link_pos": None, "article_url": None})
                for gp, (title, urls) in enumerate(d["articles"]):
                    if not urls:
                        want.append({**base, "group_pos": gp, "group_title": title, "link_pos": None,
                                     "article_url": None})
                    for i, u in enumerate(urls):
                        want.append({**base, "group_pos": gp, "group_title": title, "link_pos": i, "article_url": u})
    got, cols = spark_rows(jobs.read_snapshots(spark, folder))
    assert got == normalise(want, cols)


def _form_encode(text):
    out = []
    for b in text.encode("utf-8"):
        c = chr(b)
        if c.isascii() and (c.isalnum() or c in ".-*_"):
            out.append(c)
        elif c == " ":
            out.append("+")
        else:
            out.append(f"%{b:02X}")
    return "".join(out)


def test_search_requests_and_urls(spark, folder):
    want_req, want_url = [], []
    for b in spark.read.parquet(f"{folder}/search_batches.parquet").collect():
        try:
            items = json.loads(b.doc)
        except ValueError:
            continue
        if not isinstance(items, list):
            continue
        for i, item in enumerate(items):
            obj = item if isinstance(item, dict) else {}
            q = obj.get("query") if isinstance(obj.get("query"), str) else None
            d = obj.get("domain") if isinstance(obj.get("domain"), str) else None
            want_req.append({"batch_id": b.batch_id, "request_pos": i, "query": q, "domain": d,
                             "valid": q is not None and d is not None})
            if q is not None and d is not None:
                full = f"{q} site:{d}"
                want_url.append({"batch_id": b.batch_id, "request_pos": i, "query_full": full,
                                 "search_url": "https://search.example/search?q=" + _form_encode(full)})
    got, cols = spark_rows(jobs.read_search_requests(spark, folder).drop("raw_json"))
    assert got == normalise(want_req, cols)
    got, cols = spark_rows(jobs.with_search_url(spark, folder))
    assert got == normalise(want_url, cols)
