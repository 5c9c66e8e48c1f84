"""Runnable jobs: each takes a SparkSession and the folder of input tables.

These are the entry points a scheduler or a notebook calls. Each returns a
DataFrame; jobs that also write (the store, quarantine) say so.
Parameters that have no natural default (dates, "now") are derived from
the tables with small aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsfold.operators import coverage as cov
from newsfold.operators import headlines as hl
from newsfold.operators import pages as pg
from newsfold.operators import redirects as rd
from newsfold.operators import relations as rel
from newsfold.operators import reports as rp
from newsfold.operators import search as se
from newsfold.operators import stories as st
from newsfold.plans import daily
from newsfold.session import store_root
from newsfold.sources import archive as ar
from newsfold.sources.scratch import written
from newsfold.sources.store import SnapshotStore
from newsfold.sources.tables import Tables
from newsfold.streaming import streams


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# ---------------------------------------------------------------------------
# Pages


def latest_captures(spark, tables_dir):
    return pg.latest_captures(_t(spark, tables_dir).captures)


def flag_blocked_pages(spark, tables_dir):
    return pg.flag_blocked_pages(_t(spark, tables_dir).captures)


def extract_links(spark, tables_dir):
    return pg.extract_links(pg.spread(_t(spark, tables_dir).captures))


def find_link_by_text(spark, tables_dir, label="More Headlines", kind="front"):
    return pg.find_link_by_text(_t(spark, tables_dir).captures, label, kind)


def extract_sections(spark, tables_dir):
    t = _t(spark, tables_dir)
    return pg.extract_sections(t.captures, t.tab_targets)


def hub_tab_counts(spark, tables_dir):
    return pg.hub_tab_counts(_t(spark, tables_dir).captures)


def extract_coverage_groups(spark, tables_dir):
    return pg.extract_coverage_groups(_t(spark, tables_dir).captures)


def extract_interstitial_target(spark, tables_dir, marker=rd.WRAPPER_MARKER):
    return pg.extract_interstitial_target(_t(spark, tables_dir).captures, marker)


def duplicate_capture_audit(spark, tables_dir):
    return pg.duplicate_capture_audit(_t(spark, tables_dir).captures)


def late_capture_report(spark, tables_dir):
    return pg.late_capture_report(_t(spark, tables_dir).captures)


def truncated_page_report(spark, tables_dir):
    return pg.truncated_page_report(_t(spark, tables_dir).captures)


# ---------------------------------------------------------------------------
# Story index


def _sections_and_links(t: Tables):
    sections = pg.extract_sections(t.captures, t.tab_targets)
    return sections, st.section_page_links(t.captures, sections)


def validate_section_urls(spark, tables_dir, prefix=st.TOPIC_PREFIX, strict=False):
    t = _t(spark, tables_dir)
    return st.validate_section_urls(pg.extract_sections(t.captures, t.tab_targets), prefix, strict)


def filter_story_links(spark, tables_dir, prefix=st.STORY_PREFIX):
    _, links = _sections_and_links(_t(spark, tables_dir))
    return st.filter_story_links(links, prefix)


def distinct_story_links(spark, tables_dir):
    _, links = _sections_and_links(_t(spark, tables_dir))
    return st.distinct_story_links(st.filter_story_links(links))


def with_story_id(spark, tables_dir):
    urls = distinct_story_links(spark, tables_dir).select("story_url").distinct()
    return st.with_story_id(urls)


def section_story_counts(spark, tables_dir):
    t = _t(spark, tables_dir)
    sections, links = _sections_and_links(t)
    pages = st.section_pages(t.captures, sections).select("edition", "run_date", "section")
    return st.section_story_counts(sections, links, pages)


def _index(t: Tables) -> DataFrame:
    return st.story_index_build(t.captures, t.tab_targets)


def story_index_build(spark, tables_dir):
    """The day's story index, written to the store (one document per edition and day) and returned."""
    return daily.run_index(_t(spark, tables_dir), _store(spark, tables_dir))


def apply_exclusions(spark, tables_dir):
    t = _t(spark, tables_dir)
    return st.apply_exclusions(st.story_index_build(t.captures, t.tab_targets), t.excluded_stories).select(
        "edition", "run_date", "section", "story_pos", "story_url", "excluded"
    )


def pending_stories(spark, tables_dir):
    t = _t(spark, tables_dir)
    return st.pending_stories(st.story_index_build(t.captures, t.tab_targets), st.saved_coverage_keys(t.archive_docs))


def story_lifetimes(spark, tables_dir):
    return st.story_lifetimes(_index(_t(spark, tables_dir)))


def story_rank_history(spark, tables_dir):
    return st.story_rank_history(_index(_t(spark, tables_dir)))


def section_overlap(spark, tables_dir):
    return st.section_overlap(_index(_t(spark, tables_dir)))


def new_stories_per_day(spark, tables_dir):
    return st.new_stories_per_day(_index(_t(spark, tables_dir)))


def section_churn_daily(spark, tables_dir):
    """Per section and day: stories listed, entered and left since the section's previous collected day."""
    return st.section_churn_daily(_index(_t(spark, tables_dir)))


def section_url_changes(spark, tables_dir):
    return st.section_url_changes(extract_sections(spark, tables_dir))


# ---------------------------------------------------------------------------
# Redirects


def follow_redirects(spark, tables_dir):
    return rd.follow_redirects(_t(spark, tables_dir).redirect_hops).select(*rd.FOLLOW_COLUMNS)


def attempt_results(spark, tables_dir):
    chains = rd.follow_redirects(_t(spark, tables_dir).redirect_hops)
    return rd.attempt_results(chains).select("request_id", "attempt", "result_url", "failed", "wrapped")


def _decisions(t: Tables, strict=False, max_attempts=3):
    return rd.first_resolved_attempt(
        rd.attempt_results(rd.follow_redirects(t.redirect_hops)), t.tolerated_links, max_attempts, strict
    )


def first_resolved_attempt(spark, tables_dir, max_attempts=3, strict=False):
    return _decisions(_t(spark, tables_dir), strict, max_attempts).drop("first_logged")


def resolve_wrappers(spark, tables_dir):
    return rd.resolve_wrappers(_decisions(_t(spark, tables_dir)))


def resolution_status_daily(spark, tables_dir):
    return rd.resolution_status_daily(_decisions(_t(spark, tables_dir)))


def redirect_chain_stats(spark, tables_dir):
    return rd.redirect_chain_stats(rd.follow_redirects(_t(spark, tables_dir).redirect_hops))


def wrapper_outcome_conflicts(spark, tables_dir):
    return rd.wrapper_outcome_conflicts(_decisions(_t(spark, tables_dir)))


def wrapper_request_load(spark, tables_dir, k=20):
    return rd.wrapper_request_load(_t(spark, tables_dir).redirect_hops, k)


def redirect_loop_detection(spark, tables_dir):
    return rd.redirect_loop_detection(_t(spark, tables_dir).redirect_hops)


def approx_chain_length_quantiles(spark, tables_dir):
    return rd.approx_chain_length_quantiles(rd.follow_redirects(_t(spark, tables_dir).redirect_hops))


# ---------------------------------------------------------------------------
# Coverage and snapshots


def distinct_group_links(spark, tables_dir):
    return cov.distinct_group_links(pg.extract_coverage_groups(_t(spark, tables_dir).captures))


def _resolved(t: Tables) -> DataFrame:
    return rd.resolved_wrappers(t.redirect_hops, t.tolerated_links)


def attach_resolved_urls(spark, tables_dir):
    t = _t(spark, tables_dir)
    groups = cov.distinct_group_links(pg.extract_coverage_groups(t.captures))
    return cov.attach_resolved_urls(groups, _resolved(t)).select(
        "capture_id", "group_pos", "link_pos", "group_title", "link_url", "article_url", "status"
    )


def _snapshot(t: Tables) -> DataFrame:
    return cov.daily_snapshot_build(t.captures, t.tab_targets, _resolved(t), t.excluded_stories)


def daily_snapshot_build(spark, tables_dir):
    """The whole daily job: writes index, coverage, snapshot, manifest and issue reports; returns the snapshot rows."""
    return daily.run_daily(_t(spark, tables_dir), _store(spark, tables_dir))


def coverage_build(spark, tables_dir):
    """Coverage of every listed story without saved coverage; saves it, so a rerun skips saved stories."""
    return daily.run_coverage(_t(spark, tables_dir), _store(spark, tables_dir))


def assemble_snapshot(spark, tables_dir):
    return cov.assemble_snapshot(_snapshot(_t(spark, tables_dir)))


def story_page_coverage_latest(spark, tables_dir):
    t = _t(spark, tables_dir)
    groups = cov.distinct_group_links(pg.extract_coverage_groups(t.captures))
    rows = cov.attach_resolved_urls(groups, _resolved(t))
    pages = pg.latest_pages(t.captures, "story").select("capture_id", "fetched_at")
    rows = rows.join(pages, "capture_id")
    latest = rows.select("edition", "story_url", "run_date", "fetched_at", "capture_id").distinct()
    latest = latest.groupBy("edition", "story_url").agg(
        F.max_by("capture_id", F.struct("run_date", "fetched_at", "capture_id")).alias("capture_id")
    )
    return rows.join(latest, ["edition", "story_url", "capture_id"], "left_semi").select(
        "edition", "story_url", "run_date", "group_pos", "group_title", "link_pos", "article_url", "status"
    )


# ---------------------------------------------------------------------------
# Archive


def read_story_index(spark, tables_dir):
    quarantine_archive_docs(spark, tables_dir)
    return ar.read_story_index(_t(spark, tables_dir).archive_docs)


def read_coverages(spark, tables_dir):
    quarantine_archive_docs(spark, tables_dir)
    return ar.read_coverages(_t(spark, tables_dir).archive_docs)


def read_snapshots(spark, tables_dir):
    quarantine_archive_docs(spark, tables_dir)
    return ar.read_snapshots(_t(spark, tables_dir).archive_docs)


def manifest_from_archive(spark, tables_dir):
    return ar.manifest_from_archive(_t(spark, tables_dir).archive_docs)


# ---------------------------------------------------------------------------
# Reports over the snapshot and the coverage groups


def _attached(t: Tables) -> DataFrame:
    groups = cov.distinct_group_links(pg.extract_coverage_groups(t.captures))
    return cov.attach_resolved_urls(groups, _resolved(t))


def group_link_counts(spark, tables_dir):
    return rp.group_link_counts(_attached(_t(spark, tables_dir)))


def daily_coverage_summary(spark, tables_dir):
    return rp.daily_coverage_summary(_snapshot(_t(spark, tables_dir)))


def publisher_share_by_section(spark, tables_dir):
    return rp.publisher_share_by_section(_snapshot(_t(spark, tables_dir)))


def top_publishers_by_section(spark, tables_dir, k=10):
    return rp.top_publishers_by_section(publisher_share_by_section(spark, tables_dir), k)


def publisher_lead_time(spark, tables_dir):
    """Per publisher host: stories covered and days from a story's first listing to the host's first article."""
    t = _t(spark, tables_dir)
    return rp.publisher_lead_time(_index(t), _snapshot(t))


def coverage_diff_daily(spark, tables_dir):
    return rp.coverage_diff_daily(_snapshot(_t(spark, tables_dir)))


def approx_distinct_articles_daily(spark, tables_dir):
    return rp.approx_distinct_articles_daily(_snapshot(_t(spark, tables_dir)))


def story_article_overlap(spark, tables_dir, max_df=50, min_shared=2):
    return rp.story_article_overlap(_snapshot(_t(spark, tables_dir)), max_df, min_shared)


def article_reuse_across_stories(spark, tables_dir):
    return rp.article_reuse_across_stories(_snapshot(_t(spark, tables_dir)))


def missing_coverage_report(spark, tables_dir):
    t = _t(spark, tables_dir)
    index = st.story_index_build(t.captures, t.tab_targets)
    flagged = st.apply_exclusions(index, t.excluded_stories)
    return rp.missing_coverage_report(index, t.captures, flagged)


def group_title_frequencies(spark, tables_dir):
    return rp.group_title_frequencies(distinct_group_links(spark, tables_dir))


def story_threads(spark, tables_dir, max_df=50, min_shared=2):
    """Stories joined into threads by the articles they share, over all days and editions."""
    return rel.story_threads(_snapshot(_t(spark, tables_dir)), max_df, min_shared)


def publisher_cocoverage(spark, tables_dir):
    """Every two publishers of an edition that cover a story in common, and how far their choices overlap."""
    return rel.publisher_cocoverage(_snapshot(_t(spark, tables_dir)))


def article_catalog(spark, tables_dir):
    """Every article ever collected: archived days from their file, the others rebuilt from pages."""
    t = _t(spark, tables_dir)
    return rel.article_catalog(ar.read_snapshots(t.archive_docs), ar.snapshot_days(t.archive_docs), _snapshot(t))


def coverage_group_outages(spark, tables_dir):
    """Periods in which a coverage group vanished from all stories of an edition."""
    return rp.coverage_group_outages(_snapshot(_t(spark, tables_dir)))


def publish_complete_days(spark, tables_dir):
    """Publish the snapshots of complete days; returns what holds the others back."""
    return daily.publish_complete_days(_t(spark, tables_dir), _store(spark, tables_dir))


# ---------------------------------------------------------------------------
# Redirect fallbacks


def publisher_access_report(spark, tables_dir):
    """How often each publisher was reached, refused access, showed a consent wall, timed out or failed."""
    return rd.publisher_access_report(rd.attempt_results(rd.follow_redirects(_t(spark, tables_dir).redirect_hops)))


def resolution_latency_daily(spark, tables_dir):
    """Time that requests took to resolve, per day and outcome."""
    return rd.resolution_latency_daily(_decisions(_t(spark, tables_dir)), _t(spark, tables_dir).redirect_hops)


def unwrap_urls(spark, tables_dir):
    t = _t(spark, tables_dir)
    resolved = _resolved(t).select(F.col("resolved_url").alias("url"))
    pages = t.captures.filter(F.col("kind") == "interstitial")
    hrefs = pg.extract_links(pg.spread(pages)).select(F.col("href").alias("url"))
    urls = resolved.union(hrefs).filter(F.col("url").isNotNull())
    return rd.unwrap_urls(urls)


def interstitial_fallback_resolution(spark, tables_dir):
    t = _t(spark, tables_dir)
    return rd.interstitial_fallback_resolution(_resolved(t), pg.extract_interstitial_target(t.captures))


# ---------------------------------------------------------------------------
# Search


def read_search_requests(spark, tables_dir):
    store = SnapshotStore(spark, store_root(spark, tables_dir, "search"))
    store.write_version("quarantine", se.rejected_requests(_t(spark, tables_dir).search_batches))
    return se.read_search_requests(_t(spark, tables_dir).search_batches)


def with_search_url(spark, tables_dir):
    requests = se.read_search_requests(_t(spark, tables_dir).search_batches).filter("valid")
    return se.with_search_url(requests).select("batch_id", "request_pos", "query_full", "search_url")


def filter_links_by_domain(spark, tables_dir):
    t = _t(spark, tables_dir)
    return se.matching_links(se.with_search_url(se.read_search_requests(t.search_batches).filter("valid")),
                             t.captures)


def attach_search_links(spark, tables_dir):
    t = _t(spark, tables_dir)
    out = se.attach_search_links(se.read_search_requests(t.search_batches), t.captures)
    return out.select("batch_id", "request_pos", "query", "domain", "links")


def search_hit_counts(spark, tables_dir):
    return se.search_hit_counts(attach_search_links(spark, tables_dir))


def search_challenge_report(spark, tables_dir):
    t = _t(spark, tables_dir)
    return se.search_challenge_report(se.read_search_requests(t.search_batches), t.captures)


def search_domain_hit_rate(spark, tables_dir):
    return se.search_domain_hit_rate(attach_search_links(spark, tables_dir))


def batch_search(spark, tables_dir):
    """Responses of every valid request; rejected uploads and requests go to the store's quarantine."""
    t = _t(spark, tables_dir)
    store = SnapshotStore(spark, store_root(spark, tables_dir, "search"))
    store.write_version("quarantine", se.rejected_requests(t.search_batches))
    out = store.write_version("responses", se.batch_search(t.search_batches, t.captures))
    store.write_version("response_docs", se.response_docs(out))
    return out.orderBy("batch_id", "request_pos")


def write_search_responses(spark, tables_dir):
    t = _t(spark, tables_dir)
    store = SnapshotStore(spark, store_root(spark, tables_dir, "search"))
    return store.write_version("response_docs", se.response_docs(se.batch_search(t.search_batches, t.captures)))


# ---------------------------------------------------------------------------
# Archive reports and status


def _archive_window(t: Tables):
    """(start, end, now) of the archive: its first and last day and its last write."""
    files = ar.archive_files(t.archive_docs)
    last = F.unix_micros(F.max("modified_at")).alias("m")  # a timestamp would arrive in the driver's time zone
    r = files.agg(F.min("run_date").alias("a"), F.max("run_date").alias("b"), last).first()
    return r.a, r.b, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=r.m or 0)


def run_status(spark, tables_dir, start=None, end=None, now=None, planned=dt.time(16, 0)):
    t = _t(spark, tables_dir)
    a, b, m = _archive_window(t)
    return rp.run_status(ar.manifest_from_archive(t.archive_docs), start or a, end or b, now or m, planned)


def archive_audit(spark, tables_dir, start=None, end=None, now=None, planned=dt.time(16, 0)):
    """Status of every day for all editions with any file, also those without an index."""
    t = _t(spark, tables_dir)
    a, b, m = _archive_window(t)
    editions = ar.archive_files(t.archive_docs).select("edition").filter("edition is not null")
    return rp.run_status(ar.manifest_from_archive(t.archive_docs), start or a, end or b, now or m, planned, editions)


def collection_gaps(spark, tables_dir, start=None, end=None):
    return rp.collection_gaps(archive_audit(spark, tables_dir, start, end))


def archive_snapshot_consistency(spark, tables_dir):
    t = _t(spark, tables_dir)
    return rp.archive_snapshot_consistency(ar.read_story_index(t.archive_docs), ar.read_snapshots(t.archive_docs),
                                           ar.with_validity(ar.archive_files(t.archive_docs)))


def archive_vs_rebuild_diff(spark, tables_dir):
    t = _t(spark, tables_dir)
    return rp.archive_vs_rebuild_diff(ar.read_snapshots(t.archive_docs), _snapshot(t))


def coverage_cache_orphans(spark, tables_dir):
    t = _t(spark, tables_dir)
    return rp.coverage_cache_orphans(ar.read_coverages(t.archive_docs, with_path=True),
                                     ar.read_story_index(t.archive_docs))


def archive_import(spark, tables_dir, table_name="newsfold_archive"):
    """Flat rows of every loadable archived snapshot, written as a partitioned table."""
    t = _t(spark, tables_dir)
    store = SnapshotStore(spark, store_root(spark, tables_dir, "archive"))
    store.write_version("quarantine", ar.quarantine_archive_docs(t.archive_docs))
    rows = ar.read_snapshots(t.archive_docs)
    path = store.path(f"snapshots/{store.new_write_id()}")
    rows.hint("rebalance", "edition", "run_date").write.partitionBy("edition", "run_date").parquet(path)
    if not spark.catalog.tableExists(table_name):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
        spark.sql(f"CREATE TABLE {table_name} ({columns}) USING parquet PARTITIONED BY (edition, run_date) LOCATION '{path}'")
    else:  # it shows an earlier import
        spark.sql(f"ALTER TABLE {table_name} SET LOCATION '{path}'")
    spark.catalog.recoverPartitions(table_name)
    spark.catalog.refreshTable(table_name)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def quarantine_archive_docs(spark, tables_dir):
    t = _t(spark, tables_dir)
    store = SnapshotStore(spark, store_root(spark, tables_dir, "archive"))
    return store.write_version("quarantine", ar.quarantine_archive_docs(t.archive_docs))


# ---------------------------------------------------------------------------
# Sinks and incremental jobs (they write to the store under the shared folder)


def _store(spark, tables_dir) -> SnapshotStore:
    return SnapshotStore(spark, store_root(spark, tables_dir, "store"))


def write_story_index(spark, tables_dir):
    t = _t(spark, tables_dir)
    index = st.story_index_build(t.captures, t.tab_targets)
    return _store(spark, tables_dir).write_day_docs("index", cov.index_docs(index))


def write_coverages(spark, tables_dir):
    """Documents of every listed story with coverage; only stories that the store lacks are written."""
    story = ["edition", "run_date", "story_id"]
    store = _store(spark, tables_dir)
    rows = coverage_build(spark, tables_dir)
    store.append_coverage(daily.coverage_documents(rows).join(store.saved_coverage_keys(), story, "left_anti"))
    return store.read_coverage().join(rows.select(*story), story, "left_semi").select(*story, "doc")


def write_snapshot(spark, tables_dir):
    t = _t(spark, tables_dir)
    index = st.story_index_build(t.captures, t.tab_targets)
    days = index.select("edition", "run_date").distinct()
    docs = cov.assemble_snapshot(_snapshot(t))
    return _store(spark, tables_dir).write_day_docs("snapshot", docs, days)


def _capture_days(t: Tables):
    r = t.captures.agg(F.max("run_date").alias("d")).first()
    return r.d


def refresh_snapshots(spark, tables_dir, dates=None, today=None, force=False):
    t = _t(spark, tables_dir)
    if dates is None:
        dates = [r.run_date for r in t.captures.select("run_date").distinct().collect()]
    today = today or _capture_days(t)
    return daily.refresh_snapshots(spark, t, _store(spark, tables_dir), dates, today, force)


def force_rebuild_day(spark, tables_dir, run_date=None, edition=None, allow_past=False, today=None):
    t = _t(spark, tables_dir)
    last = _capture_days(t)
    return daily.force_rebuild_day(t, _store(spark, tables_dir), run_date or last, today or last, edition,
                                   allow_past)


def resume_interrupted_days(spark, tables_dir):
    """The daily job, then coverage from later days for stories that it could not collect in full."""
    store = _store(spark, tables_dir)
    return daily.resume_interrupted_days(store, daily.run_daily(_t(spark, tables_dir), store))


# ---------------------------------------------------------------------------
# Headlines


def article_headlines(spark, tables_dir):
    """Every wording of every article's headline, with the first and last page that showed it."""
    t = _t(spark, tables_dir)
    return hl.article_headlines(t.captures, _resolved(t))


def daily_headlines(spark, tables_dir):
    """The day's stories to read: section, place, headline, and how many publishers and articles cover them."""
    t = _t(spark, tables_dir)
    index = written(_index(t), "story-index")
    snapshot = cov.daily_snapshot_build(t.captures, t.tab_targets, _resolved(t), t.excluded_stories, index=index)
    return hl.daily_headlines(t.captures, pg.extract_sections(t.captures, t.tab_targets), index, snapshot)


def search_headlines(spark, tables_dir, k=10):
    """The ``k`` collected articles that answer each uploaded search request best."""
    requests = se.read_search_requests(_t(spark, tables_dir).search_batches)
    return hl.search_headlines(requests, article_headlines(spark, tables_dir), k)


def stream_capture_counts(spark, tables_dir, max_files=None):
    root = store_root(spark, tables_dir, "stream_capture_counts")
    return streams.stream_capture_counts(spark, tables_dir, root, max_files=max_files)


def stream_resolutions(spark, tables_dir, max_files=None):
    t = _t(spark, tables_dir)
    root = store_root(spark, tables_dir, "stream_resolutions")
    return streams.stream_resolutions(spark, tables_dir, root, t.tolerated_links, max_files=max_files)


def stream_snapshots(spark, tables_dir, max_files=None):
    root = store_root(spark, tables_dir, "stream_snapshots")
    return streams.stream_snapshots(spark, tables_dir, root, _t(spark, tables_dir), max_files=max_files)


__all__ = [name for name in dir() if not name.startswith("_")]
