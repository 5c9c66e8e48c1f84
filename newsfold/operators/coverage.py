"""Coverage groups of story pages and the daily snapshot.

The snapshot is flat rows (edition, day, section, story, group, link) with
positions carrying order; it is nested into one JSON document per day only
at the sink (``assemble_snapshot``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsfold.functions.columns import story_id as story_id_of
from newsfold.functions.columns import usable
from newsfold.operators.common import last_wins_by_key
from newsfold.operators.pages import coverage_candidates, usable_pages
from newsfold.operators.stories import apply_exclusions, first_listing_per_id, story_index_build

SNAPSHOT_COLUMNS = ["edition", "run_date", "section_pos", "section", "story_pos", "story_url", "story_id",
                    "group_pos", "group_title", "link_pos", "article_url", "status"]


def distinct_group_links(candidates: DataFrame) -> DataFrame:
    """Final groups of each story page: distinct links per candidate, repeated titles last-wins.

    One pass of window functions over the rows of each page: they are
    brought together once (hash by capture_id) and every window partitions
    by capture_id first, so Spark reuses that partitioning and the parse
    stage feeding this operator runs once.
    """
    page_cols = ["capture_id", "edition", "run_date", "story_url"]
    rows = last_wins_by_key(candidates.repartition("capture_id"), ["capture_id", "group_title"], "cand_pos",
                            "first_cand")
    is_link = F.col("href").isNotNull() & (F.col("href") != "")
    first_seen = F.row_number().over(Window.partitionBy("capture_id", "cand_pos", "href").orderBy("occ_pos")) == 1
    rows = rows.withColumn("_link", is_link & first_seen)
    group = Window.partitionBy("capture_id", "cand_pos")
    rows = rows.withColumn("_links", F.sum(F.col("_link").cast("int")).over(group)).withColumn(
        "_first_row", F.row_number().over(group.orderBy(F.col("_link").desc(), "occ_pos")) == 1
    )
    kept = rows.filter(F.col("_link") | ((F.col("_links") == 0) & F.col("_first_row")))
    link_pos = F.when(
        F.col("_link"),
        (F.row_number().over(Window.partitionBy("capture_id", "cand_pos", "_link").orderBy("occ_pos")) - 1),
    ).cast("long")
    group_pos = (F.dense_rank().over(Window.partitionBy("capture_id").orderBy("first_cand")) - 1).cast("long")
    return kept.select(
        *page_cols,
        group_pos.alias("group_pos"),
        "group_title",
        link_pos.alias("link_pos"),
        F.when(F.col("_link"), F.col("href")).alias("link_url"),
    )


def attach_resolved_urls(group_links: DataFrame, resolved: DataFrame) -> DataFrame:
    """Replace each wrapper link by its resolved URL; every input row is kept once.

    The join is on (run_date, link_url). A very popular wrapper makes that
    key hot on the link side only (the resolution side has one row per key);
    adaptive execution splits such a partition (skew join).
    """
    res = resolved.select(
        "run_date", F.col("wrapper_url").alias("link_url"), "resolved_url", F.col("status").alias("_rstatus")
    )
    joined = group_links.join(res, ["run_date", "link_url"], "left")
    status = (
        F.when(F.col("link_url").isNull(), F.lit(None))
        .when(F.col("_rstatus") == "resolved", "ok")
        .when(F.col("_rstatus") == "tolerated", "tolerated")
        .otherwise("unresolved")
    )
    article = F.when(F.col("_rstatus").isin("resolved", "tolerated"), F.col("resolved_url"))
    return joined.withColumn("article_url", article).withColumn("status", status).drop("resolved_url", "_rstatus")


def story_pages(captures: DataFrame) -> DataFrame:
    """(edition, run_date, story_id, capture_id): the page of each story id on each day.

    The newest usable story capture whose URL has that id. It is chosen on
    light columns with an aggregate (combined map-side), so page HTML is
    not shuffled to make the choice.
    """
    rows = captures.filter(F.col("kind") == "story").select(
        "edition", "run_date", "capture_id", "fetched_at",
        story_id_of(F.col("url")).alias("story_id"),
        usable(F.col("html"), F.col("final_url")).alias("_usable"),
    )
    return rows.filter("_usable").groupBy("edition", "run_date", "story_id").agg(
        F.max_by("capture_id", F.struct("fetched_at", "capture_id")).alias("capture_id")
    )


def resolved_coverage(pages: DataFrame, resolved: DataFrame) -> DataFrame:
    """Deduplicated, resolved coverage rows of the given story pages, keyed by capture_id."""
    cands = coverage_candidates(
        pages.withColumnRenamed("url", "story_url"), ["capture_id", "edition", "run_date", "story_url"]
    )
    return attach_resolved_urls(distinct_group_links(cands), resolved)


def _coverage_for(items: DataFrame, page_ids: DataFrame, pages: DataFrame, resolved: DataFrame) -> DataFrame:
    """Coverage rows for work items (edition, run_date, story_id, story_url, excluded).

    Excluded stories get one row with empty coverage, stories without a
    page one 'missing_coverage' row; others one row per (group, link).
    ``pages`` are parsed once where they are read, independently of the
    items; only their links are joined to the items, by the capture_id that
    ``page_ids`` gives for each story.
    """
    with_page = items.join(page_ids, ["edition", "run_date", "story_id"], "left")
    cov = resolved_coverage(pages, resolved).select(
        "capture_id", "group_pos", "group_title", "link_pos", "link_url", "article_url", F.col("status").alias("_ls")
    )
    attach = with_page.join(
        cov, (with_page["capture_id"] == cov["capture_id"]) & ~with_page["excluded"], "left"
    ).drop(cov["capture_id"])
    status = (
        F.when(F.col("excluded"), "excluded")
        .when(F.col("capture_id").isNull(), "missing_coverage")
        .otherwise(F.coalesce(F.col("_ls"), F.lit("ok")))
    )
    return attach.withColumn("status", status).drop("_ls")


def daily_snapshot_build(captures: DataFrame, tab_targets: DataFrame, resolved: DataFrame,
                         excluded_stories: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Whole daily job as flat rows: sections, stories, groups and resolved publisher URLs."""
    if index is None:
        index = story_index_build(captures, tab_targets)
    listed = apply_exclusions(index.filter(F.col("story_url").isNotNull()), excluded_stories)
    rows = _coverage_for(listed, story_pages(captures), usable_pages(captures, "story"), resolved)
    return rows.select(*SNAPSHOT_COLUMNS)


def coverage_build(index: DataFrame, captures: DataFrame, resolved: DataFrame, excluded_stories: DataFrame,
                   saved: DataFrame | None = None) -> DataFrame:
    """Resolved coverage for every listed story id without saved coverage, once per id."""
    firsts = first_listing_per_id(index)
    page_ids, pages = story_pages(captures), usable_pages(captures, "story")
    if saved is not None:
        firsts = firsts.join(saved, ["edition", "run_date", "story_id"], "left_anti")
        page_ids = page_ids.join(saved, ["edition", "run_date", "story_id"], "left_anti")
        pages = pages.join(page_ids.select("capture_id"), "capture_id", "left_semi")
    items = apply_exclusions(firsts, excluded_stories)
    rows = _coverage_for(items, page_ids, pages, resolved)
    return rows.select(
        "edition", "run_date", "story_id", "story_url", "group_pos", "group_title", "link_pos",
        F.col("link_url").alias("wrapper_url"), "article_url", "status",
    )


def snapshot_from_coverage(index: DataFrame, coverage: DataFrame) -> DataFrame:
    """Snapshot rows from index rows and per-id coverage rows (as coverage_build returns)."""
    listed = index.filter(F.col("story_url").isNotNull()).select(
        "edition", "run_date", "section_pos", "section", "story_pos", "story_url", "story_id"
    )
    cov = coverage.select(
        "edition", "run_date", "story_id", "group_pos", "group_title", "link_pos", "article_url", "status"
    )
    return listed.join(cov, ["edition", "run_date", "story_id"], "left").select(
        *[c if c != "status" else F.coalesce("status", F.lit("missing_coverage")).alias("status")
          for c in SNAPSHOT_COLUMNS]
    )


# ---------------------------------------------------------------------------
# Nesting for the JSON sinks


def resumed_coverage(snapshot: DataFrame) -> DataFrame:
    """``snapshot`` with stories whose collection broke off covered as on the next day that has them whole.

    A listing broke off if it has no coverage or an unresolved link. It takes all
    coverage of the story's first complete listing on a later day of the
    edition, and ``source_day`` says which; what it has stays if there is none.
    """
    listing = ["edition", "run_date", "section_pos", "story_pos"]
    taken = ["group_pos", "group_title", "link_pos", "article_url", "status"]
    broken = F.coalesce(F.bool_or(F.col("status").isin("missing_coverage", "unresolved")), F.lit(False))
    excluded = F.coalesce(F.bool_or(F.col("status") == "excluded"), F.lit(False))
    listings = snapshot.groupBy(*listing, "section", "story_url", "story_id").agg(broken.alias("_broken"), excluded.alias("_excluded"))
    whole = F.min(F.when(~F.col("_broken") & ~F.col("_excluded"), F.struct("run_date", "section_pos", "story_pos")))
    days = listings.groupBy("edition", "story_id", "run_date").agg(whole.alias("_whole"))
    later = Window.partitionBy("edition", "story_id").orderBy("run_date").rowsBetween(1, Window.unboundedFollowing)
    days = days.withColumn("_source", F.first("_whole", ignorenulls=True).over(later)).filter("_source is not null")

    resumed = listings.filter("_broken").join(days, ["edition", "story_id", "run_date"])
    place = {f"_{name}": F.col(f"_source.{name}") for name in listing[1:]}
    resumed = resumed.withColumns(place).select(*listing, "section", "story_url", "story_id", *place)
    coverage = snapshot.select("edition", *[F.col(name).alias(f"_{name}") for name in listing[1:]], *taken)
    replaced = resumed.join(coverage, ["edition", *place]).select(*SNAPSHOT_COLUMNS, F.col("_run_date").alias("source_day"))
    kept = snapshot.join(resumed.select(*listing), listing, "left_anti")
    return kept.select(*SNAPSHOT_COLUMNS, F.col("run_date").alias("source_day")).unionByName(replaced)


def _ordered_object(entries, pos: str, key: str, value: str):
    """JSON-ready ordered map from an array of structs sorted by ``pos``."""
    ordered = F.array_sort(entries, lambda a, b: F.when(a[pos] < b[pos], -1).when(a[pos] > b[pos], 1).otherwise(0))
    return F.map_from_entries(F.transform(ordered, lambda e: F.struct(e[key].alias("key"), e[value].alias("value"))))


def _sorted_values(entries, pos: str, value: str):
    ordered = F.array_sort(entries, lambda a, b: F.when(a[pos] < b[pos], -1).when(a[pos] > b[pos], 1).otherwise(0))
    return F.transform(ordered, lambda e: e[value])


def coverage_docs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: ordered {group title: [article URL, ...]} (empty map when no groups).

    Returns ``articles`` as a map column, null when every row is
    'missing_coverage'.
    """
    links = rows.groupBy(*keys, "group_pos", "group_title").agg(
        F.collect_list(F.when(F.col("article_url").isNotNull(),
                              F.struct("link_pos", "article_url"))).alias("_links"),
        F.max(F.col("status") == "missing_coverage").alias("_missing"),
    )
    groups = links.select(
        *keys, "group_pos", "group_title", "_missing",
        _sorted_values(F.col("_links"), "link_pos", "article_url").alias("_urls"),
    )
    per = groups.groupBy(*keys).agg(
        F.collect_list(F.when(F.col("group_pos").isNotNull(),
                              F.struct("group_pos", "group_title", "_urls"))).alias("_groups"),
        F.bool_and("_missing").alias("_missing"),
    )
    return per.select(
        *keys,
        F.when(~F.col("_missing"), _ordered_object(F.col("_groups"), "group_pos", "group_title", "_urls"))
        .alias("articles"),
    )


def assemble_snapshot(snapshot_rows: DataFrame, strict: bool = False) -> DataFrame:
    """One JSON document per (edition, run_date): section → [{url, articles}] in index order.

    With ``strict`` the job fails on a listed story without coverage.
    """
    if strict:
        missing = F.col("story_url").isNotNull() & F.coalesce(F.col("status") == "missing_coverage", F.lit(False))
        message = F.concat(F.lit("no coverage of "), F.col("story_url"))
        snapshot_rows = snapshot_rows.filter(F.when(missing, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    story_keys = ["edition", "run_date", "section_pos", "section", "story_pos", "story_url"]
    stories = coverage_docs(snapshot_rows, story_keys)
    sections = stories.groupBy("edition", "run_date", "section_pos", "section").agg(
        F.collect_list(F.struct("story_pos", F.struct(F.col("story_url").alias("url"), "articles").alias("s")))
        .alias("_stories")
    ).select(
        "edition", "run_date", "section_pos", "section",
        _sorted_values(F.col("_stories"), "story_pos", "s").alias("_list"),
    )
    days = sections.groupBy("edition", "run_date").agg(
        F.collect_list(F.struct("section_pos", "section", "_list")).alias("_sections")
    )
    doc = _ordered_object(F.col("_sections"), "section_pos", "section", "_list")
    return days.select("edition", "run_date", F.to_json(doc, {"ignoreNullFields": "false"}).alias("doc"))


def index_docs(index: DataFrame) -> DataFrame:
    """One JSON index document per (edition, run_date): section → [story URL, ...]."""
    sections = index.groupBy("edition", "run_date", "section_pos", "section").agg(
        F.collect_list(F.when(F.col("story_url").isNotNull(), F.struct("story_pos", "story_url"))).alias("_s")
    ).select("edition", "run_date", "section_pos", "section",
             _sorted_values(F.col("_s"), "story_pos", "story_url").alias("_urls"))
    days = sections.groupBy("edition", "run_date").agg(
        F.collect_list(F.struct("section_pos", "section", "_urls")).alias("_sections")
    )
    return days.select(
        "edition", "run_date",
        F.to_json(_ordered_object(F.col("_sections"), "section_pos", "section", "_urls")).alias("doc"),
    )
