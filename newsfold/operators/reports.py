"""Reports over snapshots, the archive and collection status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsfold.functions.columns import http_scheme, is_consent, url_host, usable
from newsfold.functions.columns import story_id as story_id_of
from newsfold.operators.common import top_k

# ---------------------------------------------------------------------------
# Collection status


def _date_range(spark, start: dt.date, end: dt.date) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("run_date")
    )


def run_status(manifest: DataFrame, start: dt.date, end: dt.date, now: dt.datetime,
               planned: dt.time = dt.time(16, 0), editions: DataFrame | None = None) -> DataFrame:
    """Status per edition and date: 'not_yet' (no index), 'error' (index only), 'ok' (both).

    ``editions(edition)`` adds editions that the manifest lacks.

    ``due`` marks today when it is not 'ok' and the UTC time is at or after ``planned``.
    """
    spark = manifest.sparkSession
    listed = manifest.select("edition")
    editions = (listed if editions is None else listed.union(editions.select("edition"))).distinct()
    grid = editions.crossJoin(_date_range(spark, start, end))
    present = manifest.groupBy("edition", "run_date").agg(
        F.bool_or(F.col("artifact") == "index").alias("_index"),
        F.bool_or(F.col("artifact") == "snapshot").alias("_snapshot"),
    )
    rows = grid.join(present, ["edition", "run_date"], "left")
    status = (
        F.when(~F.coalesce("_index", F.lit(False)), "not_yet")
        .when(~F.coalesce("_snapshot", F.lit(False)), "error")
        .otherwise("ok")
    )
    now_utc = now.astimezone(dt.timezone.utc) if now.tzinfo else now
    today = now_utc.date()
    after_planned = now_utc.time() >= planned
    due = (F.col("run_date") == F.lit(today)) & (status != "ok") & F.lit(after_planned)
    return rows.select("edition", "run_date", status.alias("status"), due.alias("due"))


def collection_gaps(status: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days whose status is not 'ok'."""
    bad = status.filter(F.col("status") != "ok")
    w = Window.partitionBy("edition").orderBy("run_date")
    grouped = bad.withColumn("_grp", F.date_sub(F.col("run_date"), F.row_number().over(w).cast("int")))
    return grouped.groupBy("edition", "_grp").agg(
        F.min("run_date").alias("first_day"),
        F.max("run_date").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.bool_and(F.col("status") == "not_yet").alias("_nv"),
        F.bool_and(F.col("status") == "error").alias("_er"),
    ).select(
        "edition", "first_day", "last_day", "days",
        F.when(F.col("_nv"), "not_yet").when(F.col("_er"), "error").otherwise("mixed").alias("kind"),
    )


# ---------------------------------------------------------------------------
# Snapshot analytics


def group_link_counts(attached: DataFrame) -> DataFrame:
    return attached.groupBy("capture_id", "group_pos", "group_title").agg(
        F.count("link_url").alias("links"),
        F.count_if(F.col("status") == "ok").alias("resolved"),
        F.count_if(F.col("status") == "tolerated").alias("tolerated"),
        F.count_if(F.col("status") == "unresolved").alias("unresolved"),
        F.count_distinct("article_url").alias("distinct_articles"),
    )


def daily_coverage_summary(snapshot: DataFrame) -> DataFrame:
    links = F.count("link_pos")
    return snapshot.groupBy("edition", "run_date").agg(
        F.count_distinct("section").alias("sections"),
        F.count_distinct("section", "story_pos").alias("stories"),
        F.count_distinct("story_id").alias("story_ids"),
        F.count_distinct(F.when(F.col("group_pos").isNotNull(), F.struct("story_id", "group_pos"))).alias("groups"),
        links.alias("links"),
        (F.count_if((F.col("status") == "ok") & F.col("link_pos").isNotNull()) / F.when(links > 0, links)).alias("resolved_share"),
        F.count_distinct(F.when(F.col("status") == "missing_coverage", F.col("story_id"))).alias("missing"),
    )


def _publisher_rows(snapshot: DataFrame) -> DataFrame:
    rows = snapshot.filter(F.col("article_url").isNotNull() & http_scheme(F.col("article_url")))
    return rows.withColumn("host", url_host(F.col("article_url"), strip_www=True))


def publisher_share_by_section(snapshot: DataFrame) -> DataFrame:
    rows = _publisher_rows(snapshot)
    per = rows.groupBy("edition", "section", "host").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_distinct("run_date", "story_id").alias("stories"),
    )
    total = F.sum("articles").over(Window.partitionBy("edition", "section"))
    return per.withColumn("share", F.col("articles") / total)


def top_publishers_by_section(shares: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("stories").desc(), F.col("articles").desc(), F.col("host").asc()]
    return top_k(shares, ["edition", "section"], "stories", order, k).select(
        "edition", "section", "rank", "host", "stories", "articles"
    )


def coverage_diff_daily(snapshot: DataFrame) -> DataFrame:
    """Articles a story gained and lost since the previous day it had coverage.

    Each (story, day, article) row is compared with the same story's
    previous day through a join on the article, never by pairing sets.
    """
    arts = snapshot.filter(F.col("article_url").isNotNull()).select(
        "edition", "story_id", "run_date", "article_url"
    ).distinct()
    days = arts.select("edition", "story_id", "run_date").distinct()
    w = Window.partitionBy("edition", "story_id").orderBy("run_date")
    days = days.withColumn("prev_day", F.lag("run_date").over(w))
    cur = arts.join(days, ["edition", "story_id", "run_date"])
    prev = arts.select("edition", "story_id", F.col("run_date").alias("prev_day"), "article_url",
                       F.lit(True).alias("_in_prev"))
    both = cur.join(prev, ["edition", "story_id", "prev_day", "article_url"], "left")
    per = both.groupBy("edition", "story_id", "run_date", "prev_day").agg(
        F.count(F.lit(1)).alias("_size"),
        F.count_if(F.col("_in_prev").isNotNull()).alias("kept"),
    )
    prev_size = arts.groupBy("edition", "story_id", F.col("run_date").alias("prev_day")).agg(
        F.count(F.lit(1)).alias("_prev_size")
    )
    out = per.join(prev_size, ["edition", "story_id", "prev_day"], "left")
    has_prev = F.col("prev_day").isNotNull()
    return out.select(
        "edition", "story_id", "run_date", "prev_day",
        (F.col("_size") - F.col("kept")).alias("added"),
        F.when(has_prev, F.col("_prev_size") - F.col("kept")).otherwise(F.lit(0)).cast("long").alias("removed"),
        F.when(has_prev, F.col("kept")).otherwise(F.lit(0)).cast("long").alias("kept"),
    )


def approx_distinct_articles_daily(snapshot: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimates of distinct articles and hosts per edition and day.

    Uses the mergeable HLL sketches of Apache DataSketches: small sets are
    held as exact hash lists, so counts below a few hundred come out exact,
    and at ``lg_config_k=14`` the relative standard error of larger counts
    is about 0.8%. Daily sketches can be unioned into longer periods with
    ``hll_union_agg`` without rereading rows.
    """
    rows = snapshot.filter(F.col("article_url").isNotNull()).withColumn(
        "host", F.when(http_scheme(F.col("article_url")), url_host(F.col("article_url"), strip_www=True))
    )
    return rows.groupBy("edition", "run_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("article_url", lg_config_k)).cast("double").alias("articles"),
        F.hll_sketch_estimate(F.hll_sketch_agg("host", lg_config_k)).cast("double").alias("hosts"),
    )


def story_article_overlap(snapshot: DataFrame, max_df: int = 50, min_shared: int = 2) -> DataFrame:
    """Pairs of stories on one day sharing at least ``min_shared`` publisher articles.

    Articles listed by more than ``max_df`` stories that day (stop articles,
    such as a live-updates page) are dropped first, using per-article counts
    from a map-side combined aggregate; that bounds the pairs any article can
    emit to max_df * (max_df - 1) / 2. Pairs are then counted by a self-join
    on (day, article).
    """
    arts = snapshot.filter((F.col("status") == "ok") & F.col("article_url").isNotNull()).select(
        "edition", "run_date", "story_id", "article_url"
    ).distinct()
    day_article = ["edition", "run_date", "article_url"]
    kept_articles = arts.groupBy(*day_article).agg(F.count(F.lit(1)).alias("_df")).filter(
        F.col("_df") <= max_df
    )
    kept = arts.join(kept_articles.select(*day_article), day_article, "left_semi")
    sizes = kept.groupBy("edition", "run_date", "story_id").agg(F.count(F.lit(1)).alias("_n"))
    a = kept.withColumnRenamed("story_id", "story_a")
    b = kept.withColumnRenamed("story_id", "story_b")
    pairs = a.join(b, day_article).filter(F.col("story_a") < F.col("story_b"))
    shared = pairs.groupBy("edition", "run_date", "story_a", "story_b").agg(F.count(F.lit(1)).alias("shared"))
    shared = shared.filter(F.col("shared") >= min_shared)
    sa = sizes.select("edition", "run_date", F.col("story_id").alias("story_a"), F.col("_n").alias("_na"))
    sb = sizes.select("edition", "run_date", F.col("story_id").alias("story_b"), F.col("_n").alias("_nb"))
    out = shared.join(sa, ["edition", "run_date", "story_a"]).join(sb, ["edition", "run_date", "story_b"])
    return out.select(
        "edition", "run_date", "story_a", "story_b", "shared",
        (F.col("shared") / (F.col("_na") + F.col("_nb") - F.col("shared"))).alias("jaccard"),
    )


def article_reuse_across_stories(snapshot: DataFrame) -> DataFrame:
    rows = snapshot.filter(F.col("article_url").isNotNull())
    return rows.groupBy("run_date", "article_url").agg(
        F.count_distinct("edition", "story_id").alias("stories"),
        F.count_distinct("edition").alias("editions"),
        F.count_distinct("edition", "story_id", "group_pos").alias("groups"),
    )


def missing_coverage_report(index: DataFrame, captures: DataFrame, excluded: DataFrame) -> DataFrame:
    """Why listed, non-excluded stories have no usable page on a day."""
    ids = excluded.filter(~F.col("excluded")).select("edition", "run_date", "story_id").distinct()
    caps = captures.filter(F.col("kind") == "story").select(
        "edition", "run_date", story_id_of(F.col("url")).alias("story_id"),
        usable(F.col("html"), F.col("final_url")).alias("_u"),
        is_consent(F.col("html")).alias("_c"),
        F.col("html").isNull().alias("_f"),
    )
    per = caps.join(ids, ["edition", "run_date", "story_id"], "left_semi").groupBy(
        "edition", "run_date", "story_id"
    ).agg(
        F.count(F.lit(1)).alias("captures"),
        F.bool_or("_u").alias("_any_u"),
        F.bool_or("_c").alias("_any_c"),
        F.bool_and("_f").alias("_all_f"),
    )
    rows = ids.join(per, ["edition", "run_date", "story_id"], "left").filter(
        ~F.coalesce("_any_u", F.lit(False))
    )
    reason = (
        F.when(F.col("captures").isNull(), "not_captured")
        .when(F.col("_all_f"), "failed")
        .when(F.col("_any_c"), "consent")
        .otherwise("blocked")
    )
    return rows.select(
        "edition", "run_date", "story_id", F.coalesce("captures", F.lit(0)).cast("long").alias("captures"),
        reason.alias("reason"),
    )


def group_title_frequencies(groups: DataFrame) -> DataFrame:
    return groups.filter(F.col("group_pos").isNotNull()).groupBy("edition", "group_title").agg(
        F.count_distinct("capture_id").alias("pages"),
        F.count_distinct("run_date").alias("days"),
        F.count("link_url").alias("links"),
    )


def coverage_group_outages(snapshot: DataFrame) -> DataFrame:
    """Periods in which a kind of coverage group was on no story of an edition, counted in collected days.

    A title's days are numbered among the edition's collected ones, so an
    outage is a jump in these numbers, and days without a collection neither
    break nor lengthen it.
    """
    rows = snapshot.filter(F.col("article_url").isNotNull()).select("edition", "group_title", "run_date").distinct()
    numbered = F.row_number().over(Window.partitionBy("edition").orderBy("run_date"))
    days = rows.select("edition", "run_date").distinct().withColumn("_no", numbered)
    last = days.groupBy("edition").agg(F.max("_no").alias("_end"))
    title = Window.partitionBy("edition", "group_title")
    present = rows.join(days, ["edition", "run_date"]).join(last, "edition").select(
        "edition", "group_title", "_no", "_end", F.lead("_no").over(title.orderBy("_no")).alias("_next"),
        F.count(F.lit(1)).over(title).alias("days_present"),
    )
    gaps = present.select("*", (F.col("_no") + 1).alias("_a"), (F.coalesce("_next", F.col("_end") + 1) - 1).alias("_b")).filter("_b >= _a")
    day = lambda no, name: days.select("edition", F.col("_no").alias(no), F.col("run_date").alias(name))
    return gaps.join(day("_a", "first_day"), ["edition", "_a"]).join(day("_b", "last_day"), ["edition", "_b"]).select(
        "edition", "group_title", "first_day", "last_day", (F.col("_b") - F.col("_a") + 1).cast("long").alias("days"),
        F.col("_next").isNull().alias("ongoing"), "days_present",
    )


def day_faults(index: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Everything that a day lacks: sections without a valid page, stories without coverage, links without a target."""
    none = F.lit(None).cast("string")
    sections = index.filter(F.col("section_state").isin("invalid_url", "missing_page")).select(
        "edition", "run_date", F.col("section_state").alias("fault"), "section_pos", "section", none.alias("story_id"), none.alias("group_title"),
        F.lit(None).cast("long").alias("link_pos"), F.col("section_url").alias("url"),
    ).distinct()
    stories = snapshot.filter(F.col("status").isin("missing_coverage", "unresolved")).select(
        "edition", "run_date", F.col("status").alias("fault"), "section_pos", "section", "story_id", "group_title", "link_pos", F.col("story_url").alias("url")
    )
    return sections.unionByName(stories)


def day_completeness(index: DataFrame, faults: DataFrame) -> DataFrame:
    """Per day of the index, how many sections, stories and links are at fault; ``published`` if none is."""
    sections = F.count_distinct(F.when(F.col("fault").isin("invalid_url", "missing_page"), F.col("section_pos")))
    found = faults.groupBy("edition", "run_date").agg(
        sections.alias("bad_sections"), F.count_distinct(F.when(F.col("fault") == "missing_coverage", F.col("story_id"))).alias("missing_stories"),
        F.count_if(F.col("fault") == "unresolved").alias("unresolved_links"), F.count(F.lit(1)).alias("_faults"),
    )
    days = index.select("edition", "run_date").distinct().join(found, ["edition", "run_date"], "left")
    return days.select(
        "edition", "run_date", _zero("bad_sections"), _zero("missing_stories"), _zero("unresolved_links"), F.col("_faults").isNull().alias("published")
    )


# ---------------------------------------------------------------------------
# Archive checks


def _zero(name: str):
    return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)


def archive_snapshot_consistency(index: DataFrame, snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Stories of index and snapshot compared, for days with a valid file of each in ``files``; files can be empty."""
    idx = index.filter(F.col("story_url").isNotNull()).select("edition", "run_date", "section", "story_url").distinct()
    snap = snapshots.select("edition", "run_date", "section", "story_url").distinct()
    kinds = files.filter("valid").groupBy("edition", "run_date").agg(F.collect_set("file_type").alias("_kinds"))
    days = kinds.filter(F.array_contains("_kinds", "index") & F.array_contains("_kinds", "snapshot")).drop("_kinds")
    keys = ["edition", "run_date", "section", "story_url"]
    full = idx.withColumn("_i", F.lit(True)).join(snap.withColumn("_s", F.lit(True)), keys, "full")
    counts = full.groupBy("edition", "run_date").agg(
        F.count_if(F.col("_i").isNotNull()).alias("index_stories"),
        F.count_if(F.col("_s").isNotNull()).alias("snapshot_stories"),
        F.count_if(F.col("_i").isNotNull() & F.col("_s").isNull()).alias("missing"),
        F.count_if(F.col("_s").isNotNull() & F.col("_i").isNull()).alias("extra"),
    )
    empty = index.groupBy("edition", "run_date", "section").agg(F.count("story_url").alias("_n")).groupBy(
        "edition", "run_date"
    ).agg(F.count_if(F.col("_n") == 0).alias("empty_sections"))
    out = days.join(counts, ["edition", "run_date"], "left").join(empty, ["edition", "run_date"], "left")
    return out.select(
        "edition", "run_date", _zero("index_stories"), _zero("snapshot_stories"), _zero("missing"), _zero("extra"),
        _zero("empty_sections"),
        ((F.coalesce("missing", F.lit(0)) == 0) & (F.coalesce("extra", F.lit(0)) == 0)).alias("consistent"),
    )


def archive_vs_rebuild_diff(archived: DataFrame, rebuilt: DataFrame) -> DataFrame:
    days = archived.select("edition", "run_date").distinct().join(
        rebuilt.select("edition", "run_date").distinct(), ["edition", "run_date"]
    )
    cols = ["edition", "run_date", "section", "story_url", "group_title", "article_url"]
    a = archived.filter(F.col("article_url").isNotNull()).select(*cols).distinct().withColumn("_a", F.lit(True))
    r = rebuilt.filter(F.col("article_url").isNotNull()).select(*cols).distinct().withColumn("_r", F.lit(True))
    full = a.join(r, cols, "full").join(days, ["edition", "run_date"], "left_semi")
    counts = full.groupBy("edition", "run_date").agg(
        F.count_if(F.col("_a").isNotNull()).alias("archived"),
        F.count_if(F.col("_r").isNotNull()).alias("rebuilt"),
        F.count_if(F.col("_a").isNotNull() & F.col("_r").isNotNull()).alias("common"),
    )
    skeys = ["edition", "run_date", "section", "story_url"]
    sa = archived.select(*skeys).distinct().withColumn("_a", F.lit(True))
    sr = rebuilt.select(*skeys).distinct().withColumn("_r", F.lit(True))
    same = sa.join(sr, skeys, "full").groupBy("edition", "run_date").agg(
        F.bool_and(F.col("_a").isNotNull() & F.col("_r").isNotNull()).alias("same_stories")
    )
    out = days.join(counts, ["edition", "run_date"], "left").join(same, ["edition", "run_date"], "left")
    return out.select("edition", "run_date", _zero("archived"), _zero("rebuilt"), _zero("common"), "same_stories")


def coverage_cache_orphans(coverages: DataFrame, index: DataFrame) -> DataFrame:
    cached = coverages.groupBy("edition", "story_id").agg(F.count_distinct("path").alias("files"))
    listed = index.filter(F.col("story_url").isNotNull()).select(
        "edition", story_id_of(F.col("story_url")).alias("story_id")
    ).distinct()
    return cached.join(listed, ["edition", "story_id"], "left_anti")


def publisher_lead_time(index: DataFrame, snapshot: DataFrame) -> DataFrame:
    """How soon each publisher's articles join a story's coverage after the story is first listed.

    Per (edition, story_id): the first day it is listed (index) and, per
    publisher host, the first day one of that host's articles is in its
    coverage (snapshot). One row per (edition, host): stories covered, and
    the mean and largest lead in days.
    """
    first_listed = index.filter(F.col("story_url").isNotNull()).groupBy("edition", "story_id").agg(
        F.min("run_date").alias("_listed")
    )
    hosts = _publisher_rows(snapshot).groupBy("edition", "story_id", "host").agg(
        F.min("run_date").alias("_covered")
    )
    lead = hosts.join(first_listed, ["edition", "story_id"]).withColumn(
        "_lead", F.datediff("_covered", "_listed")
    )
    return lead.groupBy("edition", "host").agg(
        F.count(F.lit(1)).alias("stories"),
        F.avg("_lead").alias("avg_lead_days"),
        F.max("_lead").cast("long").alias("max_lead_days"),
    )
