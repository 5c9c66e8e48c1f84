"""The daily story index: sections, their story links, story ids and exclusions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsfold.functions.columns import story_id as story_id_of
from newsfold.functions.columns import utc_date
from newsfold.functions.json_text import is_json, opens_with
from newsfold.operators.common import dense_pos
from newsfold.operators.pages import extract_links, extract_sections, latest_pages, of_pages, usable_pages
from newsfold.sources.archive import archive_files

TOPIC_PREFIX = "https://news.example/topics/"
STORY_PREFIX = "https://news.example/stories/"


def validate_section_urls(sections: DataFrame, prefix: str = TOPIC_PREFIX, strict: bool = False) -> DataFrame:
    """Flag section URLs that are not topic pages; with ``strict`` the job fails on any."""
    valid = F.coalesce(F.col("section_url").startswith(prefix), F.lit(False))
    out = sections.select("edition", "run_date", "section", "section_url", valid.alias("valid"))
    if strict:
        message = F.concat(F.lit("section URL outside "), F.lit(prefix), F.lit(": "),
                           F.coalesce(F.col("section_url"), F.lit("null")))
        out = out.filter(F.when(F.col("valid"), F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    return out


def section_pages(captures: DataFrame, sections: DataFrame) -> DataFrame:
    """(edition, run_date, section, capture_id): each section's latest usable page."""
    pages = latest_pages(captures, "section").select("edition", "run_date", "url", "capture_id")
    targets = sections.select("edition", "run_date", "section", F.col("section_url").alias("url"))
    return pages.join(targets, ["edition", "run_date", "url"]).drop("url")


def section_page_links(captures: DataFrame, sections: DataFrame) -> DataFrame:
    """Anchors of each section's latest usable page (page URL = section URL).

    Pages are parsed where they are read; only their links meet the sections.
    """
    pages = section_pages(captures, sections)
    links = of_pages(extract_links(usable_pages(captures, "section")), pages, "link_pos")
    return links.join(pages, "capture_id")


def filter_story_links(links: DataFrame, prefix: str = STORY_PREFIX) -> DataFrame:
    """Keep non-empty hrefs starting with the story prefix; repeats stay."""
    return links.filter(F.col("href").isNotNull() & (F.col("href") != "") & F.col("href").startswith(prefix)).select(
        "edition", "run_date", "section", "capture_id", "link_pos", "href"
    )


def distinct_story_links(story_links: DataFrame) -> DataFrame:
    """Distinct story URLs per (edition, run_date, section) in first-seen order."""
    firsts = story_links.groupBy("edition", "run_date", "section", F.col("href").alias("story_url")).agg(
        F.min("link_pos").alias("first_pos")
    )
    return firsts.select(
        "edition",
        "run_date",
        "section",
        dense_pos("first_pos", "edition", "run_date", "section").alias("story_pos"),
        "story_url",
    )


def with_story_id(df: DataFrame, url_col: str = "story_url") -> DataFrame:
    return df.withColumn("story_id", story_id_of(F.col(url_col)))


def story_index_build(captures: DataFrame, tab_targets: DataFrame, topic_prefix: str = TOPIC_PREFIX,
                      story_prefix: str = STORY_PREFIX) -> DataFrame:
    """The ordered story index per edition, day and section.

    Every section of the day's hub appears: with its stories, or as one row
    with null story columns whose ``section_state`` says why ('empty',
    'missing_page'). Sections outside the topic prefix are kept and marked
    'invalid_url'.
    """
    # The section list feeds one branch only: it is joined to the day's
    # section pages by URL, and the stories of every page (parsed once,
    # keyed by capture) are joined to it by the page's capture id. A page
    # with no anchors emits no link rows, so its presence comes from the
    # page keys.
    sections = extract_sections(captures, tab_targets)
    pages = latest_pages(captures, "section")
    page_keys = pages.select("edition", "run_date", F.col("url").alias("section_url"), F.col("capture_id").alias("_page"))
    with_page = sections.join(page_keys, ["edition", "run_date", "section_url"], "left").drop_duplicates(
        ["edition", "run_date", "section"]
    )
    links = extract_links(usable_pages(captures, "section"))
    hrefs = links.filter(F.col("href").isNotNull() & (F.col("href") != "") & F.col("href").startswith(story_prefix))
    firsts = hrefs.groupBy("capture_id", F.col("href").alias("story_url")).agg(F.min("link_pos").alias("_first"))
    stories = firsts.select(
        F.col("capture_id").alias("_page"), "story_url", dense_pos("_first", "capture_id").alias("story_pos")
    )
    rows = with_page.join(stories, "_page", "left").withColumn("_has_page", F.col("_page").isNotNull())
    valid = F.coalesce(F.col("section_url").startswith(topic_prefix), F.lit(False))
    state = (
        F.when(~valid, "invalid_url")
        .when(~F.col("_has_page"), "missing_page")
        .when(F.col("story_url").isNull(), "empty")
        .otherwise("ok")
    )
    return rows.select(
        "edition",
        "run_date",
        "section_pos",
        "section",
        "section_url",
        state.alias("section_state"),
        F.col("story_pos").cast("long"),
        "story_url",
        story_id_of(F.col("story_url")).alias("story_id"),
    )


def apply_exclusions(index: DataFrame, excluded_stories: DataFrame) -> DataFrame:
    """Flag listed stories whose exact URL is on the exclusion list; all rows stay."""
    excluded = excluded_stories.select(F.col("url").alias("story_url")).distinct()
    flagged = index.filter(F.col("story_url").isNotNull()).join(
        excluded.withColumn("excluded", F.lit(True)), "story_url", "left"
    )
    return flagged.withColumn("excluded", F.coalesce("excluded", F.lit(False)))


def saved_coverage_keys(archive_docs: DataFrame) -> DataFrame:
    """(edition, story_id, saved_on) of coverage cache files that load as JSON objects."""
    files = archive_files(archive_docs).filter(F.col("file_type") == "coverage")
    return files.filter(opens_with(F.col("doc"), "{") & is_json(F.col("doc"))).select(
        "edition", "story_id", utc_date(F.col("modified_at")).alias("run_date")
    ).distinct()


def first_listing_per_id(index: DataFrame) -> DataFrame:
    """Per (edition, run_date, story_id) the URL listed first (section_pos, then story_pos)."""
    return (
        index.filter(F.col("story_url").isNotNull())
        .groupBy("edition", "run_date", "story_id")
        .agg(F.min_by(F.struct("story_url", "section_pos", "story_pos"),
                      F.struct("section_pos", "story_pos")).alias("_f"))
        .select("edition", "run_date", "story_id", "_f.story_url", "_f.section_pos", "_f.story_pos")
    )


def pending_stories(index: DataFrame, saved: DataFrame) -> DataFrame:
    """Stories listed on a day whose coverage is not saved that day, once per story id."""
    firsts = first_listing_per_id(index)
    return firsts.join(saved, ["edition", "run_date", "story_id"], "left_anti").select(
        "edition", "run_date", "story_id", "story_url"
    )


# ---------------------------------------------------------------------------
# Reports over the index


def section_story_counts(sections: DataFrame, links: DataFrame, pages: DataFrame,
                         story_prefix: str = STORY_PREFIX) -> DataFrame:
    """All and distinct story links per section: null without a usable page, 0 for a page without any."""
    story_links = filter_story_links(links, story_prefix)
    counts = story_links.groupBy("edition", "run_date", "section").agg(
        F.count(F.lit(1)).alias("_all"), F.count_distinct("href").alias("_unique")
    )
    paged = pages.select("edition", "run_date", "section").distinct().withColumn("_paged", F.lit(True))
    out = sections.select("edition", "run_date", "section").join(paged, ["edition", "run_date", "section"], "left")
    out = out.join(counts, ["edition", "run_date", "section"], "left")
    return out.select(
        "edition",
        "run_date",
        "section",
        F.when(F.col("_paged"), F.coalesce("_all", F.lit(0))).cast("long").alias("all_links"),
        F.when(F.col("_paged"), F.coalesce("_unique", F.lit(0))).cast("long").alias("unique_links"),
    )


def story_lifetimes(index: DataFrame) -> DataFrame:
    rows = index.filter(F.col("story_url").isNotNull())
    return rows.groupBy("edition", "story_id").agg(
        F.min("run_date").alias("first_day"),
        F.max("run_date").alias("last_day"),
        F.count_distinct("run_date").alias("days_listed"),
        F.count_distinct("section").alias("sections"),
        F.min("story_pos").alias("best_pos"),
        F.count_distinct("story_url").alias("urls"),
    )


def story_rank_history(index: DataFrame) -> DataFrame:
    """Position per story, section and day with the change since the section's previous day."""
    rows = index.filter(F.col("story_url").isNotNull())
    best = rows.groupBy("edition", "run_date", "section", "story_id").agg(F.min("story_pos").alias("story_pos"))
    days = rows.select("edition", "section", "run_date").distinct()
    w = Window.partitionBy("edition", "section").orderBy("run_date")
    prev_day = days.withColumn("prev_day", F.lag("run_date").over(w))
    cur = best.join(prev_day, ["edition", "section", "run_date"])
    prev = best.select(
        "edition", "section", F.col("run_date").alias("prev_day"), "story_id", F.col("story_pos").alias("prev_pos")
    )
    out = cur.join(prev, ["edition", "section", "prev_day", "story_id"], "left")
    return out.select(
        "edition", "run_date", "section", "story_id", "story_pos", "prev_pos",
        (F.col("prev_pos") - F.col("story_pos")).alias("change"),
    )


def section_overlap(index: DataFrame) -> DataFrame:
    """Pairs of sections listing the same story id on the same day.

    Pairs are formed per (day, story id) among its distinct sections, which
    a day's section count bounds; the shared count is then summed per pair.
    """
    ids = index.filter(F.col("story_url").isNotNull()).select("edition", "run_date", "section", "story_id").distinct()
    a = ids.withColumnRenamed("section", "section_a")
    b = ids.withColumnRenamed("section", "section_b")
    pairs = a.join(b, ["edition", "run_date", "story_id"]).filter(F.col("section_a") < F.col("section_b"))
    return pairs.groupBy("edition", "run_date", "section_a", "section_b").agg(F.count(F.lit(1)).alias("shared"))


def new_stories_per_day(index: DataFrame) -> DataFrame:
    rows = index.filter(F.col("story_url").isNotNull())
    first = rows.groupBy("edition", "story_id").agg(F.min("run_date").alias("_first"))
    tagged = rows.join(first, ["edition", "story_id"])
    return tagged.groupBy("edition", "run_date", "section").agg(
        F.count_distinct("story_id").alias("listed"),
        F.count_distinct(F.when(F.col("run_date") == F.col("_first"), F.col("story_id"))).alias("new"),
    )


def section_url_changes(sections: DataFrame) -> DataFrame:
    w = Window.partitionBy("edition", "section").orderBy("run_date")
    prev = sections.select(
        "edition", "section", "run_date", "section_url",
        F.lag("section_url").over(w).alias("prev_url"),
        F.lag("run_date").over(w).alias("_prev_day"),
    )
    return prev.filter(F.col("_prev_day").isNotNull() & ~F.col("section_url").eqNullSafe(F.col("prev_url"))).select(
        "edition", "section", "run_date", "prev_url", "section_url"
    )


def section_churn_daily(index: DataFrame) -> DataFrame:
    """Stories that entered and left each section since the section's previous collected day.

    Story ids of each (section, day) are compared with those of the latest
    earlier day on which the section listed any story, by a join on the id.
    """
    ids = index.filter(F.col("story_url").isNotNull()).select("edition", "section", "run_date", "story_id").distinct()
    days = ids.select("edition", "section", "run_date").distinct()
    w = Window.partitionBy("edition", "section").orderBy("run_date")
    days = days.withColumn("prev_day", F.lag("run_date").over(w))
    cur = ids.join(days, ["edition", "section", "run_date"])
    prev = ids.select("edition", "section", F.col("run_date").alias("prev_day"), "story_id",
                      F.lit(True).alias("_in_prev"))
    both = cur.join(prev, ["edition", "section", "prev_day", "story_id"], "left")
    per = both.groupBy("edition", "section", "run_date", "prev_day").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("_in_prev").isNotNull()).alias("_stayed"),
    )
    prev_size = ids.groupBy("edition", "section", F.col("run_date").alias("prev_day")).agg(
        F.count(F.lit(1)).alias("_prev_listed")
    )
    out = per.join(prev_size, ["edition", "section", "prev_day"], "left")
    has_prev = F.col("prev_day").isNotNull()
    return out.select(
        "edition", "section", "run_date", "prev_day", "listed",
        (F.col("listed") - F.col("_stayed")).alias("entered"),
        F.when(has_prev, F.col("_prev_listed") - F.col("_stayed")).otherwise(F.lit(0)).cast("long").alias("left"),
        F.when(has_prev, F.col("_stayed")).otherwise(F.lit(0)).cast("long").alias("stayed"),
    )
