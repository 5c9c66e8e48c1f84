"""Page-level operators over the captures table.

Choosing the usable capture of a page and flagging blocked ones are native
column expressions. HTML is parsed in ``mapInArrow`` tasks: each operator
first filters and projects the captures it needs (Catalyst cannot see into
the Python stage, so pruning must happen before it), then emits flat rows
that carry the capture's key columns along, so no join back is needed.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsfold.functions import html as H
from newsfold.functions.columns import (
    MICROS_PER_DAY,
    contains_ci,
    is_challenge,
    is_consent,
    is_cut_off,
    one_spaced,
    usable,
    utc_midnight_micros,
)

PAGE_KEY = ["edition", "run_date", "kind", "url"]

#: HTML that one task parses, some seconds of work.
TASK_BYTES = 16 << 20
#: Pages whose text and rows a task holds at a time.
PAGES_AT_ONCE = 32


def flag_blocked_pages(captures: DataFrame) -> DataFrame:
    """Consent wall, search challenge and failed fetch flags per capture (detection only)."""
    return captures.select(
        "capture_id",
        "kind",
        is_consent(F.col("html")).alias("consent"),
        is_challenge(F.col("final_url")).alias("challenge"),
        F.col("html").isNull().alias("failed"),
    )


def _newest_usable(captures: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the usable capture fetched last per page, and how many captures the page has.

    The maximum is taken within each map task first, so a page fetched very
    often sends one capture from each task rather than all to one.
    """
    fetched = F.when(usable(F.col("html"), F.col("final_url")), F.struct("fetched_at", "capture_id"))
    found = captures.groupBy(*PAGE_KEY).agg(
        F.max_by(F.struct(*columns), fetched).alias("_page"), F.count(F.lit(1)).alias("n_captures")
    )
    return found.filter("_page is not null").select(*PAGE_KEY, *[f"_page.{c}" for c in columns], "n_captures")


def latest_captures(captures: DataFrame) -> DataFrame:
    """The usable page per (edition, run_date, kind, url): latest fetch wins.

    A filter on ``kind`` or ``run_date`` placed after this operator is
    pushed below the aggregate into the Parquet scan.
    """
    return _newest_usable(captures, ["capture_id", "final_url", "html", "fetched_at"])


def latest_pages(captures: DataFrame, kind: str) -> DataFrame:
    """``latest_captures`` of one kind without the HTML, to pick parsed rows by ``capture_id``."""
    return _newest_usable(captures.filter(F.col("kind") == kind), ["capture_id", "final_url", "fetched_at"])


def spread(pages: DataFrame) -> DataFrame:
    """``pages`` of a scan in enough tasks to parse them.

    Parsing is CPU-bound Python, so a task gets about ``TASK_BYTES`` of HTML
    however large the table or its files are. A scan is parsed where it is read if none
    of its splits holds more. Else its pages are dealt over more tasks, also where there are
    splits enough: one row group is read by one of them, and leaves the others empty.
    """
    spark = pages.sparkSession
    splits = pages.groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length("html")).alias("size"))
    size, largest = splits.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    if largest <= TASK_BYTES and pages.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism:
        return pages
    return pages.repartition(max(-(-size // TASK_BYTES), parse_partitions(spark)), "capture_id")


def usable_pages(captures: DataFrame, kind: str, *more: str) -> DataFrame:
    """All usable captures of one kind, to be parsed where they are read; ``more`` names further columns."""
    found = spread(captures.filter(F.col("kind") == kind).select("capture_id", "edition", "run_date", "url", "final_url", "html", *more))
    return found.filter(usable(F.col("html"), F.col("final_url")))


def of_pages(parsed: DataFrame, pages: DataFrame, *position: str) -> DataFrame:
    """Parsed rows of the listed pages; a capture that the table repeats counts once."""
    found = parsed.join(pages.select("capture_id"), "capture_id", "left_semi")
    return found.dropDuplicates(["capture_id", *position])


def newest_per(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the row with the greatest (fetched_at, capture_id) per key."""
    order = Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc(), F.col("capture_id").desc())
    return df.withColumn("_rn", F.row_number().over(order)).filter("_rn = 1").drop("_rn")


# ---------------------------------------------------------------------------
# HTML stages


def _page_url(df: DataFrame) -> Column:
    """The URL relative links resolve against: where the browser ended (final_url)."""
    if "final_url" in df.columns:
        return F.col("final_url")
    return F.col("url") if "url" in df.columns else F.col("story_url")


def parse_partitions(spark) -> int:
    """Task count of a small parsing stage: the configured shuffle width, at least the cluster's cores."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def _parse_stage(pages: DataFrame, keep: list[str], out_fields: list[T.StructField], extract) -> DataFrame:
    """Run ``extract(tree, base)`` over each page; carry ``keep`` columns onto every row.

    A few pages are parsed at a time and their rows passed on, so a task's
    memory does not grow with the number of pages in an Arrow batch.
    """
    src = pages.select(*keep, _page_url(pages).alias("_page_url"), F.col("html").alias("_html"))
    keep_fields = [src.schema[c] for c in keep]
    schema = T.StructType(keep_fields + out_fields)
    out_names = [f.name for f in out_fields]
    arrow_types = {
        "long": pa.int64(),
        "string": pa.string(),
        "boolean": pa.bool_(),
        "integer": pa.int32(),
    }
    out_types = [arrow_types[f.dataType.typeName()] for f in out_fields]

    def run(batches):
        for batch in (whole.slice(at, PAGES_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, PAGES_AT_ONCE)):
            htmls = batch.column(len(keep) + 1).to_pylist()
            urls = batch.column(len(keep)).to_pylist()
            index = []
            values = [[] for _ in out_names]
            for i, (doc, page_url) in enumerate(zip(htmls, urls)):
                if doc is None:
                    continue
                tree = H.parse(doc)
                base = H.document_base(tree, page_url)
                for row in extract(tree, base):
                    index.append(i)
                    for j, v in enumerate(row):
                        values[j].append(v)
            taken = batch.select(list(range(len(keep)))).take(pa.array(index, pa.int64()))
            arrays = list(taken.columns) + [pa.array(v, t) for v, t in zip(values, out_types)]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + out_names)

    return src.mapInArrow(run, schema)


def _links_of(tree, base):
    for pos, (href, text, rel) in enumerate(H.anchors(tree, base)):
        yield pos, href, text, rel


def extract_links(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every anchor in document order: link_pos, absolute href, stripped text, rel."""
    keep = keep or ["capture_id"]
    fields = [
        T.StructField("link_pos", T.LongType()),
        T.StructField("href", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("rel", T.StringType()),
    ]
    return _parse_stage(pages.filter(F.col("html").isNotNull()), keep, fields, _links_of)


def _headlines_of(tree, base):
    links = H.anchors(tree, base)
    # A repeated group title takes the links of its last group, as in the day's coverage.
    covered = {href for group in dict(H.coverage_candidates(tree, base)).values() for href in group}
    for pos, (href, text, _) in enumerate(links):
        if href and text:
            yield pos, href, text, href in covered, pos == len(links) - 1


def headline_links(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Anchors that lead somewhere and read as something: link_pos, href, headline, covered.

    ``covered`` says whether one of the page's coverage groups has the link. The
    last anchor of a page that was cut off is left out, since its text may have been cut too.
    """
    fields = [
        T.StructField("link_pos", T.LongType()),
        T.StructField("href", T.StringType()),
        T.StructField("headline", T.StringType()),
        T.StructField("covered", T.BooleanType()),
        T.StructField("_last", T.BooleanType()),
    ]
    found = _parse_stage(pages.withColumn("_cut", is_cut_off(F.col("html"))), [*keep, "_cut"], fields, _headlines_of)
    return found.filter("not (_cut and _last)").drop("_cut", "_last").withColumn("headline", one_spaced(F.col("headline")))


def _tabs_of(tree, base):
    names = H.hub_tabs(tree)
    if not names:
        yield (names is not None), None, None
        return
    for pos, name in enumerate(names):
        yield True, pos, name


def hub_tab_names(hubs: DataFrame, keep: list[str]) -> DataFrame:
    """Tab strip of hub pages: one row per tab div (tab_pos, stripped name).

    A page without a strip, or with an empty one, yields one row with null
    tab_pos; ``has_strip`` tells the two apart.
    """
    fields = [
        T.StructField("has_strip", T.BooleanType()),
        T.StructField("tab_pos", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
    return _parse_stage(hubs, keep, fields, _tabs_of)


def _groups_of(tree, base):
    for cand_pos, (title, links) in enumerate(H.coverage_candidates(tree, base)):
        if not links:
            yield cand_pos, title, None, None
        for occ_pos, href in enumerate(links):
            yield cand_pos, title, occ_pos, href


def coverage_candidates(stories: DataFrame, keep: list[str]) -> DataFrame:
    """Candidate coverage groups of story pages with their raw links (see ``functions.html``)."""
    fields = [
        T.StructField("cand_pos", T.LongType()),
        T.StructField("group_title", T.StringType()),
        T.StructField("occ_pos", T.LongType()),
        T.StructField("href", T.StringType()),
    ]
    return _parse_stage(stories, keep, fields, _groups_of)


# ---------------------------------------------------------------------------
# Operators built on the stages


def find_link_by_text(captures: DataFrame, label: str = "More Headlines", kind: str = "front") -> DataFrame:
    """First anchor per page whose stripped text equals ``label`` (href may be null)."""
    links = extract_links(usable_pages(captures, kind), ["edition", "run_date", "url", "capture_id"])
    links = of_pages(links.filter(F.col("text") == label), latest_pages(captures, kind), "link_pos")
    return links.groupBy("edition", "run_date", "url", "capture_id").agg(
        F.min_by(F.struct("link_pos", "href"), F.col("link_pos")).alias("_m")
    ).select("edition", "run_date", "url", "capture_id", "_m.link_pos", "_m.href")


def hub_pages(captures: DataFrame) -> DataFrame:
    """The hub page per (edition, run_date): newest usable hub capture."""
    return newest_per(latest_pages(captures, "hub"), ["edition", "run_date"])


def hub_tabs(captures: DataFrame) -> DataFrame:
    """Tab strip of each day's hub page (see ``hub_tab_names``)."""
    tabs = hub_tab_names(usable_pages(captures, "hub"), ["edition", "run_date", "capture_id"])
    return of_pages(tabs, hub_pages(captures), "tab_pos")


def hub_tab_counts(captures: DataFrame) -> DataFrame:
    tabs = hub_tabs(captures)
    named = F.when(F.col("name") != "", F.col("name"))
    return tabs.groupBy("edition", "run_date", "capture_id").agg(
        F.count("tab_pos").alias("tabs"),
        F.count(named).alias("named_tabs"),
        F.count_distinct(named).alias("distinct_names"),
    )


def extract_sections(captures: DataFrame, tab_targets: DataFrame) -> DataFrame:
    """Section names and URLs of each day's hub page.

    A repeated name keeps the position of its first tab and the URL of its
    last; section_pos ranks names by first tab position.
    """
    tabs = hub_tabs(captures).filter(
        F.col("name").isNotNull() & (F.col("name") != "")
    )
    targets = tab_targets.groupBy("capture_id", "tab_pos").agg(F.min("section_url").alias("section_url"))
    joined = tabs.join(targets, ["capture_id", "tab_pos"], "left")
    named = joined.groupBy("edition", "run_date", "capture_id", "name").agg(
        F.min("tab_pos").alias("first_pos"),
        F.max_by("section_url", "tab_pos").alias("section_url"),
    )
    w = Window.partitionBy("edition", "run_date").orderBy("first_pos")
    return named.select(
        "edition",
        "run_date",
        (F.row_number().over(w) - 1).cast("long").alias("section_pos"),
        F.col("name").alias("section"),
        "section_url",
        F.col("capture_id").alias("hub_capture_id"),
    )


def extract_coverage_groups(captures: DataFrame) -> DataFrame:
    """Candidate groups of the latest usable page of every story URL."""
    pages = usable_pages(captures, "story").withColumnRenamed("url", "story_url")
    groups = coverage_candidates(pages, ["capture_id", "edition", "run_date", "story_url"])
    return of_pages(groups, latest_pages(captures, "story"), "cand_pos", "occ_pos")


def extract_interstitial_target(captures: DataFrame, marker: str = "https://news.example/articles/") -> DataFrame:
    """Target of interstitial pages: first no-follow link while still at a wrapper URL."""
    pages = latest_pages(captures, "interstitial")
    wrapped = usable_pages(captures, "interstitial").filter(F.coalesce(F.col("final_url").contains(marker), F.lit(False)))
    links = extract_links(wrapped, ["capture_id"])
    rel_tokens = F.split(F.lower(F.trim(F.coalesce(F.col("rel"), F.lit("")))), r"\s+")
    nofollow = (
        links.filter(F.array_contains(rel_tokens, "nofollow") & F.col("href").isNotNull())
        .groupBy("capture_id")
        .agg(F.min_by("href", "link_pos").alias("_href"))
    )
    out = pages.select("edition", "run_date", "url", "capture_id", "final_url").join(nofollow, "capture_id", "left")
    return out.select(
        "edition",
        "run_date",
        "url",
        "capture_id",
        F.coalesce("_href", "final_url").alias("target"),
        F.col("_href").isNotNull().alias("from_link"),
    )


# ---------------------------------------------------------------------------
# Capture audits (native expressions only)


def duplicate_capture_audit(captures: DataFrame) -> DataFrame:
    return (
        captures.groupBy(*PAGE_KEY)
        .agg(
            F.count(F.lit(1)).alias("captures"),
            F.count_if(usable(F.col("html"), F.col("final_url"))).alias("usable"),
            F.count_if(is_consent(F.col("html"))).alias("consent"),
            F.count_if(F.col("html").isNull()).alias("failed"),
            F.max(F.unix_micros("fetched_at")).alias("_hi"),
            F.min(F.unix_micros("fetched_at")).alias("_lo"),
        )
        .filter(F.col("captures") > 1)
        .select(*PAGE_KEY, "captures", "usable", "consent", "failed",
                F.floor((F.col("_hi") - F.col("_lo")) / F.lit(1_000_000)).cast("long").alias("span_seconds"))
    )


def late_capture_report(captures: DataFrame) -> DataFrame:
    midnight = utc_midnight_micros(F.col("run_date")) + F.lit(MICROS_PER_DAY)
    late_by = F.unix_micros("fetched_at") - midnight
    return (
        captures.groupBy("edition", "run_date", "kind")
        .agg(
            F.count_if(late_by >= 0).alias("late"),
            F.count(F.lit(1)).alias("total"),
            F.max(F.when(late_by >= 0, late_by)).alias("_delay"),
        )
        .filter(F.col("late") > 0)
        .select("edition", "run_date", "kind", "late", "total",
                F.floor(F.col("_delay") / F.lit(60_000_000)).cast("long").alias("max_delay_minutes"))
    )


def truncated_page_report(captures: DataFrame) -> DataFrame:
    """Pages cut off before ``</html>``; latest_truncated counts chosen pages among them."""
    trunc = F.col("html").isNotNull() & is_cut_off(F.col("html"))
    order = Window.partitionBy(*PAGE_KEY).orderBy(
        F.col("_usable").desc(), F.col("fetched_at").desc(), F.col("capture_id").desc()
    )
    flagged = (
        captures.select(*PAGE_KEY, "capture_id", "fetched_at", trunc.alias("_t"),
                        F.col("html").isNotNull().alias("_h"),
                        usable(F.col("html"), F.col("final_url")).alias("_usable"))
        .withColumn("_chosen", F.col("_usable") & (F.row_number().over(order) == 1))
    )
    return (
        flagged.groupBy("edition", "run_date", "kind")
        .agg(
            F.count_if("_t").alias("truncated"),
            F.count_if("_h").alias("total"),
            F.count_if(F.col("_t") & F.col("_chosen")).alias("latest_truncated"),
        )
        .filter(F.col("truncated") > 0)
    )


__all__ = [
    "duplicate_capture_audit",
    "extract_coverage_groups",
    "extract_interstitial_target",
    "extract_links",
    "extract_sections",
    "find_link_by_text",
    "flag_blocked_pages",
    "hub_tab_counts",
    "latest_captures",
    "late_capture_report",
    "truncated_page_report",
]
