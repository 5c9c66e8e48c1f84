"""Resolving aggregator wrapper links from the logged redirect chains.

The log holds one row per HTTP hop. Chains are short, so each attempt's
end is an aggregate over its hops rather than an iterative walk: the end is
the hop with the greatest ``hop_no``. The plan is two aggregations
(attempt, then request) and one per (day, wrapper); all are algebraic, so
Spark combines map-side before each shuffle and a wrapper that dominates
the log (a live-updates page) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsfold.functions.columns import http_scheme, url_host
from newsfold.operators.common import top_k

WRAPPER_MARKER = "https://news.example/articles/"
INVALID_SCHEMA_RE = r"No connection adapters were found for '([^']*)'"


def follow_redirects(hops: DataFrame) -> DataFrame:
    """End of each logged chain per (request_id, attempt).

    Copies of a row (same hop_id) do not change the result: the end hop is
    picked by (hop_no, hop_id) and hops counts distinct hop numbers.
    """
    end = F.struct("url", "location", "error_kind", "error_text", "status")
    return (
        hops.groupBy("request_id", "attempt")
        .agg(
            F.first("run_date").alias("run_date"),
            F.first("wrapper_url").alias("wrapper_url"),
            F.count_distinct("hop_no").alias("hops"),
            F.max_by(end, F.struct("hop_no", "hop_id")).alias("_end"),
            F.min("logged_at").alias("first_logged"),
            F.max("logged_at").alias("last_logged"),
        )
        .select(
            "request_id",
            "attempt",
            "run_date",
            "wrapper_url",
            "hops",
            F.col("_end.url").alias("last_url"),
            F.col("_end.location").alias("end_location"),
            F.col("_end.error_kind").alias("error_kind"),
            F.col("_end.error_text").alias("error_text"),
            F.col("_end.status").alias("http_status"),
            "first_logged",
            "last_logged",
        )
    )


FOLLOW_COLUMNS = ["request_id", "attempt", "run_date", "wrapper_url", "hops", "last_url", "end_location",
                  "error_kind", "error_text"]


def attempt_results(chains: DataFrame, marker: str = WRAPPER_MARKER) -> DataFrame:
    """Outcome URL per attempt; failed requests give the URL the log allows."""
    kind = F.col("error_kind")
    quoted = F.regexp_extract(F.col("error_text"), INVALID_SCHEMA_RE, 1)
    result = (
        F.when(kind.isNull(), F.coalesce("end_location", "last_url"))
        .when(kind.isin("timeout", "request_error"), F.col("last_url"))
        .when(kind == "invalid_schema",
              F.when(F.col("error_text").rlike(INVALID_SCHEMA_RE), quoted))
    )
    return chains.withColumn("result_url", result).withColumn(
        "failed", F.col("result_url").isNull()
    ).withColumn("wrapped", F.coalesce(F.col("result_url").contains(marker), F.lit(False)))


def first_resolved_attempt(results: DataFrame, tolerated_links: DataFrame, max_attempts: int = 3,
                           strict: bool = False) -> DataFrame:
    """Decide each request: the first attempt that escaped the wrapper decides.

    A failed attempt decides too (as an error). Without a deciding attempt
    the wrapper is 'tolerated' when listed, else 'unresolved'.
    """
    considered = results.filter(F.col("attempt") <= max_attempts)
    deciding = F.when(~F.col("wrapped"), F.col("attempt"))
    per_request = considered.groupBy("request_id").agg(
        F.first("run_date").alias("run_date"),
        F.first("wrapper_url").alias("wrapper_url"),
        F.min(deciding).alias("decided_attempt"),
        F.min_by(F.struct("result_url", "failed"), deciding).alias("_d"),
        F.min("first_logged").alias("first_logged"),
    )
    tolerated = tolerated_links.select(F.col("url").alias("wrapper_url")).distinct()
    joined = per_request.join(tolerated.withColumn("_tol", F.lit(True)), "wrapper_url", "left")
    decided = F.col("decided_attempt").isNotNull()
    status = (
        F.when(decided & F.col("_d.failed"), "error")
        .when(decided, "resolved")
        .when(F.col("_tol").isNotNull(), "tolerated")
        .otherwise("unresolved")
    )
    resolved = (
        F.when(decided & ~F.col("_d.failed"), F.col("_d.result_url"))
        .when(~decided & F.col("_tol").isNotNull(), F.col("wrapper_url"))
    )
    out = joined.select(
        "request_id", "run_date", "wrapper_url", "decided_attempt", resolved.alias("resolved_url"),
        status.alias("status"), "first_logged",
    )
    if strict:
        message = F.concat(F.lit("unresolvable link: "), F.col("wrapper_url"))
        failed = F.col("status").isin("error", "unresolved")
        # In a filter, which runs whatever columns the caller selects.
        out = out.filter(F.when(failed, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    return out


def resolve_wrappers(decisions: DataFrame) -> DataFrame:
    """One resolution per (run_date, wrapper_url): the earliest-logged request decides."""
    return (
        decisions.groupBy("run_date", "wrapper_url")
        .agg(
            F.min_by(F.struct("request_id", "resolved_url", "status"),
                     F.struct("first_logged", "request_id")).alias("_c"),
            F.count(F.lit(1)).alias("n_requests"),
        )
        .select("run_date", "wrapper_url", "_c.request_id", "_c.resolved_url", "_c.status", "n_requests")
    )


def resolved_wrappers(hops: DataFrame, tolerated_links: DataFrame) -> DataFrame:
    """The whole chain: hops → attempts → requests → one row per wrapper and day."""
    return resolve_wrappers(first_resolved_attempt(attempt_results(follow_redirects(hops)), tolerated_links))


# ---------------------------------------------------------------------------
# Reports


def resolution_status_daily(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy("run_date", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("wrapper_url").alias("wrappers"),
        F.avg("decided_attempt").alias("avg_attempt"),
    )


def redirect_chain_stats(chains: DataFrame) -> DataFrame:
    host = url_host(F.col("last_url"))
    return chains.groupBy("run_date", F.coalesce("error_kind", F.lit("none")).alias("error_kind")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.avg("hops").alias("avg_hops"),
        F.max("hops").alias("max_hops"),
        F.count_distinct(host).alias("publishers"),
    )


def wrapper_outcome_conflicts(decisions: DataFrame) -> DataFrame:
    outcome = F.struct(F.col("status"), F.coalesce(F.col("resolved_url"), F.lit("\u0000null")))
    grouped = decisions.groupBy("run_date", "wrapper_url").agg(
        F.count_distinct("request_id").alias("requests"),
        F.count_distinct(outcome).alias("outcomes"),
        F.array_sort(F.collect_set("resolved_url")).alias("resolved_urls"),
    )
    return grouped.filter((F.col("requests") >= 2) & (F.col("outcomes") > 1))


def wrapper_request_load(hops: DataFrame, k: int = 20) -> DataFrame:
    """The k wrappers with the most requests per day and their share of the day's log rows.

    Copies of a row share its hop_id and count once. Each count is made from
    the finer one before it, so a wrapper that dominates the log is spread
    over its requests until only their counts are left.
    """
    rows = hops.select("run_date", "wrapper_url", "request_id", "hop_id").distinct()
    requests = rows.groupBy("run_date", "wrapper_url", "request_id").agg(F.count(F.lit(1)).alias("hop_rows"))
    per = requests.groupBy("run_date", "wrapper_url").agg(
        F.count("request_id").alias("requests"), F.sum("hop_rows").alias("hop_rows")
    )
    totals = per.groupBy("run_date").agg(F.sum("hop_rows").alias("_total"))
    ranked = top_k(per, ["run_date"], "requests", [F.col("requests").desc(), "wrapper_url"], k)
    return ranked.join(totals, "run_date").select(
        "run_date", "rank", "wrapper_url", "requests", "hop_rows",
        (F.col("hop_rows") / F.col("_total")).alias("share"),
    )


def redirect_loop_detection(hops: DataFrame) -> DataFrame:
    """Attempts whose chain revisits a URL, with the first repeat and its cycle length.

    One pass over the log: an attempt follows a few dozen redirects at most,
    so its hops fit in an array in which each looks up its URL's first visit.
    """
    chains = hops.groupBy("request_id", "attempt").agg(
        F.first("wrapper_url").alias("wrapper_url"),
        F.array_sort(F.collect_set(F.struct("hop_no", "url"))).alias("_chain"),
    )
    first_visit = lambda hop: F.get(F.filter("_chain", lambda x: x["url"] == hop["url"]), 0)["hop_no"]
    visits = F.transform("_chain", lambda x: F.struct(x["url"].alias("url"), (x["hop_no"] - first_visit(x)).alias("cycle")))
    repeat = F.get(F.filter(visits, lambda x: x["cycle"] > 0), 0)
    return chains.withColumn("_r", repeat).filter("_r is not null").select(
        "request_id", "attempt", "wrapper_url", F.col("_r.url").alias("first_repeat"),
        F.col("_r.cycle").cast("int").alias("cycle_len"),
        F.size(F.array_distinct(F.col("_chain.hop_no"))).cast("long").alias("hops"),
    )


def approx_chain_length_quantiles(chains: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95 of hops and attempt duration per day (relative error about 1/accuracy)."""
    duration = (F.unix_micros("last_logged") - F.unix_micros("first_logged")) / F.lit(1000.0)
    return chains.groupBy("run_date").agg(
        F.percentile_approx(F.col("hops").cast("double"), [0.5, 0.95], accuracy).alias("_h"),
        F.percentile_approx(duration, [0.5, 0.95], accuracy).alias("_d"),
    ).select(
        "run_date",
        F.col("_h")[0].alias("p50_hops"), F.col("_h")[1].alias("p95_hops"),
        F.col("_d")[0].alias("p50_ms"), F.col("_d")[1].alias("p95_ms"),
    )


def resolution_latency_daily(decisions: DataFrame, hops: DataFrame) -> DataFrame:
    """Per day and outcome, how long requests took from their first to their last logged hop, in milliseconds."""
    logged = F.unix_micros("logged_at")
    spans = hops.groupBy("request_id").agg((F.max(logged) - F.min(logged)).alias("_us"))
    rows = decisions.select("request_id", "run_date", "status").join(spans, "request_id")
    rank = lambda p: (F.expr(f"percentile_disc({p}) within group (order by _us)") / 1000.0)
    return rows.groupBy("run_date", "status").agg(
        F.count(F.lit(1)).alias("requests"), (F.avg("_us") / 1000.0).alias("mean_ms"), rank(0.5).alias("p50_ms"),
        rank(0.95).alias("p95_ms"), (F.max("_us") / 1000.0).alias("max_ms"),
    )


def publisher_access_report(results: DataFrame) -> DataFrame:
    """How often each publisher let the collector in, refused it, showed a consent wall, timed out or failed.

    ``results`` are attempts as from ``attempt_results``. Those that stayed at a
    wrapper, and chains whose end was never logged, say nothing about a publisher. A
    consent wall counts for the publisher that it stands before.
    """
    host = url_host(F.col("result_url"))
    kind = F.col("error_kind")
    outcome = (
        F.when(host.startswith("consent."), "consent").when(kind == "timeout", "timeouts").when(kind.isNotNull(), "failed")
        .when(F.col("http_status").isin(401, 403, 451), "refused").otherwise("reached")
    )
    ends = results.filter(~F.col("wrapped") & http_scheme(F.col("result_url")) & F.col("end_location").isNull())
    rows = ends.select(F.regexp_replace(F.regexp_replace(host, r"^consent\.", ""), r"^www\.", "").alias("host"), outcome.alias("outcome"), "run_date")
    counts = [F.count_if(F.col("outcome") == x).alias(x) for x in ("reached", "refused", "consent", "timeouts", "failed")]
    reached = F.max(F.when(F.col("outcome") == "reached", F.col("run_date")))
    return rows.filter("host is not null").groupBy("host").agg(F.count(F.lit(1)).alias("attempts"), *counts, reached.alias("last_reached"))


# ---------------------------------------------------------------------------
# Targets hidden in messages and in captured interstitial pages


def unwrap_error_pages(messages: DataFrame, param: str = "u") -> DataFrame:
    """The URL that a browser could not load, from the address of its error page in ``messages(message)``.

    It is decoded once, and a plus sign stays one: error pages escape spaces as ``%20``.
    Null if the message has no such parameter; bytes that are not UTF-8 become replacement characters.
    """
    pattern = rf"[?&]{param}=([^&#\s]*)"
    value = F.regexp_replace(F.regexp_extract("message", pattern, 1), r"\+", "%2B")
    return messages.select("message", F.when(F.col("message").rlike(pattern), F.try_url_decode(value)).alias("target_url"))


def unwrap_urls(urls: DataFrame, param: str = "next_url", host_prefix: str = "consent.") -> DataFrame:
    """Decode a target hidden in the ``next_url`` parameter of a publisher consent URL.

    A missing parameter or a malformed percent escape keeps the input URL.
    """
    url = F.col("url")
    pattern = rf"[?&]{param}=([^&#]*)"
    host = url_host(url)
    query = F.substring_index(url, "#", 1)  # a fragment has no parameters
    decoded = F.try_url_decode(F.regexp_extract(query, pattern, 1))
    candidate = F.when(F.coalesce(host.startswith(host_prefix), F.lit(False)) & query.rlike(pattern), decoded)
    unwrapped = F.coalesce(candidate, url)
    return urls.select("url").distinct().select("url", unwrapped.alias("unwrapped"), (unwrapped != url).alias("changed"))


def interstitial_fallback_resolution(resolved: DataFrame, targets: DataFrame) -> DataFrame:
    """Wrappers the log failed on, resolved from a captured interstitial page where one exists."""
    failed = resolved.filter(F.col("status").isin("error", "unresolved")).select("run_date", "wrapper_url", "status")
    pages = targets.groupBy("run_date", F.col("url").alias("wrapper_url")).agg(
        F.min_by("target", F.struct("edition", "capture_id")).alias("url")
    )
    unwrapped = unwrap_urls(pages.select("url"))
    pages = pages.join(unwrapped, "url", "left")
    return failed.join(pages, ["run_date", "wrapper_url"], "left").select(
        "run_date", "wrapper_url", "status", F.col("unwrapped").alias("fallback_url")
    )
