"""Column expressions shared by the jobs, all native Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_micros(day: Column) -> Column:
    """Epoch microseconds of midnight UTC at the start of a date."""
    return F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)


def story_id(url: Column) -> Column:
    """Text after the last '/', cut at the first '?' (empty after a trailing slash)."""
    return F.substring_index(F.substring_index(url, "/", -1), "?", 1)


def contains_ci(text: Column, needle: str) -> Column:
    """Case-insensitive substring test, false for null text."""
    return F.coalesce(F.lower(text).contains(needle.lower()), F.lit(False))


def is_consent(html: Column) -> Column:
    return contains_ci(html, "<iframe")


CHALLENGE_MARKER = "/sorry/index"


def is_challenge(final_url: Column, marker: str = CHALLENGE_MARKER) -> Column:
    return F.coalesce(final_url.contains(marker), F.lit(False))


def usable(html: Column, final_url: Column) -> Column:
    """A capture can be used: it has HTML, is no consent wall and no search challenge."""
    return html.isNotNull() & ~is_consent(html) & ~is_challenge(final_url)


def is_cut_off(html: Column) -> Column:
    """Whether a page ends before ``</html>``; null for null."""
    return ~html.rlike(r"(?iU)</html>\s*\z")


def one_spaced(text: Column) -> Column:
    """``text`` with one space for each run of Unicode white space."""
    return F.regexp_replace(text, r"(?U)\s+", " ")


def url_host(url: Column, strip_www: bool = False) -> Column:
    """Lower-cased host of an http(s) URL: authority without user info and port."""
    authority = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r":[0-9]*$", "")
    host = F.lower(host)
    if strip_www:
        host = F.regexp_replace(host, r"^www\.", "")
    return F.when(host != "", host)


def http_scheme(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)).isin("http", "https")
