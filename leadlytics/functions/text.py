"""Text rules: referrer labels, page labels, literal search."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Host of a link: the text after an optional scheme and before '/', '?' or ':', lower-cased."""
    return F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?([^/?:]*)", 1))


def referrer_label(referrer: Column) -> Column:
    """t.co links become 'Twitter', facebook.com and its subdomains 'Facebook'.

    Other referrers, NULL and empty text included, pass through unchanged;
    look-alike hosts such as taco.example are not matched.
    """
    host = url_host(referrer)
    return (F.when(host == "t.co", F.lit("Twitter"))
            .when((host == "facebook.com") | host.endswith(".facebook.com"), F.lit("Facebook"))
            .otherwise(referrer))


def page_label(url: Column, home_hosts: Iterable[str]) -> Column:
    """Display label of a page: its last path segment.

    Trailing slashes are ignored, a bare site host becomes 'Home' and only a
    final '.php' is removed, so 'a.php?x=1' keeps its query string.
    """
    stripped = F.regexp_replace(url, r"/+\z", "")
    base = F.substring_index(stripped, "/", -1)
    return (F.when(base.isin(list(home_hosts)), F.lit("Home"))
            .when(base.endswith(".php"), base.substr(F.lit(1), F.length(base) - 4))
            .otherwise(base))


def contains_ci(column: Column, text: str) -> Column:
    """Literal, case-insensitive substring test; NULL columns never match."""
    return F.coalesce(F.lower(column.cast("string")).contains(text.lower()), F.lit(False))


def blank(column: Column) -> Column:
    """True for NULL or whitespace-only text."""
    return column.isNull() | (F.trim(column) == "")


def known(column: Column) -> Column:
    """A geography part is known unless NULL or the '-' placeholder."""
    return column.isNotNull() & (column != "-")
