"""URL parts of fetched result pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def without_query(url: Column) -> Column:
    """The URL without its query string or fragment, and without trailing slashes."""
    return F.regexp_replace(F.regexp_replace(url, r"[?#].*$", ""), r"/+$", "")


def first_segment(url: Column) -> Column:
    """The first path segment after the host, as written."""
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^/?#]*)", 1)


def date_text(url: Column, prefix: str = "day-") -> Column:
    """The last non-empty path segment with ``prefix`` removed (query ignored)."""
    last = F.substring_index(without_query(url), "/", -1)
    return F.regexp_replace(last, "^" + prefix, "")


def url_date(url: Column, prefix: str = "day-", fmt: str = "d-M-yyyy") -> Column:
    """The date written in the URL's last segment, or null when it does not parse."""
    return F.try_to_date(date_text(url, prefix), fmt)
