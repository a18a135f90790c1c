"""URL canonicalisation and product search terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wafscope.config import COLLAPSED_URI_PREFIX, KEPT_URI_PARAM, SEARCH_PARAM


def canonical_uri(
    uri: Column,
    args: Column,
    collapse_prefix: str = COLLAPSED_URI_PREFIX,
    keep_param: str = KEPT_URI_PARAM,
) -> Column:
    """Canonical URL used to rank scraped pages.

    Paths under ``collapse_prefix`` (case-sensitive) collapse to the prefix
    plus ``...``; then ``&`` is always appended, followed by
    ``<keep_param>=<letters and digits>`` when the query string starts with it.
    NULL when the path is NULL.
    """
    path = F.when(uri.startswith(F.lit(collapse_prefix)), F.lit(collapse_prefix + "...")).otherwise(
        uri
    )
    kept = F.regexp_extract(args, "^" + keep_param + "=[A-Za-z0-9]+", 0)
    return F.concat(path, F.lit("&"), F.coalesce(kept, F.lit("")))


def search_term(params: Column, key: str = SEARCH_PARAM) -> Column:
    """Product id searched for: the last non-empty ``<key>=`` value.

    The value runs to the next ``&``; it is not URL-decoded and any parameter
    name ending in ``key`` counts (``research=`` too).  NULL when there is none,
    never the empty string.
    """
    found = F.regexp_extract(params, "(?s)^.*" + key + "=([^&]+)", 1)
    return F.nullif(found, F.lit(""))


# Host part of an absolute URL: after "<scheme>://" and any "user@", up to
# the first "/", "?", "#" or ":".
URL_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def url_host(url: Column) -> Column:
    """Lower-cased host of an absolute URL; NULL when there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, URL_HOST_PATTERN, 1)), F.lit(""))
