"""Flatten the nested raw log into request rows.

``parsed`` adds every derived column next to the raw ones in a single
projection; Catalyst prunes the ones a report does not use, down to nested
fields of the scan, so one definition serves every report without extra cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafscope import config as C
from wafscope.functions import (
    canonical_uri,
    event_time,
    has_label,
    header_order,
    header_value,
    label_suffix,
    search_term,
    session_cookie,
    time_bucket,
)
from wafscope.schema import REQUEST_COLUMNS

_P = C.BOT_CONTROL_PREFIX


# Raw fields the request rows are built from, as (name, source) pairs.
_BASE_FIELDS = (
    ("waf", "waf"),
    ("day", "day"),
    ("action", "action"),
    ("ingested_at", "ingested_at"),
    ("unixtime", "timestamp"),
    ("terminating_rule", "terminatingruleid"),
    ("requestid", "httprequest.requestid"),
    ("client_ip", "httprequest.clientip"),
    ("country", "httprequest.country"),
    ("method", "httprequest.httpmethod"),
    ("uri", "httprequest.uri"),
    ("params", "httprequest.args"),
    ("_headers", "httprequest.headers"),
    ("_labels", "labels"),
)


def derived_columns() -> dict[str, Column]:
    """Expressions of the derived request fields over the base columns.

    The base columns are those of ``_BASE_FIELDS`` plus ``cookie``.
    """
    headers = F.col("_headers")
    labels = F.col("_labels")
    ms = F.col("unixtime")
    return {
        "event_time": event_time(ms),
        "time_window": time_bucket(ms, C.RATE_BUCKET_SECONDS),
        "uri_c": canonical_uri(F.col("uri"), F.col("params")),
        "product": search_term(F.col("params")),
        "user_agent": header_value(headers, "user-agent"),
        "referer": header_value(headers, "referer"),
        "header_order": header_order(headers),
        "c_session": session_cookie(F.col("cookie")),
        "bot_verified": has_label(labels, _P + C.LABEL_BOT_VERIFIED),
        "bot_category": label_suffix(labels, _P + C.LABEL_BOT_CATEGORY),
        "bot_name": label_suffix(labels, _P + C.LABEL_BOT_NAME),
        "signal_automatedbrowser": has_label(labels, _P + C.LABEL_AUTOMATED_BROWSER),
        "signal_nobrowser": has_label(labels, _P + C.LABEL_NON_BROWSER),
        "signal_botdatacenter": has_label(labels, _P + C.LABEL_BOT_DATA_CENTER),
    }


def parsed(raw: DataFrame) -> DataFrame:
    """Raw rows as request fields, one row out per row in.

    Keeps ``waf``, ``day``, ``action`` and ``ingested_at``; the raw
    ``timestamp`` (epoch ms) is ``unixtime``.  The first projection names the
    raw fields used, so the scan reads only the nested fields a report needs,
    and looks up the cookie header: the session id applies three regular
    expressions to it, and Catalyst keeps a costly expression read several
    times in its own projection instead of inlining it, so the header list is
    searched once per row.
    """
    base = raw.select(
        *[F.col(src).alias(name) for name, src in _BASE_FIELDS],
        header_value(F.col("httprequest.headers"), "cookie").alias("cookie"),
    )
    names = [name for name, _ in _BASE_FIELDS if not name.startswith("_")]
    derived = derived_columns()
    return base.select(
        *names, "cookie", *[expr.alias(name) for name, expr in derived.items()]
    )


def normalize(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The flat 20-column request table, optionally preceded by ``extra`` columns.

    ``timestamp`` is the event time in whole seconds; ``unixtime`` keeps the
    original epoch milliseconds.
    """
    p = parsed(raw)
    cols = [F.col(c) for c in extra]
    for name in REQUEST_COLUMNS:
        if name == "timestamp":
            cols.append(F.col("event_time").alias("timestamp"))
        else:
            cols.append(F.col(name))
    return p.select(*cols)


def header_values(raw: DataFrame) -> DataFrame:
    """User agent, referer and cookie header of every logged request."""
    return parsed(raw).select("requestid", "ingested_at", "user_agent", "referer", "cookie")


def session_cookies(raw: DataFrame) -> DataFrame:
    """Session id of every logged request."""
    return parsed(raw).select("requestid", "ingested_at", "c_session")


def canonical_uris(raw: DataFrame) -> DataFrame:
    """Canonical URL of every logged request."""
    return parsed(raw).select("requestid", "ingested_at", "uri", "uri_c")


def bot_labels(raw: DataFrame) -> DataFrame:
    """Bot-control label fields of every logged request."""
    return parsed(raw).select(
        "requestid",
        "ingested_at",
        "bot_verified",
        "bot_category",
        "bot_name",
        "signal_automatedbrowser",
        "signal_nobrowser",
        "signal_botdatacenter",
    )


def event_times(raw: DataFrame) -> DataFrame:
    """Event second and five-minute bucket of every logged request."""
    return parsed(raw).select("requestid", "ingested_at", "unixtime", "event_time", "time_window")


def search_terms(raw: DataFrame) -> DataFrame:
    """Product id searched for by every logged request."""
    return parsed(raw).select("requestid", "ingested_at", "params", "product")
