"""Session id taken from the cookie header."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wafscope.config import SESSION_COOKIE_PREFIX

# White space trimmed from the ends of each cookie piece.
_WS = r"[ \t\n\r\f\x0B]"


def session_cookie(cookie: Column, prefix: str = SESSION_COOKIE_PREFIX) -> Column:
    """Session id of a cookie header value.

    The header is split on ``;``; pieces whose trimmed text starts with
    ``prefix`` in any ASCII case are kept.  The result is the text between the
    first and the second ``=`` of the first kept piece, case kept, without the
    piece's trailing white space.  It is NULL when no piece is kept, and also
    when any kept piece lacks an ``=``, so that a malformed cookie never yields
    a session.

    The rule is stated as three compiled regular expressions over the whole
    header, which keeps it in generated code instead of splitting the header
    into an array and evaluating a lambda per piece: a piece starts after the
    start of the header or a ``;``, and ``(?i:...)`` folds ASCII case only.
    """
    start = r"(?:^|;)" + _WS + r"*(?i:" + prefix + r")"
    kept = cookie.rlike(start)
    kept_without_value = cookie.rlike(start + r"[^;=]*(?:;|\z)")
    value = F.regexp_extract(
        cookie, start + r"[^;=]*=([^;=]*?)(?:=|" + _WS + r"*(?:;|\z))", 1
    )
    return F.when(kept & ~kept_without_value, value)
