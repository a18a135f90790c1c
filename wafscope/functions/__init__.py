"""Column expressions that parse one logged request.

Each function returns a ``Column`` built only from Spark's native functions, so
the parsing runs inside the JVM and whole-stage code generation, with no Python
on the per-row path.
"""

from wafscope.functions.cookies import session_cookie
from wafscope.functions.headers import header_order, header_value
from wafscope.functions.labels import has_label, label_suffix
from wafscope.functions.times import (
    epoch_seconds,
    event_time,
    floor_div,
    hour_of_day,
    partition_date,
    time_bucket,
    utc_date,
    utc_hour,
)
from wafscope.functions.uris import canonical_uri, search_term, url_host
from wafscope.functions.aggregates import count_distinct_keep_null

__all__ = [
    "canonical_uri",
    "count_distinct_keep_null",
    "epoch_seconds",
    "event_time",
    "floor_div",
    "has_label",
    "header_order",
    "header_value",
    "hour_of_day",
    "label_suffix",
    "partition_date",
    "search_term",
    "session_cookie",
    "time_bucket",
    "utc_date",
    "url_host",
    "utc_hour",
]
