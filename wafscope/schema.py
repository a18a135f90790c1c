"""Declared schemas of the raw log, the request table and stored results.

The raw log is read with an explicit schema, never inferred: field names use
the files' own lower-case spelling, because nested field names are matched
case-sensitively by the readers and a misspelt field silently reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

HEADER = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]
)
LABEL = T.StructType([T.StructField("name", T.StringType())])

HTTP_REQUEST = T.StructType(
    [
        T.StructField("clientip", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("headers", T.ArrayType(HEADER)),
        T.StructField("uri", T.StringType()),
        T.StructField("args", T.StringType()),
        T.StructField("httpversion", T.StringType()),
        T.StructField("httpmethod", T.StringType()),
        T.StructField("requestid", T.StringType()),
    ]
)

RAW_LOG = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("formatversion", T.IntegerType()),
        T.StructField("waf", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("terminatingruleid", T.StringType()),
        T.StructField("terminatingruletype", T.StringType()),
        T.StructField("httprequest", HTTP_REQUEST),
        T.StructField("labels", T.ArrayType(LABEL)),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# The flat request table, one row per logged request, in column order.
REQUEST_COLUMNS = (
    "timestamp",
    "unixtime",
    "day",
    "action",
    "terminating_rule",
    "client_ip",
    "country",
    "method",
    "uri",
    "uri_c",
    "params",
    "user_agent",
    "referer",
    "c_session",
    "bot_verified",
    "bot_category",
    "bot_name",
    "signal_automatedbrowser",
    "signal_nobrowser",
    "signal_botdatacenter",
)

REQUEST_TABLE = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("unixtime", T.LongType()),
        T.StructField("day", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("terminating_rule", T.StringType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("uri_c", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("referer", T.StringType()),
        T.StructField("c_session", T.StringType()),
        T.StructField("bot_verified", T.BooleanType()),
        T.StructField("bot_category", T.StringType()),
        T.StructField("bot_name", T.StringType()),
        T.StructField("signal_automatedbrowser", T.BooleanType()),
        T.StructField("signal_nobrowser", T.BooleanType()),
        T.StructField("signal_botdatacenter", T.BooleanType()),
    ]
)

# Rows of a stored fastest-bot result file.
FASTEST_BOT_RESULT = T.StructType(
    [
        T.StructField("bot_name", T.StringType()),
        T.StructField("bot_category", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("time_window", T.TimestampType()),
        T.StructField("num_requests", T.LongType()),
    ]
)

# Rows of the stored scraper result files; a CSV file holds the days as text.
SCRAPED_URL_RESULT = T.StructType(
    [
        T.StructField("uri_c", T.StringType()),
        T.StructField("num_requests", T.LongType()),
        T.StructField("days", T.StringType()),
        T.StructField("user_agents", T.LongType()),
        T.StructField("full_uris", T.LongType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("first_hour", T.LongType()),
        T.StructField("last_hour", T.LongType()),
    ]
)

SCRAPER_AGENT_RESULT = T.StructType(
    [
        T.StructField("user_agent", T.StringType()),
        T.StructField("num_requests", T.LongType()),
        T.StructField("num_scraped", T.LongType()),
        T.StructField("diff", T.LongType()),
        T.StructField("window_in_hours", T.LongType()),
    ]
)

WAF_RULES = T.StructType(
    [
        T.StructField("rule_id", T.StringType()),
        T.StructField("waf", T.StringType()),
        T.StructField("rule_type", T.StringType()),
        T.StructField("rule_action", T.StringType()),
        T.StructField("list_kind", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

RESULT_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("waf", T.StringType()),
        T.StructField("report", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)

SCRAPED_PRODUCT_ROWS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("product", T.StringType()),
    ]
)

BOT_RATE_ROWS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("bot_name", T.StringType()),
        T.StructField("bot_category", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("time_window", T.TimestampType()),
        T.StructField("num_requests", T.LongType()),
    ]
)
