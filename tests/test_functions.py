"""Per-request parsing: each function against hand-made values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wafscope.functions import (
    canonical_uri,
    event_time,
    has_label,
    header_value,
    hour_of_day,
    label_suffix,
    search_term,
    session_cookie,
    time_bucket,
)

HEADERS = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
)
LABELS = T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))


def one_col(spark, values, dtype, fn):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", dtype)]))
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


COOKIES = [
    ("a=1; session=abc", "abc"),
    ("SESSIONID=Q; session=z", "Q"),
    ("session=ab==", "ab"),
    ("session=", ""),
    ("session=ok; sessionflag", None),
    ("xsession=1", None),
    ("a=1;\tsession=t", "t"),
    ("  Session=Mixed ; other=1", "Mixed"),
    ("a=1", None),
    (None, None),
]


def test_session_cookie(spark):
    got = one_col(spark, [c for c, _ in COOKIES], T.StringType(), session_cookie)
    assert got == [want for _, want in COOKIES]


def test_header_value_first_match_any_case(spark):
    values = [
        [("USER-AGENT", "a"), ("user-agent", "b")],
        [("Host", "h"), ("User-Agent", None), ("user-agent", "later")],
        [("Host", "h")],
        [],
        None,
        [("User-Agent", ""), ("User-Agent", "x")],
    ]
    got = one_col(spark, values, HEADERS, lambda c: header_value(c, "user-agent"))
    assert got == ["a", None, None, None, None, ""]


def test_canonical_uri(spark):
    df = spark.createDataFrame(
        [
            ("/ersatzteile-verschleissteile/a/b", "rm=x1&y=2"),
            ("/cart", "y=2&rm=x1"),
            ("/cart", None),
            ("/cart", ""),
            ("/Ersatzteile-Verschleissteile/a", "rm=-"),
            ("/ersatzteile-verschleissteile", "rm=abc9"),
            (None, "rm=1"),
        ],
        "u string, a string",
    )
    got = [r[0] for r in df.select(canonical_uri(F.col("u"), F.col("a"))).collect()]
    assert got == [
        "/ersatzteile-verschleissteile/...&rm=x1",
        "/cart&",
        "/cart&",
        "/cart&",
        "/Ersatzteile-Verschleissteile/a&",
        "/ersatzteile-verschleissteile&rm=abc9",
        None,
    ]


@pytest.mark.parametrize(
    "params,want",
    [
        ("search=a&search=b", "b"),
        ("search=a&search=", "a"),
        ("research=z", "z"),
        ("search=a%20b", "a%20b"),
        ("search=", None),
        ("q=1", None),
        (None, None),
        ("x=1&search=line\nbreak&y", "line\nbreak"),
        ("search=Ärger", "Ärger"),
    ],
)
def test_search_term(spark, params, want):
    assert one_col(spark, [params], T.StringType(), search_term) == [want]


def test_labels(spark):
    values = [
        [("bot:name:a",), ("bot:name:b",), ("bot:verified",)],
        [],
        [(None,)],
        None,
        [("x:bot:name:c",)],
    ]
    flags = one_col(spark, values, LABELS, lambda c: has_label(c, "bot:verified"))
    names = one_col(spark, values, LABELS, lambda c: label_suffix(c, "bot:name:"))
    assert flags == [True, False, False, None, False]
    assert names == ["a", None, None, None, None]


def test_event_time_and_bucket(spark):
    ms = [1704103499999, 1704103500000, None, -1]
    times = one_col(spark, ms, T.LongType(), lambda c: F.unix_seconds(event_time(c)))
    buckets = one_col(spark, ms, T.LongType(), lambda c: F.unix_seconds(time_bucket(c)))
    hours = one_col(spark, ms, T.LongType(), hour_of_day)
    utc = dt.datetime(2024, 1, 1, 10, 4, 59, tzinfo=dt.timezone.utc).timestamp()
    assert times == [int(utc), int(utc) + 1, None, -1]
    assert buckets == [int(utc) - 299, int(utc) + 1, None, -300]
    assert hours == [10, 10, None, 23]


def test_times_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert one_col(spark, [1704103499999], T.LongType(), hour_of_day) == [10]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_url_host(spark):
    from wafscope.functions import url_host

    values = [
        "https://Search.Example/?q=1",
        "http://user@shop.example:8080/a",
        "/relative/path",
        "",
        None,
        "android-app://com.example.app/",
        "https://host.example#frag",
    ]
    assert one_col(spark, values, T.StringType(), url_host) == [
        "search.example",
        "shop.example",
        None,
        None,
        None,
        "com.example.app",
        "host.example",
    ]
