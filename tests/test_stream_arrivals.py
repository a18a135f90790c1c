"""The request stream over deliveries whose arrival times tie or step back between files."""

import time

import pytest
from pyspark.sql import functions as F
from wafscope.functions.uris import search_term
from wafscope.streaming.requests import request_table_stream


def test_long_query_strings_without_a_search(spark):
    rows = spark.range(2_000).select(F.concat(F.repeat(F.lit("a=b&"), 800), F.col("id").cast("string")).alias("args"))
    started = time.monotonic()
    assert rows.where(search_term(F.col("args")).isNotNull()).count() == 0
    assert time.monotonic() - started < 15
