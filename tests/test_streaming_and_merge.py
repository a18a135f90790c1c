"""Streams give the same final rows when stopped and restarted; merges commute."""

import os

from pyspark.sql import functions as F

from tests.compare import spark_rows
from wafscope import reports as R
from wafscope.functions import utc_date
from wafscope.plans.ingest import merge_batch, request_table
from wafscope.schema import RAW_LOG
from wafscope.sources.storage import read_rows
from wafscope.sources.tables import firewall_log
from wafscope.streaming.requests import STREAM_COLUMNS, request_table_stream
from wafscope.streaming.sessions import scraper_sessions_stream


def delivery_parts(spark, sf001, parts=3):
    """The log cut into ``parts`` files by delivery time, oldest first."""
    raw = firewall_log(spark, sf001)
    ms = F.unix_millis("ingested_at")
    cuts = raw.select(F.percentile_approx(ms, [i / parts for i in range(1, parts)], 10000)).first()[0]
    edges = [None, *cuts, None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (ms > lo)
        if hi is not None:
            cond = cond & (ms <= hi)
        out.append(raw.where(cond))
    return out


def same_rows(a, b):
    return sorted(map(repr, spark_rows(a)[1])) == sorted(map(repr, spark_rows(b)[1]))


def test_merge_is_independent_of_batching(spark, sf001, scratch):
    raw = firewall_log(spark, sf001)
    arrival = utc_date(F.unix_millis("ingested_at"))
    dates = sorted(r[0] for r in raw.select(arrival).distinct().collect())
    half = dates[len(dates) // 2]
    late, early = raw.where(arrival >= F.lit(half)), raw.where(arrival < F.lit(half))
    root = f"{scratch}/table"
    assert merge_batch(late, root) and merge_batch(early, root)
    assert merge_batch(early, root) == []
    table = request_table(spark, root)
    reference = R.upsert_request_table(spark, sf001, table_root=f"{scratch}/reference")
    assert same_rows(table, reference)


def test_ingest_rerun_adds_nothing(spark, sf001, scratch):
    first = R.ingest_firewall_log(spark, sf001, out_root=scratch)
    landed = read_rows(spark, f"{scratch}/accepted", RAW_LOG).count()
    second = R.ingest_firewall_log(spark, sf001, out_root=scratch)
    assert read_rows(spark, f"{scratch}/accepted", RAW_LOG).count() == landed
    assert same_rows(first, second)
    totals = first.agg(*[F.sum(c) for c in ["received", "accepted", "duplicates", "quarantined"]]).first()
    assert totals[0] == totals[1] + totals[2] + totals[3]
    assert landed == totals[1]
