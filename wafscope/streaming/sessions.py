"""Streaming rule hits and scraper sessions per day partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafscope import config as C
from wafscope.functions import partition_date
from wafscope.operators import normalize as N
from wafscope.operators.scrapers import scraper_candidates

# A day partition closes one hour after its end; the watermark on the close
# time trails the newest partition's close by a day and an hour, so a day is
# final before its state is dropped.
DAY_CLOSE_GRACE = "1 hour"
DAY_WATERMARK_DELAY = "25 hours"


def rule_hits_stream(raw: DataFrame) -> DataFrame:
    """Running request counts per (waf, day, terminating rule, action)."""
    return raw.groupBy(
        "waf", "day", F.col("terminatingruleid").alias("terminating_rule"), "action"
    ).agg(F.count(F.lit(1)).alias("num_requests"))


def scraper_sessions_stream(
    raw: DataFrame, max_user_agents: int = C.SCRAPER_MAX_USER_AGENTS
) -> DataFrame:
    """Scraper sessions per (waf, day), each day emitted once after it closes.

    Streams cannot count distinct values directly, so the distinct
    (session, user agent) pairs are kept first by a streaming de-duplication,
    and a second stateful step counts them; both drop a day's state once the
    watermark passes its close.  A NULL user agent is one value.
    """
    day_start = F.unix_date(partition_date(F.col("day"))).cast("long") * F.lit(86400)
    close_at = F.timestamp_seconds(day_start + F.lit(86400 + 3600))
    rows = (
        N.parsed(raw)
        .withColumn("close_at", close_at)
        .where(scraper_candidates())
        .where(F.col("ingested_at") < F.col("close_at"))
        .select("waf", "day", "c_session", "user_agent", "close_at")
        .withWatermark("close_at", DAY_WATERMARK_DELAY)
    )
    pairs = rows.dropDuplicates(["waf", "day", "c_session", "user_agent", "close_at"])
    return (
        pairs.groupBy("waf", "day", "c_session", "close_at")
        .agg(F.count(F.lit(1)).alias("user_agents"))
        .where(F.col("user_agents") > F.lit(max_user_agents))
        .drop("close_at")
    )
