"""Returns of blocked clients, followed on the stream.

Blocks are counted per client and five-minute window.  Once a window is closed,
it meets the client's allowed requests of the hour that follows, and when no
such request can come any more, the window's row is emitted.  Windows and
requests meet by five-minute bins of time, so that a flooding client's requests
are spread over many tasks; the bounds on event time let Spark drop requests
and windows that no later row can need.

A row counts only when it was delivered at most ten minutes after the end of
its window.  As in the rate streams, rows dated far ahead of their delivery
count but don't move the watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafscope import config as C
from wafscope.functions import floor_div, time_bucket
from wafscope.streaming.rates import CLOCK_AHEAD_MS, LATENESS_MS

BIN_MS = C.RATE_BUCKET_SECONDS * 1000


def _decided(raw: DataFrame, decision: Column, window: str) -> DataFrame:
    """Rows with one ``decision`` that came in time; ``window`` starts their five minutes.

    All rows move the watermark.  A plain filter would be pushed below it, and
    then a day without blocks would keep everything open; one that reads the
    watermarked column stays above.
    """
    arrived = F.unix_millis("ingested_at")
    rows = raw.where(F.col("timestamp").isNotNull()).select(
        "waf", F.col("httprequest.clientip").alias("client_ip"), decision.alias("decided"),
        F.col("timestamp").alias("unixtime"), time_bucket(F.col("timestamp"), C.RATE_BUCKET_SECONDS).alias(window), "ingested_at",
    )
    ahead = F.unix_millis(window) >= arrived + F.lit(CLOCK_AHEAD_MS)
    delay_ms = BIN_MS + LATENESS_MS + CLOCK_AHEAD_MS
    timed = rows.where(~ahead).withWatermark(window, f"{delay_ms} milliseconds").unionAll(rows.where(ahead))
    in_time = arrived <= F.unix_millis(window) + F.lit(BIN_MS + LATENESS_MS)
    return timed.where(F.when(F.col("decided") & F.col("client_ip").isNotNull(), in_time)).select(
        "waf", "client_ip", "unixtime", window
    )


def block_returns_stream(
    raw: DataFrame, rules: Sequence[str] = (C.RATE_LIMIT_RULE,), horizon_ms: int = C.RETURN_HORIZON_MS
) -> DataFrame:
    """The rows of ``returns_after_block``, each emitted once when it is final."""
    client = ["waf", "client_ip"]
    blocked = (F.col("action") == F.lit(C.BLOCK_ACTION)) & F.col("terminatingruleid").isin(list(rules))
    windows = (
        _decided(raw, blocked, "time_window")
        .groupBy(*client, "time_window")
        .agg(F.count(F.lit(1)).alias("blocks"), F.max("unixtime").alias("last"))
    )
    until = F.col("last") + F.lit(horizon_ms)
    bins = F.sequence(floor_div(F.col("last"), BIN_MS), floor_div(until, BIN_MS))
    windows = windows.withColumn("bin", F.explode(bins)).alias("blocked")
    allowed = (
        _decided(raw, F.col("action") == F.lit(C.ALLOW_ACTION), "allowed_window")
        .select(*client, floor_div(F.col("unixtime"), BIN_MS).alias("bin"), "unixtime", "allowed_window")
        .alias("allowed")
    )
    latest = f"INTERVAL {horizon_ms + BIN_MS} MILLISECONDS"
    same = F.expr(f"""
        blocked.waf = allowed.waf AND blocked.client_ip = allowed.client_ip AND blocked.bin = allowed.bin
        AND unixtime > last AND unixtime <= last + {horizon_ms}
        AND allowed_window >= time_window AND allowed_window <= time_window + {latest}""")
    return (
        windows.join(allowed, same, "left_outer")
        .select("blocked.waf", "blocked.client_ip", "time_window", "blocks", (F.col("unixtime") - F.col("last")).alias("delay"))
        .groupBy(*client, "time_window")
        .agg(F.max("blocks").alias("blocks"), F.count("delay").alias("returns"), F.min("delay").alias("first_return_ms"))
    )
