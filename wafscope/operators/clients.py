"""What single clients do over time: visits without a cookie, and returns after a block.

A flooding client can send a third of the log.  Both operators therefore sum a
client's requests by short stretches of time before they look at its course, so
no task holds all requests of one client.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wafscope import config as C
from wafscope.functions import event_time, floor_div
from wafscope.operators.scrapers import has_session
from wafscope.session import checkpoint_dir

BIN_MS = C.RATE_BUCKET_SECONDS * 1000


def visits(requests: DataFrame, gap_ms: int = C.VISIT_GAP_MS) -> DataFrame:
    """Visits of clients without a session cookie; more than ``gap_ms`` of silence ends one.

    A client is an address with a user agent on one firewall, a missing agent
    being an agent too.  Requests that lie in the same stretch of ``gap_ms``
    are always of one visit, so only the stretches are put in order.
    """
    checkpoint_dir(requests.sparkSession)
    client = ["waf", "client_ip", "agent"]
    pages = (
        requests.where(F.col("unixtime").isNotNull() & F.col("client_ip").isNotNull() & ~has_session())
        .withColumn("agent", F.struct("user_agent"))  # equal to another one without a user agent
        .groupBy(*client, floor_div(F.col("unixtime"), gap_ms).alias("stretch"), "uri")
        .agg(
            F.min("unixtime").alias("first"), F.max("unixtime").alias("last"), F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("action") == F.lit(C.BLOCK_ACTION)).alias("blocks"),
        )
        .checkpoint()
    )
    course = Window.partitionBy(*client).orderBy("stretch")
    silence = F.col("first") - F.lag("last").over(course)
    begins = F.when(F.coalesce(silence, F.lit(gap_ms + 1)) > gap_ms, F.col("stretch"))
    stretches = (
        pages.groupBy(*client, "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("begins", begins)
        .select(*client, "stretch", F.last("begins", ignorenulls=True).over(course).alias("visit"))
    )
    return (
        pages.join(stretches, [*client, "stretch"])
        .groupBy(*client, "visit", "uri")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"), F.sum("blocks").alias("blocks"))
        .groupBy(*client, "visit")
        .agg(
            event_time(F.min("first")).alias("started"), event_time(F.max("last")).alias("ended"),
            F.sum("requests").alias("num_requests"), F.count("uri").alias("uris"), F.sum("blocks").alias("blocked"),
        )
        .select("waf", "client_ip", "agent.user_agent", "started", "ended", "num_requests", "uris", "blocked")
    )


def returns_after_block(
    requests: DataFrame, rules: Sequence[str] = (C.RATE_LIMIT_RULE,), horizon_ms: int = C.RETURN_HORIZON_MS
) -> DataFrame:
    """How often and how soon clients got through within ``horizon_ms`` of being blocked.

    One row for each client and five-minute window with blocks by ``rules``;
    the time runs from the window's last block.  Requests meet the windows by
    five-minute bins.  Only the first and the last bin of a horizon need single
    requests; those between count as a whole.
    """
    checkpoint_dir(requests.sparkSession)
    client = ["waf", "client_ip"]
    rows = requests.where(F.col("unixtime").isNotNull() & F.col("client_ip").isNotNull())
    blocked = (F.col("action") == F.lit(C.BLOCK_ACTION)) & F.col("terminating_rule").isin(list(rules))
    windows = (
        rows.where(blocked).groupBy(*client, "time_window")
        .agg(F.count(F.lit(1)).alias("blocks"), F.max("unixtime").alias("last")).checkpoint()
    )
    allowed = (
        rows.where(F.col("action") == F.lit(C.ALLOW_ACTION)).join(windows.select(*client).distinct(), client, "left_semi")
        .select(*client, floor_div(F.col("unixtime"), BIN_MS).alias("bin"), "unixtime")
    )
    until = F.col("last") + F.lit(horizon_ms)
    ends = [floor_div(F.col("last"), BIN_MS), floor_div(until, BIN_MS)]
    bins = windows.select(*client, "time_window", "last", F.explode(F.sequence(*ends)).alias("bin"))
    at_end = F.col("bin").isin(*ends)
    inside = bins.where(~at_end).join(
        allowed.groupBy(*client, "bin").agg(F.count(F.lit(1)).alias("returns"), F.min("unixtime").alias("first")), [*client, "bin"]
    )
    single = (
        bins.where(at_end).join(allowed, [*client, "bin"])
        .where((F.col("unixtime") > F.col("last")) & (F.col("unixtime") <= until))
        .groupBy(*client, "time_window", "last").agg(F.count(F.lit(1)).alias("returns"), F.min("unixtime").alias("first"))
    )
    columns = [*client, "time_window", "blocks", "returns", "delay"]
    found = [
        part.withColumns({"blocks": F.lit(0), "delay": F.col("first") - F.col("last")}).select(*columns) for part in (inside, single)
    ]
    none = windows.withColumns({"returns": F.lit(0), "delay": F.lit(None).cast("bigint")}).select(*columns)
    return none.unionAll(found[0]).unionAll(found[1]).groupBy(*client, "time_window").agg(
        F.sum("blocks").alias("blocks"), F.sum("returns").alias("returns"), F.min("delay").alias("first_return_ms")
    )
