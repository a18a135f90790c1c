"""Surges in a firewall's whole traffic, also when no single client stands out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wafscope import config as C
from wafscope.session import checkpoint_dir


def traffic_surges(requests: DataFrame, factor: float = C.SURGE_FACTOR, min_requests: int = C.SURGE_MIN_REQUESTS) -> DataFrame:
    """Runs of five-minute windows with over ``min_requests`` and over ``factor`` times the usual traffic.

    Usual is the median of the firewall's windows within twelve hours.  Requests
    are summed by window and client once; the courses of time that are ordered
    hold one row for each five minutes of a firewall, however busy it is.
    """
    checkpoint_dir(requests.sparkSession)
    clients = (
        requests.where(F.col("unixtime").isNotNull())
        .groupBy("waf", "time_window", "client_ip")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("action") == F.lit(C.BLOCK_ACTION)).alias("blocks"))
        .checkpoint()
    )
    start = F.unix_seconds("time_window")
    course = Window.partitionBy("waf").orderBy(start)
    near = course.rangeBetween(-C.SURGE_BASELINE_SECONDS, C.SURGE_BASELINE_SECONDS)
    high = (
        clients.groupBy("waf", "time_window").agg(F.sum("requests").alias("total"))
        .withColumn("baseline", F.percentile("total", 0.5).over(near))
        .where((F.col("total") > F.lit(min_requests)) & (F.col("total") > F.lit(factor) * F.col("baseline")))
    )
    follows = F.coalesce(start - F.lag(start).over(course) == F.lit(C.RATE_BUCKET_SECONDS), F.lit(False))
    first = F.when(~follows, F.struct(F.col("time_window").alias("started"), "baseline"))
    surges = high.withColumn("first", first).select(
        "waf", "time_window", F.last("first", ignorenulls=True).over(course).alias("surge")
    )
    by_client = (
        clients.join(surges, ["waf", "time_window"]).groupBy("waf", "surge", "client_ip")
        .agg(F.max("time_window").alias("last"), F.sum("requests").alias("requests"), F.sum("blocks").alias("blocks"))
    )
    # The smallest of these is the busiest client, and of several the first by name.
    rank = F.when(F.col("client_ip").isNotNull(), F.struct((-F.col("requests")).alias("less"), "client_ip"))
    return (
        by_client.groupBy("waf", "surge")
        .agg(
            F.max("last").alias("last"), F.sum("requests").alias("num_requests"), F.sum("blocks").alias("blocked"),
            F.count("client_ip").alias("client_ips"), F.min(rank).alias("top"),
        )
        .select(
            "waf", "surge.started", F.timestamp_seconds(F.unix_seconds("last") + F.lit(C.RATE_BUCKET_SECONDS)).alias("ended"),
            "num_requests", "surge.baseline", "blocked", "client_ips",
            F.col("top.client_ip").alias("top_client_ip"), (-F.col("top.less")).alias("top_requests"),
        )
    )
