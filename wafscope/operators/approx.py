"""Approximate statistics for logs too large for exact distinct counts or sorts.

All of them are single-pass aggregations with bounded per-group state
(HyperLogLog++ sketches, Greenwald-Khanna quantile summaries), so a partition
holding a third of the log costs one partial aggregate per map task, never a
per-group list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wafscope import config as C
from wafscope.operators.scrapers import scraper_candidates

# HyperLogLog++ relative standard deviation; 1% keeps 99.99% of estimates
# well within a 5% relative error.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 1000


def approx_distinct_ips(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact row count and estimated distinct client IPs per firewall and day."""
    return raw.groupBy("waf", "day").agg(
        F.count(F.lit(1)).alias("num_requests"),
        F.approx_count_distinct("httprequest.clientip", rsd).cast("double").alias("client_ips_est"),
    )


def approx_delivery_lag(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 95th and 99th percentile of delivery delay in seconds per partition."""
    delay = (F.unix_millis(F.col("ingested_at")) - F.col("timestamp")) / F.lit(1000.0)
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return (
        raw.where(F.col("timestamp").isNotNull())
        .groupBy("waf", "day")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "waf",
            "day",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p95"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_heavy_ips(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Client IPs sending at least ``min_share`` of their partition's requests.

    Per-IP counts are exact aggregates (partially combined on the map side, so
    a flooding IP costs one row per map task); only IPs that can reach the
    share survive, and the partition total joins back as one row per
    partition.  Shares are therefore exact, well inside the allowed error.
    """
    ip = F.col("httprequest.clientip")
    totals = raw.groupBy("waf", "day").agg(F.count(F.lit(1)).alias("_n"))
    per_ip = (
        raw.where(ip.isNotNull())
        .groupBy("waf", "day", ip.alias("client_ip"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    return (
        per_ip.join(totals, ["waf", "day"])
        .where(F.col("_c") >= F.lit(min_share) * F.col("_n"))
        .select("waf", "day", "client_ip", (F.col("_c") / F.col("_n")).alias("share_est"))
    )


def _never_empty(text: Column) -> Column:
    """Text that stays different for different values; sketches leave out empty text."""
    return F.concat(F.lit("."), text)


def approx_scraper_sessions(
    requests: DataFrame,
    max_user_agents: int = C.SCRAPER_MAX_USER_AGENTS,
    lg_buckets: int = 12,
) -> DataFrame:
    """Scraper sessions per firewall and day from HyperLogLog agent counts.

    The sketch starts small and grows to ``2 ** lg_buckets`` buckets only where
    a session needs them; most hold one or two agents.  A missing user agent
    is one more value: a flag adds one when any candidate row had none.
    """
    ua = F.col("user_agent")
    agents = F.hll_sketch_estimate(F.hll_sketch_agg(_never_empty(ua), lg_buckets))
    est = F.coalesce(agents, F.lit(0)) + F.max(F.when(ua.isNull(), 1).otherwise(0))
    return (
        requests.where(scraper_candidates())
        .groupBy("waf", "day", "c_session")
        .agg(est.cast("double").alias("user_agents_est"))
        .where(F.col("user_agents_est") > F.lit(max_user_agents))
    )


def daily_client_sketches(raw: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """One HyperLogLog sketch of the client IPs for each firewall and day partition.

    With ``2 ** 14`` buckets the standard error is 0.8%, and a sketch takes 16 KB.
    """
    return raw.groupBy("waf", "day").agg(F.hll_sketch_agg(_never_empty(F.col("httprequest.clientip")), lg_buckets).alias("clients"))


def distinct_clients_between(sketches: DataFrame) -> DataFrame:
    """Estimated distinct client IPs of every range of a firewall's days, from their sketches.

    For each first day, one pass over the later ones merges their sketches step
    by step, so a range costs one merge however long it is.
    """
    first = sketches.select("waf", F.col("day").alias("from_day"))
    days = first.join(sketches, "waf").where("from_day <= day")
    onwards = Window.partitionBy("waf", "from_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_sketch_estimate(F.hll_union_agg("clients").over(onwards))
    return days.select("waf", "from_day", F.col("day").alias("to_day"), merged.cast("double").alias("client_ips_est"))
