"""Rate-limit analysis: who was blocked, and who was fastest per five minutes.

Every operator takes parsed request rows (``normalize.parsed``) restricted to
the scope the caller wants: one firewall and day, or the whole log with
``partition_by=("waf", "day")`` to compute the same report for every
partition in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafscope import config as C
from wafscope.operators.topk import count_order, top_k

IP_IDENTITY = ("client_ip", "country")
USER_AGENT_IDENTITY = ("bot_name", "bot_category", "user_agent")


def blocked_by(rules: Sequence[str]) -> Column:
    """Requests blocked (action exactly ``BLOCK``) by one of ``rules``."""
    return (F.col("action") == F.lit(C.BLOCK_ACTION)) & F.col("terminating_rule").isin(list(rules))


def unlisted(rules: Sequence[str] = C.UNLISTED_RULES) -> Column:
    """Traffic no allow or deny list decided; the action is not checked."""
    return F.col("terminating_rule").isin(list(rules))


def unlisted_bots(
    rules: Sequence[str] = C.UNLISTED_RULES,
    ignore: Sequence[str] = C.IGNORED_BOT_USER_AGENTS,
) -> Column:
    """Unlisted traffic of self-declared non-browsers, minus ignored agents.

    A NULL signal or a NULL user agent fails the predicate.
    """
    return (
        unlisted(rules)
        & F.col("signal_nobrowser")
        & F.col("user_agent").isNotNull()
        & ~F.col("user_agent").isin(list(ignore))
    )


def blocked_requests(
    requests: DataFrame,
    identity: Sequence[str],
    rules: Sequence[str] = (C.RATE_LIMIT_RULE,),
    limit: int = C.BLOCKED_LIMIT,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Blocked requests per identity and rule, largest first, top ``limit``."""
    keys = [*identity, "terminating_rule"]
    counted = (
        requests.where(blocked_by(rules))
        .groupBy(*partition_by, *keys)
        .agg(F.count(F.lit(1)).alias("num_requests"))
    )
    return top_k(counted, count_order(keys), limit, partition_by)


def fastest_identities(
    requests: DataFrame,
    identity: Sequence[str],
    min_rate: int,
    where: Column | str | None = None,
    limit: int = C.FASTEST_LIMIT,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Requests per identity and five-minute bucket, above ``min_rate``.

    ``where`` is an optional caller predicate (``Column`` or SQL text) over
    the request fields, applied before counting.
    """
    rows = requests
    if where is not None:
        rows = rows.where(F.expr(where) if isinstance(where, str) else where)
    keys = [*identity, "time_window"]
    counted = (
        rows.groupBy(*partition_by, *keys)
        .agg(F.count(F.lit(1)).alias("num_requests"))
        .where(F.col("num_requests") > F.lit(min_rate))
    )
    return top_k(counted, count_order(keys), limit, partition_by)


def blocked_ips(
    requests: DataFrame,
    rules: Sequence[str] = (C.RATE_LIMIT_RULE,),
    limit: int = C.BLOCKED_LIMIT,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Client IPs blocked by the rate-limit rule, with their request counts."""
    return blocked_requests(requests, IP_IDENTITY, rules, limit, partition_by)


def blocked_user_agents(
    requests: DataFrame,
    rules: Sequence[str] = (C.RATE_LIMIT_RULE,),
    limit: int = C.BLOCKED_LIMIT,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Bot identities blocked by the rate-limit rule."""
    return blocked_requests(requests, USER_AGENT_IDENTITY, rules, limit, partition_by)


def fastest_ips(
    requests: DataFrame,
    min_rate: int = C.FAST_IP_MIN_RATE,
    limit: int = C.FASTEST_LIMIT,
    where: Column | str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Fastest client IPs per five minutes among unlisted traffic."""
    rows = requests.where(unlisted())
    return fastest_identities(rows, IP_IDENTITY, min_rate, where, limit, partition_by)


def fastest_bot_user_agents(
    requests: DataFrame,
    min_rate: int = C.FAST_BOT_MIN_RATE,
    limit: int = C.FASTEST_LIMIT,
    ignore: Sequence[str] = C.IGNORED_BOT_USER_AGENTS,
    partition_by: Sequence[str] = (),
    where: Column | str | None = None,
) -> DataFrame:
    """Fastest self-declared non-browser agents per five minutes, unlisted traffic."""
    rows = requests.where(unlisted_bots(ignore=ignore))
    return fastest_identities(rows, USER_AGENT_IDENTITY, min_rate, where, limit, partition_by)


def rate_limit_coverage(requests: DataFrame, min_rate: int = C.FAST_IP_MIN_RATE) -> DataFrame:
    """How much of each over-rate IP bucket the rate-limit rule blocked.

    Buckets are grouped over the whole log, so late deliveries join the
    bucket of their event time.
    """
    rule = F.col("terminating_rule")
    blocked = F.col("action") == F.lit(C.BLOCK_ACTION)
    rate_blocked = blocked & (rule == F.lit(C.RATE_LIMIT_RULE))
    return (
        requests.where(F.col("unixtime").isNotNull() & F.col("client_ip").isNotNull())
        .groupBy("waf", "client_ip", "country", "time_window")
        .agg(
            F.count(F.lit(1)).alias("num_requests"),
            F.count_if(rate_blocked).alias("rate_blocked"),
            F.count_if(blocked & ~F.coalesce(rule == F.lit(C.RATE_LIMIT_RULE), F.lit(False))).alias(
                "other_blocked"
            ),
            F.count_if(F.col("action") == F.lit("ALLOW")).alias("allowed"),
        )
        .where(F.col("num_requests") > F.lit(min_rate))
    )


def bot_rate_peaks(
    requests: DataFrame,
    min_rate: int = C.FAST_BOT_MIN_RATE,
    ignore: Sequence[str] = C.IGNORED_BOT_USER_AGENTS,
) -> DataFrame:
    """Largest over-rate bot bucket of every (waf, day) partition, before any limit.

    Partitions without such a bucket are present with peak 0, so the result
    has one row per partition of the input.
    """
    counted = (
        requests.where(unlisted_bots(ignore=ignore))
        .groupBy("waf", "day", *USER_AGENT_IDENTITY, "time_window")
        .agg(F.count(F.lit(1)).alias("num_requests"))
        .where(F.col("num_requests") > F.lit(min_rate))
        .groupBy("waf", "day")
        .agg(F.max("num_requests").alias("peak"))
    )
    partitions = requests.select("waf", "day").distinct()
    return partitions.join(counted, ["waf", "day"], "left").select(
        "waf", "day", F.coalesce(F.col("peak"), F.lit(0)).cast("long").alias("peak")
    )


SIMULATED_COUNTS = ("identities", "windows", "excess", "scraped", "rate_blocked")


def simulate_rates(
    tagged: DataFrame, firewalls: DataFrame, rates: Sequence[int], where: Column | str | None = None
) -> DataFrame:
    """What each of ``rates`` requests per five minutes would have caught.

    ``tagged`` holds request rows with ``scraped``; ``firewalls`` names every
    ``waf`` that gets rows, with zeros where nothing was fast.  Client IPs and
    bot identities are counted in the same pass, and the rates are compared
    with the finished window counts, so further rates cost no further scan.
    """
    rows = tagged.where(unlisted() & F.col("unixtime").isNotNull())
    if where is not None:
        rows = rows.where(F.expr(where) if isinstance(where, str) else where)
    no_text = F.lit(None).cast("string")
    who = F.array(
        F.struct(F.lit("ip").alias("identity"), F.col("client_ip").alias("a"), F.col("country").alias("b"), no_text.alias("c")),
        F.struct(F.lit("user_agent").alias("identity"), *[F.col(c).alias(n) for c, n in zip(USER_AGENT_IDENTITY, "abc")]),
    )
    blocked = F.coalesce(blocked_by([C.RATE_LIMIT_RULE]), F.lit(False))
    windows = (
        rows.select("waf", "time_window", "scraped", blocked.alias("blocked"), F.explode(who).alias("who"))
        .groupBy("waf", "who", "time_window")
        .agg(
            F.count(F.lit(1)).alias("requests"), F.count_if("scraped").alias("scraped"),
            F.count_if("blocked").alias("rate_blocked"),
        )
        .where(F.col("requests") > F.lit(min(rates)))
    )
    rate = F.explode(F.array(*[F.lit(r).cast("bigint") for r in rates])).alias("rate")
    caught = (
        windows.select("*", rate).where("requests > rate")
        .groupBy("waf", F.col("who.identity").alias("identity"), "rate")
        .agg(
            F.count_distinct("who").alias("identities"), F.count(F.lit(1)).alias("windows"),
            F.sum(F.col("requests") - F.col("rate")).alias("excess"), F.sum("scraped").alias("scraped"),
            F.sum("rate_blocked").alias("rate_blocked"),
        )
    )
    grid = firewalls.select("waf").distinct().select("waf", F.explode(F.array(F.lit("ip"), F.lit("user_agent"))).alias("identity"))
    return grid.select("*", rate).join(caught, ["waf", "identity", "rate"], "left").na.fill(0, list(SIMULATED_COUNTS))
