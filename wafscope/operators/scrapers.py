"""Scraper forensics: sessions that rotate user agents, and what they fetched.

A session is the value of the ``session`` cookie; there is no inactivity gap.
A session is a scraper when its candidate requests carry more than nine
distinct user agents, a missing user agent counting as one value.  All
operators take parsed request rows (``normalize.parsed``); ``partition_by``
repeats the computation independently within each group (normally
``("waf", "day")``), so one pass covers the whole log.

Joins against the session set are plain equi-joins: Spark's adaptive
execution measures the session set at run time and broadcasts it only when it
is below the broadcast threshold, and otherwise splits skewed sessions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wafscope import config as C
from wafscope.functions import count_distinct_keep_null, floor_div, hour_of_day
from wafscope.functions.networks import client_network
from wafscope.operators.topk import count_order, top_k


def has_session() -> Column:
    return F.col("c_session").isNotNull() & (F.col("c_session") != F.lit(""))


def scraper_candidates(known_bot_rules: Sequence[str] = C.KNOWN_BOT_RULES) -> Column:
    """Requests that may mark their session as a scraper.

    A non-empty session, the non-browser signal explicitly false, and a
    terminating rule that is not one of the known-bot allow rules.
    """
    return (
        has_session()
        & ~F.col("signal_nobrowser")
        & F.col("terminating_rule").isNotNull()
        & ~F.col("terminating_rule").isin(list(known_bot_rules))
    )


def scraper_sessions(
    requests: DataFrame,
    max_user_agents: int = C.SCRAPER_MAX_USER_AGENTS,
    partition_by: Sequence[str] = (),
    known_bot_rules: Sequence[str] = C.KNOWN_BOT_RULES,
) -> DataFrame:
    """Sessions whose candidate requests carry more than ``max_user_agents`` agents.

    The distinct count is exact and counts a missing user agent once.  It
    plans as a two-level aggregation, (session, agent) pairs first, so even a
    session holding most of a day's rows is reduced map-side before any
    shuffle.
    """
    return (
        requests.where(scraper_candidates(known_bot_rules))
        .groupBy(*partition_by, "c_session")
        .agg(count_distinct_keep_null(F.col("user_agent")).alias("user_agents"))
        .where(F.col("user_agents") > F.lit(max_user_agents))
    )


def scraper_requests(
    requests: DataFrame, sessions: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """All requests of the scraper sessions, candidates or not."""
    keys = [*partition_by, "c_session"]
    return requests.join(sessions.select(*keys), keys, "left_semi")


def tag_scraped(
    requests: DataFrame, sessions: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Every request plus ``scraped``: whether its session is a scraper session.

    Requests without a session would all share one NULL join key and land in
    a single shuffle partition; they get a spread key instead (a hash of the
    row behind a NUL prefix), and the join condition also requires a
    session, so those keys can never match.
    """
    spread = F.concat(
        F.lit("\u0000"),
        F.xxhash64("unixtime", "client_ip", "user_agent", "uri").cast("string"),
    )
    left = requests.withColumn("_key", F.when(has_session(), F.col("c_session")).otherwise(spread))
    marked = sessions.select(
        *[F.col(k).alias(f"_s_{k}") for k in partition_by],
        F.col("c_session").alias("_s_key"),
        F.lit(True).alias("_scraped"),
    )
    cond = (left["_key"] == marked["_s_key"]) & has_session()
    for k in partition_by:
        cond = cond & (left[k] == marked[f"_s_{k}"])
    joined = left.join(marked, cond, "left")
    return joined.select(
        *[F.col(c) for c in requests.columns],
        F.coalesce(F.col("_scraped"), F.lit(False)).alias("scraped"),
    )


def heavy_user_agents(
    scraped: DataFrame,
    min_requests: int = C.HEAVY_USER_AGENT_MIN_REQUESTS,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """User agents with more than ``min_requests`` requests inside scraper sessions."""
    return (
        scraped.groupBy(*partition_by, "user_agent")
        .agg(F.count(F.lit(1)).alias("num_requests"))
        .where(F.col("num_requests") > F.lit(min_requests))
    )


def scraped_urls(
    scraped: DataFrame, limit: int = C.SCRAPED_URLS_LIMIT, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Canonical URLs the scraper sessions requested most, top ``limit`` per group.

    Requests that agree in all that is counted are summed first, since every
    distinct count copies the rows that it gets.
    """
    keys = dict.fromkeys([*partition_by, "day", "uri_c", "user_agent", "uri", "c_session"])
    summed = scraped.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"), F.min("unixtime").alias("first"), F.max("unixtime").alias("last")
    )
    counted = summed.groupBy(*partition_by, "uri_c").agg(
        F.sum("requests").alias("num_requests"),
        F.array_sort(F.collect_set("day")).alias("days"),
        count_distinct_keep_null(F.col("user_agent")).alias("user_agents"),
        count_distinct_keep_null(F.col("uri")).alias("full_uris"),
        count_distinct_keep_null(F.col("c_session")).alias("sessions"),
        # UTC hour of the earliest request, and of the latest plus one.
        hour_of_day(F.min("first")).alias("first_hour"),
        (hour_of_day(F.max("last")) + F.lit(1)).alias("last_hour"),
    )
    return top_k(counted, count_order(["uri_c"]), limit, partition_by)


def _whole_hours() -> Column:
    """Full hours from ``_first`` to ``_last`` (seconds), as a clock without days shows them."""
    hours = F.call_function("div", F.col("_last") - F.col("_first"), F.lit(3600))
    return F.pmod(hours, F.lit(24)).cast("long")


def heavy_agent_profile(
    requests: DataFrame,
    min_requests: int = C.HEAVY_USER_AGENT_MIN_REQUESTS,
    limit: int = C.SCRAPER_USER_AGENTS_LIMIT,
    partition_by: Sequence[str] = (),
    max_user_agents: int = C.SCRAPER_MAX_USER_AGENTS,
) -> DataFrame:
    """``scraper_user_agents`` from one pass over the requests.

    Requests are first summed by session and user agent.  From these sums
    follow the scraper sessions, the heavy agents and their totals, so neither
    set has to be found beforehand and joined.
    """
    seconds = floor_div(F.col("unixtime"), 1000)
    sums = (
        requests.groupBy(*partition_by, F.when(has_session(), F.col("c_session")).alias("session"), "user_agent")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(scraper_candidates()).alias("candidates"),
            F.min(seconds).alias("_first"),
            F.max(seconds).alias("_last"),
        )
    )
    # Without a session there is nothing to count, and the rows stay spread out.
    alone = F.when(F.col("session").isNull(), F.col("user_agent"))
    agents = F.count_if(F.col("candidates") > 0).over(Window.partitionBy(*partition_by, "session", alone))
    in_scraper = F.col("session").isNotNull() & (agents > F.lit(max_user_agents))
    keys = [*partition_by, "user_agent"]
    counted = (
        sums.where(F.col("user_agent").isNotNull() | F.col("session").isNotNull())
        .withColumn("scraped", F.when(in_scraper, F.col("requests")).otherwise(F.lit(0)))
        .groupBy(*keys)
        .agg(
            F.sum("requests").alias("num_requests"),
            F.sum("scraped").alias("num_scraped"),
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
        )
        .where(F.col("user_agent").isNotNull() & (F.col("num_scraped") > F.lit(min_requests)))
        .select(
            *keys, "num_requests", "num_scraped", (F.col("num_requests") - F.col("num_scraped")).alias("diff"),
            _whole_hours().alias("window_in_hours"),
        )
    )
    return top_k(counted, count_order(["user_agent"]), limit, partition_by)


def scraper_user_agents(
    requests: DataFrame,
    sessions: DataFrame,
    heavy: DataFrame,
    limit: int = C.SCRAPER_USER_AGENTS_LIMIT,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Each heavy scraper agent over all its traffic: total, scraped, rest, span.

    The semi-join to the few heavy agents runs first, so the tagging join only
    sees their traffic, never the cookie-less bulk of the day.
    """
    keys = [*partition_by, "user_agent"]
    rows = requests.join(heavy.select(*keys), keys, "left_semi")
    seconds = floor_div(F.col("unixtime"), 1000)
    counted = (
        tag_scraped(rows, sessions, partition_by)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("num_requests"),
            F.count_if(F.col("scraped")).alias("num_scraped"),
            F.max(seconds).alias("_last"),
            F.min(seconds).alias("_first"),
        )
        .select(
            *keys,
            "num_requests",
            "num_scraped",
            (F.col("num_requests") - F.col("num_scraped")).alias("diff"),
            _whole_hours().alias("window_in_hours"),
        )
    )
    return top_k(counted, count_order(["user_agent"]), limit, partition_by)


def scraped_products(
    scraped: DataFrame,
    heavy: DataFrame,
    limit: int = C.SCRAPED_PRODUCTS_LIMIT,
    product_uri: str = C.PRODUCT_URI,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Distinct products heavy agents fetched on product pages inside scraper sessions.

    A missing product is kept as one NULL row, sorted last.
    """
    keys = [*partition_by, "user_agent"]
    products = (
        scraped.where(F.col("uri") == F.lit(product_uri))
        .join(heavy.select(*keys), keys, "left_semi")
        .select(*partition_by, "product")
        .distinct()
    )
    return top_k(products, [F.asc_nulls_last("product")], limit, partition_by)


def heavy_agent_products(
    requests: DataFrame,
    min_requests: int = C.HEAVY_USER_AGENT_MIN_REQUESTS,
    limit: int = C.SCRAPED_PRODUCTS_LIMIT,
    partition_by: Sequence[str] = (),
    max_user_agents: int = C.SCRAPER_MAX_USER_AGENTS,
    product_uri: str = C.PRODUCT_URI,
) -> DataFrame:
    """``scraped_products`` from one pass over the requests.

    Requests are first summed by session, user agent and product.  From these
    sums follow the scraper sessions and the heavy agents.
    """
    page = F.when(F.col("uri") == F.lit(product_uri), F.struct("product"))  # NULL for other pages
    sums = (
        requests.where(has_session())
        .groupBy(*partition_by, "c_session", "user_agent", page.alias("page"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(scraper_candidates()).alias("candidates"))
    )
    of_agent = Window.partitionBy(*partition_by, "c_session", "user_agent").orderBy(F.desc("candidates"))
    first = (F.row_number().over(of_agent) == 1) & (F.col("candidates") > 0)
    products = (
        sums.withColumn("new_agent", first)
        .withColumn("agents", F.count_if("new_agent").over(Window.partitionBy(*partition_by, "c_session")))
        .where((F.col("agents") > F.lit(max_user_agents)) & F.col("user_agent").isNotNull())
        .withColumn("total", F.sum("requests").over(Window.partitionBy(*partition_by, "user_agent")))
        .where((F.col("total") > F.lit(min_requests)) & F.col("page").isNotNull())
        .select(*partition_by, "page.product").distinct()
    )
    return top_k(products, [F.asc_nulls_last("product")], limit, partition_by)


def scraper_session_profile(scraped: DataFrame) -> DataFrame:
    """Requests, IPs, agents, URLs, days, blocks and time span of each scraper session."""
    return scraped.groupBy("c_session").agg(
        F.count(F.lit(1)).alias("num_requests"),
        count_distinct_keep_null(F.col("client_ip")).alias("ips"),
        count_distinct_keep_null(F.col("user_agent")).alias("user_agents"),
        count_distinct_keep_null(F.col("uri_c")).alias("uris"),
        F.array_sort(F.collect_set("day")).alias("days"),
        F.count_if(F.col("action") == F.lit(C.BLOCK_ACTION)).alias("blocked"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def user_agent_session_share(tagged: DataFrame) -> DataFrame:
    """Traffic of every user agent inside and outside scraper sessions."""
    return tagged.groupBy("user_agent").agg(
        F.count(F.lit(1)).alias("num_requests"),
        F.count_if(F.col("scraped")).alias("num_scraped"),
        (F.count(F.lit(1)) - F.count_if(F.col("scraped"))).alias("diff"),
        F.count_if(~has_session()).alias("no_cookie"),
    )


def scraper_hourly_activity(scraped: DataFrame, product_uri: str = C.PRODUCT_URI) -> DataFrame:
    """Hour-by-hour requests and active sessions of the scraper sessions."""
    from wafscope.functions import utc_hour

    return (
        scraped.where(F.col("unixtime").isNotNull())
        .groupBy(utc_hour(F.col("unixtime")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("num_requests"),
            F.count_distinct("c_session").alias("sessions"),
            count_distinct_keep_null(F.col("user_agent")).alias("user_agents"),
            F.count_if(F.col("uri") == F.lit(product_uri)).alias("product_pages"),
        )
    )


def scraped_product_share(tagged: DataFrame, product_uri: str = C.PRODUCT_URI) -> DataFrame:
    """Share of each product's product-page traffic that came from scraper sessions."""
    return (
        tagged.where(F.col("uri") == F.lit(product_uri))
        .groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("num_requests"),
            F.count_if(F.col("scraped")).alias("num_scraped"),
        )
        .withColumn("share", F.col("num_scraped").cast("double") / F.col("num_requests"))
    )


def top_products(
    requests: DataFrame,
    k: int = C.TOP_PRODUCTS_LIMIT,
    product_uri: str = C.PRODUCT_URI,
    partition_by: Sequence[str] = ("waf", "day"),
) -> DataFrame:
    """Most requested products per partition, with their distinct sessions."""
    counted = (
        requests.where((F.col("uri") == F.lit(product_uri)) & F.col("product").isNotNull())
        .groupBy(*partition_by, "product")
        .agg(
            F.count(F.lit(1)).alias("num_requests"),
            F.count_distinct(F.when(has_session(), F.col("c_session"))).alias("sessions"),
        )
    )
    ranked = top_k(counted, count_order(["product"]), k, partition_by, rank_col="rank")
    return ranked.select(
        *partition_by, F.col("rank").cast("int").alias("rank"), "product", "num_requests", "sessions"
    )


def multi_day_sessions(requests: DataFrame, sessions_all_days: DataFrame) -> DataFrame:
    """Session cookies seen on more than one day partition of a firewall.

    ``scraper_days`` counts the days on which the session was a scraper; the
    per-day flags are attached per (waf, day, session) before the final
    aggregation, so no per-session list of days is ever joined.
    """
    per_day = (
        requests.where(has_session())
        .groupBy("waf", "c_session", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    flagged = per_day.join(
        sessions_all_days.select("waf", "day", "c_session").withColumn("_s", F.lit(1)),
        ["waf", "day", "c_session"],
        "left",
    )
    return (
        flagged.groupBy("waf", "c_session")
        .agg(
            F.array_sort(F.collect_list("day")).alias("days"),
            F.sum("n").cast("long").alias("num_requests"),
            F.count("_s").alias("scraper_days"),
        )
        .where(F.size("days") >= 2)
    )


def session_rate_peaks(requests: DataFrame) -> DataFrame:
    """Peak five-minute request count of every session per firewall and day."""
    buckets = (
        requests.where(F.col("unixtime").isNotNull() & has_session())
        .groupBy("waf", "day", "c_session", "time_window")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return buckets.groupBy("waf", "day", "c_session").agg(
        F.max("n").alias("peak"),
        # Largest count first, then earliest window: the max of (n, -window).
        F.max_by(
            F.col("time_window"),
            F.struct(F.col("n"), -F.unix_micros(F.col("time_window"))),
        ).alias("peak_window"),
        F.sum("n").cast("long").alias("num_requests"),
        F.count(F.lit(1)).alias("windows"),
    )


def scraper_ip_footprint(tagged_all_days: DataFrame) -> DataFrame:
    """Client IPs of scraper sessions across the log, with their total traffic.

    ``tagged_all_days`` carries ``scraped`` per row, judged within the row's
    own (waf, day) partition.
    """
    scraped = F.col("scraped")
    return (
        tagged_all_days.groupBy("waf", "client_ip")
        .agg(
            F.count_if(scraped).alias("scraper_requests"),
            F.count_distinct(F.when(scraped, F.col("c_session"))).alias("sessions"),
            F.count(F.lit(1)).alias("total_requests"),
            F.count_distinct(F.when(scraped, F.col("day"))).alias("days"),
        )
        .where(F.col("scraper_requests") > 0)
    )


def deny_list_proposal(tagged: DataFrame, rules: DataFrame, min_share: float = C.DENY_MIN_SCRAPED_SHARE) -> DataFrame:
    """Client networks with at least ``min_share`` of their requests in scraper sessions.

    ``allow_listed`` counts the requests that an allow rule let through: traffic
    a ban would hit.  Requests are summed by address and rule first, so a busy
    network is small before its addresses meet.
    """
    allowed = rules.where("list_kind = 'allow'").select("waf", F.col("rule_id").alias("terminating_rule")).distinct()
    counted = (
        tagged.where(F.col("client_ip").isNotNull())
        .groupBy("waf", "client_ip", "terminating_rule")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if("scraped").alias("scraped"))
        .join(allowed.withColumn("allowed", F.lit(True)), ["waf", "terminating_rule"], "left")
    )
    return (
        counted.withColumn("network", client_network(F.col("client_ip")))
        .where(F.col("network").isNotNull())
        .groupBy("waf", "network")
        .agg(
            F.sum("requests").alias("num_requests"), F.sum("scraped").alias("num_scraped"),
            F.count_distinct("client_ip").alias("client_ips"),
            F.sum(F.when(F.col("allowed"), F.col("requests")).otherwise(0)).alias("allow_listed"),
        )
        .where((F.col("num_scraped") > 0) & (F.col("num_scraped") / F.col("num_requests") >= F.lit(min_share)))
    )
