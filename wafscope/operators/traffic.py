"""Traffic overviews over the whole log: rules, countries, bots, hours, IPs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafscope import config as C
from wafscope.functions import count_distinct_keep_null, partition_date, url_host, utc_date, utc_hour
from wafscope.operators.scrapers import has_session

def _blocked():
    return F.col("action") == F.lit(C.BLOCK_ACTION)


def rule_hits(requests: DataFrame, with_client_ips: bool = True) -> DataFrame:
    """Requests per firewall, day partition, terminating rule and action."""
    aggs = [F.count(F.lit(1)).alias("num_requests")]
    if with_client_ips:
        aggs.append(F.count_distinct("client_ip").alias("client_ips"))
    return requests.groupBy("waf", "day", "terminating_rule", "action").agg(*aggs)


def country_traffic(requests: DataFrame) -> DataFrame:
    """Requests, blocks, challenges and distinct IPs per firewall, day and country."""
    return requests.groupBy("waf", "day", "country").agg(
        F.count(F.lit(1)).alias("num_requests"),
        F.count_if(_blocked()).alias("blocked"),
        F.count_if(F.col("action").isin("CAPTCHA", "CHALLENGE")).alias("challenged"),
        F.count_distinct("client_ip").alias("client_ips"),
    )


def verified_bot_traffic(requests: DataFrame) -> DataFrame:
    """Traffic of labelled bots per firewall and day."""
    return (
        requests.where(F.col("bot_name").isNotNull() | F.col("bot_category").isNotNull())
        .groupBy("waf", "day", "bot_name", "bot_category", "bot_verified")
        .agg(
            F.count(F.lit(1)).alias("num_requests"),
            F.count_if(_blocked()).alias("blocked"),
            F.count_distinct("user_agent").alias("user_agents"),
            F.count_distinct("client_ip").alias("client_ips"),
        )
    )


def hourly_traffic_profile(requests: DataFrame) -> DataFrame:
    """Requests per firewall and UTC event hour, with blocked and bot splits."""
    return (
        requests.where(F.col("unixtime").isNotNull())
        .groupBy("waf", utc_hour(F.col("unixtime")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("num_requests"),
            F.count_if(_blocked()).alias("blocked"),
            F.count_if(F.col("signal_nobrowser")).alias("nobrowser"),
            F.count_if(F.col("signal_botdatacenter")).alias("datacenter"),
            F.count_if(F.col("signal_automatedbrowser")).alias("automated"),
        )
    )


def ip_user_agent_diversity(
    requests: DataFrame, min_user_agents: int = C.SCRAPER_MAX_USER_AGENTS
) -> DataFrame:
    """Client IPs with more than ``min_user_agents`` distinct agents in one day."""
    return (
        requests.where(F.col("client_ip").isNotNull())
        .groupBy("waf", "day", "client_ip")
        .agg(
            F.count(F.lit(1)).alias("num_requests"),
            count_distinct_keep_null(F.col("user_agent")).alias("user_agents"),
            F.count_distinct(F.when(has_session(), F.col("c_session"))).alias("sessions"),
        )
        .where(F.col("user_agents") > F.lit(min_user_agents))
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per firewall and delivery day: other-date records and delivery delays."""
    ms = F.col("timestamp")
    delay = F.unix_millis(F.col("ingested_at")) - ms
    return raw.groupBy("waf", "day").agg(
        F.count(F.lit(1)).alias("num_requests"),
        F.count_if(ms.isNull()).alias("null_time"),
        F.count_if(utc_date(ms) != partition_date(F.col("day"))).alias("other_date"),
        F.count_if(delay > F.lit(600_000)).alias("late_10m"),
        F.max(delay).alias("max_delay_ms"),
    )


def _rule_catalogue(rules: DataFrame) -> DataFrame:
    """One (waf, rule) row with its list kind."""
    return rules.select(
        "waf",
        F.col("rule_id").alias("terminating_rule"),
        F.coalesce(F.col("list_kind"), F.lit("none")).alias("kind"),
    ).dropDuplicates(["waf", "terminating_rule"])


def traffic_by_rule_kind(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Requests per firewall and day by the kind of rule that decided them."""
    tagged = requests.join(_rule_catalogue(rules), ["waf", "terminating_rule"], "left")
    return (
        tagged.withColumn("kind", F.coalesce(F.col("kind"), F.lit("unlisted")))
        .groupBy("waf", "day", "kind")
        .agg(F.count(F.lit(1)).alias("num_requests"), F.count_if(_blocked()).alias("blocked"))
    )


def unknown_rule_ids(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Rule ids in the log that the catalogue does not list for that firewall.

    The log is aggregated per (waf, rule) first; only those few rows meet the
    catalogue.
    """
    per_rule = (
        requests.where(F.col("terminating_rule").isNotNull())
        .groupBy("waf", "terminating_rule")
        .agg(
            F.count(F.lit(1)).alias("num_requests"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    return per_rule.join(
        _rule_catalogue(rules).select("waf", "terminating_rule"),
        ["waf", "terminating_rule"],
        "left_anti",
    ).select(
        "waf",
        F.col("terminating_rule").alias("rule_id"),
        "num_requests",
        "first_seen",
        "last_seen",
    )


def referer_hosts(tagged: DataFrame) -> DataFrame:
    """Requests per firewall, day and referring host, and how many were scraped.

    ``tagged`` carries ``scraped`` per request (scraper sessions judged within
    each firewall and day).  A missing or relative referer has a NULL host,
    which forms its own group.
    """
    scraped = F.col("scraped")
    return (
        tagged.withColumn("referer_host", url_host(F.col("referer")))
        .groupBy("waf", "day", "referer_host")
        .agg(
            F.count(F.lit(1)).alias("num_requests"),
            F.count_if(scraped).alias("scraped_requests"),
            F.count_distinct(F.when(scraped, F.col("c_session"))).alias("scraper_sessions"),
        )
    )


def traffic_rollup(requests: DataFrame) -> DataFrame:
    """Requests, blocks and distinct IPs for every combination of firewall, day, country and rule.

    ``grouped_by`` names the columns that a row is about; the others are NULL.
    Requests are summed once before they are summed for each combination.  An
    address counts once in every combination of values it was seen with; these
    are found address by address, so no task holds them for many at a time.
    """
    names = ["waf", "day", "country", "rule_id"]
    by_ip = requests.groupBy("waf", "day", "country", F.col("terminating_rule").alias("rule_id"), "client_ip").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(_blocked()).alias("blocks")
    )
    sums = (
        by_ip.groupBy(*names).agg(F.sum("requests").alias("requests"), F.sum("blocks").alias("blocks"))
        .cube(*names).agg(
            F.grouping_id().cast("int").alias("subset"), F.sum("requests").alias("num_requests"), F.sum("blocks").alias("blocked")
        )
    )
    # Bit by bit, the first name first, a subset's number tells which columns it leaves out, as in grouping_id.
    subsets = [[name for i, name in enumerate(names) if not n >> (len(names) - 1 - i) & 1] for n in range(2 ** len(names))]

    def values(row: Column, subset: list[str]) -> Column:
        """The values as one text, in which NULL differs from all others."""
        return F.to_json(F.struct(F.lit(0).alias("_"), *[row[name].alias(name) for name in subset]))

    def combinations(subset: list[str]) -> Column:
        return F.array_distinct(F.transform("seen", lambda row: values(row, subset)))

    seen = by_ip.where(F.col("client_ip").isNotNull()).groupBy("client_ip").agg(F.collect_list(F.struct(*names)).alias("seen"))
    met = F.array(*[combinations(subset) for subset in subsets])
    addresses = (
        seen.select(F.posexplode(met).alias("subset", "met")).select("subset", F.explode("met").alias("key"))
        .groupBy("subset", "key").agg(F.count(F.lit(1)).alias("client_ips"))
    )
    key = F.element_at(F.array(*[values(F.struct(*names), subset) for subset in subsets]), F.col("subset") + 1)
    grouped_by = F.element_at(F.array(*[F.lit(",".join(subset)) for subset in subsets]), F.col("subset") + 1)
    return sums.withColumn("key", key).join(addresses, ["subset", "key"], "left").select(
        grouped_by.alias("grouped_by"), *names, "num_requests", "blocked",
        F.coalesce("client_ips", F.lit(0).cast("bigint")).alias("client_ips"),
    )


def rule_in_force(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Requests and blocks of each catalogue entry while it was in force.

    The entry in force is the latest one of the firewall and rule that is not
    later than the request; of several at one time, the one with the smallest
    ``rule_action``.  Requests that no entry covers have NULL in its columns,
    and those without a time or rule are left out.

    The history of a rule is short, so it is joined as one row and searched
    there.
    """
    keys = ["waf", "terminating_rule"]
    histories = (
        rules.groupBy("waf", F.col("rule_id").alias("terminating_rule"), "changed_at").agg(F.min("rule_action").alias("rule_action"))
        .groupBy(*keys).agg(F.collect_list(F.struct("changed_at", "rule_action")).alias("history"))
    )
    then = F.timestamp_millis("unixtime")
    in_force = F.array_max(F.filter("history", lambda entry: entry["changed_at"] <= then))
    return (
        requests.where(F.col("unixtime").isNotNull() & F.col("terminating_rule").isNotNull())
        .join(histories, keys, "left")
        .groupBy("waf", F.col("terminating_rule").alias("rule_id"), in_force.alias("entry"))
        .agg(F.count(F.lit(1)).alias("num_requests"), F.count_if(_blocked()).alias("blocked"))
        .select("waf", "rule_id", "entry.changed_at", "entry.rule_action", "num_requests", "blocked")
    )


def header_fingerprints(tagged: DataFrame) -> DataFrame:
    """Traffic and scraping of clients that send their headers in the same order.

    The order outlasts changed user agents and addresses.
    """
    return tagged.groupBy("waf", F.col("header_order").alias("fingerprint")).agg(
        F.count(F.lit(1)).alias("num_requests"), F.count_if("scraped").alias("num_scraped"),
        F.count_distinct("user_agent").alias("user_agents"), F.count_distinct("client_ip").alias("client_ips"),
    )
