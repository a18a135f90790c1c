"""Ready-to-run reports over a folder of tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``firewall_log.parquet`` and, for the history reports, ``result_files`` and
``bot_rate_rows``), and returns a lazy DataFrame.  Single-day reports take a
firewall ``waf`` and a day partition ``day`` (``yyyy/MM/dd``); when ``day`` is
omitted, the firewall's busiest day partition is used.

Reports on the log alone also take the raw log itself in place of the folder,
for example as ``sources.tables.read_firewall_sources`` reads it from one path
or catalog table per firewall.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wafscope import config as C
from wafscope.config import Scope
from wafscope.functions import floor_div
from wafscope import schema as SCH
from wafscope import session as SE
from wafscope.ml import sessions as MS
from wafscope.ml import user_agents as UA
from wafscope.operators import approx as AP
from wafscope.operators import campaigns as CA
from wafscope.operators import clients as CL
from wafscope.operators import history as HI
from wafscope.operators import infrastructure as IF
from wafscope.operators import networks as NW
from wafscope.operators import normalize as N
from wafscope.operators import paths as PA
from wafscope.operators import quality as QU
from wafscope.operators import rate_limit as RL
from wafscope.operators import scrapers as SC
from wafscope.operators import surges as SU
from wafscope.operators import traffic as TR
from wafscope.plans import daily as DA
from wafscope.plans import ingest as IN
from wafscope.sources import storage as ST
from wafscope.sources import tables as TB
from wafscope.sources.tables import busiest_day, firewall_log, scoped
from wafscope.streaming import rates as SR
from wafscope.streaming import requests as SQ
from wafscope.streaming import returns as SB
from wafscope.streaming import sessions as SS
from wafscope.streaming import source as SO

ALL_PARTITIONS = ("waf", "day")


def _raw(spark: SparkSession, data_dir: str | DataFrame) -> DataFrame:
    return data_dir if isinstance(data_dir, DataFrame) else firewall_log(spark, data_dir)


def resolve_scope(raw: DataFrame, waf: str, day: str | None) -> Scope:
    return Scope(waf, day if day is not None else busiest_day(raw, waf))


def _day(spark: SparkSession, data_dir: str, waf: str, day: str | None) -> DataFrame:
    """Parsed request rows of one firewall and day partition."""
    raw = _raw(spark, data_dir)
    return N.parsed(scoped(raw, resolve_scope(raw, waf, day)))


def _all(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.parsed(_raw(spark, data_dir))


# Per-request fields -------------------------------------------------------


def header_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """User agent, referer and cookie header of every logged request."""
    return N.header_values(_raw(spark, data_dir))


def session_cookie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session id of every logged request."""
    return N.session_cookies(_raw(spark, data_dir))


def canonical_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical URL of every logged request."""
    return N.canonical_uris(_raw(spark, data_dir))


def bot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot-control label fields of every logged request."""
    return N.bot_labels(_raw(spark, data_dir))


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event second and five-minute bucket of every logged request."""
    return N.event_times(_raw(spark, data_dir))


def search_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product id searched for by every logged request."""
    return N.search_terms(_raw(spark, data_dir))


# Rate-limit reports --------------------------------------------------------


def blocked_ips(
    spark: SparkSession,
    data_dir: str,
    waf: str = "BC",
    day: str | None = None,
    rules: Sequence[str] = (C.RATE_LIMIT_RULE,),
    limit: int = C.BLOCKED_LIMIT,
) -> DataFrame:
    """Client IPs the rate-limit rule blocked on one firewall and day."""
    return RL.blocked_ips(_day(spark, data_dir, waf, day), rules, limit)


def blocked_user_agents(
    spark: SparkSession,
    data_dir: str,
    waf: str = "BC",
    day: str | None = None,
    rules: Sequence[str] = (C.RATE_LIMIT_RULE,),
    limit: int = C.BLOCKED_LIMIT,
) -> DataFrame:
    """Bot identities the rate-limit rule blocked on one firewall and day."""
    return RL.blocked_user_agents(_day(spark, data_dir, waf, day), rules, limit)


def fastest_ips(
    spark: SparkSession,
    data_dir: str,
    waf: str = "BC",
    day: str | None = None,
    min_rate: int = C.FAST_IP_MIN_RATE,
    limit: int = C.FASTEST_LIMIT,
    where=None,
) -> DataFrame:
    """Fastest client IPs per five minutes among unlisted traffic."""
    return RL.fastest_ips(_day(spark, data_dir, waf, day), min_rate, limit, where)


def fastest_bot_user_agents(
    spark: SparkSession,
    data_dir: str,
    waf: str = "BC",
    day: str | None = None,
    min_rate: int = C.FAST_BOT_MIN_RATE,
    limit: int = C.FASTEST_LIMIT,
    ignore: Sequence[str] = C.IGNORED_BOT_USER_AGENTS,
    where: Column | str | None = None,
) -> DataFrame:
    """Fastest self-declared non-browser agents per five minutes."""
    return RL.fastest_bot_user_agents(_day(spark, data_dir, waf, day), min_rate, limit, ignore, where=where)


def blocked_ips_all_days(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[str] = (C.RATE_LIMIT_RULE,),
    limit: int = C.BLOCKED_LIMIT,
) -> DataFrame:
    """The blocked-IP report of every firewall and day partition."""
    return RL.blocked_ips(_all(spark, data_dir), rules, limit, ALL_PARTITIONS)


def fastest_ips_all_days(
    spark: SparkSession,
    data_dir: str,
    min_rate: int = C.FAST_IP_MIN_RATE,
    limit: int = C.FASTEST_LIMIT,
) -> DataFrame:
    """The fastest-IP report of every firewall and day partition."""
    return RL.fastest_ips(_all(spark, data_dir), min_rate, limit, None, ALL_PARTITIONS)


def fastest_bot_user_agents_all_days(
    spark: SparkSession,
    data_dir: str,
    min_rate: int = C.FAST_BOT_MIN_RATE,
    limit: int = C.FASTEST_LIMIT,
    ignore: Sequence[str] = C.IGNORED_BOT_USER_AGENTS,
    where: Column | str | None = None,
) -> DataFrame:
    """The fastest-bot report of every firewall and day partition."""
    return RL.fastest_bot_user_agents(_all(spark, data_dir), min_rate, limit, ignore, ALL_PARTITIONS, where=where)


def bot_rate_trend_from_logs(
    spark: SparkSession, data_dir: str, min_rate: int = C.FAST_BOT_MIN_RATE
) -> DataFrame:
    """Daily peak bot rate per firewall straight from the logs, scaled to 0-20."""
    peaks = RL.bot_rate_peaks(_all(spark, data_dir), min_rate)
    return HI.scale_to_max(peaks, group_by=("waf",)).orderBy("waf", "day")


def rate_limit_coverage(
    spark: SparkSession, data_dir: str, min_rate: int = C.FAST_IP_MIN_RATE
) -> DataFrame:
    """How much of each over-rate IP bucket the rate-limit rule blocked."""
    return RL.rate_limit_coverage(_all(spark, data_dir), min_rate)


# Scraper reports -----------------------------------------------------------


def _scraper_day(
    spark: SparkSession, data_dir: str, waf: str, day: str | None
) -> tuple[DataFrame, DataFrame]:
    requests = _day(spark, data_dir, waf, day)
    return requests, SC.scraper_sessions(requests)


def scraper_sessions(
    spark: SparkSession,
    data_dir: str,
    waf: str = "BC",
    day: str | None = None,
    max_user_agents: int = C.SCRAPER_MAX_USER_AGENTS,
) -> DataFrame:
    """Sessions rotating through more than nine user agents on one firewall and day."""
    return SC.scraper_sessions(_day(spark, data_dir, waf, day), max_user_agents)


def scraper_requests(
    spark: SparkSession, data_dir: str, waf: str = "BC", day: str | None = None
) -> DataFrame:
    """All requests of the day's scraper sessions."""
    requests, sessions = _scraper_day(spark, data_dir, waf, day)
    return SC.scraper_requests(requests, sessions).select(
        "requestid",
        "ingested_at",
        "c_session",
        "user_agent",
        "uri",
        "uri_c",
        "event_time",
        "terminating_rule",
        "action",
    )


def heavy_user_agents(
    spark: SparkSession,
    data_dir: str,
    waf: str = "BC",
    day: str | None = None,
    min_requests: int = C.HEAVY_USER_AGENT_MIN_REQUESTS,
) -> DataFrame:
    """User agents with more than 5,000 requests inside the day's scraper sessions."""
    requests, sessions = _scraper_day(spark, data_dir, waf, day)
    return SC.heavy_user_agents(SC.scraper_requests(requests, sessions), min_requests)


def scraped_urls(
    spark: SparkSession,
    data_dir: str,
    waf: str = "BC",
    day: str | None = None,
    limit: int = C.SCRAPED_URLS_LIMIT,
) -> DataFrame:
    """Canonical URLs the day's scraper sessions requested most."""
    requests, sessions = _scraper_day(spark, data_dir, waf, day)
    return SC.scraped_urls(SC.scraper_requests(requests, sessions), limit)


def scraper_user_agents(
    spark: SparkSession,
    data_dir: str,
    waf: str = "BC",
    day: str | None = None,
    limit: int = C.SCRAPER_USER_AGENTS_LIMIT,
    min_requests: int = C.HEAVY_USER_AGENT_MIN_REQUESTS,
) -> DataFrame:
    """Heavy scraper user agents over all their traffic of the day."""
    return SC.heavy_agent_profile(_day(spark, data_dir, waf, day), min_requests, limit)


def scraped_products(
    spark: SparkSession,
    data_dir: str,
    waf: str = "BC",
    day: str | None = None,
    limit: int = C.SCRAPED_PRODUCTS_LIMIT,
    min_requests: int = C.HEAVY_USER_AGENT_MIN_REQUESTS,
) -> DataFrame:
    """Distinct products heavy scraper agents fetched inside scraper sessions."""
    return SC.heavy_agent_products(_day(spark, data_dir, waf, day), min_requests, limit)


def tag_scraped_requests(
    spark: SparkSession, data_dir: str, waf: str = "BC", day: str | None = None
) -> DataFrame:
    """Every request of the day marked as inside or outside a scraper session."""
    requests, sessions = _scraper_day(spark, data_dir, waf, day)
    return SC.tag_scraped(requests, sessions).select(
        "requestid", "ingested_at", "c_session", "user_agent", "scraped"
    )


def scraper_session_profile(
    spark: SparkSession, data_dir: str, waf: str = "BC", day: str | None = None
) -> DataFrame:
    """Profile of each scraper session of one firewall and day."""
    requests, sessions = _scraper_day(spark, data_dir, waf, day)
    return SC.scraper_session_profile(SC.scraper_requests(requests, sessions))


def user_agent_session_share(
    spark: SparkSession, data_dir: str, waf: str = "BC", day: str | None = None
) -> DataFrame:
    """Traffic of every user agent of the day inside and outside scraper sessions."""
    requests, sessions = _scraper_day(spark, data_dir, waf, day)
    return SC.user_agent_session_share(SC.tag_scraped(requests, sessions))


def scraper_hourly_activity(
    spark: SparkSession, data_dir: str, waf: str = "BC", day: str | None = None
) -> DataFrame:
    """Hour-by-hour activity of the day's scraper sessions."""
    requests, sessions = _scraper_day(spark, data_dir, waf, day)
    return SC.scraper_hourly_activity(SC.scraper_requests(requests, sessions)).orderBy("hour")


def scraped_product_share(
    spark: SparkSession, data_dir: str, waf: str = "BC", day: str | None = None
) -> DataFrame:
    """Share of each product's page traffic that came from scraper sessions."""
    requests, sessions = _scraper_day(spark, data_dir, waf, day)
    pages = requests.where(F.col("uri") == F.lit(C.PRODUCT_URI))
    return SC.scraped_product_share(SC.tag_scraped(pages, sessions))


def scraper_sessions_all_days(
    spark: SparkSession, data_dir: str, max_user_agents: int = C.SCRAPER_MAX_USER_AGENTS
) -> DataFrame:
    """Scraper sessions of every firewall and day partition."""
    return SC.scraper_sessions(_all(spark, data_dir), max_user_agents, ALL_PARTITIONS)


def scraper_ip_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client IPs of scraper sessions across the whole log."""
    requests = _all(spark, data_dir)
    sessions = SC.scraper_sessions(requests, partition_by=ALL_PARTITIONS)
    return SC.scraper_ip_footprint(SC.tag_scraped(requests, sessions, ALL_PARTITIONS))


def top_products_daily(
    spark: SparkSession, data_dir: str, k: int = C.TOP_PRODUCTS_LIMIT
) -> DataFrame:
    """Most requested products per firewall and day, top ``k`` each."""
    return SC.top_products(_all(spark, data_dir), k)


def multi_day_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session cookies recurring on more than one day partition."""
    requests = _all(spark, data_dir)
    sessions = SC.scraper_sessions(requests, partition_by=ALL_PARTITIONS)
    return SC.multi_day_sessions(requests, sessions)


def session_rate_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak five-minute rate of every session cookie per firewall and day."""
    return SC.session_rate_peaks(_all(spark, data_dir))


# Traffic overviews ---------------------------------------------------------


def rule_hits_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct IPs per firewall, day, terminating rule and action."""
    return TR.rule_hits(_all(spark, data_dir))


def country_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, blocks and distinct IPs per firewall, day and country."""
    return TR.country_traffic(_all(spark, data_dir))


def verified_bot_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic of labelled bots per firewall and day."""
    return TR.verified_bot_traffic(_all(spark, data_dir))


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per firewall and event hour, split by blocks and bot signals."""
    return TR.hourly_traffic_profile(_all(spark, data_dir))


def ip_user_agent_diversity(
    spark: SparkSession, data_dir: str, min_user_agents: int = C.SCRAPER_MAX_USER_AGENTS
) -> DataFrame:
    """Client IPs showing many distinct user agents in one firewall day."""
    return TR.ip_user_agent_diversity(_all(spark, data_dir), min_user_agents)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per firewall and delivery day: records of other dates and delivery delays."""
    return TR.late_arrivals(_raw(spark, data_dir))


def traffic_by_rule_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per firewall and day by the kind of rule that decided them."""
    return TR.traffic_by_rule_kind(_all(spark, data_dir), TB.read_table(spark, data_dir, TB.WAF_RULES))


def unknown_rule_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule ids in the log that the rule catalogue does not list."""
    return TR.unknown_rule_ids(_all(spark, data_dir), TB.read_table(spark, data_dir, TB.WAF_RULES))


# Data quality --------------------------------------------------------------


def dedupe_firewall_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request id, from its first delivery, with the copy count."""
    return QU.dedupe(_raw(spark, data_dir))


def validate_firewall_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows the reports cannot use as intended, one row per failed check."""
    return QU.validate(_raw(spark, data_dir))


# Result history ------------------------------------------------------------


def _history_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return TB.read_table(spark, data_dir, TB.RESULT_FILES), TB.read_table(spark, data_dir, TB.BOT_RATE_ROWS)


def current_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result files that exist now: the latest write of each."""
    return HI.current_result_files(_history_tables(spark, data_dir)[0])


def missing_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result files a complete history should hold but does not."""
    return HI.missing_results(_history_tables(spark, data_dir)[0])


def bot_rate_trend_all_wafs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored-history bot rate trend of every firewall, scaled per firewall."""
    files, rows = _history_tables(spark, data_dir)
    return HI.bot_rate_trend(files, rows).select("waf", "day", "peak", "scaled").orderBy("waf", "day")


def bot_rate_alerts(
    spark: SparkSession, data_dir: str, factor: float = C.ALERT_FACTOR, min_days: int = C.ALERT_MIN_DAYS
) -> DataFrame:
    """Days on which a firewall's peak bot rate stood out, with the bot behind it."""
    files, rows = _history_tables(spark, data_dir)
    return HI.bot_rate_alerts(HI.bot_rate_trend(files, rows), HI.report_history_rows(files, rows), factor, min_days)


def recurring_scraped_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that scrapers came back for, from the stored daily results."""
    files, _ = _history_tables(spark, data_dir)
    return HI.recurring_products(files, TB.read_table(spark, data_dir, TB.SCRAPED_PRODUCT_ROWS))


# Planning rules ---------------------------------------------------------------


def _all_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _all(spark, data_dir)
    return SC.tag_scraped(requests, SC.scraper_sessions(requests, partition_by=ALL_PARTITIONS), ALL_PARTITIONS)


def rate_limit_simulation(
    spark: SparkSession, data_dir: str, rates: Sequence[int] = C.SIMULATED_RATES, where: Column | str | None = None
) -> DataFrame:
    """What other rate limits would have caught, to choose the limit.

    ``where`` restricts the requests counted, as in the fastest-client reports.
    """
    return RL.simulate_rates(_all_tagged(spark, data_dir), _raw(spark, data_dir), rates, where)


def deny_list_proposal(
    spark: SparkSession, data_dir: str, min_share: float = C.DENY_MIN_SCRAPED_SHARE
) -> DataFrame:
    """Client networks that do almost nothing but scrape, with the other traffic a ban would hit."""
    return SC.deny_list_proposal(_all_tagged(spark, data_dir), TB.read_table(spark, data_dir, TB.WAF_RULES), min_share)


# Stored outputs --------------------------------------------------------------


def _roots(spark: SparkSession, data_dir: str, results_root, requests_root):
    results = results_root or SE.work_dir(spark, "results", data_dir, as_of_now=True)
    requests = requests_root or SE.work_dir(spark, "requests", data_dir, as_of_now=True)
    return results, requests


def store_request_day(
    spark: SparkSession,
    data_dir: str,
    waf: str = "BC",
    day: str | None = None,
    force: bool = False,
    requests_root: str | None = None,
) -> DataFrame:
    """Store one firewall's normalised day as Parquet (once) and return it read back."""
    raw = _raw(spark, data_dir)
    scope = resolve_scope(raw, waf, day)
    _, requests = _roots(spark, data_dir, None, requests_root)
    DA.store_request_day(raw, requests, scope, force)
    return ST.read_request_day(spark, requests, scope)


def daily_rate_limit_report(
    spark: SparkSession,
    data_dir: str,
    waf: str = "BC",
    day: str | None = None,
    force: bool = False,
    results_root: str | None = None,
) -> DataFrame:
    """Compute and store the four rate-limit results; one row per result."""
    raw = _raw(spark, data_dir)
    results, _ = _roots(spark, data_dir, results_root, None)
    return DA.daily_rate_limit_report(raw, results, resolve_scope(raw, waf, day), force)


def daily_scraper_report(
    spark: SparkSession,
    data_dir: str,
    waf: str = "BC",
    day: str | None = None,
    force: bool = False,
    results_root: str | None = None,
    requests_root: str | None = None,
) -> DataFrame:
    """Store the request day, then the three scraper results; one row per result."""
    raw = _raw(spark, data_dir)
    results, requests = _roots(spark, data_dir, results_root, requests_root)
    return DA.daily_scraper_report(raw, results, requests, resolve_scope(raw, waf, day), force)


def backfill_daily_reports(
    spark: SparkSession,
    data_dir: str,
    force: bool = False,
    results_root: str | None = None,
    requests_root: str | None = None,
) -> DataFrame:
    """Both daily jobs for every firewall and day in the log, resumable."""
    results, requests = _roots(spark, data_dir, results_root, requests_root)
    return DA.backfill_daily_reports(_raw(spark, data_dir), results, requests, force)


def bot_rate_trend_report(
    spark: SparkSession, results_root: str, waf: str = "BC"
) -> DataFrame:
    """Daily peak bot rate of one firewall from its stored results, scaled 0-20."""
    rows = ST.read_result_history(
        spark, results_root, C.RATE_LIMIT_REPORT, C.RESULT_FASTEST_BOTS, SCH.FASTEST_BOT_RESULT
    )
    files = ST.list_result_files(spark, results_root, C.RATE_LIMIT_REPORT, C.RESULT_FASTEST_BOTS)
    trend = HI.bot_rate_trend_from_files(rows, files, waf)
    return trend.select("day", "peak", "scaled").orderBy("day")


def report_history_rows(spark: SparkSession, results_root: str) -> DataFrame:
    """All stored fastest-bot result rows, with firewall and day, in one scan."""
    return ST.read_result_history(
        spark, results_root, C.RATE_LIMIT_REPORT, C.RESULT_FASTEST_BOTS, SCH.FASTEST_BOT_RESULT
    )


def scraper_report_history(spark: SparkSession, results_root: str) -> DataFrame:
    """All stored scraper result rows, with firewall, day and result name."""
    urls, agents = (
        ST.read_result_history(spark, results_root, C.SCRAPER_REPORT, name, schema)
        for name, schema in (
            (C.RESULT_SCRAPED_URLS, SCH.SCRAPED_URL_RESULT), (C.RESULT_SCRAPER_USER_AGENTS, SCH.SCRAPER_AGENT_RESULT)
        )
    )
    products = ST.read_column_history(spark, results_root, C.SCRAPER_REPORT, C.RESULT_SCRAPED_PRODUCTS, "product")
    return HI.scraper_history(urls, agents, products)


# Approximate statistics ------------------------------------------------------


def approx_distinct_ips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct client IPs per firewall and day partition."""
    return AP.approx_distinct_ips(_raw(spark, data_dir))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delivery-delay percentiles per firewall and day partition."""
    return AP.approx_delivery_lag(_raw(spark, data_dir))


def approx_heavy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client IPs sending at least 1% of their partition's requests."""
    return AP.approx_heavy_ips(_raw(spark, data_dir))


def approx_scraper_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraper sessions per firewall and day from approximate agent counts."""
    return AP.approx_scraper_sessions(_all(spark, data_dir))


def scraper_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraper sessions grouped into campaigns by shared client IPs."""
    requests = _all(spark, data_dir)
    sessions = SC.scraper_sessions(requests, partition_by=ALL_PARTITIONS)
    return CA.scraper_campaigns(requests, sessions)


# Landing and merging -------------------------------------------------------


def ingest_firewall_log(
    spark: SparkSession, data_dir: str, out_root: str | None = None
) -> DataFrame:
    """Land the delivered log: accepted by (waf, day), quarantined apart; counts."""
    root = out_root or SE.work_dir(spark, "landed", data_dir)
    return IN.ingest(_raw(spark, data_dir), f"{root}/accepted", f"{root}/quarantined")


def upsert_request_table(
    spark: SparkSession, data_dir: str, table_root: str | None = None
) -> DataFrame:
    """Merge the log into the request table, one UTC delivery date after the other.

    The table ends with one row per request id, from its earliest delivery.
    """
    raw = _raw(spark, data_dir)
    root = table_root or SE.work_dir(spark, "request_table", data_dir)
    for start, end in _delivery_dates(raw):
        # Whole seconds as timestamps, so the range reaches the scan.
        arrived = (F.col("ingested_at") >= F.timestamp_seconds(F.lit(start))) & (
            F.col("ingested_at") < F.timestamp_seconds(F.lit(end))
        )
        IN.merge_batch(raw.where(arrived), root)
    return IN.request_table(spark, root)


def _delivery_dates(raw: DataFrame) -> list[tuple[int, int]]:
    """First second of each UTC date with deliveries, and of the date after it."""
    date = floor_div(F.unix_seconds("ingested_at"), 86_400)
    return [(r[0] * 86_400, (r[0] + 1) * 86_400) for r in raw.select(date.alias("d")).distinct().orderBy("d").collect()]


# Streams -------------------------------------------------------------------
#
# Output and progress lie under ``root``; by default in a folder that later
# sessions find again, so a stopped stream resumes.


def _stream_paths(
    spark: SparkSession, job: str, data_dir: str, root: str | None, *settings: object
) -> tuple[str, str]:
    """Output and progress of a stream; a stream with other settings has its own."""
    folder = root or SE.work_dir(spark, job, data_dir, *settings)
    return f"{folder}/out", f"{folder}/checkpoint"


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log table as a stream, be it a folder of files or a single file."""
    table = TB.table_path(data_dir, TB.FIREWALL_LOG)
    fs, path = ST.hadoop_path(spark, table)
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return SO.log_stream(spark, table)
    return SO.log_stream(spark, data_dir, file_glob=f"{TB.FIREWALL_LOG}.parquet")


def _windows_to_end(spark, job, data_dir, stream, min_rate, columns, root) -> DataFrame:
    """Run a windowed-count stream over all input; emitted plus still-open windows."""
    out, checkpoint = _stream_paths(spark, job, data_dir, root, min_rate)
    SO.append_to_files(stream, out, checkpoint)
    emitted = spark.read.parquet(out).select(*columns)
    still_open = (
        SO.open_groups(spark, checkpoint)
        .where(F.col("num_requests") > F.lit(min_rate))
        .select(*columns)
    )
    return emitted.unionByName(still_open)


def stream_fastest_ips(
    spark: SparkSession, data_dir: str, min_rate: int = C.FAST_IP_MIN_RATE, root: str | None = None
) -> DataFrame:
    """Streaming five-minute counts per client IP above the rate, after all input."""
    stream = SR.fastest_ips_stream(_log_stream(spark, data_dir), min_rate)
    cols = ["waf", "client_ip", "country", "time_window", "num_requests"]
    return _windows_to_end(spark, "stream_fastest_ips", data_dir, stream, min_rate, cols, root)


def stream_fastest_bot_user_agents(
    spark: SparkSession, data_dir: str, min_rate: int = C.FAST_BOT_MIN_RATE, root: str | None = None
) -> DataFrame:
    """Streaming five-minute counts per bot identity above the rate, after all input."""
    stream = SR.fastest_bots_stream(_log_stream(spark, data_dir), min_rate)
    cols = ["waf", "bot_name", "bot_category", "user_agent", "time_window", "num_requests"]
    return _windows_to_end(spark, "stream_fastest_bots", data_dir, stream, min_rate, cols, root)


def stream_sliding_ip_rate(
    spark: SparkSession, data_dir: str, min_rate: int = C.FAST_IP_MIN_RATE, root: str | None = None
) -> DataFrame:
    """Streaming sliding five-minute rate per client IP, after all input."""
    stream = SR.sliding_ip_rate_stream(_log_stream(spark, data_dir), min_rate)
    cols = ["waf", "client_ip", "window_start", "num_requests"]
    return _windows_to_end(spark, "stream_sliding_ip_rate", data_dir, stream, min_rate, cols, root)


def stream_rule_hits(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running rule-hit counts, updated per micro-batch; the latest counts."""
    out, checkpoint = _stream_paths(spark, "stream_rule_hits", data_dir, root)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch idempotent.
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    stream = SS.rule_hits_stream(_log_stream(spark, data_dir))
    SO.run_available(stream.writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    return latest_rule_hits(spark, out)


def latest_rule_hits(spark: SparkSession, updates_root: str) -> DataFrame:
    """Latest count of every rule-hit key among the published updates."""
    keys = ["waf", "day", "terminating_rule", "action"]
    updates = spark.read.parquet(updates_root)
    return updates.groupBy(*keys).agg(
        F.max_by("num_requests", "batch_id").alias("num_requests")
    )


def stream_scraper_sessions(
    spark: SparkSession, data_dir: str, max_user_agents: int = C.SCRAPER_MAX_USER_AGENTS, root: str | None = None
) -> DataFrame:
    """Streaming scraper sessions per firewall and day, after all input."""
    out, checkpoint = _stream_paths(spark, "stream_scraper_sessions", data_dir, root, max_user_agents)
    stream = SS.scraper_sessions_stream(_log_stream(spark, data_dir), max_user_agents)
    SO.append_to_files(stream, out, checkpoint)
    cols = ["waf", "day", "c_session", "user_agents"]
    emitted = spark.read.parquet(out).select(*cols)
    state = _counting_state(spark, checkpoint)
    still_open = state.select(
        "key.waf", "key.day", "key.c_session", F.col("value.count").alias("user_agents")
    ).where(F.col("user_agents") > F.lit(max_user_agents))
    return emitted.unionByName(still_open)


def _counting_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """State of the stream's counting operator: the one whose value holds a count."""
    for operator in range(4):
        state = spark.read.format("statestore").option("operatorId", operator).load(checkpoint)
        if "count" in state.schema["value"].dataType.fieldNames():
            return state
    raise ValueError(f"no counting state under {checkpoint}")


def stream_request_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streaming request table without re-deliveries, partitioned by waf and day."""
    out, checkpoint = _stream_paths(spark, "stream_request_table", data_dir, root)
    stream = SQ.request_table_stream(_log_stream(spark, data_dir))
    SO.append_to_files(stream, out, checkpoint, partition_by=("waf", "day"))
    return spark.read.parquet(out).select(*SQ.STREAM_COLUMNS)


def stream_block_returns(
    spark: SparkSession, data_dir: str, rules: Sequence[str] = (C.RATE_LIMIT_RULE,), horizon_ms: int = C.RETURN_HORIZON_MS,
    root: str | None = None,
) -> DataFrame:
    """Returns of blocked clients, followed on the stream up to the end of the log.

    The end closes the stream, so a log that has grown since is followed anew.
    """
    root = root or SE.work_dir(spark, "stream_block_returns", data_dir, *rules, horizon_ms, as_of_now=True)
    stream = SB.block_returns_stream(SO.with_end(_log_stream(spark, data_dir), f"{root}/end"), rules, horizon_ms)
    SO.append_to_files(stream, f"{root}/out", f"{root}/checkpoint")
    SO.end_log(spark, f"{root}/end")
    SO.append_to_files(stream, f"{root}/out", f"{root}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{root}/out")


# Learned scores --------------------------------------------------------------

TRAINING_DAYS = ("2026/05/04", "2026/05/05", "2026/05/06", "2026/05/07", "2026/05/08")


def user_agent_bot_classifier(
    spark: SparkSession,
    data_dir: str,
    train_days: Sequence[str] = TRAINING_DAYS,
    model_path: str | None = None,
    retrain: bool = False,
) -> DataFrame:
    """Non-browser probability of every agent seen after the training days.

    The model is fitted on ``train_days`` once and saved to ``model_path`` (by
    default in the shared folder); later calls only load it.  ``retrain`` fits
    it anew.
    """
    requests = _all(spark, data_dir)
    path = model_path or SE.work_dir(spark, "user_agent_model", data_dir, *train_days, as_of_now=True)
    if retrain or not UA.is_saved(spark, path):
        UA.save(UA.train(requests, train_days), path)
    model = UA.load(path)
    # Evaluation rows: later partitions, with the same exclusions as training
    # (no NULL user agent, no NULL label).
    later = requests.where(
        ~F.col("day").isin(list(train_days))
        & (F.col("day") > F.lit(max(train_days)))
        & F.col("user_agent").isNotNull()
        & F.col("signal_nobrowser").isNotNull()
    )
    return UA.score(model, later)


def scraper_session_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour score of every session per firewall and day, with the rule's flag."""
    requests = _all(spark, data_dir)
    flagged = SC.scraper_sessions(requests, partition_by=ALL_PARTITIONS)
    return MS.score_sessions(requests, flagged)


def blocked_user_agents_all_days(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[str] = (C.RATE_LIMIT_RULE,),
    limit: int = C.BLOCKED_LIMIT,
) -> DataFrame:
    """The blocked-bot-identity report of every firewall and day partition."""
    return RL.blocked_user_agents(_all(spark, data_dir), rules, limit, ALL_PARTITIONS)


def scraped_urls_all_days(
    spark: SparkSession, data_dir: str, limit: int = C.SCRAPED_URLS_LIMIT
) -> DataFrame:
    """The scraped-URL report of every firewall and day partition, in one pass."""
    requests = _all(spark, data_dir)
    sessions = SC.scraper_sessions(requests, partition_by=ALL_PARTITIONS)
    scraped = SC.scraper_requests(requests, sessions, ALL_PARTITIONS)
    return SC.scraped_urls(scraped, limit, ALL_PARTITIONS)


def referer_hosts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per firewall, day and referring host, with their scraper share."""
    requests = _all(spark, data_dir)
    sessions = SC.scraper_sessions(requests, partition_by=ALL_PARTITIONS)
    return TR.referer_hosts(SC.tag_scraped(requests, sessions, ALL_PARTITIONS))


def scraper_campaign_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, first and last day, active days and traffic of every scraper campaign."""
    requests = _all(spark, data_dir)
    sessions = SC.scraper_sessions(requests, partition_by=ALL_PARTITIONS)
    return CA.campaign_timeline(requests, CA.scraper_campaigns(requests, sessions))


def scraper_user_agents_all_days(
    spark: SparkSession,
    data_dir: str,
    limit: int = C.SCRAPER_USER_AGENTS_LIMIT,
    min_requests: int = C.HEAVY_USER_AGENT_MIN_REQUESTS,
) -> DataFrame:
    """The heavy scraper user-agent report of every firewall and day partition."""
    return SC.heavy_agent_profile(_all(spark, data_dir), min_requests, limit, ALL_PARTITIONS)


def scraped_products_all_days(
    spark: SparkSession,
    data_dir: str,
    limit: int = C.SCRAPED_PRODUCTS_LIMIT,
    min_requests: int = C.HEAVY_USER_AGENT_MIN_REQUESTS,
) -> DataFrame:
    """The scraped-product report of every firewall and day partition."""
    return SC.heavy_agent_products(_all(spark, data_dir), min_requests, limit, ALL_PARTITIONS)


def refresh_stale_reports(
    spark: SparkSession, data_dir: str, results_root: str | None = None, requests_root: str | None = None
) -> DataFrame:
    """Bring the stored daily results up to date after late deliveries.

    By default the results lie in folders named after the tables as they are
    now, where nothing is ever stale; name the roots of earlier results.
    """
    results, requests = _roots(spark, data_dir, results_root, requests_root)
    return DA.refresh_stale_reports(_raw(spark, data_dir), results, requests)


def rule_in_force(spark: SparkSession, data_dir: str, rules: DataFrame | None = None) -> DataFrame:
    """Requests that each version of a firewall rule decided while it was in force.

    ``rules`` is a catalogue with the earlier versions of its entries; by default
    the catalogue in the data folder.
    """
    return TR.rule_in_force(_all(spark, data_dir), rules or TB.read_table(spark, data_dir, TB.WAF_RULES))


def visits(spark: SparkSession, data_dir: str, gap_ms: int = C.VISIT_GAP_MS) -> DataFrame:
    """Visits of clients that send no session cookie, ended by half an hour of silence."""
    return CL.visits(_all(spark, data_dir), gap_ms)


def return_after_block(
    spark: SparkSession, data_dir: str, rules: Sequence[str] = (C.RATE_LIMIT_RULE,), horizon_ms: int = C.RETURN_HORIZON_MS
) -> DataFrame:
    """How soon and how often clients get through again after the rate limit blocked them."""
    return CL.returns_after_block(_all(spark, data_dir), rules, horizon_ms)


def network_matches(spark: SparkSession, data_dir: str, networks: DataFrame) -> DataFrame:
    """Requests by the most specific of the listed ``networks`` that holds the client."""
    return NW.network_matches(_all(spark, data_dir), networks)


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests by firewall, day, country and rule with the subtotals of every combination."""
    return TR.traffic_rollup(_all(spark, data_dir))


def traffic_surges(
    spark: SparkSession, data_dir: str, factor: float = C.SURGE_FACTOR, min_requests: int = C.SURGE_MIN_REQUESTS
) -> DataFrame:
    """Surges in a firewall's whole traffic, with their size and sources."""
    return SU.traffic_surges(_all(spark, data_dir), factor, min_requests)


def distinct_clients_between(spark: SparkSession, data_dir: str, summaries_path: str | None = None) -> DataFrame:
    """Estimated distinct client IPs over every range of days, from one stored summary a day.

    The log is read only if there are no summaries yet.
    """
    path = summaries_path or SE.work_dir(spark, "client_sketches", data_dir, as_of_now=True)
    ST.store_table(AP.daily_client_sketches(_raw(spark, data_dir)), path)
    return AP.distinct_clients_between(spark.read.parquet(path))


def shared_infrastructure(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Client IPs of scraper sessions, ranked by how central they are among them."""
    requests = _all(spark, data_dir)
    return IF.central_ips(requests, SC.scraper_sessions(requests, partition_by=ALL_PARTITIONS), damping)


def scraper_paths(spark: SparkSession, data_dir: str, length: int = 3, min_sessions: int = 2) -> DataFrame:
    """Page sequences that several scraper sessions walk in the same order."""
    requests = _all(spark, data_dir)
    sessions = SC.scraper_sessions(requests, partition_by=ALL_PARTITIONS)
    return PA.shared_paths(SC.scraper_requests(requests, sessions, ALL_PARTITIONS), length, min_sessions)


def header_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients by the order of their header names, with how much of each is scraping."""
    return TR.header_fingerprints(_all_tagged(spark, data_dir))
