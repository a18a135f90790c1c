"""The two daily jobs and the backfill that runs them for every stored day.

Outputs land under a results root as
``<waf>/<report>/<yyyy-MM-dd>/<result>.csv`` and a request-table root as
``waf=<waf>/date=<yyyy-MM-dd>``.  Every output is written at most once unless
``force`` is set, so a stopped run resumes with the missing outputs only.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafscope import config as C
from wafscope.config import Scope
from wafscope.operators import normalize as N
from wafscope.operators import rate_limit as RL
from wafscope.operators import scrapers as SC
from wafscope.sources import storage as ST
from wafscope.sources.tables import scoped

RESULT_SCHEMA = "result string, num_rows bigint"

# Columns the four rate-limit reports read; parsed once per run.
_RATE_COLUMNS = (
    "action",
    "terminating_rule",
    "client_ip",
    "country",
    "bot_name",
    "bot_category",
    "user_agent",
    "time_window",
    "signal_nobrowser",
)


def _run_results(
    spark: SparkSession,
    steps: list[tuple[str, Callable[[], DataFrame], str]],
    root: str,
    scope: Scope,
    force: bool,
) -> DataFrame:
    """Write each (result, frame builder, report) in order; stop at the first failure."""
    rows = []
    for name, build, report in steps:
        n = ST.write_result(build(), root, scope, report, name, force)
        rows.append((name, n))
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def _all_stored(spark: SparkSession, root: str, scope: Scope, report: str, names) -> bool:
    return all(
        ST.stored_rows(spark, ST.result_path(root, scope, report, n)) is not None for n in names
    )


def daily_rate_limit_report(
    raw: DataFrame, results_root: str, scope: Scope, force: bool = False
) -> DataFrame:
    """Compute and store the four rate-limit results of one firewall and day.

    Returns one row per result with its row count.  The day's rows are parsed
    once into the few columns the reports read and kept for the four results.
    """
    spark = raw.sparkSession
    names = [
        C.RESULT_BLOCKED_IPS,
        C.RESULT_BLOCKED_USER_AGENTS,
        C.RESULT_FASTEST_IPS,
        C.RESULT_FASTEST_BOTS,
    ]
    day = N.parsed(scoped(raw, scope)).select(*_RATE_COLUMNS)
    shared = force or not _all_stored(spark, results_root, scope, C.RATE_LIMIT_REPORT, names)
    if shared:
        day = day.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        steps = [
            (C.RESULT_BLOCKED_IPS, lambda: RL.blocked_ips(day), C.RATE_LIMIT_REPORT),
            (C.RESULT_BLOCKED_USER_AGENTS, lambda: RL.blocked_user_agents(day), C.RATE_LIMIT_REPORT),
            (C.RESULT_FASTEST_IPS, lambda: RL.fastest_ips(day), C.RATE_LIMIT_REPORT),
            (C.RESULT_FASTEST_BOTS, lambda: RL.fastest_bot_user_agents(day), C.RATE_LIMIT_REPORT),
        ]
        return _run_results(spark, steps, results_root, scope, force)
    finally:
        if shared:
            day.unpersist()


def store_request_day(
    raw: DataFrame, requests_root: str, scope: Scope, force: bool = False
) -> int:
    """Normalise one firewall's day to the 20-column request table and store it."""
    return ST.store_request_day(N.normalize(scoped(raw, scope)), requests_root, scope, force)


def daily_scraper_report(
    raw: DataFrame,
    results_root: str,
    requests_root: str,
    scope: Scope,
    force: bool = False,
) -> DataFrame:
    """Store the request day, then compute and store the three scraper results.

    The reports read the stored day, not the raw log.  Scraper sessions and
    heavy user agents are computed once and shared by the three results.
    """
    spark = raw.sparkSession
    store_request_day(raw, requests_root, scope, force)
    stored = ST.read_request_day(spark, requests_root, scope)
    requests = stored.select(
        "*",
        F.col("timestamp").alias("event_time"),
        F.lit(scope.waf).alias("waf"),
    ).withColumn("product", _product())
    sessions = SC.scraper_sessions(requests).persist()
    scraped = SC.scraper_requests(requests, sessions)
    heavy = SC.heavy_user_agents(scraped).persist()
    try:
        steps = [
            (C.RESULT_SCRAPED_URLS, lambda: SC.scraped_urls(scraped), C.SCRAPER_REPORT),
            (
                C.RESULT_SCRAPER_USER_AGENTS,
                lambda: SC.scraper_user_agents(requests, sessions, heavy),
                C.SCRAPER_REPORT,
            ),
            (
                C.RESULT_SCRAPED_PRODUCTS,
                lambda: SC.scraped_products(scraped, heavy),
                C.SCRAPER_REPORT,
            ),
        ]
        return _run_results(spark, steps, results_root, scope, force)
    finally:
        sessions.unpersist()
        heavy.unpersist()


def _product():
    from wafscope.functions import search_term

    return search_term(F.col("params"))


def _both_reports(raw: DataFrame, results_root: str, requests_root: str, scope: Scope, force: bool) -> list[tuple[str, int]]:
    """Each result of both daily jobs and its row count."""
    rate = daily_rate_limit_report(raw, results_root, scope, force).collect()
    scraper = daily_scraper_report(raw, results_root, requests_root, scope, force).collect()
    return [(r["result"], r["num_rows"]) for r in rate + scraper]


def backfill_daily_reports(
    raw: DataFrame,
    results_root: str,
    requests_root: str,
    force: bool = False,
    parallel_days: int = 4,
) -> DataFrame:
    """Run both daily jobs for every (waf, day) partition in the log.

    Partitions run as independent Spark jobs, a few at a time; each result
    is skipped when already stored, so a restart only does what is missing.
    Returns one row per (waf, day, result) with the day as ``yyyy-MM-dd``.
    """
    spark = raw.sparkSession
    # One row per (waf, day) partition of the log: the jobs to run, not data.
    partitions = [
        Scope(r["waf"], r["day"])
        for r in raw.select("waf", "day").distinct().orderBy("waf", "day").collect()
    ]

    def run(scope: Scope) -> list[tuple]:
        found = _both_reports(raw, results_root, requests_root, scope, force)
        return [(scope.waf, scope.iso_day, result, rows) for result, rows in found]

    with ThreadPoolExecutor(max_workers=max(1, parallel_days)) as pool:
        done = list(pool.map(run, partitions))
    rows = [r for part in done for r in part]
    return spark.createDataFrame(rows, "waf string, day string, result string, num_rows bigint")


def refresh_stale_reports(
    raw: DataFrame, results_root: str, requests_root: str, parallel_days: int = 4
) -> DataFrame:
    """Recompute the stored results of every day that got more log records since.

    A stored request day has one row for each log record it was made of, so a
    count of the log tells which days are stale.  Their results are marked as
    outdated before the request day is stored anew: a restart after a stop
    finds either the day still stale or the missing results.  Nothing is
    written for other days.

    Returns one row per (waf, day, result): its ``status`` (``new``, ``kept``
    or ``refreshed``) and its row count before and after.
    """
    spark = raw.sparkSession
    # One row per (waf, day) partition of the log.
    partitions = [(Scope(r["waf"], r["day"]), r["count"]) for r in raw.groupBy("waf", "day").count().orderBy("waf", "day").collect()]

    def refresh(partition: tuple[Scope, int]) -> list[tuple]:
        scope, records = partition
        paths = {name: ST.result_path(results_root, scope, report, name) for report, name in C.EXPECTED_RESULTS}
        before = {name: ST.last_stored_rows(spark, path) for name, path in paths.items()}
        day_path = ST.request_day_path(requests_root, scope)
        known = ST.stored_rows(spark, day_path)
        if known != records:
            for path in paths.values():
                ST.mark_outdated(spark, path)
            store_request_day(raw, requests_root, scope, force=True)
        elif all(ST.stored_rows(spark, path) is not None for path in paths.values()):
            return [(scope.waf, scope.iso_day, name, "kept", rows, rows) for name, rows in before.items()]
        status = "new" if known is None and not any(rows is not None for rows in before.values()) else "refreshed"
        found = _both_reports(raw, results_root, requests_root, scope, force=False)
        return [(scope.waf, scope.iso_day, name, status, before[name], rows) for name, rows in found]

    with ThreadPoolExecutor(max_workers=max(1, parallel_days)) as pool:
        rows = [row for part in pool.map(refresh, partitions) for row in part]
    return spark.createDataFrame(
        rows, "waf string, day string, result string, status string, rows_before bigint, num_rows bigint"
    )
