"""Invariants: row counts kept, reports agree with each other, layout-independence."""

from pyspark.sql import functions as F

from tests.compare import spark_rows
from wafscope import reports as R
from wafscope.operators import normalize as N
from wafscope.operators import rate_limit as RL
from wafscope.operators import scrapers as SC
from wafscope.sources.tables import firewall_log


def rows(df):
    return sorted(map(repr, spark_rows(df)[1]))


def test_normalize_keeps_every_row(spark, sf001):
    raw = firewall_log(spark, sf001)
    assert N.normalize(raw).count() == raw.count()


def test_scraped_count_equals_heavy_count(spark, sf001):
    requests = N.parsed(firewall_log(spark, sf001).where(F.col("waf") == "BC"))
    for day in ["2026/05/05", "2026/05/08"]:
        day_rows = requests.where(F.col("day") == day)
        sessions = SC.scraper_sessions(day_rows)
        heavy = SC.heavy_user_agents(SC.scraper_requests(day_rows, sessions), min_requests=0)
        profile = SC.scraper_user_agents(day_rows, sessions, heavy, limit=10_000)
        joined = profile.join(heavy.withColumnRenamed("num_requests", "in_sessions"), "user_agent")
        assert joined.where(F.col("num_scraped") != F.col("in_sessions")).count() == 0
        assert joined.count() == heavy.where(F.col("user_agent").isNotNull()).count()


def test_all_days_report_equals_per_day_reports(spark, sf001):
    everything = R.blocked_ips_all_days(spark, sf001)
    for waf, day in [("BC", "2026/05/05"), ("ECP", "2026/05/07")]:
        one = R.blocked_ips(spark, sf001, waf=waf, day=day)
        part = everything.where((F.col("waf") == waf) & (F.col("day") == day)).drop("waf", "day")
        assert rows(one) == rows(part)


def test_input_layout_does_not_change_results(spark, sf001):
    raw = firewall_log(spark, sf001)
    shuffled = raw.repartition(7, F.rand(seed=3))
    for report in (
        lambda r: RL.blocked_ips(N.parsed(r), partition_by=("waf", "day")),
        lambda r: SC.scraper_sessions(N.parsed(r), partition_by=("waf", "day")),
        lambda r: SC.session_rate_peaks(N.parsed(r)),
    ):
        assert rows(report(raw)) == rows(report(shuffled))


def test_day_defaults_to_busiest_partition(spark, sf001):
    assert rows(R.blocked_ips(spark, sf001)) == rows(R.blocked_ips(spark, sf001, day="2026/05/08"))
