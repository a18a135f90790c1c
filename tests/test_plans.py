"""Physical plans: filters reach the scan, columns are pruned, no Python on rows."""

import pytest

from tests.cases import SQL_CASES
from wafscope import reports as R


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_day_scope_is_pushed_to_the_scan(spark, sf001):
    text = formatted(R.blocked_ips(spark, sf001, day="2026/05/05"))
    assert "PushedFilters" in text
    assert "EqualTo(waf,BC)" in text and "EqualTo(day,2026/05/05)" in text
    # Only the fields the report needs are read: no headers, labels or args.
    read_schema = [l for l in text.splitlines() if "ReadSchema" in l]
    assert read_schema and all("headers" not in l and "labels" not in l for l in read_schema)


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_no_python_udf_in_reports(spark, sf001, name):
    fn, _ = SQL_CASES[name]
    text = plan(fn(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_per_partition_top_k_limits_before_the_shuffle(spark, sf001):
    text = formatted(R.blocked_ips_all_days(spark, sf001))
    assert "WindowGroupLimit" in text


def final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scraper_sessions_are_broadcast_once_measured(spark, sf001):
    # The session set has no static size bound, so only adaptive execution,
    # after measuring it, turns the join into a broadcast.
    text = final_plan(R.scraped_urls(spark, sf001))
    assert "BroadcastHashJoin" in text and "BroadcastExchange" in text


def test_heavy_agents_need_one_scan(spark, sf001):
    assert plan(R.scraper_user_agents(spark, sf001, day="2026/05/05")).count("FileScan") == 1
    assert plan(R.scraper_user_agents_all_days(spark, sf001)).count("FileScan") == 1


def test_roll_up_counts_addresses_without_multiplying_them(spark, sf001):
    expanded = [line for line in plan(R.traffic_rollup(spark, sf001)).splitlines() if "Expand" in line]
    assert expanded and not any("client_ip" in line for line in expanded)
