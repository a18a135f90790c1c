"""Stored outputs: CSV round trips, write-once reruns, forced and partial rewrites."""

import os

from pyspark.sql import functions as F

from tests.rawlog import T0, frame, row, write_log
from wafscope import reports as R
from wafscope.config import Scope
from wafscope.schema import FASTEST_BOT_RESULT
from wafscope.sources import storage as ST


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    # Made-up user agents with separators, quotes, line breaks and outer spaces.
    agents = ['a,b', 'say "hi"', "two\nlines", "  padded  ", "", None, "Ünïcødé"]
    rows = [("bot", None, ua, i + 1) for i, ua in enumerate(agents)]
    df = spark.createDataFrame(
        rows, "bot_name string, bot_category string, user_agent string, n long"
    ).select(
        "bot_name",
        "bot_category",
        "user_agent",
        F.timestamp_seconds(F.lit(T0 // 1000) + F.col("n")).alias("time_window"),
        F.col("n").alias("num_requests"),
    )
    scope = Scope("BC", "2024/01/01")
    assert ST.write_result(df, scratch, scope, "rate-limit-report", "x") == len(agents)
    back = ST.read_result_history(spark, scratch, "rate-limit-report", "x", FASTEST_BOT_RESULT)
    got = sorted(back.collect(), key=lambda r: r.line_no)
    assert [r.user_agent for r in got] == agents
    assert [r.line_no for r in got] == list(range(1, len(agents) + 1))
    assert {(r.waf, r.day) for r in got} == {("BC", "2024-01-01")}
    assert [r.time_window for r in got] == [r.time_window for r in df.collect()]


def test_rerun_keeps_force_rewrites_partial_redone(spark, scratch):
    scope = Scope("BC", "2024/01/01")
    one = spark.createDataFrame([(1,)], "x long")
    two = spark.createDataFrame([(1,), (2,)], "x long")
    path = ST.result_path(scratch, scope, "r", "n")
    assert ST.write_result(one, scratch, scope, "r", "n") == 1
    assert ST.write_result(two, scratch, scope, "r", "n") == 1
    assert ST.write_result(two, scratch, scope, "r", "n", force=True) == 2
    local = path[len("file:"):] if path.startswith("file:") else path
    os.remove(os.path.join(local, ST.ROWS_MARKER))
    assert ST.stored_rows(spark, path) is None
    assert ST.write_result(one, scratch, scope, "r", "n") == 1


def test_empty_result_writes_header_only_file(spark, scratch):
    scope = Scope("BC", "2024/01/01")
    empty = spark.createDataFrame([], "a string, b long")
    assert ST.write_result(empty, scratch, scope, "r", "empty") == 0
    files = ST.list_result_files(spark, scratch, "r", "empty").collect()
    assert len(files) == 1 and files[0].day == "2024-01-01"


def test_daily_jobs_store_every_result_and_resume(spark, scratch):
    rows = [row(ip="1.1.1.1", action="BLOCK", rule="rate-limit") for _ in range(3)]
    agents = [f"ua{i}" for i in range(10)]
    rows += [row(user_agent=ua, cookie="session=s", uri="/artikeldetails", args="search=p1")
             for ua in agents]
    data = write_log(spark, rows, scratch)
    results, requests = f"{scratch}/results", f"{scratch}/requests"
    rate = R.daily_rate_limit_report(spark, data, day="2024/01/01", results_root=results)
    scraper = R.daily_scraper_report(
        spark, data, day="2024/01/01", results_root=results, requests_root=requests
    )
    got = {r.result: r.num_rows for r in rate.collect() + scraper.collect()}
    assert got == {
        "ips-blocked-by-rate-limit": 1,
        "user-agents-blocked-by-rate-limit": 1,
        "fastest-ips-not-black-or-whitelisted": 0,
        "fastest-bot-user-agents-not-black-or-whitelisted": 0,
        "scraped-urls": 1,
        "scraper-user-agents": 0,
        "scraped-products": 0,
    }
    for report, name in [("rate-limit-report", "ips-blocked-by-rate-limit"),
                         ("scraper-report", "scraped-products")]:
        path = f"{results}/BC/{report}/2024-01-01/{name}.csv"
        assert ST.stored_rows(spark, path) is not None
    stored = ST.read_request_day(spark, requests, Scope("BC", "2024/01/01"))
    assert stored.count() == len(rows)
    again = R.backfill_daily_reports(spark, data, results_root=results, requests_root=requests)
    assert {(r.result, r.num_rows) for r in again.collect()} == set(got.items())


def test_default_folders_outlive_a_session(spark, scratch):
    from wafscope.session import work_dir

    write_log(spark, [row()], scratch)
    names = lambda: (work_dir(spark, "stream", scratch, 400), work_dir(spark, "results", scratch, as_of_now=True))
    before = names()
    # A new session gets a new checkpoint folder inside the configured one.
    spark.sparkContext.setCheckpointDir(spark.sparkContext.getCheckpointDir().rsplit("/", 1)[0])
    assert names() == before
    assert work_dir(spark, "stream", scratch, 20) != before[0]
    write_log(spark, [row(), row()], scratch)
    stream, results = names()
    assert stream == before[0] and results != before[1]
