"""Streams over a log table that is a folder of many files."""

import pytest

from tests.rawlog import T0, row, write_log
from wafscope import reports as R

CASES = [
    (R.stream_fastest_bot_user_agents, {"min_rate": 2}, 1),
    (R.stream_request_table, {}, 7),
    (R.stream_rule_hits, {}, 2),
    (R.stream_fastest_ips, {"min_rate": 2}, 2),
    (R.stream_scraper_sessions, {"max_user_agents": 2}, 1),
    (R.stream_sliding_ip_rate, {"min_rate": 2}, 10),
    (R.stream_block_returns, {}, 1),
]


@pytest.mark.parametrize("query, settings, rows", CASES, ids=[case[0].__name__ for case in CASES])
def test_every_file_of_the_log_is_streamed(spark, scratch, query, settings, rows):
    bots = [row(ts=T0 + i, user_agent="curl/8", labels=["signal:non_browser_user_agent"]) for i in range(3)]
    session = [row(ts=T0 + i, ip="10.0.0.2", user_agent=f"agent {i}", cookie="session=s1") for i in range(3)]
    blocked = row(ts=T0, ip="10.0.0.3", action="BLOCK", rule="rate-limit")
    log = write_log(spark, [*bots, *session, blocked], scratch)
    assert query(spark, log, root=f"{scratch}/stream", **settings).count() == rows
