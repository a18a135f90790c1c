"""The command line runs the daily jobs and the trend over stored results."""

from tests.rawlog import row, write_log
from wafscope.__main__ import main
from wafscope.sources import storage as ST


def test_rate_limit_then_trend(spark, scratch, capsys):
    rows = [row(ip="1.1.1.1", action="BLOCK", rule="rate-limit") for _ in range(2)]
    rows += [
        row(ts=1704103200000 + i, user_agent="curl/8", labels=["signal:non_browser_user_agent"])
        for i in range(51)
    ]
    data = write_log(spark, rows, f"{scratch}/data")
    results = f"{scratch}/results"
    main(["rate-limit", "--data", data, "--results", results, "--day", "2024/01/01"])
    assert "ips-blocked-by-rate-limit" in capsys.readouterr().out
    path = f"{results}/BC/rate-limit-report/2024-01-01/fastest-bot-user-agents-not-black-or-whitelisted.csv"
    assert ST.stored_rows(spark, path) == 1
    main(["trend", "--results", results, "--waf", "BC"])
    out = capsys.readouterr().out
    assert "2024-01-01" in out and "51" in out and "20.0" in out
