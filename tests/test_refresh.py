"""Stored results after late deliveries: only changed days are computed anew."""

import os

import pytest

from tests.rawlog import frame, row
from wafscope import reports as R
from wafscope.plans import daily as DA

FIRST, SECOND, THIRD = "2024/01/01", "2024/01/02", "2024/01/03"


def block(ip, day):
    return row(ip=ip, day=day, action="BLOCK", rule="rate-limit")


def stored_files(root):
    """Every stored file with its content and time of writing."""
    paths = [os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if not name.endswith(".crc")]
    return {path: (open(path, "rb").read(), os.stat(path).st_mtime_ns) for path in paths}


def results(root):
    """Lines of every stored result."""
    found = {}
    for path, (data, _) in stored_files(root).items():
        if path.endswith(".csv"):
            found[os.path.relpath(os.path.dirname(path), root)] = data
    return found


@pytest.fixture()
def logs(spark):
    early = [block("1.1.1.1", FIRST), block("1.1.1.1", SECOND)]
    late = [block("2.2.2.2", SECOND), block("3.3.3.3", THIRD)]
    return frame(spark, early), frame(spark, early + late)


def test_changed_days_are_refreshed_and_others_kept(spark, scratch, logs):
    roots = {"results_root": f"{scratch}/results", "requests_root": f"{scratch}/requests"}
    R.backfill_daily_reports(spark, logs[0], **roots).collect()
    before = stored_files(scratch)
    found = {(r.day, r.result): (r.status, r.rows_before, r.num_rows) for r in R.refresh_stale_reports(spark, logs[1], **roots).collect()}
    assert len(found) == 21
    blocked = "ips-blocked-by-rate-limit"
    assert [found[day, blocked] for day in ("2024-01-01", "2024-01-02", "2024-01-03")] == [
        ("kept", 1, 1), ("refreshed", 1, 2), ("new", None, 1)
    ]
    after = stored_files(scratch)
    assert {p: v for p, v in before.items() if "2024-01-01" in p} == {p: v for p, v in after.items() if "2024-01-01" in p}
    R.backfill_daily_reports(spark, logs[1], results_root=f"{scratch}/whole", requests_root=f"{scratch}/whole_requests").collect()
    assert results(f"{scratch}/results") == results(f"{scratch}/whole")
    # Without new records nothing is written.
    assert {r.status for r in R.refresh_stale_reports(spark, logs[1], **roots).collect()} == {"kept"}
    assert stored_files(scratch).items() >= after.items()


@pytest.mark.parametrize("stopped_in", ["store_request_day", "daily_rate_limit_report", "daily_scraper_report"])
def test_a_restart_finishes_the_rest(spark, scratch, logs, monkeypatch, stopped_in):
    roots = {"results_root": f"{scratch}/results", "requests_root": f"{scratch}/requests"}
    R.backfill_daily_reports(spark, logs[0], **roots).collect()

    def stop(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(DA, stopped_in, stop)
        with pytest.raises(InterruptedError):
            R.refresh_stale_reports(spark, logs[1], **roots)
    R.refresh_stale_reports(spark, logs[1], **roots)
    R.backfill_daily_reports(spark, logs[1], results_root=f"{scratch}/whole", requests_root=f"{scratch}/whole_requests").collect()
    assert results(f"{scratch}/results") == results(f"{scratch}/whole")
