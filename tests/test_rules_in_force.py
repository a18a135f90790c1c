"""Which version of a rule decided a request, on hand-built catalogues."""

import datetime as dt

from tests.rawlog import T0, frame, row
from wafscope import reports as R


def at(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)


def test_the_latest_entry_not_later_than_the_request_decides(spark):
    rules = spark.createDataFrame(
        [
            ("r", "BC", "BLOCK", at(T0)), ("r", "BC", "COUNT", at(T0 + 1000)), ("r", "BC", "ALLOW", at(T0 + 1000)),
            ("r", "ECP", "ALLOW", at(T0 - 1000)), ("unused", "BC", "BLOCK", at(T0)),
        ],
        "rule_id string, waf string, rule_action string, changed_at timestamp",
    )
    log = frame(spark, [
        row(ts=T0 - 1, rule="r"), row(ts=T0, rule="r", action="BLOCK"), row(ts=T0 + 999, rule="r"), row(ts=T0 + 1000, rule="r"),
        row(ts=T0, rule="R"), row(ts=T0, rule="r", waf="ECP"), row(ts=None, rule="r"), row(rule=None),
    ])
    found = {(r.waf, r.rule_id, r.rule_action, r.changed_at and int(r.changed_at.timestamp() * 1000)): (r.num_requests, r.blocked)
             for r in R.rule_in_force(spark, log, rules).collect()}
    assert found == {
        ("BC", "r", None, None): (1, 0), ("BC", "r", "BLOCK", T0): (2, 1), ("BC", "r", "ALLOW", T0 + 1000): (1, 0),
        ("BC", "R", None, None): (1, 0), ("ECP", "r", "ALLOW", T0 - 1000): (1, 0),
    }


def test_requests_are_read_and_shuffled_once(spark):
    rules = spark.createDataFrame([("r", "BC", "BLOCK", at(T0))], "rule_id string, waf string, rule_action string, changed_at timestamp")
    plan = R.rule_in_force(spark, frame(spark, [row()]), rules)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("httprequest") <= 1 and "Cartesian" not in plan
