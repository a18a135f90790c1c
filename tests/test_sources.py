"""Raw log sources: Parquet and JSON lines read the same records."""

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.rawlog import T0, frame, row
from wafscope import reports as R
from wafscope.config import Scope
from wafscope.operators import normalize as N
from wafscope.sources.tables import read_firewall_sources, read_logs, scoped


def test_json_lines_and_parquet_agree(spark, scratch):
    # Made-up records, including NULL and empty lists, odd header case and labels.
    rows = [
        row(user_agent="curl/8", cookie="a=1; session=s1", labels=["bot:name:x"]),
        row(ts=None, headers=[("COOKIE", "session=s2"), ("user-agent", "ua")], labels=None),
        row(ip=None, headers=[], labels=[], args="search=a&search=b", uri="/artikeldetails"),
        row(ts=T0 + 1234, rule=None, action="BLOCK"),
    ]
    frame(spark, rows).write.parquet(f"{scratch}/pq")
    frame(spark, rows).write.json(f"{scratch}/js")
    a = N.normalize(read_logs(spark, f"{scratch}/pq"), extra=("requestid",))
    b = N.normalize(read_logs(spark, f"{scratch}/js", fmt="json"), extra=("requestid",))
    assert sorted(map(repr, spark_rows(a)[1])) == sorted(map(repr, spark_rows(b)[1]))
    assert b.where(F.col("c_session").isNotNull()).count() == 2


def test_catalog_table_source(spark, scratch):
    frame(spark, [row(), row(action="BLOCK", rule="rate-limit")]).createOrReplaceTempView(
        "delivered_log"
    )
    assert read_logs(spark, "delivered_log", fmt="table").count() == 2


def test_per_firewall_sources_are_stamped_and_pruned(spark, scratch):
    frame(spark, [row(waf="", ip="1.1.1.1"), row(waf="", ip="2.2.2.2")]).write.parquet(f"{scratch}/bc")
    frame(spark, [row(waf="", ip="3.3.3.3")]).write.parquet(f"{scratch}/ecp")
    logs = read_firewall_sources(spark, {"BC": f"{scratch}/bc", "ECP": f"{scratch}/ecp"})
    assert sorted((r.waf, r.httprequest.clientip) for r in logs.collect()) == [
        ("BC", "1.1.1.1"),
        ("BC", "2.2.2.2"),
        ("ECP", "3.3.3.3"),
    ]
    one = scoped(logs, Scope("ECP", "2024/01/01"))
    plan = one._jdf.queryExecution().optimizedPlan().toString()
    # The BC source is pruned from the plan: one relation, no union.
    assert "Union" not in plan and "ECP AS waf" in plan and "BC AS waf" not in plan
    assert one.count() == 1


def test_json_logs_in_the_firewalls_own_spelling(spark, scratch):
    line = (
        '{"timestamp": 1704103200000, "formatVersion": 1, "waf": "BC", "day": "2024/01/01", "action": "ALLOW", '
        '"terminatingRuleId": "rate-limit", "httpRequest": {"clientIp": "10.0.0.1", "uri": "/", "requestId": "r1", '
        '"headers": [{"name": "Host", "value": "x"}]}, "labels": [{"name": "l"}]}'
    )
    spark.createDataFrame([(line,)], "value string").write.text(f"{scratch}/own")
    found = read_logs(spark, f"{scratch}/own", "json").first()
    assert (found["terminatingruleid"], found["httprequest"]["clientip"], found["httprequest"]["requestid"]) == ("rate-limit", "10.0.0.1", "r1")
    assert found["httprequest"]["headers"][0]["name"] == "Host"
    spark.createDataFrame([('{"other": 1}',)], "value string").write.text(f"{scratch}/other")
    with pytest.raises(ValueError):
        read_logs(spark, f"{scratch}/other", "json")


def test_reports_take_one_source_per_firewall(spark, scratch):
    for waf, address in (("BC", "1.1.1.1"), ("ECP", "2.2.2.2")):
        blocked = row(ip=address, action="BLOCK", rule="rate-limit", waf="unknown")
        frame(spark, [blocked]).write.parquet(f"{scratch}/{waf}")
    log = read_firewall_sources(spark, {waf: f"{scratch}/{waf}" for waf in ("BC", "ECP")})
    found = R.blocked_ips(spark, log, waf="ECP").collect()
    assert [r["client_ip"] for r in found] == ["2.2.2.2"]


def test_fastest_bots_take_a_predicate(spark, scratch):
    bots = [row(user_agent="curl/8", uri=uri, labels=["signal:non_browser_user_agent"]) for uri in "/a /a /a /b".split()]
    log = frame(spark, bots)
    found = R.fastest_bot_user_agents(spark, log, min_rate=1, where="uri = '/a'").collect()
    assert [r["num_requests"] for r in found] == [3]
