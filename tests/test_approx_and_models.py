"""Approximate statistics within their stated error, and the learned scores."""

import duckdb
import pytest
from pyspark.sql import functions as F

from wafscope import reports as R
from wafscope.operators.normalize_sql import PARSED_LOG_CTE


def exact(sql, data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW firewall_log AS SELECT * FROM '{data_dir}/firewall_log.parquet'")
    return con.sql(sql).fetchall()


def test_distinct_ips_within_five_percent(spark, sf001):
    want = {
        (w, d): (n, ips)
        for w, d, n, ips in exact(
            "SELECT waf, day, count(*), count(DISTINCT httprequest.clientip) "
            "FROM firewall_log GROUP BY ALL",
            sf001,
        )
    }
    got = R.approx_distinct_ips_daily(spark, sf001).collect()
    assert len(got) == len(want)
    for r in got:
        n, ips = want[(r.waf, r.day)]
        assert r.num_requests == n
        assert abs(r.client_ips_est - ips) <= 0.05 * ips


def test_delivery_lag_quantiles_within_rank_error(spark, sf001):
    delays = {}
    for w, d, v in exact(
        'SELECT waf, day, (epoch_ms(ingested_at) - "timestamp") / 1000.0 FROM firewall_log '
        'WHERE "timestamp" IS NOT NULL',
        sf001,
    ):
        delays.setdefault((w, d), []).append(v)
    for r in R.approx_delivery_lag(spark, sf001).collect():
        values = sorted(delays[(r.waf, r.day)])
        n = len(values)
        assert r.n == n
        for q, got in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            lo, hi = int(q * n - 0.01 * n) - 1, int(q * n + 0.01 * n) + 1
            allowed = values[max(lo, 0) : min(hi + 1, n)]
            assert got in allowed


def test_heavy_ips_bounds(spark, sf001):
    rows = exact(
        "WITH t AS (SELECT waf, day, count(*) n FROM firewall_log GROUP BY ALL) "
        "SELECT f.waf, f.day, f.httprequest.clientip, count(*), any_value(t.n) "
        "FROM firewall_log f JOIN t USING (waf, day) "
        "WHERE f.httprequest.clientip IS NOT NULL GROUP BY ALL",
        sf001,
    )
    got = {(r.waf, r.day, r.client_ip): r.share_est for r in R.approx_heavy_ips(spark, sf001).collect()}
    for w, d, ip, c, n in rows:
        if c >= 0.01 * n:
            assert abs(got[(w, d, ip)] - c / n) <= 0.001
        if c < 0.005 * n:
            assert (w, d, ip) not in got


def test_approx_scraper_sessions_bounds(spark, sf001):
    exact_counts = exact(
        f"""WITH {PARSED_LOG_CTE}
        SELECT waf, day, c_session,
          count(DISTINCT user_agent) + max(CASE WHEN user_agent IS NULL THEN 1 ELSE 0 END)
        FROM parsed
        WHERE c_session IS NOT NULL AND c_session <> '' AND NOT signal_nobrowser
          AND terminating_rule IS NOT NULL AND terminating_rule NOT IN ('waf-whitelist',
          'bot-label-whitelist', 'seo-crawler', 'seo-crawler-vpn', 'allow-newrelic-header-check')
        GROUP BY ALL""",
        sf001,
    )
    got = {(r.waf, r.day, r.c_session): r.user_agents_est
           for r in R.approx_scraper_sessions(spark, sf001).collect()}
    for w, d, s, e in exact_counts:
        if e >= 11:
            assert abs(got[(w, d, s)] - e) <= 0.05 * e
        if e <= 8:
            assert (w, d, s) not in got


def test_user_agent_classifier_accuracy_and_saved_model(spark, sf001, scratch, monkeypatch):
    from wafscope.ml import user_agents as UA

    path = f"{scratch}/model"
    scores = R.user_agent_bot_classifier(spark, sf001, model_path=path)
    requests = R._all(spark, sf001).where(
        (F.col("day") > "2026/05/08")
        & F.col("user_agent").isNotNull()
        & F.col("signal_nobrowser").isNotNull()
    )
    acc = (
        requests.join(scores, "user_agent")
        .agg(F.avg((F.col("predicted") == F.col("signal_nobrowser")).cast("double")))
        .first()[0]
    )
    assert acc >= 0.95
    # Scoring again must not fit again.
    monkeypatch.setattr(UA, "train", None)
    assert R.user_agent_bot_classifier(spark, sf001, model_path=path).count() == scores.count()
    reloaded = UA.score(UA.load(path), scores.select("user_agent"))
    assert sorted(r.predicted for r in reloaded.collect()) == sorted(
        r.predicted for r in scores.collect()
    )
    assert scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_session_scores_rank_flagged_sessions_high(spark, sf001):
    scored = R.scraper_session_classifier(spark, sf001)
    means = {r.rule_flagged: r.m for r in scored.groupBy("rule_flagged").agg(F.avg("score").alias("m")).collect()}
    assert means[True] > 0.8 and means[False] < 0.2
    assert scored.select("waf", "day", "c_session").distinct().count() == scored.count()
