"""Group-level cases at the real default thresholds, on hand-built log rows."""

from pyspark.sql import functions as F

from tests.rawlog import T0, frame, row
from wafscope.operators import normalize as N
from wafscope.operators import rate_limit as RL
from wafscope.operators import scrapers as SC

MIN = 60_000


def parsed(spark, rows):
    return N.parsed(frame(spark, rows))


def test_blocked_ips_counts_only_rate_limit_blocks(spark):
    rows = [row(ip="1.1.1.1", action="BLOCK", rule="rate-limit") for _ in range(3)]
    rows += [row(ip="2.2.2.2", action="BLOCK", rule="geo-block")]
    rows += [row(ip="3.3.3.3", action="CAPTCHA", rule="rate-limit")]
    rows += [row(ip="4.4.4.4", action="block", rule="rate-limit")]
    rows += [row(ip="5.5.5.5", action="BLOCK", rule="RATE-LIMIT")]
    got = RL.blocked_ips(parsed(spark, rows)).collect()
    assert [(r.client_ip, r.num_requests) for r in got] == [("1.1.1.1", 3)]


def test_blocked_ips_limit_ties_order_nulls_last(spark):
    rows = [row(ip=ip, action="BLOCK", rule="rate-limit") for ip in ["b", None, "a"]]
    got = RL.blocked_ips(parsed(spark, rows), limit=2).collect()
    assert [r.client_ip for r in got] == ["a", "b"]


def test_fastest_ips_strict_rate(spark):
    rows = [row(ip="a", ts=T0 + i) for i in range(401)]
    rows += [row(ip="b", ts=T0 + i) for i in range(400)]
    got = RL.fastest_ips(parsed(spark, rows)).collect()
    assert [(r.client_ip, r.num_requests) for r in got] == [("a", 401)]


def test_fastest_ips_buckets_are_epoch_aligned(spark):
    edge = T0 + 5 * MIN
    rows = [row(ip="a", ts=edge - 1 - i) for i in range(300)]
    rows += [row(ip="a", ts=edge + i) for i in range(300)]
    assert RL.fastest_ips(parsed(spark, rows)).count() == 0


def test_fastest_ips_ignores_listed_rules_but_counts_blocks(spark):
    rows = [row(ip="a", ts=T0 + i, rule="waf-whitelist") for i in range(500)]
    rows += [row(ip="b", ts=T0 + i, rule="rate-limit", action="BLOCK") for i in range(401)]
    got = RL.fastest_ips(parsed(spark, rows)).collect()
    assert [r.client_ip for r in got] == ["b"]


def bot(ua, n, labels=("signal:non_browser_user_agent",)):
    return [row(ts=T0 + i, user_agent=ua, labels=None if labels is None else list(labels)) for i in range(n)]


def test_fastest_bots_strict_rate_and_filters(spark):
    rows = bot("curl/8", 51) + bot("wget", 50) + bot(None, 100) + bot("ios-de-1.0.0", 100)
    rows += bot("python", 100, labels=()) + bot("nolabels", 100, labels=None)
    got = RL.fastest_bot_user_agents(parsed(spark, rows)).collect()
    assert [(r.user_agent, r.num_requests) for r in got] == [("curl/8", 51)]


def session_rows(session, agents, rule="Default_Action", labels=(), n=1):
    return [
        row(user_agent=ua, cookie=f"session={session}", rule=rule, labels=list(labels))
        for ua in agents
        for _ in range(n)
    ]


def test_scraper_session_thresholds(spark):
    nine = [f"ua{i}" for i in range(9)]
    rows = session_rows("nine", nine)
    rows += session_rows("ten", nine + ["ua9"])
    rows += session_rows("nine_plus_null", nine + [None])
    rows += session_rows("allowlisted", nine) + session_rows(
        "allowlisted", ["extra"], rule="seo-crawler"
    )
    rows += session_rows("nobrowser", nine) + session_rows(
        "nobrowser", ["extra"], labels=["signal:non_browser_user_agent"]
    )
    rows += session_rows("nolabels", nine) + [
        row(user_agent="extra", cookie="session=nolabels", labels=None)
    ]
    got = {r.c_session: r.user_agents for r in SC.scraper_sessions(parsed(spark, rows)).collect()}
    assert got == {"ten": 10, "nine_plus_null": 10}


def test_scraper_requests_include_non_candidates(spark):
    agents = [f"ua{i}" for i in range(10)]
    rows = session_rows("s", agents) + session_rows("s", ["bot"], rule="waf-whitelist")
    req = parsed(spark, rows)
    scraped = SC.scraper_requests(req, SC.scraper_sessions(req))
    assert scraped.count() == 11


def test_heavy_user_agents_and_profile(spark):
    agents = [f"ua{i}" for i in range(10)]
    rows = session_rows("s", agents)  # ten agents make "s" a scraper session
    rows += [row(user_agent="heavy", cookie="session=s") for _ in range(5001)]
    rows += [row(user_agent="light", cookie="session=s") for _ in range(4990)]
    rows += [row(user_agent="heavy") for _ in range(7)]  # no cookie
    rows += [row(user_agent=None, cookie="session=s") for _ in range(6000)]
    req = parsed(spark, rows)
    sessions = SC.scraper_sessions(req)
    heavy = SC.heavy_user_agents(SC.scraper_requests(req, sessions))
    got = {r.user_agent: r.num_requests for r in heavy.collect()}
    assert got == {None: 6000, "heavy": 5001}
    got = SC.scraper_user_agents(req, sessions, heavy).collect()
    assert [(r.user_agent, r.num_requests, r.num_scraped, r.diff) for r in got] == [
        ("heavy", 5008, 5001, 7)
    ]


def test_heavy_user_agent_strict_threshold(spark):
    rows = session_rows("s", [f"ua{i}" for i in range(10)])
    rows += [row(user_agent="ua0", cookie="session=s") for _ in range(5000)]
    req = parsed(spark, rows)
    heavy = SC.heavy_user_agents(SC.scraper_requests(req, SC.scraper_sessions(req)))
    assert [(r.user_agent, r.num_requests) for r in heavy.collect()] == [("ua0", 5001)]


def test_active_hours_and_span(spark):
    agents = [f"ua{i}" for i in range(10)]
    day0 = T0 - 10 * 3600 * 1000  # midnight
    rows = [
        row(ts=day0 + 30 * MIN, user_agent=ua, cookie="session=s", uri="/x") for ua in agents
    ]
    rows += [row(ts=day0 + (23 * 60 + 10) * MIN, user_agent="ua0", cookie="session=s", uri="/x")]
    req = parsed(spark, rows)
    urls = SC.scraped_urls(SC.scraper_requests(req, SC.scraper_sessions(req))).collect()
    assert [(r.first_hour, r.last_hour, r.user_agents) for r in urls] == [(0, 24, 10)]

    span = [row(ts=T0 + 50 * MIN, user_agent="h", cookie="session=s")]
    span += [row(ts=T0 + 70 * MIN, user_agent="h", cookie="session=s")]
    span += [row(ts=T0, user_agent=f"ua{i}", cookie="session=s") for i in range(10)]
    req = parsed(spark, span)
    sessions = SC.scraper_sessions(req)
    heavy = req.sparkSession.createDataFrame([("h", 2)], "user_agent string, num_requests long")
    got = SC.scraper_user_agents(req.where(F.col("user_agent") == "h"), sessions, heavy).collect()
    assert [r.window_in_hours for r in got] == [0]


def test_scraped_products_sorted_nulls_last(spark):
    agents = [f"ua{i}" for i in range(10)]
    rows = session_rows("s", agents)
    for args in ["search=b", None, "search=a", "search=a"]:
        rows.append(row(user_agent="ua0", cookie="session=s", uri="/artikeldetails", args=args))
    rows.append(row(user_agent="ua0", cookie="session=s", uri="/artikeldetails/", args="search=c"))
    req = parsed(spark, rows)
    scraped = SC.scraper_requests(req, SC.scraper_sessions(req))
    heavy = SC.heavy_user_agents(scraped, min_requests=0)
    assert [r.product for r in SC.scraped_products(scraped, heavy).collect()] == ["a", "b", None]
    assert [r.product for r in SC.scraped_products(scraped, heavy, limit=2).collect()] == ["a", "b"]
