"""Scraper campaigns are the connected components of sessions linked by IPs."""

from tests.rawlog import frame, row
from wafscope.operators import normalize as N
from wafscope.operators.campaigns import scraper_campaigns


def test_components_follow_chains_and_shared_proxies(spark):
    # Made-up sessions: s1-s2-s3-s4 chained through one IP per link, s5 alone,
    # p0..p9 all behind one proxy IP, and s9 not a scraper but sharing s1's IP.
    rows = []
    chain = ["s1", "s2", "s3", "s4"]
    for i, s in enumerate(chain):
        rows.append(row(cookie=f"session={s}", ip=f"10.0.0.{i}"))
        rows.append(row(cookie=f"session={s}", ip=f"10.0.0.{i + 1}"))
    rows.append(row(cookie="session=s5", ip="10.9.9.9"))
    rows.append(row(cookie="session=s5", ip=None))
    proxies = [f"p{i}" for i in range(10)]
    rows += [row(cookie=f"session={p}", ip="100.64.7.21") for p in proxies]
    rows.append(row(cookie="session=s9", ip="10.0.0.0"))
    requests = N.parsed(frame(spark, rows))
    listed = spark.createDataFrame(
        [("BC", "2024/01/01", s, 10) for s in chain + ["s5"] + proxies],
        "waf string, day string, c_session string, user_agents long",
    )
    got = {r.c_session: (r.campaign, r.campaign_sessions)
           for r in scraper_campaigns(requests, listed).collect()}
    assert {s: got[s] for s in chain} == {s: ("s1", 4) for s in chain}
    assert got["s5"] == ("s5", 1)
    assert {got[p] for p in proxies} == {("p0", 10)}
    assert "s9" not in got


def test_long_chain_is_one_campaign(spark):
    # Made-up chain of 30 sessions, each sharing one IP with the next.
    names = [f"c{i:02d}" for i in range(30)]
    rows = []
    for i, s in enumerate(names):
        rows.append(row(cookie=f"session={s}", ip=f"10.1.0.{i}"))
        rows.append(row(cookie=f"session={s}", ip=f"10.1.0.{i + 1}"))
    listed = spark.createDataFrame(
        [("BC", "2024/01/01", s, 10) for s in reversed(names)],
        "waf string, day string, c_session string, user_agents long",
    )
    got = scraper_campaigns(N.parsed(frame(spark, rows)), listed).collect()
    assert {(r.campaign, r.campaign_sessions) for r in got} == {("c00", 30)}
    assert len(got) == 30
