"""Visits, returns after a block, shared paths and central addresses on hand-built requests."""

import numpy as np

from tests.rawlog import T0, frame, row
from wafscope import reports as R
from wafscope.operators import approx, infrastructure

MINUTE = 60_000
MIDNIGHT = T0 + 14 * 60 * MINUTE


def test_a_visit_ends_after_more_than_the_gap(spark):
    log = frame(spark, [
        row(ts=MIDNIGHT - 20 * MINUTE, uri="/a"), row(ts=MIDNIGHT + 10 * MINUTE, uri="/b", day="2024/01/02", action="BLOCK"),
        row(ts=MIDNIGHT + 40 * MINUTE, uri=None), row(ts=MIDNIGHT + 70 * MINUTE + 1, uri="/a"),
        row(ts=MIDNIGHT, user_agent=None), row(ts=MIDNIGHT, user_agent=None), row(ts=MIDNIGHT, cookie="session=s"), row(ts=None), row(ip=None),
    ])
    found = sorted((r.user_agent or "", r.started.timestamp(), r.num_requests, r.uris, r.blocked) for r in R.visits(spark, log).collect())
    assert found == [
        ("", MIDNIGHT / 1000, 2, 1, 0), ("Mozilla/5.0", MIDNIGHT / 1000 - 1200, 3, 2, 1), ("Mozilla/5.0", (MIDNIGHT + 70 * MINUTE) // 1000, 1, 1, 0),
    ]


def test_returns_count_up_to_the_horizon(spark):
    last = T0 + 2 * MINUTE
    block = {"action": "BLOCK", "rule": "rate-limit"}
    log = frame(spark, [
        row(ts=T0, **block), row(ts=last, **block), row(ts=last), row(ts=last + 7), row(ts=last + 30 * MINUTE), row(ts=last + 60 * MINUTE),
        row(ts=last + 60 * MINUTE + 1), row(ts=last + 8, waf="ECP"), row(ts=last + 1, action="allow"), row(ts=T0, ip="2.2.2.2", **block),
        row(ts=T0, ip="3.3.3.3", action="BLOCK"),
    ])
    found = {r.client_ip: (r.blocks, r.returns, r.first_return_ms) for r in R.return_after_block(spark, log).collect()}
    assert found == {"10.0.0.1": (2, 3, 7), "2.2.2.2": (1, 0, None)}


def test_paths_go_on_over_hours_and_days(spark):
    agents = [f"agent {i}" for i in range(10)]
    walk = ["/a", "/a", "/b", "/b", "/c", "/a", "/b", "/c"]
    rows = []
    for session in ("one", "two"):
        rows += [row(ts=T0 - 1, cookie=f"session={session}", user_agent=agent, uri=None) for agent in agents]
        # One page an hour, so that every path crosses hours.
        rows += [row(ts=T0 + i * 60 * MINUTE, cookie=f"session={session}", uri=uri) for i, uri in enumerate(walk)]
    rows += [row(ts=T0, cookie="session=none", uri=uri) for uri in "abcd"]
    found = {r.path: (r.sessions, r.occurrences) for r in R.scraper_paths(spark, frame(spark, rows * 2)).collect()}
    assert found == {"/a > /b > /c": (2, 4), "/b > /c > /a": (2, 2), "/c > /a > /b": (2, 2)}
    assert R.scraper_paths(spark, frame(spark, rows), min_sessions=3).isEmpty()


def test_central_addresses_equal_the_solved_equations(spark):
    links = [("a", "1"), ("a", "2"), ("b", "2"), ("c", "2"), ("c", "3"), ("d", "4"), ("d", "4")]
    requests = spark.createDataFrame([*links, ("a", None), ("x", "1")], "c_session string, client_ip string")
    sessions = spark.createDataFrame([(s,) for s in "aabcde"], "c_session string")
    names = sorted({("s", s) for s, _ in links} | {("i", i) for _, i in links})
    matrix = np.zeros((len(names), len(names)))
    for session, ip in links:
        a, b = names.index(("s", session)), names.index(("i", ip))
        matrix[a, b] = matrix[b, a] = 1
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * matrix / matrix.sum(axis=0), np.full(len(names), 0.15 / len(names)))
    found = infrastructure.central_ips(requests, sessions).collect()
    assert {r.client_ip: r.sessions for r in found} == {"1": 1, "2": 3, "3": 1, "4": 1}
    assert all(abs(r.score / exact[names.index(("i", r.client_ip))] - 1) < 1e-3 for r in found)
    assert infrastructure.central_ips(requests.limit(0), sessions).isEmpty()


def test_sketches_answer_every_range_of_days(spark, scratch):
    rows = [row(day=f"2024/01/{day:02}", ip=f"10.0.{day + i // 100}.{i % 100}") for day in (1, 2, 4) for i in range(300)]
    rows += [row(waf="ECP", day="2024/01/03", ip=None), row(waf="ECP", day="2024/01/04", ip="")]
    found = R.distinct_clients_between(spark, frame(spark, rows), f"{scratch}/days").collect()
    clients = {(r.waf, r.from_day[-2:], r.to_day[-2:]): r.client_ips_est for r in found}
    exact = {("01", "01"): 300, ("02", "02"): 300, ("04", "04"): 300, ("01", "02"): 400, ("02", "04"): 500, ("01", "04"): 600}
    for days, count in exact.items():
        assert abs(clients.pop(("BC", *days)) / count - 1) < 0.05
    assert clients == {("ECP", "03", "03"): 0, ("ECP", "04", "04"): 1, ("ECP", "03", "04"): 1}
    # The stored summaries answer without the log.
    again = R.distinct_clients_between(spark, frame(spark, []), f"{scratch}/days")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, found))


def test_an_empty_user_agent_counts_as_one(spark):
    log = frame(spark, [row(cookie="session=s", user_agent=agent) for agent in ["", *map(str, range(9))]])
    assert [r.user_agents_est for r in R.approx_scraper_sessions(spark, log).collect()] == [10]
    assert approx.approx_scraper_sessions(R._all(spark, log), max_user_agents=10).isEmpty()
