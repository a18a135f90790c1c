"""Traffic surges and the stored scraper results, on hand-built rows."""

import os

from tests.rawlog import T0, frame, row
from wafscope import reports as R

WINDOW = 300_000


def test_a_surge_spread_over_many_clients(spark):
    rows = [row(ts=T0 + i * WINDOW, ip="usual") for i in range(12)]
    rows += [row(ts=T0 + 3 * WINDOW, ip=f"10.0.0.{i}", action="BLOCK") for i in range(60)]
    rows += [row(ts=T0 + 4 * WINDOW + i, ip=None) for i in range(70)]
    rows += [row(ts=T0 + 6 * WINDOW, ip=ip) for ip in ["b", "a", None] * 20] + [row(ts=None)] * 99
    rows += [row(ts=T0 + 8 * WINDOW)] * 49  # not over the least number
    rows += [row(waf="ECP", ts=T0 + i * WINDOW) for i in range(3) for _ in range(90)]  # always busy
    found = R.traffic_surges(spark, frame(spark, rows)).orderBy("started").collect()
    start = [(int(r.started.timestamp()) * 1000 - T0) // WINDOW for r in found]
    end = [(int(r.ended.timestamp()) * 1000 - T0) // WINDOW for r in found]
    assert list(zip(start, end)) == [(3, 5), (6, 7)]
    assert [tuple(r)[3:] for r in found] == [(132, 1.0, 60, 61, "usual", 2), (61, 1.0, 0, 3, "a", 20)]


def test_stored_scraper_results_keep_every_row(spark, scratch):
    files = {
        "scraped-urls": "uri_c,num_requests,days,user_agents,full_uris,sessions,first_hour,last_hour\n"
                        '"/a,""b"" ",5,"[2024/01/01, 2024/01/02]",1,2,3,4,5\n/c,1,[],1,1,1,,\n',
        "scraper-user-agents": "user_agent,num_requests,num_scraped,diff,window_in_hours\n",
        "scraped-products": 'product\n12\n\n"a,""b"""\n""\n"two\nlines"\n',
    }
    folder = f"{scratch}/BC/scraper-report/2024-01-02"
    os.makedirs(folder)
    for name, text in files.items():
        with open(f"{folder}/{name}.csv", "w") as file:
            file.write(text)
    found = R.scraper_report_history(spark, scratch).orderBy("result", "line_no").collect()
    assert {(r.waf, r.day) for r in found} == {("BC", "2024-01-02")}
    products = [(r.line_no, r.product) for r in found if r.result == "scraped-products"]
    assert products == [(1, "12"), (2, None), (3, 'a,"b"'), (4, ""), (5, "two\nlines")]
    urls = [(r.uri_c, r.num_requests, r.days, r.last_hour) for r in found if r.result == "scraped-urls"]
    assert urls == [('/a,"b" ', 5, ["2024/01/01", "2024/01/02"], 5), ("/c", 1, [], None)]
