"""Reports with high thresholds, compared with SQL at thresholds that small tables pass."""

import pytest

from tests.compare import compare
from wafscope import reports as R
from wafscope.operators import rate_limit_sql as RL
from wafscope.operators import scrapers_sql as SC
from wafscope.streaming import streams_sql as ST

# Report, settings, its SQL, and the thresholds to replace there.
CASES = {
    "fastest_ips": (R.fastest_ips, {"min_rate": 5}, RL.FASTEST_IPS_SQL, ("> 400", "> 5")),
    "fastest_ips_all_days": (R.fastest_ips_all_days, {"min_rate": 5}, RL.FASTEST_IPS_ALL_DAYS_SQL, ("> 400", "> 5")),
    "fastest_bots_all_days": (
        R.fastest_bot_user_agents_all_days, {"min_rate": 2}, RL.FASTEST_BOT_USER_AGENTS_ALL_DAYS_SQL, ("> 50", "> 2"),
    ),
    "rate_limit_coverage": (R.rate_limit_coverage, {"min_rate": 5}, RL.RATE_LIMIT_COVERAGE_SQL, ("> 400", "> 5")),
    "scraper_user_agents": (R.scraper_user_agents, {"min_requests": 5}, SC.SCRAPER_USER_AGENTS_SQL, ("> 5000", "> 5")),
    "scraper_user_agents_all_days": (
        R.scraper_user_agents_all_days, {"min_requests": 5}, SC.SCRAPER_USER_AGENTS_ALL_DAYS_SQL, ("> 5000", "> 5"),
    ),
    "scraped_products": (R.scraped_products, {"min_requests": 5}, SC.SCRAPED_PRODUCTS_SQL, ("> 5000", "> 5")),
    "scraped_products_all_days": (
        R.scraped_products_all_days, {"min_requests": 5}, SC.SCRAPED_PRODUCTS_ALL_DAYS_SQL, ("> 5000", "> 5"),
    ),
    "rate_limit_simulation": (R.rate_limit_simulation, {"rates": (2, 5, 20)}, RL.RATE_LIMIT_SIMULATION_SQL, ("[50, 100, 200, 400, 800]", "[2, 5, 20]")),
    "deny_list_proposal": (R.deny_list_proposal, {"min_share": 0.2}, SC.DENY_LIST_PROPOSAL_SQL, (">= 0.9", ">= 0.2")),
    "stream_sliding_ip_rate": (R.stream_sliding_ip_rate, {"min_rate": 5}, ST.STREAM_SLIDING_IP_RATE_SQL, ("> 400", "> 5")),
    "stream_fastest_bots": (
        R.stream_fastest_bot_user_agents, {"min_rate": 2}, ST.STREAM_FASTEST_BOT_USER_AGENTS_SQL, ("> 50", "> 2"),
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_low_threshold(spark, sf001, name):
    report, settings, sql, (usual, low) = CASES[name]
    assert usual in sql
    found = report(spark, sf001, **settings)
    assert compare(found, sql.replace(usual, low), sf001) is None
    assert not found.isEmpty()
