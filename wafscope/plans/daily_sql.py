"""Reference SQL (DuckDB dialect): rows stored by each daily job for BC's busiest day."""

from wafscope.operators import rate_limit_sql as RL
from wafscope.operators import scrapers_sql as SC
from wafscope.operators.normalize_sql import PARSED_LOG_CTE


def _counts(results: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS result, (SELECT count(*) FROM ({sql})) AS num_rows"
        for name, sql in results
    )


DAILY_RATE_LIMIT_REPORT_SQL = _counts(
    [
        ("ips-blocked-by-rate-limit", RL.BLOCKED_IPS_SQL),
        ("user-agents-blocked-by-rate-limit", RL.BLOCKED_USER_AGENTS_SQL),
        ("fastest-ips-not-black-or-whitelisted", RL.FASTEST_IPS_SQL),
        ("fastest-bot-user-agents-not-black-or-whitelisted", RL.FASTEST_BOT_USER_AGENTS_SQL),
    ]
)

DAILY_SCRAPER_REPORT_SQL = _counts(
    [
        ("scraped-urls", SC.SCRAPED_URLS_SQL),
        ("scraper-user-agents", SC.SCRAPER_USER_AGENTS_SQL),
        ("scraped-products", SC.SCRAPED_PRODUCTS_SQL),
    ]
)

_KNOWN_BOTS = (
    "'waf-whitelist', 'bot-label-whitelist', 'seo-crawler', 'seo-crawler-vpn', "
    "'allow-newrelic-header-check'"
)

# Rows of the seven results for every firewall and day partition, each capped
# at its report's limit; partitions without rows for a result show 0.
BACKFILL_DAILY_REPORTS_SQL = f"""WITH {PARSED_LOG_CTE},
parts AS (SELECT DISTINCT waf, day FROM firewall_log),
sessions AS (
  SELECT waf, day, c_session FROM parsed
  WHERE c_session IS NOT NULL AND c_session <> '' AND NOT signal_nobrowser
    AND terminating_rule IS NOT NULL AND terminating_rule NOT IN ({_KNOWN_BOTS})
  GROUP BY waf, day, c_session
  HAVING count(DISTINCT user_agent) + max(CASE WHEN user_agent IS NULL THEN 1 ELSE 0 END) > 9
),
scraped AS (
  SELECT p.* FROM parsed p JOIN sessions s
    ON p.waf = s.waf AND p.day = s.day AND p.c_session = s.c_session
),
heavy AS (
  SELECT waf, day, user_agent FROM scraped GROUP BY waf, day, user_agent
  HAVING count(*) > 5000
),
groups AS (
  SELECT waf, day, 1 AS k FROM parsed
  WHERE action = 'BLOCK' AND terminating_rule IN ('rate-limit')
  GROUP BY waf, day, client_ip, country, terminating_rule
  UNION ALL
  SELECT waf, day, 2 FROM parsed
  WHERE action = 'BLOCK' AND terminating_rule IN ('rate-limit')
  GROUP BY waf, day, bot_name, bot_category, user_agent, terminating_rule
  UNION ALL
  SELECT waf, day, 3 FROM parsed
  WHERE terminating_rule IN ('Default_Action', 'rate-limit')
  GROUP BY waf, day, client_ip, country, time_window HAVING count(*) > 400
  UNION ALL
  SELECT waf, day, 4 FROM parsed
  WHERE terminating_rule IN ('Default_Action', 'rate-limit') AND signal_nobrowser
    AND user_agent IS NOT NULL AND user_agent NOT IN ('ios-de-1.0.0')
  GROUP BY waf, day, bot_name, bot_category, user_agent, time_window HAVING count(*) > 50
  UNION ALL
  SELECT waf, day, 5 FROM scraped GROUP BY waf, day, uri_c
  UNION ALL
  SELECT waf, day, 6 FROM heavy WHERE user_agent IS NOT NULL
  UNION ALL
  SELECT DISTINCT s.waf, s.day, 7 FROM scraped s
  JOIN heavy h ON s.waf = h.waf AND s.day = h.day AND s.user_agent = h.user_agent
  WHERE s.uri = '/artikeldetails'
  GROUP BY s.waf, s.day, s.product
),
counts AS (SELECT waf, day, k, count(*) AS n FROM groups GROUP BY waf, day, k),
results AS (
  SELECT * FROM (VALUES
    (1, 'ips-blocked-by-rate-limit', 1000),
    (2, 'user-agents-blocked-by-rate-limit', 1000),
    (3, 'fastest-ips-not-black-or-whitelisted', 1000),
    (4, 'fastest-bot-user-agents-not-black-or-whitelisted', 1000),
    (5, 'scraped-urls', 100),
    (6, 'scraper-user-agents', 1000),
    (7, 'scraped-products', 200000)) AS t(k, result, cap)
)
SELECT p.waf, strftime(strptime(p.day, '%Y/%m/%d'), '%Y-%m-%d') AS day, r.result,
  CAST(least(coalesce(c.n, 0), r.cap) AS BIGINT) AS num_rows
FROM parts p CROSS JOIN results r
LEFT JOIN counts c ON c.waf = p.waf AND c.day = p.day AND c.k = r.k"""
