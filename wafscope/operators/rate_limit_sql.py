"""Reference SQL (DuckDB dialect) for the rate-limit reports."""

from wafscope.operators.normalize_sql import BC_BUSIEST_DAY_CTE, PARSED_LOG_CTE
from wafscope.operators.scrapers_sql import ALL_SCRAPERS_CTE

_NL = "NULLS LAST"

BLOCKED_IPS_SQL = f"""WITH {PARSED_LOG_CTE}, {BC_BUSIEST_DAY_CTE}
SELECT client_ip, country, terminating_rule, count(*) AS num_requests
FROM day_rows WHERE action = 'BLOCK' AND terminating_rule IN ('rate-limit')
GROUP BY client_ip, country, terminating_rule
ORDER BY num_requests DESC, client_ip {_NL}, country {_NL}, terminating_rule {_NL}
LIMIT 1000"""

BLOCKED_USER_AGENTS_SQL = f"""WITH {PARSED_LOG_CTE}, {BC_BUSIEST_DAY_CTE}
SELECT bot_name, bot_category, user_agent, terminating_rule, count(*) AS num_requests
FROM day_rows WHERE action = 'BLOCK' AND terminating_rule IN ('rate-limit')
GROUP BY bot_name, bot_category, user_agent, terminating_rule
ORDER BY num_requests DESC, bot_name {_NL}, bot_category {_NL}, user_agent {_NL},
         terminating_rule {_NL}
LIMIT 1000"""

FASTEST_IPS_SQL = f"""WITH {PARSED_LOG_CTE}, {BC_BUSIEST_DAY_CTE}
SELECT client_ip, country, time_window, count(*) AS num_requests
FROM day_rows WHERE terminating_rule IN ('Default_Action', 'rate-limit')
GROUP BY client_ip, country, time_window
HAVING count(*) > 400
ORDER BY num_requests DESC, client_ip {_NL}, country {_NL}, time_window {_NL}
LIMIT 1000"""

FASTEST_BOT_USER_AGENTS_SQL = f"""WITH {PARSED_LOG_CTE}, {BC_BUSIEST_DAY_CTE}
SELECT bot_name, bot_category, user_agent, time_window, count(*) AS num_requests
FROM day_rows
WHERE terminating_rule IN ('Default_Action', 'rate-limit') AND signal_nobrowser
  AND user_agent IS NOT NULL AND user_agent NOT IN ('ios-de-1.0.0')
GROUP BY bot_name, bot_category, user_agent, time_window
HAVING count(*) > 50
ORDER BY num_requests DESC, bot_name {_NL}, bot_category {_NL}, user_agent {_NL},
         time_window {_NL}
LIMIT 1000"""

BLOCKED_IPS_ALL_DAYS_SQL = f"""WITH {PARSED_LOG_CTE},
counted AS (
  SELECT waf, day, client_ip, country, terminating_rule, count(*) AS num_requests
  FROM parsed WHERE action = 'BLOCK' AND terminating_rule IN ('rate-limit')
  GROUP BY waf, day, client_ip, country, terminating_rule
)
SELECT * FROM counted
QUALIFY row_number() OVER (PARTITION BY waf, day ORDER BY num_requests DESC,
  client_ip {_NL}, country {_NL}, terminating_rule {_NL}) <= 1000"""

FASTEST_IPS_ALL_DAYS_SQL = f"""WITH {PARSED_LOG_CTE},
counted AS (
  SELECT waf, day, client_ip, country, time_window, count(*) AS num_requests
  FROM parsed WHERE terminating_rule IN ('Default_Action', 'rate-limit')
  GROUP BY waf, day, client_ip, country, time_window HAVING count(*) > 400
)
SELECT * FROM counted
QUALIFY row_number() OVER (PARTITION BY waf, day ORDER BY num_requests DESC,
  client_ip {_NL}, country {_NL}, time_window {_NL}) <= 1000"""

_BOT_COUNTS = f"""{PARSED_LOG_CTE},
bot_counts AS (
  SELECT waf, day, bot_name, bot_category, user_agent, time_window, count(*) AS num_requests
  FROM parsed
  WHERE terminating_rule IN ('Default_Action', 'rate-limit') AND signal_nobrowser
    AND user_agent IS NOT NULL AND user_agent NOT IN ('ios-de-1.0.0')
  GROUP BY waf, day, bot_name, bot_category, user_agent, time_window
  HAVING count(*) > 50
)"""

FASTEST_BOT_USER_AGENTS_ALL_DAYS_SQL = f"""WITH {_BOT_COUNTS}
SELECT * FROM bot_counts
QUALIFY row_number() OVER (PARTITION BY waf, day ORDER BY num_requests DESC,
  bot_name {_NL}, bot_category {_NL}, user_agent {_NL}, time_window {_NL}) <= 1000"""

BOT_RATE_TREND_FROM_LOGS_SQL = f"""WITH {_BOT_COUNTS},
parts AS (SELECT DISTINCT waf, day FROM firewall_log),
peaks AS (
  SELECT p.waf, p.day, coalesce(max(b.num_requests), 0) AS peak
  FROM parts p LEFT JOIN bot_counts b ON p.waf = b.waf AND p.day = b.day
  GROUP BY p.waf, p.day
)
SELECT waf, day, peak,
  CASE WHEN max(peak) OVER (PARTITION BY waf) > 0
       THEN peak / max(peak) OVER (PARTITION BY waf) * 20.0 ELSE 0.0 END AS scaled
FROM peaks ORDER BY waf, day"""

RATE_LIMIT_COVERAGE_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT waf, client_ip, country, time_window, count(*) AS num_requests,
  count(*) FILTER (WHERE terminating_rule = 'rate-limit' AND action = 'BLOCK') AS rate_blocked,
  count(*) FILTER (WHERE action = 'BLOCK'
                   AND (terminating_rule IS NULL OR terminating_rule <> 'rate-limit'))
    AS other_blocked,
  count(*) FILTER (WHERE action = 'ALLOW') AS allowed
FROM parsed WHERE unixtime IS NOT NULL AND client_ip IS NOT NULL
GROUP BY waf, client_ip, country, time_window HAVING count(*) > 400"""

BLOCKED_USER_AGENTS_ALL_DAYS_SQL = f"""WITH {PARSED_LOG_CTE},
counted AS (
  SELECT waf, day, bot_name, bot_category, user_agent, terminating_rule,
         count(*) AS num_requests
  FROM parsed WHERE action = 'BLOCK' AND terminating_rule IN ('rate-limit')
  GROUP BY waf, day, bot_name, bot_category, user_agent, terminating_rule
)
SELECT * FROM counted
QUALIFY row_number() OVER (PARTITION BY waf, day ORDER BY num_requests DESC,
  bot_name {_NL}, bot_category {_NL}, user_agent {_NL}, terminating_rule {_NL}) <= 1000"""

RATE_LIMIT_SIMULATION_SQL = f"""WITH {ALL_SCRAPERS_CTE},
marked AS (
  SELECT p.*, s.c_session IS NOT NULL AS in_scraper_session
  FROM parsed p LEFT JOIN all_sessions s ON p.waf = s.waf AND p.day = s.day AND p.c_session = s.c_session
  WHERE p.unixtime IS NOT NULL AND p.terminating_rule IN ('Default_Action', 'rate-limit')
),
identified AS (
  SELECT waf, time_window, in_scraper_session, action, terminating_rule, 'ip' AS identity,
         row(client_ip, country, NULL) AS who FROM marked
  UNION ALL
  SELECT waf, time_window, in_scraper_session, action, terminating_rule, 'user_agent',
         row(bot_name, bot_category, user_agent) FROM marked
),
windows AS (
  SELECT waf, identity, who, time_window, count(*) AS n, count(*) FILTER (WHERE in_scraper_session) AS scraped,
    count(*) FILTER (WHERE terminating_rule = 'rate-limit' AND action = 'BLOCK') AS rate_blocked
  FROM identified GROUP BY ALL
),
grid AS (
  SELECT waf, identity, rate FROM (SELECT DISTINCT waf FROM firewall_log),
    (SELECT unnest(['ip', 'user_agent']) AS identity), (SELECT unnest([50, 100, 200, 400, 800]) AS rate)
)
SELECT g.waf, g.identity, g.rate, count(DISTINCT w.who) AS identities, count(w.n) AS windows,
  CAST(coalesce(sum(w.n - g.rate), 0) AS BIGINT) AS excess, CAST(coalesce(sum(w.scraped), 0) AS BIGINT) AS scraped,
  CAST(coalesce(sum(w.rate_blocked), 0) AS BIGINT) AS rate_blocked
FROM grid g LEFT JOIN windows w ON w.waf = g.waf AND w.identity = g.identity AND w.n > g.rate
GROUP BY g.waf, g.identity, g.rate"""
