"""Reference SQL (DuckDB dialect) for the traffic overviews."""

from wafscope.functions.uris import URL_HOST_PATTERN
from wafscope.operators.normalize_sql import PARSED_LOG_CTE
from wafscope.operators.scrapers_sql import ALL_SCRAPERS_CTE

RULE_HITS_DAILY_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT waf, day, terminating_rule, action, count(*) AS num_requests,
  count(DISTINCT client_ip) AS client_ips
FROM parsed GROUP BY waf, day, terminating_rule, action"""

COUNTRY_TRAFFIC_DAILY_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT waf, day, country, count(*) AS num_requests,
  count(*) FILTER (WHERE action = 'BLOCK') AS blocked,
  count(*) FILTER (WHERE action IN ('CAPTCHA', 'CHALLENGE')) AS challenged,
  count(DISTINCT client_ip) AS client_ips
FROM parsed GROUP BY waf, day, country"""

VERIFIED_BOT_TRAFFIC_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT waf, day, bot_name, bot_category, bot_verified, count(*) AS num_requests,
  count(*) FILTER (WHERE action = 'BLOCK') AS blocked,
  count(DISTINCT user_agent) AS user_agents,
  count(DISTINCT client_ip) AS client_ips
FROM parsed WHERE bot_name IS NOT NULL OR bot_category IS NOT NULL
GROUP BY waf, day, bot_name, bot_category, bot_verified"""

HOURLY_TRAFFIC_PROFILE_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT waf, date_trunc('hour', event_time) AS hour, count(*) AS num_requests,
  count(*) FILTER (WHERE action = 'BLOCK') AS blocked,
  count(*) FILTER (WHERE signal_nobrowser) AS nobrowser,
  count(*) FILTER (WHERE signal_botdatacenter) AS datacenter,
  count(*) FILTER (WHERE signal_automatedbrowser) AS automated
FROM parsed WHERE unixtime IS NOT NULL
GROUP BY waf, date_trunc('hour', event_time)"""

IP_USER_AGENT_DIVERSITY_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT waf, day, client_ip, count(*) AS num_requests,
  count(DISTINCT user_agent) + max(CASE WHEN user_agent IS NULL THEN 1 ELSE 0 END)
    AS user_agents,
  count(DISTINCT CASE WHEN c_session <> '' THEN c_session END) AS sessions
FROM parsed WHERE client_ip IS NOT NULL
GROUP BY waf, day, client_ip
HAVING count(DISTINCT user_agent) + max(CASE WHEN user_agent IS NULL THEN 1 ELSE 0 END) > 9"""

LATE_ARRIVALS_SQL = """
SELECT waf, day, count(*) AS num_requests,
  count(*) FILTER (WHERE "timestamp" IS NULL) AS null_time,
  count(*) FILTER (WHERE CAST(make_timestamp("timestamp" * 1000) AS DATE)
                         <> CAST(strptime(day, '%Y/%m/%d') AS DATE)) AS other_date,
  count(*) FILTER (WHERE epoch_ms(ingested_at) - "timestamp" > 600000) AS late_10m,
  max(epoch_ms(ingested_at) - "timestamp") AS max_delay_ms
FROM firewall_log GROUP BY waf, day"""

TRAFFIC_BY_RULE_KIND_SQL = """
SELECT l.waf, l.day,
  CASE WHEN r.rule_id IS NULL THEN 'unlisted' ELSE coalesce(r.list_kind, 'none') END AS kind,
  count(*) AS num_requests, count(*) FILTER (WHERE l.action = 'BLOCK') AS blocked
FROM firewall_log l
LEFT JOIN (SELECT DISTINCT waf, rule_id, list_kind FROM waf_rules) r
  ON l.waf = r.waf AND l.terminatingruleid = r.rule_id
GROUP BY 1, 2, 3"""

UNKNOWN_RULE_IDS_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT waf, terminating_rule AS rule_id, count(*) AS num_requests,
  min(event_time) AS first_seen, max(event_time) AS last_seen
FROM parsed p
WHERE terminating_rule IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM waf_rules r WHERE r.waf = p.waf AND r.rule_id = p.terminating_rule)
GROUP BY waf, terminating_rule"""

REFERER_HOSTS_DAILY_SQL = f"""WITH {PARSED_LOG_CTE},
sessions AS (
  SELECT waf, day, c_session FROM parsed
  WHERE c_session IS NOT NULL AND c_session <> '' AND NOT signal_nobrowser
    AND terminating_rule IS NOT NULL
    AND terminating_rule NOT IN ('waf-whitelist', 'bot-label-whitelist', 'seo-crawler',
                                 'seo-crawler-vpn', 'allow-newrelic-header-check')
  GROUP BY waf, day, c_session
  HAVING count(DISTINCT user_agent) + max(CASE WHEN user_agent IS NULL THEN 1 ELSE 0 END) > 9
),
tagged AS (
  SELECT p.*, s.c_session IS NOT NULL AS scraped,
    nullif(lower(regexp_extract(p.referer, '{URL_HOST_PATTERN}', 1)), '') AS referer_host
  FROM parsed p LEFT JOIN sessions s
    ON p.waf = s.waf AND p.day = s.day AND p.c_session = s.c_session
)
SELECT waf, day, referer_host, count(*) AS num_requests,
  count(*) FILTER (WHERE scraped) AS scraped_requests,
  count(DISTINCT CASE WHEN scraped THEN c_session END) AS scraper_sessions
FROM tagged GROUP BY waf, day, referer_host"""

TRAFFIC_ROLLUP_SQL = """SELECT
  array_to_string(list_filter([
    CASE WHEN grouping(waf) = 0 THEN 'waf' END, CASE WHEN grouping(day) = 0 THEN 'day' END,
    CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(rule_id) = 0 THEN 'rule_id' END
  ], lambda name: name IS NOT NULL), ',') AS grouped_by,
  waf, day, country, rule_id, count(*) AS num_requests,
  count(*) FILTER (WHERE action = 'BLOCK') AS blocked, count(DISTINCT client_ip) AS client_ips
FROM (
  SELECT waf, day, httprequest.country AS country, terminatingruleid AS rule_id, action, httprequest.clientip AS client_ip
  FROM firewall_log
)
GROUP BY CUBE (waf, day, country, rule_id)"""

HEADER_FINGERPRINTS_SQL = f"""WITH {ALL_SCRAPERS_CTE}
SELECT p.waf, array_to_string(list_filter(
    list_transform(headers, lambda h: translate(h.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')),
    lambda name: name IS NOT NULL AND name NOT IN ('cookie', 'referer')), ',') AS fingerprint,
  count(*) AS num_requests, count(s.c_session) AS num_scraped,
  count(DISTINCT p.user_agent) AS user_agents, count(DISTINCT p.client_ip) AS client_ips
FROM parsed p LEFT JOIN all_sessions s ON p.waf = s.waf AND p.day = s.day AND p.c_session = s.c_session
GROUP BY ALL"""

TRAFFIC_SURGES_SQL = f"""WITH {PARSED_LOG_CTE},
windows AS (SELECT waf, time_window, count(*) AS total FROM parsed WHERE unixtime IS NOT NULL GROUP BY ALL),
usual AS (
  SELECT *, median(total) OVER (PARTITION BY waf ORDER BY time_window
    RANGE BETWEEN INTERVAL 12 HOUR PRECEDING AND INTERVAL 12 HOUR FOLLOWING) AS baseline
  FROM windows
),
high AS (
  SELECT *, time_window - INTERVAL 5 MINUTE * row_number() OVER (PARTITION BY waf ORDER BY time_window) AS surge
  FROM usual WHERE total > 50 AND total > 3 * baseline
),
clients AS (
  SELECT h.waf, h.surge, p.client_ip, count(*) AS n, count(*) FILTER (WHERE p.action = 'BLOCK') AS blocks
  FROM high h JOIN parsed p ON p.waf = h.waf AND p.time_window = h.time_window WHERE p.unixtime IS NOT NULL GROUP BY ALL
),
sources AS (
  SELECT waf, surge, sum(n)::BIGINT AS num_requests, sum(blocks)::BIGINT AS blocked, count(client_ip) AS client_ips,
    first(client_ip ORDER BY n DESC, client_ip) FILTER (WHERE client_ip IS NOT NULL) AS top_client_ip,
    max(n) FILTER (WHERE client_ip IS NOT NULL) AS top_requests
  FROM clients GROUP BY ALL
),
spans AS (
  SELECT waf, surge, min(time_window) AS started, max(time_window) + INTERVAL 5 MINUTE AS ended,
    arg_min(baseline, time_window) AS baseline
  FROM high GROUP BY ALL
)
SELECT waf, started, ended, num_requests, baseline, blocked, client_ips, top_client_ip, top_requests
FROM spans JOIN sources USING (waf, surge)"""
