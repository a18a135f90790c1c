"""Reference SQL (DuckDB dialect): the final result of each stream after all input."""

from wafscope.operators.normalize_sql import PARSED_LOG_CTE

_ON_TIME = "epoch_ms(ingested_at) <= epoch_ms(time_window) + 300000 + 600000"

STREAM_RULE_HITS_SQL = """
SELECT waf, day, terminatingruleid AS terminating_rule, action, count(*) AS num_requests
FROM firewall_log GROUP BY waf, day, terminatingruleid, action"""

STREAM_FASTEST_IPS_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT waf, client_ip, country, time_window, count(*) AS num_requests
FROM parsed
WHERE terminating_rule IN ('Default_Action', 'rate-limit') AND unixtime IS NOT NULL
  AND {_ON_TIME}
GROUP BY waf, client_ip, country, time_window HAVING count(*) > 400"""

STREAM_FASTEST_BOT_USER_AGENTS_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT waf, bot_name, bot_category, user_agent, time_window, count(*) AS num_requests
FROM parsed
WHERE terminating_rule IN ('Default_Action', 'rate-limit') AND signal_nobrowser
  AND user_agent IS NOT NULL AND user_agent NOT IN ('ios-de-1.0.0')
  AND unixtime IS NOT NULL AND {_ON_TIME}
GROUP BY waf, bot_name, bot_category, user_agent, time_window HAVING count(*) > 50"""

STREAM_SLIDING_IP_RATE_SQL = """
WITH r AS (
  SELECT waf, httprequest.clientip AS client_ip, "timestamp" AS ms,
         epoch_ms(ingested_at) AS arrived
  FROM firewall_log WHERE "timestamp" IS NOT NULL AND httprequest.clientip IS NOT NULL
),
w AS (
  SELECT waf, client_ip, (ms // 60000 - k) * 60000 AS start_ms, arrived
  FROM r, range(5) AS t(k)
)
SELECT waf, client_ip, make_timestamp(start_ms * 1000) AS window_start,
  count(*) AS num_requests
FROM w WHERE arrived <= start_ms + 300000 + 600000
GROUP BY waf, client_ip, start_ms HAVING count(*) > 400"""

STREAM_SCRAPER_SESSIONS_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT waf, day, c_session,
  count(DISTINCT user_agent) + max(CASE WHEN user_agent IS NULL THEN 1 ELSE 0 END)
    AS user_agents
FROM parsed
WHERE c_session IS NOT NULL AND c_session <> '' AND NOT signal_nobrowser
  AND terminating_rule IS NOT NULL
  AND terminating_rule NOT IN ('waf-whitelist', 'bot-label-whitelist', 'seo-crawler',
                               'seo-crawler-vpn', 'allow-newrelic-header-check')
  AND epoch_ms(ingested_at) < epoch_ms(strptime(day, '%Y/%m/%d')) + 90000000
GROUP BY waf, day, c_session
HAVING count(DISTINCT user_agent) + max(CASE WHEN user_agent IS NULL THEN 1 ELSE 0 END) > 9"""

_REQUEST_COLUMNS = """requestid, waf, ingested_at, event_time AS "timestamp", unixtime, day,
  action, terminating_rule, client_ip, country, method, uri, uri_c, params, user_agent,
  referer, c_session, bot_verified, bot_category, bot_name, signal_automatedbrowser,
  signal_nobrowser, signal_botdatacenter"""

STREAM_REQUEST_TABLE_SQL = f"""WITH {PARSED_LOG_CTE},
ordered AS (
  SELECT *, lag(ingested_at) OVER (PARTITION BY requestid
    ORDER BY ingested_at, waf, day, unixtime, event_time, action, terminating_rule, client_ip, country, method,
      uri, uri_c, params, user_agent, referer, c_session, bot_verified, bot_category, bot_name,
      signal_automatedbrowser, signal_nobrowser, signal_botdatacenter) AS prev
  FROM parsed WHERE requestid IS NOT NULL AND requestid <> ''
)
SELECT {_REQUEST_COLUMNS} FROM ordered
WHERE prev IS NULL OR epoch_ms(ingested_at) - epoch_ms(prev) > 3600000
UNION ALL
SELECT {_REQUEST_COLUMNS} FROM parsed WHERE requestid IS NULL OR requestid = ''"""

STREAM_BLOCK_RETURNS_SQL = f"""WITH {PARSED_LOG_CTE},
counted AS (SELECT * FROM parsed WHERE unixtime IS NOT NULL AND client_ip IS NOT NULL AND {_ON_TIME}),
windows AS (
  SELECT waf, client_ip, time_window, count(*) AS blocks, max(unixtime) AS last_block
  FROM counted WHERE action = 'BLOCK' AND terminating_rule = 'rate-limit' GROUP BY ALL
)
SELECT w.waf, w.client_ip, w.time_window, min(w.blocks) AS blocks, count(p.unixtime) AS returns,
  min(p.unixtime) - min(w.last_block) AS first_return_ms
FROM windows w LEFT JOIN counted p
  ON p.waf = w.waf AND p.client_ip = w.client_ip AND p.action = 'ALLOW'
  AND p.unixtime > w.last_block AND p.unixtime <= w.last_block + 3600000
GROUP BY w.waf, w.client_ip, w.time_window"""
