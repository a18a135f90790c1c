"""Reference SQL (DuckDB dialect) for what single clients do over time."""

from wafscope.operators.normalize_sql import PARSED_LOG_CTE

VISITS_SQL = f"""WITH {PARSED_LOG_CTE},
spaced AS (
  SELECT *, unixtime - lag(unixtime) OVER client > 1800000 AS after_silence
  FROM parsed
  WHERE unixtime IS NOT NULL AND client_ip IS NOT NULL AND coalesce(c_session, '') = ''
  WINDOW client AS (PARTITION BY waf, client_ip, user_agent ORDER BY unixtime)
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE after_silence) OVER (
    PARTITION BY waf, client_ip, user_agent ORDER BY unixtime) AS visit
  FROM spaced
)
SELECT waf, client_ip, user_agent, min(event_time) AS started, max(event_time) AS ended,
  count(*) AS num_requests, count(DISTINCT uri) AS uris, count(*) FILTER (WHERE action = 'BLOCK') AS blocked
FROM numbered GROUP BY waf, client_ip, user_agent, visit"""

RETURN_AFTER_BLOCK_SQL = f"""WITH {PARSED_LOG_CTE},
windows AS (
  SELECT waf, client_ip, time_window, count(*) AS blocks, max(unixtime) AS last_block
  FROM parsed
  WHERE unixtime IS NOT NULL AND client_ip IS NOT NULL AND action = 'BLOCK' AND terminating_rule = 'rate-limit'
  GROUP BY ALL
)
SELECT w.waf, w.client_ip, w.time_window, min(w.blocks) AS blocks, count(p.unixtime) AS returns,
  min(p.unixtime) - min(w.last_block) AS first_return_ms
FROM windows w LEFT JOIN parsed p
  ON p.waf = w.waf AND p.client_ip = w.client_ip AND p.action = 'ALLOW'
  AND p.unixtime > w.last_block AND p.unixtime <= w.last_block + 3600000
GROUP BY w.waf, w.client_ip, w.time_window"""
