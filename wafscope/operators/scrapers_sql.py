"""Reference SQL (DuckDB dialect) for the scraper reports."""

from wafscope.operators.normalize_sql import BC_BUSIEST_DAY_CTE, PARSED_LOG_CTE

_KNOWN_BOTS = (
    "'waf-whitelist', 'bot-label-whitelist', 'seo-crawler', 'seo-crawler-vpn', "
    "'allow-newrelic-header-check'"
)
_CANDIDATE = f"""c_session IS NOT NULL AND c_session <> '' AND NOT signal_nobrowser
    AND terminating_rule IS NOT NULL AND terminating_rule NOT IN ({_KNOWN_BOTS})"""


def _distinct_keep_null(col: str) -> str:
    """Distinct values of ``col`` with NULL counted as one more value."""
    return f"(count(DISTINCT {col}) + max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END))"


_DAY_SCRAPERS = f"""{PARSED_LOG_CTE}, {BC_BUSIEST_DAY_CTE},
sessions AS (
  SELECT c_session, {_distinct_keep_null('user_agent')} AS user_agents
  FROM day_rows WHERE {_CANDIDATE}
  GROUP BY c_session HAVING {_distinct_keep_null('user_agent')} > 9
),
scraped AS (SELECT * FROM day_rows WHERE c_session IN (SELECT c_session FROM sessions)),
heavy AS (
  SELECT user_agent, count(*) AS num_requests FROM scraped
  GROUP BY user_agent HAVING count(*) > 5000
),
tagged AS (
  SELECT *, coalesce(c_session IN (SELECT c_session FROM sessions), false) AS scraped
  FROM day_rows
)"""

ALL_SCRAPERS_CTE = f"""{PARSED_LOG_CTE},
all_sessions AS (
  SELECT waf, day, c_session, {_distinct_keep_null('user_agent')} AS user_agents
  FROM parsed WHERE {_CANDIDATE}
  GROUP BY waf, day, c_session HAVING {_distinct_keep_null('user_agent')} > 9
)"""

SCRAPER_SESSIONS_SQL = f"""WITH {_DAY_SCRAPERS}
SELECT c_session, user_agents FROM sessions"""

SCRAPER_REQUESTS_SQL = f"""WITH {_DAY_SCRAPERS}
SELECT requestid, ingested_at, c_session, user_agent, uri, uri_c, event_time,
       terminating_rule, action
FROM scraped"""

HEAVY_USER_AGENTS_SQL = f"""WITH {_DAY_SCRAPERS}
SELECT user_agent, num_requests FROM heavy"""

SCRAPED_URLS_SQL = f"""WITH {_DAY_SCRAPERS}
SELECT uri_c, count(*) AS num_requests, list_sort(array_agg(DISTINCT day)) AS days,
  {_distinct_keep_null('user_agent')} AS user_agents,
  {_distinct_keep_null('uri')} AS full_uris,
  {_distinct_keep_null('c_session')} AS sessions,
  CAST(hour(min(event_time)) AS BIGINT) AS first_hour,
  CAST(hour(max(event_time)) + 1 AS BIGINT) AS last_hour
FROM scraped GROUP BY uri_c
ORDER BY num_requests DESC, uri_c NULLS LAST LIMIT 100"""

SCRAPER_USER_AGENTS_SQL = f"""WITH {_DAY_SCRAPERS}
SELECT user_agent, count(*) AS num_requests,
  count(*) FILTER (WHERE scraped) AS num_scraped,
  count(*) - count(*) FILTER (WHERE scraped) AS diff,
  (CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) // 3600) % 24
    AS window_in_hours
FROM tagged WHERE user_agent IN (SELECT user_agent FROM heavy)
GROUP BY user_agent ORDER BY num_requests DESC, user_agent LIMIT 1000"""

SCRAPED_PRODUCTS_SQL = f"""WITH {_DAY_SCRAPERS}
SELECT DISTINCT product FROM scraped
WHERE uri = '/artikeldetails' AND user_agent IN (SELECT user_agent FROM heavy)
ORDER BY product NULLS LAST LIMIT 200000"""

TAG_SCRAPED_REQUESTS_SQL = f"""WITH {_DAY_SCRAPERS}
SELECT requestid, ingested_at, c_session, user_agent, scraped FROM tagged"""

SCRAPER_SESSION_PROFILE_SQL = f"""WITH {_DAY_SCRAPERS}
SELECT c_session, count(*) AS num_requests,
  {_distinct_keep_null('client_ip')} AS ips,
  {_distinct_keep_null('user_agent')} AS user_agents,
  {_distinct_keep_null('uri_c')} AS uris,
  list_sort(array_agg(DISTINCT day)) AS days,
  count(*) FILTER (WHERE action = 'BLOCK') AS blocked,
  min(event_time) AS first_seen, max(event_time) AS last_seen
FROM scraped GROUP BY c_session"""

USER_AGENT_SESSION_SHARE_SQL = f"""WITH {_DAY_SCRAPERS}
SELECT user_agent, count(*) AS num_requests,
  count(*) FILTER (WHERE scraped) AS num_scraped,
  count(*) - count(*) FILTER (WHERE scraped) AS diff,
  count(*) FILTER (WHERE c_session IS NULL OR c_session = '') AS no_cookie
FROM tagged GROUP BY user_agent"""

SCRAPER_HOURLY_ACTIVITY_SQL = f"""WITH {_DAY_SCRAPERS}
SELECT date_trunc('hour', event_time) AS hour, count(*) AS num_requests,
  count(DISTINCT c_session) AS sessions,
  {_distinct_keep_null('user_agent')} AS user_agents,
  count(*) FILTER (WHERE uri = '/artikeldetails') AS product_pages
FROM scraped WHERE event_time IS NOT NULL
GROUP BY date_trunc('hour', event_time) ORDER BY hour"""

SCRAPED_PRODUCT_SHARE_SQL = f"""WITH {_DAY_SCRAPERS}
SELECT product, count(*) AS num_requests,
  count(*) FILTER (WHERE scraped) AS num_scraped,
  (count(*) FILTER (WHERE scraped)) / count(*) AS share
FROM tagged WHERE uri = '/artikeldetails' GROUP BY product"""

SCRAPER_SESSIONS_ALL_DAYS_SQL = f"""WITH {ALL_SCRAPERS_CTE}
SELECT waf, day, c_session, user_agents FROM all_sessions"""

SCRAPER_IP_FOOTPRINT_SQL = f"""WITH {ALL_SCRAPERS_CTE},
tagged AS (
  SELECT p.*, s.c_session IS NOT NULL AS scraped
  FROM parsed p LEFT JOIN all_sessions s
    ON p.waf = s.waf AND p.day = s.day AND p.c_session = s.c_session
)
SELECT waf, client_ip,
  count(*) FILTER (WHERE scraped) AS scraper_requests,
  count(DISTINCT CASE WHEN scraped THEN c_session END) AS sessions,
  count(*) AS total_requests,
  count(DISTINCT CASE WHEN scraped THEN day END) AS days
FROM tagged GROUP BY waf, client_ip
HAVING count(*) FILTER (WHERE scraped) > 0"""

TOP_PRODUCTS_DAILY_SQL = f"""WITH {PARSED_LOG_CTE},
counted AS (
  SELECT waf, day, product, count(*) AS num_requests,
    count(DISTINCT CASE WHEN c_session <> '' THEN c_session END) AS sessions
  FROM parsed WHERE uri = '/artikeldetails' AND product IS NOT NULL
  GROUP BY waf, day, product
),
ranked AS (
  SELECT waf, day,
    CAST(row_number() OVER (PARTITION BY waf, day ORDER BY num_requests DESC, product)
         AS INTEGER) AS rank,
    product, num_requests, sessions
  FROM counted
)
SELECT * FROM ranked WHERE rank <= 100"""

MULTI_DAY_SESSIONS_SQL = f"""WITH {ALL_SCRAPERS_CTE},
per_day AS (
  SELECT waf, c_session, day, count(*) AS n FROM parsed
  WHERE c_session IS NOT NULL AND c_session <> ''
  GROUP BY waf, c_session, day
)
SELECT d.waf, d.c_session, list_sort(array_agg(d.day)) AS days,
  CAST(sum(d.n) AS BIGINT) AS num_requests, count(s.c_session) AS scraper_days
FROM per_day d LEFT JOIN all_sessions s
  ON d.waf = s.waf AND d.day = s.day AND d.c_session = s.c_session
GROUP BY d.waf, d.c_session HAVING count(*) >= 2"""

SESSION_RATE_PEAKS_SQL = f"""WITH {PARSED_LOG_CTE},
buckets AS (
  SELECT waf, day, c_session, time_window, count(*) AS n FROM parsed
  WHERE unixtime IS NOT NULL AND c_session IS NOT NULL AND c_session <> ''
  GROUP BY waf, day, c_session, time_window
),
marked AS (
  SELECT *, max(n) OVER (PARTITION BY waf, day, c_session) AS mx FROM buckets
)
SELECT waf, day, c_session, max(n) AS peak,
  min(CASE WHEN n = mx THEN time_window END) AS peak_window,
  CAST(sum(n) AS BIGINT) AS num_requests, count(*) AS windows
FROM marked GROUP BY waf, day, c_session"""

# Campaigns by recursive reachability over the session-IP graph.
_CAMPAIGNS_CTE = f"""{ALL_SCRAPERS_CTE},
nodes AS (SELECT DISTINCT c_session FROM all_sessions),
edges AS (
  SELECT DISTINCT p.c_session, p.client_ip FROM parsed p
  WHERE p.client_ip IS NOT NULL AND p.c_session IN (SELECT c_session FROM nodes)
),
links AS (
  SELECT DISTINCT a.c_session AS s, b.c_session AS t
  FROM edges a JOIN edges b ON a.client_ip = b.client_ip
),
reach(s, t) AS (
  SELECT c_session, c_session FROM nodes
  UNION
  SELECT r.s, l.t FROM reach r JOIN links l ON r.t = l.s
),
comp AS (SELECT s AS c_session, min(t) AS campaign FROM reach GROUP BY s),
campaigns AS (
  SELECT c_session, campaign, count(*) OVER (PARTITION BY campaign) AS campaign_sessions
  FROM comp
)"""

SCRAPER_CAMPAIGNS_SQL = f"""WITH RECURSIVE {_CAMPAIGNS_CTE}
SELECT c_session, campaign, campaign_sessions FROM campaigns"""

SCRAPER_CAMPAIGN_TIMELINE_SQL = f"""WITH RECURSIVE {_CAMPAIGNS_CTE}
SELECT c.campaign, any_value(c.campaign_sessions) AS sessions,
  min(p.day) AS first_day, max(p.day) AS last_day, count(DISTINCT p.day) AS active_days,
  count(*) AS num_requests, count(DISTINCT p.client_ip) AS client_ips
FROM parsed p JOIN campaigns c ON p.c_session = c.c_session
GROUP BY c.campaign"""

SCRAPED_URLS_ALL_DAYS_SQL = f"""WITH {ALL_SCRAPERS_CTE},
scraped AS (
  SELECT p.* FROM parsed p JOIN all_sessions s
    ON p.waf = s.waf AND p.day = s.day AND p.c_session = s.c_session
),
counted AS (
  SELECT waf, day, uri_c, count(*) AS num_requests,
    list_sort(array_agg(DISTINCT day)) AS days,
    {_distinct_keep_null('user_agent')} AS user_agents,
    {_distinct_keep_null('uri')} AS full_uris,
    {_distinct_keep_null('c_session')} AS sessions,
    CAST(hour(min(event_time)) AS BIGINT) AS first_hour,
    CAST(hour(max(event_time)) + 1 AS BIGINT) AS last_hour
  FROM scraped GROUP BY waf, day, uri_c
)
SELECT * FROM counted
QUALIFY row_number() OVER (PARTITION BY waf, day
                           ORDER BY num_requests DESC, uri_c NULLS LAST) <= 100"""

_ALL_HEAVY = f"""{ALL_SCRAPERS_CTE},
scraped AS (
  SELECT p.* FROM parsed p JOIN all_sessions s
    ON p.waf = s.waf AND p.day = s.day AND p.c_session = s.c_session
),
heavy AS (
  SELECT waf, day, user_agent FROM scraped GROUP BY waf, day, user_agent
  HAVING count(*) > 5000
)"""

SCRAPER_USER_AGENTS_ALL_DAYS_SQL = f"""WITH {_ALL_HEAVY},
tagged AS (
  SELECT p.*, s.c_session IS NOT NULL AS scraped
  FROM parsed p LEFT JOIN all_sessions s
    ON p.waf = s.waf AND p.day = s.day AND p.c_session = s.c_session
),
counted AS (
  SELECT t.waf, t.day, t.user_agent, count(*) AS num_requests,
    count(*) FILTER (WHERE t.scraped) AS num_scraped,
    count(*) - count(*) FILTER (WHERE t.scraped) AS diff,
    (CAST(epoch(max(t.event_time)) - epoch(min(t.event_time)) AS BIGINT) // 3600) % 24
      AS window_in_hours
  FROM tagged t JOIN heavy h
    ON t.waf = h.waf AND t.day = h.day AND t.user_agent = h.user_agent
  GROUP BY t.waf, t.day, t.user_agent
)
SELECT * FROM counted
QUALIFY row_number() OVER (PARTITION BY waf, day ORDER BY num_requests DESC, user_agent) <= 1000"""

SCRAPED_PRODUCTS_ALL_DAYS_SQL = f"""WITH {_ALL_HEAVY},
products AS (
  SELECT DISTINCT s.waf, s.day, s.product FROM scraped s JOIN heavy h
    ON s.waf = h.waf AND s.day = h.day AND s.user_agent = h.user_agent
  WHERE s.uri = '/artikeldetails'
)
SELECT * FROM products
QUALIFY row_number() OVER (PARTITION BY waf, day ORDER BY product NULLS LAST) <= 200000"""

_HEX = "[0-9a-f]{1,4}(:[0-9a-f]{1,4})*"

DENY_LIST_PROPOSAL_SQL = f"""WITH {ALL_SCRAPERS_CTE},
addresses AS (
  SELECT DISTINCT client_ip, lower(client_ip) AS address,
    regexp_replace(lower(client_ip), '[0-9]+[.][0-9]+[.][0-9]+[.][0-9]+$', '0:0') AS v6
  FROM parsed WHERE client_ip IS NOT NULL
),
grouped AS (
  SELECT *, list_filter(string_split(string_split(v6, '::')[1], ':'), lambda g: g <> '') AS head,
    list_filter(string_split(coalesce(string_split(v6, '::')[2], ''), ':'), lambda g: g <> '') AS tail
  FROM addresses
),
networks AS (
  SELECT client_ip, CASE
    WHEN regexp_full_match(address, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])([.]|$)){{4}}') AND address NOT LIKE '%.'
      THEN regexp_extract(address, '^(.*)[.][0-9]+$', 1) || '.0/24'
    WHEN regexp_full_match(v6, '({_HEX})?(::({_HEX})?)?')
         AND (CASE WHEN contains(v6, '::') THEN len(head) + len(tail) <= 7 ELSE len(head) = 8 END)
      THEN array_to_string(list_transform(
        (head || list_transform(range(8 - len(head) - len(tail)), lambda i: '0') || tail)[1:4],
        lambda g: regexp_replace(g, '^0+(.)', '\\1')), ':') || '::/64'
    END AS network
  FROM grouped
)
SELECT p.waf, n.network, count(*) AS num_requests, count(s.c_session) AS num_scraped,
  count(DISTINCT p.client_ip) AS client_ips,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM waf_rules r WHERE r.waf = p.waf AND r.rule_id = p.terminating_rule
                                 AND r.list_kind = 'allow')) AS allow_listed
FROM parsed p JOIN networks n ON p.client_ip = n.client_ip
LEFT JOIN all_sessions s ON p.waf = s.waf AND p.day = s.day AND p.c_session = s.c_session
WHERE n.network IS NOT NULL
GROUP BY p.waf, n.network
HAVING count(s.c_session) > 0 AND count(s.c_session) / count(*) >= 0.9"""

SCRAPER_PATHS_SQL = f"""WITH {ALL_SCRAPERS_CTE},
walked AS (
  SELECT p.waf, p.c_session, p.unixtime, p.uri, lag(p.uri) OVER (
    PARTITION BY p.waf, p.c_session ORDER BY p.unixtime, p.uri) AS page_before
  FROM parsed p SEMI JOIN all_sessions s ON p.waf = s.waf AND p.day = s.day AND p.c_session = s.c_session
  WHERE p.unixtime IS NOT NULL AND p.uri IS NOT NULL
),
steps AS (
  SELECT waf, c_session, uri, lead(uri) OVER walk AS second, lead(uri, 2) OVER walk AS third
  FROM walked WHERE page_before IS DISTINCT FROM uri
  WINDOW walk AS (PARTITION BY waf, c_session ORDER BY unixtime, uri)
)
SELECT waf, uri || ' > ' || second || ' > ' || third AS path, count(DISTINCT c_session) AS sessions,
  count(*) AS occurrences
FROM steps WHERE third IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT c_session) >= 2"""
