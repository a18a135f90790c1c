"""Reference SQL (DuckDB dialect) for the per-request fields.

Each constant states independently, in plain SQL over the table views
``firewall_log``, ``waf_rules``, ``result_files`` and ``bot_rate_rows``, what
the matching DataFrame operator returns; the tests run both and compare.
"""

P = "awswaf:managed:aws:bot-control:"

_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _first_header(name: str) -> str:
    return f"list_filter(httprequest.headers, lambda h: lower(h.name) = '{name}')[1].value"


def _has_label(label: str) -> str:
    return f"len(list_filter(labels, lambda l: l.name = '{P}{label}')) > 0"


def _label_rest(prefix: str) -> str:
    full = P + prefix
    return (
        f"substr(list_filter(labels, lambda l: starts_with(l.name, '{full}'))[1].name, "
        f"{len(full) + 1})"
    )


# Every derived request field, as the CTE ``parsed``.
PARSED_LOG_CTE = f"""
raw_fields AS (
  SELECT waf, day, action, ingested_at,
    httprequest.requestid AS requestid,
    "timestamp" AS unixtime,
    make_timestamp(("timestamp" // 1000) * 1000000) AS event_time,
    make_timestamp(("timestamp" // 300000) * 300000000) AS time_window,
    terminatingruleid AS terminating_rule,
    httprequest.clientip AS client_ip,
    httprequest.country AS country,
    httprequest.httpmethod AS method,
    httprequest.uri AS uri,
    httprequest.args AS params,
    CASE WHEN httprequest.uri IS NULL THEN NULL ELSE
      (CASE WHEN starts_with(httprequest.uri, '/ersatzteile-verschleissteile/')
            THEN '/ersatzteile-verschleissteile/...' ELSE httprequest.uri END)
      || '&' || coalesce(regexp_extract(httprequest.args, '^rm=[A-Za-z0-9]+', 0), '')
    END AS uri_c,
    nullif(regexp_extract(httprequest.args, '(?s).*search=([^&]+)', 1), '') AS product,
    {_first_header('user-agent')} AS user_agent,
    {_first_header('referer')} AS referer,
    httprequest.headers AS headers,
    {_first_header('cookie')} AS cookie,
    {_has_label('bot:verified')} AS bot_verified,
    {_label_rest('bot:category:')} AS bot_category,
    {_label_rest('bot:name:')} AS bot_name,
    {_has_label('signal:automated_browser')} AS signal_automatedbrowser,
    {_has_label('signal:non_browser_user_agent')} AS signal_nobrowser,
    {_has_label('signal:known_bot_data_center')} AS signal_botdatacenter
  FROM firewall_log
),
cookie_pieces AS (
  SELECT *, list_filter(
      list_transform(string_split(cookie, ';'), lambda p: trim(p, {_WS})),
      lambda p: starts_with(lower(p), 'session')) AS kept
  FROM raw_fields
),
parsed AS (
  SELECT * EXCLUDE (kept),
    CASE WHEN kept IS NULL OR len(kept) = 0 THEN NULL
         WHEN list_bool_and(list_transform(kept, lambda p: contains(p, '=')))
         THEN string_split(kept[1], '=')[2]
    END AS c_session
  FROM cookie_pieces
)"""

# The busiest day partition of firewall BC, the default scope of day reports.
BC_BUSIEST_DAY_CTE = """
scope_day AS (
  SELECT day FROM firewall_log WHERE waf = 'BC'
  GROUP BY day ORDER BY count(*) DESC, day DESC LIMIT 1
),
day_rows AS (
  SELECT * FROM parsed WHERE waf = 'BC' AND day = (SELECT day FROM scope_day)
)"""

HEADER_VALUES_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT requestid, ingested_at, user_agent, referer, cookie FROM parsed"""

SESSION_COOKIE_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT requestid, ingested_at, c_session FROM parsed"""

CANONICAL_URI_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT requestid, ingested_at, uri, uri_c FROM parsed"""

BOT_LABELS_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT requestid, ingested_at, bot_verified, bot_category, bot_name,
       signal_automatedbrowser, signal_nobrowser, signal_botdatacenter FROM parsed"""

EVENT_TIMES_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT requestid, ingested_at, unixtime, event_time, time_window FROM parsed"""

SEARCH_TERM_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT requestid, ingested_at, params, product FROM parsed"""

STORE_REQUEST_DAY_SQL = f"""WITH {PARSED_LOG_CTE}, {BC_BUSIEST_DAY_CTE}
SELECT event_time AS "timestamp", unixtime, day, action, terminating_rule, client_ip,
  country, method, uri, uri_c, params, user_agent, referer, c_session, bot_verified,
  bot_category, bot_name, signal_automatedbrowser, signal_nobrowser, signal_botdatacenter
FROM day_rows"""

_REST_LAST = ", ".join(
    f"{name} NULLS LAST"
    for name in (
        "action", "terminating_rule", "client_ip", "country", "method", "uri", "uri_c", "params", "user_agent", "referer",
        "c_session", "bot_verified", "bot_category", "bot_name", "signal_automatedbrowser", "signal_nobrowser",
        "signal_botdatacenter",
    )
)

UPSERT_REQUEST_TABLE_SQL = f"""WITH {PARSED_LOG_CTE},
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY requestid
    ORDER BY ingested_at, waf, day, unixtime NULLS LAST, {_REST_LAST}) AS rn
  FROM parsed WHERE requestid IS NOT NULL AND requestid <> ''
)
SELECT requestid, waf, event_time AS "timestamp", unixtime, day, action, terminating_rule,
  client_ip, country, method, uri, uri_c, params, user_agent, referer, c_session,
  bot_verified, bot_category, bot_name, signal_automatedbrowser, signal_nobrowser,
  signal_botdatacenter
FROM firsts WHERE rn = 1"""
