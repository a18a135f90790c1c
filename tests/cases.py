"""Reports paired with the SQL that states what they return."""

from wafscope import reports as R
from wafscope.operators import clients_sql as CL
from wafscope.operators import history_sql as H
from wafscope.operators import normalize_sql as N
from wafscope.operators import quality_sql as Q
from wafscope.operators import rate_limit_sql as RL
from wafscope.operators import scrapers_sql as SC
from wafscope.operators import traffic_sql as T
from wafscope.plans import daily_sql as D
from wafscope.streaming import streams_sql as ST

SQL_CASES = {
    "header_values": (R.header_values, N.HEADER_VALUES_SQL),
    "session_cookie": (R.session_cookie, N.SESSION_COOKIE_SQL),
    "canonical_uri": (R.canonical_uri, N.CANONICAL_URI_SQL),
    "bot_labels": (R.bot_labels, N.BOT_LABELS_SQL),
    "event_times": (R.event_times, N.EVENT_TIMES_SQL),
    "search_term": (R.search_term, N.SEARCH_TERM_SQL),
    "blocked_ips": (R.blocked_ips, RL.BLOCKED_IPS_SQL),
    "blocked_user_agents": (R.blocked_user_agents, RL.BLOCKED_USER_AGENTS_SQL),
    "fastest_ips": (R.fastest_ips, RL.FASTEST_IPS_SQL),
    "fastest_bot_user_agents": (R.fastest_bot_user_agents, RL.FASTEST_BOT_USER_AGENTS_SQL),
    "blocked_ips_all_days": (R.blocked_ips_all_days, RL.BLOCKED_IPS_ALL_DAYS_SQL),
    "fastest_ips_all_days": (R.fastest_ips_all_days, RL.FASTEST_IPS_ALL_DAYS_SQL),
    "fastest_bot_user_agents_all_days": (
        R.fastest_bot_user_agents_all_days,
        RL.FASTEST_BOT_USER_AGENTS_ALL_DAYS_SQL,
    ),
    "blocked_user_agents_all_days": (
        R.blocked_user_agents_all_days,
        RL.BLOCKED_USER_AGENTS_ALL_DAYS_SQL,
    ),
    "bot_rate_trend_from_logs": (R.bot_rate_trend_from_logs, RL.BOT_RATE_TREND_FROM_LOGS_SQL),
    "rate_limit_coverage": (R.rate_limit_coverage, RL.RATE_LIMIT_COVERAGE_SQL),
    "scraper_sessions": (R.scraper_sessions, SC.SCRAPER_SESSIONS_SQL),
    "scraper_requests": (R.scraper_requests, SC.SCRAPER_REQUESTS_SQL),
    "heavy_user_agents": (R.heavy_user_agents, SC.HEAVY_USER_AGENTS_SQL),
    "scraped_urls": (R.scraped_urls, SC.SCRAPED_URLS_SQL),
    "scraper_user_agents": (R.scraper_user_agents, SC.SCRAPER_USER_AGENTS_SQL),
    "scraped_products": (R.scraped_products, SC.SCRAPED_PRODUCTS_SQL),
    "tag_scraped_requests": (R.tag_scraped_requests, SC.TAG_SCRAPED_REQUESTS_SQL),
    "scraper_session_profile": (R.scraper_session_profile, SC.SCRAPER_SESSION_PROFILE_SQL),
    "user_agent_session_share": (R.user_agent_session_share, SC.USER_AGENT_SESSION_SHARE_SQL),
    "scraper_hourly_activity": (R.scraper_hourly_activity, SC.SCRAPER_HOURLY_ACTIVITY_SQL),
    "scraped_product_share": (R.scraped_product_share, SC.SCRAPED_PRODUCT_SHARE_SQL),
    "scraper_sessions_all_days": (R.scraper_sessions_all_days, SC.SCRAPER_SESSIONS_ALL_DAYS_SQL),
    "scraped_urls_all_days": (R.scraped_urls_all_days, SC.SCRAPED_URLS_ALL_DAYS_SQL),
    "scraper_user_agents_all_days": (
        R.scraper_user_agents_all_days,
        SC.SCRAPER_USER_AGENTS_ALL_DAYS_SQL,
    ),
    "scraped_products_all_days": (R.scraped_products_all_days, SC.SCRAPED_PRODUCTS_ALL_DAYS_SQL),
    "scraper_ip_footprint": (R.scraper_ip_footprint, SC.SCRAPER_IP_FOOTPRINT_SQL),
    "top_products_daily": (R.top_products_daily, SC.TOP_PRODUCTS_DAILY_SQL),
    "multi_day_sessions": (R.multi_day_sessions, SC.MULTI_DAY_SESSIONS_SQL),
    "session_rate_peaks": (R.session_rate_peaks, SC.SESSION_RATE_PEAKS_SQL),
    "rule_hits_daily": (R.rule_hits_daily, T.RULE_HITS_DAILY_SQL),
    "country_traffic_daily": (R.country_traffic_daily, T.COUNTRY_TRAFFIC_DAILY_SQL),
    "verified_bot_traffic": (R.verified_bot_traffic, T.VERIFIED_BOT_TRAFFIC_SQL),
    "hourly_traffic_profile": (R.hourly_traffic_profile, T.HOURLY_TRAFFIC_PROFILE_SQL),
    "ip_user_agent_diversity": (R.ip_user_agent_diversity, T.IP_USER_AGENT_DIVERSITY_SQL),
    "late_arrivals": (R.late_arrivals, T.LATE_ARRIVALS_SQL),
    "traffic_by_rule_kind": (R.traffic_by_rule_kind, T.TRAFFIC_BY_RULE_KIND_SQL),
    "referer_hosts_daily": (R.referer_hosts_daily, T.REFERER_HOSTS_DAILY_SQL),
    "unknown_rule_ids": (R.unknown_rule_ids, T.UNKNOWN_RULE_IDS_SQL),
    "dedupe_firewall_log": (R.dedupe_firewall_log, Q.DEDUPE_FIREWALL_LOG_SQL),
    "validate_firewall_log": (R.validate_firewall_log, Q.VALIDATE_FIREWALL_LOG_SQL),
    "current_result_files": (R.current_result_files, H.CURRENT_RESULT_FILES_SQL),
    "missing_results": (R.missing_results, H.MISSING_RESULTS_SQL),
    "bot_rate_trend_all_wafs": (R.bot_rate_trend_all_wafs, H.BOT_RATE_TREND_ALL_WAFS_SQL),
    "bot_rate_alerts": (R.bot_rate_alerts, H.BOT_RATE_ALERTS_SQL),
    "recurring_scraped_products": (R.recurring_scraped_products, H.RECURRING_SCRAPED_PRODUCTS_SQL),
    "rate_limit_simulation": (R.rate_limit_simulation, RL.RATE_LIMIT_SIMULATION_SQL),
    "deny_list_proposal": (R.deny_list_proposal, SC.DENY_LIST_PROPOSAL_SQL),
    "store_request_day": (R.store_request_day, N.STORE_REQUEST_DAY_SQL),
    "daily_rate_limit_report": (R.daily_rate_limit_report, D.DAILY_RATE_LIMIT_REPORT_SQL),
    "daily_scraper_report": (R.daily_scraper_report, D.DAILY_SCRAPER_REPORT_SQL),
    "backfill_daily_reports": (R.backfill_daily_reports, D.BACKFILL_DAILY_REPORTS_SQL),
    "scraper_campaigns": (R.scraper_campaigns, SC.SCRAPER_CAMPAIGNS_SQL),
    "scraper_campaign_timeline": (R.scraper_campaign_timeline, SC.SCRAPER_CAMPAIGN_TIMELINE_SQL),
    "scraper_paths": (R.scraper_paths, SC.SCRAPER_PATHS_SQL),
    "visits": (R.visits, CL.VISITS_SQL),
    "return_after_block": (R.return_after_block, CL.RETURN_AFTER_BLOCK_SQL),
    "header_fingerprints": (R.header_fingerprints, T.HEADER_FINGERPRINTS_SQL),
    "traffic_surges": (R.traffic_surges, T.TRAFFIC_SURGES_SQL),
    "traffic_rollup": (R.traffic_rollup, T.TRAFFIC_ROLLUP_SQL),
    "ingest_firewall_log": (R.ingest_firewall_log, Q.INGEST_FIREWALL_LOG_SQL),
    "upsert_request_table": (R.upsert_request_table, N.UPSERT_REQUEST_TABLE_SQL),
    "stream_rule_hits": (R.stream_rule_hits, ST.STREAM_RULE_HITS_SQL),
    "stream_fastest_ips": (R.stream_fastest_ips, ST.STREAM_FASTEST_IPS_SQL),
    "stream_fastest_bot_user_agents": (
        R.stream_fastest_bot_user_agents,
        ST.STREAM_FASTEST_BOT_USER_AGENTS_SQL,
    ),
    "stream_sliding_ip_rate": (R.stream_sliding_ip_rate, ST.STREAM_SLIDING_IP_RATE_SQL),
    "stream_scraper_sessions": (R.stream_scraper_sessions, ST.STREAM_SCRAPER_SESSIONS_SQL),
    "stream_block_returns": (R.stream_block_returns, ST.STREAM_BLOCK_RETURNS_SQL),
    "stream_request_table": (R.stream_request_table, ST.STREAM_REQUEST_TABLE_SQL),
}
