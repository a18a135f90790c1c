"""Defaults shared by the reports: rule names, thresholds and site paths.

The values mirror the firewall's configuration and the long-standing report
definitions; callers override them per call, never by editing this module.
"""

from __future__ import annotations

from dataclasses import dataclass

# Prefix of every label attached by the managed bot-control rule group.
BOT_CONTROL_PREFIX = "awswaf:managed:aws:bot-control:"

# Label names (after the prefix) that the request table turns into columns.
LABEL_BOT_VERIFIED = "bot:verified"
LABEL_BOT_CATEGORY = "bot:category:"
LABEL_BOT_NAME = "bot:name:"
LABEL_AUTOMATED_BROWSER = "signal:automated_browser"
LABEL_NON_BROWSER = "signal:non_browser_user_agent"
LABEL_BOT_DATA_CENTER = "signal:known_bot_data_center"

# Terminating rules.
RATE_LIMIT_RULE = "rate-limit"
DEFAULT_ACTION_RULE = "Default_Action"
# Traffic that no allow or deny list decided.
UNLISTED_RULES = (DEFAULT_ACTION_RULE, RATE_LIMIT_RULE)
# Rules that let known bots and partners through; their requests never mark
# a session as a scraper.
KNOWN_BOT_RULES = (
    "waf-whitelist",
    "bot-label-whitelist",
    "seo-crawler",
    "seo-crawler-vpn",
    "allow-newrelic-header-check",
)
# Self-declared non-browser user agents that the bot rate report ignores
# (the shop's own mobile app).
IGNORED_BOT_USER_AGENTS = ("ios-de-1.0.0",)

BLOCK_ACTION = "BLOCK"
ALLOW_ACTION = "ALLOW"

# Site paths.
COLLAPSED_URI_PREFIX = "/ersatzteile-verschleissteile/"
PRODUCT_URI = "/artikeldetails"
KEPT_URI_PARAM = "rm"
SEARCH_PARAM = "search"
SESSION_COOKIE_PREFIX = "session"

# Report thresholds; every comparison is strict (greater than).
FAST_IP_MIN_RATE = 400
FAST_BOT_MIN_RATE = 50
SCRAPER_MAX_USER_AGENTS = 9
HEAVY_USER_AGENT_MIN_REQUESTS = 5000

# Rates that the rate-limit simulation compares, in requests per five minutes.
SIMULATED_RATES = (50, 100, 200, 400, 800)
# Least share of scraper requests that puts a network on the proposed deny list.
DENY_MIN_SCRAPED_SHARE = 0.9
# A day's peak bot rate stands out above this multiple of the median of the
# 28 days before it, of which so many must have results.
ALERT_FACTOR = 3.0
ALERT_MIN_DAYS = 7
ALERT_BASELINE_DAYS = 28

# A client without a session cookie ends its visit by more than so much silence.
VISIT_GAP_MS = 30 * 60 * 1000
# How long after a block a client's requests count as its return.
RETURN_HORIZON_MS = 60 * 60 * 1000

# Traffic surges above this multiple of the median within so many seconds before and after.
SURGE_FACTOR = 3.0
SURGE_MIN_REQUESTS = 50
SURGE_BASELINE_SECONDS = 12 * 3600

# Report limits.
BLOCKED_LIMIT = 1000
FASTEST_LIMIT = 1000
SCRAPED_URLS_LIMIT = 100
SCRAPER_USER_AGENTS_LIMIT = 1000
SCRAPED_PRODUCTS_LIMIT = 200000
TOP_PRODUCTS_LIMIT = 100

# Five-minute rate buckets.
RATE_BUCKET_SECONDS = 300

# Firewalls whose logs are analysed.
WAFS = ("BC", "ECP")

# Report and result names, as filed under <waf>/<report>/<yyyy-MM-dd>/<name>.csv.
RATE_LIMIT_REPORT = "rate-limit-report"
SCRAPER_REPORT = "scraper-report"
RESULT_BLOCKED_IPS = "ips-blocked-by-rate-limit"
RESULT_BLOCKED_USER_AGENTS = "user-agents-blocked-by-rate-limit"
RESULT_FASTEST_IPS = "fastest-ips-not-black-or-whitelisted"
RESULT_FASTEST_BOTS = "fastest-bot-user-agents-not-black-or-whitelisted"
RESULT_SCRAPED_URLS = "scraped-urls"
RESULT_SCRAPER_USER_AGENTS = "scraper-user-agents"
RESULT_SCRAPED_PRODUCTS = "scraped-products"
EXPECTED_RESULTS = (
    (RATE_LIMIT_REPORT, RESULT_BLOCKED_IPS),
    (RATE_LIMIT_REPORT, RESULT_BLOCKED_USER_AGENTS),
    (RATE_LIMIT_REPORT, RESULT_FASTEST_IPS),
    (RATE_LIMIT_REPORT, RESULT_FASTEST_BOTS),
    (SCRAPER_REPORT, RESULT_SCRAPED_URLS),
    (SCRAPER_REPORT, RESULT_SCRAPER_USER_AGENTS),
    (SCRAPER_REPORT, RESULT_SCRAPED_PRODUCTS),
)

# Trend chart height: daily peaks are scaled to 0..TREND_HEIGHT.
TREND_HEIGHT = 20.0


@dataclass(frozen=True)
class Scope:
    """One firewall and one delivery day partition (``yyyy/MM/dd``)."""

    waf: str
    day: str

    @property
    def iso_day(self) -> str:
        """The day as ``yyyy-MM-dd``, the form used in result paths."""
        return self.day.replace("/", "-")
