"""wafscope: Spark analytics for web application firewall request logs.

The package turns the firewall's nested request log into flat request rows and
builds the operational reports on top of them: rate-limit offenders, the
fastest clients per five minutes, scraper sessions that rotate user agents,
the URLs and products they fetched, and the day-by-day bot rate trend.  Every
operator is a function from DataFrames to a DataFrame, built from Spark's own
column functions so that Catalyst can prune, push down and code-generate it.
"""

__version__ = "0.1.0"
