"""Reference SQL (DuckDB dialect) for the data-quality operators."""

DEDUPE_FIREWALL_LOG_SQL = """
WITH keyed AS (
  SELECT httprequest.requestid AS requestid, waf, day, "timestamp" AS unixtime, ingested_at,
    row_number() OVER (PARTITION BY httprequest.requestid ORDER BY ingested_at, waf, day, "timestamp" NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY httprequest.requestid) AS copies,
    max(ingested_at) OVER (PARTITION BY httprequest.requestid) AS last_ingested_at
  FROM firewall_log
  WHERE httprequest.requestid IS NOT NULL AND httprequest.requestid <> ''
)
SELECT requestid, waf, day, unixtime, ingested_at, copies, last_ingested_at
FROM keyed WHERE rn = 1"""

VALIDATE_FIREWALL_LOG_SQL = """
WITH checks AS (
  SELECT httprequest.requestid AS requestid, ingested_at, waf, day, unnest([
    CASE WHEN "timestamp" IS NULL THEN 'null_timestamp' END,
    CASE WHEN terminatingruleid IS NULL THEN 'null_rule' END,
    CASE WHEN labels IS NULL THEN 'null_labels' END,
    CASE WHEN httprequest.headers IS NULL THEN 'null_headers' END,
    CASE WHEN httprequest.requestid IS NULL OR httprequest.requestid = ''
         THEN 'no_request_id' END,
    CASE WHEN "timestamp" IS NOT NULL AND CAST(make_timestamp("timestamp" * 1000) AS DATE)
              <> CAST(strptime(day, '%Y/%m/%d') AS DATE) THEN 'late' END
  ]) AS "check"
  FROM firewall_log
)
SELECT * FROM checks WHERE "check" IS NOT NULL"""

INGEST_FIREWALL_LOG_SQL = """
WITH marked AS (
  SELECT waf, day, httprequest.requestid AS rid, ingested_at, "timestamp",
    "timestamp" IS NULL OR httprequest.requestid IS NULL OR httprequest.requestid = ''
      AS quarantined
  FROM firewall_log
),
ranked AS (
  SELECT *, CASE WHEN quarantined THEN NULL ELSE row_number() OVER (
      PARTITION BY rid, quarantined ORDER BY ingested_at, waf, day, "timestamp" NULLS LAST)
    END AS rn
  FROM marked
)
SELECT waf, day, count(*) AS received,
  count(*) FILTER (WHERE rn = 1) AS accepted,
  count(*) FILTER (WHERE rn > 1) AS duplicates,
  count(*) FILTER (WHERE quarantined) AS quarantined
FROM ranked GROUP BY waf, day"""
