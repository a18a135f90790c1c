"""Reference SQL (DuckDB dialect) for the report-history operators."""

_CURRENT = """
current_files AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY waf, report, name, day
                                 ORDER BY written_at DESC, file_id DESC) AS rn,
           count(*) OVER (PARTITION BY waf, report, name, day) AS writes
    FROM result_files) WHERE rn = 1
)"""

CURRENT_RESULT_FILES_SQL = f"""WITH {_CURRENT}
SELECT waf, report, name, day, file_id, path, written_at, size_bytes, writes
FROM current_files"""

MISSING_RESULTS_SQL = """
WITH days AS (
  SELECT strftime(d, '%Y-%m-%d') AS day FROM (
    SELECT unnest(generate_series(min(CAST(day AS DATE)), max(CAST(day AS DATE)),
                                  INTERVAL 1 DAY)) AS d
    FROM result_files)
),
wafs AS (SELECT unnest(['BC', 'ECP']) AS waf),
results AS (
  SELECT * FROM (VALUES
    ('rate-limit-report', 'ips-blocked-by-rate-limit'),
    ('rate-limit-report', 'user-agents-blocked-by-rate-limit'),
    ('rate-limit-report', 'fastest-ips-not-black-or-whitelisted'),
    ('rate-limit-report', 'fastest-bot-user-agents-not-black-or-whitelisted'),
    ('scraper-report', 'scraped-urls'),
    ('scraper-report', 'scraper-user-agents'),
    ('scraper-report', 'scraped-products')) AS t(report, name)
)
SELECT w.waf, d.day, r.report, r.name,
  NOT EXISTS (SELECT 1 FROM result_files f WHERE f.waf = w.waf AND f.day = d.day) AS whole_day
FROM days d, wafs w, results r
WHERE NOT EXISTS (
  SELECT 1 FROM result_files f
  WHERE f.waf = w.waf AND f.day = d.day AND f.report = r.report AND f.name = r.name)"""

_TREND = f"""{_CURRENT},
bot_files AS (
  SELECT * FROM current_files
  WHERE report = 'rate-limit-report'
    AND name = 'fastest-bot-user-agents-not-black-or-whitelisted'
),
peaks AS (
  SELECT f.waf, f.day, CAST(coalesce(max(r.num_requests), 0) AS BIGINT) AS peak
  FROM bot_files f LEFT JOIN bot_rate_rows r ON r.file_id = f.file_id
  GROUP BY f.waf, f.day
)"""

BOT_RATE_TREND_ALL_WAFS_SQL = f"""WITH {_TREND}
SELECT waf, day, peak,
  CASE WHEN max(peak) OVER (PARTITION BY waf) > 0
       THEN peak / max(peak) OVER (PARTITION BY waf) * 20.0 ELSE 0.0 END AS scaled
FROM peaks ORDER BY waf, day"""

BOT_RATE_ALERTS_SQL = f"""WITH {_TREND},
earlier AS (
  SELECT p.waf, p.day, p.peak, median(q.peak) AS baseline, count(q.peak) AS days
  FROM peaks p JOIN peaks q ON p.waf = q.waf
    AND CAST(q.day AS DATE) BETWEEN CAST(p.day AS DATE) - 28 AND CAST(p.day AS DATE) - 1
  GROUP BY p.waf, p.day, p.peak
),
fastest AS (
  SELECT f.waf, f.day, r.*, row_number() OVER (PARTITION BY f.waf, f.day ORDER BY r.num_requests DESC, r.line_no) AS place
  FROM bot_files f JOIN bot_rate_rows r ON r.file_id = f.file_id
)
SELECT e.waf, e.day, e.peak, e.baseline, f.bot_name, f.bot_category, f.user_agent, f.time_window
FROM earlier e JOIN fastest f ON e.waf = f.waf AND e.day = f.day AND f.place = 1
WHERE e.days >= 7 AND e.peak > 3 * e.baseline"""

RECURRING_SCRAPED_PRODUCTS_SQL = f"""WITH {_CURRENT},
days AS (
  SELECT waf, day, file_id FROM current_files WHERE report = 'scraper-report' AND name = 'scraped-products'
),
found AS (
  SELECT DISTINCT d.waf, r.product, d.day FROM days d JOIN scraped_product_rows r ON d.file_id = r.file_id
  WHERE r.product IS NOT NULL
),
bounds AS (
  SELECT waf, product, count(*) AS days_scraped, min(day) AS first_day, max(day) AS last_day FROM found GROUP BY waf, product
),
flags AS (
  SELECT b.waf, b.product, d.day, f.day IS NOT NULL AS present,
    count(*) FILTER (WHERE f.day IS NULL) OVER (PARTITION BY b.waf, b.product ORDER BY d.day) AS breaks
  FROM bounds b JOIN days d ON b.waf = d.waf AND d.day BETWEEN b.first_day AND b.last_day
  LEFT JOIN found f ON f.waf = b.waf AND f.product = b.product AND f.day = d.day
),
runs AS (
  SELECT waf, product, breaks, count(*) AS days, count(*) FILTER (WHERE present) AS hits FROM flags GROUP BY waf, product, breaks
)
SELECT b.waf, b.product, b.days_scraped, b.first_day, b.last_day, CAST(sum(r.days) AS BIGINT) AS report_days,
  max(r.hits) AS longest_run
FROM bounds b JOIN runs r ON b.waf = r.waf AND b.product = r.product
GROUP BY b.waf, b.product, b.days_scraped, b.first_day, b.last_day"""
