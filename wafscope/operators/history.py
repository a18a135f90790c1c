"""Report history: the archive of result files written on earlier days.

The archive lists every write of every result file; a path written twice
exists only in its latest write.  The trend of the daily peak bot rate is
read back from the stored fastest-bot results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wafscope import config as C

RESULT_KEY = ("waf", "report", "name", "day")


def current_result_files(result_files: DataFrame) -> DataFrame:
    """Latest write of every (waf, report, name, day), with its write count.

    One aggregation: ``max_by`` over (written_at, file_id) picks the latest
    write, larger file id on ties, without a window sort.
    """
    latest = F.struct("written_at", "file_id")
    return result_files.groupBy(*RESULT_KEY).agg(
        F.max_by(F.struct("file_id", "path", "written_at", "size_bytes"), latest).alias("f"),
        F.count(F.lit(1)).alias("writes"),
    ).select(
        *RESULT_KEY,
        "f.file_id",
        "f.path",
        "f.written_at",
        "f.size_bytes",
        "writes",
    )


def missing_results(
    result_files: DataFrame,
    wafs: Sequence[str] = C.WAFS,
    expected: Sequence[tuple[str, str]] = C.EXPECTED_RESULTS,
) -> DataFrame:
    """Expected result files that the archive lacks, per firewall and day.

    Days run from the earliest to the latest archived day.  The expected grid
    is generated from the archive's own bounds with ``sequence`` and the fixed
    list of seven results per firewall, then anti-joined with the archive.
    """
    bounds = result_files.agg(
        F.min(F.to_date("day")).alias("lo"), F.max(F.to_date("day")).alias("hi")
    )
    grid = F.array(
        *[
            F.struct(F.lit(w).alias("waf"), F.lit(r).alias("report"), F.lit(n).alias("name"))
            for w in wafs
            for (r, n) in expected
        ]
    )
    wanted = (
        bounds.select(F.explode(F.sequence("lo", "hi")).alias("d"))
        .select(F.date_format("d", "yyyy-MM-dd").alias("day"), F.explode(grid).alias("g"))
        .select("g.waf", "day", "g.report", "g.name")
    )
    present = result_files.select(*RESULT_KEY).distinct()
    missing = wanted.join(present, list(RESULT_KEY), "left_anti")
    days_with_files = result_files.select("waf", "day").distinct().withColumn("_any", F.lit(True))
    return (
        missing.join(days_with_files, ["waf", "day"], "left")
        .select(
            "waf",
            "day",
            "report",
            "name",
            F.col("_any").isNull().alias("whole_day"),
        )
    )


def current_files_named(
    result_files: DataFrame, name: str = C.RESULT_FASTEST_BOTS, report: str | None = None
) -> DataFrame:
    cur = current_result_files(result_files).where(F.col("name") == F.lit(name))
    if report is not None:
        cur = cur.where(F.col("report") == F.lit(report))
    return cur


def scraper_history(urls: DataFrame, agents: DataFrame, products: DataFrame) -> DataFrame:
    """The three stored scraper results as one table; ``result`` tells them apart.

    Columns that a result doesn't have are NULL.
    """
    inner = F.expr("substring(days, 2, length(days) - 2)")
    days = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, ", "))
    parts = {
        C.RESULT_SCRAPED_URLS: urls.withColumn("days", days), C.RESULT_SCRAPER_USER_AGENTS: agents,
        C.RESULT_SCRAPED_PRODUCTS: products,
    }
    found = [part.withColumn("result", F.lit(name)) for name, part in parts.items()]
    return found[0].unionByName(found[1], True).unionByName(found[2], True).select(
        "waf", "day", "result", "line_no", "uri_c", "user_agent", "product", "num_requests", "days", "user_agents",
        "full_uris", "sessions", "first_hour", "last_hour", "num_scraped", "diff", "window_in_hours",
    )


def report_history_rows(result_files: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of the current fastest-bot result files, with firewall and day."""
    current = current_files_named(result_files).select("file_id", "waf", "day")
    return rows.join(current, "file_id").select(
        "waf",
        "day",
        "line_no",
        "bot_name",
        "bot_category",
        "user_agent",
        "time_window",
        "num_requests",
    )


def scale_to_max(
    peaks: DataFrame, group_by: Sequence[str] = (), height: float = C.TREND_HEIGHT
) -> DataFrame:
    """Add ``scaled``: each peak relative to the largest in its group, times ``height``.

    The window holds one row per day (and firewall), so even unpartitioned it
    is tiny.  An all-zero group scales to 0.0.
    """
    w = Window.partitionBy(*group_by)
    top = F.max("peak").over(w)
    scaled = F.when(top > 0, F.col("peak").cast("double") / top * F.lit(height)).otherwise(
        F.lit(0.0)
    )
    return peaks.withColumn("scaled", scaled)


def daily_peaks(current_files: DataFrame, rows: DataFrame) -> DataFrame:
    """Peak ``num_requests`` per stored file; 0 for a header-only file."""
    file_peaks = rows.groupBy("file_id").agg(F.max("num_requests").alias("_peak"))
    return current_files.join(file_peaks, "file_id", "left").select(
        "waf", "day", F.coalesce(F.col("_peak"), F.lit(0)).cast("long").alias("peak")
    )


def bot_rate_trend(
    result_files: DataFrame, rows: DataFrame, waf: str | None = None
) -> DataFrame:
    """Daily peak bot rate from stored fastest-bot results, scaled per firewall.

    Days without a stored file are absent; a header-only file gives 0.
    """
    current = current_files_named(result_files, C.RESULT_FASTEST_BOTS, C.RATE_LIMIT_REPORT)
    if waf is not None:
        current = current.where(F.col("waf") == F.lit(waf))
    peaks = daily_peaks(current, rows)
    return scale_to_max(peaks, group_by=("waf",))


def bot_rate_trend_from_files(
    result_rows: DataFrame, stored_files: DataFrame, waf: str | None = None
) -> DataFrame:
    """Daily peak bot rate from stored result files, scaled per firewall.

    ``stored_files`` lists every stored fastest-bot file (waf, day), so a
    header-only file still gives its day with peak 0; ``result_rows`` are the
    files' data rows with waf and day.
    """
    files = stored_files.select("waf", "day").distinct()
    if waf is not None:
        files = files.where(F.col("waf") == F.lit(waf))
    peaks = result_rows.groupBy("waf", "day").agg(F.max("num_requests").alias("_peak"))
    joined = files.join(peaks, ["waf", "day"], "left").select(
        "waf", "day", F.coalesce(F.col("_peak"), F.lit(0)).cast("long").alias("peak")
    )
    return scale_to_max(joined, group_by=("waf",))


def bot_rate_alerts(
    trend: DataFrame, rows: DataFrame, factor: float = C.ALERT_FACTOR, min_days: int = C.ALERT_MIN_DAYS
) -> DataFrame:
    """Days whose peak bot rate exceeds ``factor`` times the median of the 28 days before.

    ``trend`` has one row per firewall and stored day, ``rows`` the stored
    fastest-bot rows.  Days without a result are left out of the median, and a
    day needs ``min_days`` earlier ones.  The bot is that of the day's fastest
    row, the first of them on ties.
    """
    before = Window.partitionBy("waf").orderBy(F.unix_date(F.to_date("day"))).rangeBetween(-C.ALERT_BASELINE_DAYS, -1)
    # At most one peak for each of the 28 days.
    earlier = F.array_sort(F.collect_list("peak").over(before))
    count = F.size("earlier")
    middle = [F.get("earlier", F.floor((count - i) / 2).cast("int")) for i in (0, 1)]
    days = (
        trend.select("waf", "day", "peak", earlier.alias("earlier"))
        .where((count >= F.lit(min_days)) & (count > 0))
        .withColumn("baseline", (middle[0] + middle[1]) / F.lit(2.0))
        .where(F.col("peak") > F.lit(factor) * F.col("baseline"))
    )
    bot = ["bot_name", "bot_category", "user_agent", "time_window"]
    fastest = rows.groupBy("waf", "day").agg(
        F.max_by(F.struct(*bot), F.struct("num_requests", -F.col("line_no"))).alias("bot")
    )
    return days.join(fastest, ["waf", "day"]).select("waf", "day", "peak", "baseline", "bot.*")


def recurring_products(result_files: DataFrame, product_rows: DataFrame) -> DataFrame:
    """How often, since when and how many report days running each product was scraped.

    Report days are those with a stored scraped-products result, empty ones
    included.  They are numbered per firewall, so days running have successive
    numbers whatever calendar days lie between.
    """
    number = F.row_number().over(Window.partitionBy("waf").orderBy("day"))
    days = current_files_named(result_files, C.RESULT_SCRAPED_PRODUCTS, C.SCRAPER_REPORT).select(
        "file_id", "waf", "day", number.alias("number")
    )
    key = ["waf", "product"]
    found = (
        product_rows.where(F.col("product").isNotNull()).join(days, "file_id").select(*key, "day", "number").distinct()
    )
    run = F.col("number") - F.row_number().over(Window.partitionBy(*key).orderBy("number"))
    runs = found.withColumn("run", run).groupBy(*key, "run").agg(
        F.count(F.lit(1)).alias("days"), F.min(F.struct("number", "day")).alias("first"), F.max(F.struct("number", "day")).alias("last")
    )
    return runs.groupBy(*key).agg(
        F.sum("days").alias("days_scraped"), F.min("first.day").alias("first_day"), F.max("last.day").alias("last_day"),
        (F.max("last.number") - F.min("first.number") + 1).cast("bigint").alias("report_days"),
        F.max("days").alias("longest_run"),
    )
