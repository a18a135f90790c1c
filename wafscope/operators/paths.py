"""Page sequences that several scraper sessions walk in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wafscope.functions import floor_div
from wafscope.functions.times import MS_PER_HOUR
from wafscope.session import checkpoint_dir

SEPARATOR = " > "


def numbered_pages(scraped: DataFrame) -> DataFrame:
    """Pages of each session (``waf``, ``c_session``) with their ``position``, from 1.

    Requests are in order of time, then of URI; one page requested several times
    in a row is one page.  Only the requests of one hour are sorted together.
    The hours of a session are small sums, which say where each hour begins
    and whether its first page only goes on with the last one of the hour before.
    """
    session = ["waf", "c_session"]
    hour = Window.partitionBy(*session, "hour").orderBy("unixtime", "uri")
    pages = (
        scraped.where(F.col("unixtime").isNotNull() & F.col("uri").isNotNull())
        .select(*session, floor_div(F.col("unixtime"), MS_PER_HOUR).alias("hour"), "unixtime", "uri")
        .withColumn("before", F.lag("uri").over(hour))
        .where(F.col("before").isNull() | (F.col("before") != F.col("uri")))
        .select(*session, "hour", "uri", F.row_number().over(hour).alias("place"))
        .checkpoint()
    )
    hours = Window.partitionBy(*session).orderBy("hour")
    continued = F.coalesce(F.lag("last_uri").over(hours) == F.col("first_uri"), F.lit(False)).cast("int")
    starts = (
        pages.groupBy(*session, "hour")
        .agg(F.min_by("uri", "place").alias("first_uri"), F.max_by("uri", "place").alias("last_uri"), F.count(F.lit(1)).alias("pages"))
        .withColumn("continued", continued)
        .select(*session, "hour", "continued", (F.sum(F.col("pages") - F.col("continued")).over(hours) - F.col("pages")).alias("offset"))
    )
    return (
        pages.join(starts, [*session, "hour"])
        .where(F.col("place") > F.col("continued"))
        .select(*session, "uri", (F.col("offset") + F.col("place")).alias("position"))
    )


def shared_paths(scraped: DataFrame, length: int = 3, min_sessions: int = 2) -> DataFrame:
    """Runs of ``length`` pages that at least ``min_sessions`` sessions of a firewall contain.

    ``occurrences`` counts every place where the path starts, overlapping ones
    included.  Sessions count in full, however long they are: each page is sent
    to the starts of the paths it can belong to, so a session is never one group.
    """
    checkpoint_dir(scraped.sparkSession)
    step = F.explode(F.sequence(F.lit(0), F.lit(length - 1))).alias("step")
    return (
        numbered_pages(scraped).select("*", step)
        .groupBy("waf", "c_session", (F.col("position") - F.col("step")).alias("start"))
        .agg(F.array_sort(F.collect_list(F.struct("step", "uri"))).alias("pages"))
        .where(F.size("pages") == length)
        .groupBy("waf", F.array_join("pages.uri", SEPARATOR).alias("path"), "c_session").agg(F.count(F.lit(1)).alias("places"))
        .groupBy("waf", "path").agg(F.count(F.lit(1)).alias("sessions"), F.sum("places").alias("occurrences"))
        .where(F.col("sessions") >= min_sessions)
    )
