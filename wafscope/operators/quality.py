"""Data quality of delivered log records: repeats and unusable rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafscope.functions import partition_date, utc_date

def _request_id():
    return F.col("httprequest.requestid")


def has_request_id() -> Column:
    return _request_id().isNotNull() & (_request_id() != F.lit(""))


def dedupe(raw: DataFrame) -> DataFrame:
    """One row per request id from its first delivery, with the delivery count.

    A single aggregation per request id: the minimum of the struct
    (ingested_at, waf, day, timestamp) is the first delivery, with a
    repeatable choice among equal delivery times (a missing timestamp comes
    last), and the copy count comes with it; no window sort over the log.
    """
    first = F.struct("ingested_at", "waf", "day", F.isnull("timestamp"), "timestamp")
    return (
        raw.where(has_request_id())
        .groupBy(_request_id().alias("requestid"))
        .agg(
            F.min(first).alias("f"),
            F.count(F.lit(1)).alias("copies"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .select(
            "requestid",
            "f.waf",
            "f.day",
            F.col("f.timestamp").alias("unixtime"),
            "f.ingested_at",
            "copies",
            "last_ingested_at",
        )
    )


def failed_checks() -> Column:
    """Array of the names of the checks a raw row fails."""
    ms = F.col("timestamp")
    checks = [
        ("null_timestamp", ms.isNull()),
        ("null_rule", F.col("terminatingruleid").isNull()),
        ("null_labels", F.col("labels").isNull()),
        ("null_headers", F.col("httprequest.headers").isNull()),
        ("no_request_id", ~has_request_id()),
        (
            "late",
            ms.isNotNull()
            & F.coalesce(utc_date(ms) != partition_date(F.col("day")), F.lit(True)),
        ),
    ]
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda c: c.isNotNull(),
    )


def validate(raw: DataFrame) -> DataFrame:
    """One row per raw row and failed check; rows passing every check vanish."""
    return raw.select(
        _request_id().alias("requestid"),
        "ingested_at",
        "waf",
        "day",
        F.explode(failed_checks()).alias("check"),
    )
