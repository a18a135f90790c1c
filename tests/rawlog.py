"""Build raw firewall log rows for tests, with the declared nested schema."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from wafscope.schema import RAW_LOG

P = "awswaf:managed:aws:bot-control:"
_ids = itertools.count(1)

# 2024-01-01 10:00:00 UTC in epoch milliseconds.
T0 = 1704103200000


def row(
    *,
    ts: int | None = T0,
    waf: str = "BC",
    day: str = "2024/01/01",
    action: str | None = "ALLOW",
    rule: str | None = "Default_Action",
    ip: str | None = "10.0.0.1",
    country: str | None = "DE",
    uri: str | None = "/",
    args: str | None = None,
    user_agent: str | None = "Mozilla/5.0",
    cookie: str | None = None,
    headers: list | None = None,
    labels: list[str] | None = (),
    requestid: str | None = None,
    ingested_ms: int | None = None,
):
    """One raw record; ``headers`` overrides the user agent and cookie headers."""
    import datetime as dt

    if headers is None:
        headers = []
        if user_agent is not None:
            headers.append(("User-Agent", user_agent))
        if cookie is not None:
            headers.append(("Cookie", cookie))
    label_rows = None if labels is None else [(P + l,) for l in labels]
    rid = requestid if requestid is not None else f"r{next(_ids)}"
    ing = (ingested_ms if ingested_ms is not None else (ts or T0) + 30_000) / 1000
    return (
        ts,
        1,
        waf,
        day,
        action,
        rule,
        "REGULAR",
        (ip, country, headers, uri, args, "HTTP/1.1", "GET", rid),
        label_rows,
        dt.datetime.fromtimestamp(ing, dt.timezone.utc),
    )


def frame(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, RAW_LOG)


def write_log(spark: SparkSession, rows: list, folder: str) -> str:
    """Write rows as ``<folder>/firewall_log.parquet`` and return the folder."""
    frame(spark, rows).write.mode("overwrite").parquet(f"{folder}/firewall_log.parquet")
    return folder
