"""Run a DataFrame and a DuckDB statement over the same tables and compare rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("firewall_log", "waf_rules", "result_files", "bot_rate_rows", "scraped_product_rows", "scraped_url_rows", "scraper_agent_rows")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    return names, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.columns, [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare(df: DataFrame, sql: str, data_dir: str) -> str | None:
    """None when both give the same multiset of rows, else a short diff."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    if list(s_cols) != list(d_cols):
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    if s_sorted == d_sorted:
        return None
    s_set, d_set = set(s_sorted), set(d_sorted)
    only_s = [r for r in s_sorted if r not in d_set][:3]
    only_d = [r for r in d_sorted if r not in s_set][:3]
    return (
        f"rows differ: spark {len(s_rows)} vs sql {len(d_rows)}; "
        f"only spark {only_s}; only sql {only_d}"
    )
