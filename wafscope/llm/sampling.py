"""Bounded training samples for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, most_rows: int, *keys: str) -> DataFrame:
    """About ``most_rows`` rows of ``rows`` (all, if it has fewer), picked by a hash of ``keys``."""
    share = min(1.0, most_rows / max(rows.count(), 1))
    return rows if share == 1 else rows.where(F.pmod(F.xxhash64(*keys), F.lit(1 << 30)) < int(share * (1 << 30)))


def sample_of_each(rows: DataFrame, group: str, most_rows: int, *keys: str) -> DataFrame:
    """About ``most_rows`` rows for each value of ``group`` (all, if it has fewer), picked by a hash of ``keys``."""
    shares = rows.groupBy(group).agg((F.lit(most_rows) / F.count("*") * (1 << 30)).alias("below"))
    picked = rows.join(F.broadcast(shares), group).where(F.pmod(F.xxhash64(*keys), F.lit(1 << 30)) < F.col("below"))
    return picked.select(rows.columns)
