"""Top-k selection, globally or per group, with a repeatable tie order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_order(keys: Sequence[str], count_col: str = "num_requests") -> list[Column]:
    """Largest count first, then the keys ascending with NULL last."""
    return [F.desc(count_col)] + [F.asc_nulls_last(k) for k in keys]


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    partition_by: Sequence[str] = (),
    rank_col: str | None = None,
) -> DataFrame:
    """First ``k`` rows in ``order``, overall or within each ``partition_by`` group.

    The global form plans as ``TakeOrderedAndProject``: every task keeps its
    own top ``k`` and only those rows are merged.  The grouped form filters a
    ``row_number`` window, which Spark plans with a partial ``WindowGroupLimit``
    before the shuffle, so each map task forwards at most ``k`` rows per group.
    """
    if not partition_by:
        out = df.orderBy(*order).limit(k)
        if rank_col:
            raise ValueError("rank_col needs partition_by")
        return out
    w = Window.partitionBy(*partition_by).orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return ranked if rank_col else ranked.drop(name)
