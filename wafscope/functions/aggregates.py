"""Aggregate expressions with the reports' NULL semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_distinct_keep_null(col: Column) -> Column:
    """Exact number of distinct values in which NULL counts as one value.

    ``count(DISTINCT x)`` skips NULL; wrapping the value in a struct makes a
    NULL value a non-NULL struct, so it is counted once like any other value.
    """
    return F.count_distinct(F.struct(col))
