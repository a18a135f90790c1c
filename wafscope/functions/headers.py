"""HTTP header lookup in the logged, ordered header list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(col, _UPPER, _LOWER)


def header_value(headers: Column, name: str) -> Column:
    """Value of the first header called ``name``, ignoring ASCII case.

    NULL when no header matches or the list is NULL or empty.  Later headers of
    the same name are ignored and the value is returned unchanged.
    """
    wanted = name.lower()
    matches = F.filter(headers, lambda h: ascii_lower(h["name"]) == F.lit(wanted))
    return F.try_element_at(matches, F.lit(1))["value"]


def header_order(headers: Column, leave_out: tuple[str, ...] = ("cookie", "referer")) -> Column:
    """Header names in their order, in lower case and joined by commas.

    Names in ``leave_out`` come and go within one client, so they don't count.
    NULL for a NULL list, empty if no name is left.
    """
    names = F.transform(headers, lambda h: ascii_lower(h["name"]))
    return F.array_join(F.filter(names, lambda name: name.isNotNull() & ~name.isin(*leave_out)), ",")
