"""Managed bot-control labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_label(labels: Column, name: str) -> Column:
    """True if some label is exactly ``name``; NULL only for a NULL list.

    Labels with a NULL name never match, so they give false, not NULL.
    """
    return F.exists(labels, lambda l: F.coalesce(l["name"] == F.lit(name), F.lit(False)))


def label_suffix(labels: Column, prefix: str) -> Column:
    """Rest of the first label, in list order, that starts with ``prefix``."""
    matches = F.filter(labels, lambda l: l["name"].startswith(F.lit(prefix)))
    first = F.try_element_at(matches, F.lit(1))["name"]
    return F.substr(first, F.lit(len(prefix) + 1))
