"""Licence scan by looking up canonical digests of entire texts.

Licence texts differ between copies in case, punctuation, line breaks, names
in copyright lines and a few spellings.  The canonical form drops or unifies
all of these; what is left is hashed and joined to the digests of known
licences.  A document is looked up as a whole, and so is each of its lines,
because a licence notice mostly stands on a line of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafscope.llm.license_texts import KNOWN_TEXTS

BETWEEN_WORDS = r"[\s\p{Punct}\u00a0\u00a9\u00ab\u00bb\u2010-\u2026]+"
EQUIVALENT = [
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non commercial", "noncommercial"),
    ("non infringement", "noninfringement"),
    ("copyright holder", "copyright owner"),
    ("acknowledgement", "acknowledgment"),
    ("https", "http"),
    ("favour", "favor"),
    ("organisation", "organization"),
    ("per cent", "percent"),
    ("released under", "licensed under"),
    ("distributed under", "licensed under"),
    ("available under", "licensed under"),
    ("under the terms of", "under"),
    ("under the ", "under "),
    ("under a ", "under "),
]
# A line that names an owner, with or without a year.  Licence texts go on after
# the word in the ways listed, wherever their lines are broken, and have items (c).
NAMES_OWNER = (
    r"(?i)^[\s\p{Punct}]*(?:\u00a9|\(c\) ?(?:\d{4}|(?-i:\p{Lu})\S*(?: \S+){0,4}(?<=[^.;\s]|inc\.|ltd\.)\s*$)|copyright\s*(?:\u00a9|\(c\))|copyright[:\s]\s*"
    r"(?!(?:also|and|are|disclaimer|doctrines?|for|holders?|if|in|interest|is|laws?|licen[cs]es?|line|notices?|of|on|or|owners?|ownership"
    r"|permission|statement|those|to|treaty|the\s+(?:software|library|program))\b)\S)"
)


def canonical_words(line: Column) -> Column:
    """The words of a line; empty for a copyright line."""
    words = F.trim(F.regexp_replace(F.lower(line), BETWEEN_WORDS, " "))
    return F.when(line.rlike(NAMES_OWNER) | (words == "all rights reserved"), "").otherwise(words)


def unified_spelling(words: Column) -> Column:
    """Words with one spelling; for whole texts after joining, as a phrase can go on in the next line."""
    return reduce(lambda text, pair: F.replace(text, F.lit(pair[0]), F.lit(pair[1])), EQUIVALENT, words)


def with_digests(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by ``digests``: of the whole text, first, and of each line that is not blank."""
    lines = F.filter(F.transform(F.split("text", "\n"), canonical_words), lambda line: line != "")
    units = F.concat(F.array(F.array_join("lines", " ")), F.col("lines"))
    digests = F.transform(units, lambda unit: F.sha2(unified_spelling(unit), 256))
    return rows.withColumn("lines", lines).withColumn("digests", digests).drop("text", "lines")


def known_licenses(docs: DataFrame) -> DataFrame:
    """The built-in licence texts, as ``license`` and ``text``."""
    return docs.sparkSession.createDataFrame(KNOWN_TEXTS, "license string, text string")


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", known: DataFrame | None = None
) -> DataFrame:
    """``id``, ``license``, ``whole_text`` and ``places`` for each licence a row holds.

    ``known`` has the columns ``license`` and ``text``; NULL and blank texts in
    it are ignored.  ``whole_text`` says whether the licence is all there is in
    the document, ``places`` counts the lines (or whole text) that match.  Rows
    without a licence, with NULL or empty texts among them, are left out.
    Repeated rows are counted together.
    """
    known = known if known is not None else known_licenses(docs)
    digests = with_digests(known.select("license", "text")).select("license", F.col("digests")[0].alias("digest")).where(
        F.col("digest").isNotNull() & (F.col("digest") != F.sha2(F.lit(""), 256))
    ).distinct()
    texts = with_digests(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")))
    # The outer form: the plain one would first compute all digests to drop rows without any.
    units = texts.select("id", F.posexplode_outer("digests").alias("unit", "digest"))
    return (
        units.join(digests, "digest")
        .groupBy("id", "license")
        .agg((F.min("unit") == 0).alias("whole_text"), F.sum(F.when(F.col("unit") > 0, 1).otherwise(0)).alias("lines"))
        .select("id", "license", "whole_text", F.greatest("lines", F.lit(1)).alias("places"))
    )
