"""From raw documents to training batches, one stage after the other.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last returns their batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wafscope.llm import decontaminate, packing, quality, queries, simhash, suffix_dedup
from wafscope.session import checkpoint_dir

PASSAGE_BYTES = 240  # passages of over 50 ordinary words have at least so many


def whole_row() -> Column:
    """A document in one column, apart from the stages' own columns whatever its names."""
    return F.struct("*").alias("row")


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted to their labelled part, accepts."""
    model = queries.quality_model(docs, queries.table(spark, folder, "labels"))
    rows = docs.select(whole_row(), "text")
    return quality.score(rows, model).where(F.col("quality_score") >= queries.GOOD_SCORE).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Rows without an id can't be named by a group: of these, and of rows that
    share an id, only exact copies go.
    """
    groups = simhash.near_duplicate_groups(docs)
    chosen = groups.where("id = component OR id IS NULL").groupBy(F.col("id").alias("chosen")).count().checkpoint()
    kept = docs.select(whole_row(), "doc_id", "text").join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen")))
    if not chosen.where("count > 1").isEmpty():
        again = F.col("count") > 1
        kept = kept.where(~again).unionAll(kept.where(again).dropDuplicates(["doc_id", "text"]))
    return kept.select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that occur more than once."""
    others = [name for name in docs.columns if name not in ("text", "n_chars")]
    rows = docs.select(F.struct(*others).alias("row"), "text")
    cut = suffix_dedup.remove_repeated_passages(rows, "row", min_bytes=PASSAGE_BYTES).select(
        "id.*", F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "").alias("text")
    )
    return cut.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    found = decontaminate.contained_items(
        docs.select(key.alias("key"), "text"), queries.table(spark, folder, "benchmark"), id_col="key"
    )
    leaked = found.select(F.col("id").alias("leaked")).distinct()
    return docs.select(whole_row(), key.alias("key")).join(leaked, F.col("key").eqNullSafe(F.col("leaked")), "left_anti").select("row.*")


def pack_into_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Length bucket, batch and place of every document."""
    lengths = docs.select("doc_id", packing.token_count(F.col("text")).alias("length"))
    return packing.pack(lengths, "doc_id", "length").withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Batches of the ``documents`` in ``folder`` after all stages."""
    checkpoint_dir(spark)
    docs = queries.table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
    return STAGES[-1][1](spark, docs, folder)
