"""The corpus operators applied to whole tables, each with its production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wafscope.llm import decontaminate, edit_fingerprint, filter_audit, html_text, language, licenses, packing, quality, simhash
from wafscope.llm import suffix_dedup, token_alignment, toxicity
from wafscope.llm.sampling import bounded_sample, sample_of_each

QUALITY_ROWS = 20_000
LANGUAGE_ROWS = 12_000
LEAST_LANGUAGE_ROWS = 200
GOOD_SCORE = 0.3
TOXICITY_ROWS = 3_000  # of each label


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_share(parts: int) -> Column:
    """A fixed number from 0 to ``parts`` - 1 for each ``doc_id``, to hold documents out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def quality_model(docs: DataFrame, labels: DataFrame, most_rows: int = QUALITY_ROWS) -> quality.QualityModel:
    """Fit the quality classifier to about ``most_rows`` of the labelled documents."""
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("label"))
    # The sample has a bounded number of rows of two numbers, so it fits every task.
    sample = F.broadcast(bounded_sample(known, most_rows, "doc_id"))
    return quality.train(docs.select("doc_id", "text").join(sample, "doc_id"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; a fifth of them is held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_share(5) == 0
    model = quality_model(docs, table(spark, folder, "labels").where(~held_out))
    return quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def language_sample(known: DataFrame, most_rows: int = LANGUAGE_ROWS) -> DataFrame:
    """About ``most_rows`` labelled documents, dealt evenly to the languages, so that rare ones are learned at any size."""
    languages = known.select("lang").distinct().count()
    return sample_of_each(known, "lang", max(most_rows // max(languages, 1), LEAST_LANGUAGE_ROWS), "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a quarter of them is held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = id_share(4) == 2
    known = docs.where(~held_out & F.col("lang").isNotNull())
    model = language.train(known, language_sample(known))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"), F.col("language.score").alias("score")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Length bucket, batch and place of each document."""
    docs = table(spark, folder, "documents").select("doc_id", packing.token_count(F.col("text")).alias("length"))
    return packing.pack(docs, "doc_id", "length").withColumnRenamed("id", "doc_id")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that each document contains."""
    found = decontaminate.contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur twice, as digest and as ``text``.

    Where a cut falls inside a character, ``text`` has a replacement mark.
    """
    found = suffix_dedup.remove_repeated_passages(table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states."""
    return licenses.scan_licenses(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Edit fingerprint of each document, compared with an edited copy and the next document."""
    return edit_fingerprint.edited_fingerprints(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return html_text.extract_main_text(table(spark, folder, "pages")).select(
        F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("bigint").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document; a third of them is held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_share(3) == 1
    labels = table(spark, folder, "labels").where(~held_out & F.col("toxic").isin(0, 1))
    known = labels.select("doc_id", F.col("toxic").alias("label"))
    # The sample has a bounded number of rows of two numbers, so it fits every task.
    sample = F.broadcast(sample_of_each(known, "label", TOXICITY_ROWS, "doc_id"))
    model = toxicity.train(docs.join(sample, "doc_id"))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.CUT_SCORE).cast("int").alias("predicted"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from the documents of every language, in every order."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a sentence-piece vocabulary match in each document.

    Both files lie in ``tokenizers`` on this machine, by default the folder that TOKENIZER_DIR names.
    """
    place = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    vocabulary, model = (place / "byte_bpe_50k.json").read_bytes(), (place / "piece_bpe_32k.model").read_bytes()
    found = token_alignment.align_tokens(table(spark, folder, "documents"), vocabulary, model)
    return found.withColumnRenamed("id", "doc_id")
