"""The corpus pipeline on the smallest tables and on odd rows."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_drop_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        assert 0.5 * before < docs.count() <= before, name
        before = docs.count()
    batches = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert batches.count() == before


def test_rows_without_id_are_told_apart(spark, data_root):
    rows = [(None, "a b c d", "en", "s", 7), (None, "a b c d", "en", "s", 7), (None, "q r s t u", None, None, None), (1, None, None, None, 0), (1, None, None, None, 0), (4, "a b c d", "en", "s", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, data_root)
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == [(0, "a b c d"), (0, "q r s t u"), (1, ""), (4, "a b c d")]
    for _, stage in corpus_pipeline.STAGES[2:4]:
        assert stage(spark, docs, os.path.join(data_root, "sf0.001")).count() == len(rows)


def test_columns_named_like_those_of_the_stages_stay(spark, data_root):
    folder, names = os.path.join(data_root, "sf0.001"), ["chosen", "count", "leaked", "quality_score", "row", "key", "id", "kept"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({name: F.col("doc_id") for name in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.where(" AND ".join(f"{column} = doc_id" for column in names)).count() == docs.count() > 0, name


def test_cuts_repeated_passages_of_51_words(spark, data_root):
    draw = random.Random(3)
    prose = lambda words: " ".join("".join(draw.choices("abcdefgh", k=draw.randrange(3, 6))) for _ in range(words))
    passage, own = prose(51), [prose(80) for _ in range(4)]
    assert len(passage) < 300
    texts = [f"{own[0]} 1\n{passage}\n1 {own[1]}", f"{own[2]} 2\n{passage}\n2 {own[3]}"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, docs, data_root).collect()}
    assert kept == {0: f"{own[0]} 11 {own[1]}", 1: f"{own[2]} 22 {own[3]}"}
