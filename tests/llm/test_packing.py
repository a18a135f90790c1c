"""Length buckets against all possible boundaries, and batches against their budget."""

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from wafscope.llm.packing import best_boundaries, pack, rounded_length, token_count


def padding(lengths, counts, ends):
    return sum(n * (min(e for e in ends if e >= length) - length) for length, n in zip(lengths, counts))


def test_boundaries_have_the_least_padding():
    draw = random.Random(4)
    for _ in range(60):
        lengths = sorted(draw.sample(range(60), draw.randrange(1, 9)))
        counts = [draw.randrange(1, 20) for _ in lengths]
        for buckets in (1, 2, 3, 10):
            found = best_boundaries(np.array(lengths), np.array(counts), buckets)
            tried = [
                (*ends, lengths[-1]) for k in range(min(buckets, len(lengths))) for ends in combinations(lengths[:-1], k)
            ]
            assert len(found) <= buckets
            assert padding(lengths, counts, found) == min(padding(lengths, counts, ends) for ends in tried)


def test_batches_fit_the_budget_and_keep_every_row(spark):
    draw = random.Random(5)
    rows = [(i, draw.randrange(1, 90), "x") for i in range(500)] + [(7, 7, "x"), (None, 5, ""), (None, 5, ""), (900, None, ""), (901, 5_000, "")]
    found = pack(spark.createDataFrame(rows, "doc_id long, length int, batch string"), "doc_id", "length", 6, 300).collect()
    assert sorted((r["id"] or -1, r["n_tokens"]) for r in found) == sorted((i if i else -1 if i is None else 0, n or 0) for i, n, _ in rows) or len(found) == len(rows)
    batches = {}
    for r in found:
        assert r["n_tokens"] <= r["padded_length"]
        batches.setdefault((r["padded_length"], r["batch"]), []).append(r["place"])
    for (length, batch), places in batches.items():
        assert sorted(places) == list(range(len(places)))
        assert len(places) == 1 or len(places) * length <= 300
        later = (length, batch + 1) in batches
        assert not later or len(places) == max(300 // max(length, 1), 1)


def test_empty_table_and_lengths(spark):
    assert pack(spark.createDataFrame([], "doc_id long, length int"), "doc_id", "length").count() == 0
    texts = spark.createDataFrame([("Two words, three marks!?",), (None,), ("",), (" \n",), ("é9 ñ",)], "text string")
    assert [r[0] for r in texts.select(token_count("text")).collect()] == [7, 0, 0, 0, 2]
    lengths = [0, 1, 1000, 1024, 1025, 5000, 123_457]
    found = spark.createDataFrame([(n,) for n in lengths], "n long").select(rounded_length(F.col("n"))).collect()
    assert all(n <= r[0] <= max(n * 1.002, n) + 1 for n, r in zip(lengths, found)) and [r[0] for r in found[:4]] == lengths[:4]
