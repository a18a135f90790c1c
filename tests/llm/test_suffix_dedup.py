"""Repeated passages, against a brute-force count of every string of the length."""

import random
from collections import Counter

import pytest

from wafscope.llm.suffix_dedup import remove_repeated_passages

LENGTH = 64


def brute_force(texts):
    data = [(text or "").encode() for text in texts]
    counts = Counter(row[i : i + LENGTH] for row in data for i in range(len(row) - LENGTH + 1))
    kept = []
    for row in data:
        gone = set()
        for i in range(len(row) - LENGTH + 1):
            if counts[row[i : i + LENGTH]] > 1:
                gone.update(range(i, i + LENGTH))
        kept.append(bytes(b for i, b in enumerate(row) if i not in gone))
    return kept


def invented_texts(seed):
    """Texts made up for the test: copies, edited copies, shared and periodic passages."""
    draw = random.Random(seed)
    prose = lambda n: "".join(draw.choice("abcdeé ") for _ in range(n))
    passage, base = prose(150), prose(700)
    texts = [None, "", "a", prose(63), prose(64), "x" * 300, "x" * 200, "ab" * 150, passage, base, base, base[:400]]
    for _ in range(12):
        at = draw.randrange(600)
        texts += [base[:at] + draw.choice("xyz") + base[at + 1 :], prose(draw.randrange(90)) + passage + prose(90)]
    return texts + [prose(300) for _ in range(5)] + [passage + prose(5) + passage]


@pytest.mark.parametrize("most_segments", [20_000, 3])
def test_removes_what_brute_force_finds(spark, most_segments):
    texts = invented_texts(most_segments)
    rows = [(i, text, "clash", i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key string, start int")
    found = remove_repeated_passages(docs, min_bytes=LENGTH, most_segments=most_segments).collect()
    kept = {row["id"]: bytes(row["kept"]) for row in found}
    assert [kept[i] for i in range(len(texts))] == brute_force(texts)
    for row in found:
        gone = sum(span["stop"] - span["start"] for span in row["spans"])
        assert row["n_bytes"] == len((texts[row["id"]] or "").encode()) == gone + len(row["kept"])
        assert all(a["stop"] < b["start"] for a, b in zip(row["spans"], row["spans"][1:]))


def test_rows_without_id_and_empty_table(spark):
    schema = "doc_id long, text string"
    text = "".join(random.Random(1).choice("abcdef") for _ in range(90))
    docs = spark.createDataFrame([(None, text), (None, text), (3, None)], schema)
    found = remove_repeated_passages(docs, min_bytes=LENGTH).collect()
    assert sorted(len(row["kept"]) for row in found) == [0, 0, 0] and len(found) == 3
    assert remove_repeated_passages(spark.createDataFrame([], schema), min_bytes=LENGTH).count() == 0


def test_text_longer_than_a_block(spark):
    draw = random.Random(5)
    long_text = "".join(draw.choices("abcdefgh ", k=1_500_000))
    part = long_text[1_048_000:1_050_000]
    docs = spark.createDataFrame([(1, long_text), (2, "start " + part)], "doc_id long, text string")
    kept = {row["id"]: row for row in remove_repeated_passages(docs, min_bytes=400).collect()}
    assert [tuple(span) for span in kept[1]["spans"]] == [(1_048_000, 1_050_000)]
    assert 0 < len(kept[2]["kept"]) <= 6
