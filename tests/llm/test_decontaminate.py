"""Benchmark items in documents, against exact shingle sets."""

import random
import re

from wafscope.llm import decontaminate
from wafscope.llm.decontaminate import contained_items


def shingles(text, size=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def test_finds_what_exact_containment_finds(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_ITEMS", 30)
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdé", k=draw.randrange(2, 9)))
    items = [(i, " ".join(word() for _ in range(draw.choice([1, 3, 5, 8, 30, 90])))) for i in range(70)]
    items += [(70, None), (71, ""), (72, "!?"), (None, "one two three four five six")]
    docs = [(i, " ".join(word() for _ in range(draw.randrange(300)))) for i in range(30)]
    for i, text in items[:70]:
        words = text.split()
        if len(words) > 20:
            words[draw.randrange(len(words))] = "changed"
        start = " ".join(word() for _ in range(200)) if len(words) >= 5 else ""
        docs.append((100 + i, f"{start} {' '.join(words).upper()}. {start}"))
    docs += [(None, "One, two three four five six"), (500, None), (500, None)]
    found = contained_items(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    whole = lambda text: min(shingles(text, 1000), default="")
    expected = {
        (d, i): len(a & b) / len(b) for d, text in docs for i, item in items
        if (b := shingles(item)) and len((a := shingles(text)) & b) >= 0.8 * len(b) and (len(min(b).split()) == 5 or whole(text) == whole(item))
    }
    assert {(r["id"], r["item_id"]): round(r["containment"], 9) for r in found} == {k: round(v, 9) for k, v in expected.items()}
    assert len(expected) > 60


def test_empty_tables(spark):
    some, none = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string"), "long, text string"
    assert contained_items(some, spark.createDataFrame([], "item_id " + none)).count() == 0
    assert contained_items(spark.createDataFrame([], "doc_id " + none), some.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    items = [(1, "Name the capital"), (5, "The"), (2, "今天天气很好，我们去公园。"), (3, "สวัสดีครับ"), (4, "天气")]
    docs = [(1, "Please name the capital of it, and more."), (5, "The first line.\n- name the capital!\nThe last"), (6, "the"), (2, "他说今天天气很好，我们去公园。然后走了"), (3, "และ สวัสดีครับ ทุกคน"), (4, "name a capital")]
    found = contained_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["id"], r["item_id"]) for r in found.collect()) == [(2, 2), (2, 4), (3, 3), (5, 1), (6, 5)]
