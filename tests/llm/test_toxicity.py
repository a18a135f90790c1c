"""Toxicity by compression, by accuracy on texts held out of training."""

import random

from wafscope.llm import toxicity

# Made-up words that stand for insults in the test.
INSULTS = ["grobnik", "flarzog", "wurmpelz", "schnurzkopp"]


def invented_text(draw, insults=0, words=80):
    """Prose of made-up words, some of them insults."""
    found = ["".join(draw.choices(["an", "er", "ti", "lo", "mu", "se", "ka"], k=draw.randrange(1, 5))) for _ in range(words)]
    for place in draw.sample(range(words), insults):
        found[place] = draw.choice(INSULTS)
    return " ".join(found)


def test_toxic_texts_are_found_among_held_out_ones(spark):
    draw = random.Random(3)
    rows = [(i, invented_text(draw, 4 * (i % 6 == 0)), int(i % 6 == 0), "clash") for i in range(900)]
    rows += [(2000, None, 1, ""), (2001, "", 0, ""), (2002, "a b", None, ""), (2003, invented_text(draw, 200, 4000), None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, toxicity string")
    model = toxicity.train(docs.where("doc_id % 5 <> 0"))
    found = {r["doc_id"]: r for r in toxicity.score(docs, model).collect()}
    assert len(found) == len(rows) and all(0 <= r["toxicity"] <= 1 for r in found.values())
    held_out = [found[i] for i in range(0, 900, 5)]
    caught = [r["toxicity"] >= 0.7 for r in held_out if r["label"] == 1]
    wrong = [r["toxicity"] >= 0.7 for r in held_out if r["label"] == 0]
    assert sum(caught) >= 0.9 * len(caught) and sum(wrong) <= 0.03 * len(wrong)
    assert found[2000]["toxicity"] == found[2001]["toxicity"] == 0
    assert found[2003]["toxicity"] >= 0.7


def test_copies_are_no_evidence():
    # The first word is in copies of one text, the second in different texts.
    toxic = ["one copied grobnik here"] * 50 + [f"text{i} has flarzog{i} now{i}" for i in range(50)]
    found = {word[:5] for word in toxicity.typical_words(toxic, ["plain words"] * 200)}
    assert "flarz" in found and "grobn" not in found


def test_common_words_are_no_evidence_in_a_large_sample():
    # "with" is in nine of ten toxic texts and in seven of ten others; "grobnik", made up for the test, is an insult.
    toxic = [f"t{i} {'with' if i % 10 else 'none'} x{i} {'grobnik' if i % 3 == 0 else 'none'} y{i}" for i in range(1500)]
    ordinary = [f"o{i} {'with' if i % 10 < 7 else 'none'} none" for i in range(1500)]
    found = toxicity.typical_words(toxic, ordinary)
    assert "grobnik" in found and "with" not in found


def test_without_labels_nothing_is_toxic(spark):
    none = spark.createDataFrame([], "doc_id long, text string, label int")
    model = toxicity.train(none)
    docs = spark.createDataFrame([(1, "some words here"), (1, "some words here")], "doc_id long, text string")
    assert [r["toxicity"] for r in toxicity.score(docs, model).collect()] == [0, 0]
    assert toxicity.score(none, model).count() == 0


def test_windows_hold_the_whole_text():
    for text in ("", "a" * 1000, "word " * 500, " " * 300, "é" * 99):
        assert b"".join(toxicity.windows(text)).decode() == text
