"""Quality and language models, by accuracy on texts held out of training."""

import random


from wafscope.llm import language, quality, queries
from wafscope.llm.sampling import bounded_sample

ALPHABETS = {"aa": "abcdeé", "bb": "fghijß", "cc": "klmnoñ"}


def invented_texts(letters, draw, words=40):
    """Prose of made-up words for the test."""
    return " ".join("".join(draw.choices(letters, k=draw.randrange(2, 8))) for _ in range(words))


def test_quality_on_held_out_texts(spark):
    draw = random.Random(1)
    rows = []
    for i in range(400):
        text = invented_texts("abcdefghijé", draw)
        spoil = [str, str.upper, lambda t: t.replace(" ", " | "), lambda t: " ".join(w + " " + w for w in t.split())][i % 4]
        rows.append((i, spoil(text), int(i % 4 == 0), "clash"))
    rows += [(1000, None, 1, ""), (1001, "", 0, ""), (1002, "x", None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, quality_score string")
    model = quality.train(docs.where("doc_id % 5 <> 0"))
    scored = {r["doc_id"]: r for r in quality.score(docs, model).collect()}
    assert len(scored) == len(rows) and all(0 <= r["quality_score"] <= 1 for r in scored.values())
    held_out = [scored[i] for i in range(0, 400, 5)]
    assert sum((r["quality_score"] >= 0.5) == r["label"] for r in held_out) >= 78
    assert scored[1000]["quality_score"] == scored[1001]["quality_score"]


def test_language_on_held_out_texts(spark):
    draw = random.Random(2)
    rows = [(i, invented_texts(ALPHABETS[lang], draw, 12), lang) for i, lang in enumerate(list(ALPHABETS) * 60)]
    rows += [(900, None, "aa"), (901, "12 ?!", "bb"), (902, "abc", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    train = docs.where("doc_id % 4 <> 2")
    found = {r["doc_id"]: r for r in language.identify(docs, language.train(train, train)).collect()}
    held_out = [found[i] for i in range(2, 180, 4)]
    assert all(r["language"]["name"] == r["lang"] and r["language"]["score"] > 0.5 for r in held_out)
    assert [tuple(found[i]["language"]) for i in (900, 901)] == [("und", 0.0)] * 2
    assert found[902]["language"]["name"] == "aa"


def test_models_without_training_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, label int")
    docs = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    assert quality.score(docs, quality.train(none)).first()["quality_score"] == 0.5
    assert tuple(language.identify(docs, language.train(none, none)).first()["language"]) == ("und", 0.0)
    assert quality.score(none, quality.train(none)).count() == 0


def test_sample_is_bounded(spark):
    rows = spark.range(20_000)
    assert 800 < bounded_sample(rows, 1_000, "id").count() < 1_200
    assert bounded_sample(rows, 20_000, "id").count() == 20_000


def test_rare_languages_stay_in_the_sample(spark):
    rows = spark.range(50_000).selectExpr("id AS doc_id", "CASE WHEN id % 5000 = 7 THEN 'rare' ELSE 'common' END AS lang")
    found = {r["lang"]: r["count"] for r in queries.language_sample(rows, 1_000).groupBy("lang").count().collect()}
    assert found["rare"] == 10 and 400 < found["common"] < 600
