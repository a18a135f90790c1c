"""Edit fingerprints: near for few edits, far for unlike texts, whole for any row order."""

import random

import pyarrow as pa

from wafscope.llm.edit_fingerprint import edited_fingerprints, likeness, near_text_groups, sampled_steps, text_points, walk


def test_few_edits_stay_near():
    draw = random.Random(9)
    near, far = [], []
    for _ in range(40):
        base, other = ("".join(draw.choices("abcdefgh éß", k=3_000)) for _ in range(2))
        edited = base[:400] + "X" + base[400:1_200] + "Y" + base[1_201:]
        bits = walk(text_points(pa.array([base, edited, other, base, ""])))
        weights = sampled_steps(12_000)[1]
        assert (bits[0] == bits[3]).all() and likeness(bits[0], bits[3], weights) == 1
        assert likeness(bits[4], bits[4], weights) == 1 and likeness(bits[0], bits[4], weights) == 0
        near.append(likeness(bits[0], bits[1], weights))
        far.append(likeness(bits[0], bits[2], weights))
    assert sum(near) / 40 > 0.75 and sum(far) / 40 < 0.25


def test_next_rows_and_edited_texts(spark):
    draw = random.Random(10)
    ids = draw.sample(range(10_000), 80)
    texts = {i: "".join(draw.choices("abcé", k=draw.choice([0, 1, 2, 7, 60]))) for i in ids}
    rows = [(i, texts[i] or None, "x") for i in ids]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(7)
    found = {r["id"]: r for r in edited_fingerprints(docs).collect()}
    ids.sort()
    assert len(found) == 80
    for own, after in zip(ids, ids[1:] + ids[:1]):
        text, row = texts[own], found[own]
        assert row["edited"] == text[: len(text) - len(text) // 2] + texts[after][: len(text) // 2]
        assert row["n_chars"] == len(text)
        assert (row["fingerprint"] == found[after]["fingerprint"]) == (text == texts[after])


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert edited_fingerprints(spark.createDataFrame([], schema)).count() == 0
    assert edited_fingerprints(spark.createDataFrame([(3, "abcd")], schema)).first()["edited"] == "abab"
    repeated = spark.createDataFrame([(1, "ab"), (1, "ab"), (None, "cd"), (None, None)], schema)
    assert edited_fingerprints(repeated).count() == 4


def test_groups_of_near_texts(spark):
    draw = random.Random(11)
    base = ["".join(draw.choices("abcdefgh ", k=n)) for n in (900, 1_020, 3_000)]
    rows = [(i, t) for i, t in enumerate(base)] + [(10 + i, t + "!" * 6) for i, t in enumerate(base)] + [(20, None), (21, ""), (22, "a"), (23, "a")]
    found = {r["id"]: r["component"] for r in near_text_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: 0, 1: 1, 2: 2, 10: 0, 11: 1, 12: 2, 20: 20, 21: 20, 22: 22, 23: 22}
