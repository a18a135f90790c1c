"""The filter audit against plain filtering of lists in every order."""

import re
from collections import Counter, defaultdict
from itertools import permutations

from hypothesis import given
from hypothesis import strategies as st

from wafscope.llm.filter_audit import audit_filters, count_sets


def plain_audit(rows, labels):
    """All rows of the audit by filtering lists of documents one filter after the other."""
    parts, first = defaultdict(list), {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            bool(re.search(r"[#$%&*|]", text)), doc_id is not None and first[text] < doc_id,
        ]
        quality, toxic = labels.get(doc_id, (None, None))
        parts[part or ""].append(({f for f, failed in zip("ABCDE", tests) if failed}, quality == 1, toxic == 1))
    found = {}
    for part, docs in parts.items():
        shapley, alone = Counter(), Counter("".join(fails) for fails, _, _ in docs if len(fails) == 1)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                removed = [doc for doc in left if name in doc[0]]
                left = [doc for doc in left if name not in doc[0]]
                redundant = sum(name in doc[0] for doc in docs) - len(removed)
                shapley[name] += len(removed)
                found[part, "".join(order), step] = [
                    len(left), len(removed), redundant, alone[name], sum(doc[1] for doc in removed), sum(doc[2] for doc in removed)
                ]
        for (of_part, order, step), row in found.items():
            if of_part == part:
                row.append(shapley[order[step - 1]])
    return {key: tuple(row) for key, row in found.items()}


def test_equals_plain_filtering(spark):
    long, repeated = " ".join(f"w{i}" for i in range(210)), "same word " * 120
    texts = [long, long + " x", long + " #", repeated, repeated + "$", "SHOUTED " * 30, "short", "", None, "Übermaß\x0btab\tA", long.upper()]
    rows = [(i, texts[i * 7 % len(texts)], ["de", "en", None][i % 3]) for i in range(60)]
    rows += [(5, "short", "en"), (5, "short", "en"), (None, "short", "en"), (None, long, None), (-4, "", "xx")]
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 70, 3)} | {1: (None, 1)}
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, lang string, quality string")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    found = audit_filters(docs, marks).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == plain_audit(rows, labels)
    assert len(found) == 4 * 120 * 5
    assert audit_filters(docs.limit(0), marks).count() == 0


@given(st.lists(st.sets(st.integers(0, 40)), min_size=1, max_size=5))
def test_merge_counts_every_set(sets):
    expected = Counter(sum(1 << i for i, ids in enumerate(sets) if n in ids) for n in set().union(*sets))
    assert count_sets([sorted(ids) for ids in sets]) == expected
