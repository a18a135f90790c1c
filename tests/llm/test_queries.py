"""Whole-table results of the corpus operators, against plain computations on the smallest tables."""

import hashlib
import re
import zlib
from collections import Counter
from pathlib import Path

import pytest
import xxhash

from wafscope.llm import queries


@pytest.fixture(scope="module")
def folder(data_root):
    return str(Path(data_root) / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in queries.table(spark, folder, "documents").select("doc_id", "text").collect()}


def test_repeated_passages_are_cut_everywhere(spark, folder, texts):
    data = {key: text.encode() for key, text in texts.items()}
    starts = Counter(hash(d[i : i + 400]) for d in data.values() for i in range(len(d) - 399))
    expected = set()
    for key, text in data.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if starts[hash(text[i : i + 400])] > 1:
                gone[i : i + 400] = b"\x01" * 400
        kept = bytes(b for b, cut in zip(text, gone) if not cut)
        expected.add((key, len(text), len(text) - len(kept), len(re.findall(b"\x01+", gone)), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "replace")))
    found = queries.repeated_passages(spark, folder).collect()
    assert len(found) == len(texts) and {tuple(r)[:5] for r in found} == {row[:5] for row in expected}
    whole = {row[0]: row[5] for row in expected if "\ufffd" not in row[5]}
    assert all(r["text"] == whole[r["doc_id"]] for r in found if r["doc_id"] in whole)


def test_simhash_groups_link_all_near_fingerprints(spark, folder, texts):
    prints = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    groups = {key: key for key in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if groups[b] < groups[a] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    groups[a], changed = groups[b], True
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.simhash_groups(spark, folder).collect()}
    assert found == {key: (f"{prints[key]:016x}", groups[key]) for key in prints}


def test_edited_texts_are_made_of_neighbours(spark, folder, texts):
    order = sorted(texts)
    found = {r["doc_id"]: r for r in queries.document_fingerprints(spark, folder).collect()}
    assert sorted(found) == order
    for key, after in zip(order, [*order[1:], order[0]]):
        text = texts[key]
        edited = text[: len(text) - len(text) // 2] + texts[after][: len(text) // 2]
        assert (found[key]["n_chars"], found[key]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())


@pytest.mark.parametrize("query, parts, held, cut", [
    (queries.quality_scores, 5, 0, 0.3), (queries.document_languages, 4, 2, None), (queries.toxicity_scores, 3, 1, 0.7),
])
def test_held_out_documents_and_thresholds(spark, folder, texts, query, parts, held, cut):
    found = query(spark, folder).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % parts == held) for r in found)
    assert all(0 <= r["score"] <= 1 for r in found)
    assert cut is None or all(r["predicted"] == (r["score"] >= cut) for r in found)
