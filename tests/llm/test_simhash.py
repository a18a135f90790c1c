"""SimHash groups, against fingerprints and links made one by one."""

import random
import re

import numpy as np
import xxhash

from wafscope.llm.components import connected_components
from wafscope.llm.simhash import block_masks, fingerprint_links, near_duplicate_groups


def brute_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes) and hashes)


def brute_components(ids, prints, bits=3):
    root = list(range(len(ids)))
    while True:
        lower = [min(root[j] for j in range(len(ids)) if (prints[i] ^ prints[j]).bit_count() <= bits) for i in range(len(ids))]
        if lower == root:
            return [min(ids[j] for j in range(len(ids)) if root[j] == root[i]) for i in range(len(ids))]
        root = lower


def test_groups_match_brute_force(spark):
    draw = random.Random(3)
    words = ["Éa", "the", "OF", "and", "stone", "river", "x,", "blue", "ten"]
    texts = [None, "", " \t\n", "one", "ONE", "two words", "two\nwords", "a b c d"]
    for _ in range(12):
        base = draw.choices(words, k=draw.randrange(20, 400))
        texts += [" ".join(base), "\n".join(base), " ".join([*base[:-1], "new"])]
    rows = [(i + 5, text, i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = {r["id"]: r for r in near_duplicate_groups(docs).collect()}
    ids, prints = [r[0] for r in rows], [brute_fingerprint(t) for t in texts]
    assert [found[i]["fingerprint"] % (1 << 64) for i in ids] == prints
    assert [found[i]["component"] for i in ids] == brute_components(ids, prints)


def test_crowded_blocks_are_split_without_losing_links(spark):
    draw = random.Random(8)
    base = draw.getrandbits(64)
    prints = sorted({base ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(9))) for _ in range(900)})
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    roots = {r["node"]: r["root"] for r in connected_components(fingerprint_links(table, tile_rows=20)).collect()}
    expected = brute_components(signed, prints)
    groups = {}
    for own, smallest in zip(signed, expected):
        groups.setdefault(smallest, set()).add(roots.get(own, own))
    assert all(len(found) == 1 for found in groups.values())
    assert len({min(found) for found in groups.values()}) == len(groups)


def test_near_fingerprints_always_share_blocks():
    draw = random.Random(5)
    for bits in range(6):
        masks = block_masks(bits)
        for _ in range(300):
            apart = sum(1 << b for b in draw.sample(range(64), bits))
            assert any(apart & mask == 0 for mask in masks)
        # Unlike fingerprints have to agree on many bits before they meet.
        assert min((mask % (1 << 64)).bit_count() for mask in masks) >= 3 * (64 // (bits + 3))


def test_long_chains_and_loops(spark):
    chain = [(i, i + 1) for i in range(300)] + [(900, 900), (None, 4), (700, 701), (700, 701)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert set(roots) == {*range(301), 700, 701}
    assert len({roots[i] for i in range(301)}) == 1 and roots[700] == roots[701] != roots[0]


def test_rows_without_id_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b c d"), (None, "a b c d"), (2, "q r s t"), (2, "q r s t")]
    found = near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["component"] is None, r["component"]) for r in found if r["id"]) == [(False, 2)] * 2
    assert [r["component"] for r in found if r["id"] is None] == [None, None]
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
