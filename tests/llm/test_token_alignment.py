"""Token alignment against comparing every token with every other."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from wafscope.llm.token_alignment import Aligner, align_tokens

FILES = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json", Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
TEXTS = [
    "The cat sat on the mat.", "The cat sat on the mat.", "the  cat\n\n\tsat  ", "Ünïcödé, naïve façade", "日本語のテキスト🙂🙂 and more",
    "<|endoftext|> is plain text here <s>", "a" * 700, " ", "\x00\x01\x7f", "1234567890 12.5%", None, "", "▁ no space",
]


@pytest.fixture(scope="module")
def aligner():
    return Aligner(*(file.read_bytes() for file in FILES))


def spans(aligner, side, ids):
    """First and last byte of each token."""
    start, found = 0, []
    for i in ids:
        found.append((start, start + len(aligner.tokenizers[side].pieces[i])))
        start = found[-1][1]
    return found


def plain_alignment(aligner, text):
    """Groups as text and all links of one text."""
    (a, b), = aligner.tokens([text or ""])
    at, bt = spans(aligner, 0, a), spans(aligner, 1, b)
    groups, first = [], 0
    for cut in sorted({stop for _, stop in at} & {stop for _, stop in bt}):
        sides = [",".join(str(i) for i, (start, stop) in zip(ids, where) if first <= start and stop <= cut) for ids, where in ((a, at), (b, bt))]
        groups.append("|".join(sides))
        first = cut
    links = [(i, j) for i, (s, e) in zip(a, at) for j, (t, f) in zip(b, bt) if s < f and t < e]
    return a, b, groups, links


def test_byte_tokens_equal_those_of_the_vocabulary_file(aligner):
    whole = Tokenizer.from_file(str(FILES[0]))
    whole.encode_special_tokens = True
    draw = random.Random(5)
    texts = [text or "" for text in TEXTS] + ["".join(chr(draw.choice([32, 10, 39, 115, draw.randrange(33, 0xD7FF)])) for _ in range(200)) for _ in range(50)]
    assert aligner.tokenizers[0].encode(texts) == [whole.encode(" " + text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("most_broadcast", [0, 1_000_000])
def test_equals_comparing_all_tokens(spark, aligner, most_broadcast):
    rows = [(i if i != 3 else None, text, i) for i, text in enumerate(TEXTS)] + [(1, "The cat", 99)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a long")
    found = align_tokens(docs, *(file.read_bytes() for file in FILES), most_broadcast=most_broadcast).collect()
    aligned = [plain_alignment(aligner, text) for _, text, _ in rows]
    counts = Counter(link for *_, links in aligned for link in set(links))
    highest = defaultdict(int)
    for (a, _), count in counts.items():
        highest[a] = max(highest[a], count)
    expected = [
        (
            doc_id, len(a), len(b), len(groups), len(links), sum(counts[link] == highest[link[0]] for link in links),
            sum(counts[link] for link in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for (doc_id, _, _), (a, b, groups, links) in zip(rows, aligned)
    ]
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(map(str, expected))
    assert expected[12][1:] == (0, 0, 0, 0, 0, 0, "")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(docs, *(file.read_bytes() for file in FILES)).count() == 0
