"""Which tokens of two tokenizers cover the same bytes of a text.

Both token sequences cut a text at some byte offsets.  Where both cut, the
sequences part into groups.  These shared cuts are found by divide and conquer:
look for a cut near the middle of an interval by bisection, and go on with both
halves; an interval without a shared cut inside is a group.  All intervals of a
block of texts take each step together.

Tokens that overlap are linked.  A link is the better, the more documents of
the corpus have the same two tokens linked.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafscope.llm.textbytes import column_bytes, row_blocks
from wafscope.session import checkpoint_dir

# Contractions, letters, numbers, marks, and white space of which the last one joins the next word.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MOST_BROADCAST_LINKS = 4_000_000


class ByteTokenizer:
    """A byte-level BPE vocabulary; text that reads like a special token is ordinary text."""

    def __init__(self, vocabulary: bytes):
        model = json.loads(vocabulary)
        special = {token["content"] for token in model["added_tokens"]}
        plain = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
        hidden = [b for b in range(256) if b not in plain]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}
        tokens = {t: i for t, i in model["model"]["vocab"].items() if t not in special}
        merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["model"]["merges"]]
        if [tokens[token] for token in merged] != sorted(tokens.values())[256:]:
            raise ValueError("the vocabulary must list its tokens in the order of their merges")
        ranks = {bytes(letters[c] for c in token): i for token, i in tokens.items()}
        self.coder = tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.pieces[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.coder.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer:
    """A sentence-piece model, which puts a space before the text itself."""

    def __init__(self, model: bytes):
        self.coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.coder.id_to_piece(i) for i in range(len(self.coder))]
        self.pieces = [
            bytes([int(name[3:5], 16)]) if self.coder.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.coder.encode(texts, num_threads=1)


def ranges(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` numbers from ``firsts[i]`` on, for all i on end."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(firsts - before, counts)


def shared_cuts(ends: np.ndarray, others: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Places in ``ends`` of all byte offsets that are also in ``others``, in order.

    Both are ascending.  ``stops`` has the places after the last token of each
    text, where both sequences end.
    """
    cuts = [stops - 1]
    first, stop = np.concatenate([[0], stops[:-1]]), stops
    reach = np.ones(len(stops), np.int64)
    while True:
        open_ = stop - first > 1  # the last token of an interval ends at a known cut
        first, stop, reach = first[open_], stop[open_], reach[open_]
        if not len(first):
            return np.sort(np.concatenate(cuts))
        middle = (first + stop - 2) // 2
        low, high = np.maximum(middle - reach, first), np.minimum(middle + reach, stop - 2)
        tried = ranges(low, high - low + 1)
        offsets = ends[tried]
        shared = others[np.searchsorted(others, offsets)] == offsets
        distance = np.where(shared, np.abs(tried - np.repeat(middle, high - low + 1)) * 2 + (tried & 1), np.iinfo(np.int64).max)
        starts = np.cumsum(high - low + 1) - (high - low + 1)
        nearest = np.minimum.reduceat(distance, starts)
        found = nearest < np.iinfo(np.int64).max
        hits = np.flatnonzero(distance == np.repeat(nearest, high - low + 1))
        at = np.zeros(len(first), np.int64)
        owner = np.repeat(np.arange(len(first)), high - low + 1)
        at[owner[hits]] = tried[hits]
        cuts.append(at[found])
        # Without a cut nearby, look further; without any in the whole interval, it is a group.
        further = ~found & ((low > first) | (high < stop - 2))
        first, stop, reach = (
            np.concatenate([first[found], at[found] + 1, first[further]]), np.concatenate([at[found] + 1, stop[found], stop[further]]),
            np.concatenate([np.ones(2 * found.sum(), np.int64), reach[further] * 4]),
        )


class Aligner:
    """Aligns blocks of texts; holds both tokenizers and tables over their tokens."""

    def __init__(self, byte_vocabulary: bytes, piece_model: bytes):
        self.tokenizers = ByteTokenizer(byte_vocabulary), PieceTokenizer(piece_model)
        self.sizes = [np.array([len(piece) for piece in t.pieces]) for t in self.tokenizers]
        a, b = (range(len(t.pieces)) for t in self.tokenizers)
        # Each token's number with the sign after it: inside a side of a group, and at its end.
        self.written = [f"{i}{sign}".encode() for ids, signs in ((a, ",|"), (b, ",;")) for sign in signs for i in ids]

    def tokens(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Tokens of each text, none where either sequence doesn't spell the text."""
        pairs = []
        for text, *ids in zip(texts, *(t.encode(texts) for t in self.tokenizers)):
            data = b" " + text.encode("utf-8", "replace")
            spelled = text and all(b"".join(map(t.pieces.__getitem__, i)) == data for t, i in zip(self.tokenizers, ids))
            pairs.append(tuple(ids) if spelled else ([], []))
        return pairs

    def align(self, texts: list[str]) -> dict[str, list]:
        """Counts, groups and links of each text."""
        pairs = self.tokens(texts)
        counts = np.array([[len(a), len(b)] for a, b in pairs], np.int64).reshape(-1, 2)
        kept = np.flatnonzero(counts[:, 0])
        groups, links = np.zeros(len(texts), np.int64), [[]] * len(texts)
        times, digests = [[]] * len(texts), [""] * len(texts)
        if len(kept):
            ids = [np.concatenate([np.array(pairs[i][side], np.int64) for i in kept]) for side in (0, 1)]
            stops = np.cumsum(counts[kept], axis=0)
            ends = [np.cumsum(size[i]) for size, i in zip(self.sizes, ids)]
            cuts = shared_cuts(ends[0], ends[1], stops[:, 0])
            closes = cuts + 1, np.searchsorted(ends[1], ends[0][cuts]) + 1
            groups[kept] = np.diff(np.searchsorted(closes[0], stops[:, 0], side="right"), prepend=0)
            for row, text in zip(kept.tolist(), self.write_groups(ids, closes, stops)):
                digests[row] = hashlib.sha256(text).hexdigest()
            for row, found, often in zip(kept.tolist(), *self.distinct_links(ids, ends, stops)):
                links[row], times[row] = found, often
        n_links = counts.sum(axis=1) - groups  # each group of m and n tokens has m + n - 1
        return {
            "n_a": counts[:, 0], "n_b": counts[:, 1], "n_groups": groups, "n_links": n_links,
            "groups_sha256": digests, "links": links, "times": times,
        }

    def write_groups(self, ids: list[np.ndarray], closes: tuple[np.ndarray, np.ndarray], stops: np.ndarray) -> Iterator[bytes]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        opens = [np.concatenate([[0], close[:-1]]) for close in closes]
        codes = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
        first = 0
        for side, shift in ((0, opens[1]), (1, closes[0])):
            ends_group = np.zeros(len(ids[side]), np.int64)
            ends_group[closes[side] - 1] = len(self.sizes[side])
            codes[np.arange(len(ids[side])) + np.repeat(shift, closes[side] - opens[side])] = first + ids[side] + ends_group
            first += 2 * len(self.sizes[side])
        bounds = [0, *stops.sum(axis=1).tolist()]
        for start, stop in zip(bounds, bounds[1:]):
            yield b"".join(map(self.written.__getitem__, codes[start:stop].tolist()))[:-1]

    def distinct_links(self, ids: list[np.ndarray], ends: list[np.ndarray], stops: np.ndarray) -> tuple[list, list]:
        """Different linked token pairs of each text, as one number each, and how often each one occurs."""
        begins = ends[0] - self.sizes[0][ids[0]]
        low, high = np.searchsorted(ends[1], begins, side="right"), np.searchsorted(ends[1], ends[0])
        pairs = np.repeat(ids[0], high - low + 1) * len(self.sizes[1]) + ids[1][ranges(low, high - low + 1)]
        most = len(self.sizes[0]) * len(self.sizes[1])
        texts = np.repeat(np.arange(len(stops)), np.diff(stops[:, 0], prepend=0))
        found, often = np.unique(np.repeat(texts, high - low + 1) * most + pairs, return_counts=True)
        edges = np.searchsorted(found, np.arange(1, len(stops)) * most)
        return np.split(found % most, edges), np.split(often, edges)


def align_tokens(
    docs: DataFrame, byte_vocabulary: bytes, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text",
    most_broadcast: int = MOST_BROADCAST_LINKS,
) -> DataFrame:
    """How the tokens of two tokenizers, A and B, match in every text.

    ``byte_vocabulary`` is the JSON of a byte-level BPE tokenizer (A) and
    ``piece_model`` a sentence-piece model (B), both as file contents.  The
    columns are ``id``, the numbers of tokens ``n_a`` and ``n_b``, of groups
    between shared cuts ``n_groups`` and of overlapping tokens ``n_links``,
    ``n_best`` (links than which no other link of the A token is in more
    documents), ``count_sum`` (documents with the same link, summed over all
    links) and ``groups_sha256``, a digest of all groups.

    A text that is NULL, empty or not spelled exactly by both token sequences
    has zeros and an empty digest.  Rows with equal or NULL ids are separate
    documents.  Up to ``most_broadcast`` different links are broadcast; more are
    joined by a shuffle.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_vocabulary, piece_model)
        for batch in batches:
            for first, last in row_blocks(column_bytes(batch["text"])[1]):
                rows = batch.slice(first, last - first)
                found = aligner.align([text or "" for text in rows["text"].to_pylist()])
                lists = {name: pa.array(found.pop(name), pa.list_(kind)) for name, kind in (("links", pa.int64()), ("times", pa.int32()))}
                yield pa.RecordBatch.from_pydict({"id": rows["id"], **{k: pa.array(v) for k, v in found.items()}, **lists})

    aligned = source.mapInArrow(
        align,
        f"id {source.schema['id'].dataType.simpleString()}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
        "groups_sha256 string, links array<bigint>, times array<int>",
    )
    # Stored as a table, which packs the links far tighter than a checkpoint.
    folder = f"{checkpoint_dir(spark)}/token-links-{uuid.uuid4().hex}"
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder)
    links = stored.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("documents")).checkpoint()
    token = F.floor(F.col("link") / F.lit(sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()))
    highest = links.groupBy(token.alias("token")).agg(F.max("documents").alias("highest"))  # one row for each token of A at most
    known = links.withColumn("token", token).join(F.broadcast(highest), "token").select(
        "link", "documents", (F.col("documents") == F.col("highest")).alias("best")
    )
    if links.count() <= most_broadcast:
        known = F.broadcast(known)
    sums = (
        stored.select("row", F.inline(F.arrays_zip(F.col("links").alias("link"), F.col("times").alias("times"))))
        .join(known, "link").groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    )
    zero = F.lit(0).cast("bigint")
    return stored.join(sums, "row", "left").select(
        "id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )
