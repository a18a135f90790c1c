"""Benchmark items hidden in training documents, by MinHash containment search.

Benchmark items are short and documents can be very long, so the Jaccard
similarity of the two says little; what counts is the share of an item's word
shingles that a document contains.  Items are partitioned by their number of
shingles.  Each partition keeps as many MinHash values per item as it needs,
and a document is searched only for the partitions whose items are small
enough to fit into it.  A document that contains most of an item contains each
of the item's MinHash values with at least that probability, so it almost
surely contains one.  Such candidates are verified: all shingles of the item
are looked up among all shingles of the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafscope.llm.textbytes import code_points, find_words, in_unspaced_script, letter_tables, mix, shingle_hashes, word_hashes

MINHASHES = 16
BLOCK_ITEMS = 20_000
FILTER_BITS = 20


def plain_words(text: str) -> list[str]:
    """The words of a text in lower case."""
    return re.findall(r"[^\W_]+", text.lower())


def text_shingles(
    column: pa.Array, sizes: list[int], tables: tuple[np.ndarray, np.ndarray]
) -> Iterator[tuple[int, dict[int, np.ndarray]]]:
    """Number of words of each row, and for each size the hashes of its word shingles, in order, repeats included."""
    lower, kinds = tables
    for _, points, offsets in code_points(column):
        inside, starts, words = find_words(points, offsets, kinds, split_unspaced=True)
        hashes = word_hashes(points, inside, starts, lower)
        made = {size: shingle_hashes(hashes, words, size) for size in sizes}
        for row, count in enumerate(np.diff(words).tolist()):
            yield count, {size: found[bounds[row] : bounds[row + 1]] for size, (found, bounds) in made.items()}


def item_shingles(column: pa.Array, most_words: int, tables: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Shingle size and different shingles of each item; an item with few words is one shingle of its own length."""
    for count, made in text_shingles(column, list(range(1, most_words + 1)), tables):
        size = min(max(count, 1), most_words)
        yield size, np.unique(made[size])


def minhash_values(shingles: np.ndarray, count: int) -> np.ndarray:
    """The shingles that are smallest under ``count`` hash functions."""
    turns = mix(np.arange(1, count + 1, dtype=np.uint64))
    return np.unique(shingles[np.argmin(mix(shingles[None, :] ^ turns[:, None]), axis=1)])


class ItemIndex:
    """MinHash values of a block of items, partitioned by shingle count."""

    def __init__(self, items: list[np.ndarray], threshold: float, partitions: list[tuple] | None = None) -> None:
        self.items, self.threshold = items, threshold
        self.partitions: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]] = partitions or []
        if partitions is None:
            self.partition()

    def partition(self) -> None:
        items = self.items
        sizes = np.array([len(item).bit_length() for item in items])
        for size in sorted(set(sizes.tolist()) - {0}):
            members = np.flatnonzero(sizes == size)
            # Small items keep every shingle, so nothing can be missed there.
            values = [items[i] if len(items[i]) <= MINHASHES else minhash_values(items[i], MINHASHES) for i in members]
            keys = np.concatenate(values)
            order = np.argsort(keys, kind="stable")
            owners = np.repeat(members, [len(v) for v in values])[order]
            known = np.zeros(1 << FILTER_BITS, bool)
            known[keys >> np.uint64(64 - FILTER_BITS)] = True
            self.partitions.append((min(len(items[i]) for i in members), keys[order], owners, known))

    def search(self, shingles: np.ndarray) -> Iterator[tuple[int, float]]:
        """Items of which the document with these shingles contains enough, and the share."""
        whole = None
        for smallest, keys, owners, known in self.partitions:
            if len(shingles) < self.threshold * smallest:
                break
            likely = shingles[known[shingles >> np.uint64(64 - FILTER_BITS)]]
            if not len(likely):
                continue
            likely = np.unique(likely)
            first, last = np.searchsorted(keys, likely), np.searchsorted(keys, likely, side="right")
            for item in sorted({int(i) for a, b in zip(first, last) for i in owners[a:b]}):
                whole = np.unique(shingles) if whole is None else whole
                at = np.minimum(np.searchsorted(whole, self.items[item]), len(whole) - 1)
                share = float(np.mean(whole[at] == self.items[item]))
                if share >= self.threshold:
                    yield item, share


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """``id``, ``item_id`` and ``containment`` of every item that a document contains.

    A row for each document row and item whose share of contained shingles is
    at least ``threshold``.  Case and punctuation don't count, and in scripts
    without spaces each character is a word.  An item with fewer than
    ``shingle_words`` words is found where it is a whole line or the whole text,
    and in scripts without spaces wherever a document has the same characters in
    a row.  NULL, empty and wordless texts match nothing.  Repeated rows give
    repeated results.  The items are searched in blocks of a fixed size, each
    small enough for every task.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    listed = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    id_type, item_type = (x.schema[0].dataType.simpleString() for x in (source, listed))
    blocks = listed.count() // BLOCK_ITEMS + 1
    schema = f"id {id_type}, item_id {item_type}, containment double"

    def search_block(block: DataFrame) -> DataFrame:
        rows = block.toArrow()
        tables = letter_tables()
        shingles = [found for chunk in rows["text"].chunks for found in item_shingles(chunk, shingle_words, tables)]
        none = np.zeros(0, np.uint64)
        indexes = {
            size: ItemIndex([own if own_size == size else none for own_size, own in shingles], threshold)
            for size in sorted({size for size, own in shingles if len(own)})
        }
        item_ids = rows["item_id"].combine_chunks()
        # Items of few words in scripts with spaces, which are everyday words inside other texts.
        everyday = {
            place: plain_words(text) for place, ((size, own), text) in enumerate(zip(shingles, rows["text"].to_pylist()))
            if len(own) and size < shingle_words and not in_unspaced_script(np.array([ord(c) for c in text])).any()
        }
        index = docs.sparkSession.sparkContext.broadcast({size: vars(found) for size, found in indexes.items()})

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            letters, known = letter_tables(), {size: ItemIndex(**found) for size, found in index.value.items()}
            for batch in batches:
                found = [
                    (row, item, share)
                    for row, (_, made) in enumerate(text_shingles(batch["text"], list(known), letters))
                    for size, hashes in made.items()
                    for item, share in known[size].search(hashes)
                    if item not in everyday or everyday[item] in map(plain_words, [batch["text"][row].as_py(), *batch["text"][row].as_py().splitlines()])
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].take(pa.array([f[0] for f in found], pa.int64())),
                        item_ids.take(pa.array([f[1] for f in found], pa.int64())),
                        pa.array([f[2] for f in found], pa.float64()),
                    ],
                    ["id", "item_id", "containment"],
                )

        return source.mapInArrow(search, schema)

    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = search_block(listed.where(number == 0))
    for block in range(1, blocks):
        found = found.unionAll(search_block(listed.where(number == block)))
    return found
