"""What each filter of a corpus adds to the others, in every order of applying them.

Each filter has a sorted posting list of the documents that fail it, for every
part of the corpus and every range of ids.  The lists of a range are merged by
galloping: whichever list is behind leaps to the next id of the others, and all
that it leaps over fails this filter alone.  The merge yields how many
documents fail each set of filters.  Summed over the ranges, these sizes give
unions and differences of the lists for any order of the filters.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafscope.session import checkpoint_dir

FILTERS = "ABCDE"  # short, repetitive, shouting, with markup signs, copied
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SIGNS = b"#$%&*|"
COPY = 1 << FILTERS.index("E")
GOOD, TOXIC = 1 << len(FILTERS), 2 << len(FILTERS)


def own_failures(text: str) -> int:
    """Bit set of the filters that a text fails by itself: all but the one for copies."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    return (
        (len(words) < 200)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * (len(data) - len(data.translate(None, CAPITALS))) > 3 * len(text)) << 2
        | (len(data) != len(data.translate(None, SIGNS))) << 3
    )


def leap(ids: Sequence[int], start: int, wanted: int) -> int:
    """First place from ``start`` on whose id is ``wanted`` or more, found in doubling steps."""
    step = 1
    while start + step < len(ids) and ids[start + step] < wanted:
        start, step = start + step, step * 2
    return bisect_left(ids, wanted, start, min(start + step + 1, len(ids)))


def count_sets(lists: Sequence[Sequence[int]]) -> Counter[int]:
    """How many ids lie in exactly each set of the sorted lists (bit i: list i)."""
    sizes: Counter[int] = Counter()
    places = [0] * len(lists)
    while True:
        heads = sorted((ids[place], i) for i, (ids, place) in enumerate(zip(lists, places)) if place < len(ids))
        if not heads:
            return sizes
        first, behind = heads[0]
        if len(heads) == 1 or heads[1][0] > first:
            after = leap(lists[behind], places[behind], heads[1][0]) if len(heads) > 1 else len(lists[behind])
            sizes[1 << behind] += after - places[behind]
            places[behind] = after
        else:
            together = [i for head, i in heads if head == first]
            sizes[sum(1 << i for i in together)] += 1
            for i in together:
                places[i] += 1


def failures(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """``part``, ``id`` and ``fails`` of every document: a bit for each filter that it fails, for good and for toxic ones."""
    source = docs.select(
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.col(id_col).cast("bigint").alias("id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fails, digests = [], []
            for text in (value.as_py() for value in batch["text"]):
                fails.append(own_failures(text))
                digests.append(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=16).digest())
            yield pa.RecordBatch.from_arrays(
                [batch["part"], batch["id"], pa.array(fails, pa.int32()), pa.array(digests, pa.binary())],
                ["part", "id", "fails", "digest"],
            )

    judged = source.mapInArrow(judge, "part string, id bigint, fails int, digest binary").checkpoint()
    # Few texts occur twice; their first ids are stored, so that Spark can split the rows of a frequent text.
    firsts = (
        judged.groupBy("digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1").select("digest", "first_id").checkpoint()
    )
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("id")).agg(
        (F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0)) + F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0))).alias("marks")
    )
    copied = F.when(F.col("id") > F.col("first_id"), COPY).otherwise(0)
    return judged.join(firsts, "digest", "left").join(marks, "id", "left").select(
        "part", "id", (F.col("fails") + copied + F.coalesce("marks", F.lit(0))).alias("fails")
    )


def steps(part: str, sizes: np.ndarray) -> list[dict]:
    """The rows of one part; ``sizes`` has the number of documents for each set of failures and marks."""
    sets = np.arange(len(sizes))
    total = int(sizes.sum())
    count = lambda chosen: int(sizes[chosen].sum())
    rows, shares = [], Counter()
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, place in enumerate(order, 1):
            fails, gone = sets >> place & 1 == 1, sets & before != 0
            removed = fails & ~gone
            others = (1 << len(FILTERS)) - 1 - (1 << place)
            before |= 1 << place
            shares[place] += count(removed)
            rows.append({
                "part": part, "filter_order": "".join(FILTERS[i] for i in order), "step": step,
                "kept": total - count(sets & before != 0), "removed": count(removed), "redundant": count(fails & gone),
                "unique_fails": count(fails & (sets & others == 0)),
                "good_lost": count(removed & (sets & GOOD != 0)), "toxic_lost": count(removed & (sets & TOXIC != 0)),
            })
    for row in rows:
        row["shapley"] = shares[FILTERS.index(row["filter_order"][row["step"] - 1])]
    return rows


def audit_filters(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """What each of five filters removes from every part, for all 120 orders of applying them.

    A text fails A with under 200 words, B if under half of its words are
    different, C if over 3% of its characters are capitals A-Z, D if it holds
    any of ``#$%&*|`` and E if a row with a smaller id has the same text.  There
    is one row for every part, order and step of it: documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing, but removed before),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost``
    (removed ones that ``labels`` marks so), and ``shapley``, what the filter
    removes summed over all orders.

    NULL texts and parts count as empty.  Rows with equal ids are separate
    documents; a NULL id is neither smaller nor larger than another, and has no
    label.  Of several labels for one id, any mark counts.  An empty table gives
    no rows.
    """
    checkpoint_dir(docs.sparkSession)
    # Stored, since dealing rows out by ranges of ids reads them twice.
    found = failures(docs, labels, id_col, text_col, part_col).checkpoint()
    ranges = found.repartitionByRange("part", "id").sortWithinPartitions("part", "id")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A posting list names documents by their place in the order of ids, which also tells rows with equal ids apart.
        for batch in batches:
            parts, fails = batch["part"].to_numpy(zero_copy_only=False), batch["fails"].to_numpy()
            edges = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1).tolist(), len(parts)]
            for start, stop in zip(edges, edges[1:]):
                lists = [np.flatnonzero(fails[start:stop] >> i & 1).tolist() for i in range(len(FILTERS) + 2)]
                sizes = count_sets(lists)
                sizes[0] = stop - start - sum(sizes.values())
                yield pa.RecordBatch.from_pylist([{"part": parts[start], "fails": k, "size": n} for k, n in sizes.items()])

    sizes = (
        ranges.mapInArrow(merge, "part string, fails bigint, size bigint")
        .groupBy("part", "fails").agg(F.sum("size").alias("size"))
        .groupBy("part").agg(F.collect_list(F.struct("fails", "size")).alias("sizes"))  # 128 pairs at most
    )

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            counts = np.zeros(4 << len(FILTERS), np.int64)
            for pair in row["sizes"]:
                counts[pair["fails"]] = pair["size"]
            yield pa.RecordBatch.from_pylist(steps(row["part"], counts))

    return sizes.mapInArrow(
        report,
        "part string, filter_order string, step bigint, kept bigint, removed bigint, redundant bigint, "
        "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint",
    ).withColumn("step", F.col("step").cast("int"))
