"""Batches of similar length with as little padding as possible.

Texts are padded to the longest length of their bucket.  The bucket boundaries
come from dynamic programming over the histogram of all lengths: it finds the
boundaries with the least padding for a given number of buckets.  Each bucket
is then cut into batches that hold at most a budget of padded tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql.types import LongType

from wafscope.llm.textbytes import code_points, find_words, letter_tables
from wafscope.session import checkpoint_dir

SHARD_ROWS = 50_000


@F.arrow_udf(LongType())
def token_count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Words, and marks between them, of each text: a token count without a vocabulary."""
    _, kinds = letter_tables()
    spaces = np.array([chr(i).isspace() for i in range(0x10000)])
    for column in texts:
        counts = [np.zeros(0, np.int64)]
        for _, points, offsets in code_points(column):
            inside, starts, words = find_words(points, offsets, kinds)
            marks = np.concatenate([[0], np.cumsum(~inside & ~spaces[np.minimum(points, 0xFFFF)])])
            counts.append(np.diff(words) + np.diff(marks[offsets]))
        yield pa.array(np.concatenate(counts))


def rounded_length(length: Column) -> Column:
    """The length, rounded up to a multiple that keeps 512 steps an octave.

    Lengths up to 1,024 stay as they are, longer ones grow by under 0.2%, and
    the histogram stays small however long the longest text is.
    """
    step = F.pow(2.0, F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double"))) - 9, F.lit(0)))
    return (F.ceil(length / step) * step).cast("bigint")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper ends of at most ``buckets`` ranges of ``lengths`` (ascending) with the least padding."""
    if not len(lengths):
        return []
    below = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    size = len(lengths)
    cost = np.concatenate([[0.0], lengths * below[1:]])
    choices = []
    for _ in range(1, min(buckets, size)):
        better, choice = np.zeros(size + 1), np.zeros(size + 1, np.int64)
        # The best last cut never moves left as the range grows: halve and conquer.
        todo = [(1, size, 0, size - 1)]
        while todo:
            first, last, low, high = todo.pop()
            if first > last:
                continue
            middle = (first + last) // 2
            cuts = np.arange(low, min(middle - 1, high) + 1)
            sums = cost[cuts] + lengths[middle - 1] * (below[middle] - below[cuts])
            best = int(np.argmin(sums))
            better[middle], choice[middle] = sums[best], cuts[best]
            todo += [(first, middle - 1, low, int(cuts[best])), (middle + 1, last, int(cuts[best]), high)]
        cost = better
        choices.append(choice)
    ends, at = [], size
    while at:
        ends.append(int(lengths[at - 1]))
        at = int(choices.pop()[at]) if choices else 0
    return ends[::-1]


def pack(
    rows: DataFrame, id_col: str, length_col: str, buckets: int = 16, token_budget: int = 65_536
) -> DataFrame:
    """``id``, ``n_tokens``, ``padded_length``, ``batch`` and ``place`` for every row.

    ``padded_length`` names the bucket, ``batch`` counts from 0 inside it and
    ``place`` from 0 inside the batch.  A batch holds as many rows as the
    budget allows, one at least, so a text longer than the budget is alone in
    its batch.  Only the last batch of a bucket can be short of rows.  A NULL
    or negative length counts as 0.  Rows with equal or NULL ids are all kept.
    """
    checkpoint_dir(rows.sparkSession)
    found = rows.select(
        F.col(id_col).alias("id"), F.greatest(F.coalesce(F.col(length_col).cast("bigint"), F.lit(0)), F.lit(0)).alias("n_tokens")
    ).withColumn("rounded", rounded_length(F.col("n_tokens"))).checkpoint()
    histogram = found.groupBy("rounded").count().orderBy("rounded").collect()
    counts = np.array([row["count"] for row in histogram], np.int64)
    ends = best_boundaries(np.array([row["rounded"] for row in histogram], np.int64), counts, buckets) or [0]
    bucket = F.element_at(F.filter(F.array(*map(F.lit, ends)), lambda end: end >= F.col("rounded")), 1)
    # Rows are numbered inside shards of bounded size; the shards' counts give
    # each shard the number of its first row.
    shards = int(counts.sum()) // SHARD_ROWS + 1
    placed = found.select(
        "id", "n_tokens", bucket.cast("bigint").alias("padded_length"), F.pmod(F.xxhash64("id", "n_tokens"), F.lit(shards)).alias("shard")
    )
    sizes = placed.groupBy("padded_length", "shard").agg(F.count(F.lit(1)).alias("size"))
    before = W.partitionBy("padded_length").orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    firsts = sizes.select("padded_length", "shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    inside = W.partitionBy("padded_length", "shard").orderBy("id", "n_tokens")
    capacity = F.greatest(F.floor(F.lit(token_budget) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    number = F.col("first") + F.col("row") - 1
    return (
        placed.withColumn("row", F.row_number().over(inside))
        .join(firsts, ["padded_length", "shard"])
        .select(
            "id", "n_tokens", "padded_length",
            F.floor(number / capacity).cast("bigint").alias("batch"), F.pmod(number, capacity).cast("bigint").alias("place"),
        )
    )
