"""Removal of long repeated passages by blockwise suffix sorting.

A byte goes when it lies in a string of ``min_bytes`` bytes that also starts
somewhere else in the corpus.  In a suffix array such strings are neighbours
with a common prefix of that length.  The array of a whole corpus is never
held at once; it is built one bucket of suffixes at a time:

1. Every suffix belongs to the bucket of its anchor, the 32-byte string with
   the smallest hash among those in its first ``min_bytes`` bytes.  Suffixes
   with an equal prefix have equal anchors, so buckets are independent.
   Neighbouring suffixes mostly share an anchor and travel as one segment.
2. About four successive segments form a block.  A block that occurs twice
   goes as a whole, and only one copy of it is looked at further.  This settles
   most of a long repeated passage, however many texts share it.
3. Buckets with one segment hold no repeat.  Equal segments of a bucket
   collapse to one with a count.
4. The buckets that are left are sorted in blocks of bounded size.  A sample
   of one position in 16, counted from the anchor, is ranked first, by prefix
   doubling.  Suffixes that can be equal lie equally far from their anchor, so
   this sample is a difference cover for every pair that is ever compared:
   after at most 15 bytes the ranks at the next sampled position settle the
   rest, however long the tie.
5. A bucket with more distinct segments than a block should hold is split
   further, by the digest of each suffix's own prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafscope.llm.textbytes import BLOCK_BYTES, column_bytes, gram_hashes, mix
from wafscope.session import checkpoint_dir

ANCHOR_BYTES = 32
COVER_PERIOD = 16
SORT_BLOCK_BYTES = 2 << 20
MOST_SEGMENTS = 20_000
SLICE_ROWS = 500
BLOCK_SEGMENTS = 4
KEY = ["text_key", "n_bytes"]
BLOCK = (
    "text_key bigint, n_bytes bigint, start bigint, suffixes int, block binary, "
    "parts array<struct<start:bigint,suffixes:int,lead:int,anchor:bigint,digest:bigint>>"
)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    table = padded.reshape(rows, width)
    before = np.minimum.accumulate(table, axis=1).ravel()
    after = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(after[:count], before[width - 1 : width - 1 + count])


def find_segments(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> Iterator[tuple]:
    """Segments of the rows of ``data``: row, start, suffixes, lead, anchor, digest, and where blocks open.

    Long rows are cut into overlapping pieces, so memory is bounded; a cut can
    split a segment, which costs work later but loses no suffix.
    """
    width = min_bytes - ANCHOR_BYTES + 1
    place = np.uint64(2 * BLOCK_BYTES - 1)
    long_rows = np.flatnonzero(np.diff(offsets) >= min_bytes)
    for begin in range(0, int(offsets[-1]), BLOCK_BYTES):
        piece = data[begin : begin + BLOCK_BYTES + min_bytes - 1]
        count = len(piece) - min_bytes + 1
        if count <= 0:
            return
        # Starts from which min_bytes still fit into their row.
        rows = long_rows[(offsets[long_rows + 1] > begin) & (offsets[long_rows] < begin + count)]
        first = np.maximum(offsets[rows] - begin, 0)
        last = np.minimum(offsets[rows + 1] - min_bytes + 1 - begin, count)
        rows, first, last = rows[last > first], first[last > first], last[last > first]
        if not len(rows):
            continue
        hashes = mix(gram_hashes(piece, ANCHOR_BYTES))
        placed = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (sliding_minimum(placed, width) & place).astype(np.int64)
        fits = np.zeros(count + 1, np.int64)
        np.add.at(fits, first, 1)
        np.add.at(fits, last, -1)
        fits = np.cumsum(fits[:-1]) > 0
        opens = np.ones(count, bool)
        opens[1:] = anchors[1:] != anchors[:-1]
        opens[first] = True
        opens = np.flatnonzero(opens & fits)
        row = np.searchsorted(first, opens, side="right") - 1
        # A segment ends where the next one opens or where its row's starts end.
        ends = np.minimum(np.append(opens[1:], count), last[row])
        at = anchors[opens]
        text, digest = piece.tobytes(), xxhash.xxh3_64_intdigest
        digests = np.fromiter(
            (digest(text[s:e]) for s, e in zip(opens.tolist(), (ends + min_bytes - 1).tolist())), np.uint64, len(opens)
        )
        # Blocks open at anchors chosen by content, so that equal passages have equal blocks.
        # A run of one anchor, as periodic text has, stays together.
        chosen = hashes[at]
        blocks = chosen % np.uint64(BLOCK_SEGMENTS) == 0
        blocks[1:] &= chosen[1:] != chosen[:-1]
        blocks[0] = True
        blocks[1:] |= row[1:] != row[:-1]
        yield (
            rows[row], opens + begin - offsets[rows[row]], ends - opens, at - opens,
            hashes[at].view(np.int64), digests.view(np.int64), np.flatnonzero(blocks),
        )


def blocks_of(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Blocks of successive segments of ``texts`` (``text_key``, ``n_bytes``, ``text``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, SLICE_ROWS) for b in batches for i in range(0, len(b), SLICE_ROWS)):
            data, offsets = column_bytes(batch["text"])
            for row, start, suffixes, lead, anchor, digest, opens in find_segments(data, offsets, min_bytes):
                bounds = np.append(opens, len(row))
                parts = pa.StructArray.from_arrays(
                    [
                        pa.array(start), pa.array(suffixes.astype(np.int32)), pa.array(lead.astype(np.int32)),
                        pa.array(anchor), pa.array(digest),
                    ],
                    ["start", "suffixes", "lead", "anchor", "digest"],
                )
                of_block = pa.array(row[opens])
                # Equal segments one after the other make equal text.
                names = [xxhash.xxh3_128_digest(digest[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["text_key"].take(of_block), batch["n_bytes"].take(of_block), pa.array(start[opens]),
                        pa.array(np.add.reduceat(suffixes, opens).astype(np.int32)), pa.array(names, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), parts),
                    ],
                    ["text_key", "n_bytes", "start", "suffixes", "block", "parts"],
                )

    return texts.mapInArrow(cut, BLOCK)


def cover_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Rank of every 16th position of ``text`` by the ``depth`` bytes after it."""
    words = text.view(">u8").astype(np.uint64).reshape(-1, 2)
    order = np.lexsort((words[:, 1], words[:, 0]))
    new = np.any(words[order[1:]] != words[order[:-1]], axis=1)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.concatenate([[0], np.cumsum(new)])

    def joined(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        later = np.zeros(len(right), np.int64)
        later[: max(len(right) - step, 0)] = right[step:] + 1
        return np.unique(left * (len(right) + 2) + later, return_inverse=True)[1]

    # Ranks by 1, 2, 4 ... steps, put together to the steps that depth asks for.
    total, done, step, result = depth // COVER_PERIOD, 0, 1, None
    while True:
        if total & step:
            result = ranks if result is None else joined(result, ranks, done)
            done += step
        step *= 2
        if step > total:
            return result
        ranks = joined(ranks, ranks, step // 2)


def repeated_suffixes(texts: list[bytes], leads: np.ndarray, suffixes: np.ndarray, min_bytes: int) -> list[np.ndarray]:
    """For each segment, which of its suffixes share ``min_bytes`` bytes with another one."""
    parts, starts, size = [], [], 0
    for text, lead in zip(texts, leads.tolist()):
        pad = -(size + lead) % COVER_PERIOD
        parts += [bytes(pad), text]
        starts.append(size + pad)
        size += pad + len(text)
    parts.append(bytes(-size % COVER_PERIOD))
    text = np.frombuffer(b"".join(parts), np.uint8)
    depth = min_bytes - COVER_PERIOD
    ranks = cover_ranks(text, depth)
    ends = np.cumsum(suffixes)
    positions = np.arange(ends[-1]) + np.repeat(np.array(starts) - (ends - suffixes), suffixes)
    windows = np.lib.stride_tricks.sliding_window_view(text, COVER_PERIOD)
    repeated = np.zeros(len(positions), bool)
    for residue in range(COVER_PERIOD):
        bucket = np.flatnonzero(positions % COVER_PERIOD == residue)
        ahead = -residue % COVER_PERIOD
        rank = ranks[(positions[bucket] + ahead) // COVER_PERIOD]
        shared = np.bincount(rank, minlength=1)[rank] > 1
        bucket, rank = bucket[shared], rank[shared]
        if not len(bucket):
            continue
        # The bytes before the sampled position and those after its ranked ones.
        edges = windows[positions[bucket]].copy()
        edges[:, ahead:] = windows[positions[bucket] + depth][:, ahead:]
        head = edges.copy()
        head[:, ahead:] = 0
        edges[:, :ahead] = 0
        head, tail = (x.view(">u8").astype(np.uint64) for x in (head, edges))
        order = np.lexsort((tail[:, 1], tail[:, 0], rank, head[:, 1], head[:, 0]))
        keys = np.column_stack([head, tail, rank.astype(np.uint64)])[order]
        same = np.all(keys[1:] == keys[:-1], axis=1)
        repeated[bucket[order[1:][same]]] = True
        repeated[bucket[order[:-1][same]]] = True
    return np.split(repeated, ends[:-1])


def sort_buckets(buckets: DataFrame, min_bytes: int) -> DataFrame:
    """``offsets`` of the repeated suffixes in each segment (``anchor``, ``digest``)."""

    def settle(rows: list[dict]) -> pa.RecordBatch:
        flags = repeated_suffixes(
            [row["text"] for row in rows], np.array([row["lead"] for row in rows]),
            np.array([row["suffixes"] for row in rows]), min_bytes,
        )
        found = [(row, np.flatnonzero(flag).tolist()) for row, flag in zip(rows, flags) if flag.any()]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([row["anchor"] for row, _ in found], pa.int64()),
                pa.array([row["digest"] for row, _ in found], pa.int64()),
                pa.array([offsets for _, offsets in found], pa.list_(pa.int32())),
            ],
            ["anchor", "digest", "offsets"],
        )

    def sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort whole buckets together until a block is full."""
        waiting: list[dict] = []
        size = 0
        for batch in batches:
            for row in (r for i in range(0, len(batch), SLICE_ROWS) for r in batch.slice(i, SLICE_ROWS).to_pylist()):
                if size > SORT_BLOCK_BYTES and row["anchor"] != waiting[-1]["anchor"]:
                    yield settle(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row["text"])
        if waiting:
            yield settle(waiting)

    return (
        buckets.repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(sort_blocks, "anchor bigint, digest bigint, offsets array<int>")
    )


def split_buckets(buckets: DataFrame, min_bytes: int) -> DataFrame:
    """As ``sort_buckets``, for buckets too large for one task."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, count = row["text"], row["suffixes"]
                digests = [xxhash.xxh3_128_digest(text[i : i + min_bytes]) for i in range(count)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["anchor"]] * count, pa.int64()), pa.array([row["digest"]] * count, pa.int64()),
                        pa.array(range(count), pa.int32()), pa.array(digests, pa.binary()),
                    ],
                    ["anchor", "digest", "offset", "prefix"],
                )

    found = buckets.mapInArrow(prefixes, "anchor bigint, digest bigint, offset int, prefix binary")
    repeated = found.groupBy("prefix").count().where("count > 1")
    return (
        found.join(repeated, "prefix", "left_semi")
        .groupBy("anchor", "digest").agg(F.collect_list("offset").alias("offsets"))
    )


def repeated_spans(texts: DataFrame, min_bytes: int, most_segments: int) -> DataFrame:
    """``spans`` of repeated bytes for each text that has some, by text key."""
    # Copies of a text have the same blocks, which count as one row from here on.
    blocks = blocks_of(texts, min_bytes)
    blocks = blocks.groupBy(*blocks.columns).agg(F.count(F.lit(1)).alias("texts")).checkpoint()
    place = F.struct(*KEY, "start")
    # Counts are stored before they are joined, so that Spark can split the rows of a frequent key.
    again = (
        blocks.groupBy("block").agg(F.sum("texts").alias("copies"), F.min(place).alias("first_place"))
        .where("copies > 1").checkpoint()
    )
    blocks = blocks.join(again, "block", "left")
    # Of a repeated block, all of which goes, one copy stays to be compared with the other blocks.
    segments = (
        blocks.where(F.col("copies").isNull() | (F.col("first_place") == place))
        .select(*KEY, F.coalesce("copies", F.lit(1)).alias("texts"), F.explode("parts").alias("part"))
        .select(*KEY, "texts", "part.*")
    )
    shared = (
        segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("places"), F.min("texts").alias("fewest"))
        .where("places > 1 AND fewest = 1").select("anchor").checkpoint()
    )
    found = segments.join(shared, "anchor", "left_semi").checkpoint()
    classes = found.groupBy("anchor", "digest").agg(
        F.sum("texts").alias("copies"), *[F.first(c).alias(c) for c in (*KEY, "start", "suffixes", "lead")]
    )
    sizes = classes.groupBy("anchor").agg(F.count(F.lit(1)).alias("bucket_segments")).where("bucket_segments > 1")
    wanted = (
        classes.join(sizes, "anchor")
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("anchor", "digest", "start", "suffixes", "lead", "bucket_segments")).alias("wanted"))
    )
    one_each = texts.groupBy(*KEY).agg(F.first("text").alias("text"))
    buckets = (
        one_each.join(wanted, KEY)
        .select(F.col("text").cast("binary").alias("text"), F.explode("wanted").alias("w"))
        .select(
            "w.anchor", "w.digest", "w.suffixes", "w.lead", "w.bucket_segments",
            F.substring("text", F.col("w.start").cast("int") + 1, F.col("w.suffixes") + min_bytes - 1).alias("text"),
        )
    )
    partly = sort_buckets(buckets.where(F.col("bucket_segments") <= most_segments), min_bytes)
    large = F.col("bucket_segments") > most_segments
    if not sizes.where(large).isEmpty():
        partly = partly.unionByName(split_buckets(buckets.where(large), min_bytes))
    whole = classes.where("copies > 1").select("anchor", "digest", F.lit(True).alias("whole"))
    repeats = (
        partly.join(whole, ["anchor", "digest"], "full")
        .select("anchor", "digest", F.when(F.col("whole").isNull(), F.col("offsets")).alias("offsets"))
    )
    span = [*KEY, F.struct("start", "suffixes", "offsets").alias("span")]
    single = found.where("texts = 1").join(repeats, ["anchor", "digest"]).select(*span)
    in_blocks = blocks.where("copies > 1").withColumn("offsets", F.lit(None).cast("array<int>")).select(*span)
    return single.unionAll(in_blocks).groupBy(*KEY).agg(F.collect_list("span").alias("repeats"))


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 400,
    most_segments: int = MOST_SEGMENTS,
) -> DataFrame:
    """``id``, ``n_bytes``, ``kept`` (binary) and removed ``spans`` for every row.

    Bytes covered by a ``min_bytes`` string that starts at two or more places
    of the corpus are removed everywhere, in copies and inside one text alike;
    matches never cross texts and are judged on the input.  ``spans`` lists the
    maximal removed runs as ``start`` and ``stop`` byte offsets.  A NULL text
    counts as empty, repeated rows and rows with equal or NULL ids are separate
    texts.  ``min_bytes`` is a multiple of 16, at least 64.  Buckets with over
    ``most_segments`` distinct segments are spread over tasks.
    """
    if min_bytes % COVER_PERIOD or min_bytes < 64:
        raise ValueError("min_bytes must be a multiple of 16 and at least 64")
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    ).withColumns({"text_key": F.xxhash64("text"), "n_bytes": F.octet_length("text").cast("bigint")})
    texts = rows.where(F.col("n_bytes") >= min_bytes).select(*KEY, "text")
    spans = repeated_spans(texts, min_bytes, most_segments)
    id_type = rows.schema["id"].dataType.simpleString()

    def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, SLICE_ROWS) for b in batches for i in range(0, len(b), SLICE_ROWS)):
            kept, removed = [], []
            for text, repeats in zip(batch["text"].to_pylist(), batch["repeats"].to_pylist()):
                runs: list[list[int]] = []
                pairs = []
                for repeat in repeats or ():
                    start = repeat["start"]
                    if repeat["offsets"] is None:
                        pairs.append((start, start + repeat["suffixes"] + min_bytes - 1))
                    else:
                        pairs += [(start + i, start + i + min_bytes) for i in repeat["offsets"]]
                for start, stop in sorted(pairs):
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], stop)
                    else:
                        runs.append([start, stop])
                edges = [0, *(edge for run in runs for edge in run), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "stop": b} for a, b in runs])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"], batch["n_bytes"], pa.array(kept, pa.binary()),
                    pa.array(removed, pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))),
                ],
                ["id", "n_bytes", "kept", "spans"],
            )

    # The spans are small beside the texts; hashing them spares a sort of all texts.
    return (
        rows.join(spans.hint("shuffle_hash"), KEY, "left")
        .select("id", "n_bytes", F.col("text").cast("binary").alias("text"), "repeats")
        .mapInArrow(cut_texts, f"id {id_type}, n_bytes bigint, kept binary, spans array<struct<start:bigint,stop:bigint>>")
    )
