"""SimHash near-duplicates, found by exact comparison of fingerprint tiles.

A fingerprint holds, for each of 64 bits, whether over half of a text's word
shingles have that bit set in their XXH64 hash.  Texts are near-duplicates
when a chain of fingerprints that differ in at most ``max_bits`` bits joins
them.

Equal fingerprints collapse first, so copies cost nothing.  The 64 bits are cut
into ``max_bits + 3`` blocks.  Fingerprints that differ in at most ``max_bits``
bits agree on at least three of them, so only fingerprints that share three
blocks meet: for three bits that is half the fingerprint, which few unlike
texts share however many there are.  Those that meet are cut into tiles by
population count; tiles whose counts differ by more than ``max_bits`` cannot
hold a pair and are never brought together, all others are compared whole by
exclusive-or and bit counts.  Blocks that very many fingerprints share are
spread over one task per pair of tiles.  Each comparison returns a spanning
forest of its links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafscope.llm.components import connected_components
from wafscope.llm.textbytes import column_bytes, row_blocks
from wafscope.session import checkpoint_dir

HASH_SEED = 42
TILE_ROWS = 4096
SHARED_BLOCKS = 3
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def fingerprints(column: pa.Array, shingle_words: int) -> np.ndarray:
    """SimHash of every whole text; zero where a text has no word."""
    data, offsets = column_bytes(column)
    result = np.zeros(len(column), np.uint64)
    for first, last in row_blocks(offsets):
        block = LOWER[data[offsets[first] : offsets[last]]]
        rows = offsets[first : last + 1] - offsets[first]
        inside = np.zeros(len(block) + 1, bool)
        inside[:-1] = ~SPACES[block]
        breaks = np.zeros(len(block) + 1, bool)
        breaks[rows] = True
        before = np.concatenate([[False], inside[:-1]])
        starts = np.flatnonzero(inside & (~before | breaks))
        ends = np.flatnonzero(before & (~inside | breaks))
        if not len(starts):
            continue
        # The words with one space after each: a shingle is then one slice.
        lengths = ends - starts + 1
        moved = np.concatenate([[0], np.cumsum(lengths)])
        taken = np.arange(moved[-1]) + np.repeat(starts - moved[:-1], lengths)
        joined = np.append(block, np.uint8(32))[taken]
        joined[moved[1:] - 1] = 32
        text = joined.tobytes()
        words = np.searchsorted(starts, rows)
        left, right = moved[:-1], moved[1:] - 1
        counts = np.diff(words)
        counts = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
        shingle = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        begins = np.repeat(words[:-1], counts) + shingle
        stops = np.minimum(begins + shingle_words, np.repeat(words[1:], counts)) - 1
        digest = xxhash.xxh64_digest
        hashed = b"".join(
            [digest(text[s:e], HASH_SEED) for s, e in zip(left[begins].tolist(), right[stops].tolist())]
        )
        bits = np.unpackbits(np.frombuffer(hashed, np.uint8).reshape(-1, 8), axis=1)
        filled = np.flatnonzero(counts)
        at = (np.cumsum(counts) - counts)[filled]
        sums = np.add.reduceat(bits, at, axis=0, dtype=np.int64)
        majority = np.packbits(2 * sums > counts[filled, None], axis=1)
        result[first + filled] = majority.view(">u8").ravel()
    return result


def with_fingerprint(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` and ``fingerprint`` (bigint holding the 64 bits) of every row."""
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = fingerprints(batch["text"], shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints)], ["id", "fingerprint"])

    return source.mapInArrow(hash_batches, "id bigint, fingerprint bigint")


def join_links(first: np.ndarray, second: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Lower ``labels`` until both ends of every link carry the same one."""
    while True:
        differ = labels[first] != labels[second]
        first, second = first[differ], second[differ]
        if not len(first):
            return labels
        lowest = np.minimum(labels[first], labels[second])
        np.minimum.at(labels, labels[first], lowest)
        np.minimum.at(labels, labels[second], lowest)
        while not np.array_equal(above := labels[labels], labels):
            labels = above


def tile_links(values: np.ndarray, groups: np.ndarray, max_bits: int, tile: int = 512) -> np.ndarray:
    """Component label (a row number) of every fingerprint after exact comparison.

    Rows come sorted by group, then population count.  A tile is compared
    with itself and with the tiles after it that still hold its last group,
    unless their population counts are too far from its own.
    """
    rows = len(values)
    labels = np.arange(rows)
    ones = np.bitwise_count(values).astype(np.int64)
    starts = range(0, rows, tile)
    low = [ones[s : s + tile].min() for s in starts]
    high = [ones[s : s + tile].max() for s in starts]
    for i, s in enumerate(starts):
        end = min(s + tile, rows)
        for j in range(i, len(low)):
            t = j * tile
            if j > i and groups[t] != groups[end - 1]:
                break
            if low[j] - high[i] > max_bits or low[i] - high[j] > max_bits:
                continue
            apart = np.bitwise_count(values[s:end, None] ^ values[None, t : t + tile])
            a, b = np.nonzero(apart <= max_bits)
            labels = join_links(a + s, b + t, labels)
    return labels


def block_masks(max_bits: int) -> list[int]:
    """Every choice of ``SHARED_BLOCKS`` blocks of the 64 bits, as signed masks."""
    blocks = max_bits + SHARED_BLOCKS
    bits = [(1 << 64 * (i + 1) // blocks) - (1 << 64 * i // blocks) for i in range(blocks)]
    masks = [sum(chosen) for chosen in combinations(bits, SHARED_BLOCKS)]
    return [mask - (mask >> 63 << 64) for mask in masks]


def fingerprint_links(prints: DataFrame, max_bits: int = 3, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints of each near-duplicate group.

    ``prints`` has one row per distinct ``fingerprint``.  All links together
    connect exactly the fingerprints that chains of at most ``max_bits``
    differing bits connect.
    """
    parts = [
        F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("value"))
        for i, mask in enumerate(block_masks(max_bits))
    ]
    members = prints.select(
        "fingerprint", F.bit_count("fingerprint").alias("ones"), F.explode(F.array(*parts)).alias("shared")
    ).select("fingerprint", "ones", "shared.part", "shared.value")
    # Tiles of the blocks that more than one tile's worth of rows share:
    # how many tiles each population count needs, at most 65 entries a value.
    crowded = (
        members.groupBy("part", "value", "ones").count()
        .groupBy("part", "value")
        .agg(
            F.sum("count").alias("total"),
            F.map_from_entries(
                F.collect_list(F.struct("ones", F.ceil(F.col("count") / tile_rows).cast("int")))
            ).alias("tiles"),
        )
        .where(F.col("total") > tile_rows)
        .drop("total")
    )
    own = "struct(ones AS ones, cast(pmod(xxhash64(fingerprint), tiles[ones]) AS int) AS tile)"
    near = f"""flatten(transform(
        filter(map_keys(tiles), o -> abs(o - ones) <= {max_bits}),
        o -> transform(sequence(0, tiles[o] - 1), t -> struct(o AS ones, t AS tile))))"""
    keyed = members.join(crowded, ["part", "value"], "left").select(
        "fingerprint", "ones",
        F.explode(F.expr(f"""CASE WHEN tiles IS NULL THEN array(xxhash64(part, value))
            ELSE transform({near}, other -> xxhash64(part, value, least({own}, other), greatest({own}, other)))
            END""")).alias("meeting"),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare whole meetings; the last one of a batch waits for its other rows."""

        def linked(values: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
            labels = tile_links(values, groups, max_bits)
            moved = np.flatnonzero(labels != np.arange(len(labels)))
            return pa.RecordBatch.from_arrays(
                [pa.array(values[moved].view(np.int64)), pa.array(values[labels[moved]].view(np.int64))],
                ["a", "b"],
            )

        values, groups = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            values = np.concatenate([values, batch["fingerprint"].to_numpy().view(np.uint64)])
            groups = np.concatenate([groups, batch["meeting"].to_numpy()])
            whole = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
            yield linked(values[:whole], groups[:whole])
            values, groups = values[whole:], groups[whole:]
        yield linked(values, groups)

    return (
        keyed.repartition("meeting").sortWithinPartitions("meeting", "ones")
        .select("fingerprint", "meeting").mapInArrow(compare, "a bigint, b bigint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """``id``, ``fingerprint`` and ``component`` for every row of ``docs``.

    ``component`` is the smallest id among the rows that chains of near
    fingerprints reach.  A NULL, empty or blank text has fingerprint zero and
    links like any other.  Rows whose id is NULL are grouped too, but a group
    of only such rows has a NULL component.  Repeated rows are all returned.
    """
    checkpoint_dir(docs.sparkSession)
    prints = with_fingerprint(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("smallest"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(
        roots.select(F.col("node").alias("fingerprint"), "root"), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component"))
    members = rooted.join(smallest, "root").select("fingerprint", "component")
    return prints.join(members, "fingerprint").select("id", "fingerprint", "component")
