"""Document fingerprints that turn edit distance into bit differences.

A random walk reads a text: at every step it looks at the current character,
and a random function of step and character, the same for all texts, decides
whether it moves on.  Two texts that are a few edits apart soon walk in step
again, so the characters that they look at differ in few steps.  The
fingerprint keeps one random bit of the character at a sample of the steps,
as many in each doubling of the length, and so fits texts of any length.

Near texts are found by bands of sampled bits, and verified by counting the
bits in which candidates differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafscope.llm.components import connected_components
from wafscope.llm.simhash import fingerprint_links
from wafscope.llm.textbytes import code_points, mix
from wafscope.session import checkpoint_dir

SAMPLES = 192
SKETCH_BITS = 64
WALK_CHARS = 16_000_000


def sampled_steps(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sampled steps below ``length``, and how many steps each one stands for."""
    steps, weights, first = [np.zeros(1, np.int64)], [np.ones(1)], 1
    while first < length:
        chosen = first + np.unique((mix(np.arange(SAMPLES, dtype=np.uint64) + np.uint64(first)) % np.uint64(first)).astype(np.int64))
        if first <= SAMPLES:
            chosen = np.arange(first, 2 * first)
        steps.append(chosen)
        weights.append(np.full(len(chosen), first / len(chosen)))
        first *= 2
    steps, weights = np.concatenate(steps), np.concatenate(weights)
    return steps[steps < length], weights[steps < length]


def walk(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Sampled bits of each text (code points): two steps for every character."""
    lengths = np.array([len(text) for text in texts], np.int64)
    order = np.argsort(-lengths, kind="stable")
    codes = np.zeros(int(2 * lengths.sum()) + 1, np.uint8)
    begins = np.cumsum(2 * lengths) - 2 * lengths
    for text, begin in zip(texts, begins.tolist()):
        codes[begin : begin + len(text)] = (mix(text.astype(np.uint64)) >> np.uint64(58)).astype(np.uint8)
    longest = int(2 * lengths.max(initial=0))
    steps, _ = sampled_steps(longest)
    bits = np.zeros((len(steps), len(texts)), np.uint8)
    at = begins[order]
    active = len(texts) - np.searchsorted(2 * lengths[order][::-1], np.arange(longest), side="right")
    symbols = np.arange(64, dtype=np.uint64)
    sample = 0
    for first in range(0, longest, 4096):
        turns = np.arange(first, min(first + 4096, longest), dtype=np.uint64)
        chance = mix((turns[:, None] << np.uint64(6)) + symbols + np.uint64(1))
        moves, marks = (chance & np.uint64(1)).astype(np.int64), (chance >> np.uint64(32) & np.uint64(1)).astype(np.uint8)
        for turn, walking in enumerate(active[first : first + 4096].tolist()):
            seen = codes[at[:walking]]
            if sample < len(steps) and steps[sample] == first + turn:
                bits[sample, :walking] = marks[turn][seen]
                sample += 1
            at[:walking] += moves[turn][seen]
    result: list[np.ndarray] = [bits[:0, 0]] * len(texts)
    counts = np.searchsorted(steps, 2 * lengths)
    for place, text in enumerate(order.tolist()):
        result[text] = bits[: counts[text], place].copy()
    return result


def to_text(bits: np.ndarray, length: int) -> str:
    return f"{length:x}:{np.packbits(bits).tobytes().hex()}"


def likeness(bits: np.ndarray, other: np.ndarray, weights: np.ndarray) -> float:
    """Estimated share of steps, from 0 to 1, in which two texts walk alike."""
    common, total = min(len(bits), len(other)), max(len(bits), len(other))
    if not common:
        return float(total == 0)
    agreed = weights[:common][bits[:common] == other[:common]].sum()
    # Half the bits of unlike texts agree by chance.
    return float(max(2 * agreed - weights[:common].sum(), 0) / weights[:total].sum())


def text_points(column: pa.Array) -> list[np.ndarray]:
    """Code points of each row."""
    return [
        points[a:b] for _, points, offsets in code_points(column) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ]


def sketches(bits: np.ndarray, length: int) -> list[int]:
    """64 sampled bits for the text's doubling of length and for the one below.

    Near texts on either side of a power of two share one of them.
    """
    found = []
    for size in (length.bit_length(), length.bit_length() - 1):
        last = int(np.searchsorted(sampled_steps(1 << size)[0], 1 << size)) if size > 0 else 0
        if last >= SKETCH_BITS:
            chosen = bits[: last][-(last // SKETCH_BITS) * SKETCH_BITS :: last // SKETCH_BITS]
            found.append(int(np.packbits(chosen).view(">i8")[0]))
    return found or [int.from_bytes(np.packbits(np.resize(np.append(bits, 1), SKETCH_BITS)).tobytes(), "big", signed=True)]


def near_text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bits: int = 3) -> DataFrame:
    """``id``, ``fingerprint`` and ``component`` (smallest id) of groups of near texts.

    Texts are linked when their sketches, 64 bits of the fingerprint, differ in
    at most ``max_bits`` bits.  NULL counts as empty; equal texts are always
    linked.  Rows with a NULL id are grouped, but give a group no name.
    """
    checkpoint_dir(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_points(batch["text"])
            bits = walk(texts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"], pa.array([to_text(b, len(t)) for b, t in zip(bits, texts)]),
                    pa.array([sketches(b, len(t)) for b, t in zip(bits, texts)], pa.list_(pa.int64())),
                ],
                ["id", "fingerprint", "sketches"],
            )

    found = source.mapInArrow(sketch, "id bigint, fingerprint string, sketches array<bigint>").checkpoint()
    single = found.select(F.explode("sketches").alias("fingerprint")).distinct()
    own = found.where(F.size("sketches") > 1).select(F.col("sketches")[0].alias("a"), F.col("sketches")[1].alias("b"))
    roots = connected_components(fingerprint_links(single, max_bits).unionAll(own))
    rooted = found.withColumn("node", F.col("sketches")[0]).join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    names = rooted.groupBy("root").agg(F.min("id").alias("component"))
    return rooted.join(names, "root").select("id", "fingerprint", "component")


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text, of its edited text, and how alike they are.

    The edited text has the last half of its characters replaced by the first
    ones of the next row in ascending order of id; the first row follows the
    last.  Rows with equal ids follow each other in the order of their texts,
    rows with a NULL id come first.  NULL texts count as empty.  The columns
    are ``id``, ``n_chars``, ``edited`` (text), ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """
    rows = docs.select(
        F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )
    # Ranges of ids with about as many rows each.  A copy of each range's first
    # row closes the range before, so every row meets the one that follows it.
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.approxQuantile("id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    cut_array = F.array(*[F.lit(int(cut)) for cut in sorted(set(cuts))]).cast("array<bigint>")
    part = F.coalesce(F.size(F.filter(cut_array, lambda cut: cut <= F.col("id"))), F.lit(0))
    placed = rows.select(
        "id", "text", F.when(F.col("id").isNull(), 0).otherwise(part).alias("part"), F.xxhash64("text").alias("text_hash")
    )
    firsts = placed.groupBy("part").agg(F.min(F.struct("id", "text_hash")).alias("first")).orderBy("part").collect()
    closing = docs.sparkSession.createDataFrame(
        [(*row["first"], firsts[i - 1]["part"]) for i, row in enumerate(firsts)], "first_id bigint, first_hash bigint, part int"
    )
    closers = placed.drop("part").join(
        F.broadcast(closing), F.col("id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash"))
    )
    columns = ["id", "text", "text_hash", "part"]
    both = placed.select(*columns, F.lit(False).alias("closes")).unionAll(closers.select(*columns, F.lit(True).alias("closes")))

    def compare(rows: list[dict]) -> pa.RecordBatch:
        """Results for all rows but the last, and for none that only closes a range."""
        texts = [row["text"] for row in rows]
        edited = [text[: len(text) - len(text) // 2] + after[: len(text) // 2] for text, after in zip(texts, texts[1:])]
        bits, edited_bits = (walk(text_points(pa.array(x, pa.string()))) for x in (texts, edited))
        weights = sampled_steps(2 * max(map(len, texts + edited)))[1]
        return pa.RecordBatch.from_pylist(
            [
                {
                    "id": row["id"], "n_chars": len(row["text"]), "edited": edited[i],
                    "fingerprint": to_text(bits[i], len(row["text"])), "edited_fingerprint": to_text(edited_bits[i], len(edited[i])),
                    "near_edited": likeness(bits[i], edited_bits[i], weights), "near_next": likeness(bits[i], bits[i + 1], weights),
                }
                for i, row in enumerate(rows[:-1]) if not row["closes"]
            ],
            schema=pa.schema([
                ("id", pa.int64()), ("n_chars", pa.int64()), ("edited", pa.string()), ("fingerprint", pa.string()),
                ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
            ]),
        )

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for row in (r for i in range(0, len(batch), 500) for r in batch.slice(i, 500).to_pylist()):
                waiting.append(row)
                size += len(row["text"])
                if size > WALK_CHARS and len(waiting) > 1:
                    yield compare(waiting)
                    waiting, size = [row], len(row["text"])
        if len(waiting) > 1:
            yield compare(waiting)

    return (
        both.repartition("part").sortWithinPartitions("part", "closes", "id", "text_hash")
        .select("id", "text", "closes")
        .mapInArrow(follow, "id bigint, n_chars bigint, edited string, fingerprint string, "
                            "edited_fingerprint string, near_edited double, near_next double")
    )
