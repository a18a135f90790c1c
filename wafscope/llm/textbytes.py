"""Arrow string columns as numpy byte arrays, and hashes of their n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MIX = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 19
# First code points of Thai and Lao, Burmese, Khmer, Japanese syllables, and Chinese characters, each followed by the first one after.
UNSPACED = np.array([
    0xE00, 0xF00, 0x1000, 0x10A0, 0x1780, 0x1800, 0x3005, 0x3008, 0x3040, 0x3100, 0x31F0, 0x3200, 0x3400, 0x4DC0, 0x4E00, 0xA000,
    0xF900, 0xFB00, 0xFF66, 0xFFA0, 0x1B000, 0x1B170, 0x20000, 0x40000,
])


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows on end, and the row offsets; NULL counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def row_blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` bytes together, one row at least."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order and low bits look random."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(MIX)
    return values ^ (values >> np.uint64(29))


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of every ``length``-byte string in ``data``; a power of two."""
    hashes = mix(data.astype(np.uint64) + np.uint64(1))
    step, factor = 1, MIX
    while step < length:
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        step, factor = step * 2, factor * factor % (1 << 64)
    return hashes


def letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point of the first plane: its lower case, and 0 no word, 1 digit, 2 letter."""
    chars = [chr(i) for i in range(0x10000)]
    lower = np.array([ord(low) if len(low := c.lower()) == 1 else ord(c) for c in chars], np.uint32)
    return lower, np.array([2 if c.isalpha() else c.isalnum() for c in chars], np.uint8)


def code_points(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole rows: first row, code points of the rows on end, row offsets."""
    data, offsets = column_bytes(column)
    for first, last in row_blocks(offsets, size):
        block = data[offsets[first] : offsets[last]]
        # Texts that are not valid UTF-8 keep their length: a bad byte counts as one character.
        points = np.frombuffer(block.tobytes().decode("utf-8", "surrogateescape").encode("utf-32-le", "surrogatepass"), np.uint32)
        begins = np.concatenate([[0], np.cumsum((block & 0xC0) != 0x80)])
        if begins[-1] != len(points):
            rows = [bytes(data[a:b]).decode("utf-8", "surrogateescape") for a, b in zip(offsets[first:last], offsets[first + 1 : last + 1])]
            yield first, points, np.concatenate([[0], np.cumsum([len(r) for r in rows])])
        else:
            yield first, points, begins[offsets[first : last + 1] - offsets[first]]


def in_unspaced_script(points: np.ndarray) -> np.ndarray:
    """Which code points belong to scripts that put no spaces between words."""
    return np.searchsorted(UNSPACED, points, side="right") % 2 == 1


def find_words(
    points: np.ndarray, offsets: np.ndarray, kinds: np.ndarray, split_unspaced: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which characters belong to runs of letters and digits, where the runs start, and the row offsets among them.

    With ``split_unspaced``, each character of a script without spaces is a run of its own.
    """
    inside = (kinds[np.minimum(points, 0xFFFF)] > 0) | (points > 0xFFFF)
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    if split_unspaced:
        alone = in_unspaced_script(points)
        opens |= inside & alone
        opens[1:] |= inside[1:] & alone[:-1]
    first = offsets[:-1][offsets[:-1] < len(points)]
    opens[first] = inside[first]
    starts = np.flatnonzero(opens)
    return inside, starts, np.searchsorted(starts, offsets)


def word_hashes(points: np.ndarray, inside: np.ndarray, starts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Hash of every word in lower case; ``inside`` and ``starts`` as ``find_words`` returns them."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    begin = np.zeros(len(points), np.int64)
    begin[starts] = starts
    place = (np.arange(len(points)) - np.maximum.accumulate(begin)).astype(np.uint64)
    folded = np.where(points > 0xFFFF, points, lower[np.minimum(points, 0xFFFF)]).astype(np.uint64)
    values = mix(folded + (place << np.uint64(21)) + np.uint64(1))
    values[~inside] = 0
    return mix(np.add.reduceat(values, starts))


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a row, and the row offsets.

    A row with fewer words has one shingle, all its words; one with none has none.
    """
    counts = np.diff(offsets)
    made = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(made)])
    begins = np.arange(bounds[-1]) + np.repeat(offsets[:-1] - bounds[:-1], made)
    lengths = np.repeat(np.minimum(counts, size), made)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    hashes = np.zeros(len(begins), np.uint64)
    for i in range(size):
        hashes = hashes * np.uint64(MIX) + np.where(i < lengths, padded[begins + i], np.uint64(i + 1))
    return mix(hashes), bounds
