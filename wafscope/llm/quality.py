"""Text quality by a linear model on n-gram indicators scaled by Naive Bayes.

Each n-gram that occurs in a text counts once, however often it occurs.  Its
indicator is scaled by the log ratio of how common it is in good and in bad
texts, and a support vector machine with hinge loss is fitted to the scaled
indicators by dual coordinate descent.  A logistic curve, fitted to texts kept
back from the descent, turns margins into scores from 0 to 1.

The n-grams are runs of three characters and runs of three word shapes.  A
shape says how a word begins, whether it has lower-case letters, what follows
it and whether it repeats the word before, so texts in any language share them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafscope.llm.textbytes import code_points, find_words, letter_tables, mix, word_hashes

FEATURE_BITS = 16
EPOCHS = 20
PENALTY = 1.0


@dataclass
class QualityModel:
    weights: np.ndarray
    ratios: np.ndarray
    slope: float
    offset: float


def indicators(column: pa.Array, tables: tuple[np.ndarray, np.ndarray]) -> Iterator[np.ndarray]:
    """The sorted hashed n-grams that occur in each row."""
    seen = np.zeros(1 << FEATURE_BITS, bool)
    shift = np.uint64(64 - FEATURE_BITS)
    lower, kinds = tables
    for _, points, offsets in code_points(column):
        wide = points.astype(np.uint64)
        grams = np.zeros(len(points), np.int64)
        if len(points) > 2:
            grams[:-2] = mix((wide[:-2] << np.uint64(42)) ^ (wide[1:-1] << np.uint64(21)) ^ wide[2:]) >> shift
        inside, begins, words = find_words(points, offsets, kinds)
        hashes, shapes = word_hashes(points, inside, begins, lower), np.zeros(0, np.int64)
        if len(begins):
            capped = np.minimum(points, 0xFFFF)
            upper = lower[capped] != capped
            small = np.add.reduceat((kinds[capped] == 2) & ~upper, begins, dtype=np.int64) > 0
            marks = np.minimum(np.add.reduceat(~inside, begins, dtype=np.int64), 3)
            same = np.concatenate([[False], hashes[1:] == hashes[:-1]])
            shape = np.concatenate([upper[begins] + 2 * small + 4 * same + 8 * marks, [0, 0]]).astype(np.uint64)
            runs = shape[:-2] + (shape[1:-1] << np.uint64(5)) + (shape[2:] << np.uint64(10))
            shapes = (mix(runs + np.uint64(1 << 63)) >> shift).astype(np.int64)
        for row in range(len(offsets) - 1):
            seen[grams[offsets[row] : max(offsets[row + 1] - 2, offsets[row])]] = True
            seen[shapes[words[row] : max(words[row + 1] - 2, words[row])]] = True
            found = np.flatnonzero(seen)
            seen[found] = False
            yield found


def descend(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, size: int) -> np.ndarray:
    """Weights of the hinge-loss machine by dual coordinate descent."""
    weights, duals = np.zeros(size), np.zeros(len(rows))
    draw = np.random.default_rng(1)
    for _ in range(EPOCHS):
        for i in draw.permutation(len(rows)):
            row, value, sign = rows[i], values[i], signs[i]
            square = value @ value
            if square:
                gradient = sign * (weights[row] @ value) - 1
                changed = min(max(duals[i] - gradient / square, 0.0), PENALTY)
                weights[row] += (changed - duals[i]) * sign * value
                duals[i] = changed
    return weights


def logistic_fit(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the curve from margins to probabilities."""
    inputs, fit = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        odds = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        # A weak pull towards slope 1 keeps the fit finite when the classes part cleanly.
        gradient = inputs.T @ (odds - labels) + 0.01 * (fit - [1.0, 0.0])
        curve = (inputs * (odds * (1 - odds))[:, None]).T @ inputs + 0.01 * np.eye(2)
        fit = fit - np.linalg.solve(curve, gradient)
    return float(fit[0]), float(fit[1])


def fit_rows(rows: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Fit the model to n-gram indicators and labels 0 or 1."""
    size = 1 << FEATURE_BITS
    counts = np.ones((2, size))
    for row, label in zip(rows, labels):
        counts[int(label), row] += 1
    ratios = np.log(counts[1] / (np.sum(labels == 1) + 2)) - np.log(counts[0] / (np.sum(labels == 0) + 2))
    scaled = [ratios[row] / max(np.linalg.norm(ratios[row]), 1e-9) for row in rows]
    signs = np.where(labels == 1, 1.0, -1.0)
    kept_back = np.arange(len(rows)) % 5 == 0
    fitted = np.flatnonzero(~kept_back)
    weights = descend([rows[i] for i in fitted], [scaled[i] for i in fitted], signs[fitted], size)
    margins = np.array([weights[row] @ value for row, value in zip(rows, scaled)])
    slope, offset = logistic_fit(margins[kept_back], labels[kept_back])
    return QualityModel(weights.astype(np.float32), ratios.astype(np.float32), slope, offset)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "label") -> QualityModel:
    """Fit the model to ``labelled``, a sample that one task can hold.

    Rows with a NULL label are left out.  Without any row every text scores 0.5.
    """
    source = labelled.select(
        F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("label")
    ).where("label IN (0, 1)")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = letter_tables()
        for batch in batches:
            grams = [row.astype(np.uint16).tobytes() for row in indicators(batch["text"], tables)]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(grams, pa.binary())], ["label", "grams"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted((g, y) for b in batches for g, y in zip(b["grams"].to_pylist(), b["label"].to_pylist()))
        order = np.random.default_rng(0).permutation(len(found))
        rows = [np.frombuffer(found[i][0], np.uint16).astype(np.int64) for i in order]
        model = fit_rows(rows, np.array([found[i][1] for i in order]))
        yield pa.RecordBatch.from_pylist([{
            "weights": model.weights.tobytes(), "ratios": model.ratios.tobytes(),
            "slope": model.slope, "offset": model.offset,
        }])

    fitted = (
        source.mapInArrow(extract, "label int, grams binary").repartition(1)
        .mapInArrow(fit, "weights binary, ratios binary, slope double, offset double").first()
    )
    return QualityModel(
        np.frombuffer(fitted["weights"], np.float32), np.frombuffer(fitted["ratios"], np.float32),
        fitted["slope"], fitted["offset"],
    )


def score(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a last column ``quality_score``, 0 to 1, higher for better texts.

    NULL and empty texts hold no n-gram and get the score of a zero margin.  A
    column of that name in ``docs`` is replaced.
    """
    docs = docs.drop("quality_score")
    spread = docs.sparkSession.sparkContext.broadcast(vars(model))  # plain values, which any worker can read

    @F.arrow_udf("double")
    def rate(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables, fitted = letter_tables(), QualityModel(**spread.value)
        for column in texts:
            margins = np.array([
                (fitted.weights[row] @ fitted.ratios[row]) / max(np.linalg.norm(fitted.ratios[row]), 1e-9)
                for row in indicators(column, tables)
            ], np.float64)
            yield pa.array(1 / (1 + np.exp(-np.clip(fitted.slope * margins + fitted.offset, -30, 30))))

    return docs.withColumn("quality_score", rate(F.col(text_col).cast("string")))
