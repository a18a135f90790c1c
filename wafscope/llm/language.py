"""Language of a text by sparse multinomial logistic regression.

Texts become TF-IDF weights of their character n-grams: runs of one to three
letters in lower case, with word ends marked, hashed to a fixed number of
features.  The weights are trained one text at a time by
follow-the-regularised-leader with elastic-net penalties, which leaves most of
them at exactly zero.  A temperature fitted to texts kept back from training
turns the model's odds into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafscope.llm.textbytes import code_points, letter_tables, mix

FEATURE_BITS = 15
EPOCHS = 3
RATE, L1, L2 = 0.5, 0.02, 0.001
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float


def letter_grams(column: pa.Array, tables: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-grams of each row, ascending, and how often each occurs; none without a letter."""
    lower, kinds = tables
    shift = np.uint64(64 - FEATURE_BITS)
    for _, points, offsets in code_points(column):
        capped = np.minimum(points, 0xFFFF)
        letters = (kinds[capped] == 2) | ((points > 0xFFFF) & np.isin(points, [p for p in np.unique(points[points > 0xFFFF]) if chr(p).isalpha()]))
        wide = np.where(letters, np.where(points > 0xFFFF, points, lower[capped]), 32).astype(np.uint64)
        after = np.concatenate([wide, np.full(2, 32, np.uint64)])
        pairs = wide | (after[1:-1] << np.uint64(21))
        grams = [wide, pairs + np.uint64(1 << 63), pairs | (after[2:] << np.uint64(42))]
        codes = [(mix(gram) >> shift).astype(np.int64) for gram in grams]
        lettered = np.concatenate([[0], np.cumsum(letters)])
        for first, last in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if lettered[first] == lettered[last]:
                yield np.zeros(0, np.int64), np.zeros(0, np.int64)
                continue
            # A run of two or three characters ends before the row does.
            runs = [code[first : max(last - size, first)] for size, code in enumerate(codes)]
            counts = np.bincount(np.concatenate(runs), minlength=1 << FEATURE_BITS)
            found = np.flatnonzero(counts)
            yield found, counts[found]


def weigh(grams: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    values = np.log1p(counts) * rarity[grams]
    return values / max(np.linalg.norm(values), 1e-9)


def probabilities(odds: np.ndarray) -> np.ndarray:
    powers = np.exp(odds - odds.max(axis=0))
    return powers / powers.sum(axis=0)


def follow_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int) -> np.ndarray:
    """Weights (classes, features) after a few passes of FTRL-proximal updates."""
    sums, squares = np.zeros((2, 1 << FEATURE_BITS, classes))

    def current(at: np.ndarray) -> np.ndarray:
        pull = np.sign(sums[at]) * L1 - sums[at]
        return np.where(np.abs(sums[at]) > L1, pull / ((1 + np.sqrt(squares[at])) / RATE + L2), 0.0)

    draw = np.random.default_rng(2)
    for _ in range(EPOCHS):
        for i in draw.permutation(len(rows)):
            at, values = rows[i]
            weights = current(at)
            missed = probabilities(values @ weights)
            missed[labels[i]] -= 1
            gradient = values[:, None] * missed
            grown = squares[at] + gradient**2
            sums[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / RATE * weights
            squares[at] = grown
    return current(np.arange(1 << FEATURE_BITS)).T


def best_temperature(odds: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the odds under which the labels are likeliest."""
    tried = np.geomspace(0.02, 20, 200)
    losses = [-np.mean(np.log(probabilities(odds / t)[labels, np.arange(len(labels))] + 1e-12)) for t in tried]
    return float(tried[int(np.argmin(losses))])


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many rows of ``texts`` (``text``) each n-gram occurs, and the number of rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, counts, rows = letter_tables(), np.zeros((1 << FEATURE_BITS) + 1, np.int64), 0
        for batch in batches:
            rows += len(batch)
            for found, _ in letter_grams(batch["text"], tables):
                counts[found] += 1
        counts[-1] = rows
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["gram", "texts"])

    totals = texts.mapInArrow(count, "gram bigint, texts bigint").groupBy("gram").agg(F.sum("texts").alias("texts"))
    counts = np.zeros((1 << FEATURE_BITS) + 1, np.int64)
    for row in totals.collect():
        counts[row["gram"]] = row["texts"]
    return counts[:-1], int(counts[-1])


def train(corpus: DataFrame, sample: DataFrame, text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Fit the model: n-gram frequencies from ``corpus``, weights from ``sample``.

    ``sample`` must be small enough for one task.  Rows with a NULL label or
    without a letter are left out.  Without any row the model knows no language.
    """
    frequencies, total = document_frequencies(corpus.select(F.col(text_col).cast("string").alias("text")))
    rarity = np.log((1 + total) / (1 + frequencies)) + 1
    labelled = sample.where(F.col(label_col).isNotNull()).select(
        F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("string").alias("label")
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = letter_tables()
        for batch in batches:
            grams = list(letter_grams(batch["text"], tables))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["label"], pa.array([g.astype(np.uint16).tobytes() for g, _ in grams], pa.binary()),
                    pa.array([c.astype(np.uint32).tobytes() for _, c in grams], pa.binary()),
                ],
                ["label", "grams", "counts"],
            )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted(
            row for b in batches for row in zip(*(b[c].to_pylist() for c in ("label", "grams", "counts"))) if row[1]
        )
        languages = sorted({row[0] for row in found})
        if not found:
            return
        rows = []
        for _, grams, counts in found:
            at = np.frombuffer(grams, np.uint16).astype(np.int64)
            rows.append((at, weigh(at, np.frombuffer(counts, np.uint32), rarity)))
        labels = np.array([languages.index(row[0]) for row in found])
        kept_back = np.random.default_rng(3).permutation(len(rows)) % 5 == 0
        fitted = np.flatnonzero(~kept_back) if len(rows) > 5 else np.arange(len(rows))
        weights = follow_leader([rows[i] for i in fitted], labels[fitted], len(languages))
        odds = np.array([weights[:, at] @ values for at, values in rows]).T
        yield pa.RecordBatch.from_pylist([{
            "languages": languages, "weights": weights.astype(np.float32).tobytes(),
            "temperature": best_temperature(odds[:, kept_back], labels[kept_back]) if kept_back.any() else 1.0,
        }])

    fitted = (
        labelled.mapInArrow(extract, "label string, grams binary, counts binary").repartition(1)
        .mapInArrow(fit, "languages array<string>, weights binary, temperature double").first()
    )
    if fitted is None:
        return LanguageModel([], rarity, np.zeros((0, 1 << FEATURE_BITS), np.float32), 1.0)
    weights = np.frombuffer(fitted["weights"], np.float32).reshape(len(fitted["languages"]), -1)
    return LanguageModel(fitted["languages"], rarity, weights, fitted["temperature"])


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a last column ``language``: a struct of ``name`` and ``score``, 0 to 1.

    A text that is NULL or has no letter, and any text if the model knows no
    language, gets ``und`` with score 0.  A column of that name is replaced.
    """
    spread = docs.sparkSession.sparkContext.broadcast(vars(model))  # plain values, which any worker can read

    @F.arrow_udf("name string, score double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables, fitted = letter_tables(), LanguageModel(**spread.value)
        for column in texts:
            names, scores = [], []
            for grams, counts in letter_grams(column, tables):
                if len(grams) and fitted.languages:
                    odds = fitted.weights[:, grams] @ weigh(grams, counts, fitted.rarity)
                    chances = probabilities(odds / fitted.temperature)
                    names.append(fitted.languages[int(np.argmax(chances))])
                    scores.append(float(chances.max()))
                else:
                    names.append(UNKNOWN)
                    scores.append(0.0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["name", "score"])

    return docs.drop("language").withColumn("language", predict(F.col(text_col).cast("string")))
