"""Toxic text by how well two zstandard dictionaries compress it.

One dictionary is trained on ordinary text.  The other holds the same text and,
before it, words typical of toxic texts.  A window of a text that the second
dictionary compresses better therefore holds such words, whatever else it says.
A window counts by the bytes it gains beyond a threshold.  That threshold, and
the mean over all windows from which a text is called toxic, are calibrated on
texts that the dictionaries in use had not seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_BYTES = 96
LEVEL = 12
ORDINARY_BYTES = 16_384
TOXIC_BYTES = 1_024
STEM_CHARS = (3, 12)
LEAST_EVIDENCE = 10.0
LEAST_SHARE = 0.05  # of the toxic texts, in the same measure
LEAST_RATIO = 3.0
ENOUGH_RATIO = 10.0  # beyond it, being rarer in ordinary texts adds no evidence
GAIN_THRESHOLDS = (0, 1, 2, 3)
CUT_SCORE = 0.7
FALSE_COST = 5  # a wrongly suspected share of ordinary texts weighs so much more than a missed one


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    threshold: int
    cut: float


def stems(words: Iterable[str]) -> set[str]:
    """The words, each with a space at its end, and the beginnings of longer words, without one."""
    found = {word + " " for word in words}
    return found | {word[:size] for word in words for size in range(STEM_CHARS[0], min(STEM_CHARS[1] + 1, len(word)))}


def typical_words(toxic: Iterable[str], ordinary: Iterable[str]) -> list[str]:
    """Words and word stems that are typical of toxic texts, strongest last.

    A stem stands for all words it begins, so inflected and compounded words
    need no entry each.  It counts once for each text that puts it between words
    not seen around it before, so copies of one text are no evidence.

    It must be several times as common as in ordinary texts, because in a large
    sample any common word differs a little.  That holds inside words too, since
    compression finds it anywhere.
    """
    counts, known, texts = (Counter(), Counter()), set(), [1, 1]
    lowered = [text.lower() for text in ordinary]
    for text in lowered:
        counts[0].update(stems(set(re.findall(r"\w+", text))))
        texts[0] += 1
    for text in toxic:
        found = re.findall(r"\w+", text.lower())
        new = {hash(around): around[1] for around in zip(["", *found], found, [*found[1:], ""])}
        counts[1].update(stems({word for key, word in new.items() if key not in known}))
        known.update(new)
        texts[1] += 1
    times_as_common = lambda stem, ordinary_texts: counts[1][stem] / texts[1] * texts[0] / (ordinary_texts + 1)
    worth = {}
    for stem, count in counts[1].items():
        ratio = times_as_common(stem, counts[0][stem])
        evidence = count * np.log(min(ratio, ENOUGH_RATIO))
        if ratio > LEAST_RATIO and evidence > max(LEAST_EVIDENCE, LEAST_SHARE * texts[1]):
            worth[stem] = evidence * len(stem)  # a longer match saves more bytes
    best: set[str] = set()
    covered: set[str] = set()
    for stem in sorted(worth, key=lambda stem: (-worth[stem], stem)):
        shorter = {stem[:size] for size in range(1, len(stem) + 1)}
        if stem in covered or shorter & best:
            continue
        if times_as_common(stem, sum(stem.strip() in text for text in lowered)) > LEAST_RATIO:
            best.add(stem)
            covered |= shorter
    return [stem.strip() for stem in sorted(best, key=lambda stem: (worth[stem], stem))]


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """Dictionary of ordinary text, and the one that also knows toxic words."""
    samples = [text.lower().encode() for text in ordinary]
    try:
        common = zstd.train_dictionary(ORDINARY_BYTES, samples).as_bytes()
    except zstd.ZstdError:  # too little text to choose from
        common = b" ".join(samples)[-ORDINARY_BYTES:]
    words = " ".join(["", *typical_words(toxic, ordinary), ""]).encode()[-TOXIC_BYTES:]
    return common, words + common


def compressor(content: bytes) -> zstd.ZstdCompressor:
    known = zstd.ZstdCompressionDict(content or b" " * 8, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=LEVEL)
    return zstd.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False)


def windows(text: str | None) -> Iterator[bytes]:
    """Pieces of the text in lower case, cut before spaces where there are any."""
    data = (text or "").lower().encode("utf-8", "replace")
    start = 0
    while start < len(data):
        stop = start + WINDOW_BYTES
        if stop < len(data):
            space = data.rfind(b" ", start + WINDOW_BYTES // 2, stop)
            stop = space if space > 0 else stop
        yield data[start:stop]
        start = stop


def window_gains(texts: Iterable[str | None], ordinary: bytes, toxic: bytes) -> Iterator[np.ndarray]:
    """For each text, the bytes that the toxic dictionary saves in each window."""
    plain, knowing = compressor(ordinary), compressor(toxic)
    for text in texts:
        yield np.array([len(plain.compress(window)) - len(knowing.compress(window)) for window in windows(text)], np.int64)


def mean_gain(gains: np.ndarray, threshold: int) -> float:
    """Mean gain beyond ``threshold``; one more window without gain steadies short texts."""
    return float(np.maximum(gains - threshold, 0).sum() / (len(gains) + 1))


def best_cut(means: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """How well the best cut parts the labels, and the cut."""
    cuts = np.unique(means[means > 0])
    if not len(cuts):
        return 0.0, 1.0
    share = lambda label: 1 - np.searchsorted(np.sort(means[labels == label]), cuts) / np.sum(labels == label)
    worth = share(1) - FALSE_COST * share(0)
    return float(worth.max()), float(cuts[worth.argmax()])


def fit_texts(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Fit dictionaries, threshold and cut to texts with labels 0 or 1."""
    split = lambda rows: ([texts[i] for i in rows if labels[i] == 1], [texts[i] for i in rows if labels[i] == 0])
    gains: dict[int, np.ndarray] = {}
    places = np.arange(len(texts))
    for half in (0, 1):  # each half is measured with dictionaries of the other
        unseen = places[places % 2 == half]
        found = window_gains([texts[i] for i in unseen], *train_dictionaries(*split(places[places % 2 != half])))
        gains.update(zip(unseen.tolist(), found))
    fits = [(*best_cut(np.array([mean_gain(gains[i], t) for i in places]), labels), t) for t in GAIN_THRESHOLDS]
    _, cut, threshold = max(fits)
    return ToxicityModel(*train_dictionaries(*split(places)), threshold, cut)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "label") -> ToxicityModel:
    """Fit the model to ``labelled``, a sample that one task can hold.

    Rows with a NULL text or label are left out.  Without rows of both labels
    every text scores 0.
    """
    rows = labelled.select(
        F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("label")
    ).where("label IN (0, 1) AND text IS NOT NULL")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted((t, y) for b in batches for t, y in zip(b["text"].to_pylist(), b["label"].to_pylist()))
        order = np.random.default_rng(0).permutation(len(found))
        labels = np.array([found[i][1] for i in order], np.int64)
        model = ToxicityModel(b"", b"", 0, 1.0)
        if len(set(labels.tolist())) == 2:
            model = fit_texts([found[i][0] for i in order], labels)
        yield pa.RecordBatch.from_pylist([vars(model)])

    fitted = rows.repartition(1).mapInArrow(fit, "ordinary binary, toxic binary, threshold bigint, cut double")
    found = fitted.first()
    return ToxicityModel(bytes(found["ordinary"]), bytes(found["toxic"]), found["threshold"], found["cut"])


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a last column ``toxicity``, 0 to 1, 0.7 or more for toxic texts.

    All windows of a text count, however long it is.  NULL and empty texts score 0.
    A column of that name in ``docs`` is replaced.
    """
    docs = docs.drop("toxicity")
    ordinary, toxic, threshold, cut = vars(model).values()

    @F.arrow_udf("double")
    def rate(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            gains = window_gains((text.as_py() for text in column), ordinary, toxic)
            means = np.array([mean_gain(found, threshold) for found in gains], np.float64)
            yield pa.array(1 - (1 - CUT_SCORE) ** (means / cut))

    return docs.withColumn("toxicity", rate(F.col(text_col).cast("string")))
