"""Quality classifier: naive Bayes features in a linear support vector machine.

A text is the set of its n-grams: one and two words, and one to three word
shapes (case, closing signs, whether a word repeats). Each n-gram present
counts with the log ratio of its frequency in good and in bad texts. On these
features dual coordinate descent fits a linear model with hinge loss, and a
logistic curve over held-back rows turns its margin into a score.

Features are hashed into ``FEATURES`` places, so the model has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rivulet.llm.words import WHITE_SPACE, hash_words, in_parts, mix, release_memory, shingles, utf8

FEATURES = 1 << 20
#: Text whose features a task holds at once; they take some forty times as much memory.
PART_BYTES = 1 << 19

#: Kinds of bytes in word shapes: lower case, upper case, digit and non-ASCII; each other sign is its own kind.
_KIND = np.arange(256, dtype=np.uint64)
for kind, (low, high) in enumerate(((0x61, 0x7B), (0x41, 0x5B), (0x30, 0x3A), (0x80, 0x100))):
    _KIND[low:high] = kind


def _ngrams(values: np.ndarray, offsets: np.ndarray, width: int, salt: int) -> tuple[np.ndarray, np.ndarray]:
    grams, ends = shingles(values, offsets, width)
    return mix(grams + np.uint64(salt)) % np.uint64(FEATURES), np.repeat(np.arange(len(offsets) - 1), np.diff(ends))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text, one text after the other, and their offsets."""
    words = hash_words(texts, WHITE_SPACE)
    data = utf8(texts)[0]
    shape = np.zeros(len(words.hashes), np.uint64)
    last = words.ends - 1
    for at in (words.begins, np.minimum(words.begins + 1, last), np.maximum(last - 1, words.begins), last):
        shape = shape * np.uint64(256) + _KIND[data[at]]
    for back in (1, 2):
        same = np.zeros(len(shape), np.uint64)
        same[back:] = words.hashes[back:] == words.hashes[:-back]
        shape = shape * np.uint64(2) + same
    parts = [_ngrams(values, words.offsets, width, 16 * i + width)
             for i, (values, most) in enumerate(((words.hashes, 2), (shape, 3))) for width in range(1, most + 1)]
    keys = np.concatenate([text.astype(np.int64) * FEATURES + grams.astype(np.int64) for grams, text in parts])
    keys = np.unique(keys)
    return keys % FEATURES, np.searchsorted(keys, np.arange(len(texts) + 1) * FEATURES)


def descend(rows: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, cost: np.ndarray, size: int,
            rounds: int = 20, seed: int = 1) -> np.ndarray:
    """Weights of a linear SVM with hinge loss, by dual coordinate descent.

    Row ``i`` has ``values[i]`` at the places ``rows[i]``; labels are 1 or -1 and
    ``cost`` bounds each row's dual variable.
    """
    weights, alpha = np.zeros(size), np.zeros(len(rows))
    norms = np.array([v @ v for v in values])
    random = np.random.default_rng(seed)
    for _ in range(rounds):
        moved = 0.0
        for i in random.permutation(len(rows)):
            if not norms[i]:
                continue
            at, x, y = rows[i], values[i], labels[i]
            new = min(max(alpha[i] - (y * (weights[at] @ x) - 1) / norms[i], 0.0), cost[i])
            if new != alpha[i]:
                moved = max(moved, abs(new - alpha[i]))
                weights[at] += (new - alpha[i]) * y * x
                alpha[i] = new
        if moved < 1e-3:
            break
    return weights


def _logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits 0/1 ``labels``, with smoothed targets."""
    good = labels.sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    x, beta = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (beta - [1, 0]))
        beta = beta - np.clip(step, -2, 2)
    return max(float(beta[0]), 0.0), float(beta[1])


class QualityModel:
    """Feature weights with the logistic curve over their margins."""

    def __init__(self, weights: np.ndarray, slope: float, offset: float) -> None:
        self.weights, self.slope, self.offset = weights, slope, offset

    def margins(self, found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(self.weights[found])])[offsets]
        return np.diff(sums) / np.sqrt(np.maximum(np.diff(offsets), 1))

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(*features(texts)) + self.offset, -30, 30)))

    @classmethod
    def fit(cls, found: list[np.ndarray], labels: np.ndarray, least: int = 3) -> QualityModel:
        """Fit from each row's distinct features, which are cut to those that count, and its label, 0 or 1."""
        good = labels == 1
        if not len(labels) or good.all() or not good.any():  # nothing to tell apart
            return cls(np.zeros(FEATURES), 0.0, 3.0 if good.any() else -3.0 if len(labels) else 0.0)
        counts = np.zeros((2, FEATURES))
        for row, side in zip(found, labels, strict=True):
            counts[int(side), row] += 1  # a row has each feature once
        shares = (counts + 1) / (np.array([[(~good).sum()], [good.sum()]]) + 2)
        ratio = np.where(counts.sum(axis=0) >= least, np.log(shares[1] / shares[0]), 0)
        sizes = [np.sqrt(max(len(row), 1)) for row in found]
        for i, row in enumerate(found):  # in place, so that whole rows leave memory one by one
            found[i] = row[ratio[row] != 0]  # the others can't move a margin
        values = [(ratio[row] / size).astype(np.float32) for row, size in zip(found, sizes, strict=True)]
        signs = np.where(good, 1.0, -1.0)
        cost = np.where(good, len(labels) / (2 * good.sum()), len(labels) / (2 * (~good).sum()))
        back = np.arange(len(labels)) % 4 == 3  # held back for the curve
        front = np.flatnonzero(~back)
        part = descend([found[i] for i in front], [values[i] for i in front], signs[front], cost[front], FEATURES)
        margins = np.array([part[f] @ v for f, v in zip(found, values, strict=True)])
        slope, offset = _logistic(margins[back], labels[back]) if back.any() else (1.0, 0.0)
        return cls(descend(found, values, signs, cost, FEATURES) * ratio, slope, offset)


def train(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
          most_rows: int = 20_000) -> QualityModel:
    """Fit on about ``most_rows`` labelled documents, picked by a hash of their id.

    Rows without a label, and labels without a document, teach nothing. With
    labels of one kind only, every text gets the same score.
    """
    labels = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    total = labels.count()
    picked = labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) * F.lit(float(total)) < float(most_rows << 30))
    rows = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
            .join(F.broadcast(picked), "id")  # at most about most_rows pairs of numbers
            .select("id", "label", "text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, "text", PART_BYTES):
            found, offsets = features(batch.column("text"))
            sets = [found[a:b].astype(np.int32).tobytes() for a, b in zip(offsets, offsets[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(sets, pa.binary())],
                                             names=["id", "label", "found"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, label = [], [], []
        for batch in batches:
            ids += batch.column("id").to_pylist()
            label += batch.column("label").to_pylist()
            found += [np.frombuffer(x, np.int32) for x in batch.column("found").to_pylist()]
        order = sorted(range(len(ids)), key=ids.__getitem__)
        found = [found[i] for i in order]
        model = QualityModel.fit(found, np.array([label[i] for i in order]))
        found.clear()
        yield pa.RecordBatch.from_pylist([{"weights": model.weights.tobytes(), "slope": model.slope, "offset": model.offset}])
        release_memory()

    # The sample has a fixed size, so one task can fit it; only the weights reach the driver.
    id_type = rows.schema["id"].dataType.simpleString()
    fitted = (rows.mapInArrow(extract, f"id {id_type}, label int, found binary").repartition(1)
              .mapInArrow(fit, "weights binary, slope double, offset double").collect())
    if not fitted:
        return QualityModel.fit([], np.zeros(0))
    return QualityModel(np.frombuffer(fitted[0].weights), fitted[0].slope, fitted[0].offset)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``quality_score`` between 0 and 1, in place of such a column.

    Null and empty texts have no features and get the score of a margin of 0.
    """
    docs = docs.drop("quality_score")
    names = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, text, PART_BYTES):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.scores(batch.column(text)))],
                                             names=[*names, "quality_score"])

    return docs.mapInArrow(score, StructType([*docs.schema, StructField("quality_score", DoubleType())]))
