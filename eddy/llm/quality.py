"""Quality scores of texts from Naive Bayes support vectors.

A text is the set of its n-grams: three bytes in a row, and how a word repeats
the eight words before it. Each indicator is scaled by the log ratio of its
counts in good and bad texts, and a linear hinge-loss model is fitted to the
scaled indicators by dual coordinate descent. A logistic curve, fitted to texts
the model has not seen, turns margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.storage import bound_batches
from eddy.llm.words import blocks, text_buffer, words
from eddy.sources.tables import load

BITS = 15
BATCH_TEXTS = 128
LOOK_BACK = 8


def indicators(texts: pa.Array) -> np.ndarray:
    """Which hashed n-grams occur in each text: one row of ``2**BITS + 2**LOOK_BACK``
    booleans per text. Null and empty texts have none."""
    data, offsets = text_buffer(texts)
    size = 1 << BITS
    found = np.zeros((len(texts), size + (1 << LOOK_BACK)), bool)
    if len(data) >= 3:
        b = data.astype(np.uint32)
        code = (b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA77) ^ b[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - BITS)
        row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
        inside = row[:-2] == row[2:]
        found[row[:-2][inside], code[inside]] = True
    hashes, _, _, first = words(data, offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    repeats = np.zeros(len(hashes), np.int64)
    for back in range(1, LOOK_BACK + 1):
        same = (hashes[back:] == hashes[:-back]) & (row[back:] == row[:-back])
        repeats[back:] += same << (back - 1)
    found[row, size + repeats] = True
    return found


@dataclass
class Model:
    """``weights`` has the bias last; ``scale`` and ``shift`` belong to the logistic curve."""

    weights: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def margins(self, found: np.ndarray) -> np.ndarray:
        length = np.sqrt(np.maximum(found.sum(1), 1))
        return found.astype(np.float32) @ self.weights[:-1] / length + self.weights[-1]

    def margins_of(self, rows: list[np.ndarray]) -> np.ndarray:
        """The same for texts given as the places of their n-grams."""
        return np.array([self.weights[r].sum() / np.sqrt(max(len(r), 1)) + self.weights[-1] for r in rows])

    def scores(self, found: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.margins(found) + self.shift, -500, 500)))


def fit_margins(rows: list[np.ndarray], width: int, good: np.ndarray, cost: float, epochs: int, seed: int = 0) -> Model:
    """Scale by log-count ratios, then solve the dual of the hinge-loss problem
    one text at a time; texts of the rarer class cost more."""
    counts = [1.0 + sum(np.bincount(rows[i], minlength=width) for i in np.flatnonzero(good == side)) for side in (True, False)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    values = [np.append(ratio[r] / np.sqrt(max(len(r), 1)), 1.0) for r in rows]
    rows = [np.append(r, width) for r in rows]
    norms = [v @ v for v in values]
    sign = np.where(good, 1.0, -1.0)
    limit = cost * len(good) / (2 * np.where(good, max(good.sum(), 1), max((~good).sum(), 1)))
    w, alpha, rng = np.zeros(width + 1), np.zeros(len(good)), np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(good)):
            step = (1 - sign[i] * (w[rows[i]] @ values[i])) / norms[i]
            new = min(max(alpha[i] + step, 0.0), limit[i])
            if new != alpha[i]:
                w[rows[i]] += (new - alpha[i]) * sign[i] * values[i]
                alpha[i] = new
    w[:-1] *= ratio
    return Model(w.astype(np.float32))


def _logistic(margins: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Newton's method for P(good) = 1 / (1 + exp(-(a m + b))), with smoothed targets."""
    target = np.where(good, 1 - 1 / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, ab = np.stack([margins, np.ones_like(margins)], 1).astype(float), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ ab, -30, 30)))
        gradient = x.T @ (weight * (target - p)) - 1e-3 * ab
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        ab += np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return float(ab[0]), float(ab[1])


def fit(rows: list[np.ndarray], width: int, good: np.ndarray, good_share: float, cost: float = 1.0, epochs: int = 15) -> Model:
    """Train on three quarters of the texts and calibrate on the last one, where
    good texts count as the share they have among all labelled ones."""
    if good.all() or not good.any():
        return Model(np.zeros(width + 1, np.float32), 0.0, 4.0 if good.any() else -4.0)
    held = np.zeros(len(good), bool)
    for side in (True, False):
        held[np.flatnonzero(good == side)[3::4]] = True
    model = fit_margins([rows[i] for i in np.flatnonzero(~held)], width, good[~held], cost, epochs)
    tested = held if good[held].any() and not good[held].all() else ~held
    own = good[tested]
    weight = np.where(own, good_share / own.mean(), (1 - good_share) / (1 - own.mean()))
    model.scale, model.shift = _logistic(model.margins_of([rows[i] for i in np.flatnonzero(tested)]), own, weight)
    return model


def _small(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, text):
        for start in range(0, len(batch), BATCH_TEXTS):
            yield batch.slice(start, BATCH_TEXTS)


def train(labelled: DataFrame, per_class: int = 2000) -> Model:
    """Fit to at most ``per_class`` good and as many bad texts of ``labelled``
    (``doc_id``, ``text``, ``good``), chosen by a hash of their id. Rows without
    a label are ignored; without any, every text scores one half."""
    labelled = bound_batches(labelled).where("good is not null")
    share = labelled.agg(F.avg(F.col("good").cast("int"))).first()[0]
    width = (1 << BITS) + (1 << LOOK_BACK)
    if share is None:
        return Model(np.zeros(width + 1, np.float32))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            rows = [r.tobytes() for r in np.packbits(indicators(batch.column(1)), axis=1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["good", "bits"])

    rows = []
    for side in (True, False):
        own = labelled.where(F.col("good") == side)
        chosen = own.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        texts = own.join(F.broadcast(chosen), "doc_id", "left_semi")
        rows += texts.select("good", "text").mapInArrow(pack, "good boolean, bits binary").collect()
    places = [np.flatnonzero(np.unpackbits(np.frombuffer(r.bits, np.uint8), count=width)).astype(np.int32) for r in rows]
    return fit(places, width, np.array([r.good for r in rows]), share)


def with_scores(docs: DataFrame, model: Model, output: str = "score", text: str = "text") -> DataFrame:
    """Add the probability that a text is good. Null and empty texts get the
    score of a text without n-grams; all columns are kept but one named ``output``."""
    docs = bound_batches(docs).drop(output)
    own = docs.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches, f"c{own}"):
            values = model.scores(indicators(batch.column(own))).astype(float)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], [*names, output])

    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    fields = ", ".join(f"{n} {kind}" for n, kind in plain.dtypes)
    return plain.mapInArrow(score, f"{fields}, {output} double").toDF(*docs.columns, output)


def held_out(doc_id: str = "doc_id"):
    """One document in five is never learnt from. One without an id is not of these;
    it has no label to learn from either."""
    return (F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5).eqNullSafe(0)


def quality_model(docs: DataFrame, labels: DataFrame) -> Model:
    """Model of ``labels.quality`` from the documents that are not held out."""
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    return train(docs.select("doc_id", "text").where(~held_out()).join(marks, "doc_id"))


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document; ``predicted`` is 1 from ``threshold`` on."""
    docs = load(spark, data_dir, "documents", "doc_id", "text")
    model = quality_model(docs, load(spark, data_dir, "labels", "doc_id", "quality"))
    return with_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
