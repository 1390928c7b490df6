"""Quality classifier: a linear support vector machine on naive-Bayes-scaled n-gram indicators.

Each text becomes the set of its word-shape n-grams (``Abc%%%`` and ``Xyz%``
share the shape ``Aa%``; a word equal to the one before it is marked), hashed
into a fixed number of buckets. Shapes carry over between languages, so a
language without labels is scored too. Every indicator is scaled by the log
ratio of its class frequencies over all labelled training rows, and a
hinge-loss model is fitted to the scaled indicators by dual coordinate descent
(Wang and Manning, 2012; Hsieh et al., 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.staging import stage
from ledgerlift.llm.words import NOT_SPACE, hash_spans, mix, ngram_hashes, text_bytes, word_spans

BUCKETS = 1 << 18
MAX_ORDER = 3
#: Rows at most that the dual coordinate descent reads; the class ratios use every labelled row.
MAX_FIT_ROWS = 20_000


def _shape_classes() -> np.ndarray:
    """Class of each byte: lower case and non-ASCII 'a', upper case 'A', digit '0', others themselves."""
    kinds = np.arange(256, dtype=np.uint8)
    for b in range(256):
        if b >= 0x80 or chr(b).islower():
            kinds[b] = ord("a")
        elif chr(b).isupper():
            kinds[b] = ord("A")
        elif chr(b).isdigit():
            kinds[b] = ord("0")
    return kinds


_CLASSES = _shape_classes()


def shape_ngrams(text: str | None, max_order: int = MAX_ORDER, buckets: int = BUCKETS) -> np.ndarray:
    """Sorted distinct buckets of the word-shape n-grams of a whole text, for n = 1 to ``max_order``."""
    data = text_bytes(text)
    starts, ends = word_spans(data, NOT_SPACE)
    if not len(starts):
        return np.zeros(0, dtype=np.int32)
    words = hash_spans(data, starts, ends)
    classes = _CLASSES[data]
    changed = np.ones(len(data), dtype=bool)  # runs of one class count as one character
    changed[1:] = (classes[1:] != classes[:-1]) | ~NOT_SPACE[data[1:]]
    short = classes[changed]
    shapes = hash_spans(short, *word_spans(short, NOT_SPACE))
    shapes[1:][words[1:] == words[:-1]] ^= np.uint64(0x5851F42D4C957F2D)
    grams = [mix(shapes + np.uint64(1))] + [ngram_hashes(shapes, n) for n in range(2, max_order + 1)]
    seen = np.concatenate([g % np.uint64(buckets) for g in grams])
    return np.unique(seen).astype(np.int32)


def gram_table(docs: DataFrame, max_order: int = MAX_ORDER, buckets: int = BUCKETS) -> DataFrame:
    """``(doc_id, grams array<int>)`` for every row of ``docs``; empty and NULL texts have no n-grams."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shape_ngrams(t.as_py(), max_order, buckets) for t in batch.column(1)]
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            values = np.concatenate([*sets, np.zeros(0, dtype=np.int32)])
            grams = pa.ListArray.from_arrays(pa.array(ends), pa.array(values, type=pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), grams], names=["doc_id", "grams"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")).mapInArrow(
        extract, "doc_id long, grams array<int>"
    )


def descend(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float, epochs: int, seed: int) -> np.ndarray:
    """Weights of the hinge-loss model over ``scale``-d indicators, by dual coordinate descent.

    The last weight is the bias. ``labels`` are +1 or -1. A row's ``cost`` is
    weighted so that both classes count alike.
    """
    weights = np.zeros(len(scale) + 1)
    share = {s: len(labels) / (2 * max(1, int((labels == s).sum()))) for s in (1, -1)}
    upper = np.array([cost * share[int(y)] for y in labels])
    values = [np.append(scale[r], 1.0) for r in rows]
    places = [np.append(r, len(scale)) for r in rows]
    norms = np.array([v @ v for v in values])
    alpha = np.zeros(len(rows))
    order = np.random.Generator(np.random.PCG64(seed))
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(rows)):
            gradient = labels[i] * (weights[places[i]] @ values[i]) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), upper[i])
            step = new - alpha[i]
            if step:
                weights[places[i]] += step * labels[i] * values[i]
                alpha[i] = new
                moved = max(moved, abs(step) * norms[i])
        if moved < 1e-2:
            break
    return weights


def calibrate(margins: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margin to probability (Platt's method)."""
    up, down = positive.sum(), (~positive).sum()
    target = np.where(positive, (up + 1) / (up + 2), 1 / (down + 2))
    slope, shift = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
        w = p * (1 - p) + 1e-9
        system = np.array([[(w * margins**2).sum(), (w * margins).sum()], [(w * margins).sum(), w.sum()]]) + 1e-3 * np.eye(2)
        gradient = np.array([((target - p) * margins).sum() - 1e-3 * slope, (target - p).sum()])
        step = np.linalg.solve(system, gradient)
        slope, shift = slope + step[0], shift + step[1]
        if abs(step).max() < 1e-6:
            break
    return float(slope), float(shift)


@dataclass
class QualityModel:
    """``weights`` by bucket with the bias last, and the calibration of the margin."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def fit_quality(
    labelled: DataFrame,
    buckets: int = BUCKETS,
    max_fit_rows: int = MAX_FIT_ROWS,
    smoothing: float = 1.0,
    cost: float = 0.1,
    epochs: int = 20,
    seed: int = 3,
) -> QualityModel:
    """Fit the model to ``labelled(doc_id, grams, label)``; rows with a NULL label are left out.

    Class counts of the n-grams come from every row. The descent reads at most
    ``max_fit_rows`` rows, chosen by a hash of ``doc_id``; a fifth of them only
    calibrates the margin. Without rows of both classes the model gives every
    text the share of label 1 (0.5 when there is no label at all).
    """
    labelled = labelled.where(F.col("label").isNotNull())
    totals = labelled.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("label")).first()
    up, down = int(totals[0]), int(totals[1] - totals[0])
    if not up or not down:
        share = (up + 0.5) / (up + down + 1)
        return QualityModel(np.zeros(buckets + 1), 0.0, float(np.log(share / (1 - share))))
    counts = (
        labelled.select(F.explode("grams").alias("gram"), "label")
        .groupBy("gram")
        .agg(F.sum("label").alias("up"), F.count("label").alias("n"))
        .toPandas()
    )
    scale = np.zeros(buckets)
    ups, downs = counts["up"].to_numpy(float), (counts["n"] - counts["up"]).to_numpy(float)
    scale[counts["gram"].to_numpy()] = np.log((ups + smoothing) / (up + 2 * smoothing)) - np.log((downs + smoothing) / (down + 2 * smoothing))
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").select("grams", "label").limit(max_fit_rows).toArrow()
    rows = [np.asarray(g.values, dtype=np.int64) for g in sample.column("grams")]
    labels = np.where(sample.column("label").to_numpy() > 0, 1, -1)
    held = np.arange(len(rows)) % 5 == 4
    if len(set(labels[held])) < 2 or len(set(labels[~held])) < 2:
        held[:] = False
    fitted = np.flatnonzero(~held)
    weights = descend([rows[i] for i in fitted], labels[fitted], scale, cost, epochs, seed)
    weights[:-1] *= scale
    checked = np.flatnonzero(held) if held.any() else fitted
    margins = np.array([weights[rows[i]].sum() + weights[-1] for i in checked])
    return QualityModel(weights, *calibrate(margins, labels[checked] > 0))


def score_quality(grams: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` with the probability of label 1 for every row of ``grams``."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sums = np.concatenate([[0.0], np.cumsum(model.weights[lists.values.to_numpy()])])
            ends = lists.offsets.to_numpy()
            scores = model.probability(sums[ends[1:]] - sums[ends[:-1]] + model.weights[-1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return grams.mapInArrow(predict, "doc_id long, score double")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score)`` of every row of ``docs``, learned from ``labels(doc_id, label)``.

    Only the text enters a score. Empty and NULL texts get the score of a text
    without any n-gram; equal texts get equal scores; a repeated row is scored
    as often as it occurs.
    """
    grams = stage(gram_table(docs), "quality_grams")
    model = fit_quality(grams.join(labels.select("doc_id", F.col("label").cast("int").alias("label")), "doc_id"))
    return score_quality(grams, model)
