"""Score text quality with a support vector machine over naive Bayes features.

Which byte trigrams a text contains is scaled by the log-count ratio of the trigrams in good and
poor texts; a linear hinge-loss model on these features is fitted by dual coordinate descent. A logistic
curve fitted on texts that the model has not seen turns its margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tabfit.llm.texts import is_held_out, keyed_texts, read_table, text_blocks, trigrams

BITS = 13


@dataclass(frozen=True)
class QualityModel:
    """Weight of each trigram bucket, and the line from margin to log-odds."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def _indicators(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """(first row, end row, which buckets occur) of runs of texts."""
    for first, end, raw, ends in text_blocks(column, rows=512):
        text_of, bucket = trigrams(raw, ends, BITS)
        present = np.zeros((end - first) << BITS, bool)
        present[(text_of << BITS) + bucket] = True
        yield first, end, present.reshape(end - first, 1 << BITS)


def log_count_ratio(present: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Log ratio of each feature's smoothed share among good and among poor texts."""
    p, q = 1.0 + present[good].sum(axis=0), 1.0 + present[~good].sum(axis=0)
    return np.log((p / p.sum()) / (q / q.sum()))


def fit_hinge(present: np.ndarray, good: np.ndarray, scale: np.ndarray, cost: float, epochs: int = 12) -> tuple[np.ndarray, float]:
    """Linear hinge-loss weights of the scaled features by dual coordinate descent.

    The loss of either class weighs the same in total. Features are divided by each text's norm, so that long texts count no
    more than short ones.
    """
    rows = [np.flatnonzero(x) for x in present]
    norms = [np.sqrt((scale[r] ** 2).sum() + 1.0) for r in rows]
    sign = np.where(good, 1.0, -1.0)
    limit = np.where(good, cost * len(good) / (2 * max(good.sum(), 1)), cost * len(good) / (2 * max((~good).sum(), 1)))
    dual, weights, bias = np.zeros(len(good)), np.zeros(present.shape[1]), 0.0
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(good)):
            values = scale[rows[i]] / norms[i]
            gradient = sign[i] * (weights[rows[i]] @ values + bias / norms[i]) - 1
            new = min(max(dual[i] - gradient, 0.0), limit[i])  # each scaled text has norm 1
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[rows[i]] += step * values
                bias += step / norms[i]
                dual[i] = new
    return weights, bias


def _margins(present: np.ndarray, scale: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    mask = present.astype(np.float32)
    norms = np.sqrt(mask @ (scale**2).astype(np.float32) + 1.0)
    return (mask @ (scale * weights).astype(np.float32) + bias) / norms


def fit_logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log-odds of ``good`` on ``margins`` by Newton steps, with smoothed targets."""
    n_good, n_poor = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_poor + 2))
    slope, offset = 1.0, 0.0
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        w, error = p * (1 - p) + 1e-9, target - p
        a, b, c = (w * margins**2).sum() + 1e-3, (w * margins).sum(), w.sum() + 1e-3
        g, h = (error * margins).sum(), error.sum()
        slope, offset = slope + (c * g - b * h) / (a * c - b * b), offset + (a * h - b * g) / (a * c - b * b)
    return float(slope), float(offset)


def fit_quality_model(documents: DataFrame, labels: DataFrame, sample: int = 12_000, cost: float = 1.0) -> QualityModel:
    """Learn from at most ``sample`` of the documents that ``labels`` (doc_id, quality 0 or 1) covers.

    The sample is drawn by a hash of the id, so its size bounds what is sent to the join and to the driver
    (one kilobyte a document). Rows without a label are left out. With labels of one kind only, every
    text gets that class.
    """
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")).where("doc_id is not null and quality in (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, present in _indicators(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array([x.tobytes() for x in np.packbits(present, axis=1)], pa.binary()), batch.column(2)[first:end]], ["doc_id", "present", "quality"])

    rows = (keyed_texts(documents).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")
            .mapInArrow(features, "doc_id long, present binary, quality int").toArrow().sort_by("doc_id"))
    good = rows["quality"].to_numpy() == 1
    if good.all() or not good.any():
        return QualityModel(np.zeros((2, 1 << BITS)), 0.0, 0.0, 10.0 if len(good) and good.all() else -10.0 if len(good) else 0.0)
    present = np.unpackbits(np.frombuffer(b"".join(rows["present"].to_pylist()), np.uint8)).reshape(len(good), 1 << BITS).astype(bool)
    seen = np.arange(len(good)) % 5 != 0
    if good[seen].all() or not good[seen].any() or seen.all():
        seen[:] = True
    scale = log_count_ratio(present[seen], good[seen])
    weights, bias = fit_hinge(present[seen], good[seen], scale, cost)
    rest = ~seen if not seen.all() else seen
    slope, offset = fit_logistic(_margins(present[rest], scale, weights, bias), good[rest])
    return QualityModel(np.stack([scale, weights]), bias, slope, offset)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is good, of every document.

    A null or empty text has no trigram and gets the score of the model's bias alone.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale, weights = model.weights
        for batch in batches:
            for first, end, present in _indicators(batch.column(1)):
                odds = model.slope * _margins(present, scale, weights, model.bias).astype(float) + model.offset
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))], ["doc_id", "score"])

    return keyed_texts(documents).mapInArrow(score, "doc_id long, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents outside the held-out fifth."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_quality_model(documents, read_table(spark, tables_dir, "labels").where(~is_held_out()))
    scored = score_quality(documents, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
