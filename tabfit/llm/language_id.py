"""Predict the language of texts by their nearest centroid.

A text becomes a normalised TF-IDF vector of byte trigrams of its lower-cased letters. Each language
has several centroids, found by clustering the vectors of a bounded sample of its documents, because
one language holds several kinds of text. The centroid with the largest cosine gives the language; a text far
from every centroid is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from tabfit.llm.texts import is_held_out, keep_rows, read_table, text_blocks, trigrams

BITS = 12
UNDETERMINED = "und"

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, and the language of each centroid (a row of ``centroids``)."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray


def _counts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """(first row, end row, trigram counts) of runs of texts."""
    for first, end, raw, ends in text_blocks(pc.utf8_lower(column.fill_null("")), rows=512):
        text_of, bucket = trigrams(_LETTERS[raw], ends, BITS)
        size = (end - first) << BITS
        counts = np.bincount((text_of << BITS) + bucket, minlength=size).reshape(end - first, 1 << BITS)
        blank = int(np.uint32(0x202020 * 0x9E3779B1 & 0xFFFFFFFF) >> np.uint32(32 - BITS))
        counts[:, blank] = 0
        yield first, end, counts


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts, dtype=np.float32) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int, steps: int = 10, least: float = 0.08) -> np.ndarray:
    """Spherical k-means: unit centroids of unit ``vectors``, started from vectors far from each other.

    A centroid with less than the share ``least`` of the vectors is left out: a few texts with a wrong
    label would otherwise claim the language that they are written in.
    """
    centroids = vectors[:1]
    while len(centroids) < min(k, len(vectors)):
        farthest = int(np.argmin((vectors @ centroids.T).max(axis=1)))
        centroids = np.concatenate([centroids, vectors[farthest : farthest + 1]])
    for _ in range(steps):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == c].sum(axis=0) if (nearest == c).any() else centroids[c] for c in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    held = np.bincount((vectors @ centroids.T).argmax(axis=1), minlength=len(centroids))
    return centroids[held >= min(least * len(vectors), held.max())]


def fit_language_model(labelled: DataFrame, centroids: int = 4, sample: int = 1000) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``labelled``; rows without a text or language are left out.

    Document frequencies cover every row. The centroids of a language come from about ``sample`` of its different texts,
    chosen by a hash, each taken once, so neither memory nor time of the clustering grows with the table or with the
    copies of a text.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for first, end, counts in _counts(batch.column(0)):
                total += (counts > 0).sum(axis=0)
                texts += end - first
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, 1 << BITS)), pa.array(np.concatenate([[texts], total]))], ["bucket", "texts"])

    found = dict(rows.select("text").mapInArrow(frequencies, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts")).collect())
    texts = found.get(-1, 0)
    idf = np.log((1 + texts) / (1 + np.array([found.get(i, 0) for i in range(1 << BITS)]))).astype(np.float32) + np.float32(0.1)

    sizes = {row.lang: row.n for row in rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    if not sizes:
        return LanguageModel(idf, [], np.zeros((0, 1 << BITS), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 50)) < F.element_at(share, F.col("lang")) * (1 << 50)).distinct()

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, counts in _counts(batch.column(0)):
                yield pa.RecordBatch.from_arrays([batch.column(1)[first:end], pa.array([v.tobytes() for v in _vectors(counts, idf)], pa.binary())], ["lang", "vector"])

    def summarise(group: pa.Table) -> pa.Table:
        vectors = np.frombuffer(b"".join(sorted(group["vector"].to_pylist())), np.float32).reshape(-1, 1 << BITS)
        found = cluster(vectors, centroids)
        return pa.table({"lang": [group["lang"][0].as_py()] * len(found), "vector": pa.array([c.astype(np.float32).tobytes() for c in found], pa.binary())})

    learned = sorted(drawn.mapInArrow(embed, "lang string, vector binary").groupBy("lang").applyInArrow(summarise, "lang string, vector binary").collect())
    return LanguageModel(idf, [row.lang for row in learned], np.frombuffer(b"".join(bytes(row.vector) for row in learned), np.float32).reshape(-1, 1 << BITS))


def _nearest(texts: pa.Array, model: LanguageModel) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, number of the nearest centroid or -1, its cosine) of runs of texts."""
    lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
    for first, end, counts in _counts(texts):
        known = lettered[first:end] & bool(model.languages)
        cosines = _vectors(counts, model.idf) @ model.centroids.T if model.languages else np.zeros((end - first, 1))
        yield first, end, np.where(known, cosines.argmax(axis=1), -1), np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0.0).astype(float)


def keep_known_languages(documents: DataFrame, model: LanguageModel, min_cosine: float = 0.03) -> DataFrame:
    """The documents, with all their columns, that ``predict_language`` accepts; all of them if the model knows no language."""
    if not model.languages:
        return documents
    return keep_rows(documents, lambda texts: ((nearest >= 0) & (score >= min_cosine) for _, _, nearest, score in _nearest(texts, model)))


def predict_language(documents: DataFrame, model: LanguageModel, min_cosine: float = 0.03) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine to the nearest centroid, 0 to 1) and ``accepted`` of every document.

    A null text or one without a letter is ``und`` with score 0 and not accepted; so is every text if the
    model has learned no language. ``accepted`` is false as well where the cosine is below ``min_cosine``.
    Only ``doc_id`` and ``text`` are read.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, nearest, score in _nearest(batch.column(1), model):
                names = [model.languages[i] if i >= 0 else UNDETERMINED for i in nearest]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(names, pa.string()), pa.array(score), pa.array((nearest >= 0) & (score >= min_cosine))], ["doc_id", "lang_pred", "score", "accepted"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; ``held_out`` marks the rest."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_language_model(documents.where(~is_held_out()))
    return predict_language(documents, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "accepted")
