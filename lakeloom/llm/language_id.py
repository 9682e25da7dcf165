"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter n-grams (one to three letters,
weighted by TF-IDF and normalised).  The labelled sample of each language is
split into a few clusters, so that different kinds of text in one language
get centroids of their own.  A text takes the language of the centroid with
the largest cosine, and is rejected when even that one is farther away than
the labelled texts of similar length ever were.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 8192
UNKNOWN = "und"
# Upper bounds of the number of letters, by classes of text length.
LENGTHS = (4, 8, 16, 32, 64, 128, 256)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
    """(buckets, counts, letters) of the n-grams of a text; words are padded by one space."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), "<u4")
    letter = _letters()[codes]
    n = int(letter.sum())
    if not n:
        return np.zeros(0, "i8"), np.zeros(0), 0
    codes = np.where(letter, codes, 32)[letter | np.r_[True, letter[:-1]]].astype("u8")
    pair = codes[:-1] * 0x9E3779B1 + codes[1:]
    triple = pair[:-1] * 0x85EBCA6B + codes[2:]
    grams = np.concatenate([codes * 0xC2B2AE35, pair * 0x27D4EB2F, triple * 0x165667B1])
    counts = np.bincount(((grams & 0xFFFFFFFF) * 0x9E3779B1 >> 16 & BUCKETS - 1).astype("i8"), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used, counts[used].astype("f8"), n


@dataclass
class Model:
    """Fitted centroids: one row of ``centroids`` per entry of ``languages``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray  # smallest accepted cosine by length class

    def vector(self, used: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = np.log1p(counts) * self.idf[used]
        return weights / (np.linalg.norm(weights) or 1.0)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, cosine, rejected)."""
        used, counts, letters = ngram_counts(text)
        if not letters or not self.languages:
            return UNKNOWN, 0.0, True
        near = self.centroids[used].T @ self.vector(used, counts)
        best = int(near.argmax())
        score = float(min(1.0, near[best]))
        return self.languages[best], score, score < self.least[np.searchsorted(LENGTHS, letters)]


def labelled_sample(docs: DataFrame, per_language: int) -> DataFrame:
    """Up to ``per_language`` labelled rows (doc_id, text, lang) of each language.

    The rows with the smallest hash of their doc_id are taken, so the sample
    is the same in every run.  Ids are ranked first, without their texts; the
    chosen ids are at most ``per_language`` for each language.
    """
    keys = docs.filter("lang is not null and doc_id is not null").select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (keys.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_language)
              .select("doc_id", "lang").distinct())
    return docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), ["doc_id", "lang"])


def _clusters(vectors: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centroids of a spherical k-means that starts from the vectors farthest apart."""
    centres = vectors.mean(0, keepdims=True)
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(1).argmin()]])
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(1)
        centres = np.vstack([vectors[own == c].mean(0) if (own == c).any() else centres[c]
                             for c in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def fit(docs: DataFrame, per_language: int = 400, clusters: int = 4) -> Model:
    """Fit centroids on a bounded sample of the labelled rows of ``docs`` (doc_id, text, lang).

    Only the n-gram counts of at most ``per_language`` texts per language
    reach the driver.  Without labelled texts that hold letters the model has
    no languages and rejects everything.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [ngram_counts(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([r[0].astype("u2").tobytes() for r in rows], pa.binary()),
                 pa.array([r[1].astype("f4").tobytes() for r in rows], pa.binary()),
                 pa.array([r[2] for r in rows], pa.int64())], names=["lang", "used", "counts", "letters"])

    rows = (labelled_sample(docs, per_language).select("text", "lang")
            .mapInArrow(features, "lang string, used binary, counts binary, letters bigint")
            .filter("letters > 0").collect())
    rows.sort(key=lambda r: (r.lang, bytes(r.used), bytes(r.counts)))
    sparse = [(np.frombuffer(r.used, "u2").astype("i8"), np.frombuffer(r.counts, "f4").astype("f8")) for r in rows]
    seen = np.zeros(BUCKETS)
    for used, _ in sparse:
        seen[used] += 1
    model = Model(np.log((1 + len(rows)) / (1 + seen)) + 1, np.zeros((BUCKETS, 0)), [], np.zeros(len(LENGTHS) + 1))
    vectors = np.zeros((len(rows), BUCKETS), "f4")
    for row, (used, counts) in zip(vectors, sparse):
        row[used] = model.vector(used, counts)
    labels, parts = np.array([r.lang for r in rows]), []
    for language in sorted(set(labels.tolist())):
        parts.append(_clusters(vectors[labels == language], clusters))
        model.languages += [language] * len(parts[-1])
    if parts:
        model.centroids = np.vstack(parts).T.astype("f4")
        nearest = (vectors @ model.centroids).max(1)
        size = np.searchsorted(LENGTHS, [r.letters for r in rows])
            # Less than half the smallest similarity seen at that length or any greater one leaves room for unseen texts.
        lowest = [nearest[size >= c].min(initial=1.0) for c in range(len(LENGTHS) + 1)]
        model.least = 0.4 * np.minimum.accumulate(np.array([nearest[size == c].min(initial=lowest[c])
                                                            for c in range(len(LENGTHS) + 1)])[::-1])[::-1]
        model.least[:2] = 0.0  # a few letters say too little to reject a text by distance
    return model


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Append lang_pred, score (cosine, 0 to 1) and rejected to every row.

    A null text or one without letters is ``und`` and rejected.  Columns of
    ``docs`` named like an added one are replaced; all others pass through.
    """
    added = ["lang_pred", "score", "rejected"]
    kept = [c for c in docs.columns if c not in added]
    at = kept.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [shared.value.predict(t.as_py()) for t in batch.column(at)]
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()),
                 pa.array([bool(x) for x in columns[2]], pa.bool_())], names=kept + added)

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    return docs.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(
        run, ", ".join([*fields, "lang_pred string", "score double", "rejected boolean"]))
