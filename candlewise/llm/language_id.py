"""Language of a text by the nearest of several centroids per language.

A text is a TF-IDF vector of hashed character trigrams, scaled to length one.
Each language has a few centroids, found by clustering a bounded sample of
labelled texts, because one language can hold quite different kinds of text.
The most similar centroid by cosine names the language. A text that is much
farther from every centroid than the labelled texts are is marked as rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewise.sources.workspace import materialize
from candlewise.llm.arrow_text import NOT_ALPHANUMERIC, SEGMENT, SPACE, joined_bytes, mix, small_batches

DIMENSIONS = 4096
#: Labelled texts of each language that the centroids are clustered from.
SAMPLE_PER_LANGUAGE = 600
CENTROIDS = 4
#: A text is rejected below this share of the similarity that nearly all labelled texts reach.
REJECT_BELOW = 0.5
#: Texts with fewer trigrams are too short to be rejected.
ENOUGH_TRIGRAMS = 100
#: Texts turned into vectors at once.
ROWS = 64

# Digits and punctuation say little about the language and count as spaces.
_LETTERS = np.where(NOT_ALPHANUMERIC | np.isin(np.arange(256), np.arange(48, 58)), SPACE, np.arange(256)).astype(np.uint8)


def trigram_counts(texts: pa.Array):
    """Matrices of trigram counts, one row for each text, for ``ROWS`` texts at a time."""
    joined, at = joined_bytes(texts)
    chars = np.concatenate([[np.uint8(SPACE)], _LETTERS[joined]])
    for first in range(0, len(texts), ROWS):
        bounds = at[first:first + ROWS + 1]
        counts = np.zeros((len(bounds) - 1, DIMENSIONS), np.float32)
        for lo in range(int(bounds[0]), int(bounds[-1]), SEGMENT):
            hi = min(lo + SEGMENT, int(bounds[-1]) - 1)
            middle = np.flatnonzero(chars[lo + 1:hi + 1] != SPACE) + lo + 1
            code = chars[middle - 1].astype(np.uint64) << np.uint64(16) | chars[middle].astype(np.uint64) << np.uint64(8)
            bins = (mix((code | chars[middle + 1]) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)).astype(np.int64)
            row = np.searchsorted(bounds, middle - 1, "right") - 1
            counts += np.bincount(row * DIMENSIONS + bins, minlength=counts.size).reshape(counts.shape)
        yield counts


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def _document_frequencies(batches):
    """Arrow function: text to the number of texts that hold each trigram, once for each partition."""
    total, texts = np.zeros(DIMENSIONS, np.int64), 0
    for batch in small_batches(batches, 0):
        for counts in trigram_counts(batch.column(0)):
            total += (counts > 0).sum(axis=0)
            texts += len(counts)
    yield pa.record_batch([pa.array(range(-1, DIMENSIONS), pa.int64()), pa.array([texts, *total.tolist()], pa.int64())],
                          ["trigram", "texts"])


def _cluster(idf: np.ndarray, count: int):
    """Arrow function for one language's sample: lang, text to its centroids and their usual similarity."""
    def run(table: pa.Table) -> pa.Table:
        lang = table.column("lang")[0]
        counts = np.concatenate([c for part in table.column("text").chunks for c in trigram_counts(part)])
        points = _vectors(counts, idf)
        # The first centre is the text nearest to the mean; each next one is farthest from those before.
        centres = points[[int(np.argmax(points @ points.mean(axis=0)))]]
        while len(centres) < min(count, len(points)):
            centres = np.vstack([centres, points[int(np.argmin((points @ centres.T).max(axis=1)))]])
        for _ in range(10):
            nearest = (points @ centres.T).argmax(axis=1)
            sums = np.stack([points[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k]
                             for k in range(len(centres))])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        long = points[counts.sum(axis=1) >= ENOUGH_TRIGRAMS]
        usual = float(np.quantile((long @ centres.T).max(axis=1), 0.01)) if len(long) else 0.0
        return pa.table({"lang": pa.array([lang.as_py()] * len(centres), pa.string()),
                         "centroid": pa.array(centres.astype(np.float32).tolist(), pa.list_(pa.float32())),
                         "usual": pa.array([usual] * len(centres), pa.float64())})
    return run


#: Languages whose sizes are sent to every task.
SENT_LANGUAGES = 10_000


def fit_centroids(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE, centroids: int = CENTROIDS):
    """Trigram weights and centroids learned from ``labelled`` (text, lang).

    Weights come from all labelled texts; centroids from at most ``sample``
    different texts of each language, chosen by a hash of the text. Rows with a null text
    or lang are left out. Returns None if nothing remains.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    held = rows.select("text").mapInArrow(_document_frequencies, "trigram bigint, texts bigint")
    frequency = dict(held.groupBy("trigram").agg(F.sum("texts")).collect())
    texts = frequency.pop(-1, 0)
    if not texts:
        return None
    idf = np.log((1 + texts) / (1 + np.array([frequency[i] for i in range(DIMENSIONS)]))) + 0.1

    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    # Copies have one chance together, so a text that is often repeated doesn't crowd out others.
    sizes = materialize(rows.select("lang", F.xxhash64("text").alias("text")).distinct().groupBy("lang").agg(F.count("*").alias("n")), "language-sizes")
    sent = F.broadcast(sizes) if sizes.count() <= SENT_LANGUAGES else sizes
    # About twice the sample passes the first test, so the exact cut sorts few rows.
    drawn = rows.join(sent, "lang").withColumn("chance", chance).where(F.col("chance") * F.col("n") < 2 * sample).distinct()
    order = F.row_number().over(_by_language()).alias("place")
    chosen = drawn.select("lang", "text", order).where(F.col("place") <= sample).select("lang", "text")
    fitted = chosen.groupBy("lang").applyInArrow(
        _cluster(idf, centroids), "lang string, centroid array<float>, usual double").collect()
    fitted.sort(key=lambda r: (r.lang, r.centroid))
    return idf, [r.lang for r in fitted], np.array([r.centroid for r in fitted], np.float32), np.array([r.usual for r in fitted])


def _by_language():
    from pyspark.sql import Window

    return Window.partitionBy("lang").orderBy("chance", "text")


def _predict(model):
    """Arrow function: doc_id, text, has_letter to the language and similarity."""
    def run(batches):
        for batch in small_batches(batches, 1):
            langs, scores, far = [], [], []
            if model is None:
                langs, scores, far = ["und"] * len(batch), [0.0] * len(batch), [False] * len(batch)
            else:
                idf, names, centres, usual = model
                for counts in trigram_counts(batch.column(1)):
                    similar = _vectors(counts, idf) @ centres.T
                    best = similar.argmax(axis=1)
                    score = similar[np.arange(len(best)), best]
                    langs += [names[k] for k in best]
                    scores += np.clip(score, 0, 1).tolist()
                    far += ((score < REJECT_BELOW * usual[best]) & (counts.sum(axis=1) >= ENOUGH_TRIGRAMS)).tolist()
            known = batch.column(2).to_pylist()
            yield pa.record_batch([
                batch.column(0), pa.array([a if k else "und" for a, k in zip(langs, known)], pa.string()),
                pa.array([s if k else 0.0 for s, k in zip(scores, known)], pa.float64()),
                pa.array([f or not k for f, k in zip(far, known)], pa.bool_())], ["doc_id", "lang_pred", "score", "rejected"])
    return run


def identify_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Language of each of ``docs`` (doc_id, text), learned from ``labelled`` (text, lang).

    Returns ``doc_id, lang_pred, score, rejected``, one row for each row. The
    score is the cosine with the nearest centroid. A null text and one without
    any letter are ``und`` with score 0 and rejected. Long texts far from every
    centroid keep the nearest language and are rejected too. Without labelled
    texts all are ``und`` and only those without letters are rejected. Equal
    similarities go to the alphabetically first language.
    """
    texts = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    return texts.mapInArrow(_predict(fit_centroids(labelled)),
                            "doc_id bigint, lang_pred string, score double, rejected boolean")
