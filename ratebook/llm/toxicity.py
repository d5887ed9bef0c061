"""Grading how toxic documents are with cumulative-link ordinal regression.

Labels only say whether a document is toxic. Severity grades come from them: a
toxic document's grade is the number of different words in it that occur
almost only in toxic ones, from 1 to the highest grade. The model shares one weight
per hashed word across the ordered thresholds between grades:
P(grade > k) = sigmoid(sum of weights - threshold k). Weights are never negative
and are driven to zero unless they earn their place: few words can raise a
text's severity, and none can talk it down.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import NOT_ALNUM, chunks, word_hashes

BUCKETS = 1 << 20
GRADES = 4
#: Most labelled documents of each kind, toxic and clean, that the fit uses.
SAMPLE_PER_LABEL = 4_000
#: Expected severity from which a document counts as toxic.
TOXIC_FROM = 0.3


@dataclass
class OrdinalModel:
    """``weights`` by bucket and ascending ``thresholds`` between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, scores: np.ndarray) -> np.ndarray:
        """Expected severity: the chances of exceeding each threshold, added up."""
        return sum((1 / (1 + np.exp(np.clip(t - scores, -50, 50))) for t in self.thresholds), np.zeros(len(scores)))


def _distinct(buckets: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(texts.astype(np.int64) * BUCKETS + buckets)
    return pairs % BUCKETS, pairs // BUCKETS


def _word_buckets(chunk) -> tuple[np.ndarray, np.ndarray]:
    hashes, begins = word_hashes(chunk, lower=True, between=NOT_ALNUM)
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.repeat(np.arange(len(chunk)), np.diff(begins))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["text"]):
            buckets, texts = _distinct(*_word_buckets(chunk))
            offsets = np.searchsorted(texts, np.arange(len(chunk) + 1))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(buckets, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["toxic"].slice(chunk.first, len(chunk)), lists], ["toxic", "buckets"])


def _grades(toxic: np.ndarray, rows: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    in_toxic = np.bincount(buckets[toxic[rows] == 1], minlength=BUCKETS)
    in_clean = np.bincount(buckets[toxic[rows] == 0], minlength=BUCKETS)
    markers = (in_toxic >= 5) & (in_toxic >= 20 * in_clean)
    found = np.bincount(rows[markers[buckets]], minlength=len(toxic))
    return np.where(toxic == 1, np.clip(found, 1, GRADES - 1), 0)


def fit(toxic: np.ndarray, rows: np.ndarray, buckets: np.ndarray, steps: int = 150) -> OrdinalModel:
    """Fit by proximal gradient steps; ``rows``/``buckets`` list each text's words."""
    grades = _grades(toxic, rows, buckets)
    weights, thresholds = np.zeros(BUCKETS), np.arange(1.0, GRADES)
    used, place = np.unique(buckets, return_inverse=True)
    enough = np.bincount(place) >= 5  # rarer words can't be told from chance
    rows, place = rows[enough[place]], (np.cumsum(enough) - 1)[place[enough[place]]]
    used = used[enough]
    w, squares, t_squares = np.zeros(len(used)), np.full(len(used), 1e-8), np.full(GRADES - 1, 1e-8)
    above = grades[:, None] > np.arange(GRADES - 1)
    for _ in range(steps):
        scores = np.bincount(rows, w[place], minlength=len(toxic))
        gap = 1 / (1 + np.exp(np.clip(thresholds - scores[:, None], -50, 50))) - above
        slope = np.bincount(place, gap.sum(1)[rows], minlength=len(used)) / len(toxic)
        squares += slope**2
        rate = 0.3 / np.sqrt(squares)
        w = np.maximum(w - rate * (slope + 1e-3), 0)
        t_slope = -gap.mean(0)
        t_squares += t_slope**2
        thresholds = np.sort(thresholds - 0.3 * t_slope / np.sqrt(t_squares))
    weights[used] = w
    return OrdinalModel(weights, thresholds)


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_LABEL) -> OrdinalModel:
    """Fit on at most ``sample`` toxic and ``sample`` clean labelled documents,
    chosen by hash. Without labelled documents of both kinds nothing is toxic."""
    one_each = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = [F.xxhash64("doc_id", F.lit(6)), "doc_id"]
    chosen = [one_each.where(F.col("toxic") == k).orderBy(*order).limit(sample) for k in (0, 1)]
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
        .select("toxic", "text").mapInArrow(_features, "toxic int, buckets array<int>").toArrow()
    )
    toxic = rows["toxic"].to_numpy()
    if len(set(toxic.tolist())) < 2:
        return OrdinalModel(np.zeros(BUCKETS), np.full(GRADES - 1, 50.0))
    lists = rows["buckets"].combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    return fit(toxic, np.repeat(np.arange(len(toxic)), sizes), lists.flatten().to_numpy().astype(np.int64))


def severities(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` plus ``severity``, from 0 to the highest grade. NULL and empty
    texts score like a text without any telling word."""
    heavy = np.flatnonzero(model.weights)
    small = heavy, model.weights[heavy], model.thresholds

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, values, thresholds = small
        weights = np.zeros(BUCKETS)
        weights[places] = values
        for batch in batches:
            out = [np.zeros(0)]
            for chunk in chunks(batch["text"]):
                buckets, texts = _word_buckets(chunk)
                telling = weights[buckets] != 0
                buckets, texts = _distinct(buckets[telling], texts[telling])
                scores = np.bincount(texts, weights[buckets], minlength=len(chunk))
                out.append(OrdinalModel(weights, thresholds).expected(scores))
            severity = pa.array(np.concatenate(out), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, severity], [*batch.schema.names, "severity"])

    return docs.mapInArrow(score, docs.drop("severity").schema.add("severity", "double"))


def toxicity_grades(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, expected ``severity``, the nearest
    ``grade`` and whether it is ``toxic``. Repeated rows are graded alike."""
    graded = severities(docs.select("doc_id", "text"), fit_on_labels(docs, labels))
    return graded.select(
        "doc_id", "severity", F.round("severity").cast("int").alias("grade"), (F.col("severity") >= TOXIC_FROM).alias("toxic")
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with their columns."""
    kept = docs.select(F.struct(*docs.columns).alias("row"), "text")
    graded = severities(kept, fit_on_labels(docs, labels))
    return graded.where(F.col("severity") < TOXIC_FROM).select("row.*")
