"""Scoring text quality by positive-unlabelled learning.

Good documents are labelled; bad ones need not be. A small network learns from
trusted good documents and unlabelled web text by the non-negative unbiased
risk: the loss of calling good text bad is taken off the unlabelled loss in
proportion to the estimated share of good text, and what remains of the
unlabelled loss, the bad part, is never allowed below zero.

The features are shares, so that a text's length doesn't decide: letter case,
punctuation, symbols, digits, and how often words and word pairs repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import Chunk, chunks, mixed, word_hashes

#: Most trusted and most unlabelled documents that the fit uses.
SAMPLE = 6_000
GOOD_FROM = 0.7
HIDDEN = 16
BYTE_KINDS = [
    np.isin(np.arange(256), [ord(c) for c in kinds])
    for kinds in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", "!?", "#*$%&|<>@^~=+_/\\{}[]", "\n", " \t\r\x0b\x0c")
]


def held_out(doc_id: Column) -> Column:
    """The fold whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def features(chunk: Chunk) -> np.ndarray:
    """One row of shares per text; an empty text has all zeros."""
    n_bytes = np.maximum(np.diff(chunk.bounds), 1)
    columns = []
    for kind in BYTE_KINDS:
        sums = np.concatenate([[0], np.cumsum(kind[chunk.data])])
        columns.append(np.diff(sums[chunk.bounds]) / n_bytes)
    hashes, begins = word_hashes(chunk)
    sizes = np.diff(begins)
    n_words, text = np.maximum(sizes, 1), np.repeat(np.arange(len(chunk)), sizes)
    salt = mixed(text.astype(np.uint64) + np.uint64(1))
    before = np.roll(hashes, 1)
    before[begins[:-1][sizes > 0]] = 0  # a text's first word follows nothing
    pairs = hashes + np.uint64(3) * before
    for runs in (hashes, pairs):
        _, first = np.unique(runs ^ salt, return_index=True)
        columns.append(1 - np.bincount(text[first], minlength=len(chunk)) / n_words)
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    columns.append(np.bincount(text, again, minlength=len(chunk)) / n_words)
    columns.append(np.minimum(n_bytes / n_words, 40) / 10)
    columns.append(np.log1p(sizes) / 10)
    out = np.column_stack(columns)
    out[sizes == 0] = 0
    return out


class GoodText:
    """A network with one hidden layer over standardised features."""

    def __init__(self, middle: np.ndarray, spread: np.ndarray) -> None:
        rng = np.random.default_rng(8)
        self.middle, self.spread = middle, spread
        self.parts = [rng.normal(0, 0.5, (len(middle), HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)]

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.clip((x - self.middle) / self.spread, -10, 10)
        hidden = np.tanh(x @ self.parts[0] + self.parts[1])
        return x, hidden, 1 / (1 + np.exp(-np.clip(hidden @ self.parts[2] + self.parts[3], -30, 30)))

    def scores(self, x: np.ndarray) -> np.ndarray:
        return self._forward(x)[2]

    def gradient(self, x: np.ndarray, slope_of) -> list[np.ndarray]:
        """Gradient of a mean loss whose slope at the output is ``slope_of(score)``."""
        x, hidden, score = self._forward(x)
        out = slope_of(score) / len(x)
        back = out[:, None] * self.parts[2] * (1 - hidden**2)
        return [x.T @ back, back.sum(0), hidden.T @ out, out.sum(keepdims=True)]


def estimated_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good text among the unlabelled, from these alone.

    A model that tells the two samples apart gives how many times denser good
    text is among the good than among the unlabelled: one over the share, for
    text that no bad text resembles. Half of the good text decides which."""
    apart = fit(good, unlabelled, None)
    score = np.clip(np.median(apart.scores(good)), 1e-6, 1 - 1e-6)
    return float(np.clip((1 - score) / score, 0.01, 0.99))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 600) -> GoodText:
    """Minimise the non-negative risk with Adam; ``prior`` is the share of good
    text among the unlabelled. Without it, tell the two samples apart."""
    both = np.concatenate([good, unlabelled])
    model = GoodText(both.mean(0), both.std(0) + 1e-3)
    first, second = [np.zeros_like(p) for p in model.parts], [np.zeros_like(p) for p in model.parts]

    def bad_loss(x: np.ndarray) -> float:
        return float(-np.log(np.maximum(1 - model.scores(x), 1e-12)).mean())

    for step in range(1, steps + 1):
        as_bad_u = model.gradient(unlabelled, lambda s: s)
        as_bad_g = model.gradient(good, lambda s: s)
        as_good = model.gradient(good, lambda s: s - 1)
        if prior is None:
            slopes = [g + u for g, u in zip(as_good, as_bad_u, strict=True)]
        elif bad_loss(unlabelled) - prior * bad_loss(good) >= 0:
            slopes = [prior * g + u - prior * b for g, u, b in zip(as_good, as_bad_u, as_bad_g, strict=True)]
        else:  # the bad part went below zero: undo the overfitting first
            slopes = [prior * b - u for u, b in zip(as_bad_u, as_bad_g, strict=True)]
        for k, slope in enumerate(slopes):
            slope = slope + 1e-4 * model.parts[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            model.parts[k] = model.parts[k] - 0.01 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["text"]):
            found = features(chunk)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([batch["good"].slice(chunk.first, len(chunk)), lists], ["good", "features"])


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> GoodText | None:
    """Fit on at most ``sample`` documents labelled good and as many unlabelled
    ones, chosen by hash outside the held-out fold. Labels of bad text aren't
    used. None if either kind is missing."""
    order = [F.xxhash64("doc_id", F.lit(8)), "doc_id"]
    good = labels.where(~held_out(F.col("doc_id")) & (F.col("quality") == 1)).select("doc_id").distinct().orderBy(*order).limit(sample)
    web = docs.where(~held_out(F.col("doc_id"))).select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(9)), "doc_id").limit(sample)
    chosen = good.withColumn("good", F.lit(1)).unionByName(web.withColumn("good", F.lit(0)))
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", "text")
        .mapInArrow(_feature_rows, "good int, features array<double>").toArrow()
    )
    is_good = rows["good"].to_numpy() == 1
    if is_good.all() or not is_good.any():
        return None
    x = rows["features"].combine_chunks().flatten().to_numpy().reshape(len(is_good), -1)
    return fit(x[is_good], x[~is_good], estimated_prior(x[is_good], x[~is_good]))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher
    for good text) and ``predicted`` (1 from GOOD_FROM up).

    NULL and empty texts are scored like any text, by their all-zero features.
    Without usable labels every score is 0.5. Repeated rows score alike.
    """
    model = fit_on_labels(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros(0)]
            for chunk in chunks(batch["text"]):
                parts.append(model.scores(features(chunk)) if model else np.full(len(chunk), 0.5))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(parts))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
    return scored.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
