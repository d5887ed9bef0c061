"""Keeping documents that read more like a trusted target than like the corpus.

Words and word pairs are hashed into buckets. One multinomial over the buckets
is counted from trusted documents, one from the whole raw corpus. A document's
score is the mean log-likelihood ratio of its n-grams, so length cancels out,
and a fixed threshold decides on every document. Simple counts (too few words,
too much repetition) reject documents beforehand.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.words import WORD, let, words

BUCKETS = 1 << 14
#: Most trusted documents that the target multinomial is counted from.
TRUSTED_DOCUMENTS = 50_000
THRESHOLD = -0.1
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"
#: A length past the end of any array that still leaves room to add to it.
LONGEST = 1 << 30


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """At most ``limit`` ids labelled good and not toxic, chosen by hash."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return labels.where(good).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def hashed_words(word_array: Column) -> Column:
    return F.transform(word_array, lambda w: F.xxhash64(w))


def neighbours(word_hashes: Column, step: int = 1) -> Column:
    """Each hash combined with the one ``step`` places later (NULL past the end)."""
    return F.zip_with(word_hashes, F.slice(word_hashes, step + 1, LONGEST), lambda a, b: F.xxhash64(a, b))


def bucket_weights(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Log ratio of trusted to corpus probability per bucket, smoothed so that a
    bucket without trusted n-grams has a finite weight. ``trusted`` is bounded,
    and so is the result: one number per bucket."""
    marked = docs.join(F.broadcast(trusted.withColumn("trusted", F.lit(1))), "doc_id", "left")
    ngrams = let(hashed_words(words(F.col("text"))), lambda h: F.concat(h, neighbours(h)))
    counts = (
        marked.select("trusted", F.explode(ngrams).alias("ngram"))
        .groupBy(F.pmod("ngram", F.lit(buckets)).alias("bucket"))
        .agg(F.count("trusted").alias("target"), F.count(F.lit(1)).alias("corpus"))
        .collect()
    )
    target, corpus = sum(r["target"] for r in counts), sum(r["corpus"] for r in counts)
    weights = [0.0] * buckets
    for r in counts if target else []:
        share = r["corpus"] / corpus
        weights[r["bucket"]] = math.log((r["target"] + share) / (target + 1) / share)
    return weights


def repeated_words(word_hashes: Column, pair_hashes: Column) -> Column:
    """Words inside windows of eight that occur at least twice in the text."""

    def covered(starts: Column) -> Column:
        # Each start covers the words up to the next start, at most a window.
        gaps = F.zip_with(
            starts, F.slice(starts, 2, LONGEST),
            lambda s, t: F.least(F.lit(REPEAT_WINDOW), F.coalesce(t - s, F.lit(REPEAT_WINDOW))),
        )
        return F.aggregate(gaps, F.lit(0), lambda total, n: total + n)

    def windows(fours: Column) -> Column:
        return F.slice(neighbours(fours, 4), 1, F.greatest(F.size(fours) - REPEAT_WINDOW + 1, F.lit(0)))

    def repeated_starts(whole: Column) -> Column:
        placed = F.sort_array(F.transform(whole, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(s: Column) -> Column:
            before = F.concat(F.array(F.lit(None).cast("bigint")), F.transform(s, lambda r: r["h"]))
            beside = F.zip_with(
                F.zip_with(s, before, lambda r, b: F.struct(r.alias("r"), b.alias("b"))),
                F.slice(s, 2, LONGEST),
                lambda r, a: F.struct(r["r"].alias("r"), (r["r"]["h"].eqNullSafe(r["b"]) | r["r"]["h"].eqNullSafe(a["h"])).alias("twin")),
            )
            twins = F.filter(beside, lambda r: r["r"].isNotNull() & r["twin"])
            return F.sort_array(F.transform(twins, lambda r: r["r"]["i"]))

        return let(let(placed, again), covered)

    def if_any_repeats(hashes: Column, then) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(then(hashes))

    # A window can only repeat where four words do, which most texts lack.
    return let(
        neighbours(pair_hashes, 2),
        lambda fours: if_any_repeats(fours, lambda f: let(windows(f), lambda w: if_any_repeats(w, repeated_starts))),
    )


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the simple rules use, with the words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    return docs.select(
        "doc_id",
        F.struct(
            words(text).alias("words"),
            F.regexp_count(text, F.lit(SYMBOLS)).alias("symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("dup_lines"),
        ).alias("t"),
    )


def quality_verdicts(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``kept`` and ``score`` (mean log-likelihood ratio of its n-grams).

    NULL and empty texts have no words, score 0 and fail the simple rules.
    Without trusted documents every score is 0. Rows that repeat an id or a
    text are judged alike, each for itself.
    """
    weights = bucket_weights(docs, trusted_ids(labels))
    table = F.split(F.lit(",".join(f"{w:.5g}" for w in weights)), ",").cast("array<double>")

    def judged(w: Column, h: Column, pairs: Column) -> Column:
        total = F.aggregate(F.concat(h, pairs), F.lit(0.0), lambda s, x: s + table[F.pmod(x, F.lit(BUCKETS))])
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(h, pairs).cast("long").alias("n_repeat_words"),
            (total / F.greatest(2 * F.size(h), F.lit(1))).alias("score"),
        )

    def measured(w: Column) -> Column:
        return let(hashed_words(w), lambda h: let(neighbours(h), lambda pairs: judged(w, h, pairs)))

    n, repeated = F.col("n_words"), F.col("n_repeat_words")
    return (
        text_counts(docs)
        .select("doc_id", F.col("t.symbols"), F.col("t.dup_lines"), let(F.col("t.words"), measured).alias("j"))
        .select(
            "doc_id", "j.n_words", "j.word_chars",
            F.col("symbols").cast("long").alias("n_symbols"),
            F.col("dup_lines").cast("long").alias("n_dup_lines"),
            "j.n_repeat_words", "j.score",
        )
        .withColumn("base_failed", (n < LEAST_WORDS) | (repeated * 100 > n * MOST_REPEATED_PERCENT))
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "score",
        )
    )
