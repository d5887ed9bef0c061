"""Finding benchmark items inside training documents.

A short test item leaks when a document contains most of its word shingles,
however long the document is. The search sketches each item by its smallest
shingle hashes. Items are partitioned by size, and a size class fixes the
sketch length: one more hash than an item of that class may lack. A document
that contains enough of the item therefore shares at least one hash of the
sketch, so the search loses nothing; exact containment decides afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.words import broadcast_if_small, let, shingles, words
from ratebook.session import materialize

SHINGLE_WORDS = 5
CONTAINMENT_PERCENT = 80
SIZE_CLASS_WIDTH = 16


def _shingles(text: str, lengths: list[int]) -> Column:
    """Hashes of every run of each of the given numbers of words."""
    return let(words(F.lower(F.col(text))), lambda w: F.concat(*[shingles(w, n) for n in lengths]))


def _item_set(text: str, length: int) -> Column:
    """An item's distinct shingles; one of fewer words is a shingle as a whole."""

    def of(w: Column) -> Column:
        found = F.when(F.size(w) >= length, F.array_distinct(shingles(w, length)))
        for n in range(1, length):
            found = found.when(F.size(w) == n, shingles(w, n))
        return found

    return let(words(F.lower(F.col(text))), of)


def benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    containment_percent: int = CONTAINMENT_PERCENT,
    least_words: int = 1,
) -> DataFrame:
    """One row per document and item it contains: ``doc_id``, ``item_id``,
    ``item_shingles``, ``found_shingles``.

    Letter case and white space don't matter. An item of fewer words than a
    shingle is found where all its words follow each other; items of fewer than
    ``least_words`` are left out. Empty or NULL items and documents match nothing;
    neither do rows without an id. Rows that repeat a ``doc_id`` count as one document whose
    best row decides; equal items are all reported.
    """
    item_sets = materialize(
        items.where(F.col("item_id").isNotNull())
        .select("item_id", F.least(F.size(words(F.col("text"))), F.lit(shingle_words)).alias("length"), _item_set("text", shingle_words).alias("item_set"))
        .where((F.size("item_set") > 0) & (F.col("length") >= min(least_words, shingle_words)))
        .distinct()
    )
    lengths = sorted(r.length for r in item_sets.select("length").distinct().collect()) or [shingle_words]
    item_sets = item_sets.drop("length")
    class_limit = F.ceil(F.size("item_set") / F.lit(SIZE_CLASS_WIDTH)) * SIZE_CLASS_WIDTH
    may_lack = F.floor(class_limit * (100 - containment_percent) / 100)
    sketch = F.slice(F.sort_array("item_set"), F.lit(1), (may_lack + 1).cast("int"))
    sketches = materialize(item_sets.select("item_id", F.explode(sketch).alias("shingle")))

    doc_shingles = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.explode(_shingles("text", lengths)).alias("shingle")
    )
    candidates = materialize(
        doc_shingles.join(broadcast_if_small(sketches), "shingle")
        .select("doc_id", "item_id")
        .distinct()
    )
    suspects = candidates.select("doc_id").distinct()
    doc_sets = docs.join(broadcast_if_small(suspects), "doc_id", "left_semi").select(
        "doc_id", F.array_distinct(_shingles("text", lengths)).alias("doc_set")
    )
    found = F.size(F.array_intersect("item_set", "doc_set"))
    return (
        doc_sets.join(broadcast_if_small(candidates), "doc_id")
        .join(broadcast_if_small(item_sets, 20_000), "item_id")
        .select("doc_id", "item_id", F.size("item_set").alias("item_shingles"), found.alias("found_shingles"))
        .where(F.col("found_shingles") * 100 >= F.col("item_shingles") * containment_percent)
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("item_shingles").cast("long").alias("item_shingles"),
            F.max("found_shingles").cast("long").alias("found_shingles"),
        )
    )


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item; rows without an id stay.
    Items of fewer words than a shingle occur by chance, so they cost no document."""
    leaked = materialize(benchmark_leaks(docs, items, least_words=SHINGLE_WORDS).select("doc_id").distinct())
    return docs.join(broadcast_if_small(leaked), "doc_id", "left_anti").select(*docs.columns)
