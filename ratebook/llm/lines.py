"""Removing lines that repeat an earlier line, exactly or but for one word.

Exact copies go whatever their length; only lines of LEAST_WORDS words or more
are also compared but for a word. Two of these match if one becomes the other by changing, adding or taking out at
most one word. Every line emits hashed keys of its deletion neighbourhood: the
whole line, and the line without each of its words. Equal keys prove an edit
distance of at most one if one of them is a whole line, or if both lack the word
at the same place. So each line needs to know only the earliest line of its keys.

Most lines match nothing. One edit leaves the first or the last half of a line
as it is, so only lines that share a half with another emit keys, and only for
words outside that half. Bitmaps of fixed size hold the shared halves and the
shared keys; a wrong hit there costs time, never a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.words import words
from ratebook.session import materialize

#: Shorter lines match only exact copies: in them one word is most of the line.
LEAST_WORDS = 5
#: Bits of a bitmap (16 MB) and of each of its rows.
BITS = 1 << 27
ROW_BITS = 1 << 15
WHOLE = -1


def half_keys(h: Column) -> Column:
    """Hashes of the first half (even) and the last half (odd). A line one word
    longer halves differently, so half of one word less is taken as well."""

    def pair(n: Column) -> list[Column]:
        ends = [F.xxhash64(F.slice(h, 1, n)), F.xxhash64(F.slice(h, -n, n))]
        return [F.shiftleft(F.shiftright(end, 1), 1).bitwiseOR(F.lit(last)) for last, end in enumerate(ends)]

    return F.array_distinct(F.array(*pair(F.floor(F.size(h) / 2).cast("int")), *pair(F.floor((F.size(h) - 1) / 2).cast("int"))))


def _lines(docs: DataFrame, least_words: int = 1) -> DataFrame:
    """``doc_id``, ``line`` and ``h``, the hashes of its words, of each line long enough."""
    content = F.split(F.coalesce("text", F.lit("")), "\n")
    return (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.posexplode(content).alias("line", "content"))
        .select("doc_id", "line", F.explode(F.array(F.transform(words(F.col("content")), lambda w: F.xxhash64(w)))).alias("h"))
        .where(F.size("h") >= least_words)
    )


def _bit(key: str) -> tuple[Column, Column]:
    at = F.pmod(F.col(key), F.lit(BITS))
    return F.floor(at / ROW_BITS).alias("row"), at % ROW_BITS


def _bitmap(keys: DataFrame, key: str) -> DataFrame:
    """At most BITS / ROW_BITS rows of ROW_BITS bits, with a bit set for each key."""
    row, bit = _bit(key)
    return keys.select(row, bit.alias("bit")).groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits"))


def _maybe_in(df: DataFrame, key: str, bitmap: DataFrame) -> DataFrame:
    """Rows of ``df`` whose key has its bit set."""
    row, bit = _bit(key)
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1
    return df.withColumns({"row": row, "bit": bit}).join(F.broadcast(bitmap), "row").where(is_set).drop("row", "bit", "bits")


def deletion_keys(lines: DataFrame) -> DataFrame:
    """``x``, ``y``, ``gap``, ``doc_id`` and ``line`` for every key of ``lines``:
    ``gap`` is the place of the word left out, WHOLE for the whole line.

    A sequence is the sum of hashes of its words with their places, taken twice
    (``x``, ``y``). Without word i, the words after it move up by one place."""
    line = Window.partitionBy("k1", "k2")
    before = line.orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    upto = line.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    i, none = F.col("i"), F.lit(0).cast("long")

    def placed(at: Column, seed: int) -> Column:
        return F.pmod(F.xxhash64("w", at, F.lit(seed)), F.lit(1 << 40))

    def without(here: str, up: str) -> Column:  # what follows word i is the total less what ends with it
        return F.coalesce(F.sum(here).over(before), none) + F.sum(up).over(line) - F.sum(up).over(upto)

    half = F.floor((F.size("h") - 1) / 2)
    sums = (
        lines.withColumns({"from": half, "to": F.size("h") - half})
        .select("*", F.posexplode("h").alias("i", "w")).drop("h")
        .withColumns({"here1": placed(i, 1), "here2": placed(i, 2), "up1": placed(i - 1, 1), "up2": placed(i - 1, 2)})
        .select(
            "doc_id", "line", "i",
            ((F.col("same_start") & (i >= F.col("from"))) | (F.col("same_end") & (i < F.col("to")))).alias("open"),
            F.struct(without("here1", "up1").alias("x"), without("here2", "up2").alias("y"), i.alias("gap")).alias("part"),
            F.struct(F.sum("here1").over(line).alias("x"), F.sum("here2").over(line).alias("y"), F.lit(WHOLE).alias("gap")).alias("all"),
        )
    )
    keys = F.array_compact(F.array(F.when(F.col("open"), F.col("part")), F.when(i == 0, F.col("all"))))
    return sums.select("doc_id", "line", F.explode(keys).alias("key")).select("key.*", "doc_id", "line")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of each line that matches an earlier one:
    one with a smaller ``doc_id``, or higher up in the same document."""
    place, h = F.struct("doc_id", "line"), F.col("h")
    identity = [F.xxhash64(h).alias("k1"), F.xxhash64(h, F.lit(1)).alias("k2")]
    halves = F.when(F.size(h) >= LEAST_WORDS, half_keys(h))
    lines = materialize(_lines(docs).select("doc_id", "line", *identity, halves.alias("halves")))

    # An exact copy of a line goes whenever it isn't the first.
    firsts = materialize(
        lines.groupBy("k1", "k2").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    copies = lines.select("doc_id", "line", "k1", "k2").join(firsts, ["k1", "k2"]).where(place > F.col("first"))

    # The first goes if it matches an earlier line but for a word.
    shared = (
        lines.select("k1", F.explode("halves").alias("half"))
        .groupBy("half").agg(F.min("k1").alias("low"), F.max("k1").alias("high")).where("low != high")
    )
    last = F.col("half").bitwiseAND(F.lit(1)) == 1
    emitting = materialize(
        _maybe_in(_lines(docs, LEAST_WORDS).select("*", F.explode(half_keys(h)).alias("half")), "half", _bitmap(shared, "half"))
        .groupBy(*identity).agg(F.min(place).alias("first"), F.first("h").alias("h"), F.bool_or(~last).alias("same_start"), F.bool_or(last).alias("same_end"))
        .select("k1", "k2", "first.*", "h", "same_start", "same_end")
    )
    keys = deletion_keys(emitting)
    shared_keys = keys.groupBy("x").agg(F.count("*").alias("n")).where("n > 1")
    whole = F.col("whole")
    keys = materialize(
        _maybe_in(keys, "x", _bitmap(shared_keys, "x"))
        .withColumn("whole", F.col("gap") == WHOLE)
        .withColumn("gap", F.explode(F.array_distinct(F.array("gap", F.lit(WHOLE)))))
    )
    groups = keys.groupBy("x", "y", "gap").agg(F.min(F.when(whole, place)).alias("whole_line"), F.min(F.when(~whole, place)).alias("part_line"))
    partner = F.when(whole | (F.col("gap") != WHOLE), F.col("part_line")).otherwise(F.col("whole_line"))
    near = keys.join(groups, ["x", "y", "gap"]).where(place > partner)
    return copies.select("doc_id", "line").unionByName(near.select("doc_id", "line")).distinct()


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_lines``, ``removed`` (numbers of the
    lines taken out, from 0, ascending) and ``text``, what is left.

    Lines of fewer than LEAST_WORDS words go only as exact copies, lines without
    words always stay; NULL texts are empty.
    Rows without an id stay whole. Rows that repeat an id share its removed lines.
    """
    removed = repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("removed"))
    none = F.array().cast("array<int>")

    def kept(content: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(content) - 1), F.col("removed"))
        return F.array_join(F.transform(numbers, lambda i: content[i]), "\n")

    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(removed, "doc_id", "left")
        .select("doc_id", F.coalesce("removed", none).alias("removed"), F.split("text", "\n").alias("content"))
        .select("doc_id", F.size("content").cast("long").alias("n_lines"), "removed", kept(F.col("content")).alias("text"))
    )
