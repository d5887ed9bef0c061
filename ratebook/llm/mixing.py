"""Mixing sources to target weights with a low-discrepancy schedule.

Every source gets a word budget. Its documents, in a shuffled order, form one
stream of words that is cut into blocks of equal length. The schedule has as
many slots as the budgets need blocks: the cells of a unit interval are shared
out in proportion (cumulative weights), and a cell's turn is its van der
Corput point, the cell number with its bits reversed, so every stretch of the
schedule carries the sources close to their weights. A source's slots, ranked
by turn, take its blocks one after the other and start again at the first when
the stream ends; the last slot is cut where the budget is reached.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.words import word_count
from ratebook.session import materialize

MAX_REPEATS = 3
BLOCK_WORDS = 1024
LEAST_BLOCKS = 1 << 17
CHUNK = 1 << 14


def _key(source: Column) -> Column:
    """A source as a join key that is never NULL."""
    return F.when(source.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), source))


def cyclic_weight(position: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... by a source's position from 0."""
    return position % 3 + 1


def source_targets(sizes: DataFrame, total: int, weight=cyclic_weight) -> DataFrame:
    """Word budgets: ``sizes`` (``source``, ``source_size``) plus ``target``.

    The sources, in code-point order and NULL last, share ``total`` by weight.
    No budget passes MAX_REPEATS times its source's size; what is cut off is
    shared out again by weight. With sources ordered by limit over weight, the
    common level is the largest that any prefix of full sources asks for.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    limit, w = F.col("source_size") * MAX_REPEATS, F.col("weight")
    weighted = sizes.withColumn("weight", weight(F.row_number().over(by_name) - 1).cast("double"))
    before = Window.orderBy(limit / w, "source").rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum(limit).over(before), F.lit(0))
    rest = F.sum(w).over(Window.partitionBy()) - F.coalesce(F.sum(w).over(before), F.lit(0.0))
    levels = weighted.withColumn("level", (F.lit(total) - full) / rest)
    level = F.max("level").over(Window.partitionBy())
    return levels.withColumn("target", F.least(limit.cast("double"), level * w)).select(
        "source", "source_size", "target"
    )


def schedule(budgets: DataFrame, bits: int) -> DataFrame:
    """Slots of the mix: ``key``, ``turn`` (position in the schedule) and
    ``rank`` (from 0 within the source). ``budgets`` has ``key``, ``slots`` and
    ``first_cell``; ``bits`` is the binary length of a cell number."""
    last = F.col("first_cell") + F.col("slots") - 1
    chunks = budgets.where(F.col("slots") > 0).select(
        "key", "first_cell", last.alias("last"),
        F.explode(F.sequence(F.floor(F.col("first_cell") / CHUNK), F.floor(last / CHUNK))).alias("chunk"),
    )
    low = F.greatest(F.col("first_cell"), F.col("chunk") * CHUNK)
    high = F.least(F.col("last"), F.col("chunk") * CHUNK + CHUNK - 1)
    cells = chunks.select("key", F.explode(F.sequence(low, high)).alias("cell"))
    turn = F.conv(F.reverse(F.lpad(F.bin("cell"), bits, "0")), 2, 10).cast("long")
    turns = cells.select("key", turn.alias("turn"), F.floor(turn / CHUNK).alias("part"))
    parts = turns.groupBy("key", "part").agg(F.count("turn").alias("n"))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("key", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    in_part = F.row_number().over(Window.partitionBy("key", "part").orderBy("turn"))
    return turns.withColumn("in_part", in_part).join(offsets, ["key", "part"]).select(
        "key", "turn", (F.col("offset") + F.col("in_part") - 1).alias("rank")
    )


def _streams(sized: DataFrame, n_docs: int) -> DataFrame:
    """Each document's stretch ``start``..``end`` of its source's word stream.
    Documents lie in hash order: first by bucket, then within the bucket."""
    order = F.xxhash64("doc_id", F.lit(20))
    spread = sized.withColumn("order", order).withColumn(
        "bucket", F.pmod("order", F.lit(n_docs // CHUNK + 1))
    )
    sums = spread.groupBy("key", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("key", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("key", "bucket").orderBy("order", "doc_id", "size", "s1")
    up_to = inside.rowsBetween(Window.unboundedPreceding, 0)
    return (
        spread.withColumn("number", F.row_number().over(inside))
        .withColumn("up_to", F.sum("size").over(up_to))
        .join(offsets, ["key", "bucket"])
        .withColumn("end", F.col("offset") + F.col("up_to"))
        .withColumn("start", F.col("end") - F.col("size"))
    )


def _pieces(docs: DataFrame, weight) -> tuple[DataFrame, DataFrame]:
    """The pieces of documents in the slots of the schedule, and the budgets.

    A piece has its document's row (``key``, ``bucket``, ``number``), the slot's
    ``turn``, ``round`` (how often the stream started again), ``first_word`` in
    the document, ``words``, and ``position``: its place in the whole mix.
    Documents that no slot takes have one piece or more with 0 words."""
    text = F.coalesce("text", F.lit(""))
    same = F.struct("doc_id", _key(F.col("source")), text)
    sized = materialize(docs.select(
        "doc_id", "source", _key(F.col("source")).alias("key"), word_count(F.col("text")).alias("size"),
        F.xxhash64(same).alias("s1"), F.xxhash64(same, F.lit(1)).alias("s2"),
    ))
    n_docs, total = sized.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    # Blocks grow with the corpus up to BLOCK_WORDS; beyond that their number grows.
    block = min(BLOCK_WORDS, total // LEAST_BLOCKS + 1)
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    blocks = F.ceil(F.col("source_size") / block)
    words_due = F.round("target").cast("long")
    slots = F.when(F.col("source_size") == 0, F.lit(0)).otherwise(
        F.floor(F.col("due") / F.greatest("source_size", F.lit(1))) * F.col("blocks")
        + F.ceil((F.col("due") % F.greatest("source_size", F.lit(1))) / block)
    )
    earlier = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    budgets = materialize(
        source_targets(sizes, total, weight)
        .withColumn("key", _key(F.col("source")))
        .withColumn("blocks", blocks)
        .withColumn("due", words_due)
        .withColumn("slots", slots)
        .withColumn("first_cell", F.coalesce(F.sum("slots").over(earlier), F.lit(0)))
        .drop("source")
    )
    n_slots = budgets.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    bits = max(1, math.ceil(math.log2(n_slots + 1)))

    block_no, round_no = F.col("rank") % F.col("blocks"), F.floor(F.col("rank") / F.col("blocks"))
    before = round_no * F.col("source_size") + block_no * block
    uses = schedule(budgets, bits).join(F.broadcast(budgets), "key").select(
        "key", block_no.alias("block"), "turn", round_no.alias("round"),
        F.least(F.lit(block), F.col("due") - before).alias("length"),
    )
    last_word = F.greatest(F.col("start"), F.col("end") - 1)
    first = F.greatest(F.col("start") - F.col("block") * block, F.lit(0))
    end = F.least(F.col("end") - F.col("block") * block, F.lit(block))
    words = F.when(F.col("length").isNotNull(), F.greatest(F.lit(0), F.least(F.col("length"), end) - first)).otherwise(0)
    pieces = (
        _streams(sized, n_docs)
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor(last_word / block))))
        .join(uses, ["key", "block"], "left")
        .withColumn("first_word", F.col("block") * block + first - F.col("start"))
        .withColumn("words", words.cast("long"))
        .withColumn("position", F.col("turn") * block + first)
    )
    return pieces, budgets


def mixed_pieces(docs: DataFrame, weight=cyclic_weight) -> DataFrame:
    """The mix itself: read by ``position``, the sources alternate so that any
    stretch is close to their weights. One row per piece of a document in a slot:
    ``position``, ``turn`` (the slot), ``source``, ``block`` (of the source's
    stream), ``doc_id``, ``first_word`` (from 0) and ``words``."""
    pieces, _ = _pieces(docs, weight)
    return pieces.where("words > 0").select("position", "turn", "source", "block", "doc_id", "first_word", "words")


def mixture(docs: DataFrame, weight=cyclic_weight) -> DataFrame:
    """What the mix takes of each document: ``doc_id``, ``size``,
    ``source_size``, ``target`` (its source's budget) and ``taken``, all in
    words; ``taken`` counts repeats and is at most MAX_REPEATS times ``size``.

    Every row gets a result. NULL and empty texts have size 0 and nothing is
    taken of them; a NULL source is a source of its own, the last one; rows
    that repeat a ``doc_id`` are separate documents. Reruns agree.
    """
    pieces, budgets = _pieces(docs, weight)
    return (
        pieces.groupBy("key", "bucket", "number", "doc_id", "size")
        .agg(F.sum("words").alias("taken"))
        .join(F.broadcast(budgets.select("key", "source_size", "target")), "key")
        .select("doc_id", "size", "source_size", "target", "taken")
    )


def mixed_documents(docs: DataFrame, weight=cyclic_weight) -> DataFrame:
    """The documents in the mix, each as many times as the mix takes it, rounded
    to whole documents, with ``position``: the place of each copy in the mix, by
    which the sources alternate. Documents without words are left out."""
    pieces, _ = _pieces(docs, weight)
    # A round takes a document once, the last one perhaps a part of it.
    copies = (
        pieces.where("words > 0")
        .groupBy("key", "bucket", "number", "s1", "s2", "size", "round")
        .agg(F.sum("words").alias("taken"), F.min("position").alias("position"))
        .where(F.col("taken") * 2 >= F.col("size"))
        .groupBy("s1", "s2").agg(F.sort_array(F.collect_list("position")).alias("positions"))
    )
    docs = docs.drop("position")
    same = F.struct("doc_id", _key(F.col("source")), F.coalesce("text", F.lit("")))
    # Rows equal in id, source and text share their copies out in turn.
    equal = Window.partitionBy("s1", "s2")
    return (
        docs.select(F.struct("*").alias("document"), F.xxhash64(same).alias("s1"), F.xxhash64(same, F.lit(1)).alias("s2"))
        .withColumns({"twin": F.row_number().over(equal.orderBy("s1")), "twins": F.count(F.lit(1)).over(equal)})
        .join(copies, ["s1", "s2"])
        .select("document", "twin", "twins", F.posexplode("positions").alias("i", "position"))
        .where(F.col("i") % F.col("twins") == F.col("twin") - 1)
        .select("document.*", "position")
    )
