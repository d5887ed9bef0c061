"""Packing documents into shards of near-equal size without parting copies.

Groups of equal texts are packed best-fit-decreasing: the largest first, each
into the fullest bin that still has room, which a search tree over the bins'
remaining room finds. To pack any number of groups, it is done twice. Blocks of
groups are packed in parallel into crates, each a small fraction of a shard;
the crates, whose number doesn't depend on how many documents there are in
them, are then packed into shards.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.words import broadcast_if_small
from ratebook.session import materialize

SHARDS = 16
CRATES_PER_SHARD = 256
GROUPS_PER_BLOCK = 200_000
ROWS_PER_STRETCH = 1 << 14


class RoomTree:
    """Bins ordered by remaining room in a balanced search tree (a treap)."""

    def __init__(self) -> None:
        self._root = None
        self._random = random.Random(7)

    def _split(self, node, key):
        """Nodes below ``key``, and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._merge(low[3], high)
            return low
        high[2] = self._merge(low, high[2])
        return high

    def add(self, room: int, bin_no: int) -> None:
        low, high = self._split(self._root, (room, bin_no))
        self._root = self._merge(self._merge(low, [(room, bin_no), self._random.random(), None, None]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``."""
        node, best = self._root, None
        while node is not None:
            if node[0][0] >= size:
                best, node = node[0], node[2]
            else:
                node = node[3]
        if best is not None:
            low, rest = self._split(self._root, best)
            _, high = self._split(rest, (best[0], best[1] + 1))
            self._root = self._merge(low, high)
        return best

    def take_roomiest(self) -> tuple[int, int]:
        """Remove and return the bin with the most room."""
        node = self._root
        while node[3] is not None:
            node = node[3]
        low, _ = self._split(self._root, node[0])
        self._root = low
        return node[0]


def best_fit_decreasing(sizes: list[int], capacity: int, bins: int | None = None) -> list[int]:
    """The bin of each item. Items go, largest first, into the fullest bin with
    room for them. Without ``bins``, an item that fits nowhere opens a bin (also
    one larger than ``capacity``); with it, it goes where most room is left."""
    tree, opened, out = RoomTree(), 0, [0] * len(sizes)
    for b in range(bins or 0):
        tree.add(capacity, b)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take_tightest(sizes[i]) or (tree.take_roomiest() if bins else None)
        if found is None:
            found, opened = (capacity, opened), opened + 1
        out[i] = found[1]
        tree.add(found[0] - sizes[i], found[1])
    return out


def _crated(groups: DataFrame, room: int) -> DataFrame:
    """Small groups with their crate. One task packs one block of groups."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [f for f in frames if len(f)]
        if held:
            block = pd.concat(held)
            for number, own in block.groupby("block"):
                own = own.sort_values(["k1", "k2"])
                bins = best_fit_decreasing(own["bytes"].tolist(), room)
                yield own[["k1", "k2"]].assign(crate=[f"b{number}-{b}" for b in bins])

    n = groups.count()
    blocks = n // GROUPS_PER_BLOCK + 1
    return (
        groups.withColumn("block", F.pmod("k1", F.lit(blocks)))
        .repartition("block")
        .mapInPandas(pack, "k1 long, k2 long, crate string")
    )


def _in_crates(rows: DataFrame, large: DataFrame, small: DataFrame) -> DataFrame:
    """``rows`` with their ``crate``. The rows of a large group are dealt out
    over crates of their own, by document; ``together`` names a group whose
    crates share a shard."""
    piece = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.col("pieces"))
    own_crate = F.concat_ws("-", F.lit("g"), "k1", "k2", piece.cast("string"))
    in_large = rows.join(F.broadcast(large), ["k1", "k2"]).withColumn("crate", own_crate).drop("pieces")
    in_small = rows.join(F.broadcast(large), ["k1", "k2"], "left_anti").join(small, ["k1", "k2"])
    return in_large.unionByName(in_small.withColumn("together", F.lit(None).cast("string")))


def shard_documents(
    docs: DataFrame, shards: int | None = SHARDS, capacity: int | None = None, order: str | None = None
) -> DataFrame:
    """The documents, every row with all its columns, plus ``shard`` and
    ``slot`` (position in the shard, without gaps).

    Give ``shards`` for that many shards of near-equal bytes, or ``capacity``
    (with ``shards=None``) for as few shards as best fit finds. Equal texts share
    a shard, unless together they are larger than one: then they fill several.
    NULL counts as an empty text. Repeated ids are rows of their own. ``order``
    names a column of whole numbers that the slots of each shard follow.
    """
    docs = docs.drop("shard", "slot")
    text = F.coalesce("text", F.lit(""))
    keyed = [
        "doc_id", F.xxhash64(text).alias("k1"), F.xxhash64(text, F.lit(1)).alias("k2"),
        (F.coalesce(F.col(order).cast("long"), F.lit(0)) if order else F.lit(0).cast("long")).alias("at"),
    ]
    rows = materialize(docs.select(*keyed, (F.octet_length(text) + 1).cast("long").alias("size")))
    total, n_rows, low, high = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1)), F.min("at"), F.max("at")).first()
    if shards:
        capacity = -(-total // shards)
    room = max(1, capacity // CRATES_PER_SHARD)
    groups = materialize(rows.groupBy("k1", "k2").agg(F.sum("size").alias("bytes")))

    # At most total / room groups are larger than a crate.
    group = F.when(F.col("bytes") <= capacity, F.concat_ws("-", "k1", "k2"))
    large = groups.where(F.col("bytes") > room).select(
        "k1", "k2", F.ceil(F.col("bytes") / room).alias("pieces"), group.alias("together")
    )
    small = materialize(_crated(groups.where(F.col("bytes") <= room), room))
    crates = (
        _in_crates(rows, large, small)
        .groupBy("crate", "together")
        .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
        .orderBy("crate")
        .collect()
    )
    units: dict[str, int] = {}
    for c in crates:
        unit = c["together"] or c["crate"]
        units[unit] = units.get(unit, 0) + c["bytes"]
    bins = dict(zip(units, best_fit_decreasing(list(units.values()), capacity, shards), strict=True))
    filled: dict[int, int] = {}
    places = []
    for c in crates:
        shard = bins[c["together"] or c["crate"]]
        places.append((c["crate"], shard, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + c["n"]
    placed = docs.sparkSession.createDataFrame(places, "crate string, shard int, first_slot long")

    def in_shards(rows: DataFrame) -> DataFrame:
        return _in_crates(rows, large, small).join(broadcast_if_small(placed), "crate")

    dealt, part = in_shards(docs.select(F.struct("*").alias("document"), *keyed)), ["crate"]
    if order and n_rows:
        # Each shard is numbered in stretches of the order, so no task holds a whole shard.
        part, width = ["shard", "stretch"], (high - low) // (n_rows // ROWS_PER_STRETCH + 1) + 1
        stretch = F.floor((F.col("at") - low) / width)
        earlier = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
        sizes = in_shards(rows).groupBy("shard", stretch.alias("stretch")).agg(F.count(F.lit(1)).alias("n"))
        offsets = materialize(sizes.select(*part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first_slot")))
        dealt = dealt.drop("first_slot").withColumn("stretch", stretch).join(broadcast_if_small(offsets), part)
    number = F.row_number().over(Window.partitionBy(*part).orderBy("at", "doc_id", "k1", "k2"))
    return dealt.withColumn("slot", F.col("first_slot") + number - 1).select("document.*", "shard", "slot")


def shard_index(docs: DataFrame, shards: int | None = SHARDS, capacity: int | None = None) -> DataFrame:
    """What lies where, without the texts: ``doc_id``, ``size`` (UTF-8 bytes
    plus one), ``text_crc32``, ``shard`` and ``slot`` of every row."""
    text = F.coalesce("text", F.lit(""))
    return shard_documents(docs, shards, capacity).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), "shard", "slot",
    )
