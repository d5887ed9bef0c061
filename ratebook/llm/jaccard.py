"""Linking documents whose sets of word shingles overlap almost wholly.

Equal sets form one class. MinHash bands put classes that may link into the
same block; at the threshold a pair is missed with a chance below one in a
billion. Inside a block, a signature tree finds the links: every node holds the
OR of its documents' token bitmaps and their range of sizes, and a traversal of
node pairs goes no further where even the largest possible overlap is too
small, or where all documents are connected already. What is left is compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import Chunk, chunks, mixed, word_hashes
from ratebook.llm.graph import components
from ratebook.llm.words import broadcast_if_small
from ratebook.session import materialize

SHINGLE_WORDS = 4
LEAST_PERCENT = 85
BANDS, ROWS_PER_BAND = 30, 4
#: Documents of a block that one task holds at most twice; larger blocks are
#: compared part against part.
PART_DOCUMENTS = 4_000
_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(1, 1 << 63, BANDS * ROWS_PER_BAND, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(chunk: Chunk, length: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a text of fewer words is
    one shingle as a whole, a text without words has none."""
    words, begins = word_hashes(chunk, lower=True)
    runs = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for k in range(length):
        runs = mixed(runs * np.uint64(31) + words[k : k + len(runs)])
    out = []
    for begin, end in zip(begins[:-1], begins[1:], strict=True):
        if end - begin >= length:
            out.append(np.unique(runs[begin : end - length + 1]))
        elif end > begin:
            whole = np.full(1, end - begin, np.uint64)
            for word in words[begin:end]:
                whole = mixed(whole * np.uint64(31) + word)
            out.append(whole)
        else:
            out.append(runs[:0])
    return out


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band from the least values of its hash functions."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096]
        least = np.minimum(least, (part[None, :] * _FACTORS[:, None]).min(axis=1))
    least = mixed(least).reshape(BANDS, ROWS_PER_BAND)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in least.T:
        keys = mixed(keys * np.uint64(31) + row)
    return keys


class SignatureTree:
    """Documents in size order under nodes of eight, as arrays per level: OR of
    bitmaps, least and greatest size, most shingles that share a bit."""

    FAN = 8

    def __init__(self, sets: list[np.ndarray], bits: int) -> None:
        self.sets = sets
        sizes = np.array([len(s) for s in sets])
        maps = np.zeros((len(sets), bits // 8), np.uint8)
        for i, s in enumerate(sets):
            on = np.zeros(bits, bool)
            on[(s % np.uint64(bits)).astype(np.int64)] = True
            maps[i] = np.packbits(on)
        shared = sizes - np.bitwise_count(maps).sum(axis=1)
        self.levels = [(maps, sizes, sizes, shared)]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, shared = self.levels[-1]
            at = np.arange(0, len(maps), self.FAN)
            self.levels.append((
                np.bitwise_or.reduceat(maps, at, axis=0), np.minimum.reduceat(low, at),
                np.maximum.reduceat(high, at), np.maximum.reduceat(shared, at),
            ))

    def may_link(self, level: int, i: int, other: SignatureTree, js: np.ndarray, percent: int) -> np.ndarray:
        """Which nodes ``js`` of the other tree's level may hold a partner."""
        maps, low, high, shared = (x[i] for x in self.levels[level])
        maps2, low2, high2, shared2 = (x[js] for x in other.levels[level])
        overlap = np.bitwise_count(maps2 & maps).sum(axis=1) + np.minimum(shared, shared2)
        # |A and B| must be at least percent / (100 + percent) of |A| + |B|.
        return (
            (overlap * (100 + percent) >= percent * (low + low2))
            & (high * 100 >= percent * low2) & (high2 * 100 >= percent * low)
        )


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def tree_links(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Every connected document with the least id of its group. ``side`` is 0 for documents of one
    part; with a second part (1), only pairs across the parts are compared."""
    order = np.lexsort((ids, [s[0] for s in sets], [len(s) for s in sets]))
    mean = np.mean([len(s) for s in sets])
    bits = int(min(1 << 16, max(256, 1 << int(np.ceil(np.log2(4 * mean))))))
    groups = [order[side[order] == k] for k in (0, 1) if (side == k).any()]
    trees = [SignatureTree([sets[i] for i in g], bits) for g in groups]
    group = np.arange(len(ids))  # the connected group of each document
    left, right = 0, len(trees) - 1
    top = max(len(t.levels) for t in trees) - 1
    for t in trees:  # a lower tree gets more single roots
        t.levels += [t.levels[-1]] * (top + 1 - len(t.levels))
    stack = [(top, 0, 0)]
    while stack:
        level, i, j = stack.pop()
        if level == 0:
            a, b = groups[left][i], groups[right][j]
            if group[a] != group[b] and linked(sets[a], sets[b], percent):
                group[group == group[b]] = group[a]
            continue
        span = SignatureTree.FAN**level
        inside = np.concatenate([group[groups[left][i * span : (i + 1) * span]], group[groups[right][j * span : (j + 1) * span]]])
        if (inside == inside[0]).all():
            continue
        children = [
            np.arange(n * SignatureTree.FAN, min((n + 1) * SignatureTree.FAN, len(t.levels[level - 1][0])))
            for n, t in ((i, trees[left]), (j, trees[right]))
        ]
        for x in children[0]:
            ys = children[1][children[1] > x] if left == right and i == j and level == 1 else children[1]
            if left == right and i == j and level > 1:
                ys = ys[ys >= x]
            if len(ys):
                may = trees[left].may_link(level - 1, x, trees[right], ys, percent)
                stack += [(level - 1, int(x), int(y)) for y in ys[may][::-1]]
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    return [(int(i), int(g)) for i, g in zip(ids, least[group], strict=True) if i != g]


def _described(docs: DataFrame, length: int) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                sets = shingle_sets(chunk, length)
                rows = [
                    (len(s), *(np.array([s.sum(), mixed(s).sum()]).view(np.int64).tolist() if len(s) else (None, None)),
                     band_keys(s).view(np.int64) if len(s) else None)
                    for s in sets
                ]
                n, k1, k2, bands = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(chunk.first, len(chunk)), pa.array(n, pa.int64()), pa.array(k1, pa.int64()),
                     pa.array(k2, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "k1", "k2", "bands"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, k1 long, k2 long, bands array<long>"
    )


def _block_links(members: DataFrame, length: int, percent: int) -> DataFrame:
    """Links within each task's documents; ``members`` has ``block``, ``left``,
    ``right``, ``part``, ``doc_id`` and ``text``."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets, sides = None, [], [], []

        def links() -> pa.RecordBatch:
            side = np.array(sides)
            found = tree_links(np.array(ids), sets, side, percent) if len(ids) > 1 else []
            a, b = zip(*found, strict=True) if found else ([], [])
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            keys = list(zip(*(batch[c].to_pylist() for c in ("block", "left", "right")), strict=True))
            parts, docs = batch["part"].to_pylist(), batch["doc_id"].to_pylist()
            for chunk in chunks(batch["text"]):
                for row, shingles in enumerate(shingle_sets(chunk, length), chunk.first):
                    if not len(shingles):  # an empty text under a repeated doc_id links with nothing
                        continue
                    if keys[row] != key:
                        if len(ids) > 1:
                            yield links()
                        key, ids, sets, sides = keys[row], [], [], []
                    ids.append(docs[row])
                    sets.append(shingles)
                    sides.append(int(parts[row] != key[1]))
        if len(ids) > 1:
            yield links()

    return members.repartition("block", "left", "right").sortWithinPartitions("block", "left", "right").mapInArrow(
        join, "a long, b long"
    )


def near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest ``doc_id`` reachable over links.

    Documents link when their shingle sets share at least ``least_percent`` of
    their union. Empty and NULL texts link with nothing. Rows that repeat a
    ``doc_id`` are one document with several texts; rows without one get a
    NULL component.
    """
    described = materialize(_described(docs, shingle_words))
    sets = described.where(F.col("k1").isNotNull() & F.col("doc_id").isNotNull())
    classes = materialize(
        sets.groupBy("k1", "k2").agg(F.min("doc_id").alias("leader"), F.min("bands").alias("bands"))
    )
    bands = classes.select("leader", F.explode("bands").alias("band"))
    firsts = bands.groupBy("band").agg(F.min("leader").alias("first"), F.max("leader").alias("last"))
    meetings = bands.join(firsts.where(F.col("first") != F.col("last")), "band").where(F.col("leader") != F.col("first"))
    # A class and all firsts that it meets are linked through the least of these:
    # the same components, with hardly more links than classes.
    met = meetings.groupBy("leader").agg(F.collect_set("first").alias("firsts")).withColumn("b", F.array_min("firsts"))
    others = F.transform("firsts", lambda first: F.when(first == F.col("b"), F.col("leader")).otherwise(first))
    blocks = components(met.select(F.explode(others).alias("a"), "b").distinct())
    sizes = blocks.groupBy(F.col("component").alias("block")).agg(F.count(F.lit(1)).alias("size"))
    placed = (
        blocks.select(F.col("node").alias("doc_id"), F.col("component").alias("block"))
        .join(sizes, "block")
        .withColumn("parts", F.ceil(F.col("size") / PART_DOCUMENTS))
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("doc_id", "block", "part", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"))
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    members = texts.join(broadcast_if_small(materialize(placed)), "doc_id")
    links = materialize(_block_links(members, shingle_words, least_percent))
    # Classes of one repeated doc_id share a leader or link through it.
    same_id = sets.join(classes.select("k1", "k2", "leader"), ["k1", "k2"]).select("doc_id", "leader", "k1", "k2")
    joined = components(
        links.unionByName(same_id.where(F.col("doc_id") != F.col("leader")).select(F.col("doc_id").alias("a"), F.col("leader").alias("b")))
    )
    return (
        described.select("doc_id", "n_shingles")
        .join(joined.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def one_of_each(docs: DataFrame, shingle_words: int = 5, least_percent: int = 80) -> DataFrame:
    """The documents without near copies: of each component the one with the
    smallest ``doc_id`` stays. Documents without an id all stay."""
    found = near_copies(docs, shingle_words, least_percent)
    dropped = materialize(found.where(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct())
    return docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(*docs.columns)
