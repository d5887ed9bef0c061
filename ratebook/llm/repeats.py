"""Cutting out passages that occur earlier in the corpus, byte by byte.

Every byte inside a string of LENGTH bytes that also starts earlier is removed.
Sorting all suffixes of a corpus would move each byte many times over, so the
windows are first assigned to anchors: a window's anchor is the 32-byte gram in
it with the least hash. Equal windows have equal anchors, and neighbouring
windows mostly share one, so a run of some thirty windows is one row: anchor,
hash of the bytes it spans, place. A run whose bytes occur earlier as a whole
goes as a whole. Only runs that share an anchor but not all their bytes, at the
edges of passages, are sorted: a suffix array with the common prefixes of
neighbours shows which of their windows are equal. A phrase that many texts
share in different surroundings gives one anchor more runs than a task can sort;
the windows of such runs are compared by hash instead, spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.batches import Chunk, chunks, gram_hashes, mixed, prefix_sums, stretch_hashes
from ratebook.llm.lines import _bitmap, _maybe_in
from ratebook.llm.suffixes import equal_neighbours, suffix_array
from ratebook.llm.words import broadcast_if_small
from ratebook.session import materialize

LENGTH = 100
GRAM = 32
#: Bytes that are sorted together. The runs of an anchor that has more aren't sorted.
SORT_BYTES = 1 << 20
_LOW = np.uint64(0xFFFFFFFF)


def window_runs(chunk: Chunk) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: (text number, anchor hash, hash of the
    bytes spanned, start in the text, bytes spanned, whether the text has the
    same run earlier)."""
    n, width = len(chunk.data), LENGTH - GRAM + 1
    if n < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    sums = prefix_sums(chunk.data)
    grams = gram_hashes(sums, GRAM)
    ranked = np.full(-(-len(grams) // width) * width, ~np.uint64(0))
    ranked[: len(grams)] = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
    blocks = ranked.reshape(-1, width)  # least value of each stretch of ``width`` from two running minima
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = n - LENGTH + 1
    anchors = (np.minimum(backward[:windows], forward[width - 1 : width - 1 + windows]) & _LOW).astype(np.int64)
    starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, chunk.bounds, chunk.bounds - LENGTH + 1])
    starts = np.unique(starts[(starts >= 0) & (starts < windows)])
    ends = np.append(starts[1:], windows) - 1 + LENGTH
    text = np.searchsorted(chunk.bounds, starts, "right") - 1
    inside = ends <= chunk.bounds[text + 1]
    starts, ends, text = starts[inside], ends[inside], text[inside]
    spanned = stretch_hashes(sums, starts, ends)
    again = np.ones(len(starts), bool)
    again[np.unique(spanned ^ mixed(text.astype(np.uint64) + np.uint64(1)), return_index=True)[1]] = False
    return text, grams[anchors[starts]].view(np.int64), spanned.view(np.int64), starts - chunk.bounds[text], ends - starts, again


def _runs(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for chunk in chunks(batch["text"]):
                text, anchor, spanned, start, size, again = window_runs(chunk)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(spanned), pa.array(ids[chunk.first + text], pa.int64()),
                     pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(again.astype(bool))],
                    ["anchor", "spanned", "doc_id", "start", "size", "again"],
                )

    return docs.mapInArrow(find, "anchor long, spanned long, doc_id long, start int, size int, again boolean")


def _met(runs: DataFrame) -> DataFrame:
    """The runs whose anchor others have too, with the ``first`` document of the
    anchor and whether all its runs span the ``same`` bytes. A window keeps the
    runs in place, so that they are found and shuffled once."""
    anchor = Window.partitionBy("anchor")
    return runs.select(
        "*", F.min("doc_id").over(anchor).alias("first"), F.count(F.lit(1)).over(anchor).alias("n"),
        (F.min("spanned").over(anchor) == F.max("spanned").over(anchor)).alias("same"),
    ).where("n > 1").drop("n")


def repeated_windows(pieces: list[bytes], ids: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int]]:
    """(id, start, end) of the stretches whose windows also start earlier in
    one of the ``pieces``, which lie at ``starts`` in the texts ``ids``."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
    order = suffix_array(text, LENGTH)
    piece = np.searchsorted(bounds, order, "right") - 1
    whole = order + LENGTH <= bounds[piece + 1]
    order, piece = order[whole], piece[whole]
    group = np.cumsum(~equal_neighbours(text, order, LENGTH))
    shared = np.bincount(group)[group] > 1
    order, piece, group = order[shared], piece[shared], group[shared]
    by_place = np.lexsort((starts[piece] + order - bounds[piece], ids[piece], group))
    order, group = order[by_place], group[by_place]
    later = np.sort(order[1:][group[1:] == group[:-1]])
    if not len(later):
        return []
    piece = np.searchsorted(bounds, later, "right") - 1
    breaks = np.flatnonzero((np.diff(later) > 1) | (np.diff(piece) > 0))
    first, last = np.append(0, breaks + 1), np.append(breaks, len(later) - 1)
    own = piece[first]
    begin = starts[own] - bounds[own]
    return list(zip(ids[own].tolist(), (begin + later[first]).tolist(), (begin + later[last] + LENGTH).tolist(), strict=True))


def by_size(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The runs (``edges``) of anchors that one task can sort, and the others."""
    large = materialize(edges.groupBy("anchor").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > SORT_BYTES).select("anchor"))
    return tuple(edges.join(F.broadcast(large), "anchor", how) for how in ("left_anti", "left_semi"))


def _pieces(docs: DataFrame, sortable: DataFrame, others: DataFrame) -> DataFrame:
    """The bytes of runs that share only their anchor: ``anchor``, ``doc_id``,
    ``start``, ``piece``, and whether they are to be ``sorted``. The texts are
    shuffled once for both kinds."""
    edges = sortable.withColumn("sorted", F.lit(True)).unionByName(others.withColumn("sorted", F.lit(False)))
    wanted = edges.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "size", "sorted")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, wanted in zip(batch["doc_id"], batch["text"], batch["wanted"], strict=True):
                data, doc_id, rows = text.as_py().encode(), doc.as_py(), wanted.as_py()
                yield pa.RecordBatch.from_pydict({
                    "anchor": [r["anchor"] for r in rows], "doc_id": [doc_id] * len(rows),
                    "start": [r["start"] for r in rows],
                    "piece": [data[r["start"] : r["start"] + r["size"]] for r in rows],
                    "sorted": [r["sorted"] for r in rows],
                })

    wanted = materialize(wanted)
    few = _maybe_in(docs, "doc_id", _bitmap(wanted, "doc_id"))  # other texts aren't moved
    texts = few.join(wanted, "doc_id").select("doc_id", "text", "wanted")
    return materialize(texts.mapInArrow(cut, "anchor long, doc_id long, start long, piece binary, sorted boolean"))


def _repeated_by_hash(pieces: DataFrame) -> DataFrame:
    """Repeated windows among pieces of runs, wherever they lie."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch["piece"].cast(pa.large_binary())
            as_text = pa.Array.from_buffers(pa.large_string(), len(data), data.buffers(), offset=data.offset)  # may part characters
            for chunk in chunks(as_text):
                sums = prefix_sums(chunk.data)
                counts = np.diff(chunk.bounds) - LENGTH + 1
                row = np.repeat(np.arange(len(chunk)), counts)
                offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                at, own = chunk.bounds[row] + offset, pa.array(chunk.first + row)
                starts = batch["start"].take(own).to_numpy(zero_copy_only=False) + offset
                yield pa.RecordBatch.from_arrays(
                    [batch["anchor"].take(own), pa.array(stretch_hashes(sums, at, at + LENGTH).view(np.int64)),
                     batch["doc_id"].take(own), pa.array(starts)],
                    ["anchor", "window", "doc_id", "start"],
                )

    found = pieces.mapInArrow(windows, "anchor long, window long, doc_id long, start long")
    place = F.struct("doc_id", "start")
    firsts = materialize(
        found.groupBy("anchor", "window").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    return (
        found.join(broadcast_if_small(firsts), ["anchor", "window"]).where(place > F.col("first"))
        .select("doc_id", "start", (F.col("start") + LENGTH).alias("end"))
    )


def _repeated_by_sorting(pieces: DataFrame) -> DataFrame:
    """Repeated stretches among the pieces of each anchor."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = ([], [], []), 0, None

        def result() -> pa.RecordBatch:
            found = repeated_windows(held[2], np.array(held[0]), np.array(held[1]))
            columns = zip(*found, strict=True) if found else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "end"])

        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "doc_id", "start", "piece")), strict=True):
                if size >= SORT_BYTES and row[0] != last:
                    yield result()
                    held, size = ([], [], []), 0
                last = row[0]
                for values, value in zip(held, row[1:], strict=True):
                    values.append(value)
                size += len(row[3])
        if size:
            yield result()

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, "doc_id long, start long, end long")


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` (bytes) of what occurs earlier in the
    corpus; stretches may overlap. Together they cover exactly the bytes to remove."""
    texts = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH)).select(
        F.col("doc_id").cast("long"), "text"
    )
    keys = materialize(
        texts.select("doc_id", F.octet_length("text").alias("end"), F.xxhash64("text").alias("k1"), F.xxhash64("text", F.lit(1)).alias("k2"))
    )
    originals = keys.groupBy("k1", "k2").agg(F.min("doc_id").alias("original"))
    copies = materialize(keys.join(originals, ["k1", "k2"]).where("doc_id != original").select("doc_id", "end"))
    texts = texts.join(broadcast_if_small(copies), "doc_id", "left_anti")

    later = F.col("again") | (F.col("doc_id") != F.col("first"))
    met = materialize(_met(_runs(texts)).where(~F.col("same") | later))
    stretch = [F.col("doc_id"), F.col("start").cast("long"), (F.col("start") + F.col("size")).cast("long").alias("end")]

    uneven = met.where("not same").drop("first")
    firsts = uneven.groupBy("anchor", "spanned").agg(F.min("doc_id").alias("first"))
    judged = materialize(uneven.join(firsts, ["anchor", "spanned"]).withColumn("later", later))
    pieces = _pieces(texts, *by_size(judged.where("not later")))
    return (
        met.where("same").select(stretch)
        .unionByName(judged.where("later").select(stretch))
        .unionByName(_repeated_by_sorting(pieces.where("sorted").drop("sorted")))
        .unionByName(_repeated_by_hash(pieces.where("not sorted").drop("sorted")))
        .unionByName(copies.select("doc_id", F.lit(0).cast("long").alias("start"), F.col("end").cast("long")))
    )


def merged(stretches: list[dict]) -> list[tuple[int, int]]:
    """The stretches joined where they overlap or touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in stretches):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs), ``kept_sha256`` and ``kept``, the remaining bytes
    (a cut may part a character).

    Earlier means a smaller ``doc_id``, or an earlier start in the same document.
    NULL texts are empty. Ids should be unique: of rows that repeat one, none
    counts as earlier than another. Rows without an id keep their text whole.
    """
    spans = repeated_stretches(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"], strict=True):
                data, gone = (text.as_py() or "").encode(), merged(spans.as_py() or [])
                edges = [0, *(x for span in gone for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((len(data), len(data) - len(kept), len(gone), hashlib.sha256(kept).hexdigest(), kept))
            names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *names])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
