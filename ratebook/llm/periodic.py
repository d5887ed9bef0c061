"""Finding stretches of text that repeat themselves over and over.

A run is a stretch of words with a smallest period of at most half its length,
which no neighbouring word extends: "again and again and again and" has the
period 2. Generated and scraped pages are full of them.

The suffix automaton of the words has one state for all strings that end at the
same places, and its links form a tree. Word by word, the path from the state
of all words so far to the root is recoloured with their number, as the access
of a link-cut tree does it; each segment met on the way still has the colour of
its strings' last occurrence. If that lies no further back than a string of the
segment is long, the string stands there twice in a row. Each such square is
the start of a run.

Only words that can lie in a run come that far: in a run, each word is in a
short window of words that occurs twice in the same stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import chunks, mixed, word_hashes

LEAST_LENGTH = 12
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest string and suffix link of every state, and the state of every
    prefix. State 1 is the root; 0 stands for none."""
    length, link, onward = [0, 0], [0, 0], [{}, {}]
    prefixes, last = [], 1
    for n, word in enumerate(words, 1):
        new = len(length)
        length.append(n)
        link.append(1)
        onward.append({})
        at = last
        while at and word not in onward[at]:
            onward[at][word] = new
            at = link[at]
        if at:
            there = onward[at][word]
            if length[there] != length[at] + 1:
                copy = len(length)  # the shorter strings of this state now also end here
                length.append(length[at] + 1)
                link.append(link[there])
                onward.append(dict(onward[there]))
                link[there] = copy
                while at and onward[at].get(word) == there:
                    onward[at][word] = copy
                    at = link[at]
                there = copy
            link[new] = there
        last = new
        prefixes.append(new)
    return length, link, prefixes


class LinkCutTree:
    """A rooted tree cut into coloured paths, each held as a splay tree in order
    of depth. Node 0 stands for none."""

    def __init__(self, parents: list[int]) -> None:
        self.up = list(parents)
        self.left = [0] * len(parents)
        self.right = [0] * len(parents)
        self.colour = [-1] * len(parents)  # of a path, kept at the root of its splay tree

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right

        def rotate(x: int) -> None:
            p = up[x]
            g = up[p]
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x
            else:
                self.colour[x] = self.colour[p]
            if left[p] == x:
                moved = left[p] = right[x]
                right[x] = p
            else:
                moved = right[p] = left[x]
                left[x] = p
            if moved:
                up[moved] = p
            up[p], up[x] = x, g

        while True:
            p = up[x]
            if not p or (left[p] != x and right[p] != x):
                return
            g = up[p]
            if g and (left[g] == p or right[g] == p):
                rotate(p if (left[g] == p) == (left[p] == x) else x)
            rotate(x)

    def access(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Give the path from ``node`` to the root one colour. Returns the deepest
        node and the former colour of each segment on it."""
        up, right = self.up, self.right
        segments, below, at = [], 0, node
        while at:
            self._splay(at)
            segments.append((at, self.colour[at]))
            if right[at]:  # deeper nodes keep their colour as a path of their own
                self.colour[right[at]] = self.colour[at]
            right[at] = below
            below, at = at, up[at]
        self._splay(node)
        self.colour[node] = colour
        return segments


def runs_of(words: list[int], least_length: int = LEAST_LENGTH) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of at least ``least_length`` words."""
    length, link, prefixes = suffix_automaton(words)
    tree = LinkCutTree(link)
    found, ends = [], {}
    for at, state in enumerate(prefixes):
        for deepest, before in tree.access(state, at):
            period = at - before
            if before < 0 or period > length[deepest] or at < ends.get(period, 0):
                continue
            end = at + 1
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            ends[period] = end
            start = at + 1 - 2 * period  # a run's first square is met as soon as it is complete
            if end - start >= least_length:
                found.append((start, end - start, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def _repeated_stretches(words: np.ndarray, begins: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Stretches (start, end) outside which no run can lie: each of their words
    is in a window that occurs twice in the stretch. ``begins`` parts the texts."""
    starts, ends = begins[:-1], begins[1:]
    hashed = np.zeros(max(0, len(words) - window + 1), np.uint64)
    for k in range(window):
        hashed = mixed(hashed * np.uint64(31) + words[k : k + len(hashed)])
    while True:
        long = ends - starts >= 2 * window
        starts, ends = starts[long], ends[long]
        counts = ends - starts - window + 1
        if not len(starts):
            return []
        own = np.repeat(np.arange(len(starts)), counts)
        places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + starts[own]
        keys = mixed(hashed[places] + own.astype(np.uint64))
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(places), bool)
        twice[order[1:]] |= same
        twice[order[:-1]] |= same
        own, places = own[twice], places[twice]
        # Windows that touch or overlap within one stretch make up the next one.
        new = np.ones(len(places), bool)
        new[1:] = (own[1:] != own[:-1]) | (places[1:] > places[:-1] + window)
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(places)) - 1
        before = (ends - starts).sum()
        starts, ends = places[heads], places[tails] + window if len(places) else places
        if (ends - starts).sum() == before:
            return list(zip(starts.tolist(), ends.tolist(), strict=True))


def periodic_runs(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_words``,
    ``runs`` (array of ``start``, ``length``, ``period`` in words, from 0, by
    start and period) and ``collapsed``, the words joined by single spaces
    without those that a run only repeats (all after its first period).

    A run has at least two periods and ``least_length`` words. A NULL or empty
    text has no runs and collapses to an empty text. Repeated rows are treated
    alike, a NULL id stays, an empty table gives no rows, and other columns are
    ignored. Memory grows with the repeating part of the longest text (about
    1 kB a word).
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                hashes, begins = word_hashes(chunk)
                found = [[] for _ in range(len(chunk))]
                for start, end in _repeated_stretches(hashes, begins, (least_length + 1) // 2):
                    text = int(np.searchsorted(begins, start, "right")) - 1
                    first = start - int(begins[text])
                    found[text] += [(s + first, n, p) for s, n, p in runs_of(hashes[start:end].tolist(), least_length)]
                collapsed = []
                for i, runs in enumerate(found):
                    words = chunk.data[chunk.bounds[i] : chunk.bounds[i + 1]].tobytes().split()
                    kept = np.ones(len(words), bool)
                    for start, length, period in runs:
                        kept[start + period : start + length] = False
                    if runs:
                        words = [words[k] for k in np.flatnonzero(kept)]
                    collapsed.append(b" ".join(words).decode())
                structs = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in runs] for runs in found]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(chunk.first, len(chunk)), pa.array(np.diff(begins), pa.int64()),
                     pa.array(structs, _RUNS), pa.array(collapsed, pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    return docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(
        find, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_digests(found: DataFrame) -> DataFrame:
    """One row per row of :func:`periodic_runs`: the number of runs, the longest
    one (the first of equals; NULL without runs) with its exponent in
    thousandths, and SHA-256 digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"])))
    length, start, period = (-longest["col1"], longest["start"], longest["period"])
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
