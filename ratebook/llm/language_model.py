"""Scoring texts with a hierarchical Pitman-Yor language model.

Each context (the word before) is a restaurant. A word that follows it is a
customer, who joins a table that already serves the word or opens a new one;
every new table sends a customer to the parent restaurant, which all contexts
share and whose own new tables draw any word alike. So a word never seen in a
context is judged by how many contexts it follows. The seating is drawn by
Gibbs sampling, and a word's probability is averaged over several draws.

The work is split by word. One shuffle brings all uses of a word together in a
stored ledger, and every round of sampling reads the ledger in parallel: a
task needs only its own words and, for each context, how many customers and
tables it has. Contexts are hashed to ``CONTEXTS`` restaurants to keep that
table small at any size of the corpus. Words too frequent for one task are split by
context, and pairs too frequent by document; they are counted and seated as a
whole and handed to all tasks, so the scores do not depend on the split.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import Chunk, chunks, mixed, word_hashes
from ratebook.session import scratch_folder

CONTEXTS = 1 << 16
#: Uses of words that make up one row of the ledger, and the text read at a time.
ROW_TOKENS = 1 << 20
CHUNK_BYTES = 4 << 20
SLICE_DOCUMENTS = 10_000
#: Sums of documents that a task adds up over its pages before it sends them.
HELD_SUMS = 2_000_000
#: Share of the documents in which frequent words are looked for. They only
#: decide how the work is split.
FREQUENT_SAMPLE = 0.01
#: Draws in all, and the last of them that are averaged.
ROUNDS, SAMPLES = 5, 3
STRENGTH = 1.0
#: Up to so many customers of a word, the number of their tables is drawn exactly.
EXACT_CUSTOMERS = 64
_END = np.uint64(0x5851F42D4C957F2D)
_NO_ID = -(1 << 63)
_LEDGER = ("words", "word_pairs", "contexts", "counts", "pair_tokens", "token_docs", "docs")


# --- Tokens ----------------------------------------------------------------------


def packed(values: np.ndarray) -> bytes:
    """Unsigned numbers in the fewest bytes that hold all, after one that says how many."""
    top = int(values.max(initial=0))
    size = next(s for s in (1, 2, 4, 8) if top < 1 << (8 * s))
    return bytes([size]) + values.astype(f"<u{size}").tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1)


def pair_keys(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    return mixed(words + contexts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def tokens_of(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, context and text number of every token. Each text closes with an
    end, which is also the context of the first word of the next."""
    hashes, begins = word_hashes(chunk, lower=True)
    texts = np.repeat(np.arange(len(chunk)), np.diff(begins) + 1)
    words = np.full(len(texts), _END, np.uint64)
    is_word = np.ones(len(texts), bool)
    is_word[begins[1:] + np.arange(len(chunk))] = False
    words[is_word] = hashes
    before = np.concatenate([[_END], words[:-1]])
    return words, (mixed(before) % np.uint64(CONTEXTS)).astype(np.uint16), texts


def among(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are in the sorted array ``known``, and where."""
    if not len(known):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return known[at] == keys, at


# --- Seating ---------------------------------------------------------------------


def table_weights(discount: float) -> np.ndarray:
    """Row n: log weight of each number of tables for n customers of one word
    (generalised Stirling numbers)."""
    log = np.full((EXACT_CUSTOMERS + 1, EXACT_CUSTOMERS + 1), -np.inf)
    log[1, 1] = 0
    tables = np.arange(1, EXACT_CUSTOMERS + 1)
    for n in range(1, EXACT_CUSTOMERS):
        join = np.maximum(n - tables * discount, 1e-300)
        log[n + 1, 1:] = np.logaddexp(log[n, :-1], log[n, 1:] + np.log(join))
    return log


def drawn_tables(customers: np.ndarray, opening: np.ndarray, discount: float, chance: np.ndarray) -> np.ndarray:
    """For each word in a restaurant, how many tables its customers take, given
    the weight of opening one. ``chance`` holds a number from 0 to 1 for each.
    Customers beyond the exact limit open the expected number of tables."""
    tables = np.minimum(customers, 1)
    several = np.flatnonzero(customers > 1)
    sizes = np.minimum(customers[several], EXACT_CUSTOMERS)
    order = np.argsort(sizes, kind="stable")
    several, sizes = several[order], sizes[order]
    log = table_weights(discount)
    bounds = np.searchsorted(sizes, np.arange(2, EXACT_CUSTOMERS + 2))
    for n, start, end in zip(range(2, EXACT_CUSTOMERS + 1), bounds[:-1], bounds[1:], strict=True):
        if start < end:
            own = several[start:end]
            weights = log[n, 1 : n + 1] + np.arange(1, n + 1) * np.log(opening[own])[:, None]
            sums = np.cumsum(np.exp(weights - weights.max(axis=1, keepdims=True)), axis=1)
            tables[own] = 1 + (sums[:, :-1] < chance[own, None] * sums[:, -1:]).sum(axis=1)
    many = np.flatnonzero(customers > EXACT_CUSTOMERS)
    seated, taken = np.full(len(many), EXACT_CUSTOMERS, float), tables[many].astype(float)
    while (seated < customers[many]).any():
        step = np.minimum(np.ceil(seated / 8), customers[many] - seated)
        taken += step * opening[many] / (seated - discount * taken + opening[many])
        seated += step
    tables[many] = np.floor(taken + chance[many]).astype(tables.dtype)
    return np.minimum(tables, customers)


def chance(keys: np.ndarray, draw: int) -> np.ndarray:
    """A number from 0 to 1 for each key, the same in every run."""
    return (mixed(keys + np.uint64((draw + 1) * 0xD1342543DE82EF95 % (1 << 64))) >> np.uint64(11)) / float(1 << 53)


_NONE = np.zeros(0, np.uint64)
_NO_COUNTS = np.zeros(0, np.int64)


class Restaurants(NamedTuple):
    """What every task knows: customers and tables of each context, totals, and
    the seating of words and pairs that are spread over several tasks."""

    words: np.ndarray = _NONE  # frequent ones, sorted
    pairs: np.ndarray = _NONE
    word_counts: np.ndarray = _NO_COUNTS
    word_tables: np.ndarray = _NO_COUNTS  # over all contexts
    word_parents: np.ndarray = _NO_COUNTS  # their tables in the parent restaurant
    pair_words: np.ndarray = _NO_COUNTS  # places in words
    pair_contexts: np.ndarray = _NO_COUNTS
    pair_counts: np.ndarray = _NO_COUNTS
    pair_tables: np.ndarray = _NO_COUNTS
    customers: np.ndarray = _NONE  # of each context
    tables: np.ndarray = _NONE
    tokens: int = 0
    distinct: int = 0
    parent_customers: int = 0
    parent_tables: int = 0
    discount: float = 0.5
    parent_discount: float = 0.5

    def opening(self, contexts: np.ndarray) -> np.ndarray:
        """The weight of a new table in each context."""
        return STRENGTH + self.discount * self.tables[contexts]

    def parent_opening(self) -> float:
        """The weight of a new table for one word in the parent restaurant."""
        return (STRENGTH + self.parent_discount * self.parent_tables) / (self.distinct + 1)

    def parent_chance(self, customers: np.ndarray, above: np.ndarray) -> np.ndarray:
        """The probability there of words with so many customers and tables."""
        return (customers - self.parent_discount * above + self.parent_opening()) / (STRENGTH + self.parent_customers)

    def spread_seating(self, history: list[Restaurants], customers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The next draw for what is spread over several pages, by the rules of
        :meth:`Page.seatings`: tables of the pairs, customers of the words in the
        parent and their tables there. ``customers`` are those of other pairs."""
        tables = np.minimum(self.pair_counts, 1)
        if history:
            known, draw = history[-1], len(history) - 1
            parent = known.parent_chance(known.word_tables, known.word_parents)[self.pair_words]
            tables = drawn_tables(self.pair_counts, known.opening(self.pair_contexts) * parent, known.discount, chance(self.pairs, draw))
        customers = customers.copy()
        np.add.at(customers, self.pair_words, tables)
        above = np.minimum(customers, 1)
        if history:
            above = drawn_tables(customers, np.full(len(customers), known.parent_opening()), known.parent_discount, chance(self.words, draw))
        return tables, customers, above


class Page:
    """One row of the ledger: some words with the contexts they follow."""

    def __init__(self, row: dict[str, bytes], frequent: Restaurants) -> None:
        self.words, sizes = unpacked(row["words"]), unpacked(row["word_pairs"]).astype(np.int64)
        self.starts = np.cumsum(sizes) - sizes
        self.word = np.repeat(np.arange(len(sizes)), sizes)  # of each pair
        self.contexts = unpacked(row["contexts"])
        self.own_counts = unpacked(row["counts"]).astype(np.int64)
        self.keys = pair_keys(self.words[self.word], self.contexts)
        self.shared, self.shared_at = among(self.words, frequent.words)
        self.split, self.split_at = among(self.keys, frequent.pairs)
        self.counts = self.own_counts.copy()
        if self.split.any():
            self.counts[self.split] = frequent.pair_counts[self.split_at[self.split]]

    def by_word(self, values: np.ndarray) -> np.ndarray:
        """Sums over each word's pairs on this page."""
        return np.add.reduceat(values, self.starts)

    def totals(self, values: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Values of the words; of those spread over several pages the known ones."""
        return np.where(self.shared, known[self.shared_at], values) if len(known) else values

    def parent_chance(self, known: Restaurants, customers: np.ndarray, above: np.ndarray) -> np.ndarray:
        """Each word's probability in the parent restaurant."""
        return known.parent_chance(self.totals(customers, known.word_tables), self.totals(above, known.word_parents))

    def seatings(self, history: list[Restaurants]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """One draw after the other, each given the last one and what was known
        of all words after it: every pair's tables, every word's customers in the
        parent and their tables there. The draws are the same each time, so none
        is stored. In the first one, every word has one table in each context.
        Pairs spread over several pages have no table here: they are seated once
        for all pages."""
        tables = np.where(self.split, 0, np.minimum(self.counts, 1))
        customers = self.by_word(tables)
        above = np.minimum(customers, 1)
        yield tables, customers, above
        for draw, known in enumerate(history):
            weight = known.opening(self.contexts) * self.parent_chance(known, customers, above)[self.word]
            tables = drawn_tables(np.where(self.split, 0, self.counts), weight, known.discount, chance(self.keys, draw))
            customers = self.by_word(tables)
            above = drawn_tables(customers, np.full(len(customers), known.parent_opening()), known.parent_discount, chance(self.words, draw))
            yield tables, customers, above


# --- The ledger ------------------------------------------------------------------


def _frequent(docs: DataFrame, rows: int) -> Restaurants:
    """Words and pairs that would fill a quarter of a ledger row or more."""
    if rows <= 1:
        return Restaurants()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"], CHUNK_BYTES):
                words, contexts, _ = tokens_of(chunk)
                for kind, keys in enumerate((words, pair_keys(words, contexts))):
                    found, n = np.unique(keys, return_counts=True)
                    often = n >= max(2, len(words) / (16 * rows))
                    yield _sums(kind, found[often], n[often])
                yield _sums(2, np.zeros(1, np.uint64), np.array([len(words)]))

    sample = docs.sample(FREQUENT_SAMPLE, seed=1).select("text").mapInArrow(count, _SUMS)
    summed = sample.groupBy("kind", "key").agg(F.sum("value").alias("value"))
    total = (summed.where("kind = 2").agg(F.sum("value")).first()[0]) or 0
    often = summed.where((F.col("kind") < 2) & (F.col("value") * 4 * rows >= total)).collect()
    words, pairs = (np.array(sorted(r.key % (1 << 64) for r in often if r.kind == kind), np.uint64) for kind in (0, 1))
    return Restaurants(words=words, pairs=pairs)


_SUMS = "kind int, key long, value long"


def _sums(kind: int, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.astype(np.uint64).view(np.int64)), pa.array(values.astype(np.int64))],
        ["kind", "key", "value"],
    )


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[list[dict]]:
    """Rows of a sorted table that share a key, together."""
    parts: list[dict] = []
    for batch in batches:
        for part in batch.to_pylist():
            if parts and parts[0][key] != part[key]:
                yield parts
                parts = []
            parts.append(part)
    if parts:
        yield parts


def _blocks(docs: DataFrame, rows: int, frequent: Restaurants) -> DataFrame:
    """The tokens of some documents for one ledger row each, sorted by word."""
    columns = ("words", "sizes", "contexts", "texts", "docs", "learn")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_ids = batch["doc_id"].fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            all_learn = batch["learn"].to_numpy(zero_copy_only=False)
            for chunk in chunks(batch["text"], CHUNK_BYTES):
                words, contexts, texts = tokens_of(chunk)
                ids = all_ids[chunk.first : chunk.first + len(chunk)].view(np.uint64)
                place = words.copy()
                spread = np.flatnonzero(among(words, frequent.words)[0])
                place[spread] = pair_keys(words[spread], contexts[spread])
                spread = spread[among(place[spread], frequent.pairs)[0]]
                place[spread] = mixed(ids[texts[spread]])
                row = ((place >> np.uint64(32)) * np.uint64(rows) >> np.uint64(32)).astype(np.uint16 if rows <= 1 << 16 else np.uint32)
                order = np.argsort(words)
                order = order[np.argsort(row[order], kind="stable")]
                row, words, contexts, texts = row[order], words[order], contexts[order], texts[order]
                bounds = np.append(np.flatnonzero(np.append(True, row[1:] != row[:-1])), len(row))
                out = []
                for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                    own = words[start:end]
                    first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                    present, index = np.unique(texts[start:end], return_inverse=True)
                    out.append((
                        packed(own[first]), packed(np.diff(np.append(first, end - start))), packed(contexts[start:end]), packed(index),
                        packed(np.diff(ids[present], prepend=np.uint64(0))), packed(all_learn[chunk.first + present]),
                    ))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[bounds[:-1]].astype(np.int64)), *(pa.array(c, pa.binary()) for c in zip(*out, strict=True))],
                    ["row", *columns],
                )

    return docs.mapInArrow(deal, "row long, " + ", ".join(f"{c} binary" for c in columns))


def _ledger(blocks: DataFrame) -> DataFrame:
    """All blocks of one row merged: words, the contexts before each with their
    counts in the learning documents, and the documents of every use."""

    def merge(parts: list[dict[str, bytes]]) -> list[bytes]:
        words = np.concatenate([np.repeat(unpacked(p["words"]), unpacked(p["sizes"])) for p in parts])
        contexts = np.concatenate([unpacked(p["contexts"]) for p in parts])
        ids = [np.cumsum(unpacked(p["docs"]), dtype=np.uint64) for p in parts]
        offsets = np.cumsum([0, *map(len, ids)])
        texts = np.concatenate([unpacked(p["texts"]).astype(np.uint32) + np.uint32(o) for p, o in zip(parts, offsets[:-1], strict=True)])
        learn = np.concatenate([unpacked(p["learn"]) for p in parts])
        order = np.lexsort((contexts, words))
        words, contexts, texts = words[order], contexts[order], texts[order]
        new_word = np.append(True, words[1:] != words[:-1])
        pairs = np.flatnonzero(new_word | np.append(True, contexts[1:] != contexts[:-1]))
        firsts = np.flatnonzero(new_word[pairs])
        return [packed(x) for x in (
            words[pairs][firsts], np.diff(np.append(firsts, len(pairs))), contexts[pairs],
            np.add.reduceat(learn[texts].astype(np.int64), pairs), np.diff(np.append(pairs, len(words))), texts,
            np.diff(np.concatenate(ids), prepend=np.uint64(0)),
        )]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _groups(batches, "row"):
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in merge(parts)], list(_LEDGER))

    return blocks.repartition("row").sortWithinPartitions("row").mapInArrow(gather, ", ".join(f"{c} binary" for c in _LEDGER))


# --- Learning and scoring ----------------------------------------------------------

_TABLES, _CUSTOMERS, _TOTALS, _WORD_COUNTS, _WORD_TABLES = range(5)


def _counted_pairs(ledger: DataFrame, frequent: Restaurants) -> Restaurants:
    """Word, context and count of every pair that is spread over several pages."""
    if not len(frequent.pairs):
        return frequent
    nothing = frequent._replace(pair_counts=np.zeros(len(frequent.pairs), np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                page = Page(row, nothing)
                columns = (page.split_at, page.shared_at[page.word], page.contexts, page.own_counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[page.split].astype(np.int64)) for x in columns], ["pair", "word", "context", "value"]
                )

    read = ledger.select("words", "word_pairs", "contexts", "counts").mapInArrow(count, "pair long, word long, context long, value long")
    words, contexts, counts = np.zeros((3, len(frequent.pairs)), np.int64)
    for r in read.groupBy("pair", "word", "context").agg(F.sum("value").alias("value")).collect():  # frequent pairs only
        words[r.pair], contexts[r.pair], counts[r.pair] = r.word, r.context, r.value
    return frequent._replace(pair_words=words, pair_contexts=contexts, pair_counts=counts)


def _round(ledger: DataFrame, frequent: Restaurants, history: list[Restaurants]) -> Restaurants:
    """One round of sampling over the whole ledger: what is known after it."""

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, totals = np.zeros((2, CONTEXTS), np.int64), np.zeros(8, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                page = Page(row, frequent)
                for tables, customers, above in page.seatings(history):
                    pass
                np.add.at(sums[0], page.contexts, tables)
                np.add.at(sums[1], page.contexts, page.own_counts)
                counts, own = page.by_word(page.own_counts), ~page.shared
                totals += [
                    counts.sum(), (counts[own] > 0).sum(), customers.sum(), above[own].sum(),
                    *((x == n).sum() for x in (page.own_counts[~page.split], customers[own]) for n in (1, 2)),
                ]
                yield _sums(_WORD_COUNTS, page.words[page.shared], counts[page.shared])
                yield _sums(_WORD_TABLES, page.words[page.shared], customers[page.shared])
        used = np.flatnonzero(sums[1])
        yield _sums(_TABLES, used, sums[0][used])
        if not history:  # later rounds only seat them anew
            yield _sums(_CUSTOMERS, used, sums[1][used])
        yield _sums(_TOTALS, np.arange(8), totals)

    read = ledger.select("words", "word_pairs", "contexts", "counts").mapInArrow(sweep, _SUMS)
    sums: list[dict[int, int]] = [{} for _ in range(5)]
    for r in read.groupBy("kind", "key").agg(F.sum("value").alias("value")).collect():  # contexts and frequent words
        sums[r.kind][r.key % (1 << 64)] = r.value

    def column(kind: int, keys: np.ndarray) -> np.ndarray:
        return np.array([sums[kind].get(int(k), 0) for k in keys], np.int64)

    tokens, distinct, parent_customers, parent_tables, *few = column(_TOTALS, np.arange(8)).tolist()
    word_counts, tables = column(_WORD_COUNTS, frequent.words), column(_TABLES, np.arange(CONTEXTS))
    pair_tables, word_tables, word_parents = frequent.spread_seating(history, column(_WORD_TABLES, frequent.words))
    np.add.at(tables, frequent.pair_contexts, pair_tables)
    few = [n + (x == k).sum() for n, (x, k) in zip(few, ((x, k) for x in (frequent.pair_counts, word_tables) for k in (1, 2)), strict=True)]
    # The share of customers that a discount takes, from how many words came once and twice.
    discount, parent_discount = (min(0.95, max(0.05, (once + 0.5) / (once + 2 * twice + 1))) for once, twice in (few[:2], few[2:]))
    return frequent._replace(
        word_counts=word_counts, word_tables=word_tables, word_parents=word_parents, pair_tables=pair_tables, tables=tables,
        customers=history[0].customers if history else column(_CUSTOMERS, np.arange(CONTEXTS)),
        tokens=tokens, distinct=distinct + int((word_counts > 0).sum()),
        parent_customers=parent_customers + int(pair_tables.sum()), parent_tables=parent_tables + int(word_parents.sum()),
        discount=discount, parent_discount=parent_discount,
    )


def _scored(ledger: DataFrame, history: list[Restaurants], samples: int, slices: int) -> DataFrame:
    """Each document's tokens, known tokens and log probabilities. Most pages
    hold a part of most documents, so a page's sums travel as arrays, one for
    each slice of the documents."""
    last, columns = history[-1], ("n_tokens", "n_known", "base_score", "score")

    def sent(pages: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        """The sums of some pages, first added up for each document."""
        ids, place = np.unique(np.concatenate([p[0] for p in pages]), return_inverse=True)
        sums = [np.bincount(place, np.concatenate(x)) for x in list(zip(*pages, strict=True))[1:]]
        own = ((mixed(ids) >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(own, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(own[order])) + 1)
        return pa.RecordBatch.from_arrays(
            [pa.array([own[p[0]] for p in parts]), pa.array([packed(np.diff(ids[p], prepend=np.uint64(0))) for p in parts]),
             *(pa.array([packed(x[p]) for p in parts]) for x in sums[:2]),
             pa.array([sums[2][p].tobytes() for p in parts]), pa.array([sums[3][p].astype(np.float32).tobytes() for p in parts])],
            ["slice", "doc_id", *columns],
        )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for row in batch.to_pylist():
                page, total = Page(row, last), 0.0
                draws = zip(page.seatings(history[:-1]), history, strict=True)
                for (tables, customers, above), known in list(draws)[-samples:]:
                    if page.split.any():
                        tables[page.split] = known.pair_tables[page.split_at[page.split]]
                    parent = page.parent_chance(known, customers, above)[page.word]
                    total = total + page.counts - known.discount * tables + known.opening(page.contexts) * parent
                chance = total / min(samples, len(history)) / (STRENGTH + last.customers[page.contexts])
                counts = page.totals(page.by_word(page.own_counts), last.word_counts)[page.word]
                base = (counts + 0.5) / (last.tokens + 0.5 * (last.distinct + 1))
                uses, texts = unpacked(row["pair_tokens"]), unpacked(row["token_docs"])
                ids = np.cumsum(unpacked(row["docs"]), dtype=np.uint64)
                held.append((ids, *(
                    np.bincount(texts, np.repeat(x, uses), len(ids)) for x in (np.ones(len(uses)), counts > 0, np.log10(base), np.log10(chance))
                )))
                if sum(len(p[0]) for p in held) > HELD_SUMS:
                    yield sent(held)
                    held = []
        if held:
            yield sent(held)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _groups(batches, "slice"):
            all_ids = np.concatenate([np.cumsum(unpacked(p["doc_id"]), dtype=np.uint64) for p in parts])
            ids, place = np.unique(all_ids.view(np.int64), return_inverse=True)
            counts = [np.concatenate([unpacked(p[c]) for p in parts]) for c in columns[:2]]
            logs = [np.frombuffer(b"".join(p[c] for p in parts), t) for c, t in zip(columns[2:], (np.float64, np.float32), strict=True)]
            sums = [np.bincount(place, x) for x in (*counts, *logs)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), *(pa.array(x.astype(np.int64)) for x in sums[:2]), *map(pa.array, sums[2:])], ["doc_id", *columns]
            )

    partial = ledger.mapInArrow(score, "slice long, doc_id binary, " + ", ".join(f"{c} binary" for c in columns))
    return partial.repartition("slice").sortWithinPartitions("slice").mapInArrow(
        add, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )


def language_scores(
    docs: DataFrame, folds: int = 5, held_out: int = 1, rounds: int = ROUNDS, samples: int = SAMPLES
) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``): ``held_out``,
    ``n_tokens`` (words and one end), ``n_known`` (those that the learning
    documents hold), ``train_tokens`` (all that was learnt from), ``base_score``
    (log10 probability by smoothed word counts alone), ``score`` (by the model)
    and ``perplexity`` (its inverse probability per token).

    The model learns from all documents but those whose id has a CRC-32 that
    leaves ``held_out`` when divided by ``folds``. Letters A to Z count as small.
    A NULL or empty text is an end alone. Rows that share an id, or have none,
    are scored as one document of several texts; one without an id is learnt from. An empty
    table gives no rows, and other columns are ignored. A rerun over the same
    files gives the same scores.
    """
    spark = docs.sparkSession
    away = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out, F.lit(False))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", (~away).alias("learn"))
    n, size = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    rows = max(1, round((n + size / 6) / ROW_TOKENS))
    path = scratch_folder(spark, "language-ledger")
    frequent = _frequent(texts, rows)
    _ledger(_blocks(texts, rows, frequent)).write.option("compression", "zstd").parquet(path)
    ledger = spark.read.schema(", ".join(f"{c} binary" for c in _LEDGER)).parquet(path)
    frequent = _counted_pairs(ledger, frequent)
    history: list[Restaurants] = []
    for _ in range(rounds):
        history.append(_round(ledger, frequent, history))
    sums = _scored(ledger, history, samples, slices=1 + n // SLICE_DOCUMENTS)
    return sums.select(F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), *sums.columns[1:]).select(
        "doc_id", away.alias("held_out"), "n_tokens", "n_known", F.lit(history[-1].tokens).cast("long").alias("train_tokens"),
        "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
