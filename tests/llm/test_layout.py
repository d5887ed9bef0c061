"""Mixing and sharding: exact budgets, near-equal shards, nothing lost."""

import zlib
from collections import Counter, defaultdict

import pytest

from ratebook.llm.mixing import mixed_documents, mixed_pieces, mixture
from ratebook.llm.sharding import best_fit_decreasing, shard_documents, shard_index
from tests.llm.corpus import WORD, documents, rows, texts


def test_mixture_meets_its_budgets(spark):
    by_id = texts()
    docs = documents(spark, by_id)
    found = rows(mixture(docs))
    assert {i: r["size"] for i, r in found.items()} == {i: len(WORD.findall(t or "")) for i, t in by_id.items()}
    sources = {r["doc_id"]: r["source"] for r in docs.collect()}
    sizes, taken, target = Counter(), Counter(), {}
    for i, r in found.items():
        sizes[sources[i]] += r["size"]
        taken[sources[i]] += r["taken"]
        target[sources[i]] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    weights = {"s0": 1, "s1": 2, "s2": 3, "s3": 1, None: 2}
    full: set = set()
    while True:  # share out, fix what is over its limit, share out the rest again
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        level = rest / sum(w for s, w in weights.items() if s not in full)
        over = {s for s, w in weights.items() if s not in full and level * w > 3 * sizes[s]}
        if not over:
            break
        full |= over
    for s, w in weights.items():
        assert target[s] == pytest.approx(3 * sizes[s] if s in full else level * w)
        assert abs(taken[s] - target[s]) <= 1
    assert rows(mixture(docs.repartition(5))) == found
    mixed = mixed_documents(docs)
    assert mixed.columns == [*docs.columns, "position"]
    copies = Counter(r["doc_id"] for r in mixed.collect())
    assert copies == Counter({i: int(r["taken"] / r["size"] + 0.5) for i, r in found.items() if r["size"]})


def test_sources_alternate_through_the_mix(spark):
    own = [(None if i % 9 == 0 else i % 500, f"w{i % 450} " * 40, "abc"[i % 3], i) for i in range(900)]
    docs = spark.createDataFrame(own, "doc_id long, text string, source string, extra long")
    pieces = sorted(mixed_pieces(docs).collect(), key=lambda r: r["position"])
    share = {"a": 1 / 6, "b": 2 / 6, "c": 3 / 6}
    for start in range(0, len(pieces) - 2000, 2000):
        words = Counter()
        for r in pieces[start : start + 2000]:
            words[r["source"]] += r["words"]
        assert all(abs(words[s] / words.total() - share[s]) < 0.02 for s in share)
    assert len({r["position"] for r in pieces}) == len(pieces)
    mixed = sorted(mixed_documents(docs).collect(), key=lambda r: r["position"])
    assert {tuple(r)[:4] for r in mixed} <= set(own) and len({r["position"] for r in mixed}) == len(mixed)
    for start in range(0, len(mixed) - 200, 200):
        count = Counter(r["source"] for r in mixed[start : start + 200])
        assert all(abs(count[s] / 200 - share[s]) < 0.1 for s in share)


def test_empty_table(spark):
    none = documents(spark, texts()).limit(0)
    assert mixture(none).count() == 0 and shard_documents(none).count() == 0


def test_shards_are_even_and_keep_copies_together(spark):
    by_id = {i: f"text {i % 700} " * (i % 7 + 1) for i in range(900)} | {900: None, 901: ""}
    found = rows(shard_index(documents(spark, by_id), 4))
    in_shard, slots, groups = Counter(), defaultdict(list), defaultdict(set)
    for i, text in by_id.items():
        data, r = (text or "").encode(), found[i]
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        in_shard[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        groups[data].add(r["shard"])
    assert max(in_shard.values()) < 1.02 * min(in_shard.values()) and len(in_shard) == 4
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in groups.values())


def test_shards_hold_the_whole_documents(spark):
    own = [(None if i % 5 == 0 else i % 90, None if i == 7 else f"text {i % 80} " * (i % 7), f"s{i}", i * 37 % 101, "x") for i in range(200)]
    docs = spark.createDataFrame(own, "doc_id long, text string, source string, size long, shard string")
    for order in (None, "size"):
        found = shard_documents(docs, 4, order=order)
        assert found.columns == ["doc_id", "text", "source", "size", "shard", "slot"]
        found = found.collect()
        assert Counter(tuple(r)[:4] for r in found) == Counter(r[:4] for r in own)
        for shard in range(4):
            inside = sorted((r["slot"], r["size"]) for r in found if r["shard"] == shard)
            assert [slot for slot, _ in inside] == list(range(len(inside))) and inside
            assert order is None or [size for _, size in inside] == sorted(size for _, size in inside)


def test_a_group_larger_than_a_shard_fills_several(spark):
    found = rows(shard_index(documents(spark, {i: "same" if i < 600 else f"t{i}" for i in range(900)}), 4))
    sizes = Counter()
    for r in found.values():
        sizes[r["shard"]] += r["size"]
    assert len(found) == 900 and max(sizes.values()) < 1.1 * min(sizes.values())


def test_best_fit_takes_the_tightest_bin():
    assert best_fit_decreasing([7, 6, 3, 4], 10) == [0, 1, 0, 1]
    assert best_fit_decreasing([11, 2], 10) == [0, 1]
