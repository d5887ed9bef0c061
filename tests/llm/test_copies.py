"""Near-copy links, repeated passages and repeated lines against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest

from ratebook.llm.jaccard import near_copies, one_of_each
from ratebook.llm.lines import without_repeated_lines
from ratebook.llm.repeats import LENGTH, SORT_BYTES, by_size, without_repeats
from ratebook.llm.suffixes import suffix_array
from ratebook.session import materialize
from tests.llm.corpus import WORD, documents, lowered, rows, texts


def shingles(text, length):
    words = WORD.findall(lowered(text or ""))
    if len(words) < length:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def test_components_equal_all_pairs(spark):
    by_id = texts()
    sets = {i: shingles(t, 4) for i, t in by_id.items()}
    component = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    found = rows(near_copies(documents(spark, by_id)))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), component[i]) for i in sets}
    assert len(set(component.values())) < len(component)


def test_large_blocks_are_compared_in_parts(spark, monkeypatch):
    whole = rows(near_copies(documents(spark, texts())))
    monkeypatch.setattr("ratebook.llm.jaccard.PART_DOCUMENTS", 2)
    assert rows(near_copies(documents(spark, texts()))) == whole


def test_empty_texts_under_a_repeated_id_leave_its_links(spark):
    words = [f"w{i}" for i in range(60)]
    texts_of = [(1, " ".join(words)), (1, ""), (1, None), (2, " ".join([*words, "end"])), (3, "alone")]
    found = near_copies(spark.createDataFrame(texts_of, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 1), (1, 0, 1), (1, 57, 1), (2, 58, 1), (3, 1, 3)]


def test_one_document_of_each_group_stays(spark):
    by_id = {1: "a b c d e f g h", 2: "A b c d e f g h", 3: None, 4: "", 5: "other words stand here now"}
    docs = documents(spark, by_id)
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(rows(kept)) == [1, 3, 4, 5]


def test_suffix_array_sorts_suffixes():
    rng = np.random.default_rng(3)
    for _ in range(100):
        text = rng.integers(97, 97 + rng.integers(1, 4), rng.integers(0, 60)).astype(np.uint8)
        data = text.tobytes()
        assert suffix_array(text).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


@pytest.mark.parametrize("sort_bytes", [SORT_BYTES, 600])
def test_repeated_passages_go_byte_by_byte(spark, monkeypatch, sort_bytes):
    sorted_runs = []

    def seen_by_size(edges):
        sorted_runs.append(by_size(edges))
        return sorted_runs[-1]

    monkeypatch.setattr("ratebook.llm.repeats.SORT_BYTES", sort_bytes)
    monkeypatch.setattr("ratebook.llm.repeats.by_size", seen_by_size)
    rng = random.Random(4)
    phrase = "a phrase of eighty bytes that many texts share, each in its own surroundings ..."
    by_id = texts() | {200 + i: "".join(rng.choices("abcdef", k=90)) + phrase + "xy"[i % 2] * 25 + str(i) * 20 for i in range(30)}
    found, seen = rows(without_repeats(documents(spark, by_id))), set()
    [(small, large)] = sorted_runs
    sizes = [r[1] for r in small.groupBy("anchor").sum("size").collect()]
    assert max(sizes) <= sort_bytes and (large.count() > 0) == (sort_bytes == 600)
    for i in sorted(by_id):
        data = (by_id[i] or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - LENGTH + 1):
            window = data[start : start + LENGTH]
            if window in seen:
                gone[start : start + LENGTH] = b"\1" * LENGTH
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        r = found[i]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(data), sum(gone), len(re.findall(b"\1+", gone)))
        assert (r["kept"], r["kept_sha256"]) == (kept, hashlib.sha256(kept).hexdigest())


def test_runs_of_windows_are_found_once(spark, monkeypatch):
    plans = []

    def seen(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    monkeypatch.setattr("ratebook.llm.repeats.materialize", seen)
    without_repeats(documents(spark, texts()))
    finding = [plan.count("MapInArrow find(") for plan in plans]
    assert sum(finding) == 1


def one_edit(a: tuple[str, ...], b: tuple[str, ...]) -> bool:
    """Whether changing, adding or taking out at most one word turns a into b."""
    same = [x == y for x, y in zip(a, b)]
    start = same.index(False) if False in same else len(same)
    return abs(len(a) - len(b)) <= 1 and (a[start + 1 :] == b[start + 1 :] or a[start + 1 :] == b[start:] or a[start:] == b[start + 1 :])


def test_lines_equal_but_for_a_word_go(spark):
    by_id = texts() | {
        100: "one two three four five six\none two three four six five\ntwo three four five six seven",
        101: "one two three five six\nnine two three four five six\nu a b a c a e\nu a c a b a e",
        102: "Home\nContact us\n\nHome  \n\none two three four",
        103: "Contact  us\nContact me\none two three four\nHome",
    }
    found, seen = rows(without_repeated_lines(documents(spark, by_id))), []
    for i in sorted(by_id):
        lines, gone = (by_id[i] or "").split("\n"), []
        for n, line in enumerate(lines):
            words = tuple(WORD.findall(line))
            if words in seen or len(words) >= 5 and any(len(other) >= 5 and one_edit(words, other) for other in seen):
                gone.append(n)
            if words:
                seen.append(words)
        assert found[i]["removed"] == gone
        assert found[i]["text"] == "\n".join(x for n, x in enumerate(lines) if n not in gone)
    assert (found[100]["removed"], found[101]["removed"]) == ([], [0, 1])
    assert (found[102]["removed"], found[103]["removed"]) == ([3], [0, 2, 3])


def test_empty_tables(spark):
    none = documents(spark, texts()).limit(0)
    for job in (near_copies, without_repeats, without_repeated_lines):
        assert job(none).count() == 0
