"""Runs against a search through every period and start."""

import random

from ratebook.llm.periodic import periodic_runs, runs_of
from tests.llm.corpus import WORD, documents, rows, texts


def by_hand(words, least):
    """For each period, every maximal stretch in which words that far apart are
    equal; the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_of_short_alphabets_equal_a_full_search():
    rng = random.Random(6)
    for _ in range(400):
        words = [rng.randrange(rng.randint(1, 3)) for _ in range(rng.randint(0, 60))]
        words += words[-rng.randint(1, 9) :] * rng.randint(0, 4)
        least = rng.choice([2, 5, 12])
        assert runs_of(words, least) == by_hand(words, least)


def test_documents_collapse_to_their_first_periods(spark):
    rng = random.Random(7)
    by_id = texts() | {300: "x " * 30 + "y", 301: "a b c d e f " * 2, 302: "a b c d e f a b c d e"}
    for i in range(310, 340):
        part = (by_id[rng.randrange(60)] or "").split()
        at = rng.randrange(len(part))
        by_id[i] = "\n".join(part[:at] + part[at:] * rng.randint(2, 4) + part[: rng.randint(0, 20)])
    found, n = rows(periodic_runs(documents(spark, by_id))), 0
    for i, text in by_id.items():
        words = WORD.findall(text or "")
        runs = by_hand(words, 12) if len(words) < 2000 else []
        kept = [w for k, w in enumerate(words) if not any(s + p <= k < s + n for s, n, p in runs)]
        assert (found[i]["n_words"], [tuple(r) for r in found[i]["runs"]], found[i]["collapsed"]) == (len(words), runs, " ".join(kept))
        n += len(runs)
    assert n > 20
    assert (found[300]["collapsed"], found[301]["collapsed"], len(found[302]["runs"])) == ("x y", "a b c d e f", 0)


def test_repeated_rows_and_an_empty_table(spark):
    docs = documents(spark, {1: "go " * 20})
    twice = periodic_runs(docs.union(docs)).collect()
    assert len(twice) == 2 and twice[0] == twice[1]
    assert periodic_runs(docs.limit(0)).count() == 0
