"""The language model: exact counts, proper probabilities, held-out texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from ratebook.llm import language_model
from ratebook.llm.language_model import drawn_tables, language_scores
from tests.llm.corpus import WORD, documents, lowered, rows, texts


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 1


def tokens(text):
    return [*WORD.findall(lowered(text or "")), None]


def check_counts(by_id, found):
    """All columns but the model's own against plain counting."""
    counts = Counter(t for i, text in by_id.items() if not held_out(i) for t in tokens(text))
    total = sum(counts.values())
    for i, text in by_id.items():
        r, own = found[i], tokens(text)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held_out(i), len(own), sum(counts[t] > 0 for t in own), total
        )
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert math.isclose(r["perplexity"], 10 ** (-r["score"] / len(own)), rel_tol=1e-9)


def chained(seed, n):
    """Made-up texts in which each word has a few likely successors."""
    rng = random.Random(seed)
    after = {w: [rng.randrange(300) for _ in range(3)] for w in range(300)}
    out = {}
    for i in range(n):
        word, words = rng.randrange(300), []
        for _ in range(rng.randint(20, 80)):
            words.append(f"w{word}")
            word = rng.choice(after[word]) if rng.random() < 0.9 else rng.randrange(300)
        out[i] = " ".join(words)
    return out


def test_counts_and_scores_of_odd_texts(spark):
    by_id = texts()
    found = rows(language_scores(documents(spark, by_id)))
    check_counts(by_id, found)
    assert all(r["score"] < 0 for r in found.values())


def test_held_out_texts_are_likelier_than_by_word_counts(spark):
    by_id = chained(8, 500)
    found = rows(language_scores(documents(spark, by_id)))
    away = [r for r in found.values() if r["held_out"]]
    assert len(away) > 50
    assert sum(r["score"] for r in away) > 0.75 * sum(r["base_score"] for r in away)


def test_words_spread_over_pages_count_as_one(spark, monkeypatch):
    by_id = chained(9, 300) | {1000 + i: "of the same of the same" for i in range(300)}
    docs = documents(spark, by_id)
    whole = rows(language_scores(docs))
    monkeypatch.setattr(language_model, "ROW_TOKENS", 2_000)
    monkeypatch.setattr(language_model, "FREQUENT_SAMPLE", 1.0)
    monkeypatch.setattr(language_model, "SLICE_DOCUMENTS", 100)
    spread = rows(language_scores(docs))
    check_counts(by_id, spread)
    for i, r in whole.items():
        assert math.isclose(r["score"], spread[i]["score"], rel_tol=0.1)


def test_scores_do_not_depend_on_the_split(spark, monkeypatch):
    by_id = chained(12, 200) | {1000 + i: "of the same of the same " * (1 + i % 5) for i in range(300)}
    docs = documents(spark, by_id)
    monkeypatch.setattr(language_model, "FREQUENT_SAMPLE", 1.0)
    whole = rows(language_scores(docs))
    original, frequent = language_model._frequent, []
    monkeypatch.setattr(language_model, "_frequent", lambda *given: frequent.append(original(*given)) or frequent[-1])
    monkeypatch.setattr(language_model, "ROW_TOKENS", 2_000)
    spread = rows(language_scores(docs))
    assert len(frequent[0].words) > 2 and len(frequent[0].pairs) > 2
    for i, r in whole.items():
        assert math.isclose(r["score"], spread[i]["score"], rel_tol=1e-5)
        assert math.isclose(r["base_score"], spread[i]["base_score"], rel_tol=1e-9)


def test_probabilities_of_all_next_words_sum_to_one(spark, monkeypatch):
    seen = []
    original = language_model._scored
    monkeypatch.setattr(language_model, "_scored", lambda *given, **more: seen.append(given[:2]) or original(*given, **more))
    language_scores(documents(spark, chained(10, 100)))
    [(ledger, history)] = seen
    [row] = [r.asDict() for r in ledger.collect()]
    page, known = language_model.Page(row, history[-1]), history[-1]
    tables, customers, above = list(page.seatings(history[:-1]))[-1]
    parent = page.parent_chance(known, customers, above)
    unknown = (1 + known.parent_discount * known.parent_tables) / (known.distinct + 1) / (1 + known.parent_customers)
    assert parent[customers > 0].sum() + unknown == pytest.approx(1)
    own = np.bincount(page.contexts, page.counts - known.discount * tables, language_model.CONTEXTS)
    assert own + 1 + known.discount * known.tables == pytest.approx(1 + known.customers)


def test_tables_follow_their_distribution():
    """Five customers of one word, against all ways to seat them one by one."""
    discount, opening, n = 0.4, 0.7, 5
    weights = {1: 1.0}
    for seated in range(1, n):
        following = Counter()
        for t, w in weights.items():
            following[t] += w * (seated - discount * t)
            following[t + 1] += w * opening
        weights = following
    drawn = drawn_tables(np.full(100_000, n), np.full(100_000, opening), discount, np.random.default_rng(1).random(100_000))
    for t, w in weights.items():
        assert (drawn == t).mean() == pytest.approx(w / sum(weights.values()), abs=0.01)
    assert drawn_tables(np.array([0, 1, 5_000]), np.ones(3), discount, np.full(3, 0.5))[:2].tolist() == [0, 1]


def test_repeated_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a"), (None, "b"), (2, None)], "doc_id long, text string")
    assert {(r.doc_id, r.n_tokens) for r in language_scores(docs).collect()} == {(1, 5), (None, 2), (2, 1)}
    assert language_scores(docs.limit(0)).count() == 0
