"""Leaks, quality, toxicity and secrets: brute force and held-out accuracy."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest

from ratebook.llm.batches import chunks
from ratebook.llm.decontamination import benchmark_leaks, without_leaks
from ratebook.llm.quality_model import estimated_prior, features, quality_scores
from ratebook.llm.quality_rules import quality_verdicts
from ratebook.llm.secrets import all_spans, guess_cost, pattern_spans, secret_spans
from ratebook.llm.toxicity import toxicity_grades, without_toxic
from tests.llm.corpus import WORD, documents, prose, rows, texts


def test_leaks_equal_exact_containment(spark):
    by_id = texts()
    items = {n: " ".join(WORD.findall(by_id[i] or "")[5:45]) for n, i in enumerate(range(50, 70))}
    rare = WORD.findall(by_id[50])
    items |= {90: None, 91: "", 92: "too short", 93: "ONE", 94: "words stand alone", 95: " ".join(rare[3:5]), 96: " ".join(rare[3:7]), 97: rare[0]}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")

    def runs(text, n):
        words = (text or "").lower().split()
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    expected = set()
    for i, q in items.items():
        n = min(5, len((q or "").split()))
        wanted = runs(q, n) if n else set()
        common = {d: len(wanted & runs(t, n)) for d, t in by_id.items()} if wanted else {}
        expected |= {(d, i, len(wanted), c) for d, c in common.items() if 100 * c >= 80 * len(wanted)}
    assert {i for _, i, *_ in expected} >= {93, 94, 95, 96, 97}
    docs = documents(spark, by_id)
    assert {tuple(r) for r in benchmark_leaks(docs, table).collect()} == expected
    assert set(rows(without_leaks(docs, table))) == set(by_id) - {d for d, i, *_ in expected if i < 90}
    assert benchmark_leaks(docs, table.limit(0)).count() == 0


def labelled(spark):
    """Made-up labels: every third text shouts (bad), every fifth insults (toxic)."""
    rng, docs, labels = random.Random(5), {}, []
    for i in range(900):
        words = prose(rng, rng.randint(30, 90))
        if i % 3 == 0:
            words = [w.upper() + "!!" for w in words]
        if i % 5 == 0:
            for word in ("nitwit", "dunce"):
                words.insert(rng.randrange(len(words)), word)
        docs[i] = " ".join(words)
        labels.append((i, int(i % 3 > 0), int(i % 5 == 0)))
    docs |= {900: None, 901: "", 902: " \n"}
    labels += [(5000, 1, 0), (902, None, None)]
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_rules_count_and_tell_bad_text(spark):
    by_id, labels = labelled(spark)
    by_id |= {2000 + i: t for i, t in texts().items()}
    found = rows(quality_verdicts(documents(spark, by_id), labels))
    for i, text in by_id.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen: dict = {}
        for k, window in enumerate(windows):
            seen.setdefault(window, []).append(k)
        repeated = {k + j for starts in seen.values() if len(starts) > 1 for k in starts for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert (r["n_symbols"], r["n_dup_lines"]) == (sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    civil = [i for i in range(900) if i % 5]  # insults aren't in trusted text either
    assert sum(found[i]["kept"] == (i % 3 > 0) for i in civil) > 0.97 * len(civil)


def test_quality_model_on_the_held_out_fold(spark):
    by_id, labels = labelled(spark)
    found = rows(quality_scores(documents(spark, by_id), labels))
    unseen = [r for i, r in found.items() if r["held_out"] and i < 900]
    assert len(found) == len(by_id) and all(0 <= r["score"] <= 1 for r in found.values())
    assert sum(r["predicted"] == (r["doc_id"] % 3 > 0) for r in unseen) > 0.95 * len(unseen) > 100


def test_toxicity_on_unlabelled_texts(spark):
    by_id, labels = labelled(spark)
    docs, known = documents(spark, by_id), labels.where("doc_id % 2 = 0")
    found = rows(toxicity_grades(docs, known))
    unseen = [r for i, r in found.items() if i % 2 and i < 900]
    assert sum(r["toxic"] == (r["doc_id"] % 5 == 0) for r in unseen) > 0.98 * len(unseen)
    assert not any(found[i]["toxic"] for i in (900, 901))
    kept = without_toxic(docs, known)
    assert kept.columns == docs.columns and set(rows(kept)) == {i for i, r in found.items() if not r["toxic"]}
    assert not any(r["toxic"] for r in rows(toxicity_grades(docs, labels.limit(0))).values())


def test_secret_spans(spark):
    # All credentials here are made up for the test.
    by_id = {
        1: 'ü Api_Key: "abcdefgh12" and AKIAABCDEFGHIJKL34', 2: "token = short", 3: None, 4: "",
        5: "f" * 31 + " " + "0a" * 20, 6: "the pwd is kV9#tq2!Lm8z", 7: "the pwd is password2024",
    }
    found = {i: r["spans"] for i, r in rows(secret_spans(documents(spark, by_id))).items()}
    assert found == {
        1: "assign:2:22,access:28:46", 2: "", 3: "", 4: "", 5: "hex:32:72", 6: "guess:11:23", 7: "",
    }


def test_values_after_chained_and_prefixed_credential_words():
    # All credentials here are made up for the test.
    secret = "Xk9#mQ2$vL7!z"
    for before in (
        "login password: ", "DB_PASSWORD=", "dbpassword is ", "MYSQLPASS=", "auth token ", "login password:", "the pass ", "my_secret '",
    ):
        text = before + secret
        assert all_spans(text, pattern_spans(text)) == [(len(before), 3, len(text))], before
    assert all_spans("a compass southwestwards", []) == []


def test_patterns_are_cheaper_to_guess_than_noise():
    assert max(guess_cost("qwertyuiop"), guess_cost("password1987")) < 4 < guess_cost("kV9#tq2!Lm8z")
    assert guess_cost("abcabcabcabc") < guess_cost("abczkqhtbwxr")


def test_prose_and_simple_values_hold_no_secrets():
    """Made-up sentences and fillers after credential words."""
    for text in (
        "The login procedure was described.", "a secret agreement between them", "Each token represents one word",
        "login credentials: Documentation", "password " + "-" * 100, "auth = '" + "a" * 100 + "'", "the password is mother-in-law",
    ):
        assert all_spans(text, []) == [], text
    assert all_spans("login " + "-" * 40 + "Xk9#mQ2$vL7!z", [])


@pytest.mark.parametrize("text", ["token" + " " * 1_000_000, "token:" * 170_000, "token=abcd1234 " * 66_000, "login-" * 170_000])
def test_long_texts_of_credential_words_take_seconds(text):
    started = time.process_time()
    all_spans(text, pattern_spans(text))
    assert time.process_time() - started < 10


def test_secrets_among_prose_are_found():
    """Random made-up secrets behind random contexts: most are found, and
    nothing is found in the same texts with words in their place."""
    rng, found = random.Random(11), 0
    letters = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789#$%&*!"
    for _ in range(300):
        context = rng.choice(["password ", "The passphrase is ", "login: ", "auth=", "credentials '", "DB_PASSWD = "])
        secret = "".join(rng.choices(letters, k=12))
        text = f"Some words. {context}{secret} and more"
        found += any(s <= text.index(secret) + 1 and e >= text.index(secret) + 9 for s, _, e in all_spans(text, pattern_spans(text)))
        assert all_spans(f"Some words. {context.replace('=', ' ').replace('DB_PASSWD', 'login')}something and more", []) == []
    assert found >= 0.9 * 300


def test_a_text_scores_alike_beside_any_other():
    """Features must not depend on the texts of the same batch."""
    own = "a b a b again"
    alone, *beside = [features(next(chunks(pa.array([*others, own]))))[-1] for others in ([], ["b"], ["again a"], [""])]
    assert all((alone == other).all() for other in beside)


def test_the_share_of_good_text_needs_no_bad_labels():
    rng = np.random.default_rng(2)
    good, bad = rng.normal(1, 0.3, (3000, 4)), rng.normal(-1, 0.3, (3000, 4))
    for share in (0.3, 0.8):
        n = int(3000 * share)
        assert estimated_prior(good, np.concatenate([rng.normal(1, 0.3, (n, 4)), bad[n:]])) == pytest.approx(share, abs=0.05)
