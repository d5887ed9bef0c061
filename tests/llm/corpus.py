"""Small made-up corpora with odd rows, and plain words for brute-force checks."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words long, key string"


def prose(rng: random.Random, n: int) -> list[str]:
    return [rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice(["", "x", "yz", "Ü", "."]) for _ in range(n)]


def texts(seed: int = 1) -> dict[int, str | None]:
    """Texts by id: fresh ones, exact and near copies, shared passages, lines
    that differ in a word, repeated runs, one very long text, empty and NULL."""
    rng = random.Random(seed)
    out: dict[int, str | None] = {}
    for i in range(60):
        words = prose(rng, rng.randint(1, 120))
        for at in range(9, len(words), 10):
            words[at] += "\n"
        out[i] = " ".join(words)
    full = [i for i in range(60) if len(WORD.findall(out[i])) > 60]
    for i in range(60, 80):
        words = out[rng.choice(full)].split(" ")
        if i % 3:
            words[rng.randrange(len(words))] = "changed"
        if i % 5 == 0:
            words.insert(3, "added")
        out[i] = " ".join(words)
    out[80] = out[full[0]][:300] + " between " + out[full[1]][-300:]
    out[81] = "again and again " * 40
    out[82] = " ".join(prose(rng, 20_000))
    out |= {83: None, 84: "", 85: " \n\t ", 86: "one", 87: "\n\nsome words stand alone here\n", 88: "a" * 500}
    return out


def documents(spark, by_id: dict[int, str | None]):
    """The texts as a table with a NULL source and extra columns whose names
    the operators use themselves."""
    rows = [(i, t, None if i % 11 == 0 else f"s{i % 4}", -1, "other") for i, t in by_id.items()]
    return spark.createDataFrame(rows, SCHEMA)


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def rows(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}
