"""Finding credentials in texts.

Three patterns find assigned credentials, cloud access keys and long hex
strings. Beyond them, the value that follows a credential word is judged by how
many guesses an attacker would need: a minimum-cost segmentation into common
words, dates, repeats, keyboard walks and brute-force spans, found by dynamic
programming. Values that are easy to guess are ordinary words, not secrets, and
so is a value of small letters alone: prose says "a secret agreement".
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

ASSIGNED = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG_HEX = re.compile(r"[0-9a-f]{32}")
KINDS = ("assign", "access", "hex", "guess")

#: A credential word, also at the end of a longer name, and a separator. The value
#: after it is only looked at, since it may be a credential word itself. "pass" and
#: "bearer" end ordinary words ("compass"), so inside a name they need ":" or "=".
CONTEXT = re.compile(
    r"""(?ai:(?:pass(?:word|wd|phrase|code)|pwd|secret|token|api[_-]?key|private[_-]?key|access[_-]?key|credentials?|auth|login|(?:pass|bearer)(?:(?<![a-z]pass)(?<![a-z]bearer)|(?=["']?\x20*+[:=]))))["']?(?:\x20*+[:=]\x20*+|\x20++(?:is\x20++)?+)["']?(?=[!-~]{8})"""
)
VALUE = re.compile(r"[!-~]+")
#: Letters alone, all small or only the first one large, read as a word.
PLAIN_WORD = re.compile(r"[A-Za-z]?[a-z]*(?:[-'][a-z]+)*")
#: Guesses, as a power of ten, from which a value counts as a secret.
SECRET_FROM = 12.0
LONGEST_PART = 24

#: Words common in passwords and in prose after a credential word, most common first.
COMMON_WORDS = (
    "password the is and to of for in your you with that must this be not was are required example"
    " admin login user welcome letmein monkey dragon master hello test secret token access key root"
    " changeme default sunshine princess football baseball shadow superman iloveyou trustno computer"
    " internet service system server database public private account reset email name value string"
    " none null true false undefined placeholder redacted here enter insert please"
).split()
KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
WORD_COST = {w: math.log10(rank + 1) for rank, w in enumerate(COMMON_WORDS, 1)}
NEXT_KEYS = {(a, b) for row in KEYBOARD_ROWS for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d", re.A)
REPEAT = re.compile(r"(.+?)\1+", re.S)
REPEATED = re.compile(r"(.{1,16}?)\1{2,}", re.S)


def _char_cost(char: str) -> float:
    return 1.0 if char.isdigit() else math.log10(26) if char.isalpha() else math.log10(33)


def _part_cost(part: str) -> float | None:
    """Cost of a part that follows a pattern; None if it follows none."""
    lower, costs = part.lower(), []
    case = 0.0 if part == lower else 0.5
    if lower in WORD_COST:
        costs.append(WORD_COST[lower] + case)
    if len(part) >= 4 and DATE.fullmatch(part):
        costs.append(math.log10(365) + 2 if len(part) > 4 else 2.0)
    if len(part) >= 3 and (m := REPEAT.fullmatch(part)):
        costs.append(sum(map(_char_cost, m[1])) + math.log10(len(part) / len(m[1])))
    if len(part) >= 3 and all(pair in NEXT_KEYS for pair in zip(lower, lower[1:])):
        costs.append(2.0 + math.log10(len(part)) + case)
    return min(costs, default=None)


def guess_cost(value: str, enough: float = math.inf) -> float:
    """Guesses needed for ``value``, as a power of ten, by its cheapest
    segmentation. Stops early once no segmentation can stay below ``enough``.
    What repeats more than twice in a row counts as if it stood there twice."""
    value = REPEATED.sub(r"\1\1", value)
    best = [0.0]
    for end in range(1, len(value) + 1):
        cost = best[end - 1] + _char_cost(value[end - 1])
        for start in range(max(0, end - LONGEST_PART), end):
            if best[start] < cost and (part := _part_cost(value[start:end])) is not None:
                cost = min(cost, best[start] + part + (0.3 if start else 0.0))
        best.append(cost)
        if min(best[-LONGEST_PART:]) >= enough:
            return min(best[-LONGEST_PART:])
    return best[-1]


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the three patterns find, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    at = 0
    while first := LONG_HEX.search(text, at):  # a run of 32 starts where a maximal run does
        at = HEX.match(text, first.start()).end()
        found.append((first.start(), 2, at))
    return sorted(found)


def all_spans(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """``base`` and the hard-to-guess values after credential words that no span of it covers."""
    starts, reach = [span[0] for span in base], list(accumulate((span[2] for span in base), max))
    added: list[tuple[int, int, int]] = []
    run_end = easy_until = 0
    for m in CONTEXT.finditer(text):
        start = m.end()
        if start >= run_end:
            run_end = VALUE.match(text, start).end()
        if start < easy_until:  # the end of a value that is easy to guess as a whole
            continue
        value = text[start:run_end].rstrip("\"'.,;:!?)")
        end = start + len(value)
        before = bisect_left(starts, end)
        if len(value) < 8 or PLAIN_WORD.fullmatch(value) or before and reach[before - 1] > start:
            continue
        if guess_cost(value, SECRET_FROM) < SECRET_FROM:
            easy_until = run_end
            continue
        if added and start < added[-1][2]:  # a value that holds a credential word and its value
            if guess_cost(text[added[-1][0] : m.start()], SECRET_FROM) >= SECRET_FROM:
                continue
            added.pop()
        added.append((start, 3, end))
    return sorted(base + added)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``; the spans found by each pattern,
    ``n_assign``, ``n_access``, ``n_hex``; ``base_sha256``, a digest of those
    spans; and ``spans``, all of them with the hard-to-guess values added, as
    ``kind:start:end`` in code points. NULL and empty texts have none. Each
    repeated row gets its own."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, spans = ([], [], []), [], []
            for scalar in batch["text"]:
                text = scalar.as_py() or ""
                base = pattern_spans(text)
                for k in range(3):
                    counts[k].append(sum(span[1] == k for span in base))
                digests.append(hashlib.sha256(_joined(base).encode()).hexdigest())
                spans.append(_joined(all_spans(text, base)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )
