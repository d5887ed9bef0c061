"""Hashing the words of many texts at once with numpy, inside Spark tasks.

Works on the bytes of an Arrow string column. A polynomial over the bytes,
summed up once, gives the hash of any stretch as a difference; a finaliser
spreads its bits. Texts are taken a few at a time so that memory stays small;
one very long text is a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: White space, other ASCII controls and ASCII punctuation.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) <= n:
        size = max(n + 1, CHUNK_BYTES * 2)
        for name, base in (("up", _BASE), ("down", np.uint64(pow(int(_BASE), -1, 1 << 64)))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole 64-bit number."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Chunk:
    """Some texts in a row: ``first`` is the row of the first, text ``i`` is
    ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def chunks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The column's texts in chunks; NULL is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield Chunk(row, everything[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Polynomial sums; ``stretch_hashes`` turns two of them into a hash."""
    up, _ = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def gram_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """``stretch_hashes`` of the ``size`` bytes from every position on, without look-ups."""
    grams = sums[size:] - sums[:-size]
    return mixed(grams * powers(len(sums))[1][: len(grams)])


def word_hashes(chunk: Chunk, lower: bool = False, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each text's words begin in that array
    (one more entry than texts). ``between`` marks the bytes that part words."""
    data, n = TO_LOWER[chunk.data] if lower else chunk.data, len(chunk.data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(chunk) + 1, np.int64)
    solid = ~between[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    begins = chunk.bounds[:-1][chunk.bounds[:-1] < n]
    first[begins] = solid[begins]
    ends = chunk.bounds[1:][chunk.bounds[1:] > 0] - 1
    last[ends] = solid[ends]
    starts = np.flatnonzero(first)
    return stretch_hashes(prefix_sums(data), starts, np.flatnonzero(last) + 1), np.searchsorted(starts, chunk.bounds)
