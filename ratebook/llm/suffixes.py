"""A suffix array by two-stage sorting, on numpy arrays.

Only suffixes smaller than their successors are sorted directly. The others
follow from one scan over the 256 first-byte buckets: a suffix larger than its
successor has its place as soon as its successor has one, so the scan puts the
predecessors of everything it passes into their buckets in the order it meets
them. Suffixes are told apart by their first ``depth`` bytes.
"""

from __future__ import annotations

import numpy as np


def eight_bytes(text: np.ndarray, depth: int) -> np.ndarray:
    """At each position the next eight bytes as one number; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(depth + 16, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        padded = (padded[:-step] << np.uint64(8 * step)) | padded[step:]
    return padded


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one a byte later. In a run of one
    byte, the byte after the run decides for all."""
    n = len(text)
    changes = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    run = np.searchsorted(changes, np.arange(n))
    after = np.append(text, 0)[changes + 1].astype(np.int64)
    after[-1] = -1
    return text < after[run]


def _sorted_directly(places: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    order = places[np.argsort(words[places], kind="stable")]
    keys = words[order]
    for offset in range(8, depth, 8):
        group = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])]) if offset == 8 else group
        sizes = np.bincount(group)
        tied = np.flatnonzero(sizes[group] > 1)
        if not len(tied):
            break
        own, key = group[tied], words[order[tied] + offset]
        falls = own[1:][(own[1:] == own[:-1]) & (key[1:] < key[:-1])]
        if len(falls):  # most groups are in order already, since their bytes are the same
            mixed_up = np.zeros(len(sizes), bool)
            mixed_up[falls] = True
            part = np.flatnonzero(mixed_up[own])
            again = part[np.lexsort((key[part], own[part]))]
            order[tied[part]], key[part] = order[tied[again]], key[again]
        new = np.ones(len(group), bool)
        new[1:] = group[1:] != group[:-1]
        new[tied[1:]] |= (own[1:] != own[:-1]) | (key[1:] != key[:-1])
        group = np.cumsum(new) - 1
    return order


def suffix_array(text: np.ndarray, depth: int = 100) -> np.ndarray:
    """Start positions of all suffixes in order of their first ``depth`` bytes."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    small = _smaller_than_next(text)
    direct = _sorted_directly(np.flatnonzero(small), eight_bytes(text, depth), depth)
    direct_ends = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[n - 1]].append(np.array([n - 1]))  # its successor is empty, the least of all
    out = []
    for byte in range(256):
        met = waiting[byte]
        own = direct[direct_ends[byte] : direct_ends[byte + 1]]
        at = 0
        while at < len(met) or own is not None:
            if at < len(met):  # larger than their successors: first in the bucket
                part, at = met[at], at + 1
            else:
                part, own = own, None
            out.append(part)
            before = part[part > 0] - 1
            before = before[~small[before]]
            first = text[before]
            same = before[first == byte]
            if len(same):
                met.append(same)
            later = first != byte
            if later.any():
                before, first = before[later], first[later]
                by_byte = np.argsort(first, kind="stable")
                before, first = before[by_byte], first[by_byte]
                starts = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
                for start, end in zip(starts, np.append(starts[1:], len(first)), strict=True):
                    waiting[first[start]].append(before[start:end])
    return np.concatenate(out)


def equal_neighbours(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix has at least ``length`` bytes in common with the one
    before it in ``order``."""
    words = eight_bytes(text, length)
    equal = np.zeros(len(order), bool)
    left = np.arange(1, len(order))
    for offset in [*range(0, length - 8, 8), length - 8]:
        left = left[words[order[left] + offset] == words[order[left - 1] + offset]]
    equal[left] = True
    return equal
