"""Suffix arrays by induced sorting, with numpy arrays in place of loops over bytes.

A suffix is smaller (S) or larger (L) than the one after it. An S suffix after
an L one is leftmost-smaller. Once those few are in order, one pass over the
buckets of first bytes puts all L suffixes in order and a second one all S
suffixes. Each pass takes a bucket at a time, as whole arrays.
"""

from __future__ import annotations

import numpy as np

from gustline.llm.words import piece_hashes

BYTES = 256


def classify(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which suffixes are smaller than their successor, and the leftmost-smaller positions.

    The end of the text counts as smaller than any byte.
    """
    n = len(text)
    rises = np.empty(n, np.int8)
    rises[:-1] = (text[1:] > text[:-1]).astype(np.int8) - (text[1:] < text[:-1]).astype(np.int8)
    rises[-1] = -1
    # Within a run of equal bytes, the next different byte decides.
    decided = np.where(rises != 0, np.arange(n, dtype=np.int32), n - 1)
    decided = np.minimum.accumulate(decided[::-1])[::-1]
    smaller = rises[decided] > 0
    return smaller, np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1


def by_byte(positions: np.ndarray, text: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Split positions by the byte there, keeping their order."""
    byte = text[positions]
    positions = positions[np.argsort(byte, kind="stable")]
    ends = np.cumsum(np.bincount(byte, minlength=BYTES))
    return [(b, positions[ends[b] - c : ends[b]]) for b, c in enumerate(np.diff(ends, prepend=0)) if c]


def induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order all suffixes from ``leftmost``, the leftmost-smaller ones in order."""
    seeds = dict(by_byte(leftmost, text))
    larger: list[list[np.ndarray]] = [[] for _ in range(BYTES)]
    rest: list[list[np.ndarray]] = [[] for _ in range(BYTES)]

    def pull(source: np.ndarray, kind: bool, into: list[list[np.ndarray]]) -> None:
        before = source[source > 0] - 1
        for byte, found in by_byte(before[smaller[before] == kind], text):
            into[byte].append(found)

    def settle(found: list[np.ndarray], kind: bool, into: list[list[np.ndarray]]) -> np.ndarray:
        """All of a bucket, which also grows by what it induces into itself."""
        waves = []
        while found:
            waves.append(np.concatenate(found))
            found.clear()
            pull(waves[-1], kind, into)
        return np.concatenate(waves) if waves else np.zeros(0, np.int64)

    # The last suffix is L and follows from the end of the text.
    larger[text[-1]].append(np.array([len(text) - 1]))
    front, back = [], []
    for byte in range(BYTES):
        front.append(settle(larger[byte], False, larger))
        if byte in seeds:
            pull(seeds[byte], False, larger)
    for byte in reversed(range(BYTES)):
        back.append(settle(rest[byte], True, rest)[::-1])
        pull(front[byte][::-1], True, rest)
    return np.concatenate([part for pair in zip(front, reversed(back), strict=True) for part in pair])


def rank_names(names: np.ndarray, reach: int) -> np.ndarray:
    """Ranks of the suffixes of a string of names by their first ``reach`` names.

    Names are joined into longer ones, which are ranked and joined in turn until
    they reach far enough or no two are equal.
    """
    span, top = 1, int(names.max()) + 1
    while span < reach and top < len(names):
        bits = top.bit_length()
        width = min(62 // bits, 4)
        joined = np.zeros(len(names), np.int64)
        for k in range(width):
            after = np.zeros(len(names), np.int64)
            after[: max(len(names) - k * span, 0)] = names[k * span :] + 1
            joined = (joined << bits) | after
        different, names = np.unique(joined, return_inverse=True)
        span, top = span * width, len(different)
    return names


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes in order of their first ``depth`` bytes (default: all)."""
    if not len(text):
        return np.zeros(0, np.int64)
    smaller, leftmost = classify(text)
    if len(leftmost):
        # Inducing from any order sorts the substrings between leftmost-smaller positions.
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        order = induce(text, smaller, leftmost)
        order = order[is_leftmost[order]]
        ends = np.append(leftmost[1:] + 1, len(text))
        index = np.zeros(len(text), np.int64)
        index[leftmost] = np.arange(len(leftmost))
        hashes = piece_hashes(text, leftmost, ends, lower=False)
        hashes[-1] += np.uint64(1)  # the end of the text belongs to the last one
        sorted_hashes = hashes[index[order]]
        names = np.empty(len(leftmost), np.int64)
        names[index[order]] = np.cumsum(np.append(False, sorted_hashes[1:] != sorted_hashes[:-1]))
        # Leftmost-smaller positions are at least two bytes apart.
        ranks = rank_names(names, len(text) if depth is None else depth // 2 + 1)
        leftmost = leftmost[np.argsort(ranks, kind="stable")]
    return induce(text, smaller, leftmost)


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int, restart: np.ndarray) -> np.ndarray:
    """For each position, the bytes its suffix shares with the one before it in ``order``.

    Where a position and its neighbour in the order both follow directly on a
    position and neighbour with equal first bytes, the value is one less than there, so only the other positions,
    and those in ``restart``, are compared byte by byte. Values are exact up to ``limit``
    less the distance from the last compared position.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    compared = np.ones(n, bool)
    compared[1:] = (before[:-1] < 0) | (before[1:] != before[:-1] + 1) | (text[:-1] != text[before[:-1]])
    compared[restart] = True
    at = np.flatnonzero(compared)
    other = before[at]
    shared = np.zeros(len(at), np.int64)
    padded = np.concatenate((text, np.zeros(limit + 8, np.uint8)))
    words = np.ndarray(n + limit, np.uint64, padded, strides=(1,))
    live = np.flatnonzero(other >= 0)
    for step in range(0, limit, 8):
        differ = words[at[live] + step] ^ words[other[live] + step]
        # The lowest set bit of the difference lies in the first unequal byte.
        low = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 8, np.bitwise_count(low - np.uint64(1)) >> 3)
        shared[live] += equal
        live = live[equal == 8]
    shared = np.minimum(shared, n - np.maximum(at, other))
    last = np.cumsum(compared) - 1
    return np.maximum(shared[last] - (np.arange(n) - at[last]), 0)
