"""Words and word shingles of many texts at once, as numpy arrays over their bytes.

Texts arrive as Arrow columns, whose bytes lie end to end in one buffer. Words
are runs of bytes other than space, tab and line breaks; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from gustline.llm.common import mix64

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# An odd number, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15


@dataclass
class Texts:
    """Texts ``first`` to ``last`` of a batch: text i is ``data[at[i]:at[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    at: np.ndarray


def text_runs(batch: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[Texts]:
    """Cut a batch into runs of texts of about ``limit`` bytes; NULL counts as empty.

    Array code needs several times the size of its input, so the cuts bound a
    worker's memory. A single text is never split.
    """
    if not batch.num_rows:
        return
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
        yield Texts(start, end, data[at[start] : at[end]], at[start : end + 1] - at[start])
        start = end


@lru_cache(maxsize=4)
def powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2**64."""
    size = 1 << log_size
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


def piece_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each piece ``data[start:end]``, from one pass over the bytes."""
    up, down = powers(max(20, int(len(data)).bit_length()))
    values = mix64(np.arange(1, 257, dtype=np.uint64))
    values = values[LOWER] if lower else values
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """Word k has ``hashes[k]``, starts at ``starts[k]``; text i holds words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_pieces(texts: Texts, is_gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes outside ``is_gap``, and each text's first run."""
    inside = ~is_gap[texts.data]
    new_text = np.zeros(len(inside) + 1, bool)
    new_text[texts.at] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | new_text))
    ends = np.flatnonzero(before & (~after | new_text))
    return starts, ends, np.searchsorted(starts, texts.at)


def words_of(texts: Texts) -> Words:
    starts, ends, first = split_pieces(texts, SPACE)
    return Words(piece_hashes(texts.data, starts, ends), starts, ends, first)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text as sorted hashes, and where each text's set begins.

    A text with fewer than ``size`` words has one shingle of all its words; one
    without words has none.
    """
    counts = np.diff(words.first)
    width = np.minimum(counts, size)
    made = np.where(counts > 0, counts - width + 1, 0)
    text = np.repeat(np.arange(len(counts)), made)
    begin = np.arange(len(text)) - np.repeat(np.cumsum(made) - made, made) + words.first[:-1][text]
    hashes = np.zeros(len(text), np.uint64)
    padded = np.concatenate((words.hashes, np.zeros(size, np.uint64)))
    for k in range(size):
        word = padded[begin + k]
        hashes = hashes * np.uint64(BASE) + np.where(width[text] > k, word, np.uint64(k + 1))
    hashes = mix64(hashes)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(counts) + 1))
