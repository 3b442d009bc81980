"""Benchmark items inside training documents.

The items form an inverted index with BM25 weights. Every passage of every
document is a query: overlapping windows, twice as long as the longest item, so
that each occurrence of an item lies whole in one. Items are stored in blocks,
and each term's largest weight in a block bounds what it can add there. The
common terms of an item can't reach the threshold alone, so a passage meets a
block only through a rarer one, and is scored there only if its bounds reach the
threshold (block-max WAND). Only terms that a block holds take space. Items that
score high enough are verified: most of the item's word shingles, and of the
words of its answer (its last part), must be in the passage. Other text may
touch an item without a space, so its outer words may be parts of longer ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.common import parts_for, read_table, text_bytes
from gustline.llm.words import LOWER, Texts, Words, shingle_sets, text_runs, words_of

SHINGLE = 5
ITEMS_PER_BLOCK = 8
CHUNK = 8 << 20  # bytes of items that one index holds
K1, B = 1.2, 0.75
ENOUGH = 1 - 1e-6  # of the threshold, for rounding
TOUCHED = 3  # words from which an item is also found where other text touches it
SPREAD = 1 << 21  # array elements that a search works on at once


@dataclass
class Index:
    """Block b holds the postings ``at[b]`` to ``at[b + 1]``: a term, its item and its ``weights``, as a share of the threshold."""

    ids: np.ndarray
    terms: np.ndarray
    at: np.ndarray
    term: np.ndarray
    item: np.ndarray
    weights: np.ndarray
    bound_keys: np.ndarray  # block * number of terms + term, ascending
    bounds: np.ndarray  # largest weight of that term in that block
    lead_at: np.ndarray  # term t leads to the blocks ``lead_blocks[lead_at[t]:lead_at[t + 1]]``
    lead_blocks: np.ndarray
    longest: int
    needed: np.ndarray  # threshold of each item, as a share of its own score
    shingles: list[np.ndarray]
    answers: list[np.ndarray]
    outer: list[tuple[np.ndarray, bytes, bytes]]  # hashes of all words; first and last word in lower case


def shingles_of(hashes: np.ndarray, size: int) -> np.ndarray:
    none = hashes[:0]
    return shingle_sets(Words(hashes, none, none, np.array([0, len(hashes)])), size)[0]


def build_index(ids: np.ndarray, texts: list[str], share: float) -> Index | None:
    """Index the items that have any word."""
    batch = pa.record_batch([pa.array(texts, pa.string())], ["text"])
    outer, usable = [], []
    for run in text_runs(batch, "text"):
        words = words_of(run)
        for i in np.flatnonzero(np.diff(words.first)):
            first, last = words.first[i], words.first[i + 1] - 1
            ends = [LOWER[run.data[words.starts[k] : words.ends[k]]].tobytes() for k in (first, last)]
            outer.append((words.hashes[first : last + 1], *ends))
            usable.append(run.first + i)
    if not usable:
        return None
    hashes = [own[0] for own in outer]
    shingles = [shingles_of(own, min(SHINGLE, len(own))) for own in hashes]
    lengths = np.array([len(h) for h in hashes])
    owner = np.repeat(np.arange(len(usable)), lengths)
    terms, term = np.unique(np.concatenate(hashes), return_inverse=True)
    pair, count = np.unique(owner * len(terms) + term, return_counts=True)
    item, term = pair // len(terms), pair % len(terms)
    held = np.bincount(term)
    rarity = np.log1p((len(usable) - held + 0.5) / (held + 0.5))
    weight = rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[item] / lengths.mean()))
    weight /= np.bincount(item, weight)[item]
    # A passage with ``share`` of an item's shingles lacks at most one word for
    # each shingle it lacks, and the outer two if other text touches them; the
    # threshold is what is left without these and the heaviest.
    needed = np.empty(len(usable))
    leads = np.zeros(len(item), bool)
    edges = np.searchsorted(item, np.arange(len(usable) + 1))
    for i, own in enumerate(map(slice, edges[:-1], edges[1:])):
        whole = hashes[i] if len(hashes[i]) < TOUCHED else hashes[i][1:-1]
        inner = np.sort(weight[own][np.isin(terms[term[own]], whole)])
        lacking = int((1 - share) * len(shingles[i]) + 1e-9)
        needed[i] = max(inner[: len(inner) - lacking].sum(), 1e-9)
        weight[own] /= needed[i]
        common_first = np.argsort(-held[term[own]], kind="stable")
        leads[own.start + common_first] = np.cumsum(weight[own][common_first]) >= ENOUGH
    block = item // ITEMS_PER_BLOCK
    bound_keys, key = np.unique(block * len(terms) + term, return_inverse=True)
    bounds = np.zeros(len(bound_keys))
    np.maximum.at(bounds, key, weight)
    blocks = int(block[-1]) + 1
    lead = np.unique(term[leads] * blocks + block[leads])
    return Index(
        ids=ids[usable],
        terms=terms,
        at=np.searchsorted(block, np.arange(blocks + 1)),
        term=term,
        item=item,
        weights=weight,
        bound_keys=bound_keys,
        bounds=bounds,
        lead_at=np.searchsorted(lead // blocks, np.arange(len(terms) + 1)),
        lead_blocks=lead % blocks,
        longest=int(lengths.max()),
        needed=needed,
        shingles=shingles,
        answers=[np.unique(h[-max(1, len(h) // 4) :]) for h in hashes],
        outer=outer,
    )


def ranges(first: np.ndarray, last: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The numbers from each ``first`` to before ``last``, with the index of their range; at most about SPREAD at a time."""
    ends = np.cumsum(last - first)
    start = 0
    while start < len(first):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + SPREAD, "right")))
        size = (last - first)[start:end]
        owner = np.repeat(np.arange(start, end), size)
        yield owner, np.arange(len(owner)) + np.repeat(first[start:end] - (np.cumsum(size) - size), size)
        start = end


def freed(span: np.ndarray, texts: Texts, words: Words, begin: int, outer: tuple[np.ndarray, bytes, bytes]) -> np.ndarray:
    """Word hashes of a passage, with an item's outer words freed from text that touches them.

    A word that ends with the item's first word counts as it if the item's
    second word follows; likewise at the item's end.
    """
    hashes, first, last = outer
    span = span.copy()
    inner = span.copy()
    for k in np.flatnonzero(inner[1:] == hashes[1]):
        end = words.ends[begin + k]
        if LOWER[texts.data[max(end - len(first), words.starts[begin + k]) : end]].tobytes() == first:
            span[k] = hashes[0]
    for k in np.flatnonzero(inner[:-1] == hashes[-2]) + 1:
        start = words.starts[begin + k]
        if LOWER[texts.data[start : min(start + len(last), words.ends[begin + k])]].tobytes() == last:
            span[k] = hashes[-1]
    return span


def search(index: Index, texts: Texts, words: Words, share: float) -> Iterator[tuple[int, int, float, float]]:
    """Text, item, score and overlap of every item found, once for each passage."""
    # Cells as long as the longest item; a passage is two neighbouring cells.
    counts = np.diff(words.first)
    cells = np.maximum(-(-counts // index.longest), 1)
    first_cell = np.cumsum(cells) - cells
    text = np.repeat(np.arange(len(counts)), np.maximum(cells - 1, 1))
    passage = first_cell[text] + np.arange(len(text)) - np.searchsorted(text, text)
    begin = words.first[:-1][text] + (passage - first_cell[text]) * index.longest
    end = np.minimum(begin + 2 * index.longest, words.first[1:][text])
    # Each term of the index counts once in a cell.
    near = np.minimum(np.searchsorted(index.terms, words.hashes), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[near] == words.hashes)
    owner = words.text[known]
    cell = first_cell[owner] + (known - words.first[:-1][owner]) // index.longest
    both = np.unique(cell * len(index.terms) + near[known])
    cell, term = both // len(index.terms), both % len(index.terms)
    last = passage + (end - begin > index.longest)
    lo, hi = np.searchsorted(cell, passage), np.searchsorted(cell, last, "right")
    for w, block in met_blocks(index, cell, term, passage, last):
        for pair, at in ranges(lo[w], hi[w]):
            key = block[pair] * len(index.terms) + term[at]
            slot = np.minimum(np.searchsorted(index.bound_keys, key), len(index.bound_keys) - 1)
            sums = np.bincount(pair, np.where(index.bound_keys[slot] == key, index.bounds[slot], 0.0))
            for k in np.flatnonzero(sums >= ENOUGH):
                for item, score, inside in verified(index, texts, words, begin[w[k]], end[w[k]], block[k], term[lo[w[k]] : hi[w[k]]], share):
                    yield int(text[w[k]]), item, score, inside


def met_blocks(index: Index, cell: np.ndarray, term: np.ndarray, passage: np.ndarray, last: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a passage and a block that one of its terms leads to."""
    blocks = len(index.at) - 1
    # The passage that begins in each cell; a cell also belongs to the one before it.
    begins = np.full(int(last.max(initial=0)) + 2, -1)
    begins[passage] = np.arange(len(passage))
    for owner, at in ranges(index.lead_at[term], index.lead_at[term + 1]):
        own, block = begins[cell[owner]], index.lead_blocks[at]
        before = np.where(cell[owner] > 0, begins[cell[owner] - 1], -1)
        before = np.where((before >= 0) & (last[before] == cell[owner]), before, -1)
        pairs = np.unique(np.concatenate([own[own >= 0] * blocks + block[own >= 0], before[before >= 0] * blocks + block[before >= 0]]))
        yield pairs // blocks, pairs % blocks


def verified(
    index: Index, texts: Texts, words: Words, begin: int, end: int, block: int, terms: np.ndarray, share: float
) -> Iterator[tuple[int, float, float]]:
    """Item, score and overlap of the items of one block that a passage holds."""
    rows = np.arange(index.at[block], index.at[block + 1])
    rows = rows[np.isin(index.term[rows], terms)]
    scores = np.bincount(index.item[rows] - block * ITEMS_PER_BLOCK, index.weights[rows])
    for k in np.flatnonzero(scores >= ENOUGH):
        item = int(block * ITEMS_PER_BLOCK + k)
        size = len(index.outer[item][0])
        hashes = words.hashes[begin:end]
        if size >= TOUCHED:
            hashes = freed(hashes, texts, words, begin, index.outer[item])
        inside = np.isin(index.shingles[item], shingles_of(hashes, min(SHINGLE, size))).mean()
        if inside >= share and np.isin(index.answers[item], hashes).mean() >= share:
            yield item, float(scores[k] * index.needed[item]), float(inside)


def benchmark_leaks(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """One row per document and item found in it: ``doc_id``, ``item_id``, ``score`` and ``overlap``.

    ``score`` is the passage's BM25 score as a share of the item's own,
    ``overlap`` the share of the item's shingles in the passage; the best of
    each over all passages. NULL and empty texts hold nothing. Items with fewer
    than five words must occur whole, those of one or two as words of their own.
    Rows with a NULL id are left out; repeated rows change nothing. Items are indexed in chunks of bounded size, each searched by itself.
    """
    chunks = parts_for(text_bytes(items), CHUNK)
    found = None
    for chunk in range(chunks):
        mine = items.where(F.pmod(F.xxhash64("item_id"), F.lit(chunks)) == chunk)
        rows = mine.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").orderBy("item_id", "text").collect()
        index = build_index(np.array([r.item_id for r in rows], np.int64), [r.text for r in rows], share)

        def scan(batches: Iterator[pa.RecordBatch], index: Index | None = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id")
                for run in text_runs(batch, "text") if index else ():
                    hits = list(search(index, run, words_of(run), share))
                    yield pa.record_batch(
                        [
                            ids.take(pa.array([run.first + h[0] for h in hits], pa.int64())),
                            pa.array([int(index.ids[h[1]]) for h in hits], pa.int64()),
                            pa.array([h[2] for h in hits], pa.float64()),
                            pa.array([h[3] for h in hits], pa.float64()),
                        ],
                        ["doc_id", "item_id", "score", "overlap"],
                    )

        columns = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        part = columns.mapInArrow(scan, "doc_id bigint, item_id bigint, score double, overlap double")
        found = part if found is None else found.union(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"), F.max("overlap").alias("overlap"))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that appear in documents."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
