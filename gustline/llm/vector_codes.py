"""Compress vectors into short codes, one entry number for each part of a vector.

Vectors become integers and are cut into parts of equal length. Each position
has a codebook, fitted in rounds: every part goes to its nearest entry, and each
entry becomes the mean of its parts. Distances are found along a trie: distinct
parts in lexicographic order are its leaves, and parts that begin alike share
the distances from that beginning to all entries. Vectors stay where they are;
only sums per entry leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.common import read_table, store

SCALE = 1024
LARGEST = 1 << 26  # scaled components beyond it count as it, so that distances fit 64 bits
LEAVES = 1024  # of the trie, visited at once

USABLE = """vec_id IS NOT NULL AND embedding IS NOT NULL
    AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"""


def cut(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The batch's vectors as integers: one row per vector, then part, then component."""
    x = np.stack(batch.column("embedding").to_numpy(zero_copy_only=False)).astype(np.float64)
    whole = np.clip(np.floor(x * SCALE), -LARGEST, LARGEST).astype(np.int64)
    short = -whole.shape[1] % parts
    return np.pad(whole, ((0, 0), (0, short))).reshape(len(whole), parts, -1)


def nearest_entries(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each leaf's nearest entry, ties to the smaller number, and its squared distance.

    ``leaves`` are in lexicographic order. The trie is walked depth first, some
    neighbouring leaves at a time: at each depth, a node adds one component's
    distances to those of its parent.
    """
    span = int(max(leaves.max(), entries.max()) - min(leaves.min(), entries.min()))
    narrow = np.int32 if leaves.shape[1] * span * span < 1 << 31 else np.int64
    leaves, entries = leaves.astype(narrow), entries.T.astype(narrow)
    nearest, distance = np.zeros(len(leaves), np.int64), np.zeros(len(leaves), np.int64)
    for start in range(0, len(leaves), LEAVES):
        some = leaves[start : start + LEAVES]
        opens = np.ones(len(some), bool)  # whether a leaf begins another node than the one before
        opens[1:] = False
        node = np.zeros(len(some), np.int64)
        sums = np.zeros((1, entries.shape[1]), narrow)
        for depth, entry in enumerate(entries):
            opens[1:] |= some[1:, depth] != some[:-1, depth]
            first = np.flatnonzero(opens)
            away = some[first, depth, None] - entry
            away *= away
            sums = away if not depth else np.add(sums[node[first]], away, out=away)
            node = np.cumsum(opens) - 1
        best = sums.argmin(axis=1)
        nearest[start : start + len(some)] = best[node]
        distance[start : start + len(some)] = sums[np.arange(len(sums)), best][node]
    return nearest, distance


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, and where each row went."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.ones(len(ordered), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    place = np.empty(len(ordered), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place


def entry_sums(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """For each codebook entry and component, the sum over the parts nearest to it, and their number."""
    parts, entries, length = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, length), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            for part, values in enumerate(cut(batch, parts).transpose(1, 0, 2)):
                leaves, place = distinct_parts(values)
                nearest, _ = nearest_entries(leaves, codebooks[part])
                copies = np.bincount(place)
                np.add.at(sums[part], nearest, leaves * copies[:, None])
                np.add.at(counts[part], nearest, copies)
        part, entry = np.nonzero(counts)
        at = np.repeat(np.arange(len(part)), length)
        yield pa.record_batch(
            [part[at], entry[at], np.tile(np.arange(length), len(part)), sums[part, entry].ravel(), counts[part, entry][at]],
            ["part", "entry", "component", "total", "n"],
        )

    sums = vectors.select("embedding").mapInArrow(add, "part bigint, entry bigint, component bigint, total bigint, n bigint")
    return sums.groupBy("part", "entry", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (part, entry, component) fitted to ``vectors``, starting from those with the smallest ids."""
    first = vectors.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()
    codebooks = cut(first.combine_chunks().to_batches()[0], parts).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = codebooks.copy()
        found = entry_sums(vectors, codebooks).toPandas()  # at most one row per number in the codebooks
        codebooks[found.part, found.entry, found.component] = found.total // found.n
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``code`` (two hex digits per part) and ``error`` (squared distance to the coded vector)."""
    parts = len(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, errors = np.zeros((batch.num_rows, parts), np.uint8), np.zeros(batch.num_rows, np.int64)
            for part, values in enumerate(cut(batch, parts).transpose(1, 0, 2)):
                leaves, place = distinct_parts(values)
                nearest, distance = nearest_entries(leaves, codebooks[part])
                codes[:, part] = nearest[place]
                errors += distance[place]
            yield pa.record_batch(
                [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes]), errors], ["vec_id", "label", "code", "error"]
            )

    return vectors.select("vec_id", "label", "embedding").mapInArrow(encode, f"vec_id bigint, label {vectors.schema['label'].dataType.simpleString()}, code string, error bigint")


def compress_vectors(table: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Codes of all vectors, with the error summed by label and a digest of the codebooks.

    ``table`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Vectors that are NULL or hold NULL or non-finite numbers are dropped, as are
    those of another length than most small ids have. Components are
    scaled by 1024 and rounded down; beyond 65,536 they count as that. A length that
    ``parts`` does not divide is filled up with zeros. Repeated rows keep their own
    result, rows without label share a sum, and an empty table gives an empty
    result. ``entries`` is at most 256.
    """
    usable = table.where(USABLE).select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", "label")
    lengths = usable.orderBy("vec_id", "embedding").limit(entries).groupBy(F.size("embedding").alias("length")).count()
    usual = lengths.where("length > 0").orderBy(F.desc("count"), "length").first()
    digest, coded = None, None
    if usual:
        vectors = usable.where(F.size("embedding") == usual.length)
        codebooks = fit_codebooks(vectors, parts, entries, rounds)
        digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
        coded = encode_vectors(vectors, codebooks)
    else:
        coded = usable.limit(0).select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error"))
    coded = store(coded, "vector_codes")
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return coded.alias("c").join(sums.alias("s"), F.col("c.label").eqNullSafe(F.col("s.label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).cast("string").alias("codebooks_sha256"), "c.label"
    )


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compress all embeddings to four bytes each."""
    return compress_vectors(read_table(spark, tables_dir, "embeddings"))
