"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree gives every vector a long hash string, one bit for each of many
random directions, and keeps the strings in a sorted array. A query descends
each tree to the strings that share its longest prefix, then all trees ascend
together, one bit at a time, until they have met enough candidates. Vectors are
dealt over many such forests, so that arrays stay small; queries visit all of
them in blocks, and the best candidates of each are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gustline.llm.common import parts_for, read_table

BITS = 62
FOREST = 8192  # vectors in one forest, about
QUERIES = 1024  # in one block, about


def hash_strings(vectors: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """A string of BITS bits for each tree and vector; directions of a tree are at right angles where they can be."""
    rng = np.random.default_rng(seed)
    size = vectors.shape[1]
    out = np.zeros((trees, len(vectors)), np.int64)
    for tree in range(trees):
        turns = [np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(-(-BITS // size))]
        for bit in (vectors @ np.concatenate(turns, axis=1)[:, :BITS] > 0).T:
            out[tree] = (out[tree] << 1) | bit
    return out


def candidates(index: np.ndarray, strings: np.ndarray, enough: int) -> np.ndarray:
    """For each query, which vectors the trees meet until they have ``enough``, copies counted."""
    trees, size = index.shape
    orders = np.argsort(index, axis=1, kind="stable")
    arrays = np.take_along_axis(index, orders, axis=1)
    span = np.zeros((trees, strings.shape[1], 2), np.int64)
    open_ = np.ones(strings.shape[1], bool)
    for cut in range(BITS + 1):  # bits given up, from the full string to none
        at = np.flatnonzero(open_)
        if not len(at):
            break
        for tree in range(trees):
            low = (strings[tree, at] >> cut) << cut
            span[tree, at, 0] = np.searchsorted(arrays[tree], low)
            span[tree, at, 1] = np.searchsorted(arrays[tree], low + (1 << cut))
        open_[at] = (span[:, at, 1] - span[:, at, 0]).sum(0) < enough
    met = np.zeros((strings.shape[1], size), bool)
    for tree in range(trees):
        for query, (low, high) in enumerate(span[tree]):
            met[query, orders[tree, low:high]] = True
    return met


def search_forest(vectors: pd.DataFrame, queries: pd.DataFrame, k: int, trees: int, reach: float) -> pd.DataFrame:
    """The ``k`` nearest candidates of each query in one forest."""
    parts = []
    if len(vectors) and len(queries):
        ids, x = vectors.vec_id.to_numpy(), np.stack(vectors.embedding.to_numpy()).astype(float)
        own, q = queries.vec_id.to_numpy(), np.stack(queries.embedding.to_numpy()).astype(float)
        norms = np.sqrt((x * x).sum(1))
        met = candidates(hash_strings(x, trees, 1), hash_strings(q, trees, 1), int(reach * len(x)) + k + 1)
        for i, vector in enumerate(q):
            at = np.flatnonzero(met[i] & (ids != own[i]))
            # Summed row by row, so that equal vectors get equal scores.
            score = (x[at] * vector).sum(1) / (norms[at] * np.sqrt((vector * vector).sum()))
            best = np.lexsort((ids[at], -score))[:k]
            parts.append(pd.DataFrame({"query_id": own[i], "vec_id": ids[at][best], "score": score[best]}))
    return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, trees: int = 40, reach: float = 1.2) -> DataFrame:
    """The ``k`` vectors of largest cosine found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``, all of one length; a query
    never finds its own id. Ties go to the smaller id. ``reach`` sets when trees
    stop ascending: when the entries they met, copies counted, are that many
    times the vectors of the forest. Vectors that are NULL, all zero, or hold NULL
    or non-finite numbers take no part.
    """
    usable = """embedding IS NOT NULL AND vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
        AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"""
    columns = ["vec_id", F.col("embedding").cast("array<double>").alias("embedding")]
    vectors, queries = (df.select(*columns).where(usable) for df in (vectors, queries))
    forests = parts_for(vectors.count(), FOREST)
    blocks = parts_for(queries.count(), QUERIES)
    deal = F.pmod(F.xxhash64("vec_id"), F.lit(forests))
    spread = F.explode(F.sequence(F.lit(0), F.lit(forests - 1)))
    turn = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = vectors.select(deal.cast("int").alias("forest"), "*").select(turn.alias("block"), "*")
    right = queries.select(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"), "*").select(spread.alias("forest"), "*")
    found = (
        left.groupBy("forest", "block")
        .cogroup(right.groupBy("forest", "block"))
        .applyInPandas(lambda v, q: search_forest(v, q, k, trees, reach), "query_id bigint, vec_id bigint, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
