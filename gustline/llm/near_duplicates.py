"""Near-duplicate documents by b-bit MinHash.

1. Each text's set of word shingles gives a signature: the smallest value of
   the set under many hash functions. Whole minima serve as band keys; of each
   minimum only the lowest bits are kept, packed into a few bytes.
2. Texts with equal sets form one class, represented by its smallest id, so
   groups of copies of any size cost one row each from here on.
3. Classes that share a band key are candidates. Each is paired with the
   smallest id of its bucket. Those that are not close to it get a new head
   among themselves, and so on until none is left.
4. The share of equal packed bits, corrected for chance matches, estimates the
   similarity of a pair. Pairs that are roughly alike form clusters.
5. Inside a cluster, texts that may reach the threshold by their estimate are
   confirmed on full sets; confirmed links give the components. A large cluster
   is dealt to many tasks, each with the cluster's first text, which most near
   copies link with. Only the rest is compared with the other tasks' texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.common import mix64, read_table, store
from gustline.llm.components import components
from gustline.llm.words import shingle_sets, text_runs, words_of

HASHES = 128  # minima per text
ROWS = 4  # minima per band: pairs at similarity 0.8 share a band with probability 1 - 5e-8
BITS = 4  # kept of each minimum
# Estimates this far below the threshold are still confirmed on full sets: four
# standard errors of the estimate.
MARGIN = 0.15
PART = 1 << 20  # shingles of one cluster that a task takes
ALIKE = 0.5  # estimate from which a text joins the cluster of a head of its bucket

MULTIPLIERS = (mix64(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def minima(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The smallest value of each non-empty set under each hash function."""
    folded = (sets >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(first) - 1, HASHES), np.uint32)
    for k, factor in enumerate(MULTIPLIERS):
        out[:, k] = np.minimum.reduceat(folded * factor, first[:-1])
    return out


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Set size, two hashes of the whole set, packed minima and band keys of each text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_runs(batch, "text"):
                sets, first = shingle_sets(words_of(run), words)
                size = np.diff(first)
                some = np.flatnonzero(size)
                starts = np.append(first[:-1][some], len(sets))
                low = np.zeros((len(size), HASHES * BITS // 8), np.uint8)
                bands = np.zeros((len(size), HASHES // ROWS), np.int64)
                whole = np.zeros((2, len(size)), np.uint64)
                if len(some):
                    least = minima(sets, starts)
                    bits = (least[:, :, None] >> np.arange(BITS, dtype=np.uint32)) & np.uint32(1)
                    low[some] = np.packbits(bits.reshape(len(some), -1).astype(np.uint8), axis=1)
                    key = np.tile(np.arange(HASHES // ROWS, dtype=np.uint64), (len(some), 1))
                    for r in range(ROWS):
                        key = mix64(key * np.uint64(31) + least[:, r::ROWS].astype(np.uint64))
                    bands[some] = key.view(np.int64)
                    whole[0, some] = np.add.reduceat(sets, starts[:-1])
                    whole[1, some] = np.add.reduceat(mix64(sets), starts[:-1])
                yield pa.record_batch(
                    [
                        batch.column("doc_id").slice(run.first, run.last - run.first),
                        pa.array(size),
                        pa.array(whole[0].view(np.int64)),
                        pa.array(whole[1].view(np.int64)),
                        pa.array([row.tobytes() for row in low], pa.binary()),
                        pa.array(list(bands), pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "sum_a", "sum_b", "low", "bands"],
                )

    schema = "doc_id bigint, n_shingles bigint, sum_a bigint, sum_b bigint, low binary, bands array<bigint>"
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity from packed minima: equal ones counted in bits, less those equal by chance."""
    differ = a ^ b
    either = differ | (differ >> np.uint8(2))
    either |= either >> np.uint8(1)
    # Two minima per byte: the lowest bit of each half tells whether it differs.
    unequal = np.bitwise_count(either & np.uint8(0x11)).sum(axis=-1, dtype=np.int64)
    chance = 2.0**-BITS
    return (1 - unequal / HASHES - chance) / (1 - chance)


def packed(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(len(column), HASHES * BITS // 8)


def scored(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` with their estimated similarity ``alike``."""

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame[["a", "b"]].assign(alike=estimate(packed(frame.low_a), packed(frame.low_b)))

    sides = [signed.select(F.col("doc_id").alias(side), F.col("low").alias(f"low_{side}")) for side in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInPandas(score, "a bigint, b bigint, alike double")


def bucket_links(ids: np.ndarray, low: np.ndarray, close: float) -> list[tuple[int, int]]:
    """Links that join the members of one bucket with every head they are like.

    The first member is the head of all; those not ``close`` to it go on to the
    next. Members that are connected already give no further link.
    """
    links, group, at = [], np.arange(len(ids)), np.arange(len(ids))
    while len(at) > 1:
        head, at = at[0], at[1:]
        score = estimate(low[at], low[head])
        own = group[head]
        for other in np.unique(group[at[score >= ALIKE]]):
            if other != own:
                links.append((int(ids[own]), int(ids[other])))
                group[group == other] = own
        at = at[score < close]
    return links


def alike_links(heads: DataFrame, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` that bring all texts of a bucket together that may reach the threshold.

    The share of unequal minima is a distance. Of two texts that may reach the
    threshold, one is thus at least ALIKE to every head that the other is close to.
    """
    close = ALIKE + 1 - (threshold - MARGIN)
    keyed = heads.select(F.explode("bands").alias("key"), F.col("doc_id").alias("b"))
    buckets = keyed.groupBy("key").agg(F.min("b").alias("a"), F.count("*").alias("n")).where("n > 1")
    pairs = keyed.join(buckets, "key").where("a <> b")
    first = store(scored(pairs.select("a", "b").distinct(), heads), "near_duplicates")

    def further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for members in batch.column("members"):
                rows = members.values
                low = np.frombuffer(b"".join(rows.field("low").to_pylist()), np.uint8).reshape(len(rows), -1)
                links += bucket_links(rows.field("b").to_numpy(), low, close)
            yield pa.record_batch([pa.array([link[side] for link in links], pa.int64()) for side in (0, 1)], ["a", "b"])

    rest = (
        pairs.where("n > 2")
        .join(first.where(F.col("alike") >= close), ["a", "b"], "left_anti")
        .select("key", "b")
        .join(heads.select(F.col("doc_id").alias("b"), "low"), "b")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("b", "low"))).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )
    return first.where(F.col("alike") >= ALIKE).select("a", "b").union(rest.mapInArrow(further, "a bigint, b bigint"))


def link_members(cluster: pa.Table, words: int, threshold: float) -> pa.Table:
    """Components of some texts of a cluster, by full shingle sets.

    Each text is compared with later ones that it is not yet connected with,
    the likeliest first. Texts with the same ``known`` component are connected
    from the start.
    """
    cluster = cluster.sort_by("doc_id").combine_chunks()
    ids, sums = cluster["doc_id"].to_numpy(), cluster["sum_a"].to_numpy().view(np.uint64)
    sets: list[np.ndarray] = []
    for batch in cluster.to_batches():
        for run in text_runs(batch, "text"):
            hashes, first = shingle_sets(words_of(run), words)
            sets.extend(np.split(hashes, first[1:-1]))
    # Repeated rows count once, and only with the text that stands for their id.
    own = np.flatnonzero([len(s) > 0 and s.sum() == total for s, total in zip(sets, sums, strict=True)])
    own = own[np.unique(ids[own], return_index=True)[1]]
    ids, low, sets = ids[own], packed(cluster["low"].to_pandas())[own], [sets[k] for k in own]
    known = cluster["known"].to_numpy()[own]
    percent, component = round(threshold * 100), known.copy()
    for i in range(len(ids)):
        others = np.flatnonzero(component[i + 1 :] != component[i]) + i + 1
        score = estimate(low[others], low[i])
        for j in others[np.argsort(-score, kind="stable")[: np.count_nonzero(score >= threshold - MARGIN)]]:
            if component[j] == component[i]:
                continue
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                low_id, high_id = sorted((component[i], component[j]))
                component[component == high_id] = low_id
    return pa.table({"head": ids, "known": known, "component_id": component})


def confirmed(clusters: DataFrame, heads: DataFrame, docs: DataFrame, words: int, threshold: float, part: int) -> DataFrame:
    """``component_id`` of each text ``head`` in ``clusters``, by links confirmed on full sets.

    Texts of a large cluster that do not link with its first one in their part
    meet the texts of all parts in a second turn, so no link is lost. Its work
    grows with their number times the size of the cluster.
    """
    members = clusters.join(heads.select("doc_id", "low", "n_shingles", "sum_a"), "doc_id")
    texts = docs.select("doc_id", "text")

    def parts(rows: DataFrame, name: str) -> DataFrame:
        count = F.ceil(F.sum("n_shingles") / part).cast("int")
        return rows.groupBy("component").agg(count.alias(name)).where(F.col(name) > 1)

    def linked(rows: DataFrame, *group: str) -> DataFrame:
        schema = "head bigint, known bigint, component_id bigint"
        return rows.join(texts, "doc_id").groupBy("component", *group).applyInArrow(lambda unit: link_members(unit, words, threshold), schema)

    def every(count: str):
        return F.sequence(F.lit(0), F.col(count) - 1)

    def one_of(count: str):
        return F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")

    dealt = store(members.join(parts(members, "parts"), "component", "left").fillna(1, ["parts"]), "near_duplicates")
    first = F.when(F.col("doc_id") == F.col("component"), every("parts")).otherwise(F.array(one_of("parts")))
    within = store(
        linked(dealt.withColumn("part", F.explode(first)).withColumn("known", F.col("doc_id")), "part").select("head", "component_id").distinct(),
        "near_duplicates",
    )
    large = dealt.where("parts > 1").join(within.select(F.col("head").alias("doc_id"), F.col("component_id").alias("known")), "doc_id")
    rest = store(large.where("known <> component"), "near_duplicates")
    if rest.isEmpty():
        return within
    turns = rest.select("component").distinct().join(parts(rest, "turns"), "component", "left").fillna(1, ["turns"])
    met = (
        large.join(turns, "component").withColumn("part", one_of("parts")).withColumn("turn", F.explode(every("turns")))
        .unionByName(rest.join(turns, "component").withColumn("turn", one_of("turns")).withColumn("part", F.explode(every("parts"))))
    )
    links = linked(met, "part", "turn").where("known <> component_id").select(F.col("known").alias("a"), F.col("component_id").alias("b"))
    joined = components(links, "near_duplicates").select(F.col("id").alias("component_id"), "component")
    return within.join(joined, "component_id", "left").select("head", F.coalesce("component", "component_id").alias("component_id"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, threshold: float = 0.8, part: int = PART) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``threshold``; a component is named by
    its smallest id. Texts without words (NULL, empty, white space) have
    ``n_shingles`` 0 and link with nothing. Rows with a NULL id are left out.
    Repeated rows get equal results. Ids should name one text each: of several
    that are the first of their copies, one is compared with other texts.
    Other columns of ``docs`` play no part. An empty table gives an empty
    result. A task takes about ``part`` shingles of a cluster.
    """
    docs = docs.where("doc_id IS NOT NULL")
    signed = store(signatures(docs, words), "near_duplicates")
    equal = ["n_shingles", "sum_a", "sum_b"]
    classes = signed.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("head"))
    chosen = classes.groupBy(F.col("head").alias("doc_id")).agg(F.min(F.struct(*equal)).alias("set")).select("doc_id", "set.*")
    heads = store(signed.join(chosen, ["doc_id", *equal], "left_semi").dropDuplicates(["doc_id"]), "near_duplicates")

    clusters = components(alike_links(heads, threshold), "near_duplicates").withColumnRenamed("id", "doc_id")
    found = confirmed(clusters, heads, docs, words, threshold, part)
    return (
        signed.select("doc_id", *equal)
        .join(classes, equal, "left")
        .join(found, "head", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "head", "doc_id").alias("component_id"))
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles; the smallest id of each is kept."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=4)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
