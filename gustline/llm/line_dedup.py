"""Removal of lines that an earlier document already holds, by pairwise alignment.

Documents are compared if they share a long line, or a run of short lines that
is long enough together: each first with the earliest document that holds it.
The lines of both are aligned by patience diff, and the common blocks are
deleted from the later one. What an alignment leaves standing, because the
order differs or a line occurs more often, is compared with the further holders
in turn, four times as many each time, until it is gone or none is left.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.llm.common import mix64, read_table, store
from gustline.llm.words import powers

SPREAD = 64  # tasks that comparisons with one document may be dealt to
STEP = 4  # how many times as many holders each turn compares with as the one before


def longest_rise(values: list[int]) -> list[int]:
    """Indexes of a longest increasing subsequence."""
    tops: list[int] = []
    ends: list[int] = []
    link = [-1] * len(values)
    for i, value in enumerate(values):
        k = bisect_left(tops, value)
        if k == len(tops):
            tops.append(value)
            ends.append(i)
        else:
            tops[k], ends[k] = value, i
        link[i] = ends[k - 1] if k else -1
    out = []
    i = ends[-1] if ends else -1
    while i >= 0:
        out.append(i)
        i = link[i]
    return out[::-1]


def anchored_blocks(old: list[int], new: list[int]) -> list[tuple[int, int, int]]:
    """One level of a patience diff: start in ``old``, start in ``new`` and length of equal runs.

    Lines that occur once in both texts are matched in order; matches then grow
    up and down over equal neighbours.
    """
    count_old, count_new = Counter(old), Counter(new)
    place = {line: i for i, line in enumerate(old) if count_old[line] == 1 and count_new.get(line) == 1}
    anchors = [(place[line], j) for j, line in enumerate(new) if line in place]
    if not anchors:  # only repeated lines in common: match the first of each
        first = {line: i for i, line in reversed(list(enumerate(old)))}
        seen: set[int] = set()
        for j, line in enumerate(new):
            if line in first and line not in seen:
                seen.add(line)
                anchors.append((first[line], j))
    anchors = [anchors[i] for i in longest_rise([a for a, _ in anchors])]
    blocks: list[tuple[int, int, int]] = []
    low_old = low_new = 0
    for a, b in anchors:
        if a < low_old or b < low_new:  # inside the block before
            continue
        start, end = 0, 1
        while a - start > low_old and b - start > low_new and old[a - start - 1] == new[b - start - 1]:
            start += 1
        while a + end < len(old) and b + end < len(new) and old[a + end] == new[b + end]:
            end += 1
        low_old, low_new = a + end, b + end
        blocks.append((a - start, b - start, start + end))
    return blocks


def common_blocks(old: list[int], new: list[int]) -> list[tuple[int, int]]:
    """Patience diff: the runs ``start, end`` of ``new`` that align with equal lines of ``old``.

    The gaps between blocks are aligned again, as lines may be unique there.
    """
    blocks: list[tuple[int, int]] = []
    gaps = [(0, len(old), 0, len(new))]
    while gaps:
        low_old, top_old, low_new, top_new = gaps.pop()
        if low_old == top_old or low_new == top_new:
            continue
        found = anchored_blocks(old[low_old:top_old], new[low_new:top_new])
        at_old, at_new = low_old, low_new
        for a, b, size in found:
            gaps.append((at_old, low_old + a, at_new, low_new + b))
            at_old, at_new = low_old + a + size, low_new + b + size
            blocks.append((at_new - size, at_new))
        if found:
            gaps.append((at_old, top_old, at_new, top_new))
    return sorted(blocks)


def line_runs(hashed: DataFrame, min_chars: int) -> DataFrame:
    """Lines of at least ``min_chars`` characters, and the shortest runs of shorter ones that reach it together.

    Columns are ``doc_id``, ``key`` (a hash of the lines), and the positions
    ``start`` and ``end``. A run begins at every line that is not empty, so any
    block of that size has one in common with its copy.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column("lines").value_lengths().to_numpy()
            first = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
            lines = batch.column("lines").flatten().to_numpy().view(np.uint64)
            sizes = batch.column("sizes").flatten().to_numpy().astype(np.int64)
            chars = np.concatenate(([0], np.cumsum(sizes)))
            long = np.concatenate(([0], np.cumsum(sizes >= min_chars)))
            start = np.flatnonzero(sizes > 0)
            doc = np.repeat(np.arange(len(counts)), counts)[start]
            end = np.searchsorted(chars, chars[start] + min_chars)
            whole = end <= first[doc + 1]
            start, end, doc = start[whole], end[whole], doc[whole]
            alone = (end == start + 1) | (long[end] == long[start])
            start, end, doc = start[alone], end[alone], doc[alone]
            up, down = powers(max(20, len(lines).bit_length()))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix64(lines) * up[: len(lines)])))
            keys = mix64((sums[end] - sums[start]) * down[start])
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(keys.view(np.int64)), pa.array(start - first[doc]), pa.array(end - first[doc])],
                ["doc_id", "key", "start", "end"],
            )

    return hashed.mapInArrow(cut, "doc_id bigint, key bigint, start bigint, end bigint")


def aligned_lines(pairs: DataFrame, hashed: DataFrame, min_chars: int) -> DataFrame:
    """Positions of lines of ``doc_id`` in blocks of at least ``min_chars`` characters that align with ``partner``."""

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, old, new, sizes in zip(frame.doc_id, frame.old, frame.lines, frame.sizes, strict=True):
                for start, end in common_blocks(old.tolist(), new.tolist()):
                    if sizes[start:end].sum() >= min_chars:
                        rows.extend((doc, at) for at in range(start, end))
            yield pd.DataFrame(rows, columns=["doc_id", "at"], dtype="int64")

    # Very many documents may have the same partner.
    dealt = pairs.withColumn("part", F.pmod("doc_id", F.lit(SPREAD)))
    partners = dealt.select("partner", "part").distinct().join(hashed.select(F.col("doc_id").alias("partner"), F.col("lines").alias("old")), "partner")
    both = dealt.join(partners, ["partner", "part"]).join(hashed, "doc_id").select("doc_id", "old", "lines", "sizes")
    return both.mapInPandas(align, "doc_id bigint, at bigint")


def still_standing(lines: DataFrame, gone: DataFrame) -> DataFrame:
    """The ``lines`` that are not ``gone``; a run stands as long as one of its lines does."""
    return lines.join(gone.select("doc_id", "at"), ["doc_id", "at"], "left_anti").select("doc_id", "key", "at")


def repeated_lines(hashed: DataFrame, min_chars: int) -> DataFrame:
    """Positions ``at`` of the lines of each document that align with an earlier one."""
    runs = line_runs(hashed, min_chars)
    owned = runs.groupBy("key").agg(F.min("doc_id").alias("partner"), F.max("doc_id").alias("last")).where("partner < last")
    later = store(runs.join(owned.drop("last"), "key").where("doc_id > partner"), "line_dedup")
    gone = store(aligned_lines(later.select("doc_id", "partner").distinct(), hashed, min_chars), "line_dedup")
    each = later.select("doc_id", "key", F.explode(F.sequence("start", F.col("end") - 1)).alias("at"))
    standing = store(still_standing(each, gone), "line_dedup")
    if standing.isEmpty():
        return gone
    further = later.join(standing.select("key").distinct(), "key", "left_semi").select("key", F.col("doc_id").alias("partner")).distinct()
    ranked = store(further.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy("partner"))), "line_dedup")
    rank = 1
    while True:
        turn = ranked.where(F.col("rank").between(rank, STEP * rank - 1))
        pairs = store(standing.join(turn, "key").where("partner < doc_id").select("doc_id", "partner").distinct(), "line_dedup")
        if pairs.isEmpty():
            return gone
        found = store(aligned_lines(pairs, hashed, min_chars), "line_dedup")
        gone = gone.union(found)
        standing = store(still_standing(standing, found), "line_dedup")
        rank *= STEP


def without_positions(lines: Column, gone: Column) -> Column:
    """The text of all ``lines`` but those at the positions ``gone``, in time linear in their number."""

    def join_rest(split: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), gone)
        return F.array_join(F.transform(left, lambda at: split[at]), "\n")

    # As the variable of an outer lambda, the text is split once and not once for each line.
    return F.transform(F.array(lines), join_rest)[0]


def remove_repeated_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """``docs`` with ``text`` lacking repeated blocks, and ``n_lines`` and ``removed_lines`` (both counts).

    Only blocks of at least ``min_chars`` characters are deleted. NULL texts stay NULL with 0 lines, rows with a NULL id stay
    as they are. Rows that share an id each stay a row, and lose the lines found repeated in any of them. Input columns named ``n_lines`` or ``removed_lines`` are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "removed_lines")]
    hashed = store(
        docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.transform(F.split("text", "\n", -1), lambda line: F.xxhash64(line)).alias("lines"),
            F.transform(F.split("text", "\n", -1), lambda line: F.length(line)).alias("sizes"),
        ),
        "line_dedup",
    )
    gone = repeated_lines(hashed, min_chars).groupBy("doc_id").agg(F.collect_set(F.col("at").cast("int")).alias("gone"))
    # The input's columns stay inside ``row``, so that none clashes with those used here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col("doc_id").alias("own_id")).join(
        gone.withColumnRenamed("doc_id", "own_id"), "own_id", "left"
    )
    lines = F.split("row.text", "\n", -1)
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(without_positions(lines, F.col("gone")))
    return rows.select(
        *[text.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in kept],
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"),
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
