"""How far the word use of each source lies from that of the others in its language.

Terms are counted per group, a language and source, and smoothed into integer
shares. Two shares p and q are ``(p - q)^2 / (p + q)`` apart, rounded down, and
the distance of two groups sums this over all terms of the language. A share
depends only on the group's count of a term, so terms need not be compared one
by one: each group keeps one bitmap of term ids per count, and the intersection
of two bitmaps says how many terms share their pair of distances. Terms that a
group lacks are the complement of all its bitmaps.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gustline.llm.common import parts_for, read_table, store

# Terms are runs of ASCII letters and non-ASCII characters; A-Z count as a-z.
FOLD = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))

SLICE = 1 << 20  # bytes of a text split into terms at once
HELD = 1 << 18  # terms counted before a task passes its counts on
BLOCK = 64  # terms in one bitmap
PART_ROWS = 1 << 17  # counts whose bitmaps one task compares, about
CELLS = 1 << 21  # pairs of bitmaps compared at once

SHARE = "1 + CAST(1000000000 AS DECIMAL(10, 0)) * ({count} + 2) div nullif({size} + 2 * terms, 0)"


def text_slices(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a slice at a time; slices end between terms."""
    text = text.translate(FOLD)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + SLICE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents with it, per group. Every group also gets a row without term."""

    def rows() -> pa.RecordBatch:
        found = [(*group, term, n, docs[group][term]) for group, counts in uses.items() for term, n in counts.items()]
        found += [(*group, None, 0, 0) for group in uses]
        columns = list(zip(*found, strict=True))
        types = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["lang", "source", "term", "n", "docs"])

    uses: dict[tuple, Counter] = defaultdict(Counter)
    docs: dict[tuple, Counter] = defaultdict(Counter)
    for batch in batches:
        groups = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
        for group, text in zip(groups, batch.column("text").cast(pa.large_binary()), strict=True):
            distinct: set[bytes] = set()
            counts = uses[group]
            for terms in text_slices(text.as_py()):
                counts.update(terms)
                distinct.update(terms)
            docs[group].update(distinct)
            if sum(map(len, uses.values())) > HELD:
                yield rows()
                uses.clear()
                docs.clear()
    if uses:
        yield rows()


def bitmap_distances(rows: pd.DataFrame) -> pd.DataFrame:
    """Distances between all groups of one language, summed over the terms in ``rows``.

    ``rows`` has the counts of its terms and, without term, one row per group
    with the share of an absent term.
    """
    absent = rows[rows.term.isna()].sort_values("source")
    sources = absent.source.to_numpy()
    present = rows[rows.term.notna()]
    term, names = pd.factorize(present.term)
    held = pd.DataFrame({
        "block": term // BLOCK,
        "bit": term % BLOCK,
        "group": np.searchsorted(sources, present.source.to_numpy()),
        "n": present.n.to_numpy(),
        "share": present.share.to_numpy(),
    })
    totals = np.zeros((len(sources), len(sources)), np.int64)
    for block, found in held.groupby("block"):
        level, at = np.unique(found[["group", "n"]].to_numpy(), axis=0, return_inverse=True)
        bitmap, share = np.zeros(len(level), np.uint64), np.zeros(len(level), np.int64)
        np.bitwise_or.at(bitmap, at.ravel(), np.uint64(1) << found.bit.to_numpy(np.uint64))
        share[at.ravel()] = found.share
        lacking = np.full(len(sources), (1 << min(BLOCK, len(names) - block * BLOCK)) - 1, np.uint64)
        np.bitwise_xor.at(lacking, level[:, 0], bitmap)

        bitmap, share = np.concatenate((bitmap, lacking)), np.concatenate((share, absent.share))
        group = np.concatenate((level[:, 0], np.arange(len(sources))))
        step = max(1, CELLS // len(group))
        for low in range(0, len(group), step):
            joint = bitmap[low : low + step, None] & bitmap
            a, b = np.nonzero(joint)
            p, q = share[a + low], share[b]
            np.add.at(totals, (group[a + low], group[b]), np.bitwise_count(joint[a, b]) * ((p - q) ** 2 // (p + q)))
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pd.DataFrame({"lang": rows.lang.iloc[0], "source": sources[one], "item": sources[other], "value": totals[one, other]})


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Distances between sources, and each source's most typical terms.

    ``docs`` has ``text``, ``lang`` and ``source``; NULL in any of them counts
    as empty, other columns are ignored. Terms in fewer than ``min_docs``
    documents of a language are left out. Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank`` (from 1 per source and part, ties to the
    smaller item): for ``pair``, the distance to every other source of the
    language, 0 without terms; for ``term``, the ``top`` terms that the source
    uses more than its language does. An empty table gives an empty result, as
    does the only source of a language for ``pair``. A language's sources are
    held in pairs by one task, so they should number thousands at most.
    """
    read = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = read.mapInArrow(count_terms, "lang string, source string, term binary, n bigint, docs bigint")
    of_term = Window.partitionBy("lang", "term")
    counts = store(
        counted.groupBy("lang", F.col("term").cast("string").alias("term"), "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumn("lang_n", F.sum("n").over(of_term))
        .withColumn("lang_docs", F.sum("docs").over(of_term))
        .withColumn("new", F.col("source") == F.min("source").over(of_term))
        .where(F.col("term").isNull() | (F.col("lang_docs") >= min_docs)),
        "divergence",
    )
    is_term = F.col("term").isNotNull()
    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    langs = counts.groupBy("lang").agg(F.count_if(is_term & F.col("new")).alias("terms"), F.sum("n").alias("lang_size"))
    shares = (
        counts.join(groups.join(langs, "lang"), ["lang", "source"])
        .withColumn("share", F.expr(SHARE.format(count="n", size="size")))
        .withColumn("lang_share", F.expr(SHARE.format(count="lang_n", size="lang_size")))
    )

    parts = parts_for(counts.count(), PART_ROWS)
    everywhere = F.sequence(F.lit(0), F.lit(parts - 1))
    part = F.when(is_term, F.array(F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int"))).otherwise(everywhere)
    pairs = (
        shares.select("lang", "source", "term", "n", F.coalesce("share", F.lit(1)).alias("share"), F.explode(part).alias("part"))
        .groupBy("lang", "part")
        .applyInPandas(bitmap_distances, "lang string, source string, item string, value bigint")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    apart = F.expr("(share - lang_share) * (share - lang_share) div (share + lang_share)")
    terms = shares.where(is_term & (F.col("share") > F.col("lang_share"))).select("lang", "source", F.col("term").alias("item"), apart.alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = lambda name: ["lang", "source", F.lit(name).alias("part"), "item", "value", rank]
    return pairs.select(*columns("pair")).union(terms.select(*columns("term")).where(F.col("rank") <= top))


def document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the sources of all documents."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
