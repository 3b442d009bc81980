"""Mix sources to target weights by systematic sampling.

Every source has a target in words. Its documents should then occur
``target / size`` times each, on average. The expected copies are summed along
the source, one random offset is added, and a document is taken once for every
whole number that the sum crosses at it. Documents lie in order of size, so
the words taken from a source differ from its target by less than its longest
document.

A source may hold most rows, so it is never summed in one task: rows are
ranged over blocks, the blocks' totals are summed first, and each block goes on
from there.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gustline.llm.common import read_table, store

GAPS = " \t\n\x0b\f\r"


def word_count(text: str) -> Column:
    """Words between white space; NULL has none."""
    marks = F.regexp_replace(text, r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "x")
    return F.coalesce(F.length(F.btrim(marks, F.lit(GAPS))), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sources``, one row each with ``size`` and ``weight``.

    Targets add up to ``share`` times all sizes, in proportion to the weights, but
    none is above ``most`` times its source's size; what such sources can't take
    goes to the others by weight. Only if all are full do targets add up to less.
    """
    full = F.col("size") * F.lit(float(most))
    # In the order in which sources fill up, each row's level is what a unit of weight
    # gets once all sources before it are full. The level holds where it is highest.
    filled = Window.orderBy(full / F.col("weight"), "source")
    every = Window.partitionBy()
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("size").over(every) * F.lit(float(share)) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = sources.withColumn("level", left / weight)
    return levels.select(*sources.columns, F.least(full, F.col("weight") * F.max("level").over(every)).alias("target"))


def mix_copies(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often each document goes into the mix.

    ``docs`` has ``doc_id``, ``source`` and ``size``; ``weights`` has ``source`` and
    a positive ``weight`` for every source, NULL included. See ``source_targets`` for
    ``share`` and ``most``. Returns ``doc_id``, ``size``, ``source``, ``source_size``,
    ``target`` and ``copies``, which is the expected number rounded up or down.
    Sources without words have a target of 0 and no copies. Equal rows may get
    different copies. An empty table gives an empty result. The same rows and
    ``seed`` give the same mix.
    """
    rows = store(docs.select("doc_id", "source", F.col("size").cast("bigint").alias("size")), "mix")
    ranged = store(rows.repartitionByRange(F.col("source"), F.desc("size"), F.col("doc_id")).withColumn("block", F.spark_partition_id()), "mix")

    blocks = ranged.groupBy("source", "block").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    sizes = blocks.groupBy("source").agg(F.sum("size").alias("size")).alias("s")
    weighted = sizes.join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))).select("s.*", "weight")
    targets = source_targets(weighted, share, most).withColumnRenamed("size", "source_size")
    # Decimal sums are exact, so no document gets a copy more or less by rounding.
    expected = F.coalesce(F.try_divide("target", F.col("source_size")), F.lit(0.0)).cast("decimal(24,15)")
    earlier = Window.partitionBy("b.source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocks.alias("b")
        .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .select("b.source", "block", "source_size", "target", expected.alias("expected"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("r.source", "r.block").orderBy(F.desc("size"), "doc_id")
    offset = F.lit(random.Random(seed).random()).cast("decimal(24,15)")
    after = F.col("before") + F.row_number().over(within)
    copies = F.floor(after * F.col("expected") + offset) - F.floor((after - 1) * F.col("expected") + offset)
    return (
        ranged.alias("r")
        .join(starts.alias("b"), F.col("r.source").eqNullSafe(F.col("b.source")) & (F.col("r.block") == F.col("b.block")))
        .select("doc_id", "size", "r.source", "source_size", "target", copies.cast("bigint").alias("copies"))
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to one and a half times their words, with sources weighing 5, 2, 1, 5, 2, 1 and so on."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = docs.select("source").distinct().select("source", F.get(F.array(*map(F.lit, (5, 2, 1))), place % 3).alias("weight"))
    return mix_copies(docs, weights).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
