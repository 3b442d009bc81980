"""Document lengths in flat token files that have no index.

A flat file is nothing but token ids of two bytes each, every document followed
by an end-of-document id. Spark's text reader, with the bytes of the end id as
line separator, lets each task read its own range of a file from any storage.
Only the lengths of the pieces leave it. The bytes of the end id may also lie
across two tokens; running sums over one small row per block of pieces give
every piece its place in the file, and only ends at whole tokens count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gustline.llm.common import store

MARK = 3  # bytes that the text reader drops from a file that begins like marked UTF-8


def piece_blocks(pieces: DataFrame, width: int, block_bytes: int) -> DataFrame:
    """Neighbouring pieces of a file in one row: their ``sizes``, and ``covered``, their bytes with separators."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = batch.column("size").to_numpy().astype(np.int64)
            file = batch.column("file").dictionary_encode().indices.to_numpy()
            covered = np.cumsum(sizes + width)
            parts = np.stack((file, batch.column("start").to_numpy(), covered // block_bytes))
            first = np.concatenate(([0], np.flatnonzero((parts[:, 1:] != parts[:, :-1]).any(axis=0)) + 1))
            bounds = np.append(first, len(sizes))
            yield pa.record_batch(
                [
                    *[batch.column(name).take(pa.array(first)) for name in ("file", "length", "start")],
                    pa.array(np.arange(block, block + len(first))),
                    pa.array(np.add.reduceat(sizes + width, first)),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(sizes)),
                ],
                ["file", "length", "start", "block", "covered", "sizes"],
            )
            block += len(first)

    return pieces.mapInArrow(gather, "file string, length bigint, start bigint, block bigint, covered bigint, sizes array<bigint>")


def document_ends(blocks: DataFrame, width: int) -> DataFrame:
    """Per block, the byte positions in the file right after each end id."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = []
            for offset, dropped, length, held in zip(*(batch.column(c).to_pylist() for c in ("offset", "dropped", "length")), batch.column("sizes"), strict=True):
                sizes = held.values.to_numpy().copy()
                if offset:
                    offset += dropped
                else:
                    sizes[0] += dropped
                end = offset + np.cumsum(sizes + width)
                # An id of two equal bytes is read as two separators with nothing between.
                ends.append(end[(end % 2 == 0) & (end <= length) & ((width == 2) | (sizes == 0))])
            yield pa.record_batch(
                [*[batch.column(name) for name in ("file", "start", "block", "length")], pa.array(ends, pa.list_(pa.int64()))],
                ["file", "start", "block", "length", "ends"],
            )

    return blocks.mapInArrow(find, "file string, start bigint, block bigint, length bigint, ends array<bigint>")


def token_counts(spark: SparkSession, folder: str, separator: int, block_bytes: int = 1 << 20) -> DataFrame:
    """Token counts of all documents in the flat files of ``folder``.

    Returns ``file``, ``document`` (from 0, in file order) and ``n_tokens``,
    without the end id. Tokens after the last end id of a file form a last
    document; an empty file has none. Files may have any size, single documents
    up to 2 GB. Documents that cover about ``block_bytes`` are handled as one row.
    """
    mark = separator.to_bytes(2, "little")
    mark = mark[:1] if mark[0] == mark[1] else mark
    pieces = (
        spark.read.option("lineSep", mark.decode("latin-1")).option("encoding", "ISO-8859-1").text(folder)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_size").alias("length"),
            F.col("_metadata.file_block_start").alias("start"),
            F.octet_length("value").alias("size"),
        )
    )
    blocks = store(piece_blocks(pieces, len(mark), block_bytes), "token_counts")
    before = Window.partitionBy("file").orderBy("start", "block").rowsBetween(Window.unboundedPreceding, -1)
    placed = blocks.select("file", "start", "block", "length", "covered").select(
        "file", "start", "block",
        F.coalesce(F.sum("covered").over(before), F.lit(0)).alias("offset"),
        F.when(F.sum("covered").over(Window.partitionBy("file")) < F.col("length"), MARK).otherwise(0).alias("dropped"),
    )
    ends = store(document_ends(blocks.join(placed, ["file", "start", "block"]), len(mark)), "token_counts")
    small = ends.select("file", "start", "block", F.size("ends").alias("n"), F.element_at("ends", -1).alias("last")).where("n > 0")
    known = small.select(
        "file", "start", "block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
        F.coalesce(F.max("last").over(before), F.lit(0)).alias("begin"),
    )
    closed = (
        ends.join(known, ["file", "start", "block"])
        .select("file", "earlier", F.posexplode(F.expr("transform(ends, (e, i) -> (e - if(i = 0, begin, ends[i - 1])) div 2 - 1)")).alias("at", "n_tokens"))
        .select("file", (F.col("earlier") + F.col("at")).alias("document"), "n_tokens")
    )
    files = ends.groupBy("file", "length").agg(F.sum(F.size("ends")).alias("document"), F.coalesce(F.max(F.array_max("ends")), F.lit(0)).alias("begin"))
    return closed.union(files.where("begin < length").select("file", "document", F.expr("(length - begin) div 2")))
