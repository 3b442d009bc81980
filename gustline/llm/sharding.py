"""Balanced shards from a consistent-hash ring with bounded loads.

Every row hashes to one of a fixed number of cells on a ring. Each shard owns
many points on the ring (virtual nodes), and a cell belongs to the shard whose
point comes next clockwise. A shard that is full passes the cell on to the
next shard clockwise, so no shard exceeds its share by more than the slack,
and only overflowing cells leave their home.

Rows never meet in one task: they are summed per cell first, and only the cell
table, whose size is the parameter ``cells``, is placed on the ring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gustline.llm.common import read_table

# Places the collected cells, largest first, on the first shard clockwise that
# has room. Without room anywhere, the emptiest shard takes the cell.
PLACE = """
aggregate(
  array_sort(cells, (a, b) -> CASE
    WHEN a.size > b.size THEN -1 WHEN a.size < b.size THEN 1
    WHEN a.cell < b.cell THEN -1 WHEN a.cell > b.cell THEN 1 ELSE 0 END),
  named_struct(
    'load', array_repeat(0L, {shards}),
    'held', array_repeat(0L, {shards}),
    'placed', cast(array() AS array<struct<cell: int, shard: int, first_slot: bigint>>)),
  (state, c) -> element_at(transform(
    array(coalesce(
      get(filter(c.route, s -> state.load[s] + c.size <= room), 0),
      array_min(transform(state.load, (x, i) -> struct(x, i))).i)),
    to -> named_struct(
      'load', transform(state.load, (x, i) -> if(i = to, x + c.size, x)),
      'held', transform(state.held, (x, i) -> if(i = to, x + c.rows, x)),
      'placed', concat(state.placed, array(named_struct(
        'cell', c.cell, 'shard', to, 'first_slot', state.held[to]))))), 1),
  state -> state.placed)
"""

# Shards in the order in which their nearest virtual node follows the cell.
ROUTE = """
transform(array_sort(transform(sequence(0, {shards} - 1), s -> struct(
    array_min(transform(sequence(1, {nodes}), n -> pmod(shiftright(xxhash64(s, n), 2) - shiftright(xxhash64('cell', cell), 2), 1L << 62))) AS far,
    s AS shard))), x -> x.shard)
"""


def assign_shards(
    rows: DataFrame,
    keys: list[str],
    size: str,
    shards: int,
    cells: int = 4096,
    nodes: int = 16,
    slack: float = 0.0002,
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    ``keys`` should tell rows apart: rows equal in all of them stay in one
    cell and so in one shard. NULL keys hash like any value; a NULL or negative
    ``size`` counts as 0. An empty table gives an empty result. Input columns
    named ``shard`` or ``slot`` are replaced.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")]
    located = rows.select(
        F.struct(*kept).alias("row"),
        F.struct(*[F.col(f"`{k}`") for k in keys]).alias("key"),
        F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(cells)).cast("int").alias("cell"),
        F.greatest(F.coalesce(F.col(f"`{size}`").cast("bigint"), F.lit(0)), F.lit(0)).alias("size"),
    )
    summed = (
        located.groupBy("cell")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        .withColumn("route", F.expr(ROUTE.format(shards=shards, nodes=nodes)))
    )
    placed = (
        summed.agg(F.collect_list(F.struct("cell", "size", "rows", "route")).alias("cells"), F.sum("size").alias("total"))
        .withColumn("room", F.ceil(F.col("total") / shards * (1 + slack)))
        .select(F.inline(F.expr(PLACE.format(shards=shards))))
    )
    within = Window.partitionBy("cell").orderBy("key", "size", F.xxhash64("row"))
    return (
        located.withColumn("at", F.row_number().over(within) - 1)
        .join(F.broadcast(placed), "cell")  # at most ``cells`` rows
        .select("row.*", "shard", (F.col("first_slot") + F.col("at")).alias("slot"))
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 24 shards of nearly equal bytes, with a slot for each."""
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(sized, ["doc_id"], "size", 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
