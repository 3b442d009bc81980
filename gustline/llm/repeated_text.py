"""Removal of passages that repeat an earlier document, byte for byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id. Equal strings must meet in one task without
shuffling every suffix of the corpus, so:

1. Every string of LENGTH bytes has an anchor: the 16 bytes in it with the
   smallest hash. Equal strings have equal anchors, and neighbouring strings
   mostly share theirs, so one anchor stands for about 18 bytes of text.
2. Anchors that occur in a single document are dropped.
3. For each other anchor, the piece of text that holds all its strings goes to
   the shard of the anchor, once for all its copies in one block of documents.
4. Each shard builds a suffix array of its distinct pieces and the common
   prefixes of neighbours. Neighbours that share LENGTH bytes are equal strings,
   and the smallest document id among them is where the string is first found.

Documents are dealt once into blocks of a few MB by a hash of their id; all
steps that read texts use that one shuffle. Arrays travel packed in binary
columns, one row for each block and shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.common import mix64, parts_for, read_table, text_bytes
from gustline.llm.suffix_array import common_prefixes, suffix_array
from gustline.llm.words import BASE, Texts, piece_hashes, text_runs

LENGTH = 50
ANCHOR = 16
STRINGS = 100  # in one piece of text at most
SEPARATOR = 0xFF  # in no UTF-8 text
BLOCK = 4 << 20  # bytes of text that are dealt together
RUN = 1 << 19  # bytes that array code holds at once


def anchored(texts: Texts) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings with one anchor: text, first and last start, anchor hash."""
    size = len(texts.data)
    empty = dict.fromkeys(("text", "start", "last"), np.zeros(0, np.int64)) | {"key": np.zeros(0, np.uint64)}
    if size < LENGTH:
        return empty
    words = np.ndarray(size - 7, np.uint64, np.ascontiguousarray(texts.data), strides=(1,))
    grams = mix64(words[: size - ANCHOR + 1] * np.uint64(BASE) + mix64(words[8:][: size - ANCHOR + 1]))
    # Low bits hold the position, so that a minimum also tells where it is.
    place = np.uint64((1 << size.bit_length()) - 1)
    least = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    width, covered = LENGTH - ANCHOR + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    at = (least & place).astype(np.int64)
    lengths = np.diff(texts.at)
    whole = np.maximum(lengths - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(lengths)), whole)
    start = np.arange(len(text)) - np.repeat(np.cumsum(whole) - whole, whole) + texts.at[:-1][text]
    if not len(start):
        return empty
    key = grams[at[start]]
    other = np.append(True, (key[1:] != key[:-1]) | (text[1:] != text[:-1]))
    # Where text repeats itself, as in a line of dashes, one anchor holds for long and its run is cut.
    row = np.arange(len(start))
    new = np.flatnonzero((row - np.maximum.accumulate(np.where(other, row, 0))) % STRINGS == 0)
    return {"text": text[new], "start": start[new], "last": start[np.append(new[1:], len(start)) - 1], "key": key[new]}


def by_part(part: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The rows of each part that occurs, in their order."""
    order = np.argsort(part, kind="stable")
    edges = np.flatnonzero(np.diff(part[order])) + 1
    return [(int(part[rows[0]]), rows) for rows in np.split(order, edges) if len(rows)]


def gather(pieces: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``pieces[start:start + length]`` end to end."""
    ends = np.cumsum(lengths)
    return pieces[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


KEYS = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("texts", pa.binary())])
SHARED = pa.schema([("block", pa.int32()), ("keys", pa.binary())])
PIECES = pa.schema(
    [("part", pa.int32()), ("block", pa.int32())]
    + [(name, pa.binary()) for name in ("keys", "docs", "starts", "lengths", "bytes")]
)
SPANS = pa.schema([("block", pa.int32()), ("docs", pa.binary()), ("starts", pa.binary()), ("ends", pa.binary())])
RESULT = pa.schema(
    [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("kept", pa.binary())]
)


def ddl(schema: pa.Schema) -> str:
    kinds = {"int32": "int", "int64": "bigint", "binary": "binary"}
    return ", ".join(f"{f.name} {kinds.get(str(f.type), 'array<int>')}" for f in schema)


def runs_of(block: pa.Table) -> list[tuple[np.ndarray, Texts]]:
    """Ids and texts of a block, cut to a size that array code can hold."""
    return [
        (batch.column("doc_id").to_numpy(zero_copy_only=False)[run.first : run.last], run)
        for batch in block.combine_chunks().to_batches()
        for run in text_runs(batch, "text", RUN)
    ]


def short(keys: np.ndarray) -> np.ndarray:
    """Half of each hash, to send. Anchors that get equal halves are compared in vain, no more."""
    return (keys >> np.uint64(32)).astype(np.uint32)


def anchor_keys(block: pa.Table, parts: int) -> pa.Table:
    rows, seen = [], 0
    number = block["block"][0].as_py()
    for ids, run in runs_of(block):
        found = anchored(run)
        for part, at in by_part((found["key"] % np.uint64(parts)).astype(np.int64)):
            rows.append((part, number, short(found["key"][at]).tobytes(), (found["text"][at] + seen).astype(np.int32).tobytes()))
        seen += len(ids)
    return table(rows, KEYS)


def shared_keys(part: pa.Table) -> pa.Table:
    """For each block, its anchors that also occur in another document."""
    keys = unpack(part["keys"], np.uint32)
    counts = np.array([len(k) // 4 for k in part["keys"].to_pylist()])
    blocks = np.repeat(part["block"].to_numpy(), counts)
    owner = (blocks.astype(np.int64) << 32) | unpack(part["texts"], np.int32)
    order = np.argsort(keys, kind="stable")
    sorted_keys, sorted_owner = keys[order], owner[order]
    first = np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1]))
    differs = np.minimum.reduceat(sorted_owner, first) != np.maximum.reduceat(sorted_owner, first)
    repeated = np.zeros(len(keys), bool)
    repeated[order] = np.repeat(differs, np.diff(np.append(first, len(keys))))
    at = np.flatnonzero(repeated)
    return table(
        [(b, np.unique(keys[at[rows]]).tobytes()) for b, rows in by_part(blocks[at])], SHARED
    )


def cut_pieces(block: pa.Table, shared: pa.Table, parts: int) -> pa.Table:
    """The text around each shared anchor of a block.

    Of equal pieces only those of the smallest document are sent. In the others every string
    has an earlier document, so they go into a row of their own, with a negative part and no text.
    """
    if not len(block) or not len(shared):
        return table([], PIECES)
    known = np.sort(unpack(shared["keys"], np.uint32))
    number, runs, pieces = block["block"][0].as_py(), runs_of(block), []
    for at_run, (ids, run) in enumerate(runs):
        found = anchored(run)
        near = np.minimum(np.searchsorted(known, short(found["key"])), len(known) - 1)
        keep = known[near] == short(found["key"])
        key, text, start = found["key"][keep], found["text"][keep], found["start"][keep]
        length = found["last"][keep] + LENGTH - start
        same = piece_hashes(run.data, start, start + length, lower=False)
        pieces.append((np.full(len(key), at_run), key, same, ids[text].astype(np.int64), start, start - run.at[:-1][text], length))
    run_of, key, same, doc, start, local, length = (np.concatenate(column) for column in zip(*pieces, strict=True))

    order = np.lexsort((doc, same))
    head = np.append(True, same[order][1:] != same[order][:-1])[: len(order)]
    again = np.zeros(len(order), bool)
    again[order] = doc[order] > doc[order][head][np.cumsum(head) - 1]

    def row(part: int, at: np.ndarray, sent: bytes) -> tuple:
        places = (doc[at].tobytes(), local[at].astype(np.int32).tobytes(), length[at].astype(np.uint8).tobytes())
        return part, number, short(key[at]).tobytes(), *places, sent

    rows = [row(-1 - number, np.flatnonzero(again), b"")]
    for at_run, (_, run) in enumerate(runs):
        own = np.flatnonzero((run_of == at_run) & ~again)
        for part, at in by_part((mix64(key[own]) % np.uint64(parts)).astype(np.int64)):
            rows.append(row(part, own[at], gather(run.data, start[own[at]], length[own[at]]).tobytes()))
    return table(rows, PIECES)


def first_documents(pieces: np.ndarray, starts: np.ndarray, lengths: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each string of LENGTH bytes in each piece, the smallest document id that has it."""
    text = np.full(int(lengths.sum()) + len(lengths), SEPARATOR, np.uint8)
    begin = np.cumsum(lengths + 1) - lengths - 1
    text[np.arange(int(lengths.sum())) + np.repeat(np.arange(len(lengths)), lengths)] = gather(pieces, starts, lengths)
    order = suffix_array(text, LENGTH)
    # No piece is longer than this, so each restart reaches its end.
    shared = common_prefixes(text, order, STRINGS + LENGTH + 4, begin)
    group = np.flatnonzero(np.append(True, shared[order[1:]] < LENGTH))
    owner = np.repeat(docs, lengths + 1)
    strings = lengths - LENGTH + 1
    first = np.empty(len(text), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(owner[order], group), np.diff(np.append(group, len(text))))
    return gather(first, begin, strings)


def repeated_spans(part: pa.Table, limit: int = RUN) -> pa.Table:
    """Spans of strings that an earlier document has, found in one shard."""
    keys, docs = unpack(part["keys"], np.uint32).astype(np.uint64), unpack(part["docs"], np.int64)
    local, lengths = unpack(part["starts"], np.int32).astype(np.int64), unpack(part["lengths"], np.uint8).astype(np.int64)
    if part["part"][0].as_py() < 0:
        ends = (local + lengths).astype(np.int32)
        return table([(part["block"][0].as_py(), docs.tobytes(), local.astype(np.int32).tobytes(), ends.tobytes())], SPANS)
    data = unpack(part["bytes"], np.uint8)
    blocks = np.repeat(part["block"].to_numpy(), [len(k) // 4 for k in part["keys"].to_pylist()])
    begin = np.cumsum(lengths) - lengths
    # Equal pieces are sorted once, for the smallest of their documents.
    same = keys + piece_hashes(data, begin, begin + lengths, lower=False) * np.uint64(BASE)
    order = np.lexsort((docs, same, keys))
    head = np.append(True, same[order][1:] != same[order][:-1])
    heads, member = order[head], np.empty(len(order), np.int64)
    member[order] = np.cumsum(head) - 1
    # Cut into runs that one suffix array can hold, never between pieces with one anchor.
    filled = np.cumsum(lengths[heads])
    new_key = np.append(True, keys[heads][1:] != keys[heads][:-1])
    run = np.maximum.accumulate(np.where(new_key, filled // limit, 0))
    cuts = np.append(np.flatnonzero(np.append(True, run[1:] != run[:-1])), len(heads))
    first = np.concatenate(
        [first_documents(data, begin[h], lengths[h], docs[h]) for h in (heads[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))]
    )
    strings = lengths - LENGTH + 1
    offset = np.cumsum(strings[heads]) - strings[heads]
    rows = []
    for at in np.array_split(np.arange(len(keys)), len(data) // limit + 1):
        many = strings[at]
        piece = np.repeat(at, many)
        step = np.arange(len(piece)) - np.repeat(np.cumsum(many) - many, many)
        again = np.flatnonzero(first[offset[member[piece]] + step] < docs[piece])
        if not len(again):
            continue
        piece, step = piece[again], step[again]
        edge = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (step[1:] != step[:-1] + 1)))
        own, stop = piece[edge], np.append(edge[1:], len(piece)) - 1
        start, end = local[own] + step[edge], local[own] + step[stop] + LENGTH
        for block, r in by_part(blocks[own]):
            rows.append((block, docs[own[r]].tobytes(), start[r].astype(np.int32).tobytes(), end[r].astype(np.int32).tobytes()))
    return table(rows, SPANS)


def without_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    """Each document of a block without its repeated bytes."""
    docs, starts, ends = unpack(spans["docs"], np.int64), unpack(spans["starts"], np.int32), unpack(spans["ends"], np.int32)
    order = np.argsort(docs, kind="stable")
    docs, starts, ends = docs[order], starts[order], ends[order]
    out: dict[str, list] = {name: [] for name in RESULT.names}
    for ids, run in runs_of(block) if len(block) else []:
        for i, doc in enumerate(ids):
            text = run.data[run.at[i] : run.at[i + 1]]
            lo, hi = np.searchsorted(docs, [doc, doc + 1])
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, starts[lo:hi], 1)
            np.subtract.at(edges, ends[lo:hi], 1)
            gone = np.cumsum(edges)[:-1] > 0
            turns = np.flatnonzero(np.diff(gone, prepend=False, append=False)).astype(np.int32)
            for name, value in zip(RESULT.names, (doc, len(text), turns[::2], turns[1::2], text[~gone].tobytes()), strict=True):
                out[name].append(value)
    return pa.table(out, schema=RESULT)


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, the removed spans (``starts``, ``ends``) and the ``kept`` bytes.

    ``docs`` has a unique ``doc_id`` and ``text``; NULL texts count as empty and
    rows with a NULL id are left out. Texts shorter than LENGTH bytes are kept
    whole. Other columns play no part. An empty table gives an empty result.
    """
    total = text_bytes(docs)
    blocks, parts = parts_for(total, BLOCK), parts_for(total, 3 * BLOCK)
    dealt = docs.where("doc_id IS NOT NULL").select(
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"), F.col("doc_id").cast("bigint").alias("doc_id"), "text"
    )
    by_block = dealt.groupBy("block")
    keys = by_block.applyInArrow(lambda block: anchor_keys(block, parts), ddl(KEYS))
    shared = keys.groupBy("part").applyInArrow(shared_keys, ddl(SHARED))
    pieces = by_block.cogroup(shared.groupBy("block")).applyInArrow(lambda a, b: cut_pieces(a, b, 2 * blocks), ddl(PIECES))
    spans = pieces.groupBy("part").applyInArrow(lambda part: repeated_spans(part), ddl(SPANS))
    return by_block.cogroup(spans.groupBy("block")).applyInArrow(without_spans, ddl(RESULT))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    return remove_repeated_text(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("starts").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
