"""Encoding texts into the pieces of a SentencePiece model, and back.

Pieces never cross the start of a word, so words are encoded one by one. The
frequent words of a corpus are encoded as tables: every substring that may be a
piece is joined to the piece table, the matches of a word form its lattice, and
a higher-order fold finds the path through it. The model merges pairs of pieces
by rank, so the fold applies merges in that order; a best-total-score path
would give other pieces than the model does. Documents then look their words up;
rare words are merged where they occur.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from gustline.llm.common import read_table, store

SPACE = "▁"  # stands for a space, and for the start of a text
# A line break belongs to no piece but its own, so it also ends a word.
WORD = f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+"
SEGMENT_TASKS = 48
LONGEST_WORD = 64  # characters; longer words are not worth a dictionary entry
RECENT = 400_000  # rare words that a task remembers
LONG = 200  # characters from which a heap finds the next merge faster than a scan
NEVER = float("inf")

# Joins the adjacent pair whose joint piece has the best score, leftmost first,
# until no pair forms a piece.
MERGE = """
aggregate(sequence(1, length(word)), split(word, ''), (parts, step) ->
  element_at(transform(array(array_min(filter(
      transform(sequence(1, greatest(size(parts) - 1, 1)), i -> struct(
        -try_element_at(edges, concat(parts[i - 1], get(parts, i))).score AS cost, i AS at)),
      x -> x.cost IS NOT NULL)).at), at ->
    if(at IS NULL, parts, concat(slice(parts, 1, at - 1), array(concat(parts[at - 1], parts[at])),
       slice(parts, at + 2, size(parts))))), 1))
"""


def piece_table(spark: SparkSession, model_file: str) -> DataFrame:
    """The model's pieces: ``id``, ``piece``, ``score`` and ``kind`` (text, byte or control)."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)

    def kind(i: int) -> str:
        return "byte" if model.is_byte(i) else "control" if model.is_control(i) or model.is_unknown(i) else "text"

    rows = [(i, model.id_to_piece(i), float(model.get_score(i)), kind(i)) for i in range(model.get_piece_size())]
    return spark.createDataFrame(rows, "id int, piece string, score double, kind string")


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words between spaces or line breaks, counted part by part."""
    seen: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column("text"):
            seen.update((text.as_py() or "").replace("\n", " ").split(" "))
            if len(seen) > RECENT:
                yield counted()
                seen.clear()
    yield counted()


def frequent_words(docs: DataFrame, limit: int) -> DataFrame:
    """The words after a space that occur more often than a count which at most ``limit`` words exceed."""
    found = docs.select("text").mapInArrow(count_words, "word string, n bigint").where(F.length("word").between(1, LONGEST_WORD))
    counted = store(found.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"), "pieces")
    sizes = counted.groupBy("n").agg(F.count("*").alias("words"))
    running = sizes.withColumn("total", F.sum("words").over(Window.orderBy(F.desc("n"))))
    least = running.where(F.col("total") <= limit).agg(F.min("n")).first()[0]
    often = counted.where(F.lit(False) if least is None else F.col("n") >= least)
    return often.where(~F.contains("word", F.lit(SPACE))).select(F.concat(F.lit(SPACE), "word").alias("word"))


def segment_words(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """Encode distinct words: ``word`` and ``ids``."""
    longest = pieces.agg(F.max(F.length("piece"))).first()[0]
    text = pieces.where("kind = 'text'").select("piece", F.struct("id", "score").alias("edge"))
    # Folding is costly for its bytes, so words are spread by number, and grouped where they are.
    spans = words.repartition(SEGMENT_TASKS, "word").select(
        "word",
        F.explode(
            F.expr(f"""array_distinct(flatten(transform(sequence(1, length(word)), i ->
                transform(sequence(1, least({longest}, length(word) - i + 1)), n -> substring(word, i, n)))))""")
        ).alias("piece"),
    )
    # A left join, so that words without any piece keep a row.
    edges = spans.join(F.broadcast(text), "piece", "left").groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("edge").isNotNull(), F.struct("piece", "edge")))).alias("edges")
    )
    first_byte = pieces.where("piece = '<0x00>'").select("id").first()
    unknown = pieces.where("kind = 'control'").agg(F.min("id")).first()[0] or 0
    spelled = (
        f"transform(sequence(1, octet_length(p)), i -> {first_byte[0]} + cast(conv(substring(hex(encode(p, 'UTF-8')), 2 * i - 1, 2), 16, 10) AS int))"
        if first_byte
        else f"array({unknown})"
    )
    merged = edges.select("word", "edges", F.expr(MERGE).alias("parts"))
    return merged.select(
        "word", F.expr(f"flatten(transform(parts, p -> if(try_element_at(edges, p) IS NULL, {spelled}, array(try_element_at(edges, p).id))))").alias("ids")
    )


class Words(dict):
    """Piece ids, as bytes, of each word: those encoded beforehand, and others by the same merges as they come."""

    def __init__(self, known: dict[str, bytes], pieces: list[tuple[int, str, float, str]]):
        super().__init__(known)
        self.known = known
        self.costs = {piece: -score for _, piece, score, kind in pieces if kind == "text"}
        self.ids = {piece: i.to_bytes(4, "little") for i, piece, _, kind in pieces if kind == "text"}
        self.byte = next((i for i, piece, _, _ in pieces if piece == "<0x00>"), None)
        self.unknown = min((i for i, _, _, kind in pieces if kind == "control"), default=0)

    def __missing__(self, word: str) -> bytes:
        if len(self) > len(self.known) + RECENT:
            self.clear()
            self.update(self.known)
        ids = self[word] = self.encode(word)
        return ids

    def encode(self, word: str) -> bytes:
        parts = self.scanned(word) if len(word) <= LONG else self.heaped(word)
        try:
            return b"".join([self.ids[part] for part in parts])
        except KeyError:
            return b"".join([self.ids.get(part) or self.spelled(part) for part in parts])

    def scanned(self, word: str) -> list[str]:
        """The parts that are left when the pair with the best joint piece, leftmost first, is merged until none forms one."""
        cost, parts = self.costs.get, list(word)
        costs = [cost(a + b, NEVER) for a, b in pairwise(parts)]
        while costs and (best := min(costs)) < NEVER:
            at = costs.index(best)
            joined = parts[at] = parts[at] + parts.pop(at + 1)
            del costs[at]
            if at:
                costs[at - 1] = cost(parts[at - 1] + joined, NEVER)
            if at < len(costs):
                costs[at] = cost(joined + parts[at + 1], NEVER)
        return parts

    def heaped(self, word: str) -> list[str]:
        """The same parts from a heap of pairs over a linked list; scanning a long word for each merge takes quadratic time."""
        cost, size = self.costs.get, len(word)
        parts, before, after = list(word), list(range(-1, size - 1)), list(range(1, size + 1))
        heap = [(c, at, 2) for at, (a, b) in enumerate(pairwise(word)) if (c := cost(a + b, NEVER)) < NEVER]
        heapify(heap)
        while heap:
            _, at, chars = heappop(heap)
            right = after[at]
            # A pair is out of date once one of its parts has been merged.
            if not parts[at] or right == size or len(parts[at]) + len(parts[right]) != chars:
                continue
            parts[at] += parts[right]
            parts[right] = ""
            after[at] = after[right]
            if after[at] < size:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < size:
                    joined = parts[left] + parts[after[left]]
                    if (c := cost(joined, NEVER)) < NEVER:
                        heappush(heap, (c, left, len(joined)))
        return [part for part in parts if part]

    def spelled(self, part: str) -> bytes:
        """A character without a piece: its bytes, if the model has pieces for them."""
        return np.array([self.unknown] if self.byte is None else [self.byte + b for b in part.encode()], "<i4").tobytes()


def spellings(pieces: list[tuple[int, str, float, str]]) -> list[bytes]:
    """The bytes that each id stands for; control pieces stand for nothing."""
    return [
        bytes([int(piece[1:-1], 16)]) if kind == "byte" else b"" if kind == "control" else piece.replace(SPACE, " ").encode()
        for _, piece, _, kind in sorted(pieces)
    ]


def spell(ids: np.ndarray, spelled: list[bytes]) -> str:
    joined = b"".join([spelled[i] for i in ids.tolist()])
    # The text starts with the space that encoding put there.
    return joined[joined[:1] == b" " :].decode("utf-8", "replace")


def encode_texts(docs: DataFrame, pieces: DataFrame, dictionary: int = 50_000, verify: bool = False) -> DataFrame:
    """Add ``ids``, the piece ids of ``text``, to ``docs``.

    At most ``dictionary`` frequent words are encoded beforehand and sent to all
    tasks. NULL texts get NULL, empty ones an empty list. With ``verify``, a
    column ``decodes`` tells whether the ids give the text again. Input columns
    named like new ones are replaced.
    """
    spark = docs.sparkSession
    known = segment_words(frequent_words(docs, dictionary), pieces).toArrow()
    table = spark.sparkContext.broadcast(
        ({w: np.array(i, np.int32).tobytes() for w, i in zip(known["word"].to_pylist(), known["ids"].to_pylist(), strict=True)},
         [tuple(r) for r in pieces.select("id", "piece", "score", "kind").collect()])
    )
    new = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decodes", T.BooleanType())][: 1 + verify]
    kept = [c for c in docs.columns if c.lower() not in {f.name for f in new}]
    schema = T.StructType([docs.schema[c] for c in kept] + new)
    word = re.compile(WORD)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rows = table.value
        words, spelled = Words(known, rows), spellings(rows)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = part.column("text").to_pylist()
                found = [
                    None if text is None else b"".join([words[w] for w in word.findall(SPACE + text.replace(" ", SPACE))]) if text else b""
                    for text in texts
                ]
                ends = np.cumsum([0, *(len(ids) // 4 if ids else 0 for ids in found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(
                    pa.array(ends, mask=np.array([*(ids is None for ids in found), False])),
                    pa.array(np.frombuffer(b"".join(ids or b"" for ids in found), np.int32)),
                )
                columns = [*(part.column(c) for c in kept), ids]
                if verify:
                    again = [i is None or spell(np.frombuffer(i, np.int32), spelled) == t.replace(SPACE, " ") for i, t in zip(found, texts, strict=True)]
                    columns.append(pa.array(again, pa.bool_()))
                yield pa.record_batch(columns, schema.names)

    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(encode, schema)


def decode_ids(rows: DataFrame, pieces: DataFrame, into: str = "decoded") -> DataFrame:
    """Add the text that ``ids`` stand for; control pieces stand for nothing, NULL stays NULL."""
    spelled = spellings([tuple(r) for r in pieces.select("id", "piece", "score", "kind").collect()])
    kept = [c for c in rows.columns if c.lower() != into.lower()]
    schema = T.StructType([rows.schema[c] for c in kept] + [T.StructField(into, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [spell(ids.values.to_numpy(), spelled) if ids.is_valid else None for ids in part.column("ids")]
                yield pa.record_batch([*(part.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, into])

    return rows.select(*kept).mapInArrow(decode, schema)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text again."""
    pieces = piece_table(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, pieces, verify=True)
    return encoded.select("doc_id", F.coalesce(F.size("ids"), F.lit(0)).alias("n_pieces"), "ids", "decodes")
