"""From raw documents to training tokens.

Each stage takes the documents that the one before kept and returns them with
the same columns; the last returns piece ids. ``run`` stores every stage's
result in the shared folder, so a failure repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import decontaminate, line_dedup, near_duplicates, pieces, quality
from gustline.llm.common import read_table, store

# Share of its text that a document must keep when repeated lines are removed.
LEAST_LEFT = 0.2


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_table(spark, sf_dir, "labels").where(~quality.held_out())
    scored = quality.score_quality(docs, quality.train_quality(docs, labels))
    return scored.where(F.col("score") >= quality.ACCEPTED).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines of earlier ones; those that lose most of their text go.

    What is left of a near copy is its few changed lines, torn from their
    context. The next stage could not tell any more that they are from a copy.
    """
    cleaned = line_dedup.remove_repeated_lines(docs.withColumn("length_before", F.length("text")))
    left = cleaned.where((F.col("removed_lines") == 0) | (F.length(F.trim("text")) >= F.greatest(F.lit(1), F.col("length_before") * LEAST_LEFT)))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    extra = near_duplicates.near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontaminate.benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document; the model lies in the folder that TOKENIZER_DIR names."""
    table = pieces.piece_table(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_texts(docs.select("doc_id", "text"), table).select("doc_id", "ids")


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), "corpus")
    return docs
