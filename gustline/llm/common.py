"""Helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.session import run_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared directory and read it back.

    Later steps start from the stored rows, so losing an executor costs only
    the tasks that ran on it.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(df: DataFrame, column: str = "text") -> int:
    """UTF-8 bytes of all texts, to size partitions by."""
    return df.agg(F.coalesce(F.sum(F.octet_length(column)), F.lit(0))).first()[0]


def parts_for(total_bytes: int, per_part: int) -> int:
    return max(1, -(-total_bytes // per_part))


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit words so that close inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))
