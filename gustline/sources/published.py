"""Table folders that appear whole or not at all.

Rows are written to a hidden folder first, which Spark's readers skip, and the
finished folder is then renamed. A folder that is already there is left as it
is, so a step that runs again after a failure adds nothing twice, and readers
never meet half of it. Renaming a folder must be atomic, as it is in HDFS.
"""

from __future__ import annotations

import os
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def publish(rows: DataFrame, table: str, name: str) -> None:
    """Add ``rows`` to ``table`` as the folder ``name``, unless it has that folder."""
    spark = rows.sparkSession
    files, target = _file_system(spark, os.path.join(table, name))
    if files.exists(target):
        return
    staged = os.path.join(table, f"_{uuid.uuid4().hex}")
    rows.write.parquet(staged)
    if not files.rename(_file_system(spark, staged)[1], target):
        raise OSError(f"cannot publish {staged} as {name}")


def published(spark: SparkSession, table: str) -> list[str]:
    """Names of the folders that ``table`` consists of, in order; none if it doesn't exist."""
    files, where = _file_system(spark, table)
    if not files.exists(where):
        return []
    names = [status.getPath().getName() for status in files.listStatus(where)]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def create_table(spark: SparkSession, table: str) -> str:
    """Make sure that ``table`` can be read, also while nothing is published."""
    files, where = _file_system(spark, table)
    files.mkdirs(where)
    return table


def withdraw(spark: SparkSession, table: str, name: str) -> None:
    """Delete a folder that the caller published in this run."""
    files, where = _file_system(spark, os.path.join(table, name))
    files.delete(where, True)


def read_published(spark: SparkSession, table: str, schema) -> DataFrame:
    """All published rows of ``table``."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(create_table(spark, table))
