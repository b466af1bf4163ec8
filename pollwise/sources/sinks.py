"""Sinks: where jobs write their results.

Parquet has no UPDATE or MERGE, so every keyed change produces the next
table state in a new folder, and slice or run replacement uses dynamic
partition overwrite: only the partitions present in the written rows are
replaced, which also makes a retried write leave the same table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str) -> None:
    """Write a whole table state to ``path`` (a fresh folder per state)."""
    df.write.mode("overwrite").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace exactly the partitions present in ``df`` under ``path``.

    Other partitions are untouched; writing the same rows again leaves the
    same table.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_slices(stored: DataFrame, replacing: DataFrame, path: str, slice_cols: list[str]) -> None:
    """Seed the store at ``path`` from ``stored`` once, then overwrite the slices in ``replacing``.

    A marker beside the store is written after all seeds, so a retry repeats
    seeding that was interrupted. Each slice becomes one file.
    """
    marker = f"{path}_seeded"
    if read_if_present(stored.sparkSession, marker) is None:
        replace_partitions(stored.repartition(*slice_cols), path, slice_cols)
        write_table(stored.sparkSession.range(1), marker)
    replace_partitions(replacing.repartition(*slice_cols), path, slice_cols)


def read_back(spark: SparkSession, path: str, columns: list[str] | tuple[str, ...]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def read_if_present(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame | None:
    """The parquet table at ``path``, or None when nothing was written there yet."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


@contextmanager
def reused(df: DataFrame) -> Iterator[DataFrame]:
    """Keep an expensive intermediate (memory, spilling to disk) while a job writes several outputs from it."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()
