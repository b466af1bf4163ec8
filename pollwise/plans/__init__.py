"""Queries and jobs: operators wired to the stored and landed tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
Jobs that must write (snapshot replacement, ledger appends, slice
replacement) write into a fresh run folder under ``spark.checkpoint.dir``
and return what they wrote, read back.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pollwise.session import configure


def query(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a ``(spark, tables_dir, ...)`` query; applies the session settings it relies on."""

    @functools.wraps(fn)
    def run(spark: SparkSession, tables_dir: str, *args, **kwargs) -> DataFrame:
        configure(spark)
        return fn(spark, tables_dir, *args, **kwargs)

    return run
