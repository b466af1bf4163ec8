"""Lasting stores: tables that jobs create when they are missing and bring up to date run after run."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.sources import sinks
from pollwise.sources.responses import ensure_table
from pollwise.sources.tables import SCHEMAS

#: Values of columns that an insert leaves out.
DEFAULTS = {
    "daily_ranks": {"spoken_language": "'any'", "language": "'any'"},
    "repositories": {"in_trending_time": "0"},
}


def database_of(spark: SparkSession, folder: str) -> str:
    """The catalog's database for the tables below ``folder``, created if absent."""
    name = "pollwise_" + hashlib.sha256(folder.encode()).hexdigest()[:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    return name


class StoredTable:
    """A table of which every state has a folder of its own.

    The table's name in the catalog points to the newest state. A state counts
    once it is recorded, so an interrupted write leaves the one before.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/{name}"
        self.columns = SCHEMAS[name].names
        self.table = f"{database_of(spark, folder)}.{name}"
        ensure_table(spark, self.table, SCHEMAS[name], self._newest() or f"{self.path}/empty", DEFAULTS.get(name))

    def _newest(self) -> str | None:
        states = sinks.read_if_present(self.spark, f"{self.path}/recorded", "state string, at timestamp")
        state = states.agg(F.max_by("state", "at")).first()[0] if states is not None else None
        return state and f"{self.path}/{state}"

    def read(self) -> DataFrame:
        return self.spark.table(self.table).select(*self.columns)

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows``, which may come from the table itself, its next state."""
        state = uuid.uuid4().hex[:12]
        sinks.write_table(rows.select(*self.columns), f"{self.path}/{state}")
        self.spark.range(1).select(F.lit(state).alias("state"), F.current_timestamp().alias("at")).write.mode("append").parquet(f"{self.path}/recorded")
        self.spark.sql(f"ALTER TABLE {self.table} SET LOCATION '{self.path}/{state}'")
        self.spark.catalog.refreshTable(self.table)


class StoredSlices:
    """A table split into slices, of which a run replaces only those it has rows for."""

    def __init__(self, spark: SparkSession, folder: str, name: str, slice_columns: list[str]):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/{name}"
        self.schema = SCHEMAS[name]
        self.slice_columns = slice_columns
        self.table = f"{database_of(spark, folder)}.{name}"
        ensure_table(spark, self.table, self.schema, self.path, DEFAULTS.get(name), slice_columns)

    def read(self) -> DataFrame:
        rows = sinks.read_if_present(self.spark, self.path, self.schema)
        return (rows if rows is not None else self.spark.createDataFrame([], self.schema)).select(*self.schema.names)

    def replace(self, rows: DataFrame) -> None:
        sinks.replace_partitions(rows.select(*self.schema.names).repartition(*self.slice_columns), self.path, self.slice_columns)
