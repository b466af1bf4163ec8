"""Polling health over every landed source: labels, error rates, late and copied landings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pollwise.operators import responses as RS
from pollwise.plans import query
from pollwise.sources.landing import RESPONSE_TABLES
from pollwise.sources.tables import read_table


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RS.classify_all({name: read_table(spark, tables_dir, name) for name in RS.SOURCES})


@query
def classify_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed response of every source labelled ok, missing or error."""
    return _labels(spark, tables_dir).drop("at")


@query
def landed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed response of every service, with its body as received."""
    tables = [RS.landed(name, read_table(spark, tables_dir, name)) for name in RESPONSE_TABLES]
    return reduce(DataFrame.unionByName, tables)


@query
def payload_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ok / missing / error counts and error rate per source."""
    return RS.error_rates(_labels(spark, tables_dir))


@query
def late_landings(spark: SparkSession, tables_dir: str, limit_seconds: int = 3600) -> DataFrame:
    """Board pages and library responses landed more than the limit after fetching."""
    pages = RS.late_landings("board_pages", read_table(spark, tables_dir, "board_pages"), "page_id", limit_seconds)
    library = RS.late_landings(
        "library_payloads", read_table(spark, tables_dir, "library_payloads"), "payload_id", limit_seconds
    )
    return pages.unionByName(library)


@query
def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board pages and library responses landed more than once under new ids."""
    pages = RS.duplicate_copies(
        "board_pages", read_table(spark, tables_dir, "board_pages"), "page_id",
        ["spoken_language", "board_language", "url", "fetched_at", "http_status", "html"], ["html"],
    )
    library = RS.duplicate_copies(
        "library_payloads", read_table(spark, tables_dir, "library_payloads"), "payload_id",
        ["account_id", "kind", "fetched_at", "http_status", "body"], ["body"],
    )
    return pages.unionByName(library)
