"""Landed raw responses as a table, and stored tables created with defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Schema of landed responses read from raw files.
RESPONSES_SCHEMA = "kind string, key string, page_index int, observed_at timestamp, http_status int, body string"


def read_responses(spark: SparkSession, path: str, kind: str, fmt: str = "text", http_status: int | None = 200) -> DataFrame:
    """Raw response files (one body per file) as rows of ``RESPONSES_SCHEMA``.

    ``fmt="text"`` reads each file whole (HTML or JSON bodies), keyed by the
    file path and timed by the file's modification time. Such files hold no
    status; pollers keep bodies of successful responses, so they get
    ``http_status``. ``fmt="parquet"`` reads landed tables that already follow
    the schema.
    """
    if fmt == "parquet":
        return spark.read.schema(RESPONSES_SCHEMA).parquet(path)
    raw = spark.read.text(path, wholetext=True)
    return raw.select(
        F.lit(kind).alias("kind"),
        F.col("_metadata.file_path").alias("key"),
        F.lit(1).alias("page_index"),
        F.col("_metadata.file_modification_time").alias("observed_at"),
        F.lit(http_status).cast("int").alias("http_status"),
        F.col("value").alias("body"),
    )


def ensure_table(
    spark: SparkSession, name: str, schema: T.StructType, location: str, defaults: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Create a parquet table at ``location`` if absent, with column defaults.

    Existing tables and their rows are left alone.  ``defaults`` maps a
    column to a SQL literal used when an insert omits the column.
    """
    defaults = defaults or {}
    columns = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" + (f" DEFAULT {defaults[f.name]}" if f.name in defaults else "")
        for f in schema.fields
    )
    split = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {split} LOCATION '{location}'")


def conform_types(df: DataFrame, schema: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename (``renames`` maps input column to schema column) and cast to a declared schema.

    Values that do not fit the declared type become NULL; schema columns
    missing from the input are NULL.
    """
    renames = renames or {}
    source = {renames.get(c, c): c for c in df.columns}
    return df.select(
        *[
            (F.col(source[f.name]).try_cast(f.dataType) if f.name in source else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )
