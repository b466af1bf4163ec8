"""Landing raw response files as the typed tables that all other jobs read.

Pollers leave files of JSON lines in one folder per service, named after its
table. Each line is one response: its columns as text, its body as received. A
landing run reads only files it has not seen, which a streaming checkpoint
beside the tables records. Lines that don't give a whole row are set aside with
a reason and stop nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollwise.session import configure
from pollwise.sources import sinks
from pollwise.sources.responses import conform_types
from pollwise.sources.tables import SCHEMAS, table_path

#: Tables of landed responses, with the columns that no row may lack.
RESPONSE_TABLES = {
    "board_pages": ("page_id", "spoken_language", "board_language", "url", "fetched_at", "landed_at"),
    "repo_payloads": ("payload_id", "kind", "repo_name", "fetched_at"),
    "summary_replies": ("reply_id", "repo_name", "requested_at"),
    "library_payloads": ("payload_id", "account_id", "kind", "fetched_at", "landed_at"),
    "instance_payloads": ("payload_id", "account_id", "poll_id", "page_index", "fetched_at"),
    "power_replies": ("reply_id", "account_id", "instance_uuid", "requested_at"),
}
_LINE = "_line"
#: Folder of lines that were set aside, beside the tables.
QUARANTINE = "quarantine"
_QUARANTINE_SCHEMA = "table_name string, file string, line string, reason string, landing bigint"


def as_lines(rows: DataFrame) -> DataFrame:
    """Rows as the JSON lines that ``land_responses`` reads: every column as text, NULLs left out."""
    return rows.select(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in rows.columns])).alias("value"))


def _reason(name: str, typed: DataFrame) -> Column:
    """Why a line can't be landed; NULL if it can."""
    reason = F.when(F.col(_LINE).isNotNull(), "unreadable")
    for field in SCHEMAS[name].fields:
        given, read = F.col(f"_text.{field.name}"), F.col(field.name)
        reason = reason.when(given.isNotNull() & read.isNull(), f"bad_{field.name}")
    for column in RESPONSE_TABLES[name]:
        reason = reason.when(F.col(column).isNull(), f"missing_{column}")
    return reason


def land_table(spark: SparkSession, raw_dir: str, tables_dir: str, name: str) -> None:
    """Land the new files of one service.

    The rows of each micro-batch form a partition of the table, which a
    repeated batch replaces. A table without any file yet is created empty.
    """
    schema = SCHEMAS[name]
    text = T.StructType([*[T.StructField(c, T.StringType()) for c in schema.names], T.StructField(_LINE, T.StringType())])
    path = table_path(tables_dir, name)
    if sinks.read_if_present(spark, path, schema) is None:
        sinks.replace_partitions(spark.createDataFrame([], schema).withColumn("landing", F.lit(0).cast("long")), path, ["landing"])

    def land(batch: DataFrame, batch_id: int) -> None:
        typed = conform_types(batch, T.StructType([*schema.fields, *[batch.schema[c] for c in (_LINE, "_file", "_text")]]))
        judged = typed.withColumn("reason", _reason(name, typed)).withColumn("landing", F.lit(batch_id).cast("long"))
        with sinks.reused(judged) as rows:
            good = rows.filter(F.col("reason").isNull()).select(*schema.names, "landing")
            sinks.replace_partitions(good, path, ["landing"])
            line = F.coalesce(_LINE, F.to_json("_text")).alias("line")
            bad = rows.filter(F.col("reason").isNotNull()).select(F.lit(name).alias("table_name"), F.col("_file").alias("file"), line, "reason", "landing")
            sinks.replace_partitions(bad, f"{tables_dir}/{QUARANTINE}", ["table_name", "landing"])

    # a line may hold any character, so only a line feed ends it
    lines = spark.readStream.schema(text).option("columnNameOfCorruptRecord", _LINE).option("lineSep", "\n").json(f"{raw_dir}/{name}")
    lines = lines.select("*", F.struct(*schema.names).alias("_text"), F.col("_metadata.file_path").alias("_file"))
    query = lines.writeStream.foreachBatch(land).option("checkpointLocation", f"{tables_dir}/landings/{name}").trigger(availableNow=True).start()
    query.awaitTermination()


def land_responses(spark: SparkSession, raw_dir: str, tables_dir: str) -> None:
    """Land all new files below ``raw_dir`` into the tables below ``tables_dir``.

    Running it again on the same files adds nothing, also after it was interrupted.
    """
    configure(spark)
    for name in RESPONSE_TABLES:
        land_table(spark, raw_dir, tables_dir, name)


def quarantined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that could not be landed: ``table_name, file, line, reason, landing``."""
    found = sinks.read_if_present(spark, f"{tables_dir}/{QUARANTINE}", _QUARANTINE_SCHEMA)
    return found if found is not None else spark.createDataFrame([], _QUARANTINE_SCHEMA)
