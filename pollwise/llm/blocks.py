"""Documents packed once into stored blocks that later passes read without moving them.

Operators that look for repeated passages read every text several times:
once for fingerprints, once for what those fingerprints point at, and once to
change the texts. Blocks are written once to the shared folder, bucketed by
block number, so each later pass joins its small findings to the blocks while
the texts stay where they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pollwise.session import run_folder

#: Text bytes of one block. A passage that every document holds costs one
#: entry per block wherever its copies meet.
BLOCK_BYTES = 8 << 20


def _packed(rows: list[pa.RecordBatch], number: int, size: int) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        for batch in rows:
            out.write_batch(batch)
    body = pa.array([sink.getvalue().to_pybytes()], pa.binary())
    return pa.record_batch([pa.array([number], pa.int64()), pa.array([size], pa.int64()), body], names=["block", "size", "body"])


def unpacked(body: bytes) -> pa.Table:
    """The rows of one block."""
    return pa.ipc.open_stream(body).read_all().combine_chunks()


def write_blocks(
    docs: DataFrame, job: str, block_bytes: int = BLOCK_BYTES,
    change: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None, schema: pa.Schema | None = None,
) -> DataFrame:
    """Pack the rows of ``docs`` into blocks, whatever their columns: ``block`` (number), ``size`` and ``body``.

    ``change`` turns the rows into others, of ``schema``, in the process that packs them.

    The numbers are written with the blocks, so a task that runs again after
    an executor was lost reads the same ones.
    """
    spark = docs.sparkSession
    schema = schema or to_arrow_schema(docs.schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in change(batches) if change else batches:
            step = max(1, int(batch.num_rows * min(1, block_bytes / 4 / max(1, batch.nbytes))))
            for i in range(0, batch.num_rows, step):
                part = batch.slice(i, step)
                held.append(pa.record_batch([c.cast(f.type) for c, f in zip(part.columns, schema)], schema=schema))
                size += part.nbytes
                if size >= block_bytes:
                    yield _packed(held, number, size)
                    number, held, size = number + 1, [], 0
        if held:
            yield _packed(held, number, size)

    packed = docs.mapInArrow(pack, "block long, size long, body binary")
    name = f"{job}_{uuid.uuid4().hex[:12]}"
    buckets = max(1, min(100_000, 2 * docs.rdd.getNumPartitions()))
    path = run_folder(spark, name)
    packed.write.bucketBy(buckets, "block").option("path", path).option("compression", "none").saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the entry only; an external table's files stay
    return table


def slice_count(blocks: DataFrame, slice_bytes: int) -> int:
    """How many slices of ``slice_bytes`` all blocks make up."""
    return 1 + (blocks.agg(F.sum("size")).first()[0] or 0) // slice_bytes


def with_findings(blocks: DataFrame, findings: DataFrame, columns: list[str]) -> DataFrame:
    """Blocks with arrays of what other rows say about them; the texts are not shuffled."""
    lists = findings.groupBy("block").agg(F.collect_list(F.struct(*columns)).alias("found"))
    return blocks.join(lists, "block", "left")
