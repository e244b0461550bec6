"""Helpers for replaying data as micro-batches and writing each batch to a table exactly once."""

from __future__ import annotations

import json
import math
import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from spanwise.plans.scratch import scratch_scope
from spanwise.sources.files import Location, escape_glob
from spanwise.sources.table import Table


def foreach_new_batch(
    stream: DataFrame,
    table: Table,
    handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Call ``handler(batch_df, batch_id)`` for each batch not yet committed to ``table``.

    ``handler`` must finish by committing to the table with the batch ID as ``mark``. The checkpoint
    is stored in the table's directory, so batch IDs and progress markers are kept or lost together.
    """

    def process_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(table, batch_id):
            with scratch_scope():
                handler(batch_df, batch_id)
        else:
            # A stateful query commits its state only after the whole batch has been evaluated.
            batch_df.write.format("noop").mode("append").save()

    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", _get_checkpoint_path(table))
        .foreachBatch(process_if_new)
    )


def is_new_batch(table: Table, batch_id: int) -> bool:
    """Return True if the batch has not been committed to ``table`` yet."""
    last_batch_id = table.head.mark
    return last_batch_id is None or last_batch_id < batch_id


def append_batch_idempotent(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append ``df`` unless an earlier attempt already committed this batch."""
    if is_new_batch(table, batch_id):
        table.append(df, mark=batch_id)


def get_batch_files(table: Table, batch_id: int) -> DataFrame:
    """Return the ``path`` of each input file in a batch, including empty files.

    The query must be a file stream written with ``foreach_new_batch``. Paths are read from its
    checkpoint to avoid listing the source directory again.
    """
    checkpoint = Location(table.spark, _get_checkpoint_path(table))

    def get_log_offset(batch: int) -> int:
        offsets = (
            (checkpoint / f"offsets/{batch}").read().splitlines()
            if batch >= 0
            else None
        )
        return json.loads(offsets[-1])["logOffset"] if offsets else -1

    first = get_log_offset(batch_id - 1) + 1
    last = get_log_offset(batch_id)
    # Spark periodically compacts the source log into a file that includes all earlier entries.
    names = (
        f"{n}{suffix}" for n in range(first, last + 1) for suffix in ("", ".compact")
    )
    logs = [
        escape_glob(log)
        for name in names
        if (log := checkpoint / f"sources/0/{name}").exists()
    ]
    entries = table.spark.read.schema("path string, batchId long").json(logs)
    return entries.where(col("batchId").between(first, last)).select("path")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_as_stream(
    df: DataFrame, order_by: Sequence[Column], staging_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay a static DataFrame as micro-batches ordered by ``order_by``, to backfill a job.

    The rows are written as Parquet files to ``staging_dir``, which must not exist yet.
    """
    spark = df.sparkSession
    num_files = num_batches * max(1, df.rdd.getNumPartitions())
    tagged = df.withColumn("__source", spark_partition_id())
    tagged.repartitionByRange(num_files, *order_by, "__source").drop(
        "__source"
    ).write.parquet(staging_dir)
    staged_files = list(Location(spark, staging_dir).files())
    # The file source orders by modification time, but write tasks finish in arbitrary order.
    for mtime, file in enumerate(
        staged_files, start=int(time.time()) - len(staged_files)
    ):
        file.set_modified(mtime)
    files_per_batch = max(1, math.ceil(len(staged_files) / num_batches))
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(staging_dir)


def _get_checkpoint_path(table: Table) -> str:
    return f"{table.path}/_checkpoint"
