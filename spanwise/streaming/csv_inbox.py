"""Watch a directory and repair each CSV export once, as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from spanwise.jobs.csv_repair import CsvRepair, ExportLayout
from spanwise.sources.csv_exports import export_name, read_records
from spanwise.sources.files import Location, escape_glob
from spanwise.sources.table import Table
from spanwise.streaming.batches import (
    append_batch_idempotent,
    get_batch_files,
    foreach_new_batch,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_LEDGER_SCHEMA = "file_name string, outcome string, records bigint, rows_written bigint"


def build_csv_repair_writer(
    input_dir: str,
    output_dir: str,
    layout: ExportLayout,
    ledger: Table,
    quarantine: Table,
    files_per_batch: int = 1000,
) -> DataStreamWriter:
    """Build a writer that repairs new exports into ``output_dir`` and logs them in ``ledger``.

    Exports must be moved into ``input_dir`` atomically. The stream only discovers file names, at
    most ``files_per_batch`` at a time; contents are read in blocks, as in the batch job.
    Files that are empty, corrupt or have a mismatched header are logged as refused.
    """
    spark = ledger.spark
    input_location = Location(ledger.spark, input_dir)
    ledger.create_if_missing(_LEDGER_SCHEMA)

    def process_batch(_: DataFrame, batch_id: int) -> None:
        # Empty files produce no rows in the batch, but do appear in the file source log.
        files = get_batch_files(ledger, batch_id)
        exports = files.select(
            export_name(col("path"), input_location).alias("file_name")
        )
        # The part files of one export may be discovered in different batches.
        unprocessed = exports.join(ledger.read(), "file_name", "left_anti")
        if names := sorted({row.file_name for row in unprocessed.collect()}):
            repair = CsvRepair(read_records(spark, input_dir, names), layout)
            append_batch_idempotent(quarantine, repair.rejected_lines(), batch_id)
            ledger.append(repair.write(output_dir), mark=batch_id)

    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            maxFilesPerTrigger=files_per_batch,
            recursiveFileLookup=True,
            maxFileAge="36500d",
        )
        .load(escape_glob(input_location))
        .select("path")
    )
    return foreach_new_batch(file_stream, ledger, process_batch)
