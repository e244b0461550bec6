"""Split CSV files into numbered records, in parallel even within one large file.

Small files are read whole and split without a shuffle. Large or compressed files are read line by
line. If a file has no multiline fields, record numbers are derived from per-block line counts.
Otherwise a block may start inside a quoted field, so prefix scans over the blocks assign lines to
records. All three strategies produce the same records and strip any byte-order mark. Compression
is detected from file contents, not the file extension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    decode,
    encode,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    sort_array,
    struct,
    substr,
    substring_index,
    when,
    zeroifnull,
)

from spanwise.functions import csv_text
from spanwise.functions.columns import join_null_safe
from spanwise.plans import scans
from spanwise.plans.scratch import materialize
from spanwise.sources.compression import FIRST_BYTES, signed_codec
from spanwise.sources.text_lines import store_lines

WHOLE_FILE_BYTES_KEY = "spark.spanwise.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 32 * 2**20

# A file that cannot be decompressed yields one record with this line number and the error as text.
CORRUPT_FILE_LINE_NO = 0


def read_csv_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return the ``path``, ``line_no``, ``line_text`` and file ``header`` of every CSV record."""
    max_bytes = int(spark.conf.get(WHOLE_FILE_BYTES_KEY, str(DEFAULT_WHOLE_FILE_BYTES)))
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    metadata = col("_metadata")
    extension = lower(substring_index(metadata["file_name"], ".", -1))
    is_streamed = (metadata["file_size"] > max_bytes) | extension.isin(*FIRST_BYTES)
    small_df = files_df.where(~is_streamed)
    is_compressed = signed_codec(col("content")).isNotNull()

    records_df = _split_whole_files(small_df.where(~is_compressed))
    compressed_df = small_df.where(is_compressed)
    # A single job collects the paths to stream, plus a null marker if any small file is compressed.
    streamed_df = files_df.where(is_streamed).select(metadata["file_path"])
    if path_rows := streamed_df.union(
        compressed_df.select(lit(None)).distinct()
    ).collect():
        uris = [uri for (uri,) in path_rows if uri]
        # Materialize once so line positions are stable and later steps read only what they need.
        lines = store_lines(
            compressed_df.where(lit(len(uris) < len(path_rows))),
            uris,
            _with_quote_state,
        )
        non_empty_df = lines.select("path").distinct()
        corrupt_df = lines.where(isnotnull("damage"))
        empty_df = streamed_df.subtract(non_empty_df)
        records_df = (
            records_df.unionByName(
                _parse_records_from_lines(lines.where(isnull("damage")))
            )
            .union(
                corrupt_df.select(
                    "path", lit(CORRUPT_FILE_LINE_NO), "damage", lit(None)
                )
            )
            .union(empty_df.select("*", lit(1), lit(""), lit(None)))
        )

    text = col("line_text")
    without_trailing_cr = when(
        text.endswith("\r"), left(text, length(text) - 1)
    ).otherwise(text)
    return records_df.withColumn("line_text", without_trailing_cr)


def _split_whole_files(files_df: DataFrame) -> DataFrame:
    # Splitting as Latin-1 preserves the original bytes, even if they are not valid UTF-8.
    def as_utf8(record: Column) -> Column:
        return encode(record, "ISO-8859-1").cast("string")

    content = col("content")
    bom = csv_text.BYTE_ORDER_MARK.encode()
    bom_length = when(content.substr(1, len(bom)) == lit(bom), len(bom)).otherwise(0)
    records = csv_text.split_records(
        decode(substr(content, bom_length + 1), "ISO-8859-1")
    )
    return (
        files_df.select(
            col("_metadata.file_path").alias("path"), records.alias("records")
        )
        .withColumn("header", csv_text.header_names(as_utf8(get("records", 0))))
        .select("path", "header", posexplode_outer("records"))
        .select(
            "path",
            (zeroifnull("pos") + 1).cast("bigint").alias("line_no"),
            as_utf8(coalesce("col", lit(""))).alias("line_text"),
            "header",
        )
    )


def _parse_records_from_lines(lines: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("path")
    lines_before = zeroifnull(
        F.sum("lines").over(scans.preceding_frame(file_window.orderBy("block")))
    )
    blocks_df = materialize(
        lines.groupBy("path", "block")
        .agg(
            count("*").alias("lines"),
            F.min("place").alias("first"),
            F.max("opens").alias("opens"),
        )
        .select(
            "path",
            "block",
            (lines_before + 1 - col("first")).alias("shift"),
            F.max("opens").over(file_window).alias("spans_lines"),
        )
    )
    records_df = lines.join(
        blocks_df.where("NOT spans_lines"), ["path", "block"]
    ).select(
        "path",
        (col("place") + col("shift")).alias("line_no"),
        col("text").alias("line_text"),
    )
    if not (multiline_df := blocks_df.where("spans_lines")).isEmpty():
        records_df = records_df.union(
            _join_multiline_records(
                lines.join(multiline_df, ["path", "block"], "left_semi")
            )
        )
    header = csv_text.header_names(col("line_text")).alias("header")
    headers_df = materialize(records_df.where("line_no = 1").select("path", header))
    return join_null_safe(records_df, headers_df, ["path"])


def _join_multiline_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into records. Single-line records skip the aggregation."""
    numbered_df = materialize(_assign_record_numbers(lines))
    sorted_lines = sort_array(collect_list(struct("number", "text")))["text"]
    grouped_lines = numbered_df.where("NOT is_alone").groupBy("path", "line_no")
    multiline_df = grouped_lines.agg(array_join(sorted_lines, "\n"))
    return (
        numbered_df.where("is_alone")
        .select("path", "line_no", "text")
        .union(multiline_df)
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Flag whether each line ends inside a quoted field, for both possible starting states.

    ``opens`` applies if the line starts outside a quoted field and ``stays`` if it starts inside.
    If a line would close a field improperly, the opening quote is treated as a stray quote and the
    line is parsed as the start of a new record.
    """
    text, opens, closes = map(col, ["value", "opens", "closes"])
    stays_open = (
        when(closes, csv_text.reopens_cell(text)).when(~closes, opens).otherwise(True)
    )
    quote_flags = {
        "opens": csv_text.opens_cell(text),
        "closes": csv_text.closes_cell(text),
    }
    return lines.withColumns(quote_flags).select(
        "path",
        "block",
        "damage",
        monotonically_increasing_id().alias("place"),
        text.alias("text"),
        opens,
        closes,
        stays_open.alias("stays"),
    )


def _assign_record_numbers(lines: DataFrame) -> DataFrame:
    """Add the line ``number``, record number (``line_no``) and single-line flag (``is_alone``).

    Each line either resets the quote state to a known value, preserves it or toggles it. A line's
    starting state is therefore the value from the most recent reset, inverted once for each
    toggling line since then.
    """
    line_number, opens, closes, stays_open = map(
        col, ["number", "opens", "closes", "stays"]
    )
    toggle = (opens & ~stays_open).cast("int")
    toggle_count = col("flips")
    known_state = struct(line_number, (opens.cast("int") - toggle_count).alias("side"))
    starts_in_quotes = (
        coalesce("certain.side", lit(0)) + toggle_count - toggle
    ).bitwiseAND(1) == 1
    is_continuation = starts_in_quotes & coalesce(closes, "next_closes", lit(False))
    is_single_line = (~is_continuation & ~col("goes_on").eqNullSafe(True)).alias(
        "is_alone"
    )
    return (
        scans.build_presliced_timelines(lines, ["path"], col("block"), [col("place")])
        .scan(
            number=scans.running_sum(lit(1)),
            flips=scans.running_sum(toggle),
            next_closes=scans.next_non_null(closes),
        )
        .scan(certain=scans.max_before(when(opens == stays_open, known_state)))
        .scan(
            line_no=scans.running_sum((~is_continuation).cast("int")),
            goes_on=scans.following(is_continuation),
        )
        .rows.select("path", "line_no", "number", "text", is_single_line)
    )
