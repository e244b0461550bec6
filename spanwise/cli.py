"""The command line for the everyday jobs and for ready-made queries."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spanwise.functions.columns import total
from spanwise.functions.formats import ISO_DATE
from spanwise.functions.instants import ZERO_DURATION, ONE_DAY
from spanwise.jobs.csv_repair import repair_csv_files
from spanwise.jobs.maintain import compact_catalog_table
from spanwise.operators.merge import merge_adjacent
from spanwise.operators.snapshots import snapshots_to_history
from spanwise.queries.listing import discover_queries
from spanwise.sources.published import publish, read_published
from spanwise.sources.table import Table
from spanwise.spec import HistorySpec, SnapshotSpec

_KEY_HELP = "name of the key column; separate several with commas"
_OFFSET_HELP = (
    "distance from one row's end to the next row's start, such as days=3,hours=4"
)
_REPLACE_HELP = (
    "take the place of an earlier output, which may be the source and is kept aside"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.run(options)


def duration(text: str) -> timedelta:
    """Parse a duration written as ``timedelta`` keyword arguments, such as ``days=3,hours=4``."""
    pairs = (part.split("=") for part in text.split(","))
    return timedelta(**{unit.strip(): float(amount) for unit, amount in pairs})


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("spanwise").getOrCreate()


def _run_repair(options: argparse.Namespace) -> None:
    result = repair_csv_files(
        _get_spark_session(),
        options.key.split(","),
        options.source,
        options.output,
        options.valid_from,
        options.valid_to,
        options.format,
        options.offset,
        replace_files=options.replace,
        line_ending="\r\n" if options.crlf else "\n",
    )
    totals_df = result.log.where(col("entry") == "total")
    fix_count, record_count = totals_df.agg(
        total(col("fixes")), total(col("records"))
    ).first()
    refused_count = result.files.where(col("outcome") == "refused").count()
    print(f"{fix_count} fixes in {record_count} records")
    print(f"{result.rejected.count()} lines quarantined, {refused_count} files refused")


def _run_merge(options: argparse.Namespace) -> None:
    spec = HistorySpec(
        options.key.split(","), options.valid_from, options.valid_to, options.offset
    )
    _write(merge_adjacent(_read_source(options.source), spec), options)


def _run_compact(options: argparse.Namespace) -> None:
    spec = HistorySpec(
        options.key.split(","), options.valid_from, options.valid_to, options.offset
    )
    skipped_keys = compact_catalog_table(_get_spark_session(), options.table, spec)
    if options.report:
        publish(skipped_keys, options.report)
    print(
        f"{skipped_keys.count()} keys skipped, since merging would change what is in force"
    )


def _run_build(options: argparse.Namespace) -> None:
    spec = SnapshotSpec(options.key.split(","), options.taken_at, options.revision)
    _write(snapshots_to_history(_read_source(options.source), spec), options)


def _read_source(path: str) -> DataFrame:
    table = Table(_get_spark_session(), path)
    return table.read() if table.exists() else read_published(table.spark, path)


def _write(df: DataFrame, options: argparse.Namespace) -> None:
    if not options.replace:
        df.write.parquet(options.output)
    elif (table := Table(df.sparkSession, options.output)).exists():
        table.replace(df)
    else:
        publish(df, options.output)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    discover_queries()[options.name](
        _get_spark_session(), options.tables
    ).write.parquet(options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spanwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    repair = subparsers.add_parser(
        "repair", help="cut the rows of CSV files around nested rows"
    )
    merge = subparsers.add_parser(
        "merge", help="fuse the touching equal rows of a Parquet history"
    )
    build = subparsers.add_parser("build", help="turn Parquet snapshots into a history")
    for command, handler in (
        (repair, _run_repair),
        (merge, _run_merge),
        (build, _run_build),
    ):
        command.set_defaults(run=handler)
        command.add_argument("key", help=_KEY_HELP)
        command.add_argument("source", help="file, folder or stored table to read")
        command.add_argument("output", help="folder to write")
        command.add_argument("--replace", action="store_true", help=_REPLACE_HELP)
    compact = subparsers.add_parser(
        "compact", help="merge a catalog table in place, where safe"
    )
    compact.set_defaults(run=_run_compact)
    compact.add_argument("key", help=_KEY_HELP)
    compact.add_argument("table", help="name of the table in the session's catalog")
    compact.add_argument("--report", help="folder to write the skipped keys to")
    for command in (repair, merge, compact):
        command.add_argument(
            "valid_from", help="name of the column in which ranges start"
        )
        command.add_argument("valid_to", help="name of the column in which ranges end")

    repair.add_argument(
        "format",
        nargs="?",
        default=ISO_DATE.pattern,
        help="a Spark or strftime pattern",
    )
    repair.add_argument(
        "offset", nargs="?", type=duration, default=ONE_DAY, help=_OFFSET_HELP
    )
    repair.add_argument(
        "--crlf", action="store_true", help="end lines in CRLF instead of LF"
    )
    for command in (merge, compact):
        command.add_argument(
            "offset", nargs="?", type=duration, default=ZERO_DURATION, help=_OFFSET_HELP
        )
    build.add_argument(
        "taken_at", help="name of the column with the time of each snapshot"
    )
    build.add_argument(
        "--revision", help="column whose greatest value wins among restatements"
    )

    listing = subparsers.add_parser(
        "list", help="name the ready-made queries and their purposes"
    )
    listing.set_defaults(run=_list_queries)
    query = subparsers.add_parser(
        "query", help="run a ready-made query and write it as Parquet"
    )
    query.set_defaults(run=_run_query)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("tables", help="folder that holds the tables")
    query.add_argument("output", help="folder to write")
    return parser
