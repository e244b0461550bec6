"""Overwrite a session catalog table so that the new rows are visible to plain SQL and views.

``INSERT OVERWRITE`` deletes the old files before the new ones are complete. This module stages the
new rows in a sibling directory, using the table's format, partitioning and bucketing, then swaps
the directories as ``publish`` does. The table's definition, grants and location are preserved.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import suppress
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from spanwise.sources.files import Location
from spanwise.sources.published import complete_replacement, replacement_of


class CatalogTable:
    """A file-based catalog table. Assumes no concurrent writers while it is being replaced."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        table_info = spark.catalog.getTable(name)
        if table_info.tableType not in ("MANAGED", "EXTERNAL"):
            raise ValueError(f"{name} is a view, not a table")
        if {table_info.catalog, spark.catalog.currentCatalog()} != {"spark_catalog"}:
            raise ValueError(
                f"{name} must be in spark_catalog, and that the current catalog"
            )
        self._namespace = ".".join(map(_quote_identifier, table_info.namespace))
        self.name = f"{self._namespace}.{_quote_identifier(table_info.name)}"
        # Table metadata rows come last, so they override any column with the same name.
        details = {
            row[0]: row[1]
            for row in spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }
        if details["Provider"].lower() not in (
            "avro",
            "csv",
            "hive",
            "json",
            "orc",
            "parquet",
        ):
            raise ValueError(
                f"{name} is not a folder of plain files; use its own transactions"
            )
        self.folder = Location(spark, unquote(details["Location"]))
        self._lists_partitions = "# Partition Information" in details

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(self.name)

    def recover(self) -> None:
        """Complete an interrupted ``replace``. Only the table's single writer may call this."""
        complete_replacement(self.folder)
        self._refresh()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        The old files move to a sibling ``_replaced`` directory. If interrupted, the table has all
        old rows or all new rows, or its directory is missing until ``recover`` completes the swap.
        """
        if self._lists_partitions and not all(self._in_folder(self.name)):
            raise ValueError(f"{self.name} has partitions outside of {self.folder}")
        staging_table = f"{self._namespace}.draft_{uuid.uuid4().hex}"
        with replacement_of(self.folder) as staging_dir:
            staging_dir.make_folder()
            self.spark.sql(
                f"CREATE TABLE {staging_table} LIKE {self.name} LOCATION {_text(str(staging_dir))}"
            )
            try:
                df.to(self.read().schema).write.insertInto(staging_table)
                if self._lists_partitions:
                    self._add_partitions_of(staging_table)
            finally:
                # The staging table is external, so dropping it keeps its files.
                self.spark.sql(f"DROP TABLE {staging_table}")
        self._refresh()

    def _refresh(self) -> None:
        self.spark.catalog.refreshTable(self.name)
        # A temporary view created from a DataFrame caches its own file listing.
        for view in self.spark.sql("SHOW VIEWS").where("isTemporary").collect():
            with suppress(AnalysisException):
                if any(self._in_folder(name := _quote_identifier(view.viewName))):
                    self.spark.catalog.refreshTable(name)

    def _in_folder(self, name: str) -> Iterator[bool]:
        """Yield whether each input file of a table or view is under this table's directory."""
        for uri in self.spark.table(name).inputFiles():
            yield unquote(uri).replace(":///", ":/", 1).startswith(f"{self.folder}/")

    def _add_partitions_of(self, staging_table: str) -> None:
        """Register new partitions before the swap, so a crash cannot leave their rows invisible."""

        def build_partition_spec(path: str) -> str:
            pairs = (map(unquote, segment.split("=")) for segment in path.split("/"))
            return f"PARTITION ({', '.join(f'{_quote_identifier(k)} = {_text(v)}' for k, v in pairs)})"

        staged_df, existing_df = (
            self.spark.sql(f"SHOW PARTITIONS {name}")
            for name in (staging_table, self.name)
        )
        if new_specs := [
            build_partition_spec(path)
            for (path,) in staged_df.subtract(existing_df).collect()
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(new_specs)}"
            )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
