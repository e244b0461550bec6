"""A Parquet table that can be overwritten atomically, even with data derived from itself.

Overwriting a directory deletes it first, so a failure loses data. Instead, every write goes to a
new directory under ``data/``, and then a small commit file under ``_commits/`` lists the
directories that make up the table. A write is not visible until that file exists, and commits never
delete files. Concurrent writers are not supported.

Small writes use size-tiered compaction, so a commit references few directories and a large one is
rewritten only once later writes add up to half its size.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, year
from pyspark.sql.types import StructType

from spanwise.functions.columns import col, cols, join_null_safe
from spanwise.sources.files import Location, escape_glob

# An upsert writes only its own rows, as a patch. Compaction starts at this many patches or appends.
MAX_PATCHES = 8

_VERSION = "__version"
_DELETED = "__deleted"
_YEAR = "__year"


@dataclass(frozen=True)
class Commit:
    """Metadata for a table version. ``mark`` is the writer's progress marker, e.g. a batch ID."""

    version: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    folders: Sequence[str] = ()
    patches: Sequence[str] = ()
    patch_keys: Sequence[str] = ()
    dated_by: str | None = None
    mark: Any = None


class Table:
    """A versioned table at ``path``, which need not exist yet.

    A new table with a ``dated_by`` column is partitioned by that column's year and sorted by time,
    so reads of recent rows skip older data. Open-ended rows get their own partition, year 9999.
    """

    def __init__(
        self, spark: SparkSession, path: str, dated_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self._dated_by = dated_by
        self._commits = Location(spark, f"{path}/_commits")
        self._version = len(self._commits.names())

    @property
    def head(self) -> Commit:
        """The latest commit; version 0 if nothing has been written."""
        while self._commit_file(self._version + 1).exists():
            self._version += 1
        if not self._version:
            return Commit(dated_by=self._dated_by)
        return Commit(**json.loads(self._commit_file(self._version).read()))

    def exists(self) -> bool:
        return self.head.version > 0

    def create_if_missing(self, schema_ddl: str) -> None:
        """Create an empty table with the given DDL schema if the table does not exist."""
        if not self.exists():
            self._commit(
                self.head, None, schema=StructType.fromDDL(schema_ddl).jsonValue()
            )

    def read(self, since: Column | None = None) -> DataFrame:
        """Read the current version. Later commits do not affect the returned DataFrame.

        If the table is partitioned by year, partitions before the year of ``since`` are pruned.
        """
        head = self.head
        if not head.version:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        base_df = self._scan_rows(head.folders, head, since)
        if not head.patches:
            return base_df
        latest_versions, patch_df = self._scan_patches(head.patches, head)
        return join_null_safe(
            base_df, latest_versions, head.patch_keys, "left_anti"
        ).unionByName(patch_df.where(~F.col(_DELETED)).drop(_DELETED, _VERSION))

    def replace(self, df: DataFrame, mark: Any = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        head = self.head
        folder = self._write(df, head.dated_by)
        self._commit(
            head, mark, schema=df.schema.jsonValue(), folders=[folder], patches=[]
        )
        return self.read()

    def append(self, df: DataFrame, mark: Any = None) -> None:
        """Append ``df`` to the table, which must not have upsert patches."""
        head = self.head
        if head.patches:
            raise ValueError(
                f"{self.path} is maintained by upserts and cannot be appended to"
            )
        self._check_columns(df, head)
        folders = list(head.folders)
        if len(folders) >= MAX_PATCHES and (count := self._foldable(folders)) > 1:
            folders[-count:] = [
                self._write(self._scan_rows(folders[-count:], head), head.dated_by)
            ]
        folders.append(self._write(df, head.dated_by))
        self._commit(
            head, mark, schema=head.schema or df.schema.jsonValue(), folders=folders
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        removed: DataFrame | None = None,
        mark: Any = None,
    ) -> None:
        """Upsert ``df`` on ``keys`` and delete existing rows whose keys are in ``removed``."""
        head = self.head
        if not head.version:
            self.replace(df, mark)
            return
        self._check_columns(df, head)
        if head.patches and head.patch_keys != list(keys):
            self.consolidate()
        elif len(head.patches) >= MAX_PATCHES:
            self._fold_patches(head)
        head = self.head
        df = df.withColumn(_DELETED, lit(False))
        if removed is not None:
            tombstones = removed.select(*cols(keys), lit(True).alias(_DELETED))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        patch = self._write(df.withColumn(_VERSION, lit(head.version + 1)))
        self._commit(head, mark, patches=[*head.patches, patch], patch_keys=list(keys))

    def consolidate(self) -> None:
        """Compact the table into one directory to speed up reads after many small writes."""
        self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """List directories left by old versions or failed writes, for a retention job to delete."""
        head = self.head
        all_folders = Location(self.spark, f"{self.path}/data").names()
        in_use = {*head.folders, *head.patches}
        return [
            f"{self.path}/data/{name}" for name in all_folders if name not in in_use
        ]

    def _check_columns(self, df: DataFrame, head: Commit) -> None:
        if head.version:
            expected = {
                f.name: f.dataType.simpleString()
                for f in StructType.fromJson(head.schema)
            }
            if dict(df.dtypes) != expected:
                raise ValueError(
                    f"{self.path} has the columns {expected}, not {dict(df.dtypes)}"
                )

    def _foldable(self, folders: Sequence[str]) -> int:
        """Return how many of the newest directories to compact.

        Stop at the first one that is more than twice the combined size of all newer ones.
        """
        sizes = [
            Location(self.spark, f"{self.path}/data/{name}").size()
            for name in folders[::-1]
        ]
        return next(
            (n for n in range(1, len(sizes)) if sizes[n] > 2 * sum(sizes[:n])),
            len(sizes),
        )

    def _fold_patches(self, head: Commit) -> None:
        count = self._foldable([*head.folders, *head.patches])
        if count == len(head.folders) + len(head.patches):
            self.consolidate()
        elif count > 1:
            compacted = self._write(self._scan_patches(head.patches[-count:], head)[1])
            self._commit(head, None, patches=[*head.patches[:-count], compacted])

    def _scan_rows(
        self, folders: Sequence[str], head: Commit, since: Column | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(head.schema)
        if not (head.dated_by and folders):
            return self._scan(folders, schema)
        schema.add(_YEAR, "integer")
        df = reduce(
            DataFrame.union, (self._scan([folder], schema) for folder in folders)
        )
        return (df if since is None else df.where(F.col(_YEAR) >= year(since))).drop(
            _YEAR
        )

    def _scan_patches(
        self, patches: Sequence[str], head: Commit
    ) -> tuple[DataFrame, DataFrame]:
        """Return the latest version of each patched key, and that version's rows and tombstones."""
        keys = head.patch_keys
        schema = (
            StructType.fromJson(head.schema)
            .add(_DELETED, "boolean")
            .add(_VERSION, "integer")
        )
        df = self._scan(patches, schema)
        latest_versions = df.groupBy(*cols(keys)).agg(F.max(_VERSION).alias(_VERSION))
        return latest_versions, join_null_safe(
            df, latest_versions, [*keys, _VERSION], "left_semi"
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = (escape_glob(f"{self.path}/data/{folder}") for folder in folders)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, df: DataFrame, dated_by: str | None = None) -> str:
        folder, writer = uuid.uuid4().hex, df.write
        if dated_by:
            by_year = df.withColumn(_YEAR, year(col(dated_by))).hint("rebalance", _YEAR)
            writer = by_year.sortWithinPartitions(
                _YEAR, col(dated_by)
            ).write.partitionBy(_YEAR)
        writer.parquet(f"{self.path}/data/{folder}")
        return folder

    def _commit(self, head: Commit, mark: Any, **changes: Any) -> None:
        version = head.version + 1
        mark = head.mark if mark is None else mark
        commit = {**asdict(head), **changes, "version": version, "mark": mark}
        self._commit_file(version).create(json.dumps(commit))

    def _commit_file(self, version: int) -> Location:
        return self._commits / f"{version:010d}.json"
