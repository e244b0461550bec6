"""Working space in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spanwise.sources.files import TemporaryDirectory, escape_glob

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return this library's checkpoint subdirectory, which is accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spanwise-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/spanwise"


def new_work_dir(spark: SparkSession, job: str) -> str:
    """Return a unique output path for one job run. It persists after the application ends."""
    return f"{get_shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a new scratch directory, kept until its scope or the application ends."""
    temp_dir = TemporaryDirectory(spark, f"{get_shared_dir(spark)}/scratch")
    if scope := _scope.get():
        scope.callback(temp_dir.remove)
    return str(temp_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate data created in this block on exit, for long-running applications.

    DataFrames built in the block must be written or collected within it.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run independent steps concurrently in the current scratch scope and return their results.

    One step's stages can use the cores that another leaves idle. Exceptions are raised only after
    all steps have finished.
    """
    # Each step needs its own copy of this thread's Spark local properties.
    steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, step) for step in steps]
    return [future.result() for future in futures]


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage so that they are computed once and survive executor loss."""
    return store(rows, f"{new_scratch_dir(rows.sparkSession)}/rows")
