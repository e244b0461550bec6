"""Column and join helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, crc32, lit

from spanwise.functions.columns import col
from spanwise.plans.scratch import new_scratch_dir
from spanwise.sources.files import escape_glob

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(name: str) -> Column:
    """Return the named column as a string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize the result of a large shuffle and delete its shuffle files immediately.

    Cleanup requires a config change, so the write runs in a separate session to leave the caller's
    session unchanged.
    """
    spark = df.sparkSession
    view_name = f"settled_{uuid.uuid4().hex}"
    write_session = spark.newSession()
    path = f"{new_scratch_dir(spark)}/rows"
    for key, value in spark.conf.getAll.items() - write_session.conf.getAll.items():
        # Application-wide configs cannot be set per session, and already apply to the new one.
        with suppress(AnalysisException):
            write_session.conf.set(key, value)
    write_session.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    df.createGlobalTempView(view_name)
    try:
        write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).write.parquet(path)
    finally:
        spark.catalog.dropGlobalTempView(view_name)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a row is in the holdout set, a fixed 25% of ids excluded from training."""
    return (crc32(col(id_col).cast("string").cast("binary")) % 4).eqNullSafe(2)


def clean_binary_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return one (``id``, ``label``) row per id whose 0/1 labels agree. Nulls are ignored."""
    typed_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    return (
        typed_labels.filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("greatest"))
        .filter(F.col("label") == F.col("greatest"))
        .drop("greatest")
    )
