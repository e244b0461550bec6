"""Run NumPy and Arrow code on the executors in size-bounded slices of rows."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanwise.llm.arrays import lengths_to_offsets
from spanwise.llm.frames import unique_column_name
from spanwise.plans.scratch import get_shared_dir
from spanwise.sources.files import TemporaryDirectory

SLICE_SIZE = 1 << 18

# Result columns in schema order, each a list, a NumPy array or an Arrow array.
Columns = Sequence[Sequence]

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def iter_slices(values: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield contiguous slices covering at most ``max_size`` primitive elements or bytes of text.

    A single value that exceeds the limit gets its own slice.
    """
    offsets = lengths_to_offsets(_value_sizes(values))
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def add_computed_columns(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    slice_size: int = SLICE_SIZE,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Add the columns that ``compute`` derives from ``source``, replacing any of the same name.

    ``names`` overrides the column names in ``schema``. Only ``source`` is sent to the Python
    workers. The result is exploded from a single-element array so that a downstream filter does
    not evaluate the UDF a second time.
    """
    spark_schema, arrow_schema = _prepare_arrow_task(rows.sparkSession, schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in iter_slices(values, slice_size):
                yield _to_record_batch(
                    compute(values[row_slice]), arrow_schema
                ).to_struct_array()

    struct_col = unique_column_name(rows, "__annotations")
    rows = rows.withColumn(
        struct_col, explode(array(arrow_udf(compute_batches, spark_schema)(source)))
    )
    name_to_field = dict(
        zip(names or spark_schema.names, spark_schema.names, strict=True)
    )
    output_cols = (
        col(struct_col)[field].alias(name) for name, field in name_to_field.items()
    )
    return rows.drop(*name_to_field).select("*", *output_cols).drop(struct_col)


def map_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's Arrow batches through ``compute`` and return the resulting rows."""
    spark_schema, arrow_schema = _prepare_arrow_task(rows.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in compute(batches))

    return rows.mapInArrow(process_partition, spark_schema)


def map_groups(
    rows: DataFrame,
    by: Sequence[str],
    compute: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each group as an Arrow table. The caller must bound the group size."""
    spark_schema, arrow_schema = _prepare_arrow_task(rows.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(compute(group), arrow_schema)])

    return rows.groupBy(*by).applyInArrow(process_group, spark_schema)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_array_to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _value_sizes(values: pa.Array) -> np.ndarray:
    """Count each value's primitive elements and bytes of text, recursing into lists and structs."""
    if pa.types.is_primitive(values.type):
        return np.ones(len(values), np.int64)
    if pa.types.is_struct(values.type):
        return sum(map(_value_sizes, values.flatten()))
    if not pa.types.is_nested(values.type):
        return pc.binary_length(values).fill_null(0).to_numpy()
    lengths = pc.list_value_length(values).fill_null(0).to_numpy()
    if pa.types.is_primitive(values.type.value_type):
        return lengths
    return np.diff(
        lengths_to_offsets(_value_sizes(values.flatten()))[lengths_to_offsets(lengths)]
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, dtype)
        for values, dtype in zip(columns, arrow_schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _prepare_arrow_task(
    spark: SparkSession, schema: str
) -> tuple[StructType, pa.Schema]:
    _distribute_library(spark)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per SparkContext, so it need not be installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = (
            TemporaryDirectory(spark, get_shared_dir(spark)) / "spanwise-tasks.zip"
        )
        zip_path.create(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(str(zip_path))
    _contexts_with_library.add(spark.sparkContext)
