"""Stateful sequential passes, for the few results that depend on earlier rows' results.

Spark groups and sorts the rows, then streams them in Arrow batches through a small Python step
function, so a whole group never has to be held in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import isnotnull, isnull, lit, row_number
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from spanwise.functions.columns import cols

SWEEP_RESULT = "__swept"

Step = Callable[..., Sequence[int]]


def sweep(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    inputs: Sequence[Column],
    step_factory: Callable[[], Step],
    settled: Column | None = None,
) -> DataFrame:
    """Add ``SWEEP_RESULT``, the integer array that a stateful step function returns for each row.

    ``step_factory`` is called once per group, and the step it returns is called with each row's
    integer ``inputs``. Define it inside a function so that it is serialized with the task.

    ``settled`` is the precomputed result for rows that neither need the step nor affect its state,
    and null otherwise. It may use windows over the group. Those rows never leave the JVM.
    """
    num_cols = len(rows.columns)
    input_names = [f"__input_{i}" for i in range(len(inputs))]
    precomputed = lit(settled).cast("array<bigint>")
    prepared = rows.withColumns(
        {SWEEP_RESULT: precomputed, **dict(zip(input_names, inputs))}
    )
    is_first = row_number().over(Window.partitionBy(*cols(by)).orderBy(*order)) == 1
    udf_cols = [*cols(rows.columns), is_first.alias("__is_first"), *input_names]
    pending = prepared.where(isnull(SWEEP_RESULT)).select(udf_cols)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = None
        for batch in batches:
            results = []
            columns = (
                column.to_numpy(False).tolist() for column in batch.columns[num_cols:]
            )
            for is_group_start, *args in zip(*columns, strict=True):
                step = step_factory() if is_group_start else step
                results.append(step(*args))
            result_array = pa.array(results, pa.list_(pa.int64()))
            yield batch.select(range(num_cols)).append_column(
                SWEEP_RESULT, result_array
            )

    schema = StructType(
        [*rows.schema, StructField(SWEEP_RESULT, ArrayType(LongType()))]
    )
    processed = pending.sortWithinPartitions(*cols(by), *order).mapInArrow(
        process_batches, schema
    )
    return processed.union(prepared.where(isnotnull(SWEEP_RESULT)).drop(*input_names))
