"""Aggregate a stream of facts by each key's state at event time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from spanwise.functions.columns import col, cols, total
from spanwise.operators.in_force import flatten_history
from spanwise.operators.joins import join_flat_history
from spanwise.plans.scratch import materialize, new_scratch_dir
from spanwise.sources.table import Table
from spanwise.spec import HistorySpec
from spanwise.streaming.batches import foreach_new_batch


@dataclass(frozen=True)
class FactColumns:
    """The columns of a fact other than its join key. Rows with the same ``id`` are duplicates."""

    id: str
    at: str
    amount: str


def build_daily_usage_writer(
    facts: DataFrame,
    columns: FactColumns,
    history: DataFrame,
    spec: HistorySpec,
    state_column: str,
    table: Table,
) -> DataStreamWriter:
    """Maintain ``fact_count`` and ``total_amount`` per ``fact_date`` and state in ``table``.

    The state is the value of ``state_column`` effective at event time in the static ``history``,
    or null. Facts are deduplicated by ID however late they arrive, and facts with a null event
    time are dropped.
    """
    # Partition the history by year so reads can prune the years before a batch's earliest fact.
    lookup_table = Table(
        table.spark, new_scratch_dir(table.spark), dated_by=spec.valid_to
    )
    lookup_table.replace(
        flatten_history(history, spec.seamless(history), [state_column])
    )
    event_time = col(columns.at)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The join reads the facts more than once; materialize them to deduplicate only once.
        batch_df = materialize(batch_df)
        lookup_df = lookup_table.read(
            since=batch_df.select(
                F.min(event_time.cast(spec.time_type(history)))
            ).scalar()
        )
        increments = join_flat_history(batch_df, columns.at, lookup_df, spec).select(
            event_time.cast("date").alias("fact_date"),
            col(state_column),
            lit(1).alias("fact_count"),
            col(columns.amount).alias("total_amount"),
        )
        combined = (
            table.read().unionByName(increments) if table.exists() else increments
        )
        sums = [
            total(F.col(name)).alias(name) for name in ("fact_count", "total_amount")
        ]
        table.replace(
            combined.groupBy("fact_date", col(state_column)).agg(*sums), mark=batch_id
        )

    projection = cols([columns.id, *spec.keys, columns.at, columns.amount])
    deduped = (
        facts.where(event_time.isNotNull())
        .select(*projection)
        .dropDuplicates([columns.id])
    )
    return foreach_new_batch(deduped, table, process_batch)
