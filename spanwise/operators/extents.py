"""Prune a large history to the rows relevant to a set of facts or incoming rows.

An *extent* is the range from a group's earliest start to its latest end. There is one per group,
so joining extents to a history never causes fan-out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spanwise.functions.columns import cols, join_null_safe
from spanwise.functions.instants import shift
from spanwise.plans.slices import is_small
from spanwise.spec import HistorySpec

StoredSource = DataFrame | Callable[[Column], DataFrame]
"""A DataFrame, or a reader like ``Table.read`` that may skip rows ending before a given time."""

Join = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]
"""A function that joins rows to their extents. Must give the same result as ``join_null_safe``."""

_FROM, _TO = "__extent_from", "__extent_to"


def compute_extents(
    df: DataFrame, group_cols: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Return the earliest start and latest end of each group."""
    return df.groupBy(*cols(group_cols)).agg(
        F.min(start).alias(_FROM), F.max(end).alias(_TO)
    )


def since(source: StoredSource, min_end: Column) -> DataFrame:
    """Read the rows that end at or after ``min_end``. Earlier rows may also be included."""
    return source if isinstance(source, DataFrame) else source(min_end)


def filter_touching_extents(
    history: StoredSource,
    extents: DataFrame,
    spec: HistorySpec,
    join: Join = join_null_safe,
) -> DataFrame:
    """Return the rows that overlap or are adjacent to their group's extent."""
    joined = _join_extents(history, extents, spec, join)
    meets_upper_bound = spec.start <= spec.after(joined, col(_TO))
    meets_lower_bound = spec.after(joined, spec.end) >= col(_FROM)
    return joined.where(meets_upper_bound & meets_lower_bound).drop(_FROM, _TO)


def filter_within_extents(
    history: StoredSource, extents: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the rows fully contained in their group's extent."""
    is_contained = (spec.start >= col(_FROM)) & (spec.end <= col(_TO))
    return _join_extents(history, extents, spec).where(is_contained).drop(_FROM, _TO)


def _join_extents(
    history: StoredSource,
    extents: DataFrame,
    spec: HistorySpec,
    join: Join = join_null_safe,
) -> DataFrame:
    # Incoming rows are usually recent, so this lower bound lets the scan skip files of older rows.
    earliest_end = shift(F.min(_FROM), extents.schema[_FROM].dataType, -spec.offset)
    earliest_end = extents.select(earliest_end).scalar()
    df = since(history, earliest_end)
    if not is_small(df):
        df = df.where(spec.end >= earliest_end)
    return join(df, extents, extents.drop(_FROM, _TO).columns)
