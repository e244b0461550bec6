"""Helpers for columns whose names come from the caller."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, lit


def col(name: str) -> Column:
    """The column called exactly ``name``, even if the name holds dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def cols(names: Iterable[str]) -> list[Column]:
    """``col`` of each name."""
    return [col(name) for name in names]


def fields(struct: str, names: Iterable[str]) -> list[Column]:
    """The named fields of a struct column, as top-level columns."""
    return [col(struct)[name].alias(name) for name in names]


def any_null(values: Iterable[Column]) -> Column:
    """Whether any of the values is null."""
    return reduce(or_, (value.isNull() for value in values), lit(False))


def total(value: Column) -> Column:
    """The sum of ``value``, or zero if there is nothing to add up."""
    return coalesce(F.sum(value), lit(0))


def add_pushdown_barrier(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the optimizer from copying the expressions behind these columns into later filters.

    A filter is not pushed through a generator whose output it uses, so a one-row generator does it.
    """
    names = list(names)
    fenced = rows.withColumn("__fence", explode(array(F.struct(*cols(names)))))
    return fenced.withColumns({name: col("__fence")[name] for name in names}).drop(
        "__fence"
    )


def require_columns(available: Sequence[str], needed: Iterable[str]) -> None:
    """Raise ``ValueError`` unless every needed name is available, with the same case."""
    missing = [name for name in needed if name not in available]
    if missing:
        raise ValueError(f"missing columns {missing}; found {list(available)}")


def require_absent_columns(available: Sequence[str], added: Iterable[str]) -> None:
    """Raise ``ValueError`` if adding these columns would replace any that are there."""
    taken = [name for name in added if name in available]
    if taken:
        raise ValueError(
            f"the result needs the names {taken}; rename those input columns"
        )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join in which null matches null. The join columns appear once, in their left place.

    Such a join never inherits the partitioning of an aggregation below it, which leaves adaptive
    execution free to split the rows of a hot key over several tasks.
    """
    twins = {name: f"__right_{place}" for place, name in enumerate(on)}
    matches = [col(name).eqNullSafe(col(twin)) for name, twin in twins.items()]
    joined = left.join(right.withColumnsRenamed(twins), matches, how)
    if how == "full":
        joined = joined.withColumns(
            {name: coalesce(col(name), twins[name]) for name in on}
        )
    return joined.drop(*twins.values())
