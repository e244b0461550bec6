"""Specs that define the key and time columns of history and snapshot tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, MapType

from spanwise.functions.columns import col, require_columns
from spanwise.functions.instants import (
    ZERO_DURATION,
    ONE_DAY,
    TIME_TYPES,
    get_time_resolution,
    shift,
)


@dataclass(frozen=True)
class HistorySpec:
    """The column roles and interval convention of a history table.

    ``keys`` identify the entity, and every column without a role is payload. ``offset`` is the
    difference between one row's end and the start of the next adjacent row. A positive offset
    means closed intervals, which include both bounds; zero means half-open intervals, which
    exclude the end.
    """

    keys: Sequence[str]
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    offset: timedelta = ONE_DAY

    def __post_init__(self) -> None:
        object.__setattr__(self, "keys", _to_key_tuple(self.keys))
        if len(set(self.roles)) < len(self.roles):
            raise ValueError(f"a column can have only one role: {self.roles}")
        if self.offset < ZERO_DURATION:
            raise ValueError(f"the offset must not be negative: {self.offset}")

    @classmethod
    def half_open(
        cls,
        keys: Sequence[str],
        valid_from: str = "valid_from",
        valid_to: str = "valid_to",
    ) -> HistorySpec:
        """Create a spec for half-open intervals, where adjacent rows share a boundary."""
        return cls(keys, valid_from, valid_to, ZERO_DURATION)

    @property
    def bounds(self) -> list[str]:
        return [self.valid_from, self.valid_to]

    @property
    def roles(self) -> list[str]:
        return [*self.keys, *self.bounds]

    @property
    def start(self) -> Column:
        return col(self.valid_from)

    @property
    def end(self) -> Column:
        return col(self.valid_to)

    @property
    def holds_time(self) -> Column:
        """Whether a row's validity interval is non-empty. Null if either bound is null."""
        return self.holds(self.start)

    def holds(self, instant: Column) -> Column:
        """Return whether a row is valid at ``instant``."""
        return (self.start <= instant) & (
            instant <= self.end if self.offset else instant < self.end
        )

    def payload(self, history: DataFrame) -> list[str]:
        """Return the payload columns in schema order."""
        return _get_payload_columns(history, self.roles)

    def state(self, history: DataFrame) -> list[str]:
        """Return the key and payload columns, which together identify an entity's state."""
        return [*self.keys, *self.payload(history)]

    def time_type(self, history: DataFrame) -> DataType:
        """The type of the bounds, which must be one date or timestamp type."""
        require_columns(history.columns, self.roles)
        start_type, end_type = (history.schema[name].dataType for name in self.bounds)
        if start_type != end_type or not isinstance(start_type, TIME_TYPES):
            raise TypeError(
                f"{self.bounds} must share a date or timestamp type, but are "
                f"{start_type.simpleString()} and {end_type.simpleString()}"
            )
        return start_type

    def after(self, history: DataFrame, end: Column) -> Column:
        """Return the start of the interval that immediately follows ``end``."""
        return shift(end, self.time_type(history), self.offset)

    def before(self, history: DataFrame, start: Column) -> Column:
        """Return the end of the interval that immediately precedes ``start``."""
        return shift(start, self.time_type(history), -self.offset)

    def seamless(self, history: DataFrame) -> HistorySpec:
        """Return a copy with the offset capped at the time resolution, so splits leave no gaps."""
        return replace(
            self, offset=min(self.offset, get_time_resolution(self.time_type(history)))
        )


@dataclass(frozen=True)
class SnapshotSpec:
    """The column roles of a snapshot table, such as daily dumps or irregular polls.

    Rows with the same key and ``taken_at`` are deduplicated by keeping the highest ``revision``,
    with ties broken by the greatest payload.
    """

    keys: Sequence[str]
    taken_at: str = "snapshot_date"
    revision: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "keys", _to_key_tuple(self.keys))

    @property
    def tie_breakers(self) -> list[str]:
        return [self.revision] if self.revision else []

    @property
    def time(self) -> Column:
        return col(self.taken_at)

    def payload(self, snapshots: DataFrame) -> list[str]:
        """Return the payload columns in schema order."""
        return _get_payload_columns(
            snapshots, [*self.keys, self.taken_at, *self.tie_breakers]
        )

    def state(self, snapshots: DataFrame) -> list[str]:
        """Return the key and payload columns."""
        return [*self.keys, *self.payload(snapshots)]


def _to_key_tuple(keys: Sequence[str]) -> tuple[str, ...]:
    if not keys:
        raise ValueError("at least one key column is needed")
    return (keys,) if isinstance(keys, str) else tuple(keys)


def _get_payload_columns(df: DataFrame, role_columns: Sequence[str]) -> list[str]:
    require_columns(df.columns, role_columns)
    map_columns = [
        field.name for field in df.schema if isinstance(field.dataType, MapType)
    ]
    if map_columns:
        raise TypeError(
            f"maps cannot be compared; turn {map_columns} into sorted arrays of entries"
        )
    return [name for name in df.columns if name not in role_columns]
