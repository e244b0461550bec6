"""Build, repair and compact effective-dated history tables with Spark.

The most common operators are re-exported here; see the README for an overview of all modules.
"""

from spanwise.jobs.maintain import compact_catalog_table
from spanwise.operators.bounds import conform_history, format_validity, parse_validity
from spanwise.operators.compaction import absorb_short_versions
from spanwise.operators.in_force import flatten_history, history_as_of
from spanwise.operators.joins import align_histories, point_in_time_join
from spanwise.operators.merge import merge_adjacent
from spanwise.operators.repair import conflict_report, repair_summary, resolve_conflicts
from spanwise.operators.snapshots import snapshot_envelopes, snapshots_to_history
from spanwise.plans.scratch import materialize
from spanwise.sources.table import Table
from spanwise.spec import HistorySpec, SnapshotSpec

__all__ = [
    "HistorySpec",
    "SnapshotSpec",
    "Table",
    "absorb_short_versions",
    "align_histories",
    "compact_catalog_table",
    "conflict_report",
    "conform_history",
    "flatten_history",
    "format_validity",
    "history_as_of",
    "materialize",
    "merge_adjacent",
    "parse_validity",
    "point_in_time_join",
    "repair_summary",
    "resolve_conflicts",
    "snapshot_envelopes",
    "snapshots_to_history",
]
