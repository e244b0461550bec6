"""Detect faults in conversations and repair their structure with minimum-cost edits.

Window functions classify each turn. The search only receives a *sketch* of two characters per turn,
so texts stay in the JVM. ``turn_edits`` defines the edits and ``edit_lattice`` runs the search.

Repairs remain exact for multi-part conversations. Each part is contracted to its shortest paths
between all pairs of states, and runs of consecutive parts are contracted recursively until one
remains. The overall shortest path is then traced back down to give each part its entry and exit
states.
"""

from __future__ import annotations

from dataclasses import astuple
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    get,
    greatest,
    left,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
    try_subtract,
    try_sum,
    unhex,
    when,
)

from spanwise.functions.columns import col, join_null_safe
from spanwise.llm.conversations import (
    PartSize,
    TurnColumns,
    combine_parts,
    aggregate_parts,
    is_single_part,
    assign_turn_positions,
)
from spanwise.llm.edit_lattice import (
    Edge,
    find_shortest_path,
    contract,
    iter_path_edges,
)
from spanwise.llm.tasks import Columns, add_computed_columns
from spanwise.llm.turn_edits import (
    BLANK,
    END_MARKER,
    DUPLICATE,
    END,
    SOUND,
    START,
    TRUNCATED,
    EditCosts,
    build_edit_layers,
    iter_output_turns,
)
from spanwise.plans.scans import Timelines, previous, running_sum, build_timelines
from spanwise.plans.scratch import materialize

METRIC_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_EDGE_TYPE = "struct<source: int, target: int, cost: long, audit: string>"
_ROUTES_SCHEMA = f"routes array<struct<edge: {_EDGE_TYPE}, states: array<int>>>"
_EDITS_SCHEMA = "cost long, audit string, kept array<struct<place: int, role: string>>"


def repair_conversations(
    turns: DataFrame,
    columns: TurnColumns = TurnColumns(),
    costs: EditCosts = EditCosts(),
    size: PartSize = PartSize(),
) -> DataFrame:
    """Edit each conversation into an optional system turn followed by user/assistant pairs.

    Returns the conversation id, ``part``, ``is_last``, the ``METRIC_COLUMNS``, the ``audit`` trail
    of edits and the repaired ``turns``, each with its ``turn`` number, ``role`` and ``text``.
    Inserted turns have a null number and empty text. Ties between equal-cost repairs are broken by
    the lexicographically smallest audit.

    Each turn is counted under its first matching fault: ``blank``, ``duplicate`` if an earlier turn
    has the same role and text, or ``truncated`` if it does not end in ``.``, ``!`` or ``?``. Blank
    and duplicate turns are deleted. ``gaps`` counts missing turn numbers, and ``illegal`` counts
    invalid role transitions between adjacent turns.

    A conversation is one row unless it exceeds ``size``; splitting does not affect the edits. A
    very long text is never split. A null role or text is treated as empty, and rows with a null id
    form one conversation. Null turn numbers sort first, ties are broken as in
    ``assign_turn_positions``, and a repeated row counts as a duplicate. Other columns are ignored,
    and empty input produces empty output.
    """
    parts = materialize(_diagnose_parts(assign_turn_positions(turns, columns, size)))
    parts_with_states = parts.filter(is_single_part()).withColumns(
        {"source": lit(START), "target": lit(END)}
    )
    if max_part := parts.agg(F.max("part")).first()[0]:
        split_parts = parts.filter(~is_single_part())
        boundary_states = _resolve_boundary_states(
            split_parts, max_part, costs, size.turns
        )
        parts_with_states = parts_with_states.unionByName(
            join_null_safe(split_parts, boundary_states, ["id", "part"])
        )

    def build_repaired_turn(turn_ref: Column) -> Column:
        turn = get("turns", turn_ref["place"])
        role = coalesce(turn_ref["role"], turn["role"])
        text = coalesce(turn["text"], lit(""))
        return struct(
            turn["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    task = struct("sketch", "source", "target")
    return add_computed_columns(
        parts_with_states, task, partial(_repair_batch, costs=costs), _EDITS_SCHEMA
    ).select(
        F.col("id").alias(columns.conversation),
        "part",
        "is_last",
        *METRIC_COLUMNS,
        "audit",
        transform("kept", build_repaired_turn).alias("turns"),
    )


def explode_repaired_turns(
    repaired: DataFrame, columns: TurnColumns = TurnColumns()
) -> DataFrame:
    """Explode the output of ``repair_conversations`` to one row per turn, renumbered from 0."""
    parts = build_timelines(
        repaired, [columns.conversation], [F.col("part")], unique=True
    )
    turns = parts.scan(__until=running_sum(F.size("turns"))).rows.select(
        col(columns.conversation).alias("id"),
        (F.col("__until") - F.size("turns")).alias("first"),
        posexplode("turns").alias("place", "kept"),
    )
    return turns.selectExpr("id", "first + place", "kept.role", "kept.text").toDF(
        *astuple(columns)
    )


def build_repair_report(
    repaired: DataFrame, expected: DataFrame | None = None, id_col: str = "conv_id"
) -> DataFrame:
    """Summarize the output of ``repair_conversations`` in one row per conversation, with the
    ``METRIC_COLUMNS``, ``audit`` and ``repaired_sha256``, a hash of one ``role:text`` line per turn.

    Ids in ``expected`` that have no turns are reported as empty conversations.
    """
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    transcript = when(F.size("turns") > 0, array_join(lines, "\n"))
    parts = repaired.withColumn("repaired_sha256", transcript)
    report = combine_parts(
        parts, id_col, METRIC_COLUMNS, {"repaired_sha256": "\n"}, joined=["audit"]
    )
    if expected is None:
        return report
    full_report = join_null_safe(
        report, expected.select(col(id_col)).distinct(), [id_col], "full"
    )
    defaults = dict.fromkeys(METRIC_COLUMNS, lit(0))
    defaults |= {"audit": lit(""), "repaired_sha256": sha2(lit(""), 256)}
    return full_report.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def _diagnose_parts(positioned_turns: Timelines) -> DataFrame:
    """Return one row per part with its ``turns``, their ``sketch`` and a count per fault type."""
    role_initial = left("role", lit(1))
    text = F.col("text")
    fault = F.col("fault")
    turn_number = F.col("turn").try_cast("long")
    lagged = positioned_turns.scan(
        number_before=previous(turn_number), initial_before=previous(role_initial)
    )
    first_fault = (
        when(~text.rlike(f"[^{_WHITESPACE_CHARS}]"), BLANK)
        .when(F.col("is_repeat"), DUPLICATE)
        .when(~text.rlike(rf"[.!?][{_WHITESPACE_CHARS}]*+\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    turn_code = concat(
        when(role_initial.isin(*"sua"), role_initial).otherwise("?"), fault
    )
    classified = (
        _flag_duplicate_turns(lagged)
        .withColumn("fault", first_fault)
        .withColumn("mark", turn_code)
    )

    gap_size = greatest(try_subtract(turn_number, "number_before") - 1, lit(0))
    is_valid_transition = concat("initial_before", role_initial).isin(
        *_VALID_ROLE_TRANSITIONS
    )
    fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    return aggregate_parts(
        classified,
        ["turn", "role", "text", "mark"],
        try_sum(gap_size).alias("gaps"),
        *(count_if(fault == code).alias(name) for name, code in fault_codes.items()),
        count_if(~is_valid_transition).alias("illegal"),
    ).withColumn(
        "sketch", concat_ws("", F.col("turns.mark"), when(F.col("is_last"), END_MARKER))
    )


def _flag_duplicate_turns(positioned_turns: Timelines) -> DataFrame:
    """Add ``is_repeat``, true if the same role and text occur earlier in the conversation."""
    df = positioned_turns.rows.withColumn("digest", unhex(sha2("text", 256)))
    dedup_keys = ["id", "role", "digest"]
    order_by = [F.col("place")]
    if positioned_turns.sliced is None:
        # No duplicate group can be oversized, and turns are already partitioned by conversation.
        duplicate_groups = Timelines(dedup_keys, order_by, df)
    else:
        duplicate_groups = build_timelines(
            materialize(df), dedup_keys, order_by, unique=True
        )
    return duplicate_groups.scan(is_repeat=previous(lit(True))).rows


def _resolve_boundary_states(
    split_parts: DataFrame, max_part: int, costs: EditCosts, fan_in: int
) -> DataFrame:
    """Return each part's ``source`` and ``target`` state on its conversation's shortest path."""

    def contract_sketches(sketches: pa.Array) -> Columns:
        return [
            [
                contract(build_edit_layers(sketch, costs))
                for sketch in sketches.to_pylist()
            ]
        ]

    contracted = add_computed_columns(
        split_parts, F.col("sketch"), contract_sketches, _ROUTES_SCHEMA
    )
    levels = []
    while max_part:
        children = collect_list(struct("part", F.col("routes.edge").alias("layer")))
        runs = contracted.groupBy("id", expr(f"part div {fan_in}").alias("run"))
        runs = runs.agg(sort_array(children).alias("legs")).withColumnRenamed(
            "run", "part"
        )
        contracted = materialize(
            add_computed_columns(
                runs, F.col("legs.layer"), _contract_layers, _ROUTES_SCHEMA
            )
        )
        levels.append(contracted)
        max_part //= fan_in

    def matches_boundary_states(route: Column) -> Column:
        edge = route["edge"]
        return (edge["source"] == F.col("source")) & (edge["target"] == F.col("target"))

    boundary_states = contracted.select(
        "id", "part", lit(START).alias("source"), lit(END).alias("target")
    )
    for level in reversed(levels):
        states = F.filter("routes", matches_boundary_states)[0]["states"].alias(
            "states"
        )
        boundary_states = (
            join_null_safe(level, boundary_states, ["id", "part"])
            .select("id", states, F.col("legs.part").alias("parts"))
            .select("id", "states", posexplode("parts").alias("n", "part"))
            .selectExpr("id", "part", "states[n] AS source", "states[n + 1] AS target")
        )
    return boundary_states


def _contract_layers(runs: pa.Array) -> Columns:
    lattices = (
        [[Edge(**edge) for edge in layer] for layer in run] for run in runs.to_pylist()
    )
    return [list(map(contract, lattices))]


def _repair_batch(tasks: pa.Array, costs: EditCosts) -> Columns:
    return list(
        zip(
            *(_repair_part(**task, costs=costs) for task in tasks.to_pylist()),
            strict=True,
        )
    )


@lru_cache(maxsize=1024)
def _repair_part(sketch: str, source: int, target: int, costs: EditCosts) -> tuple:
    layers = build_edit_layers(sketch, costs)
    path = find_shortest_path(layers, source, target)
    return path.cost, path.audit, list(iter_output_turns(iter_path_edges(layers, path)))
