"""All chat turns and their defects in this module are synthetic test data."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import pairwise, product

import pytest

from spanwise.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from spanwise.llm.conversations import PartSize, TurnColumns
from spanwise.llm.edit_lattice import Edge, find_shortest_path, contract
from spanwise.llm.turn_edits import END_MARKER, END, START, EditCosts, build_edit_layers
from tests.brute_force import nulls_first
from tests.llm import texts as made
from tests.support import bag, table

VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
COST_CONFIGS = [
    EditCosts(),
    EditCosts(1, 1, 1, 1),
    EditCosts(5, 9, 1, 0),
    EditCosts(0, 0, 2, 0),
]


def choices(marker: str, costs: EditCosts) -> Iterator[tuple[int, str, str]]:
    """Yield the cost, audit code and resulting role initial of each possible edit to a turn."""
    initial, defect = marker
    yield costs.delete, "D", ""
    if defect not in "bd":
        keep_cost = costs.truncated * (defect == "t")
        yield keep_cost, "K", initial
        yield from ((keep_cost + costs.rerole, "R", new_role) for new_role in "ua")


def solve_brute_force(markers: list[str], costs: EditCosts) -> tuple[int, str]:
    inserts = [
        (len(roles) * costs.insert, "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    slots = [
        inserts,
        *(
            slot
            for marker in markers
            for slot in (list(choices(marker, costs)), inserts)
        ),
    ]
    scripts = (zip(*script) for script in product(*slots))
    return min(
        (sum(cost), "".join(audit))
        for cost, audit, initials in scripts
        if VALID_ROLE_PATTERN.fullmatch("".join(initials))
    )


def solve_recursively(markers: list[str], costs: EditCosts) -> tuple[int, str, str]:
    """Return the optimal cost, audit and role initials. Only a prefix's last two roles matter."""

    @cache
    def solve(index: int, prefix: str, n_inserted: int) -> tuple[float, str, str]:
        if not re.fullmatch("|s|s?u|s?ua|s?uau", prefix):
            return float("inf"), "", ""
        steps = [(costs.insert, "I", new_role) for new_role in "ua" if n_inserted < 2]
        if index < len(markers):
            steps += choices(markers[index], costs)
        candidates = (
            [(0, "", "")]
            if index == len(markers) and VALID_ROLE_PATTERN.fullmatch(prefix)
            else []
        )
        for cost, edit, new_role in steps:
            next_state = (index, n_inserted + 1) if edit == "I" else (index + 1, 0)
            suffix = solve(
                next_state[0], (prefix + new_role).replace("uaua", "ua"), next_state[1]
            )
            candidates.append(
                (cost + suffix[0], edit + suffix[1], new_role + suffix[2])
            )
        return min(candidates, default=(float("inf"), "", ""))

    return solve(0, "", 0)


def reference_report(rows: list[tuple]) -> tuple:
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (nulls_first(row[0]), *row[1:]))
    markers = []
    for index, (_, role, text) in enumerate(rows):
        stripped = text.strip(" \t\n\r\v\f")
        is_duplicate = (role, text) in [earlier[1:] for earlier in rows[:index]]
        defect = (
            "b"
            if not stripped
            else "d" if is_duplicate else "t" if stripped[-1] not in ".!?" else "-"
        )
        markers.append((role[:1] or "?") + defect)
    cost, audit, initials = solve_recursively(markers, EditCosts())

    lines = []
    source_rows = iter(rows)
    initials = iter(initials)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(source_rows)
        if edit != "D":
            new_role = {"u": "user", "a": "assistant"}.get(next(initials))
            lines.append(f"{role if edit == 'K' else new_role}:{text}")
    turn_numbers = {row[0] for row in rows} - {None}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(sum(marker[1] == defect for marker in markers) for defect in "bdt"),
        sum(
            prev[0] + curr[0] not in ("su", "ua", "au")
            for prev, curr in pairwise(markers)
        ),
        cost,
        audit,
        sha256("\n".join(lines).encode()).hexdigest(),
    )


def solve_shortest_path(markers: list[str], costs: EditCosts) -> tuple[int, str]:
    return find_shortest_path(
        build_edit_layers("".join(markers) + END_MARKER, costs), START, END
    )[2:]


def make_random_marks(rng: random.Random, count: int) -> list[str]:
    return [rng.choice("uuaas?") + rng.choice("-----ttbd") for _ in range(count)]


@pytest.mark.parametrize("costs", COST_CONFIGS)
def test_shortest_path_finds_optimal_edit_script(costs):
    rng = random.Random(51)
    for count in [0, *[1, 2] * 15, 3, 3, 3]:
        markers = make_random_marks(rng, count)
        assert solve_shortest_path(markers, costs) == solve_brute_force(markers, costs)
    for _ in range(300):
        markers = make_random_marks(rng, rng.randrange(25))
        assert (
            solve_shortest_path(markers, costs) == solve_recursively(markers, costs)[:2]
        )


def test_shortest_path_tie_breaking_matches_brute_force():
    rng = random.Random(52)
    for _ in range(500):
        layers = [
            [
                Edge(source, rng.randrange(3), rng.randrange(2), audit)
                for source in range(3)
                for audit in rng.sample(["a", "ba", "bb", "c"], 2)
            ]
            for _ in range(rng.randint(1, 6))
        ]
        paths = [Edge(0, 0, 0, "")]
        for layer in layers:
            steps = (
                (p, edge) for p in paths for edge in layer if edge.source == p.target
            )
            paths = [
                Edge(0, e.target, p.cost + e.cost, p.audit + e.audit) for p, e in steps
            ]
        assert find_shortest_path(layers, 0, 1) == min(
            (p for p in paths if p.target == 1), default=None
        )


def test_contracted_segment_has_bounded_size():
    routes = contract(
        build_edit_layers(
            "".join(make_random_marks(random.Random(53), 1000)), EditCosts()
        )
    )
    assert len(routes) <= 16 and all(len(edge.audit) == 1 for edge, _ in routes)


@pytest.mark.parametrize("size", [PartSize(), PartSize(turns=5, chars=300)])
def test_report_matches_reference_for_any_part_size(spark, either_plan, size):
    rng, rows = random.Random(54), []
    for conv_id in [None, *range(80)]:
        for turn in range(130 if conv_id == 5 else rng.randint(1, 9)):
            role = rng.choice(
                [["user", "assistant"][turn % 2]] * 6 + ["user", "system", "x", None]
            )
            full_text = f"{rng.random()} {made.make_prose(rng, rng.choice([1, 1, 9]))}"
            text = rng.choice(
                [full_text] * 7 + [full_text.strip(". \n"), "Again!", " \n", None]
            )
            turn_number = rng.choice([turn] * 12 + [3, None])
            rows += [(conv_id, turn_number, role, text)] * rng.choice([0, 1, 1, 1, 2])
    rows += [(5, 70, "user", "Again!")] * 60
    conversations = defaultdict(list, {99: []})
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    rng.shuffle(rows)

    turns = made.with_conflicting_columns(table(spark, rows, made.TURNS_SCHEMA))
    expected_ids = table(spark, [(99,), (99,), (5,)], "conv_id bigint")
    report = build_repair_report(
        repair_conversations(turns, size=size), expected_ids
    ).collect()
    assert len(report) == len(conversations)
    assert {row[0]: row[1:] for row in report} == {
        conv_id: reference_report(turns) for conv_id, turns in conversations.items()
    }


def test_repair_preserves_turn_numbers_and_text(spark):
    long_text = "é " * 3_000_000 + "?"
    rows = [(1, "system", "Be brief."), (2, "assistant", long_text), (4, "user", "Hm.")]
    turns = table(
        spark, [("c", *row) for row in rows], "`a.b` string, n int, r string, t string"
    )
    columns = TurnColumns("a.b", "n", "r", "t")
    costs = EditCosts(rerole=9, delete=9, insert=1)
    parts = repair_conversations(turns, columns, costs)
    assert [
        turn for part in parts.orderBy("part").collect() for turn in part.turns
    ] == [
        (1, "system", "Be brief."),
        (None, "user", ""),
        (2, "assistant", long_text),
        (4, "user", "Hm."),
        (None, "assistant", ""),
    ]
    rows = explode_repaired_turns(parts, columns)
    assert rows.columns == turns.columns
    assert bag(rows.select("n", "r")) == Counter(
        enumerate(["system", *["user", "assistant"] * 2])
    )
    assert build_repair_report(parts, turns, "a.b").first()[:8] == (
        "c",
        1,
        0,
        0,
        0,
        1,
        2,
        "KIKKI",
    )


def test_empty_table_and_invalid_costs(spark):
    assert build_repair_report(
        repair_conversations(table(spark, [], made.TURNS_SCHEMA))
    ).isEmpty()
    with pytest.raises(ValueError, match="free"):
        EditCosts(insert=0)
