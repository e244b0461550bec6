from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, expr, when

from spanwise.llm.merkle import (
    TreeShape,
    build_manifest,
    leaf_hash,
    proof_digest,
    verify_leaves,
)
from tests.brute_force import nulls_first
from tests.llm import texts as made
from tests.support import bag, settings, table

ROWS = "doc_id bigint, source string, text string"
FIELDS = ["doc_id", "source", "text"]


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def compute_root_and_proof(
    nodes: list[str], index: int, fan_out: int
) -> tuple[str, list[str]]:
    """Return the Merkle root and the sibling hashes on the path from the leaf at `index`."""
    siblings = []
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        index, offset = divmod(index, fan_out)
        siblings += groups[index][:offset] + groups[index][offset + 1 :]
        nodes = [digest(*group) for group in groups]
    return nodes[0], siblings


def reference_manifest(rows: list[tuple], fan_out: int) -> Counter:
    sources = sorted({row[1] for row in rows}, key=nulls_first)
    rows = sorted(rows, key=lambda row: (nulls_first(row[0]), leaf(row)))
    groups = [
        [(row[0], leaf(row)) for row in rows if row[1] == source] for source in sources
    ]
    subroots = [
        compute_root_and_proof([h for _, h in group], 0, fan_out)[0] for group in groups
    ]
    entries = Counter()
    for source_index, group in enumerate(groups):
        root, source_proof = compute_root_and_proof(subroots, source_index, fan_out)
        for index, (doc_id, row_hash) in enumerate(group):
            subroot, leaf_proof = compute_root_and_proof(
                [h for _, h in group], index, fan_out
            )
            entries[
                doc_id,
                sources[source_index],
                index,
                row_hash,
                subroot,
                root,
                digest(*leaf_proof, *source_proof),
            ] += 1
    return entries


def collect_with_proof_digests(manifest) -> Counter:
    return bag(manifest.withColumn("proof", proof_digest(col("proof"))))


@pytest.mark.parametrize("is_one_range", ["true", "false"])
@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(3, 2), TreeShape(2, 3)])
def test_proofs_match_reference_tree(spark, shape, is_one_range):
    rng = random.Random(41)
    source_sizes = {
        "hot": 244,
        None: 3,
        "": 1,
        "B": 2,
        "a": 4,
        "é": 9,
        "￿": 10,
        "\U0001f642": 28,
    }
    rows = [
        (
            rng.randrange(-500, 500),
            source,
            rng.choice([*made.EDGE_CASE_TEXTS, made.make_prose(rng, 1)]),
        )
        for source, size in source_sizes.items()
        for _ in range(size)
    ]
    rows += [(None, "a", "no id"), *[(7, "hot", "repeated")] * 70]
    docs = made.with_conflicting_columns(table(spark, rows, ROWS))
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": is_one_range}
    ):
        manifest = build_manifest(docs, FIELDS, shape=shape)
    assert collect_with_proof_digests(manifest) == reference_manifest(
        rows, shape.fan_out
    )
    assert verify_leaves(manifest, col("leaf")).filter("NOT verified").isEmpty()


def test_only_modified_rows_fail_verification(spark):
    rows = [(n, f"s{n % 3}", f"text {n}") for n in range(40)]
    # These modifications are synthetic test data.
    current_text = expr(
        "CASE doc_id WHEN 5 THEN 'text  5' WHEN 6 THEN NULL ELSE text END"
    )
    current_hash = when(
        col("doc_id") != 7, leaf_hash([col("doc_id"), col("source"), current_text])
    )
    docs = table(spark, rows, ROWS).withColumns(
        {"now": current_hash, "a.map": expr("map(1, 2)")}
    )
    manifest = build_manifest(docs, FIELDS, carry=["now", "a.map"])
    result = made.collect_by_id(
        verify_leaves(manifest, col("now")), "verified", "a.map"
    )
    assert result == {n: (n not in (5, 6, 7), {1: 2}) for n in range(40)}
    assert "Join" not in made.plan(manifest) and "Python" not in made.plan(manifest)


def test_root_of_single_large_row_equals_its_leaf_hash(spark):
    row = (1, None, "é\n" * 3_000_000)
    manifest = build_manifest(table(spark, [row], ROWS), FIELDS)
    assert manifest.first() == (1, None, 0, leaf(row), leaf(row), leaf(row), [])


def test_empty_table_and_invalid_arguments(spark):
    docs = table(spark, [], ROWS)
    assert build_manifest(docs, FIELDS).isEmpty()
    with pytest.raises(ValueError, match="needs the names"):
        build_manifest(made.with_conflicting_columns(docs), FIELDS, carry=["root"])
    with pytest.raises(ValueError, match="two children"):
        TreeShape(fan_out=1)
