from __future__ import annotations

import random
import re
from collections import Counter
from unittest import mock

import numpy as np
import pytest
import xxhash

from spanwise.llm import bk_tree, simhash
from spanwise.llm.bk_tree import BKTree
from spanwise.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.llm import texts as made
from tests.support import bag, settings, table

UINT64_MASK = 2**64 - 1


def fingerprint(text: str | None, width: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        xxhash.xxh64(" ".join(words[n : n + width]).encode(), 42).intdigest()
        for n in starts
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) & UINT64_MASK).bit_count()


def make_clustered_fingerprints(seed: int) -> list[int]:
    """Generate signed fingerprints, most within a few bits of one of three cluster centres."""
    rng = random.Random(seed)
    centres = [0, -1, rng.getrandbits(63)]
    values = {rng.getrandbits(64) for _ in range(100)}
    for _ in range(400):
        flipped_bits = rng.sample([*range(20), 63], rng.randint(0, 7))
        values.add(
            (rng.choice(centres) ^ sum(1 << bit for bit in flipped_bits)) & UINT64_MASK
        )
    return np.array(list(values), np.uint64).view(np.int64).tolist()


def test_fingerprints_and_components_match_reference(spark):
    rng = random.Random(3)
    texts = [
        *made.EDGE_CASE_TEXTS,
        "É a B",
        "é a b",
        "É A\tb",
        "one two three four",
        "copy",
        "copy",
    ]
    for length in (150, 300, 600):
        words = made.words(rng, length)
        for _ in range(25):
            words[rng.randrange(length)] = "edit"
            texts.append(" ".join(words))
    texts.append(" ".join(made.words(rng, 70_000)))
    hashes = dict(enumerate(map(fingerprint, texts)))
    components = made.brute_force_components(
        hashes, lambda a, b: distance(hashes[a], hashes[b]) <= 2
    )
    assert any(distance(hashes[n], hashes[root]) > 2 for n, root in components.items())

    result = find_near_duplicates(made.documents(spark, texts))
    assert made.collect_by_id(result, "fingerprint", "component_id") == {
        n: (f"{value:016x}", components[n]) for n, value in hashes.items()
    }


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = np.array(make_clustered_fingerprints(radius))
    batches = BKTree.build(values[::2]).search(values, radius)
    assert Counter(pair for batch in batches for pair in zip(*batch)) == Counter(
        (probe, stored)
        for probe in values.tolist()
        for stored in values[::2].tolist()
        if distance(probe, stored) <= radius
    )


def test_linking_uses_one_tree_per_shard_and_prunes_most_nodes(spark, monkeypatch):
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 4000)
    map_partitions_spy = mock.Mock(wraps=simhash.map_partitions)
    monkeypatch.setattr(simhash, "map_partitions", map_partitions_spy)
    link_fingerprints(
        table(spark, zip([*values.tolist(), *(values ^ 3).tolist()]), "node long"), 2
    )
    shards, probe, _ = map_partitions_spy.call_args.args
    shards, comparisons, hamming = shards.toArrow(), [], bk_tree.hamming
    sizes = np.array([len(tree) for tree in shards["fingerprints"]])
    assert sizes.min() > simhash.SHARD_SIZE / 4

    monkeypatch.setattr(
        bk_tree, "hamming", lambda a, b: comparisons.append(len(a)) or hamming(a, b)
    )
    links = {
        frozenset(link)
        for columns in probe(shards.to_batches())
        for link in zip(*columns)
    }
    assert links == {frozenset([value, value ^ 3]) for value in values}
    assert sum(comparisons) < 0.1 * (sizes**2).sum()


@pytest.mark.parametrize(
    ("most_nodes", "join"), [(10**6, "BroadcastHash"), (0, "SortMerge")]
)
def test_skewed_buckets_are_split_without_losing_links(spark, most_nodes, join):
    values = make_clustered_fingerprints(4)
    nodes = table(spark, zip(values), "node long")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        links = link_fingerprints(
            nodes, 2, shard_size=16, max_broadcast_nodes=most_nodes
        )
        assert join in made.plan(links)
        linked_pairs = {frozenset(link) for link in bag(links)}
    assert made.brute_force_components(
        values, lambda *pair: frozenset(pair) in linked_pairs
    ) == (made.brute_force_components(values, lambda *pair: distance(*pair) <= 2))


@pytest.mark.parametrize("count", [10, 10**11])
def test_fingerprints_within_radius_share_a_bucket(count):
    rng = random.Random(5)
    masks = simhash._bucket_masks(3, count)
    for _ in range(500):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(not mask & diff_bits for mask in masks)


def test_null_ids_and_duplicate_rows(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  B"),
        (2, "c"),
        (None, "d"),
        (3, None),
        (4, " "),
    ]
    docs = made.with_conflicting_columns(table(spark, rows, made.DOCS_SCHEMA))
    assert bag(find_near_duplicates(docs).drop("fingerprint")) == Counter(
        [
            (1, 1, 3),
            (1, 1, 3),
            (2, 1, 3),
            (2, 2, 1),
            (None, None, 1),
            (3, 3, 2),
            (4, 3, 2),
        ]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert bag(deduplicated.select("doc_id", "text")) == Counter([rows[0], *rows[3:6]])


def test_empty_table(spark):
    assert find_near_duplicates(made.documents(spark, [])).isEmpty()
