from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from spanwise.llm.packing import (
    DEFAULT_COSTS,
    pack_best_fit,
    select_sequence_lengths,
    pack_sequences,
)
from tests.llm.texts import with_conflicting_columns
from tests.support import bag, table

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint"


def test_best_fit_uses_tightest_bin_or_opens_cheapest_size():
    rng = random.Random(9)
    costs = {16: 20, 40: 40, 64: 80}
    sizes = sorted((rng.randint(1, 64) for _ in range(400)), reverse=True)
    bin_ids, _, loads = pack_best_fit(sizes, costs)
    free_space = []
    for size, bin_id in zip(sizes, bin_ids, strict=True):
        if candidates := [space for space in free_space if space >= size]:
            assert free_space[bin_id] == min(candidates)
        else:
            assert bin_id == len(free_space)
            free_space.append(40 if size <= 40 else 64)
        free_space[bin_id] -= size
    assert sum(loads) == sum(sizes)


def test_selects_cheapest_sequence_length_that_fits():
    assert select_sequence_lengths([1, 16, 17, 41], {16: 20, 40: 40, 64: 80}) == [
        16,
        16,
        40,
        64,
    ]
    assert select_sequence_lengths([1], {16: 50, 40: 40}) == [40]


def test_every_token_is_packed_exactly_once(spark):
    rng = random.Random(10)
    lengths = [int(rng.lognormvariate(5.5, 1.2)) + 1 for _ in range(3000)]
    lengths += [300] * 1500 + [8192, 8193, 16_384, 1_000_000]
    docs = table(spark, enumerate(lengths), LENGTHS_SCHEMA)
    packed = pack_sequences(docs, shard_pieces=700)
    spans_by_doc = defaultdict(list)
    spans_by_bin = defaultdict(list)
    for piece in packed.collect():
        spans_by_doc[piece.doc_id].append((piece.token_start, piece.n_tokens))
        spans_by_bin[piece.bin_id, piece.bin_capacity, piece.bin_tokens].append(
            (piece.bin_offset, piece.n_tokens)
        )

    def get_contiguous_length(spans: list[tuple[int, int]]) -> int:
        end = 0
        for start, size in sorted(spans):
            assert start == end
            end += size
        return end

    assert [
        get_contiguous_length(spans_by_doc[n]) for n in range(len(lengths))
    ] == lengths
    assert all(
        len(spans_by_doc[n]) == -(-length // 8192) for n, length in enumerate(lengths)
    )
    for (_, capacity, load), spans in spans_by_bin.items():
        assert get_contiguous_length(spans) == load
        assert capacity == min(length for length in DEFAULT_COSTS if length >= load)
    assert sum(lengths) / sum(capacity for _, capacity, _ in spans_by_bin) > 0.97
    assert bag(pack_sequences(docs.repartition(7), shard_pieces=700)) == bag(packed)


def test_edge_case_rows_and_invalid_costs(spark):
    rows = [(1, None), (2, 0), (3, -4), (None, 3), (4, 3), (4, 3), (5, 3)]
    packed = pack_sequences(
        with_conflicting_columns(table(spark, rows, LENGTHS_SCHEMA)), costs={4: 4, 9: 9}
    )
    assert bag(packed.drop("piece", "token_start")) == Counter(
        [(n, 0, None, None, None, None) for n in (1, 2, 3)]
        + [
            (4, 3, 0, 0, 9, 9),
            (4, 3, 0, 3, 9, 9),
            (5, 3, 0, 6, 9, 9),
            (None, 3, 1, 0, 4, 3),
        ]
    )
    assert pack_sequences(table(spark, rows[:3], LENGTHS_SCHEMA)).count() == 3
    assert pack_sequences(table(spark, [], LENGTHS_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        pack_sequences(table(spark, rows, LENGTHS_SCHEMA), costs={0: 1})
