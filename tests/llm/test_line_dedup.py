from __future__ import annotations

import random
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pytest

from spanwise.llm import line_dedup, prefix_filter
from spanwise.llm.line_dedup import deduplicate_lines
from spanwise.llm.minhash import MinHasher, jaccard, jaccard_matrix
from tests.llm import texts as made
from tests.support import bag, table


@cache
def shingles(line: str) -> frozenset[str]:
    return frozenset(line[start : start + 7] for start in range(max(len(line) - 6, 1)))


def jaccard_similarity(left: str, right: str) -> float:
    return len(shingles(left) & shingles(right)) / len(shingles(left) | shingles(right))


def apply_random_edits(rng: random.Random, line: str, n_edits: int) -> str:
    characters = list(line)
    for index in rng.sample(range(1, len(line) - 1), n_edits):
        characters[index] = rng.choice("0123456789")
    return "".join(characters)


@pytest.mark.parametrize("block_lines", [256, 5])
def test_keeps_first_line_of_each_component(spark, block_lines):
    rng = random.Random(6)
    lines = [" ".join(made.words(rng, rng.randint(1, 40), "bb")) for _ in range(120)]
    for original in [" ".join(made.words(rng, 35)) for _ in range(3)]:
        lines += [
            apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(50)
        ]
    for _ in range(20):
        lines.append(apply_random_edits(rng, lines[-1], 2))
    long_line = " ".join(made.words(rng, 6000))
    lines += ["Subscribe now"] * 150 + [
        " Subscribe now\r",
        "",
        " ",
        "ok",
        "ok",
        "ok!",
    ] * 3
    lines += [long_line, long_line + " and more"]
    rng.shuffle(lines)
    docs = [lines[start : start + 6] for start in range(0, len(lines), 6)]

    line_by_pos = {
        (d, n): line.strip() for d, doc in enumerate(docs) for n, line in enumerate(doc)
    }
    non_blank = [pos for pos, line in line_by_pos.items() if line]
    components = made.brute_force_components(
        non_blank,
        lambda a, b: jaccard_similarity(line_by_pos[a], line_by_pos[b]) >= 0.8,
    )
    expected = {}
    for d, doc in enumerate(docs):
        removed = [
            n for n in range(len(doc)) if components.get((d, n), (d, n)) != (d, n)
        ]
        text = "\n".join(line for n, line in enumerate(doc) if n not in removed)
        expected[d] = text, len(doc), len(removed), removed

    result = deduplicate_lines(
        made.documents(spark, map("\n".join, docs)), block_lines=block_lines
    )
    assert (
        made.collect_by_id(result, "text", "n_lines", "n_removed", "removed_lines")
        == expected
    )


def make_templated_line(rng: random.Random, code_length: int) -> str:
    code = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=code_length))
    return f"Thank you for your order, whose number is {code}, and please visit our shop again soon"


def test_templated_lines_near_threshold_match_brute_force_components(spark):
    rng = random.Random(8)
    lines = [make_templated_line(rng, rng.randint(1, 14)) for _ in range(500)]
    lines += [apply_random_edits(rng, line, 1) for line in lines[:150]]
    components = made.brute_force_components(
        range(650), lambda a, b: jaccard_similarity(lines[a], lines[b]) >= 0.8
    )
    assert 200 < len(set(components.values())) < 500
    result = deduplicate_lines(made.documents(spark, lines), block_lines=8)
    assert made.collect_by_id(result, "n_removed") == {
        n: int(n != min_id) for n, min_id in components.items()
    }


def test_comparisons_scale_linearly_on_templated_lines(spark, monkeypatch):
    verify = line_dedup._verified_links
    pair_counts = []

    def verify_spy(*args):
        pair_count_expr = "ifnull(sum(size(panel) * (size(panel) - 1) / 2), 0)"
        pair_counts[-1] += args[-1].distinct().selectExpr(pair_count_expr).first()[0]
        return verify(*args)

    monkeypatch.setattr(line_dedup, "_verified_links", verify_spy)
    rng = random.Random(9)
    for n_lines in (1500, 3000):
        pair_counts.append(0)
        lines = [make_templated_line(rng, 10) for _ in range(n_lines)]
        deduplicate_lines(made.documents(spark, lines), block_lines=16)
    assert pair_counts[1] <= 2.5 * pair_counts[0] and pair_counts[1] <= 25 * 3000


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similar_sets_share_prefix_shingle_for_any_frequency_order(threshold):
    rng = np.random.default_rng(10)
    sets = [
        np.unique(rng.integers(12, size=rng.integers(1, 25)).astype("u8"))
        for _ in range(300)
    ]
    counts = rng.integers(2, 5, 1 << prefix_filter.COUNTER_BITS).astype(np.uint32)
    size_limits = [{} for _ in sets]
    for set_index, shingle, _, size_limit in zip(
        *prefix_filter.select_prefix_shingles(sets, counts, threshold)
    ):
        size_limits[set_index][shingle] = size_limit
    for (left, left_limits), (right, right_limits) in combinations(
        zip(sets, size_limits), 2
    ):
        if jaccard(left, right) >= threshold:
            shared = left_limits.keys() & right_limits.keys()
            assert any(
                left_limits[s] >= len(right) and right_limits[s] >= len(left)
                for s in shared
            )


@pytest.mark.parametrize("length", [75, 140, 700, 4000])
def test_lsh_bands_find_pairs_near_threshold(length):
    rng, hasher = random.Random(length), MinHasher()
    lines = [" ".join(made.words(rng, length // 3))[:length] for _ in range(400)]
    pairs = [(line, apply_random_edits(rng, line, length // 70)) for line in lines]
    pairs = [pair for pair in pairs if 0.78 <= jaccard_similarity(*pair) < 0.85]
    left_buckets, right_buckets = (hasher.buckets(list(side)) for side in zip(*pairs))
    assert len(pairs) > 100
    assert (left_buckets == right_buckets).any(axis=1).mean() >= 0.99
    assert (left_buckets[1:] == right_buckets[:-1]).any(axis=1).mean() <= 0.01


def test_jaccard_similarities_are_exact():
    rng = random.Random(7)
    line = " ".join(made.words(rng, 2000, "dd"))
    lines = [
        line,
        apply_random_edits(rng, line, 300),
        line[:900],
        "abababab",
        "babababa",
        "1234567",
    ]
    sets = MinHasher().shingles(lines)
    expected = [[jaccard_similarity(left, right) for right in lines] for left in lines]
    assert np.array_equal(jaccard_matrix(sets), expected)
    assert [[jaccard(left, right) for right in sets] for left in sets] == expected


def test_null_ids_null_texts_and_duplicate_rows(spark):
    rows = [
        (1, "a\na"),
        (1, "a\na"),
        (None, "a\nb"),
        (2, None),
        (3, ""),
        (4, "a"),
        (5, "\n\n"),
    ]
    docs = made.with_conflicting_columns(table(spark, rows, made.DOCS_SCHEMA))
    assert bag(deduplicate_lines(docs).drop("removed_lines")) == Counter(
        [(1, "a", 2, 1), (1, "a", 2, 1), (None, "b", 2, 1), (2, None, 0, 0)]
        + [(3, "", 1, 0), (4, "", 1, 1), (5, "\n\n", 3, 0)]
    )


def test_document_with_many_lines(spark):
    result = deduplicate_lines(
        made.documents(spark, ["the same line\n\n" * 40_000 + "end"])
    ).first()
    assert (result.text, result.n_removed) == (
        "the same line\n" + "\n" * 40_000 + "end",
        39_999,
    )


def test_empty_table(spark):
    assert deduplicate_lines(made.documents(spark, [])).isEmpty()


def test_rejects_threshold_too_low_for_lsh_bands(spark):
    with pytest.raises(ValueError, match="would miss pairs"):
        deduplicate_lines(made.documents(spark, ["a"]), threshold=0.5)
