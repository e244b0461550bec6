"""Small test corpora. All words, keys and insults in them are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCS_SCHEMA = "doc_id bigint, text string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

SYLLABLES = {
    "aa": "ka ki ko mu na ri shi ta to yo".split(),
    "bb": "ber ein ge lich sch ung ver zu ü ß".split(),
    "cc": "eau é ier le ment oi ou que ré ç".split(),
    "dd": "да ко ли на ов по ра сто че я".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "two words",
    "12 + 34",
    "\U0001f642 a\x00b  é ",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    """annotations bits bucket component copies digest group id inputs keep_id label
    leaf length line member node part piece place redacted root SCORE shard text_hash tree turns
    word document""".split()
)


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def make_prose(rng: random.Random, num_sentences: int, language: str = "aa") -> str:
    sentences = (
        " ".join(words(rng, rng.randint(4, 14), language)) for _ in range(num_sentences)
    )
    return "".join(
        sentence.capitalize() + rng.choice([". ", ". ", ".\n"])
        for sentence in sentences
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), DOCS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.withColumns({name: lit("mine") for name in [*names, "a.b"]})


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect one column, or a tuple of several, into a dict keyed by ``df``'s first column."""
    pairs = ((row[0], tuple(row[name] for name in columns)) for row in df.collect())
    return {key: values if len(columns) > 1 else values[0] for key, values in pairs}


def brute_force_components(
    items: Iterable[Hashable], is_linked: Callable[..., bool]
) -> dict:
    """Map each item to the smallest item in its connected component by checking every pair."""
    components = {item: {item} for item in items}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and is_linked(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {item: min(component) for item, component in components.items()}


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
