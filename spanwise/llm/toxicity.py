"""Score documents for insults and threats, clause by clause.

A *lexicon* maps each word, or stem written as ``stem*``, to its weight as an insult. It starts from
a short seed list and is extended and reweighted using labelled documents. The grammar in
``toxic_grammar`` then scores each clause that contains a lexicon term or a violent verb.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    desc,
    explode,
    isnotnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from spanwise.functions.columns import col
from spanwise.llm import toxic_grammar as grammar
from spanwise.llm.bloom import BloomFilter
from spanwise.llm.bloom_arrays import find_possible_matches, collect_filter_words
from spanwise.llm.frames import clean_binary_labels, text_or_empty
from spanwise.llm.tasks import (
    Columns,
    add_computed_columns,
    map_partitions,
    iter_slices,
)
from spanwise.llm.transducers import WeightedSymbols
from spanwise.plans.scratch import materialize, scratch_scope

Lexicon = Mapping[str, float]
Clause = tuple[int, int, float]

PASSAGE_CLAUSES = 3
PASSAGE_CHARS = 1000

_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_TOKEN_PATTERN = re.compile(rf"""{_WORD_PATTERN.pattern}|'(?:t|ll)\b|["“”„«»,]""")
_CLAUSE_PATTERN = re.compile(r"[^.!?;\n]+|\n")
_QUOTE_CHARS = '"“”„«»'
_QUOTE_CHAR_PATTERN = re.compile(f"[{_QUOTE_CHARS}]")
# Matches a quotation that closes on the same line, or an unmatched quotation mark.
_QUOTATION_PATTERN = re.compile(
    rf"((?<!\w)[{_QUOTE_CHARS}][^{_QUOTE_CHARS}\n]*[{_QUOTE_CHARS}])|[{_QUOTE_CHARS}]"
)
_STEM_LENGTHS = (4, 5, 6, 7)
_PASSAGE_WORDS = 150
_SCAN_SIZE = 1 << 22
_SPARK_HASH_SEED = 42

# Batch sizes. These do not affect the results.
_TERMS_PER_FLUSH = 400_000
_TERMS_PER_ROUND = 128
_TRIGGERS_PER_PATTERN = 2000

# Thresholds for learning a term: the fraction of texts containing it that are toxic, and the number
# and fraction of those toxic texts that lack its most frequently co-occurring lexicon term.
_MIN_PRECISION = 0.95
_MIN_SUPPORT = 3
_MIN_INDEPENDENCE = 0.25

# A stem shared with harmless words can still be predictive when repeated within a passage, encoded
# as ``stem*+``. The stem is weighted so that it needs a target or a second match to score as toxic.
_REPEAT_MARKER = "+"
_MIN_REPEAT_PRECISION = 0.8
_AMBIGUOUS_WEIGHT = 0.5


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 50_000,
) -> dict[str, float]:
    """Learn the words and stems that distinguish toxic (1) from clean (0) documents.

    Samples up to ``max_examples`` labelled ids by hash and counts all terms in their full texts
    with Spark. A term is learned if it is rare in clean texts and does not merely co-occur with a
    higher-ranked term, as the other words in a frequently copied toxic text do. Ties prefer words
    over stems, then follow sort order. Stems that are only predictive when repeated get a lower
    weight. Known insults are reweighted using the same labels.

    Null ids, null labels and ids with conflicting labels are dropped, and toxic texts are
    deduplicated. Returns the known insults if there are no examples.
    """
    sample = clean_binary_labels(labels, id_col, label_col).orderBy(
        xxhash64("id"), "id"
    )
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    with scratch_scope():
        examples = texts.join(broadcast(materialize(sample.limit(max_examples))), "id")
        toxic_terms = materialize(_explode_terms(examples.filter("label = 1")))
        counts = materialize(_count_terms(toxic_terms, examples.filter("label = 0")))
        seed_counts = counts.filter(
            F.col("term").isin(*grammar.KNOWN_INSULTS)
        ).collect()

        is_repeated = F.col("term").endswith(_REPEAT_MARKER)
        min_precision = when(is_repeated, _MIN_REPEAT_PRECISION).otherwise(
            _MIN_PRECISION
        )
        predictive_terms = counts.filter(
            F.col("toxic") >= min_precision * (F.col("toxic") + F.col("clean"))
        )
        by_term = toxic_terms.join(predictive_terms, "term").groupBy(counts.columns)
        learned_terms = _select_independent_terms(
            by_term.agg(collect_list("example").alias("examples"))
        )
    ambiguous_stems = [
        term.removesuffix(_REPEAT_MARKER)
        for term, _, _ in learned_terms
        if term.endswith(_REPEAT_MARKER)
    ]
    return dict.fromkeys(ambiguous_stems, _AMBIGUOUS_WEIGHT) | {
        term: (toxic_count + grammar.KNOWN_INSULTS.get(term, 0.0))
        / (toxic_count + clean_count + 1)
        for term, toxic_count, clean_count in [*sorted(seed_counts), *learned_terms]
        if not term.endswith(_REPEAT_MARKER)
    }


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon = grammar.KNOWN_INSULTS,
    text_col: str = "text",
    score_col: str = "score",
    clauses_col: str = "clauses",
) -> DataFrame:
    """Add a toxicity score and the matching clauses to each document.

    ``clauses_col`` lists the ``start``, ``end`` and ``weight`` of every match in the full text.
    ``score_col`` is the probability that the highest-scoring passage contains an attack.

    A passage is up to ``PASSAGE_CLAUSES`` consecutive matches within ``PASSAGE_CHARS``, so weak
    matches do not accumulate over a long text, and several equally toxic passages score the same
    as one. Very long texts are processed one clause at a time. Offsets are in code points, with an
    exclusive end. Null or empty text scores 0. Duplicate rows get identical results, and empty
    input gives empty output. Input columns are preserved unless an output column replaces them.
    """

    def score_batch(texts: pa.Array) -> Columns:
        matcher = ClauseMatcher(lexicon)
        clauses_by_row: list[list[Clause]] = [[] for _ in range(len(texts))]
        for row in matcher.rows_with_trigger(texts):
            clauses_by_row[row] = matcher.clauses(texts[row].as_py())
        return [
            max(_passage_scores(clauses), default=0.0) for clauses in clauses_by_row
        ], clauses_by_row

    schema = (
        "score double, clauses array<struct<start: long, end: long, weight: double>>"
    )
    return add_computed_columns(
        docs,
        text_or_empty(text_col),
        score_batch,
        schema,
        _SCAN_SIZE,
        [score_col, clauses_col],
    )


class ClauseMatcher:
    """Applies the grammar only to clauses that contain a trigger term, since no others can match."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._readings = lru_cache(maxsize=1 << 16)(self._look_up)
        triggers = [
            (
                re.escape(term[:-1])
                if term.endswith("*")
                else f"{re.escape(term)}(?:$|[^a-z])"
            )
            for term in [*lexicon, *grammar.VIOLENT_VERBS]
        ]
        starts = range(0, len(triggers), _TRIGGERS_PER_PATTERN)
        alternations = (
            "|".join(triggers[start : start + _TRIGGERS_PER_PATTERN])
            for start in starts
        )
        self._patterns = [
            f"(?i)(?:^|[^a-z])(?:{alternation})" for alternation in alternations
        ]

    def rows_with_trigger(self, texts: pa.Array) -> list[int]:
        """Return indices of rows that may contain a trigger, using Arrow's linear-time regex."""
        matches = (
            pc.match_substring_regex(texts, pattern) for pattern in self._patterns
        )
        return pc.indices_nonzero(reduce(pc.or_, matches)).to_pylist()

    def clauses(self, text: str) -> list[Clause]:
        """Return each matching clause's span and weight. Quotes must close on the same line."""
        text = _QUOTATION_PATTERN.sub(lambda quotation: quotation[1] or " ", text)
        matches, in_quote = [], False
        for clause in _CLAUSE_PATTERN.finditer(text):
            tokens = _TOKEN_PATTERN.findall(
                '"' * in_quote + clause[0].lower().replace("’", "'")
            )
            token_symbols = list(map(self._readings, tokens))
            has_trigger = sum(map(len, token_symbols)) > len(token_symbols)
            if has_trigger and (
                weight := grammar.clause_grammar().best_weight(token_symbols)
            ):
                matches.append((*clause.span(), weight))
            quote_count = in_quote + len(_QUOTE_CHAR_PATTERN.findall(clause[0]))
            in_quote = quote_count % 2 == 1
        return matches

    def _look_up(self, token: str) -> WeightedSymbols:
        insult_weight = max(
            self._lexicon.get(term, 0.0) for term in [token, *_extract_stems([token])]
        )
        weighted_symbols = [
            (grammar.CONTEXT_WORD_SYMBOLS.get(token, grammar.WORD), 1.0),
            (grammar.INSULT, insult_weight),
            (grammar.VIOLENCE, grammar.VIOLENT_VERBS.get(token, 0.0)),
        ]
        return [(symbol, weight) for symbol, weight in weighted_symbols if weight]


def _passage_scores(clauses: Sequence[Clause]) -> Iterator[float]:
    """Yield the probability of at least one attack in the passage starting at each clause."""
    for index, (_, end, _) in enumerate(clauses):
        passage = clauses[index : index + PASSAGE_CLAUSES]
        yield 1 - math.prod(
            1 - weight for start, _, weight in passage if start - end <= PASSAGE_CHARS
        )


def _extract_stems(words: Sequence[str]) -> list[str]:
    return [f"{word[:n]}*" for n in _STEM_LENGTHS for word in words if len(word) >= n]


def _extract_terms(text: str) -> set[str]:
    """Return a text's words and stems, plus ``stem*+`` for each stem repeated within a passage."""
    words = _WORD_PATTERN.findall(text.lower())
    terms = set(words)
    for start in range(0, len(words), _PASSAGE_WORDS):
        stem_counts = Counter(_extract_stems(words[start : start + _PASSAGE_WORDS]))
        terms.update(
            stem_counts,
            [stem + _REPEAT_MARKER for stem, count in stem_counts.items() if count > 1],
        )
    return terms


def _iter_text_terms(texts: pa.Array) -> Iterator[set[str]]:
    for row_slice in iter_slices(texts):
        yield from map(_extract_terms, texts[row_slice].to_pylist())


def _explode_terms(examples: DataFrame) -> DataFrame:
    """Return one row per ``term`` per distinct text, with the text's hash as ``example``."""

    def extract_batch_terms(texts: pa.Array) -> Columns:
        return [[list(text_terms) for text_terms in _iter_text_terms(texts)]]

    distinct_texts = examples.select(
        xxhash64("text").alias("example"), "text"
    ).distinct()
    with_terms = add_computed_columns(
        distinct_texts, F.col("text"), extract_batch_terms, "terms array<string>"
    )
    return with_terms.select("example", explode("terms").alias("term"))


def _count_terms(toxic_terms: DataFrame, clean_texts: DataFrame) -> DataFrame:
    """Count ``toxic`` and ``clean`` texts per ``term`` that is known or has minimum support."""
    seed_terms = explode(lit(list(grammar.KNOWN_INSULTS)))
    by_term = toxic_terms.union(
        toxic_terms.sparkSession.range(1).select(lit(None), seed_terms)
    ).groupBy("term")
    by_term = by_term.agg(F.count("example").alias("toxic"), F.count("*").alias("rows"))
    terms = materialize(
        by_term.filter(f"toxic >= {_MIN_SUPPORT} OR rows > toxic").drop("rows")
    )
    bloom = BloomFilter.of_all(terms, xxhash64("term"))
    bloom_words = toxic_terms.sparkSession.sparkContext.broadcast(
        collect_filter_words(bloom)
    )

    def apply_bloom_filter(counts: Counter[str]) -> Columns:
        hashes = (xxh64_intdigest(term.encode(), _SPARK_HASH_SEED) for term in counts)
        match_indices = find_possible_matches(
            bloom_words.value, np.fromiter(hashes, np.uint64).view(np.int64)
        )
        columns = pa.array(counts.keys(), "string"), pa.array(counts.values(), "int64")
        return [column.take(match_indices) for column in columns]

    def count_partition_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts: Counter[str] = Counter()
        for text_terms in (
            text_terms
            for batch in batches
            for text_terms in _iter_text_terms(batch["text"])
        ):
            counts.update(text_terms)
            if len(counts) > _TERMS_PER_FLUSH:
                yield apply_bloom_filter(counts)
                counts.clear()
        yield apply_bloom_filter(counts)

    counts = map_partitions(
        clean_texts.select("text"), count_partition_terms, "term string, clean long"
    )
    totals = terms.unionByName(counts, allowMissingColumns=True).groupBy("term")
    clean_count = zeroifnull(F.sum("clean")).alias("clean")
    return totals.agg(F.sum("toxic").alias("toxic"), clean_count).filter(
        isnotnull("toxic")
    )


class _CooccurrenceIndex:
    """Boolean document-term matrix over the toxic examples for a small set of terms."""

    def __init__(self, examples_by_term: Sequence[np.ndarray]) -> None:
        self._examples = np.unique(np.concatenate(examples_by_term))
        self._holds = np.column_stack(
            [
                np.isin(self._examples, term_examples)
                for term_examples in examples_by_term
            ]
        )

    def shared(self, examples: np.ndarray) -> np.ndarray:
        """Count how many of ``examples`` contain each indexed term."""
        indices = np.searchsorted(self._examples, examples).clip(
            max=len(self._examples) - 1
        )
        return self._holds[indices[self._examples[indices] == examples]].sum(axis=0)


def _is_independent(examples: np.ndarray, cooccurrence_counts: np.ndarray) -> bool:
    """Return whether enough of a term's examples lack its most frequently co-occurring term."""
    independent_count = len(examples) - cooccurrence_counts.max(initial=0)
    return bool(
        independent_count >= max(_MIN_SUPPORT, _MIN_INDEPENDENCE * len(examples))
    )


def _select_independent_terms(candidates: DataFrame) -> list[tuple[str, int, int]]:
    """Greedily select terms by rank, skipping those redundant with any single selected term.

    Each round evaluates the top remaining candidates on the driver. Spark then filters out the
    candidates made redundant by that selection. The first round removes nearly all of them.
    """
    term, learned_terms = F.col("term"), []
    sort_order = desc("toxic"), term.endswith(_REPEAT_MARKER), term.endswith("*"), term
    candidates = materialize(candidates.filter(F.col("toxic") >= _MIN_SUPPORT))
    while len(
        top_terms := candidates.orderBy(*sort_order).limit(_TERMS_PER_ROUND).toArrow()
    ):
        examples_by_term = [
            example_list.values.to_numpy() for example_list in top_terms["examples"]
        ]
        cooccurrence, selected_indices = _CooccurrenceIndex(examples_by_term), []
        for index, term_examples in enumerate(examples_by_term):
            if _is_independent(
                term_examples, cooccurrence.shared(term_examples)[selected_indices]
            ):
                selected_indices.append(index)
        learned_terms += zip(
            *top_terms.select(["term", "toxic", "clean"])
            .take(selected_indices)
            .to_pydict()
            .values()
        )
        if len(top_terms) < _TERMS_PER_ROUND:
            break
        candidates = materialize(
            _filter_redundant_terms(
                candidates, [examples_by_term[index] for index in selected_indices]
            )
        )
    return learned_terms


def _filter_redundant_terms(
    candidates: DataFrame, selected_examples: Sequence[np.ndarray]
) -> DataFrame:
    cooccurrence = candidates.sparkSession.sparkContext.broadcast(
        _CooccurrenceIndex(selected_examples)
    )

    def check_independence(example_lists: pa.Array) -> Columns:
        examples_by_term = (
            example_list.values.to_numpy() for example_list in example_lists
        )
        return [
            [
                _is_independent(examples, cooccurrence.value.shared(examples))
                for examples in examples_by_term
            ]
        ]

    return add_computed_columns(
        candidates, F.col("examples"), check_independence, "stays boolean"
    ).filter("stays")
