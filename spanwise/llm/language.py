"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts are lowercased and everything between words is collapsed to one space, so digits and symbols
are ignored. Each batch of texts is encoded as a compressed sparse row (CSR) matrix, with a row per
text and a 1 per n-gram. Scoring multiplies it by the broadcast matrix of log-probabilities.

The posterior only compares the known languages, and is near 1 even for text in an unknown one. Each
text therefore also gets a *fit* score: the fraction of its highest-order n-grams that are common in
a language, maximized over the known languages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwise.functions.columns import col
from spanwise.llm.arrays import (
    all_characters,
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
)
from spanwise.llm.frames import text_or_empty
from spanwise.llm.tasks import (
    SLICE_SIZE,
    Columns,
    add_computed_columns,
    map_partitions,
    iter_slices,
)

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 25

# A language's rarest n-grams, up to this fraction of its total count, are not marked as common.
_RARE_NGRAM_SHARE = 0.01
# Add this many common n-grams to every text's fit score so that short texts are not penalized.
_FIT_PSEUDOCOUNT = 16

_SPACE_CODE_POINT = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SparseRows(NamedTuple):
    """CSR column indices and row offsets for the n-grams of a single ``length``."""

    length: int
    buckets: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class NgramHasher:
    """Hashes the n-grams of 1 to ``longest`` characters into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 17

    @property
    def unused(self) -> int:
        """The extra sentinel bucket for n-grams that overrun their window or were already counted."""
        return 1 << self.bits

    def sparse_rows(
        self, texts: list[str], window_size: int = SLICE_SIZE
    ) -> Iterator[SparseRows]:
        """Yield sparse matrices that sum to the n-gram counts of the texts.

        Long texts are processed ``window_size`` characters at a time. Each window overlaps the end
        of the previous one, so the counts do not depend on the window size.
        """
        texts, overlaps = [f" {text} " for text in texts], [""] * len(texts)
        max_text_length = max(map(len, texts))
        for start in range(0, max_text_length, window_size):
            chunks = [
                overlap + text[start : start + window_size]
                for overlap, text in zip(overlaps, texts)
            ]
            code_points, offsets = _normalize_texts(chunks)
            overlap_lengths = np.array([len(overlap) for overlap in overlaps])
            hashes = np.zeros(len(code_points), np.uint64)
            for shift in range(min(self.longest, len(code_points))):
                hashes[: len(code_points) - shift] += code_points[shift:]
                hashes *= _HASH_MULTIPLIER
                buckets = (hashes >> (64 - self.bits)).view(np.int64)
                buckets[(offsets[1:, None] - np.arange(1, shift + 1)).clip(min=0)] = (
                    self.unused
                )
                buckets[
                    concat_ranges(offsets[:-1], (overlap_lengths - shift).clip(min=0))
                ] = self.unused
                yield SparseRows(shift + 1, buckets, offsets[:-1])
            if start + window_size < max_text_length:
                tails = (
                    code_points[begin:end][-self.longest :]
                    for begin, end in pairwise(offsets)
                )
                overlaps = ["".join(map(chr, tail)) for tail in tails]


@dataclass(frozen=True)
class LanguageModel:
    """Sorted languages, each with a log prior and a row of n-gram log-probabilities.

    ``usual`` is a mask of each language's common buckets, and ``usual_share`` is the fraction of an
    unseen text's highest-order n-grams expected to fall in them.
    """

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    usual: np.ndarray
    usual_share: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's most likely language, posterior probability and fit score."""
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            )
        log_joint = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        common_counts = np.zeros(log_joint.shape)
        ngram_counts = np.zeros(len(texts))
        for length, buckets, starts in self.hasher.sparse_rows(texts.to_pylist()):
            for scores, weights in zip(log_joint, self.log_probabilities, strict=True):
                scores += np.add.reduceat(weights.take(buckets, mode="clip"), starts)
            if length == self.hasher.longest:
                count_per_text = partial(
                    np.add.reduceat, indices=starts, dtype=np.int32
                )
                ngram_counts += count_per_text(buckets != self.hasher.unused)
                common_counts += [
                    count_per_text(mask.take(buckets, mode="clip"))
                    for mask in self.usual
                ]

        best_indices = log_joint.argmax(axis=0)
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        smoothed_counts = (common_counts / self.usual_share[:, None]).max(
            axis=0
        ) + _FIT_PSEUDOCOUNT
        fit = np.minimum(smoothed_counts / (ngram_counts + _FIT_PSEUDOCOUNT), 1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.where(
            has_letter, np.array(self.languages, object)[best_indices], UNDETERMINED
        )
        return predictions, posterior * has_letter, fit * has_letter


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit the model on all rows with a non-null text and language, including duplicate rows.

    Counts are pre-aggregated per partition, so the shuffle and model sizes are bounded by languages
    times buckets. Raises ``ValueError`` if that product exceeds ``MAX_MODEL_CELLS``. With no usable
    rows, the model has no languages.
    """
    examples = docs.select(
        col(lang_col).cast("string").alias("lang"),
        col(text_col).cast("string").alias("text"),
    ).dropna()
    max_languages = MAX_MODEL_CELLS >> hasher.bits
    docs_per_language = dict(
        sorted(examples.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(docs_per_language) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages; hash the n-grams into fewer bits"
        )
    languages = list(docs_per_language)

    count_ngrams = partial(_count_ngrams, hasher=hasher, languages=languages)
    bucket_counts = map_partitions(
        examples, count_ngrams, "language int, bucket int, n long"
    )
    bucket_counts = (
        bucket_counts.groupBy("language", "bucket").agg(F.sum("n")).toArrow()
    )
    language_indices, buckets, totals = (
        column.to_numpy() for column in bucket_counts.columns
    )
    counts = np.zeros((len(languages), hasher.unused + 1))
    counts[language_indices, buckets] = totals

    # Buckets unseen in every language keep a zero weight, or they would favour the rarest language.
    seen_mask = counts.any(axis=0)
    smoothed_counts = counts[:, seen_mask] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen_mask] = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    )
    doc_counts = np.array(list(docs_per_language.values()), float)
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(
        hasher,
        languages,
        log_priors,
        log_probabilities,
        *_find_common_buckets(counts, hasher),
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    lang_col: str = "lang_pred",
    score_col: str = "score",
    fit_col: str = "fit",
) -> DataFrame:
    """Add columns for each full text's most likely language, posterior probability and fit score.

    The fit score is near 1 for text in any known language, and below 0.5 for an unknown script or
    random letters.

    Texts that are null or contain no letters get ``und`` and zero scores, as do all texts if the
    model has no languages. Long texts are processed in windows, which does not affect the counts.
    Ties are broken by language sort order. Duplicate rows get the same result, and empty input
    produces empty output. An input column with the same name as an output column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> Columns:
        return broadcast_model.value.predict(texts)

    schema = "language string, score double, fit double"
    return add_computed_columns(
        docs,
        text_or_empty(text_col),
        predict,
        schema,
        names=[lang_col, score_col, fit_col],
    )


def _find_common_buckets(
    counts: np.ndarray, hasher: NgramHasher
) -> tuple[np.ndarray, np.ndarray]:
    """Return each language's common-bucket mask and its expected n-gram coverage on unseen text."""
    common_mask = np.zeros(counts.shape, bool)
    coverage = np.ones(len(counts))
    for language_index, row in enumerate(counts):
        sorted_counts = np.sort(row)
        cutoff_index = np.searchsorted(
            sorted_counts.cumsum(), _RARE_NGRAM_SHARE * row.sum(), "right"
        )
        common_mask[language_index] = row >= sorted_counts[cutoff_index]
        # Good-Turing estimate: unseen n-grams have about the same total frequency as those seen once
        # (Good, 1953). Rare n-grams are assumed to be of the highest order.
        miss_rate = (
            row[~common_mask[language_index] | (row == 1)].sum()
            * hasher.longest
            / row.sum()
        )
        coverage[language_index] = max(1 - miss_rate, _RARE_NGRAM_SHARE)
    return common_mask, coverage


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], hasher: NgramHasher, languages: list[str]
) -> Iterator[Columns]:
    counts = defaultdict(lambda: np.zeros(hasher.unused + 1, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in iter_slices(texts):
                for rows in hasher.sparse_rows(texts[row_slice].to_pylist()):
                    np.add.at(counts[language.as_py()], rows.buckets, 1)
    for language, row in counts.items():
        used_buckets = np.flatnonzero(row[: hasher.unused])
        yield np.full(len(used_buckets), languages.index(language)), used_buckets, row[
            used_buckets
        ]


def _normalize_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets of non-empty texts, lowercased with one space between words."""
    code_points, offsets = to_code_points(texts)
    code_points = _build_case_folding_table().take(code_points)
    in_word = code_points != _SPACE_CODE_POINT
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[offsets[:-1]] = True
    return code_points[keep_mask], lengths_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)
    )


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a code point table that lowercases letters and marks and maps the rest to a space."""
    characters = all_characters()
    table = np.full(len(characters), _SPACE_CODE_POINT, np.uint32)
    # Surrogates are not valid characters, and all letters are in the first four Unicode planes.
    code_points = np.r_[1:0xD800, 0xE000:0x40000]
    char_array = pa.array(characters[code_points])
    in_word = pc.match_substring_regex(char_array, r"[\pL\pM]").to_numpy(
        zero_copy_only=False
    )
    table[code_points[in_word]] = to_code_points(
        pc.utf8_lower(char_array.filter(in_word)).to_pylist()
    )[0]
    return table
