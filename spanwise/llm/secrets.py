"""Detect and redact secrets using known patterns and statistical randomness tests.

Every long token gets a p-value from the tests in ``randomness``. The Benjamini-Hochberg procedure
then uses all tokens in the corpus to select a threshold per *stratum* (encoding and length class).
Stratifying prevents long keys from lowering the threshold for short words, and large numbers of
words from masking real keys.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc

from spanwise.functions.columns import col
from spanwise.llm.frames import text_or_empty, unique_column_name
from spanwise.llm.randomness import infer_encoding, p_value
from spanwise.llm.tasks import Columns, add_computed_columns, map_partitions

# Maps each kind to a regex whose capture group is the secret, and the secret's minimum length.
# Shorter matches are dropped but still consumed, so the regex does not match again inside them.
PATTERNS = {
    "assign": (
        r"(?i:password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
RANDOM_KIND = "random"

Stratum = tuple[str, int]
Span = tuple[str, int, int, int]

_TOKEN_PATTERN = r"([A-Za-z0-9+/_-]{20,})={0,2}"
_CANDIDATE_PATTERN = "|".join(
    [_TOKEN_PATTERN, *(pattern for pattern, _ in PATTERNS.values())]
)
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, value_start: long>>"
_SCAN_SIZE = 1 << 22

# P-values are binned in decibels, -10 * log10(p): 10 means p = 0.1 and 60 means p = 1e-6.
_MAX_DECIBELS = 150


def fit_thresholds(
    docs: DataFrame, text_col: str = "text", false_discovery_rate: float = 0.05
) -> dict[Stratum, int]:
    """Compute each stratum's minimum score, in decibels, for flagging a token as a secret.

    All tokens are counted, including those in duplicate rows. Strata with no discoveries are
    omitted.
    """
    if not 0 < false_discovery_rate < 1:
        raise ValueError("the false discovery rate must lie between 0 and 1")
    stratum_cols = ["encoding", "length_class"]
    counts = map_partitions(
        docs.select(text_or_empty(text_col)),
        _count_evidence,
        "encoding string, length_class int, decibels int, n long",
    )
    counts = counts.groupBy(*stratum_cols, "decibels").agg(F.sum("n").alias("n"))
    window = Window.partitionBy(*stratum_cols)
    relative_rank = F.sum("n").over(window.orderBy(desc("decibels"))) / F.sum("n").over(
        window
    )
    is_significant = (
        F.pow(10, -F.col("decibels") / 10) <= false_discovery_rate * relative_rank
    )
    significant_bins = counts.withColumn("passes", is_significant).filter("passes")
    threshold_rows = (
        significant_bins.groupBy(*stratum_cols).agg(F.min("decibels")).collect()
    )
    return {
        (encoding, length_class): decibels
        for encoding, length_class, decibels in threshold_rows
    }


def scan_secrets(
    docs: DataFrame,
    thresholds: Mapping[Stratum, int],
    text_col: str = "text",
    secrets_col: str = "secrets",
) -> DataFrame:
    """Add ``secrets_col``, with the ``kind``, ``start`` and ``end`` of every finding in the text.

    Offsets are in code points and ``end`` is exclusive. For assignments, ``start`` points to the
    key name and ``value_start`` to the secret. Findings of different kinds may overlap. They are
    sorted by ``start``, with ties in ``PATTERNS`` order and ``random`` last. Null or empty text has
    no findings. Long texts are scanned without chunking and use a few times their size in memory.
    Duplicate rows get the same result, and empty input gives empty output. An existing
    ``secrets_col`` is replaced.
    """
    scan_batch = partial(_scan, thresholds=dict(thresholds))
    return add_computed_columns(
        docs,
        text_or_empty(text_col),
        scan_batch,
        f"secrets {_SPANS_TYPE}",
        _SCAN_SIZE,
        [secrets_col],
    )


def redact_secrets(
    docs: DataFrame,
    thresholds: Mapping[Stratum, int],
    text_col: str = "text",
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace the secrets found by ``scan_secrets`` with ``placeholder``, merging overlaps.

    Texts without secrets, including nulls, and all other columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> Columns:
        (findings,) = _scan(texts, thresholds)
        return [
            [
                _redact_spans(*text_and_spans, placeholder)
                for text_and_spans in zip(texts, findings, strict=True)
            ]
        ]

    redacted_col = unique_column_name(docs, "redacted")
    docs = add_computed_columns(
        docs,
        text_or_empty(text_col),
        redact_batch,
        f"{redacted_col} string",
        _SCAN_SIZE,
    )
    return docs.withColumn(text_col, coalesce(redacted_col, col(text_col))).drop(
        redacted_col
    )


def _scan(texts: pa.Array, thresholds: Mapping[Stratum, int]) -> Columns:
    findings: list[list[Span]] = [[] for _ in range(len(texts))]
    for row_index, text in _iter_matching_texts(texts, _CANDIDATE_PATTERN):
        spans = list(_find_pattern_spans(text))
        for stratum, decibels, start, end in _score_tokens(text):
            if decibels >= thresholds.get(stratum, math.inf):
                spans.append((RANDOM_KIND, start, end, start))
        findings[row_index] = sorted(spans, key=lambda span: span[1])
    return [findings]


def _count_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = Counter(
        (*stratum, decibels)
        for batch in batches
        for _, text in _iter_matching_texts(batch[0], _TOKEN_PATTERN)
        for stratum, decibels, _, _ in _score_tokens(text)
    )
    if counts:
        yield *zip(*counts, strict=True), list(counts.values())


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield the index and text of matching rows, prefiltered by Arrow's linear-time regex engine."""
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return (
        (row_index, texts[row_index].as_py()) for row_index in row_indices.to_pylist()
    )


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                yield kind, *match.span(), match.start(1)


def _score_tokens(text: str) -> Iterator[tuple[Stratum, int, int, int]]:
    """Yield the stratum, score in decibels and span of each long token with a known encoding."""
    for match in re.finditer(_TOKEN_PATTERN, text):
        token = match[1]
        if encoding := infer_encoding(token):
            clipped_p_value = max(p_value(token, encoding), 10 ** (-_MAX_DECIBELS / 10))
            length_class = int(2 * math.log2(len(token)))
            yield (encoding, length_class), int(
                -10 * math.log10(clipped_p_value)
            ), *match.span()


def _redact_spans(
    original: pa.Scalar, spans: list[Span], placeholder: str
) -> str | None:
    if not spans:
        return None
    text, parts, cursor = original.as_py(), [], 0
    for start, end in sorted((value_start, end) for _, _, end, value_start in spans):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
