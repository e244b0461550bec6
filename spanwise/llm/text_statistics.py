"""Structural text statistics that are independent of language and topic."""

from __future__ import annotations

import math
from functools import cache
from itertools import islice
from operator import eq

import numpy as np

from spanwise.llm.arrays import all_characters, to_code_points

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "distinct_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "finished_line_share",
    "small_letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
)

_SENTENCE_ENDS = '.!?…。！？"”»'
_PUNCTUATION = _SENTENCE_ENDS + ",;:'()-–—‘’“„«¡¿、，"
_SMALL, _CAPITAL, _DIGIT, _MARK, _SYMBOL, _SPACE = range(6)


def text_statistics(text: str) -> list[float]:
    """Compute full-text statistics in ``STATISTIC_NAMES`` order, or zeros if there are no words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTIC_NAMES)
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    char_classes = _build_char_class_table().take(to_code_points([text])[0])
    class_counts = np.bincount(char_classes, minlength=_SPACE)[:_SPACE].tolist()
    n_nonspace_chars = max(sum(class_counts), 1)
    trigrams = map(hash, zip(words, islice(words, 1, None), islice(words, 2, None)))
    return [
        math.log1p(len(words)),
        math.log1p(n_nonspace_chars / len(words)),
        math.log1p(len(words) / len(lines)),
        len(set(words)) / len(words),
        sum(map(eq, words, islice(words, 1, None))) / len(words),
        1 - len(set(trigrams)) / (len(words) - 2) if len(words) > 2 else 0.0,
        1 - len(set(lines)) / len(lines),
        sum(line[-1] in _SENTENCE_ENDS for line in lines) / len(lines),
        *(count / n_nonspace_chars for count in class_counts),
    ]


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class. Uncased letters count as lowercase."""
    characters = all_characters()
    class_masks = {
        _SPACE: np.strings.isspace(characters),
        _MARK: np.isin(characters.view(np.uint32), list(map(ord, _PUNCTUATION))),
        _DIGIT: np.strings.isdigit(characters),
        _CAPITAL: np.strings.isupper(characters),
        _SMALL: np.strings.isalpha(characters),
    }
    return np.select(list(class_masks.values()), list(class_masks), _SYMBOL).astype(
        np.uint8
    )
