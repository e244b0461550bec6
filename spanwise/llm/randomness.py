"""Statistical randomness tests that distinguish generated keys from words, identifiers and patterns.

A token's *encoding* is the smallest known alphabet containing all its characters. Three tests
compare the token with uniform samples from that alphabet: a chi-squared test on symbol counts, a
runs test on digits, uppercase and lowercase letters, and a serial correlation test on adjacent
symbols.

Short tokens pass these tests simply because of low statistical power, so passing is not enough.
A token's p-value is the probability that *ordinary* text of the same length looks as random. It
decreases with length and is the input to false discovery rate control.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase, digits

# Alphabets used to encode keys, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# A test rejects randomness above this z-score, which wrongly rejects about 1 key in 1,000.
_REJECTION_Z_SCORE = 3.3

# Null model for ordinary text: its index of coincidence is at least that of prose and at least
# twice that of random text. Character class transitions occur at most at half the random rate.
_PROSE_COINCIDENCE_INDEX = 0.055
_TEXT_REPEAT_FACTOR = 2.0
_TEXT_TRANSITION_FACTOR = 0.5

_ALPHABET_SETS = {name: frozenset(alphabet) for name, alphabet in ENCODINGS.items()}
_CHAR_CLASS_TABLE = str.maketrans(
    digits + ascii_uppercase + ascii_lowercase + "+/-_",
    "0" * 10 + "A" * 26 + "a" * 26 + "+" * 4,
)


def infer_encoding(token: str) -> str | None:
    """Return the name of the smallest alphabet containing all the token's characters, if any."""
    token_chars = set(token)
    return next(
        (name for name, symbols in _ALPHABET_SETS.items() if token_chars <= symbols),
        None,
    )


def p_value(token: str, encoding: str) -> float:
    """Return the probability of ordinary text looking this random, or 1 if randomness is rejected."""
    alphabet = ENCODINGS[encoding]
    chi2_z_vs_key, chi2_z_vs_text = uniformity_test(token, alphabet)
    runs_z_vs_key, runs_z_vs_text = runs_test(token, alphabet)
    if (
        max(chi2_z_vs_key, abs(runs_z_vs_key), abs(serial_test(token, alphabet)))
        > _REJECTION_Z_SCORE
    ):
        return 1.0
    return NormalDist().cdf(-(chi2_z_vs_text + runs_z_vs_text) / math.sqrt(2))


def uniformity_test(token: str, alphabet: str) -> tuple[float, float]:
    """Return z-scores for how far chi-squared is above that of a key and below that of text."""
    length, alphabet_size = len(token), len(alphabet)
    statistic = (
        alphabet_size * sum(count * count for count in Counter(token).values()) / length
        - length
    )
    excess = max(alphabet_size * _PROSE_COINCIDENCE_INDEX, _TEXT_REPEAT_FACTOR) - 1
    return (
        _chi_squared_to_z_score(statistic, alphabet_size - 1, 0),
        -_chi_squared_to_z_score(statistic, alphabet_size - 1, (length - 1) * excess),
    )


def runs_test(token: str, alphabet: str) -> tuple[float, float]:
    """Return z-scores of the character class run count relative to a random key and to text."""
    class_probs = [
        count / len(alphabet)
        for count in Counter(alphabet.translate(_CHAR_CLASS_TABLE)).values()
    ]
    p_same_pair, p_same_triple = (
        sum(prob**power for prob in class_probs) for power in (2, 3)
    )
    n_pairs = len(token) - 1
    expected = n_pairs * (1 - p_same_pair)
    stddev = math.sqrt(
        expected * p_same_pair + 2 * (n_pairs - 1) * (p_same_triple - p_same_pair**2)
    )
    transitions = sum(
        prev != curr for prev, curr in pairwise(token.translate(_CHAR_CLASS_TABLE))
    )
    return (transitions - expected) / stddev, (
        transitions - expected * _TEXT_TRANSITION_FACTOR
    ) / stddev


def serial_test(token: str, alphabet: str) -> float:
    """Return the z-score of the lag-1 autocorrelation of the token's symbol values."""
    mean = (len(alphabet) - 1) / 2
    variance = (len(alphabet) ** 2 - 1) / 12
    centered = (alphabet.index(symbol) - mean for symbol in token)
    product_sum = sum(prev * curr for prev, curr in pairwise(centered))
    return product_sum / (variance * math.sqrt(len(token) - 1))


def _chi_squared_to_z_score(statistic: float, dof: int, noncentrality: float) -> float:
    """Convert a chi-squared statistic to a z-score using the cube-root approximation."""
    mean = dof + noncentrality
    variance = 2 * (dof + 2 * noncentrality) / (9 * mean**2)
    return (math.cbrt(statistic / mean) - 1 + variance) / math.sqrt(variance)
