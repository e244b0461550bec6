"""All keys and passwords in this module are synthetic test data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from string import ascii_letters, ascii_uppercase, digits

import pytest

from spanwise.llm import randomness
from spanwise.llm.randomness import ENCODINGS, infer_encoding, p_value
from spanwise.llm.secrets import fit_thresholds, redact_secrets, scan_secrets
from tests.llm import texts as made
from tests.support import bag


def key(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices(ENCODINGS[encoding], k=length))


def collect_findings(docs, thresholds) -> dict[int, list[tuple]]:
    findings = made.collect_by_id(scan_secrets(docs, thresholds), "secrets")
    return {doc_id: [span[:3] for span in spans] for doc_id, spans in findings.items()}


def test_detects_known_patterns_at_correct_offsets(spark):
    cases = {
        '\U0001f642 API_KEY" : "made.up/value" x': [("assign", 2, 27)],
        "passwd=0123456789abcdef": [("assign", 0, 23), ("hex", 7, 23)],
        "token=elevenchars": [],
        "token: secret: not_seen_after_the_short_match": [],
        "toKen=kelvin_sign_is_no_k": [],
        "token\t=no_tabs_before_the_sign": [],
        "AKIA" + "X" * 13 + " AKIA" + "X" * 14: [("access", 18, 36)],
        "a" * 15 + "g" + "b" * 16: [("hex", 16, 32)],
        "é " * 1_000_000 + "0" * 16: [("hex", 2_000_000, 2_000_016)],
    }
    assert collect_findings(made.documents(spark, cases), {}) == dict(
        enumerate(cases.values())
    )


def skip_allowed_chars(
    text: str, pos: int, allowed: str, max_chars: float = math.inf
) -> int:
    """Return the end offset of the run of allowed characters starting at ``pos``."""
    start = pos
    while pos < len(text) and text[pos] in allowed and pos - start < max_chars:
        pos += 1
    return pos


def match_at(kind: str, text: str, pos: int) -> tuple[int, bool] | None:
    """Match a known pattern at ``pos``; return its end and whether the secret is long enough."""
    if kind == "hex":
        start = pos
        end = skip_allowed_chars(text, pos, digits + "abcdef")
        return (end, end - start >= 16) if end > start else None
    if kind == "access":
        end = skip_allowed_chars(text, pos + 4, ascii_uppercase + digits)
        return (
            (end, end - pos >= 18)
            if text.startswith("AKIA", pos) and end > pos + 4
            else None
        )
    for name in ("password", "passwd", "secret", "token", "apikey", "api_key"):
        sep_pos = skip_allowed_chars(
            text, skip_allowed_chars(text, pos + len(name), "'\"", 1), " "
        )
        start = skip_allowed_chars(
            text, skip_allowed_chars(text, sep_pos + 1, " "), "'\"", 1
        )
        end = skip_allowed_chars(text, start, ascii_letters + digits + "+/_.=-")
        name_matches = text[pos : pos + len(name)].lower() == name
        if name_matches and text[sep_pos : sep_pos + 1] in (":", "=") and end > start:
            return end, end - start >= 12
    return None


def test_known_pattern_findings_match_reference_scanner(spark):
    rng = random.Random(27)
    parts = [
        *"\"'  ::==é\n",
        "Token",
        "API_key",
        "apikey",
        "passwd",
        "secret",
        "AKIA",
        "AKIA",
    ]
    parts += ["c0ffee00", "12345678", "ABCDEFG", "x.y-z"] * 2
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(600)]
    expected = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for kind in ("assign", "access", "hex"):
            pos = 0
            while pos < len(text):
                end, is_secret = match_at(kind, text, pos) or (pos + 1, False)
                expected[doc_id] += [(kind, pos, end)] * is_secret
                pos = end
        expected[doc_id].sort(key=lambda span: span[1])
    assert (
        min(Counter(span[0] for spans in expected.values() for span in spans).values())
        > 30
    )
    assert collect_findings(made.documents(spark, texts), {}) == expected


@pytest.mark.parametrize("rate", [0.01, 0.2])
def test_discoveries_match_reference_benjamini_hochberg(spark, rate):
    rng = random.Random(28)
    tokens = [
        key(rng, rng.choice(list(ENCODINGS)), rng.randint(20, 34)) for _ in range(500)
    ]
    tokens += ["".join(made.words(rng, 12))[: rng.randint(20, 34)] for _ in range(1500)]
    strata = defaultdict(list)
    for n, token in enumerate(tokens):
        raw_p = p_value(token, encoding := infer_encoding(token))
        # P-values are conservatively rounded up in steps of 0.1 on a log10 scale.
        rounded_p = 10 ** (math.ceil(10 * math.log10(max(raw_p, 1e-15))) / 10)
        strata[encoding, int(2 * math.log2(len(token)))].append((rounded_p, n))
    expected = set()
    for stratum in map(sorted, strata.values()):
        passing_ranks = (
            k for k, (p, _) in enumerate(stratum, 1) if p <= rate * k / len(stratum)
        )
        expected |= {n for _, n in stratum[: max(passing_ranks, default=0)]}

    docs = made.documents(spark, tokens)
    findings = collect_findings(docs, fit_thresholds(docs, false_discovery_rate=rate))
    assert {
        n for n in findings if any(span[0] == "random" for span in findings[n])
    } == expected
    assert 100 < len(expected) < 600


def test_each_randomness_test_rejects_its_target_pattern():
    alphabet = ENCODINGS["hex"]
    assert randomness.uniformity_test("deadbeef" * 5, alphabet)[0] > 4
    assert randomness.runs_test("0a1b2c3d4e5f6a7b8c9d" * 2, alphabet)[0] > 4
    assert (
        randomness.runs_test("3141592653589793238462643" + "cafebadfaceddab", alphabet)[
            0
        ]
        < -4
    )
    assert randomness.serial_test(alphabet * 4, alphabet) > 4
    assert p_value(alphabet * 4, "hex") == 1


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_p_value_decreases_with_key_length(encoding):
    rng = random.Random(encoding)
    assert infer_encoding(ENCODINGS[encoding]) == encoding
    short_p_values, long_p_values = (
        sorted(p_value(key(rng, encoding, length), encoding) for _ in range(200))
        for length in (20, 64)
    )
    assert long_p_values[100] < short_p_values[100] / 100
    assert long_p_values[195] < 0.01


def test_detects_keys_among_words_with_low_false_discovery_rate(spark):
    rng = random.Random(11)
    keys = [key(rng, encoding, 40) for encoding in ENCODINGS for _ in range(25)]
    non_secrets = [
        separator.join(map(case_fn, made.words(rng, 7)))
        for separator, case_fn in [
            ("", str.lower),
            ("", str.title),
            ("_", str.lower),
            ("/", str.lower),
        ]
        for _ in range(400)
    ]
    docs = made.documents(spark, [f"see {token}." for token in keys + non_secrets])
    findings = collect_findings(docs, fit_thresholds(docs))
    true_positives = sum(("random", 4, 44) in findings[n] for n in range(len(keys)))
    false_positives = sum(bool(findings[n]) for n in range(len(keys), len(findings)))
    assert true_positives >= 0.93 * len(keys)
    assert false_positives <= 0.05 * (true_positives + false_positives)
    assert fit_thresholds(made.documents(spark, non_secrets)) == {}


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    secret = key(random.Random(12), "base64", 44)
    texts = [f"é token=xx{'0a' * 10}yy and {secret}== end", *made.EDGE_CASE_TEXTS] * 2
    docs = made.with_conflicting_columns(made.documents(spark, texts))
    redacted = redact_secrets(docs, fit_thresholds(docs))
    expected = ["é token=[REDACTED] and [REDACTED] end", *made.EDGE_CASE_TEXTS] * 2
    assert redacted.columns == docs.columns
    assert bag(redacted.select("doc_id", "text")) == Counter(enumerate(expected))
    assert not any(collect_findings(redacted, fit_thresholds(redacted)).values())


def test_empty_table(spark):
    docs = made.documents(spark, [])
    assert scan_secrets(docs, fit_thresholds(docs)).isEmpty()
