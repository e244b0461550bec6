from __future__ import annotations

import json
import os
import random
from itertools import product
from pathlib import Path
from string import digits, punctuation
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from spanwise.llm import bpe
from spanwise.llm.arrays import lengths_to_offsets
from spanwise.llm.bpe import BPECodec, decode_tokens, encode_texts
from spanwise.llm.bpe_words import LETTERS, PreTokenizer
from spanwise.llm.merges import MergeTable
from tests.llm import texts as made
from tests.support import table

TEXT_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85  ​　'.7ΣİßǄ½漢́가\U0001f642",
    *[
        "  ",
        "'s",
        "'LL",
        "the",
        "ing",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ],
    *[" The", "Z", ",", "?!", ".\n", "\n\n", "\r\n", ":;", " ing"],
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def naive_bpe_merge(word: list[int], merges: list[tuple[int, int, int]]) -> list[int]:
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}
    while candidates := [
        (ranks[p], n) for n, p in enumerate(zip(word, word[1:])) if p in ranks
    ]:
        rank, index = min(candidates)
        word = [*word[:index], merges[rank][2], *word[index + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(3))
def test_merge_words_applies_leftmost_lowest_rank_merge(seed):
    rng = random.Random(seed)
    merges = [
        (rng.randrange(n // 3 + 2), rng.randrange(n // 3 + 2), n) for n in range(3, 60)
    ]
    rng.shuffle(merges)
    words = [rng.choices(range(3), k=length) for length in [*range(140), 500] * 2] + [
        [0] * 67
    ]
    tokens, offsets = MergeTable(merges).merge_words(
        np.array([symbol for word in words for symbol in word]),
        lengths_to_offsets(list(map(len, words))),
    )
    actual = [part.tolist() for part in np.split(tokens, offsets[1:-1])]
    assert actual == [naive_bpe_merge(word, merges) for word in words]


def test_codec_matches_reference_on_arbitrary_text(tokenizer_file):
    codec = BPECodec(Path(tokenizer_file).read_text())
    reference = Tokenizer.from_file(tokenizer_file)
    fragments = strategies.sampled_from(TEXT_FRAGMENTS) | strategies.text(max_size=3)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        strategies.lists(
            strategies.lists(fragments, max_size=25).map("".join), min_size=1
        )
    )
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        encoded = codec.encode(pa.array(texts))
        assert encoded.to_pylist() == expected
        assert codec.decode(encoded).to_pylist() == reference.decode_batch(
            expected, False
        )

    assert_matches_reference()


def test_letter_punctuation_and_whitespace_combinations_match_reference(tokenizer_file):
    texts = [
        "".join(text)
        for text in product(["s", "B", ".", "'", " ", "\n", "é"], repeat=5)
    ]
    texts += [
        f"{a}{b} {a}{b}.\n{b}{a}\n{b}"
        for a, b in product(LETTERS, [*TEXT_FRAGMENTS, "É", "×"])
    ]
    config_json = Path(tokenizer_file).read_text()
    reference = Tokenizer.from_file(tokenizer_file)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert PreTokenizer(json.loads(config_json)).is_familiar
    assert BPECodec(config_json).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize(
    "change", ["normalizer", "spaces", "split", "added word", "added mark"]
)
def test_custom_pipeline_steps_also_apply_to_plain_words(tokenizer_file, change):
    reference = Tokenizer.from_file(tokenizer_file)
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False)
    if change == "normalizer":
        reference.normalizer = normalizers.Replace("g.", "k")
    elif change == "spaces":
        reference.normalizer = normalizers.Replace(Regex(r"\s+"), " ")
        reference.pre_tokenizer = byte_level
    elif change == "split":
        steps = [pre_tokenizers.Split("in", "isolated"), byte_level]
        reference.pre_tokenizer = pre_tokenizers.Sequence(steps)
    else:
        reference.add_special_tokens(["ngi" if change == "added word" else "g."])
    text = "Singing is a thing.\nRinging, too"
    assert not PreTokenizer(json.loads(reference.to_str())).is_familiar
    (actual,) = BPECodec(reference.to_str()).encode(pa.array([text])).to_pylist()
    assert actual == reference.encode(text, add_special_tokens=False).ids


def test_cache_eviction_does_not_change_encoding(tokenizer_file, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHED_CHUNKS", 40)
    codec = BPECodec(Path(tokenizer_file).read_text())
    reference = Tokenizer.from_file(tokenizer_file)
    rng = random.Random(3)
    for text in [
        made.make_prose(rng, 25) + " " + "long" * 20 for _ in range(12)
    ] * 2 + [""]:
        expected = reference.encode(text, add_special_tokens=False).ids
        assert codec.encode(pa.array([text])).to_pylist() == [expected]


def test_cache_eviction_retains_frequent_words(tokenizer_file, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHED_CHUNKS", 40)
    codec = BPECodec(Path(tokenizer_file).read_text())
    codec.encode(pa.array([" often" * 50]))
    codec.encode(pa.array([" ".join(map("".join, product("abcde", repeat=3)))]))
    with mock.patch.object(
        codec, "_encode_chunks", wraps=codec._encode_chunks
    ) as encode_spy:
        codec.encode(pa.array([" often new"]))
    assert encode_spy.call_args.args[0].to_pylist() == [" new"]


def test_capitalized_words_before_punctuation_or_digits_use_vectorized_path(
    tokenizer_file,
):
    codec = BPECodec(Path(tokenizer_file).read_text())
    reference = Tokenizer.from_file(tokenizer_file)
    symbols = punctuation + digits
    with mock.patch.object(
        codec._cutter, "_words_of", wraps=codec._cutter._words_of
    ) as slow_path:
        codec.encode(
            pa.array(
                [f" Éword{symbol} on" for symbol in symbols if symbol not in "<|>"]
            )
        )
    assert not [call for call in slow_path.call_args_list if "word" in call.args[0]]

    texts = [
        f"Éa{a}{b} it{a}\n{b}{a}s{a}{a}"
        for a, b in product(symbols, [*TEXT_FRAGMENTS, "\u0338"])
    ]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_dataframe_encode_and_decode_match_reference(spark, tokenizer_file):
    rng = random.Random(8)
    reference = Tokenizer.from_file(tokenizer_file)
    texts = [
        made.make_prose(rng, 9, language) for language in made.SYLLABLES
    ] + made.EDGE_CASE_TEXTS * 2
    texts += [
        "a" * 50_000,
        "".join(made.words(rng, 8000)),
        made.make_prose(rng, 20_000),
    ]
    docs = made.with_conflicting_columns(made.documents(spark, texts))
    decoded = decode_tokens(encode_texts(docs, tokenizer_file), tokenizer_file)

    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    actual = made.collect_by_id(decoded, "token_ids", "decoded")
    assert actual == dict(
        enumerate(zip(expected_ids, reference.decode_batch(expected_ids, False)))
    )
    assert decoded.columns == [*docs.columns, "token_ids", "decoded"]
    if reference.decoder:
        assert [actual[n][1] for n in range(len(texts))] == [
            text or "" for text in texts
        ]


def test_skips_invalid_token_ids_and_handles_empty_input(spark, tokenizer_file):
    token_ids = [None, [], [None, -5, 10**6, 64, 158]]
    df = table(spark, enumerate(token_ids), "doc_id bigint, token_ids array<bigint>")
    expected = {0: "", 1: "", 2: Tokenizer.from_file(tokenizer_file).decode([64, 158])}
    assert made.collect_by_id(decode_tokens(df, tokenizer_file), "decoded") == expected
    assert encode_texts(made.documents(spark, []), tokenizer_file).isEmpty()


def test_rejects_unsupported_model_settings(tokenizer_file):
    config = json.loads(Path(tokenizer_file).read_text())
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BPECodec(json.dumps(config))


def test_rejects_tokenizer_that_merges_across_spaces(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    with pytest.raises(ValueError, match="no rule for words"):
        BPECodec(tokenizer.to_str())
