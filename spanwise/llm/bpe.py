"""Encode and decode texts with a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

``bpe_words`` pre-tokenizes texts into chunks and then words, and the segment trees in ``merges``
convert the words to tokens. Each distinct chunk is encoded only once.
"""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from spanwise.functions.columns import col
from spanwise.llm.arrays import lengths_to_offsets
from spanwise.llm.bpe_words import (
    CHAR_TO_BYTE,
    FIRST_PLACEHOLDER_CODE_POINT,
    PreTokenizer,
    get_stage_steps,
)
from spanwise.llm.frames import text_or_empty
from spanwise.llm.merges import MergeTable
from spanwise.llm.tasks import Columns, add_computed_columns

MAX_DEFINITION_BYTES = 1 << 26

_SLICE_SIZE = 1 << 22
_CACHED_CHUNKS = 200_000
_MAX_CACHED_CHUNK_LENGTH = 32
# Per-slice decay factor for usage counts, so the cache adapts when the input language changes.
_CACHE_DECAY = 0.95


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Add ``ids_col`` with the token ids of each text, without truncation, padding or added
    special tokens. A special token that appears in the text is encoded as its own id.

    Pairs with equal rank are merged leftmost first. Null texts are treated as empty and produce no
    tokens. Long texts use about 16 bytes of memory per character. Duplicate rows get identical
    results, and empty input gives empty output. An existing ``ids_col`` is overwritten. The
    tokenizer file only needs to be readable on the driver.
    """
    definition = _broadcast_tokenizer(docs, tokenizer_file)

    def encode(texts: pa.Array) -> Columns:
        return [_get_codec(definition.value).encode(texts)]

    return add_computed_columns(
        docs, text_or_empty(text_col), encode, "ids array<int>", _SLICE_SIZE, [ids_col]
    )


def decode_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    ids_col: str = "token_ids",
    decoded_col: str = "decoded",
) -> DataFrame:
    """Add ``decoded_col`` with the decoded text of each id list, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are
    skipped, and a null list decodes to an empty string. An existing ``decoded_col`` is overwritten.
    """
    definition = _broadcast_tokenizer(docs, tokenizer_file)

    def decode(ids: pa.Array) -> Columns:
        return [_get_codec(definition.value).decode(ids)]

    return add_computed_columns(
        docs, col(ids_col), decode, "decoded string", names=[decoded_col]
    )


class BPECodec:
    """Encoder and decoder for one tokenizer, with a bounded LFU cache of encoded chunks."""

    def __init__(self, definition: str) -> None:
        settings = json.loads(definition)
        model = settings["model"]
        added_tokens = settings["added_tokens"]
        _validate_tokenizer_settings(settings)
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._merges = MergeTable(merges)
        self._cutter = PreTokenizer(settings)
        self._inner_symbol, self._last_symbol = (
            _build_symbol_table(
                vocabulary, symbol_suffix, [token["id"] for token in added_tokens]
            )
            for symbol_suffix in ("", suffix)
        )

        self._decodes_bytes = settings["decoder"] is not None
        id_to_token = {i: t for t, i in vocabulary.items()} | {
            t["id"]: t["content"] for t in added_tokens
        }
        to_bytes = _token_to_bytes if self._decodes_bytes else str.encode
        self._spellings = pa.array(
            [
                to_bytes(id_to_token[i]) if i in id_to_token else None
                for i in range(max(id_to_token) + 2)
            ],
            pa.binary(),
        )
        self._cache = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )
        self._uses = np.zeros(0)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        chunks, text_offsets = self._cutter.chunks(texts)
        cached_chunks, cached_ids = self._cache
        # Dictionary indices follow first appearance, so cached chunks keep their indices.
        dict_encoded = pa.concat_arrays([cached_chunks, chunks]).dictionary_encode()
        distinct_chunks = dict_encoded.dictionary
        chunk_indices = dict_encoded.indices[len(cached_chunks) :].to_numpy()
        ids = pa.concat_arrays(
            [cached_ids, self._encode_chunks(distinct_chunks[len(cached_chunks) :])]
        )
        self._remember(distinct_chunks, ids, chunk_indices)

        ids_by_chunk = ids.take(chunk_indices)
        return pa.ListArray.from_arrays(
            ids_by_chunk.offsets.take(text_offsets), ids_by_chunk.values
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if not self._decodes_bytes:
            return pc.binary_join(token_lists, b" ").cast(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _remember(
        self, chunks: pa.Array, ids: pa.Array, chunk_indices: np.ndarray
    ) -> None:
        """Cache the most frequent of ``chunks``, which are distinct and list cached ones first."""
        usage_counts = np.bincount(chunk_indices, minlength=len(chunks)).astype(float)
        usage_counts[: len(self._uses)] += _CACHE_DECAY * self._uses
        retained = np.flatnonzero(
            pc.binary_length(chunks).to_numpy() <= _MAX_CACHED_CHUNK_LENGTH
        )
        if len(retained) > _CACHED_CHUNKS:
            retained = np.sort(
                retained[
                    np.argpartition(-usage_counts[retained], _CACHED_CHUNKS)[
                        :_CACHED_CHUNKS
                    ]
                ]
            )
        self._cache, self._uses = (
            chunks.take(retained),
            ids.take(retained),
        ), usage_counts[retained]

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        words_by_chunk = self._cutter.words(chunks)
        code_points = words_by_chunk.values.values.to_numpy()
        offsets = words_by_chunk.values.offsets.to_numpy()
        symbols = self._inner_symbol[code_points]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._last_symbol[code_points[last_indices]]
        tokens, offsets = self._merges.merge_words(symbols, offsets)
        return pa.ListArray.from_arrays(
            offsets[words_by_chunk.offsets.to_numpy()], tokens
        )


@lru_cache(maxsize=2)
def _get_codec(definition: str) -> BPECodec:
    return BPECodec(definition)


def _broadcast_tokenizer(docs: DataFrame, tokenizer_file: str) -> Broadcast[str]:
    path = Path(tokenizer_file)
    if path.stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    definition = path.read_text("utf-8")
    _validate_tokenizer_settings(json.loads(definition))
    return docs.sparkSession.sparkContext.broadcast(definition)


def _validate_tokenizer_settings(settings: dict) -> None:
    model = settings["model"]
    steps = get_stage_steps(settings, "pre_tokenizer")
    last_step = steps[-1] if steps else {}
    if model["type"] != "BPE" or last_step.get("type") != "ByteLevel":
        raise ValueError("only byte-level BPE tokenizers are supported")
    unsupported_features = {
        "add_prefix_space": last_step["add_prefix_space"],
        "no rule for words": len(steps) == 1 and not last_step.get("use_regex", True),
        "this decoder": settings["decoder"]
        and settings["decoder"]["type"] != "ByteLevel",
        "dropout": model.get("dropout"),
        "continuing_subword_prefix": model.get("continuing_subword_prefix"),
        "ignore_merges": model.get("ignore_merges"),
        "added tokens that depend on their surroundings": any(
            " " in token["content"]
            or any(token[name] for name in ("single_word", "lstrip", "rstrip"))
            or (token["normalized"] and settings["normalizer"])
            for token in settings["added_tokens"]
        ),
    }
    if used_features := [
        name for name, is_used in unsupported_features.items() if is_used
    ]:
        raise ValueError(
            f"tokenizers with {', '.join(used_features)} are not supported"
        )


def _build_symbol_table(
    vocabulary: dict[str, int], suffix: str, added_ids: list[int]
) -> np.ndarray:
    """Build a lookup table from code point to the token id of that character plus ``suffix``."""
    table = np.array([0] * FIRST_PLACEHOLDER_CODE_POINT + added_ids, np.int32)
    table[list(map(ord, CHAR_TO_BYTE))] = [
        vocabulary[character + suffix] for character in CHAR_TO_BYTE
    ]
    return table


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(CHAR_TO_BYTE.get, token))
        if CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )
