"""Pre-tokenize texts into the words within which a byte-level tokenizer applies its merges.

Words come from the tokenizer's own normalizer and pre-tokenizer, so Unicode is handled exactly as
it was when the vocabulary was trained. Those steps are slow, so texts are first split into *chunks*
that no word spans, and only distinct chunks need to be pre-tokenized.

A *plain* chunk is a run of common letters with an optional leading space. If the tokenizer uses
only known steps, such a chunk is always a single word and is encoded on a vectorized fast path.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spanwise.llm.arrays import to_code_points, lengths_to_offsets

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(0x100)).difference(_VISIBLE_BYTES)))
}
_BYTE_TO_CODE_POINT = np.array(
    [ord(char) for char in sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)], np.uint32
)
# Each added token is represented by one placeholder character, numbered from this code point.
FIRST_PLACEHOLDER_CODE_POINT = 0x200

# Common letters: ASCII, Western European, Greek and Russian.
_NON_ASCII_LETTERS = (
    "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿœ"
    + "αβγδεζηθικλμνξοπρςστυφχψω"
    + "абвгдеёжзийклмнопрстуфхцчшщъыьэюя"
)
LETTERS = (
    ascii_letters + _NON_ASCII_LETTERS + _NON_ASCII_LETTERS.replace("ß", "").upper()
)
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = rf"\A ?[{LETTERS}]+\z"

# Steps that never split a run of common letters and change at most its case.
_KNOWN_NORMALIZERS = [{"type": "Lowercase"}, {"type": "NFC"}]
_COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_KNOWN_SPLIT_STEP = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

_BYTES = np.arange(0x100)
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(_BYTES, [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def _build_letter_suffix_table() -> np.ndarray:
    """Build a lookup table of whether a two-byte suffix ends in a common letter."""
    table = np.zeros((0x100, 0x100), bool)
    for *lead_bytes, last_byte in map(str.encode, LETTERS):
        table[lead_bytes or _BYTES, last_byte] = True
    return table


_IS_LETTER_SUFFIX = _build_letter_suffix_table()


class PreTokenizer:
    """Apply the steps that precede BPE merges, as defined by a tokenizer file's ``config``."""

    def __init__(self, config: dict) -> None:
        empty_model = config["model"] | {"vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": empty_model, "added_tokens": []})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._stand_ins = {
            token: chr(FIRST_PLACEHOLDER_CODE_POINT + i)
            for i, token in enumerate(added_tokens)
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.is_familiar = _supports_fast_path(config)
        # Exclude characters that occur in added tokens, since splitting there could break a token.
        delimiters = set(punctuation + digits).difference(*added_tokens)
        self._is_mark = np.isin(_BYTES, list(map(ord, delimiters)))

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the chunks of all texts and the index of each text's first chunk.

        Texts are split before each space that is not followed by whitespace. On the fast path they
        are also split between a letter and punctuation or a digit, and around an isolated newline.
        """
        encoded = texts.cast(pa.binary()).to_pylist()
        data = b"".join(encoded)
        offsets = lengths_to_offsets(list(map(len, encoded)))
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(byte_values[:-1] == ord(" "))
        is_boundary[spaces] = ~_MAY_START_SPACE[byte_values[spaces + 1]]
        is_boundary[offsets] = True
        if self.is_familiar:
            is_boundary[_find_punctuation_splits(byte_values, self._is_mark)] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
        )
        return chunks, np.searchsorted(boundaries, offsets)

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Return the words of each chunk, with every byte mapped to its vocabulary code point."""
        is_plain = pc.and_(
            pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN), self.is_familiar
        )
        slow_path_words = list(
            map(self._words_of, chunks.filter(pc.invert(is_plain)).to_pylist())
        )
        code_points, offsets = to_code_points(
            [word for chunk_words in slow_path_words for word in chunk_words]
        )
        words = _to_nested_list_array(
            code_points, offsets, list(map(len, slow_path_words))
        )
        if len(slow_path_words) == len(chunks):
            return words
        words = pa.concat_arrays([words, self._plain_words(chunks.filter(is_plain))])
        return words.take(pc.subtract(pc.rank(is_plain, tiebreaker="first"), 1))

    def _plain_words(self, chunks: pa.Array) -> pa.ListArray:
        # Probe the tokenizer to see how it handles a leading space and uppercase letters.
        (probe,) = self._words_of(" A")
        words = pc.utf8_lower(chunks) if probe.endswith("a") else chunks
        words = pc.ascii_ltrim(words, " ") if len(probe) == 1 else words
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        byte_values = np.frombuffer(words.buffers()[-1], np.uint8, offsets[-1])
        return _to_nested_list_array(
            _BYTE_TO_CODE_POINT[byte_values], offsets, np.ones(len(words), int)
        )

    def _words_of(self, chunk: str) -> list[str]:
        words = []
        for part in self._added.split(chunk):
            if part in self._stand_ins:
                words.append(self._stand_ins[part])
            else:
                words += [word for word, _ in self._split(self._normalize(part))]
        return words


def get_stage_steps(config: dict, stage: str) -> list[dict]:
    """Return the zero or more steps of the ``normalizer`` or ``pre_tokenizer`` stage."""
    step = config[stage]
    return step.get(stage.replace("_", "") + "s", [step]) if step else []


def _find_punctuation_splits(
    byte_values: np.ndarray, delimiter_table: np.ndarray
) -> np.ndarray:
    """Return split offsets between a letter and a delimiter, and around each isolated newline."""
    interior = byte_values[2:-1]
    candidates = np.flatnonzero(delimiter_table[interior] | (interior == ord("\n"))) + 2
    is_delimiter = delimiter_table[byte_values[candidates]]
    prev_bytes = byte_values[candidates - 1]
    after_letter = _IS_LETTER_SUFFIX[byte_values[candidates - 2], prev_bytes]
    is_isolated = (after_letter | delimiter_table[prev_bytes]) & ~_MAY_START_SPACE[
        byte_values[candidates + 1]
    ]
    newlines = candidates[~is_delimiter & is_isolated]
    return np.concatenate(
        [candidates[is_delimiter & after_letter], newlines, newlines + 1]
    )


def _to_nested_list_array(
    code_points: np.ndarray, offsets: np.ndarray, counts: Sequence[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts), pa.ListArray.from_arrays(offsets, code_points)
    )


def _supports_fast_path(config: dict) -> bool:
    split_steps = get_stage_steps(config, "pre_tokenizer")[:-1]
    # A newline normalized to a space attaches to the next word, unless a split step removes it.
    normalizers = (
        [*_KNOWN_NORMALIZERS, _COLLAPSE_WHITESPACE_NORMALIZER]
        if split_steps
        else _KNOWN_NORMALIZERS
    )
    prose_pattern = re.compile(rf"[{_PUNCTUATION}\n]|\A[{LETTERS}]*\Z")
    return (
        all(step in normalizers for step in get_stage_steps(config, "normalizer"))
        and all(step == _KNOWN_SPLIT_STEP for step in split_steps)
        and not any(
            prose_pattern.search(token["content"]) for token in config["added_tokens"]
        )
    )
