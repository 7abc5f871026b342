"""A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all
from tokenizers import Tokenizer

from meterflow.llm.arrays import pack_blobs
from meterflow.llm.frames import literal_pattern

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"

# The Unicode White_Space characters.
_SPACE = r"\x20\t-\r\x85\xA0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Code points from U+0100 through the planes that contain letters, excluding surrogates.
_SCRIPT_RANGES = range(0x100, 0xD800), range(0xE000, 0x40000)
_RANGES_PER_CLASS = 6
# Bytes that map to their own code point in token strings. The rest map to U+0100 and up.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
_BYTE_TO_CODEPOINT = {
    byte: 0x100 + offset
    for offset, byte in enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES))
}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with each task, and the metadata Spark needs to use it.

    Attributes:
        definition: The contents of the tokenizer JSON file.
        word_pattern: A Java regex that reproduces the pre-tokenizer's word boundaries. BPE merges
            never cross a boundary, so each word can be encoded independently.
        id_type: The narrowest NumPy dtype that fits every token id, used when shuffling ids.
    """

    definition: str
    word_pattern: str
    id_type: np.dtype

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file on the submitting machine, by default from ``$TOKENIZER_DIR``."""
        file = Path(path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE))
        definition = file.read_text(encoding="utf-8")
        config = json.loads(definition)
        _require_plain_byte_level(config)
        tokenizer = Tokenizer.from_str(definition)
        special_tokens = [token["content"] for token in config["added_tokens"]]
        id_type = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        return cls(definition, _word_pattern(tokenizer, special_tokens), id_type)

    def words(self, text: Column) -> Column:
        """Split text into words, keeping whitespace so that they concatenate to the original."""
        return regexp_extract_all(text, lit(self.word_pattern), 0)

    def tokenizer(self) -> Tokenizer:
        """Build the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_words(self, tokenizer: Tokenizer, words: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each word, packed as ``id_type``."""
        tokenize = tokenizer.model.tokenize
        special_ids = {
            tok.content: [i] for i, tok in tokenizer.get_added_tokens_decoder().items()
        }
        ids, lengths = [], []
        for word in words.to_numpy(zero_copy_only=False):
            byte_level_word = (
                word.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            )
            token_ids = special_ids.get(word) or [
                token.id for token in tokenize(byte_level_word)
            ]
            ids += token_ids
            lengths.append(len(token_ids))
        return pack_blobs(np.array(ids, self.id_type), lengths)

    def pieces(self) -> pa.Table:
        """Return a table mapping each token ``id`` to its raw bytes (``piece``)."""
        char_to_byte = {
            chr(_BYTE_TO_CODEPOINT.get(byte, byte)): byte for byte in range(256)
        }
        vocab = self.tokenizer().get_vocab()
        pieces = [
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token in vocab
        ]
        return pa.table({"id": pa.array(vocab.values(), pa.int32()), "piece": pieces})


def _require_plain_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = ("lstrip", "rstrip", "single_word")
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(token[option] for token in config["added_tokens"] for option in options)
    ):
        raise ValueError(
            "only byte-level vocabularies that keep the text as it is are supported"
        )


def _word_pattern(tokenizer: Tokenizer, special_tokens: list[str]) -> str:
    """Build the byte-level pre-tokenizer regex, treating special tokens as word boundaries."""
    letter, digit = _newer_unicode_classes(tokenizer)
    letter = rf"a-z\p{{L}}{letter}"
    digit = rf"\p{{N}}{digit}"
    special = (
        "|".join(map(literal_pattern, sorted(special_tokens, key=len, reverse=True)))
        or "(?!)"
    )
    return "|".join(
        [
            special,
            rf" ?[{letter}]++",
            "'(?:s|t|re|ve|m|ll|d)",
            rf" ?[{digit}]++",
            rf" ?(?:(?!{special})[^{_SPACE}{letter}{digit}])++",
            rf"[{_SPACE}]+(?=[{_SPACE}]|{special}|\z)",
            rf"[{_SPACE}]",
        ]
    )


def _newer_unicode_classes(tokenizer: Tokenizer) -> tuple[str, str]:
    """Build regex classes for letters and digits the tokenizer recognizes but the JVM may not."""
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    ranges = {"a": [], "0": []}
    for code_points in _SCRIPT_RANGES:
        characters = "".join(map(chr, code_points))
        for _, (start, end) in pre_tokenize(characters):
            for probe_char, matches in ranges.items():
                if len(pre_tokenize(probe_char + characters[start])) == 1:
                    matches.append((characters[start], characters[end - 1]))
    letters, digits = (
        rf"[\p{{Cn}}&&[{_format_char_ranges(matches)}]]" for matches in ranges.values()
    )
    return letters, digits


def _format_char_ranges(ranges: Sequence[tuple[str, str]]) -> str:
    """Format sorted ranges for a regex class, nesting long lists to avoid Java's linear scan."""
    if len(ranges) <= _RANGES_PER_CLASS:
        return "".join("-".join(map(literal_pattern, bounds)) for bounds in ranges)
    return "".join(
        f"[{_format_char_ranges([(group[0][0], group[-1][1])])}&&[{_format_char_ranges(group)}]]"
        for group in batched(ranges, -(-len(ranges) // _RANGES_PER_CLASS))
    )
