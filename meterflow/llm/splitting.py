"""Vectorized byte-level pre-tokenization for a batch of texts within a task.

Produces the same word boundaries as :meth:`Vocabulary.words`. When words are only used within the
task, marking their start offsets in the batch's byte buffer is much cheaper than matching and
transferring them individually.
"""

import re
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterflow.llm.arrays import concat_blobs, lengths_to_offsets

_UNKNOWN, _LETTER, _DIGIT, _SIGN, _SPACE = range(5)
_EXAMPLES = {_LETTER: "a", _DIGIT: "0", _SIGN: "!"}
# Contraction suffixes that form a single word with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Keeps lookahead in bounds at the end of the last text.
_PADDING = bytes(3)


class WordSplitter:
    """Split valid UTF-8 into special tokens and runs of letters, digits, symbols or whitespace."""

    def __init__(self, tokenizer: Tokenizer):
        self._pre_tokenizer = tokenizer.pre_tokenizer
        special_tokens = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._special = re.compile(b"|".join(longest_first) or b"(?!)")
        self._ascii_kinds = bytes(map(self._kind_of, range(128))).ljust(256, b"\0")
        self._other_kinds = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Split each non-null text into words, preserving whitespace so the split is lossless."""
        offsets = lengths_to_offsets(pc.binary_length(texts))
        data = concat_blobs(texts, [len(texts)])[0].as_py() + _PADDING
        special_spans = [
            match.span()
            for start, end in pairwise(offsets.tolist())
            for match in self._special.finditer(data, start, end)
        ]
        is_boundary = np.zeros(len(data), bool)
        is_boundary[offsets] = is_boundary[np.array(special_spans, np.int64)] = True
        is_start = self._starts(data, is_boundary)
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        starts = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.string(), len(starts) - 1, buffers)
        return pa.ListArray.from_arrays(
            pa.array(starts.searchsorted(offsets), pa.int32()), words
        )

    def _starts(self, data: bytes, is_boundary: np.ndarray) -> np.ndarray:
        """Return a per-byte mask of word starts. No rule crosses a text or special-token boundary."""
        byte_values = np.frombuffer(data, np.uint8)
        non_ascii_idx = np.flatnonzero(byte_values >= 0x80)
        char_classes = np.frombuffer(data.translate(self._ascii_kinds), np.uint8).copy()
        char_classes[non_ascii_idx] = self._kinds_beyond_ascii(
            byte_values[non_ascii_idx].tobytes()
        )
        is_start = is_boundary.copy()
        is_start[1:] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before a word; if it is a space, join it to the word.
        is_last_space = (char_classes[:-1] == _SPACE) & is_start[1:] & ~is_boundary[1:]
        is_start[1:] &= ~(is_last_space & (byte_values[:-1] == ord(" ")))
        is_start[:-1] |= is_last_space
        continuation_idx = non_ascii_idx[byte_values[non_ascii_idx] < 0xC0]
        while len(mid_char_starts := continuation_idx[is_start[continuation_idx]]):
            is_start[mid_char_starts], is_start[mid_char_starts - 1] = False, True

        suffix_starts = np.flatnonzero(is_start & (byte_values == ord("'"))) + 1
        for suffix in _CONTRACTIONS:
            positions = suffix_starts[:, None] + np.arange(len(suffix))
            match_starts = suffix_starts[
                (
                    (byte_values[positions] == list(suffix)) & ~is_boundary[positions]
                ).all(axis=1)
            ]
            is_start[match_starts], is_start[match_starts + len(suffix)] = False, True
        return is_start

    def _kinds_beyond_ascii(self, utf8_bytes: bytes) -> np.ndarray:
        """Return the character class of each byte, caching tokenizer lookups per code point."""
        code_points = np.frombuffer(utf8_bytes.decode().encode("utf-32-le"), "<u4")
        for code_point in np.unique(
            code_points[self._other_kinds[code_points] == _UNKNOWN]
        ).tolist():
            self._other_kinds[code_point] = self._kind_of(code_point)
        return np.repeat(
            self._other_kinds[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )

    def _kind_of(self, code_point: int) -> int:
        for char_class, example in _EXAMPLES.items():
            if (
                len(self._pre_tokenizer.pre_tokenize_str(example + chr(code_point)))
                == 1
            ):
                return char_class
        return _SPACE
