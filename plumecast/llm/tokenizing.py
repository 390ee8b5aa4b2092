"""Batch text encoding with a `tokenizers` definition, tokenizing each distinct word only once."""

import json
import re
import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from plumecast.llm.arrays import (
    binary_array,
    byte_view,
    lengths_to_offsets,
    concat_ranges,
)

MAX_CACHED_WORDS = 500_000

# Punctuation that ends a word, excluding the characters used in special tokens.
_PUNCTUATION = set(string.punctuation) - set("<|>")
_IS_PUNCTUATION = np.array([chr(byte) in _PUNCTUATION for byte in range(0x100)])
_CACHED_WORD_BYTES = 32
# Latin letters after at most one space are one pre-token, and can go straight to the BPE model.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")
# Byte-level BPE maps non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b
    for b in range(0x100)
]


class TextEncoder:
    """Batch encoder whose ids exactly match `Tokenizer.encode(text, add_special_tokens=False)`.

    Byte-level BPE never merges across words, so texts are split into words and their ids cached.
    Other tokenizers receive whole texts. Truncation and padding are disabled.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_word = _preserves_word_boundaries(json.loads(definition))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset. Nulls are treated as empty."""
        data, offsets = byte_view(texts)
        boundaries = (
            _find_word_boundaries(data, offsets)
            if self._by_word
            else np.unique(offsets)
        )
        words = binary_array(data, boundaries).dictionary_encode()
        packed = self._packed_ids(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = np.frombuffer(b"".join(packed), np.int32)
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // ids.itemsize
        indices = words.indices.to_numpy()
        starts = lengths_to_offsets(lengths).take(indices)
        lengths = lengths.take(indices)
        return (
            ids.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths)[boundaries.searchsorted(offsets)],
        )

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        get_cached = self._known.get
        return [get_cached(word) or self._encode_word(word) for word in words]

    def _encode_word(self, word: bytes) -> bytes:
        if self._by_word and _PLAIN_WORD.fullmatch(word):
            pre_token = word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            ids = [token.id for token in self._model.tokenize(pre_token)]
        else:
            text = word.decode(errors="replace")
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = array("i", ids).tobytes()
        if len(word) <= _CACHED_WORD_BYTES and len(self._known) < MAX_CACHED_WORDS:
            self._known[word] = packed
        return packed


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the per-process encoder, so that its word cache is reused across tasks."""
    return TextEncoder(definition)


def _preserves_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or not token["content"].startswith("<")
            or set(token["content"]) & {" ", "\n", *_PUNCTUATION}
            for token in definition["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer splits regardless of wider context."""
    letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    accented = (data[:-1] == 0xC3) & (data[1:] & 0xC0 == 0x80) & (data[1:] | 32 != 0xB7)
    letter[:-1] |= accented
    letter[1:] |= accented
    visible = letter | (data > ord(" ")) & (data < 127)
    space = data == ord(" ")
    newline = data == ord("\n")
    punctuation = _IS_PUNCTUATION.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        visible[:-1] & (space | newline)[1:] | letter[:-1] & punctuation[1:]
    )
    # Whitespace before a special token is split as if the text ended there.
    continues_text = visible & (data != ord("<"))
    is_boundary[:-2] |= space[:-1] & continues_text[1:]
    is_boundary[2:-1] |= visible[:-2] & newline[1:-1] & continues_text[2:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
