"""Encode batches of texts to token ids using a ``tokenizers`` vocabulary."""

import json
import re
from array import array
from collections.abc import Iterable
from string import punctuation

import numpy as np
import pyarrow as pa
import tokenizers

from linkcast.llm.texts import lengths_to_offsets

# Pre-tokenization pattern for vocabularies with end-of-word markers. Whitespace is dropped, and no
# token spans a letter and the punctuation after it.
WORD_END_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
_WORDWISE_PIPELINE = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Special tokens matching this pattern contain no internal split points.
_SPECIAL_TOKEN_PATTERN = re.compile(r"<\|[a-z]+\|>")
_IS_PUNCTUATION = np.array(
    [chr(byte) in set(punctuation) - set("'|") for byte in range(256)]
)
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_FIRST_ACCENT_BYTE = 0xCC
_LATIN_LETTERS = [letter for letter in map(chr, range(256)) if letter.isalpha()]
_PLAIN_WORD_PATTERN = re.compile(f" ?([{''.join(_LATIN_LETTERS)}]+)")


class Encoder:
    """Encodes texts like ``tokenizers`` does, without adding special tokens, truncating or padding.

    If the vocabulary is known to tokenize each word independently, encodings are cached per word,
    which is many times faster and produces the same ids.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._known: dict[bytes, bytes] = {}
        self.wordwise = _is_wordwise(json.loads(tokenizer_json))
        self._spellings = {
            ord(c): self._prepared(c) for c in _LATIN_LETTERS if self.wordwise
        }

    def id_count(self) -> int:
        """Return the highest token id plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self.wordwise:
            words, text_offsets = _split_into_words(texts)
            word_dict = words.dictionary_encode()
            word_encodings = self._recall(
                word_dict.dictionary.to_numpy(zero_copy_only=False)
            )
            encoded = pa.array(word_encodings, pa.large_binary()).take(
                word_dict.indices
            )
        else:
            encoded = pa.array(list(map(self._encode, texts)), pa.large_binary())
            text_offsets = np.arange(len(texts) + 1)
        _, offsets, data = encoded.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(encoded) + 1)[text_offsets] // 4
        return np.frombuffer(data or b"", np.uint32, bounds[-1]), np.diff(bounds)

    def _recall(self, words: Iterable[bytes]) -> list[bytes]:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        get_cached = self._known.get
        return [get_cached(word) or self._learn(word) for word in words]

    def _learn(self, word: bytes) -> bytes:
        """Encode a word and cache the result unless the word is too long.

        Words of only Latin letters are passed directly to the model, which avoids most of the cost.
        """
        if match := _PLAIN_WORD_PATTERN.fullmatch(word.decode(errors="replace")):
            tokens = self._merge(match[1].translate(self._spellings))
            ids = array("I", [token.id for token in tokens]).tobytes()
        else:
            ids = self._encode(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._known[word] = ids
        return ids

    def _encode(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()

    def _prepared(self, letter: str) -> str:
        """Return a letter after normalization and pre-tokenization, as the model receives it."""
        if self._tokenizer.normalizer is not None:
            letter = self._tokenizer.normalizer.normalize_str(letter)
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]


def _is_wordwise(config: dict) -> bool:
    steps = [
        step
        for stage, steps_key in (
            ("normalizer", "normalizers"),
            ("pre_tokenizer", "pretokenizers"),
        )
        for step in (config[stage] or {}).get(steps_key, [])
    ]
    added_tokens = (token["content"] for token in config["added_tokens"])
    return steps == _WORDWISE_PIPELINE and all(
        map(_SPECIAL_TOKEN_PATTERN.fullmatch, added_tokens)
    )


def _split_into_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts before spaces and before punctuation that follows a Latin letter.

    Newlines become spaces and initial capitals are lowercased, matching the vocabulary's
    normalizer. Returns the words and their offsets: the index of each text's first word, followed
    by the total word count.
    """
    data = np.frombuffer(b"".join(texts).replace(b"\n", b" "), np.uint8).copy()
    bounds = lengths_to_offsets([len(text) for text in texts])
    previous, current = data[:-1], data[1:]
    is_initial_capital = (previous == ord(" ")) & (current - np.uint8(ord("A")) < 26)
    # Some accents compose only with lowercase letters, so skip capitals that may precede one.
    is_initial_capital[:-1] &= current[1:] < _FIRST_ACCENT_BYTE
    current[is_initial_capital] += ord("a") - ord("A")
    previous_lower = previous | np.uint8(0x20)
    after_letter = previous_lower - np.uint8(ord("a")) < 26
    # UTF-8 encodes the letters U+00E0 to U+00F6 as 0xC3 followed by 0xA0 to 0xB6.
    after_letter[1:] |= (previous[:-1] == 0xC3) & (
        previous_lower[1:] - np.uint8(0xA0) <= 0x16
    )
    splits = np.zeros(len(data) + 1, bool)
    splits[1:-1] = (current == ord(" ")) | after_letter & _IS_PUNCTUATION[current]
    splits[bounds] = True
    splits = np.flatnonzero(splits)
    buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(splits) - 1, buffers)
    return words, np.searchsorted(splits, bounds)
