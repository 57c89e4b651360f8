"""Count document tokens using published tokenizer vocabularies."""

import base64
import hashlib
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, lit, map_from_arrays

from linkcast.llm.texts import (
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
    segment_sums,
    text_bytes,
)

# Pre-tokenization pattern that byte-level BPE vocabularies apply before merging bytes.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Equivalent pattern that matches whitespace in blocks, so huge runs don't overflow the regex engine.
_SAFE_PATTERN = BYTE_BPE_PATTERN.replace(r"\s+(?!\S)", r"(?:\s{256}(?=\s\s))*\s+(?!\S)")
_BATCH_BYTES = 8 << 20

TokenCounter = Callable[[list[bytes]], Sequence[int]]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a ``.tiktoken``, tokenizers ``.json`` or SentencePiece ``.model`` file."""

    file_name: str
    contents: bytes = field(repr=False)

    @classmethod
    def read(cls, file_name: str, folder: str | None = None) -> "Vocabulary":
        """Read a file from ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs it."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError(
                f"pass the folder that holds {file_name}, or set TOKENIZER_DIR to it"
            )
        path = Path(folder, file_name)
        if path.suffix not in _LOADERS:
            raise ValueError(f"{file_name} must end in one of {sorted(_LOADERS)}")
        return cls(path.name, path.read_bytes())

    @property
    def version(self) -> str:
        """The file stem plus a content hash, so that a modified file is counted separately."""
        return f"{Path(self.file_name).stem}@{hashlib.sha256(self.contents).hexdigest()[:12]}"

    def counter(self) -> TokenCounter:
        """Return a function that counts tokens per text, treating special tokens as plain text."""
        return _LOADERS[Path(self.file_name).suffix](self.contents)


def count_tokens(
    docs: DataFrame, vocabularies: Sequence[Vocabulary], carry: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id, source, lang, tokenizer, n_tokens`` for each input row and vocabulary.

    Null and empty texts have 0 tokens, and long texts are not truncated. Nulls in other columns,
    duplicate rows and the columns listed in ``carry`` are preserved. Remaining columns are dropped,
    and empty input gives empty output.
    """

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counters = [vocabulary.counter() for vocabulary in vocabularies]
        for batch in batches:
            counts = np.zeros((len(batch), len(counters)), np.int64)
            for chunk_slice in slice_by_size(
                pc.binary_length(batch).to_numpy(), _BATCH_BYTES
            ):
                texts = batch[chunk_slice].to_pylist()
                counts[chunk_slice] = np.transpose(
                    [counter(texts) for counter in counters]
                )
            yield to_list_array(counts.ravel(), np.full(len(batch), len(counters)))

    versions = lit([vocabulary.version for vocabulary in vocabularies])
    counts = map_from_arrays(
        versions, arrow_udf(count_batches, "array<long>")(text_bytes())
    )
    exploded_counts = explode(counts).alias("tokenizer", "n_tokens")
    return docs.select("doc_id", "source", "lang", exploded_counts, *carry)


def _load_tiktoken(contents: bytes) -> TokenCounter:
    lines = map(bytes.split, contents.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_SAFE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return partial(
        _count_by_distinct_words, partial(_count_per_text, encoding.encode_ordinary)
    )


def _load_tokenizer_json(contents: bytes) -> TokenCounter:
    tokenizer = tokenizers.Tokenizer.from_buffer(contents)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return partial(_count_per_text, partial(tokenizer.encode, add_special_tokens=False))


def _load_sentencepiece(contents: bytes) -> TokenCounter:
    return partial(
        _count_per_text,
        sentencepiece.SentencePieceProcessor(model_proto=contents).encode,
    )


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_tokenizer_json,
    ".model": _load_sentencepiece,
}


def _count_per_text(encode: Callable[[str], Sequence], texts: list[bytes]) -> list[int]:
    return [len(encode(text.decode(errors="replace"))) for text in texts]


def _count_by_distinct_words(counter: TokenCounter, texts: list[bytes]) -> np.ndarray:
    """Count tokens per text, encoding each distinct word only once.

    With :data:`BYTE_BPE_PATTERN`, no token spans a visible character and the space after it, so
    splitting a text there does not change its token count.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = lengths_to_offsets([len(text) for text in texts])
    splits = np.zeros(len(data) + 1, bool)
    splits[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
    )
    splits[bounds] = True
    splits = np.flatnonzero(splits)
    buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(splits) - 1, buffers
    ).dictionary_encode()
    counts = np.array(
        counter(words.dictionary.to_numpy(zero_copy_only=False)), np.int64
    )
    return segment_sums(
        counts[words.indices.to_numpy()], np.diff(np.searchsorted(splits, bounds))
    )
