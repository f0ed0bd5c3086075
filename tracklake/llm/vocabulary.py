"""Load byte-level BPE vocabularies and cache tokenizer output for each distinct word."""

import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tracklake.llm.arrays import flat_bytes, lengths_to_offsets, to_binary
from tracklake.llm.documents import ASCII_WHITESPACE

DEFAULT_FILE = "byte_bpe_50k.json"
# Slices of this size amortise the fixed per-call overhead of word lookups.
SLICE_BYTES = 8 << 20

_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_PASSAGE = 128

# Splitting off this punctuation greatly reduces the number of distinct words.
_PUNCTUATION = ".,;:!?"
_SPACE, _STOP, _LETTER = 1, 2, 3
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(ASCII_WHITESPACE.encode())] = _SPACE
_BYTE_CLASSES[list(_PUNCTUATION.encode())] = _STOP
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
# The last two UTF-8 bytes of each non-ASCII whitespace character; U+3000 is the highest.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:], "big")
    for char in map(chr, range(128, 0x3001))
    if char.isspace()
]


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Validate and broadcast a tokenizer's JSON, defaulting to the file in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        model.get("type") != "BPE",
        model.get("dropout") or model.get("ignore_merges"),
        model.get("continuing_subword_prefix") or model.get("end_of_word_suffix"),
        pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & set(ASCII_WHITESPACE + _PUNCTUATION)
            for token in config["added_tokens"]
        ),
    ]
    if any(unsupported_options):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(
        json.dumps(config | {"truncation": None, "padding": None})
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 offsets where whitespace starts or punctuation follows a letter.

    No token spans these boundaries, so each side can be tokenized independently.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = (after == _SPACE) & (before != _SPACE) | (after == _STOP) & (
        before == _LETTER
    )
    multibyte_ends = np.flatnonzero(split_mask[1:] & (data >= 128)) + 1
    suffixes = data[multibyte_ends - 2].astype(np.int64) << 8 | data[multibyte_ends - 1]
    split_mask[multibyte_ends[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]] = False
    return split_mask


class WordCache:
    """Applies ``convert`` to texts, caching the result for each distinct word in bounded memory.

    ``convert`` takes text chunks and returns two arrays in token order: each token's value, of
    type ``dtype``, and its length in bytes.
    """

    def __init__(
        self, convert: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], dtype
    ):
        self._convert = convert
        self._dtype = np.dtype(dtype)
        self._words = self._values = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token values of ``texts`` and each text's offsets into them."""
        data, offsets = flat_bytes(texts)
        split_mask = _safe_split_mask(data)
        split_mask[offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        words = to_binary(data, word_offsets).dictionary_encode()
        values, value_offsets = flat_bytes(
            self._values_of(words.dictionary).take(words.indices)
        )
        text_offsets = value_offsets[np.searchsorted(word_offsets, offsets)]
        return values.view(self._dtype), text_offsets // self._dtype.itemsize

    def _values_of(self, words: pa.Array) -> pa.Array:
        if len(self._words) > _REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._words = self._words[: _REMEMBERED_WORDS // 2]
            self._values = self._values[: _REMEMBERED_WORDS // 2]
        # This argument order builds the hash table on the smaller array.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        if len(new_words):
            self._words = pa.concat_arrays([self._words, new_words])
            self._values = pa.concat_arrays([self._values, self._converted(new_words)])
        return self._values.take(cache_indices)

    def _converted(self, words: pa.Array) -> pa.Array:
        """Convert words in chunks, concatenating them only where tokenization is unaffected."""
        data, offsets = flat_bytes(words)
        is_chunk_boundary = ~_safe_split_mask(data)[offsets]
        is_chunk_boundary[::_WORDS_PER_PASSAGE] = True
        chunks = (
            to_binary(data, offsets[is_chunk_boundary]).cast(pa.string()).to_pylist()
        )
        values, byte_lengths = self._convert(chunks)
        return to_binary(
            values.astype(self._dtype),
            np.searchsorted(lengths_to_offsets(byte_lengths), offsets),
        )
