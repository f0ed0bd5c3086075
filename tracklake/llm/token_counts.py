"""Count byte-pair encoding (BPE) tokens without generating token ids."""

import json
import re
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from tokenizers.pre_tokenizers import ByteLevel

from tracklake.llm.arrays import lengths_to_offsets, make_text_udf
from tracklake.llm.documents import TEXT_OR_EMPTY
from tracklake.llm.vocabulary import SLICE_BYTES, WordCache, broadcast_tokenizer


def count_merges(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to ``word``, in O(n log n).

    Symbols are stored in a linked list, and a heap orders adjacent pairs by rank, leftmost first.
    Merges leave stale pairs in the heap, which are skipped when popped.
    """
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, zip(word, word[1:])))
        if rank is not None
    ]
    heapify(heap)
    # The trailing empty sentinel never merges; at index -1 it also precedes the first symbol.
    symbols = [*word, ""]
    prev_links = list(range(-1, len(word)))
    next_links = list(range(1, len(word) + 2))
    merge_count = 0
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merge_count += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_index = prev_links[left]
        next_index = next_links[right]
        next_links[left], prev_links[next_index] = next_index, left
        if (rank := get_rank((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return merge_count


class TokenCounter:
    """Counts tokens per text using the merge ranks from a tokenizer's JSON definition."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._ranks = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(config["model"]["merges"])
        }
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, reversed(special_tokens))) or '(?!)'})"
        )
        # Splits text into words and maps each byte to a single character.
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._memo = WordCache(self._count_words, np.int32)

    def __call__(self, texts: pa.Array) -> pa.Array:
        token_counts, offsets = self._memo(texts)
        return pa.array(np.diff(lengths_to_offsets(token_counts)[offsets]))

    def _count_words(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        token_counts, byte_lengths = [], []
        for chunk in chunks:
            for index, part in enumerate(self._special.split(chunk)):
                if index % 2:
                    token_counts.append(1)
                    byte_lengths.append(len(part.encode()))
                    continue
                for word, _ in self._split(part):
                    token_counts.append(len(word) - count_merges(word, self._ranks))
                    byte_lengths.append(len(word))
        return np.array(token_counts), np.array(byte_lengths)


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each row's full ``text``, without a shuffle.

    Counts match the ``tokenizers`` library for a byte-level BPE file, with no BOS or EOS tokens
    added. A special token that appears in the text counts as one token.

    Null and empty texts have 0 bytes and 0 tokens. All rows, including duplicates, are counted and
    keep their other columns; existing columns with either output name are overwritten. Empty input
    returns an empty result.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    count_udf = make_text_udf(
        lambda: TokenCounter(tokenizer_broadcast.value), "bigint", SLICE_BYTES
    )
    n_bytes = expr(f"bigint(octet_length({TEXT_OR_EMPTY}))")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": count_udf("text")})
