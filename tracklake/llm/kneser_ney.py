"""Character-level interpolated Kneser-Ney language models, stored in sorted arrays of hashes.

An n-gram is packed into an unsigned 64-bit integer with its last character in the lowest bits, so
a right shift gives its context and a bit mask gives its suffix.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tracklake.llm.arrays import splitmix64, lengths_to_offsets
from tracklake.llm.documents import ASCII_WHITESPACE

ORDER = 4
_BITS_PER_SYMBOL = 16
_WINDOW = 2 << 20
# Terminates a text and resets the context for the next one.
_BOUNDARY_PADDING = " " * (ORDER - 1)


def _encode_symbols(text: str) -> np.ndarray:
    """Encode characters as 16-bit symbols, mapping ASCII digits to 0 and whitespace to a space."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).copy()
    is_supplementary = code_points > 0xFFFF
    # Map the rare supplementary planes into the surrogate range, which no character uses.
    code_points[is_supplementary] = 0xD800 + code_points[is_supplementary] % 0x800
    lookup = np.arange(1 << _BITS_PER_SYMBOL, dtype=np.uint64)
    lookup[list(b"0123456789")], lookup[list(ASCII_WHITESPACE.encode())] = ord(
        "0"
    ), ord(" ")
    return lookup[code_points]


def ngram_windows(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the character n-grams of the lower-cased texts in windows, with each text's offsets."""
    padded_texts = [text.lower() + _BOUNDARY_PADDING for text in texts]
    offsets = lengths_to_offsets([len(text) for text in padded_texts])
    joined = _BOUNDARY_PADDING + "".join(padded_texts)
    for start in range(0, offsets[-1], _WINDOW):
        symbols = _encode_symbols(joined[start : start + _WINDOW + ORDER - 1])
        grams = symbols[: 1 - ORDER].copy()
        for position in range(1, ORDER):
            grams <<= _BITS_PER_SYMBOL
            grams |= symbols[position : position + len(grams)]
        yield grams, np.clip(offsets - start, 0, len(grams))


def _suffixes(grams: np.ndarray, length: int) -> np.ndarray:
    return grams & np.uint64((1 << _BITS_PER_SYMBOL * length) - 1)


def suffix_sql(gram: str, length: int) -> str:
    return f"{gram} & {(1 << _BITS_PER_SYMBOL * length) - 1}"


def context_sql(gram: str) -> str:
    return f"shiftrightunsigned({gram}, {_BITS_PER_SYMBOL})"


class HashArray(NamedTuple):
    """A lookup table of values sorted by key hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        hashes = splitmix64(keys)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class NgramLevel(NamedTuple):
    """Discounted probabilities (``shares``) and context backoff weights (``spared``) of one order."""

    shares: HashArray
    spared: HashArray


Model = list[NgramLevel]


def estimate_discount(once: int, twice: int) -> float:
    """Estimate a level's discount from the number of n-grams seen exactly once and twice."""
    return once / (once + 2 * twice) if once and twice else 0.75


def build_level(
    grams: np.ndarray, counts: np.ndarray, context_totals: np.ndarray, discount: float
) -> NgramLevel:
    """Build a level from any subset of its n-grams, given the unpruned total of each one's context.

    The probability mass of omitted n-grams goes to the lower orders through the backoff weights.
    """
    contexts, first_indices, context_indices = np.unique(
        grams >> _BITS_PER_SYMBOL, return_index=True, return_inverse=True
    )
    backoff_weights = (
        1
        - np.bincount(context_indices, counts - discount)
        / context_totals[first_indices]
    )
    return NgramLevel(
        HashArray.of(grams, (counts - discount) / context_totals),
        HashArray.of(contexts, backoff_weights),
    )


def estimate_model(grams: np.ndarray, counts: np.ndarray) -> Model:
    """Estimate a model, lowest order first, from distinct full-length n-grams and their counts."""
    levels = []
    for length in range(ORDER, 0, -1):
        discount = estimate_discount(np.sum(counts == 1), np.sum(counts == 2))
        _, context_indices = np.unique(grams >> _BITS_PER_SYMBOL, return_inverse=True)
        context_totals = np.bincount(context_indices, counts)[context_indices]
        levels.insert(0, build_level(grams, counts, context_totals, discount))
        # Lower orders use continuation counts: the number of distinct preceding characters.
        grams, counts = np.unique(_suffixes(grams, length - 1), return_counts=True)
    return levels


def probabilities(models: Sequence[Model], grams: np.ndarray) -> np.ndarray:
    """Return P(last character | context) for each model and n-gram."""
    result = np.full((len(models), len(grams)), 1 / (1 << _BITS_PER_SYMBOL))
    for length, levels in enumerate(zip(*models), start=1):
        suffixes = _suffixes(grams, length)
        suffix_hashes, suffix_indices = np.unique(
            splitmix64(suffixes), return_inverse=True
        )
        context_hashes, context_indices = np.unique(
            splitmix64(suffixes >> _BITS_PER_SYMBOL), return_inverse=True
        )
        for probs, level in zip(result, levels):
            probs *= level.spared.get(context_hashes, 1)[context_indices]
            probs += level.shares.get(suffix_hashes, 0)[suffix_indices]
    return result


def cross_entropies(
    models: Sequence[Model], texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits per character for each text and model, and each text's character count."""
    bits = np.zeros((len(texts), len(models)))
    lengths = np.zeros(len(texts))
    for grams, offsets in ngram_windows(texts):
        encoded = pa.array(grams).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.intp)
        text_indices = np.flatnonzero(np.diff(offsets))
        lengths += np.diff(offsets)
        for model_index, probs in enumerate(
            probabilities(models, encoded.dictionary.to_numpy())
        ):
            bits[text_indices, model_index] -= np.add.reduceat(
                np.log2(probs)[codes], offsets[text_indices]
            )
    return bits / lengths[:, None], lengths
