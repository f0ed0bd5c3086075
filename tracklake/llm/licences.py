"""Detect licence notices with a paragraph classifier and confirm them against templates.

A multinomial logistic regression over word unigrams and bigrams assigns each paragraph to a licence
family or to ``unknown``. The families are trained on augmented templates, and ``unknown`` on
paragraphs sampled from the corpus and on notices for fictitious licences.
"""

import random
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, length, split, xxhash64

from tracklake.llm import licence_templates
from tracklake.llm.arrays import (
    flat_bytes,
    lengths_to_offsets,
    sorted_distinct,
    make_text_udf,
    to_binary,
)
from tracklake.llm.calibration import Sigmoid
from tracklake.llm.documents import TEXT_OR_EMPTY

UNKNOWN = "unknown"

# A line break ends a paragraph after a full sentence or before a blank line; others are soft wraps.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))"
# Byte lookup table that lowercases ASCII letters and maps non-alphanumeric ASCII to spaces.
_NORMALISATION_TABLE = np.frombuffer(
    bytes(n if n > 127 or chr(n).isalnum() else 32 for n in range(256)).lower(),
    np.uint8,
)
_NOTICE_FIELDS = {
    "start": pa.int64(),
    "end": pa.int64(),
    "family": pa.string(),
    "probability": pa.float64(),
    "similarity": pa.float64(),
    "confirmed": pa.bool_(),
}
_NOTICES_TYPE = (
    "array<struct<start bigint, end bigint, family string, probability double, "
    "similarity double, confirmed boolean>>"
)


def _split_words(paragraphs: Sequence[str]) -> pa.Array:
    data, offsets = flat_bytes(pa.array(paragraphs, pa.string()))
    return pc.ascii_split_whitespace(
        to_binary(_NORMALISATION_TABLE[data], offsets).view(pa.string())
    )


class NgramVectoriser:
    """Builds a vocabulary of word unigrams and bigrams and maps texts to feature indices."""

    def __init__(self, texts: Sequence[str]):
        self._words = pa.array(
            sorted(set(_split_words(texts).values.to_pylist()) - {""})
        )
        self._grams = sorted_distinct(self._grams_in(texts)[1])

    def __len__(self) -> int:
        return len(self._grams)

    def _grams_in(self, paragraphs: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the paragraph index and code of each unigram and bigram of in-vocabulary words."""
        tokens = _split_words(paragraphs)
        token_ids = pc.index_in(tokens.values, self._words).fill_null(-1).to_numpy()
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        rows = tokens.value_parent_indices().to_numpy()[is_word]
        token_ids = token_ids[is_word]
        positions = np.flatnonzero(token_ids >= 0)
        rows = rows[positions]
        unigrams = token_ids[positions].astype(np.int64)
        bigram_starts = np.flatnonzero((np.diff(positions) == 1) & (np.diff(rows) == 0))
        bigrams = (unigrams[bigram_starts] + 1) * len(self._words) + unigrams[
            bigram_starts + 1
        ]
        return np.concatenate([rows, rows[bigram_starts]]), np.concatenate(
            [unigrams, bigrams]
        )

    def of(self, paragraphs: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each paragraph's distinct feature indices as flat values and offsets."""
        rows, ngrams = self._grams_in(paragraphs)
        indices = pc.index_in(ngrams, pa.array(self._grams)).fill_null(-1).to_numpy()
        flat_indices = sorted_distinct((rows * len(self) + indices)[indices >= 0])
        return flat_indices % len(self), np.searchsorted(
            flat_indices, np.arange(len(paragraphs) + 1) * len(self)
        )

    def each(self, paragraphs: Sequence[str]) -> list[np.ndarray]:
        indices, offsets = self.of(paragraphs)
        return [indices[start:end] for start, end in zip(offsets, offsets[1:])]


class TemplateMatcher:
    """Measures how much of a family's closest template a paragraph contains.

    N-grams are IDF-weighted across families, so a generic prefix alone does not confirm a notice.
    """

    def __init__(
        self, templates: Mapping[str, Sequence[str]], features: NgramVectoriser
    ):
        term_matrices = []
        for texts in templates.values():
            term_matrices.append(np.zeros((len(texts), len(features)), np.float32))
            for row, indices in zip(term_matrices[-1], features.each(texts)):
                row[indices] = 1
        family_counts = sum(matrix.max(0) for matrix in term_matrices)
        idf = np.log((len(term_matrices) + 1) / np.maximum(family_counts, 1))
        self._weights = [
            matrix * idf / (matrix @ idf)[:, None] for matrix in term_matrices
        ]

    def similarity(self, family: int, indices: np.ndarray) -> float:
        return round(float(self._weights[family][:, indices].sum(1).max()), 4)


def _logits(
    weights: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute each paragraph's class logits. The last row of ``weights`` holds the intercepts."""
    with_intercepts = np.insert(indices, offsets[:-1], len(weights) - 1)
    return np.add.reduceat(
        weights[with_intercepts], offsets[:-1] + np.arange(len(offsets) - 1)
    )


def _licence_log_odds(logits: np.ndarray) -> np.ndarray:
    """Return the log odds of the most likely family against ``unknown``, the last class."""
    return logits[:, :-1].max(1) - logits[:, -1]


@dataclass(frozen=True)
class LicenceClassifier:
    """The model returned by :func:`train`. Its size depends only on the templates."""

    families: list[str]
    features: NgramVectoriser
    templates: TemplateMatcher
    weights: np.ndarray
    is_licence: Sigmoid

    def notices(
        self, texts: pa.Array, min_probability: float, min_similarity: float
    ) -> pa.Array:
        doc_paragraphs = [
            re.split(_PARAGRAPH_BREAK, text) for text in texts.to_pylist()
        ]
        paragraphs = [paragraph for parts in doc_paragraphs for paragraph in parts]
        doc_offsets = lengths_to_offsets([len(parts) for parts in doc_paragraphs])
        char_offsets = lengths_to_offsets(
            [len(paragraph) + 1 for paragraph in paragraphs]
        )
        indices, offsets = self.features.of(paragraphs)
        logits = _logits(self.weights, indices, offsets)
        licence_probs = self.is_licence(_licence_log_odds(logits))

        doc_notices = [[] for _ in doc_paragraphs]
        for hit in np.flatnonzero(licence_probs >= min_probability):
            doc_idx = np.searchsorted(doc_offsets, hit, "right") - 1
            start = char_offsets[hit] - char_offsets[doc_offsets[doc_idx]]
            scores = logits[hit, :-1]
            family = scores.argmax()
            probability = round(
                float(licence_probs[hit] / np.exp(scores - scores[family]).sum()), 4
            )
            similarity = self.templates.similarity(
                family, indices[offsets[hit] : offsets[hit + 1]]
            )
            span = start, start + len(paragraphs[hit])
            match_fields = probability, similarity, similarity >= min_similarity
            doc_notices[doc_idx].append((*span, self.families[family], *match_fields))
        return pa.array(doc_notices, pa.list_(pa.struct(_NOTICE_FIELDS)))


def _sample_background(docs: DataFrame, size: int, max_chars: int) -> list[str]:
    """Return at most ``size`` distinct paragraphs from about as many hash-sampled documents."""
    texts = docs.selectExpr(f"{TEXT_OR_EMPTY} AS text")
    sampled = texts.filter(f"pmod(xxhash64(text), {max(1, texts.count() // size)}) = 0")
    paragraphs = sampled.select(
        explode(split("text", _PARAGRAPH_BREAK)).alias("paragraph")
    )
    eligible = paragraphs.filter(length("paragraph").between(1, max_chars)).distinct()
    return [
        row.paragraph
        for row in eligible.orderBy(xxhash64("paragraph")).limit(size).collect()
    ]


def _generate_examples(
    templates: Mapping[str, Sequence[str]],
    background: Sequence[str],
    per_family: int,
    seed: int,
) -> list[tuple[str, int]]:
    """Generate (paragraph, class label) examples in random order."""
    rng = random.Random(seed)
    negatives = [*background, *licence_templates.HARD_NEGATIVES, ""]

    def augment(notice: str) -> str:
        words = notice.split()
        if len(words) > 12:
            del words[rng.randrange(len(words))]
        before = rng.choice(
            ["", "", "Copyright (c) Example Holder.", rng.choice(negatives)]
        )
        after = rng.choice(["", "", rng.choice(negatives)])
        return f"{before} {' '.join(words)}{rng.choice(licence_templates.NOTICE_SUFFIXES)}. {after}"

    unknown_notices = [
        prefix.format(name)
        for prefix in licence_templates.NOTICE_PREFIXES
        for name in ("Unlisted", "Unlisted License", "Unlisted Public License")
    ]
    classes = [*templates.values(), unknown_notices, licence_templates.HARD_NEGATIVES]
    examples = [
        (augment(notices[i % len(notices)]), min(label, len(templates)))
        for label, notices in enumerate(classes)
        for i in range(max(per_family, len(notices)))
    ]
    examples += [
        (paragraph, len(templates)) for paragraph in [*negatives, *[""] * per_family]
    ]
    rng.shuffle(examples)
    return examples


def _fit(
    spark: SparkSession, features: NgramVectoriser, examples: list[tuple[str, int]]
) -> np.ndarray:
    paragraphs, labels = zip(*examples)
    rows = [
        (SparseVector(len(features), indices, np.ones(len(indices))), float(label))
        for indices, label in zip(features.each(paragraphs), labels)
    ]
    # The sample is small, and one partition fixes the summation order for reproducible weights.
    train_df = spark.createDataFrame(rows, ["features", "label"]).coalesce(1)
    model = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    ).fit(train_df)
    weights = np.vstack(
        [model.coefficientMatrix.toArray().T, model.interceptVector.toArray()]
    )
    return weights.astype(np.float32, order="C")


def train(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    *,
    examples_per_family: int = 200,
    background_paragraphs: int = 2000,
    background_chars: int = 5000,
    seed: int = 0,
) -> LicenceClassifier:
    """Fit a classifier for the families in ``templates``, defaulting to the standard templates.

    The sample is bounded: ``examples_per_family`` notices per family, and for ``unknown`` at most
    ``background_paragraphs`` paragraphs from ``docs`` of up to ``background_chars`` code points.
    Background paragraphs that resemble a template are excluded. 20% of the sample is held out to
    calibrate the probability of ``unknown``. ``docs`` may be empty.
    """
    templates = templates or licence_templates.standard_templates()
    template_texts = [notice for notices in templates.values() for notice in notices]
    features = NgramVectoriser(
        [
            *template_texts,
            *licence_templates.NOTICE_SUFFIXES,
            *licence_templates.HARD_NEGATIVES,
        ]
    )
    matcher = TemplateMatcher(templates, features)
    sampled = _sample_background(docs, background_paragraphs, background_chars)
    background = [
        paragraph
        for paragraph, indices in zip(sampled, features.each(sampled))
        if all(
            matcher.similarity(family, indices) < 0.5
            for family in range(len(templates))
        )
    ]
    examples = _generate_examples(templates, background, examples_per_family, seed)
    holdout_size = len(examples) // 5
    weights = _fit(docs.sparkSession, features, examples[holdout_size:])

    paragraphs, labels = zip(*examples[:holdout_size])
    log_odds = _licence_log_odds(_logits(weights, *features.of(paragraphs)))
    is_positive = np.array(labels) < len(templates)
    sigmoid = Sigmoid.fit(log_odds[is_positive], log_odds[~is_positive])
    return LicenceClassifier(list(templates), features, matcher, weights, sigmoid)


def scan(
    docs: DataFrame,
    classifier: LicenceClassifier,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Classify every paragraph of each ``text`` and add a ``notices`` column, without a shuffle.

    A paragraph is a notice if its calibrated probability of naming a known family is at least
    ``min_probability``. Each notice has the paragraph's ``start`` and ``end`` in code points, the
    most likely ``family`` (the first listed, on a tie) and its ``probability``. It is ``confirmed``
    if its ``similarity`` to a template of that family is at least ``min_similarity``.

    Null and empty texts have no notices. All rows, including duplicates, keep their other columns;
    an existing ``notices`` column is replaced. Empty input gives an empty result.
    """

    def detect_notices(texts: pa.Array) -> pa.Array:
        return classifier.notices(texts, min_probability, min_similarity)

    return docs.withColumn(
        "notices", make_text_udf(lambda: detect_notices, _NOTICES_TYPE)("text")
    )
