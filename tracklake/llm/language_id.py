"""Language identification: predict the language whose character model has the lowest cross-entropy.

The models are trained on n-gram counts from all labelled documents. A 10% holdout is first used to
compare the entropy of in-language and out-of-language texts. This calibration gives each prediction
a probability and is used to reject texts that match no trained language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, col, create_map, expr, lit, try_element_at

from tracklake.llm import kneser_ney
from tracklake.llm.arrays import (
    bounded_slices,
    limit_batch_size,
    make_text_udf,
    to_struct,
)
from tracklake.llm.calibration import Sigmoid
from tracklake.operators.frames import derive, literal_rows, union_by_name, summarise
from tracklake.operators.joins import skew_safe_join
from tracklake.operators.ranking import over
from tracklake.scratch import Workspace

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

# Rejection cannot be calibrated reliably with fewer holdout texts than this.
_MIN_CALIBRATION_TEXTS = 10
# Smooth each text with this many typical-entropy characters to avoid rejecting very short texts.
_PRIOR_CHARACTERS = 32

_COUNT_COLUMNS = ("n", "n_not_held_back")
_LEVEL_KEY = ["lang", "length"]


def _log_entropy_ratio(
    entropy: np.ndarray, length: np.ndarray, typical: np.ndarray
) -> np.ndarray:
    """Return the smoothed log ratio of a text's entropy to its language's typical entropy."""
    return np.log(
        (entropy / typical * length + _PRIOR_CHARACTERS) / (length + _PRIOR_CHARACTERS)
    )


@dataclass(frozen=True)
class Calibration:
    """Per-language ``typical`` entropy and a sigmoid from log ratio to in-language probability."""

    typical: np.ndarray
    belongs: Sigmoid


@dataclass(frozen=True)
class LanguageIdentifier:
    """A picklable model, returned by :func:`train`, that can be applied to any text column."""

    languages: list[str]
    models: list[kneser_ney.Model]
    calibration: Calibration | None

    def predict(self, text: Column | str, min_fit: float = 0.5) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``rejected`` for each full text.

        ``score`` is the calibrated probability that the text is in a trained language, times the
        probability of the predicted language among them. The text is ``rejected`` if the former is
        below ``min_fit``. Ties go to the language that sorts first.

        A text that is null or has no letters is ``und``, scores 0 and is rejected. If no language
        was trained, all other texts are also ``und``, but are not rejected.
        """
        return_type = "lang_pred string, score double, rejected boolean"
        return make_text_udf(
            lambda: lambda texts: self._judge(texts, min_fit), return_type
        )(text)

    def _judge(self, texts: pa.Array, min_fit: float) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        predictions = np.full(len(texts), UNDETERMINED, object)
        fit = np.ones(len(texts))
        posterior = np.zeros(len(texts))
        if self.languages:
            entropies, lengths = kneser_ney.cross_entropies(
                self.models, texts.to_pylist()
            )
            best_idx = entropies.argmin(1)
            min_entropy = entropies.min(1)
            predictions[has_letter] = np.array(self.languages, object)[
                best_idx[has_letter]
            ]
            posterior = has_letter / np.exp2(
                (min_entropy[:, None] - entropies) * lengths[:, None]
            ).sum(1)
            if self.calibration:
                typical = self.calibration.typical[best_idx]
                fit = self.calibration.belongs(
                    _log_entropy_ratio(min_entropy, lengths, typical)
                )
        score = np.round(fit * posterior, 6)
        return to_struct(
            lang_pred=predictions, score=score, rejected=~has_letter | (fit < min_fit)
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = (
            pa.table(batch)
            .group_by(["lang", "held_back"], use_threads=False)
            .aggregate([])
        )
        for lang, is_holdout in zip(groups["lang"], groups["held_back"]):
            in_group = pc.and_(
                pc.equal(batch["lang"], lang), pc.equal(batch["held_back"], is_holdout)
            )
            texts = batch["text"].filter(in_group)
            for chunk in bounded_slices(texts):
                for ngrams, _ in kneser_ney.ngram_windows(texts[chunk].to_pylist()):
                    distinct, counts = pc.value_counts(ngrams.view(np.int64)).flatten()
                    labels = [
                        pa.repeat(value, len(counts)) for value in (lang, is_holdout)
                    ]
                    names = ["lang", "held_back", "gram", "n"]
                    yield pa.record_batch([*labels, distinct, counts], names)


def _add_continuation_counts(counts: DataFrame, workspace: Workspace) -> DataFrame:
    """Return n-grams of every ``length``, counting lower orders by distinct preceding character."""
    levels = [derive(counts, length=str(kneser_ney.ORDER))]
    continuation_aggs = {name: f"count_if({name} > 0)" for name in _COUNT_COLUMNS}
    for length in range(kneser_ney.ORDER - 1, 0, -1):
        suffixes = derive(
            levels[-1], gram=kneser_ney.suffix_sql("gram", length), length=str(length)
        )
        levels.append(
            workspace.store(
                summarise(suffixes, [*_LEVEL_KEY, "gram"], **continuation_aggs)
            )
        )
    return union_by_name(levels)


def _allocate_quotas(level_stats: list[Row], max_ngrams: int) -> Iterator[dict]:
    """Split each length's ``max_ngrams`` evenly by language; unused quota goes to larger ones."""
    for length in range(1, kneser_ney.ORDER + 1):
        by_size = sorted(
            (stats.grams, stats.lang) for stats in level_stats if stats.length == length
        )
        remaining = max_ngrams
        for i, (ngram_count, lang) in enumerate(by_size):
            quota = min(ngram_count, remaining // (len(by_size) - i))
            remaining -= quota
            yield {"lang": lang, "length": length, "quota": quota}


def _select_most_frequent(counts: DataFrame, quotas: DataFrame) -> DataFrame:
    """Select at most ``quota`` n-grams per language and length, in whole frequency bands.

    Bands are subdivided by hash so that a subset of equally frequent n-grams can be selected.
    """
    banded = derive(counts, band="int(log2(n)) * 64 + pmod(hash(gram), 64)")
    band_sizes = summarise(banded, [*_LEVEL_KEY, "band"], grams="count(*)").join(
        broadcast(quotas), _LEVEL_KEY
    )
    cumulative = derive(
        band_sizes, total=f"sum(grams) {over(_LEVEL_KEY, ['band DESC'])}"
    )
    cutoffs = summarise(
        cumulative.where("total <= quota"), _LEVEL_KEY, floor="min(band)"
    )
    return (
        banded.join(broadcast(cutoffs), _LEVEL_KEY)
        .where("band >= floor")
        .select(*counts.columns)
    )


def _collect_statistics(
    levels: DataFrame, max_ngrams: int
) -> tuple[pa.Table, list[Row]]:
    """Collect the top n-grams, with context totals and level statistics computed before pruning."""
    count_of_counts = {
        f"{name}_is_{n}": f"count_if({name} = {n})"
        for name in _COUNT_COLUMNS
        for n in (1, 2)
    }
    level_stats = sorted(
        summarise(levels, _LEVEL_KEY, grams="count(*)", **count_of_counts).collect()
    )
    quotas = literal_rows(
        levels.sparkSession,
        _allocate_quotas(level_stats, max_ngrams),
        "lang string, length int, quota bigint",
    )
    with_context = derive(levels, context=kneser_ney.context_sql("gram"))
    context_key = [*_LEVEL_KEY, "context"]
    totals = summarise(
        with_context,
        context_key,
        **{f"{name}_total": f"sum({name})" for name in _COUNT_COLUMNS},
    )
    top_ngrams = skew_safe_join(
        _select_most_frequent(with_context, quotas), totals, context_key, "inner"
    )
    return top_ngrams.drop("context").toArrow(), level_stats


def _estimate_models(
    top_ngrams: pa.Table, level_stats: list[Row], count_col: str
) -> dict[str, kneser_ney.Model]:
    models = {}
    for lang, lang_stats in groupby(level_stats, attrgetter("lang")):
        lang_ngrams = top_ngrams.filter(
            (pc.field("lang") == lang) & (pc.field(count_col) > 0)
        )
        levels = []
        for stats in lang_stats:
            if rows := lang_ngrams.filter(pc.field("length") == stats.length):
                ngrams = rows["gram"].to_numpy().view(np.uint64)
                counts = rows[count_col].to_numpy()
                totals = rows[f"{count_col}_total"].to_numpy()
                discount = kneser_ney.estimate_discount(
                    stats[f"{count_col}_is_1"], stats[f"{count_col}_is_2"]
                )
                levels.append(kneser_ney.build_level(ngrams, counts, totals, discount))
        if len(levels) == kneser_ney.ORDER:
            models[lang] = levels
    return models


def _score_calibration_sample(
    sample: DataFrame, models: dict[str, kneser_ney.Model]
) -> DataFrame:
    """Compute each text's entropy in its labelled language, plus that of two negative examples.

    The negatives simulate an unknown language: the text scored against only the other languages,
    and the reversed text.
    """
    languages = np.array(list(models), object)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            is_true_lang = (
                batch["lang"].to_numpy(zero_copy_only=False)[:, None] == languages
            )
            forward, lengths = kneser_ney.cross_entropies(list(models.values()), texts)
            backward, _ = kneser_ney.cross_entropies(
                list(models.values()), [text[::-1] for text in texts]
            )
            for is_positive, entropies in (
                (True, np.where(is_true_lang, forward, np.inf)),
                (False, np.where(is_true_lang, np.inf, forward)),
                (False, backward),
            ):
                columns = [languages[entropies.argmin(1)], entropies.min(1), lengths]
                yield pa.record_batch(
                    [*map(pa.array, columns), pa.repeat(is_positive, len(texts))],
                    ["lang", "entropy", "length", "genuine"],
                )

    scored = sample.mapInArrow(
        score_batches, "lang string, entropy double, length double, genuine boolean"
    )
    return scored.where("entropy < double('inf')")


def _calibrate(
    labelled: DataFrame,
    models: dict[str, kneser_ney.Model],
    sample_fractions: dict[str, float],
    languages: list[str],
) -> Calibration | None:
    if not models:
        return None
    fraction_map = create_map(
        *(lit(item) for lang in models for item in (lang, sample_fractions[lang]))
    )
    uniform_hash = expr("pmod(xxhash64('calibration', text), 1000000000000) / 1e12")
    sample = labelled.where(
        col("held_back") & (uniform_hash < try_element_at(fraction_map, "lang"))
    )
    scored = (
        _score_calibration_sample(sample.distinct(), models)
        .toArrow()
        .sort_by("entropy")
        .to_pandas()
    )
    positives = scored[scored.genuine]
    if len(positives) < _MIN_CALIBRATION_TEXTS:
        return None
    typical = positives.groupby("lang").entropy.median()
    typical = typical.reindex(languages, fill_value=positives.entropy.median())
    log_ratios = _log_entropy_ratio(
        scored.entropy, scored.length, scored.lang.map(typical)
    ).to_numpy()
    sigmoid = Sigmoid.fit(log_ratios[scored.genuine], log_ratios[~scored.genuine])
    return Calibration(typical.to_numpy(), sigmoid) if sigmoid.slope < 0 else None


def train(
    docs: DataFrame, max_ngrams: int = 4_000_000, calibration_chars: int = 8_000_000
) -> LanguageIdentifier:
    """Train a model per ``lang`` on the full ``text`` of all labelled rows that contain a letter.

    The models are estimated from all counts, then pruned to the ``max_ngrams`` most frequent
    n-grams of each length to bound the data collected and sent to the executors. Pruned probability
    mass backs off to lower orders. Languages get equal quotas, and unused quota goes to the larger
    ones. Rejection is calibrated on a random holdout sample of about ``calibration_chars``
    characters, split evenly across languages.

    Duplicate rows are counted every time, and other columns are ignored. With too few labelled
    rows, entropy-based rejection is disabled; with none, no language is trained.
    """
    limit_batch_size(docs.sparkSession)
    labelled = docs.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).selectExpr("lang", "text", "pmod(xxhash64(text), 10) = 0 AS held_back")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, held_back boolean, gram bigint, n bigint"
    )
    count_aggs = {"n": "sum(n)", "n_not_held_back": "sum(IF(held_back, 0, n))"}
    with Workspace(docs.sparkSession) as workspace:
        counts = workspace.store(
            summarise(partial_counts, ["lang", "gram"], **count_aggs)
        )
        holdout_chars = summarise(counts, ["lang"], chars="sum(n - n_not_held_back)")
        holdout_chars = dict(holdout_chars.limit(MAX_LANGUAGES + 1).collect())
        if len(holdout_chars) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
        if not holdout_chars:
            return LanguageIdentifier([], [], None)
        top_ngrams, level_stats = _collect_statistics(
            _add_continuation_counts(counts, workspace), max_ngrams
        )
    models, calibration_models = (
        _estimate_models(top_ngrams, level_stats, column) for column in _COUNT_COLUMNS
    )
    chars_per_lang = calibration_chars / len(holdout_chars)
    sample_fractions = {
        lang: chars_per_lang / max(chars, 1) for lang, chars in holdout_chars.items()
    }
    calibration = _calibrate(
        labelled, calibration_models, sample_fractions, list(models)
    )
    return LanguageIdentifier(list(models), list(models.values()), calibration)


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out rows whose ``text`` is rejected, without shuffling or deduplicating."""
    return docs.where(~identifier.predict("text")["rejected"])
