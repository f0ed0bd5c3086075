import pickle
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import Doc, create_docs_df, edge_case_docs, prose
from tracklake.llm import kneser_ney, language_id, queries

TRAINED_LANGUAGES = ("de", "en", "es")


def training_docs():
    return [
        Doc(
            n, prose(n, 5 + n % 150, TRAINED_LANGUAGES[n % 3]), TRAINED_LANGUAGES[n % 3]
        )
        for n in range(600)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    return language_id.train(create_docs_df(spark, training_docs() + edge_case_docs()))


def predict(spark, identifier, texts):
    docs_df = create_docs_df(spark, list(enumerate(texts)))
    return [row[0] for row in docs_df.select(identifier.predict("text")).collect()]


def reference_probability(counts, ngram):
    """Compute the interpolated Kneser-Ney probability directly from its definition."""
    if not ngram:
        return 1 / 65536
    lower_order_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    successors = {seen: n for seen, n in counts.items() if seen[:-1] == ngram[:-1]}
    if not successors:
        return lower_order_prob
    n1, n2 = (sum(n == k for n in counts.values()) for k in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    discounted = max(successors.get(ngram, 0) - discount, 0)
    return (discounted + discount * len(successors) * lower_order_prob) / sum(
        successors.values()
    )


def test_model_matches_reference_and_probabilities_sum_to_one(monkeypatch):
    def extract_ngrams(text):
        padded = f"   {text.lower()}   "
        return [padded[n : n + 4] for n in range(len(padded) - 3)]

    train_text = prose("seen", 200)
    test_texts = [prose("unseen", 12), "", "Qx ß"]
    [(ngrams, _)] = kneser_ney.ngram_windows([train_text])
    model = kneser_ney.estimate_model(*np.unique(ngrams, return_counts=True))
    for context in (ngrams[40] >> 16, np.uint64(12345)):
        all_successors = context << 16 | np.arange(65536, dtype=np.uint64)
        assert kneser_ney.probabilities([model], all_successors).sum() == pytest.approx(
            1
        )

    monkeypatch.setattr(kneser_ney, "_WINDOW", 7)
    counts = Counter(extract_ngrams(train_text))
    expected = [
        -np.mean(
            [
                np.log2(reference_probability(counts, ngram))
                for ngram in extract_ngrams(text)
            ]
        )
        for text in test_texts
    ]
    assert kneser_ney.cross_entropies([model], test_texts)[0][:, 0] == pytest.approx(
        expected, rel=1e-5
    )


def test_unseen_texts_are_classified_correctly_and_accepted(spark, identifier):
    langs = TRAINED_LANGUAGES * 50
    texts = [prose(f"new {n}", 3 + n, lang) for n, lang in enumerate(langs)]
    predictions = predict(spark, pickle.loads(pickle.dumps(identifier)), texts)
    assert tuple(row.lang_pred for row in predictions) == langs
    assert all(0.5 < row.score <= 1 and not row.rejected for row in predictions)


def test_unknown_languages_get_a_learned_label_but_are_rejected(spark, identifier):
    texts = [*(prose(n, 40, "fi") for n in range(20)), "これは日本語の文です。" * 9]
    for row in predict(spark, identifier, texts):
        assert (
            row.lang_pred in TRAINED_LANGUAGES and row.rejected and 0 <= row.score < 0.5
        )


def test_prediction_uses_full_text(spark, identifier):
    [row] = predict(spark, identifier, [prose(1, 5000, "de") + prose(2, 400_000, "es")])
    assert row.lang_pred == "es"


def test_texts_without_letters_are_undetermined(spark, identifier):
    predictions = predict(spark, identifier, [None, "", " \n", "12 + 30 = 42 🎵"])
    assert set(map(tuple, predictions)) == {("und", 0.0, True)}


def test_drop_rejected_preserves_accepted_rows_and_schema(spark, identifier):
    docs_df = create_docs_df(spark, edge_case_docs())
    accepted_df = language_id.drop_rejected(docs_df, identifier)
    assert accepted_df.dtypes == docs_df.dtypes
    id_counts = Counter(row.doc_id for row in accepted_df.collect())
    assert [id_counts[n] for n in (9001, 9002, 9003, 9004, 9007, 9008, None)] == [
        0,
        0,
        0,
        1,
        1,
        2,
        1,
    ]


def test_pruned_model_distinguishes_languages(spark):
    pruned_identifier = language_id.train(
        create_docs_df(spark, training_docs()), max_ngrams=900
    )
    assert all(
        200 < len(model[-1].shares.hashes) <= 300 for model in pruned_identifier.models
    )
    predictions = predict(
        spark, pruned_identifier, [prose("new", 30, lang) for lang in TRAINED_LANGUAGES]
    )
    assert tuple(row.lang_pred for row in predictions) == TRAINED_LANGUAGES


def test_pruned_model_preserves_estimates_and_reuses_spare_budget_of_rare_labels(spark):
    texts = [prose(n, 100) for n in range(100)]
    docs = [
        *(Doc(1, text, "en") for text in texts),
        *(Doc(2, "a", f"x{n}") for n in range(20)),
    ]
    [(ngrams, _)] = kneser_ney.ngram_windows(texts)
    full_model = kneser_ney.estimate_model(*np.unique(ngrams, return_counts=True))
    max_ngrams = len(full_model[-2].shares.hashes) + 100
    model = language_id.train(
        create_docs_df(spark, docs), max_ngrams=max_ngrams
    ).models[0]

    highest_order = model[-1].shares
    assert (
        0.8 * max_ngrams
        < len(highest_order.hashes)
        <= max_ngrams
        < len(full_model[-1].shares.hashes)
    )
    assert highest_order.values == pytest.approx(
        full_model[-1].shares.get(highest_order.hashes, 0)
    )
    for level, expected in zip(model[:-1], full_model):
        assert level.shares.values == pytest.approx(expected.shares.values)
        assert level.spared.values == pytest.approx(expected.spared.values)
    for context in ngrams[:20] >> 16:
        all_successors = context << 16 | np.arange(65536, dtype=np.uint64)
        assert kneser_ney.probabilities([model], all_successors).sum() == pytest.approx(
            1
        )


@pytest.mark.parametrize(
    "docs, lang", [([], "und"), ([Doc(1, "abc", None)], "und"), ([Doc(1, "a")], "en")]
)
def test_accepts_text_with_letters_when_training_data_is_insufficient(
    spark, docs, lang
):
    [row] = predict(
        spark, language_id.train(create_docs_df(spark, docs)), ["Anything at all"]
    )
    assert (row.lang_pred, row.rejected) == (lang, False)


def test_query_accuracy_on_held_out_documents(spark, data_dir, corpus):
    labels_sql = (
        "SELECT doc_id, lang FROM documents WHERE lang IS NOT NULL AND text IS NOT NULL"
    )
    labels = dict(corpus.execute(labels_sql).fetchall())
    rows = queries.language_predictions(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.97
    assert np.mean([row.rejected for row in held_out]) < 0.03
