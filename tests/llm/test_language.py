import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from kickstand.llm import queries
from kickstand.llm.crf import LinearChainCRF, forward_backward
from kickstand.llm.language import (
    filter_by_language_confidence,
    detect_language,
    train_language_model,
)
from kickstand.llm.texts import split_words
from tests.llm.corpora import make_documents, collect_row_counts


@pytest.fixture(scope="module")
def model(sample_docs):
    return train_language_model(sample_docs.filter("doc_id % 2 = 0"))


@pytest.fixture(scope="module")
def unseen_words(sample_docs):
    """Map each language to the words of its longest held-out document."""
    rows = sample_docs.filter("doc_id % 2 = 1").orderBy("n_chars").collect()
    return {
        row.lang: [word for word in row.text.split() if word[0].isalpha()]
        for row in rows
    }


def predict_languages(spark, model, corpus):
    predictions_df = make_documents(spark, enumerate(corpus)).select(
        detect_language("text", model)
    )
    return [prediction for (prediction,) in predictions_df.collect()]


def compute_path_weights(potentials, transitions):
    """Return the unnormalized weight of every possible label sequence for one text."""
    positions = range(potentials.shape[1])
    return {
        path: potentials[path, positions].prod()
        * np.prod([transitions[pair] for pair in pairwise(path)])
        for path in product(range(len(transitions)), repeat=len(positions))
    }


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 0, 1, 9, 9, 13, 20])
    potentials = rng.random((3, 20))
    transitions = rng.random((3, 3)) + 30 * np.eye(3)
    forward, backward = forward_backward(potentials, transitions, offsets)
    expected = np.zeros_like(potentials)
    for start, stop in pairwise(np.unique(offsets)):
        for path, weight in compute_path_weights(
            potentials[:, start:stop], transitions
        ).items():
            expected[path, range(start, stop)] += weight
    actual = forward * potentials * backward
    np.testing.assert_allclose(
        actual / actual.sum(axis=0), expected / expected.sum(axis=0)
    )


def test_gradient_matches_finite_differences():
    words = split_words(pa.array(["the été the und"]))
    labels = (0, 1, 1, 0)
    crf = LinearChainCRF([["the"], ["été"]])
    crf.fit([(words, np.array([0, 0, 1, 1]))])

    def log_likelihood():
        potentials = crf._potentials(words, crf._features(words.vocabulary))
        weights = compute_path_weights(potentials, np.exp(crf.transitions))
        return np.log(weights[labels] / sum(weights.values()))

    gradients = crf.gradient(words, np.array(labels))
    for params, gradient in zip((crf.weights, crf.transitions), gradients):
        for index in list(zip(*np.nonzero(gradient)))[:6]:
            baseline = log_likelihood()
            original_value = params[index]
            params[index] += 1e-4
            assert (log_likelihood() - baseline) / 1e-4 == pytest.approx(
                gradient[index], abs=0.01
            )
            params[index] = original_value


def test_predicts_language_of_held_out_documents(spark, sample_dir, sample_docs):
    true_labels = dict(sample_docs.select("doc_id", "lang").collect())
    rows = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_docs, tmp_path):
    masked_label_expr = "if(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang"
    relabelled_df = sample_docs.filter("doc_id < 200").selectExpr(
        "doc_id", "text", masked_label_expr
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        queries.document_languages(spark, str(tmp_path))
        .filter("lang_pred = 'xx'")
        .isEmpty()
    )


def test_labels_words_in_code_switched_text(spark, model, unseen_words):
    languages = ["de", "en", "es", "fr", "en"]
    text = "1 2 " + " ".join(
        word for lang in languages for word in unseen_words[lang][200:230]
    )
    (prediction,) = predict_languages(spark, model, [text])
    labels = [
        lang for lang, start, end in prediction.stretches for _ in range(start, end)
    ]
    assert (prediction.stretches[0].start, prediction.stretches[-1].end) == (2, 152)
    assert np.mean(np.array(labels) == np.repeat(languages, 30)) > 0.95
    assert (
        prediction.lang == "en"
        and prediction.score < 0.5
        and prediction.confidence > 0.9
    )
    assert (model.field.transitions.argmax(axis=1) == range(4)).all()


def test_long_text_is_classified_without_truncation(spark, model, unseen_words):
    text = " ".join(unseen_words["de"][:500] * 200 + unseen_words["fr"][:500] * 400)
    (prediction,) = predict_languages(spark, model, [text])
    assert (prediction.lang, prediction.score) == ("fr", pytest.approx(2 / 3, abs=0.05))


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(
        spark, model, [None, "", " \n", "12 + 3!", "😀", "́"]
    )
    assert [tuple(prediction) for prediction in predictions] == [
        ("und", 0.0, 0.0, [])
    ] * 6


def test_filter_keeps_known_languages_and_all_columns(spark, model, unseen_words):
    mixed_text = " ".join(
        unseen_words["de"][:20] + unseen_words["es"][:20] + unseen_words["fr"][:20]
    )
    rows = [
        (1, mixed_text),
        (1, mixed_text),
        (None, mixed_text),
        (2, None),
        (3, "42"),
        (4, "это другой язык"),
    ]
    docs = make_documents(spark, rows)
    filtered_df = filter_by_language_confidence(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_row_counts(filtered_df, "doc_id") == {(1,): 2, (None,): 1}


def test_training_is_invariant_to_partitioning_and_duplicates(sample_docs, model):
    train_df = sample_docs.filter("doc_id % 2 = 0")
    retrained_model = train_language_model(
        train_df.union(train_df.limit(50)).repartition(5)
    )
    assert retrained_model.languages == model.languages == ["de", "en", "es", "fr"]
    np.testing.assert_array_equal(retrained_model.field.weights, model.field.weights)


@pytest.mark.parametrize(
    ("rows", "answer"),
    [([], "und"), ([("a", None), (None, "en")], "und"), ([("a", "en")], "en")],
)
def test_training_with_few_or_no_labels(spark, rows, answer):
    model = train_language_model(
        make_documents(spark, rows, "text string, lang string")
    )
    assert predict_languages(spark, model, ["some words"])[0].lang == answer
