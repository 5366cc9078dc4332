"""Test language identification: Kneser-Ney smoothing against its formula, and predictions on unseen texts."""

import numpy as np
import pytest

from reelmill.llm.kneser_ney import (
    ALPHABET_SIZE,
    CharacterModel,
    NgramBatch,
    compute_cross_entropies,
)
from reelmill.llm.language_id import filter_known_languages, train_language_identifier
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows

TRAINING_ROWS = [
    (n, prose(n, 5 + n % 90, language), language)
    for n, language in enumerate(["ka", "ka", "br"] * 100)
]


def estimate(texts: list[str], order: int) -> CharacterModel:
    batch = NgramBatch(texts, order)
    return CharacterModel.estimate(batch.grams, batch.counts())


def to_ngram_array(*ngrams: str) -> np.ndarray:
    return np.array([list(map(ord, ngram)) for ngram in ngrams])


def predict_languages(spark, identifier, texts: list) -> list:
    predictions_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", identifier.identify()
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def identifier(spark):
    edge_cases = [
        (900, None, "ka"),
        (901, "123", "xx"),
        (902, prose(0, 50, "el"), None),
        (None, prose(7), "ka"),
        TRAINING_ROWS[0],
    ]
    return train_language_identifier(documents(spark, TRAINING_ROWS + edge_cases))


def test_ngrams_span_words_but_not_texts():
    batch = NgramBatch(["Ab, ab", "", "7c"], 3)
    counts = {
        "".join(map(chr, ngram)): n for ngram, n in zip(batch.grams, batch.counts())
    }
    assert counts == {"  a": 1, " ab": 2, "ab ": 2, "b a": 1, "  c": 1, " c ": 1}


def test_cross_entropy_is_sensitive_to_word_order():
    texts = ["ab cd ef " * 20, "ef cd ab " * 20]
    entropies = compute_cross_entropies(
        texts, [estimate([text], 5) for text in texts]
    ).by_model
    assert (
        entropies[0, 0] + 1 < entropies[0, 1] and entropies[1, 1] + 1 < entropies[1, 0]
    )


def test_bigram_probability_matches_manual_calculation():
    # " a" and "ab" occur twice, "b " three times, " c" and "cb" once. Only "b" follows two different symbols.
    bigram_discount = 3 / (3 + 2 * 3)
    unigram_discount = 4 / (4 + 2 * 2)
    prob_b = (2 - unigram_discount) / 5 + unigram_discount * 4 / 5 / ALPHABET_SIZE
    prob_b_given_a = (2 - bigram_discount) / 2 + bigram_discount / 2 * prob_b
    assert estimate(["ab ab cb"], 2).probabilities(
        to_ngram_array("ab", "zb")
    ) == pytest.approx([prob_b_given_a, prob_b])


@pytest.mark.parametrize("context", ["    ", "  ka", "kato", "zzsh", "zzzz"])
def test_probabilities_sum_to_one(context):
    model = estimate([prose(0, 500)], 5)
    seen_symbols = "kaiutomnshry "
    *seen_probs, unseen_prob = model.probabilities(
        to_ngram_array(*(context + symbol for symbol in f"{seen_symbols}q"))
    )
    assert sum(seen_probs) + unseen_prob * (
        ALPHABET_SIZE - len(seen_symbols)
    ) == pytest.approx(1, abs=1e-6)


def test_cross_entropy_is_independent_of_batch():
    models = [estimate([prose(0, 500)], 5)]
    single = compute_cross_entropies(["mi kato"], models)[0]
    batched = compute_cross_entropies(["ecke", "mi kato", ""], models)[0]
    assert single[0] == pytest.approx(batched[1])


def test_identifies_known_languages_and_rejects_unknown_languages(spark, identifier):
    languages = ["ka", "br"] * 50
    texts = [prose(1000 + n, 1 + n, language) for n, language in enumerate(languages)]
    unknown_texts = [
        prose(1, 30, "el"),
        "The quick brown fox jumps over the lazy dog while everybody else is fast asleep.",
    ]
    *known, greek, english = predict_languages(spark, identifier, texts + unknown_texts)
    assert [prediction.lang_pred for prediction in known] == languages
    assert all(
        prediction.accepted and 0.5 < prediction.score <= 1 for prediction in known
    )
    assert all(
        not prediction.accepted and prediction.lang_pred in languages
        for prediction in (greek, english)
    )


def test_prediction_uses_full_text(spark, identifier):
    assert (
        predict_languages(
            spark, identifier, [prose(1, 5_000, "ka") + prose(2, 40_000, "br")]
        )[0].lang_pred
        == "br"
    )


def test_accepts_text_mixing_two_known_languages(spark, identifier):
    assert predict_languages(
        spark, identifier, [f"{prose(1, 150, 'ka')} {prose(2, 100, 'br')}"]
    )[0].accepted


def test_handles_edge_case_rows(spark, identifier):
    assert list(identifier.models) == ["br", "ka"]
    assert set(predict_languages(spark, identifier, [None, "", " 12 !", "\u0301"])) == {
        ("und", 0.0, None, False)
    }
    filtered_df = filter_known_languages(documents(spark, EDGE_CASE_ROWS), identifier)
    assert_same_rows(
        filtered_df.select("doc_id", "score").collect(),
        [(doc_id, "extra") for doc_id in (None, 5, 5, 5, 11)],
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_identifier = train_language_identifier(
        documents(spark, [(1, "kato", "b"), (2, "kato", "a")])
    )
    assert predict_languages(spark, tied_identifier, ["kato"])[0][:2] == (
        "a",
        pytest.approx(0.5),
    )
    assert predict_languages(
        spark, train_language_identifier(documents(spark, [])), ["kato"]
    ) == [("und", 0.0, None, False)]
