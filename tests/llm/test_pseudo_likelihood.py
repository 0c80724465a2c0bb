"""Test the window network's numerical correctness and held-out scoring on a synthetic language."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from ledgermatch.llm.pseudo_likelihood import score_texts, train_masked_model
from ledgermatch.llm.window_network import TokenStream, WindowNetwork
from tests.llm.brute_force import split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_df,
    with_doc_ids,
    records,
    with_clashing_columns,
)

VOCABULARY = [f"{prefix}{n}" for prefix in ("open", "close") for n in range(12)]


def generate_sentence(seed, n_pairs=100):
    """Generate matching `open`/`close` pairs, so half the words are predictable from left context and half from right."""
    rng = random.Random(seed)
    return " ".join(f"open{n} close{n}" for n in rng.choices(range(12), k=n_pairs))


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(
        make_df(spark, with_doc_ids([generate_sentence(n) for n in range(6000)])),
        steps_per_epoch=3,
    )


def test_gradient_matches_finite_differences():
    network = WindowNetwork(2, 6, 3, 4, 2, 3)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(network.initial_weights(np.ones(6))))
    stream = TokenStream(
        rng.integers(6, size=30), rng.integers(6, size=30), rng.random(30) < 0.8
    )

    def loss(params):
        return -network.log_probabilities(params, stream)[stream.is_word[2:-2]].sum()

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, stream) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_predicts_held_out_words_from_bidirectional_context(model):
    scores = model.log_probabilities(pa.array([generate_sentence("held out")])).values
    unigram_baseline = -math.log(len(VOCABULARY))
    assert min(scores[0::2].mean(), scores[1::2].mean()) > unigram_baseline / 10


def test_masked_word_probabilities_sum_to_one(model):
    candidate_texts = pa.array(
        [f"open1 close1 {word} close5 open2" for word in [*VOCABULARY, "unknown"]]
    )
    assert np.exp(
        model.log_probabilities(candidate_texts).values[2::5]
    ).sum() == pytest.approx(1, abs=1e-4)


def test_scores_sum_over_full_text_and_penalize_shuffled_words(spark, model):
    words = generate_sentence("held out").split()
    shuffled = random.Random(1).sample(words, len(words))
    texts = [
        " ".join(words),
        " ".join(shuffled),
        generate_sentence("long", 40_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = with_doc_ids(texts) + [(None, "open1")] * 2
    actual = records(score_texts(with_clashing_columns(make_df(spark, rows)), model))
    assert len(actual) == len(rows)
    for row in actual:
        log_probs = model.log_probabilities(pa.array([row["text"]], pa.string())).values
        assert row["n_words"] == len(log_probs) == len(split_words(row["text"]))
        assert row["log_likelihood"] == pytest.approx(
            log_probs.sum(), rel=1e-3, abs=1e-3
        )
        assert (row["pseudo_perplexity"] is None) == (row["n_words"] == 0)
    perplexities = {row["doc_id"]: row["pseudo_perplexity"] for row in actual}
    assert perplexities[1] < 1.5 and perplexities[2] > len(VOCABULARY)
    assert_colliding_columns_preserved(actual)


def test_counts_out_of_vocabulary_words(spark):
    docs_df = with_clashing_columns(
        make_df(spark, [(1, "a A a b b c"), (1, "d"), (None, None)])
    )
    small_model = train_masked_model(docs_df, steps_per_epoch=1, vocabulary_words=3)
    assert (
        small_model.counts.tolist(),
        small_model.other_words - 1,
        small_model.other_count - 1,
    ) == ([3, 2], 2, 2)


def test_scores_words_outside_broadcast_vocabulary_by_frequency(sliced_spark):
    counts = {"common": 20, "often": 7, "twice": 2, "once": 1}
    corpus_df = make_df(
        sliced_spark,
        with_doc_ids([f"{word} " * count for word, count in counts.items()]),
    )
    small_model = train_masked_model(corpus_df, steps_per_epoch=1, vocabulary_words=1)
    texts = [*counts, "unseen", "often twice common OFTEN", "once once common once"]
    rows = with_doc_ids(texts) + [
        (2, "often"),
        (2, "twice"),
        (None, "often"),
        (None, "often"),
        (None, None),
    ]
    actual = records(score_texts(make_df(sliced_spark, rows), small_model))
    assert len(actual) == len(rows)

    # The network cannot distinguish rare words, so their relative probabilities depend only on their counts.
    likelihoods = {row["text"]: math.exp(row["log_likelihood"]) for row in actual}
    assert [
        likelihoods[word] / likelihoods["once"] for word in ("often", "twice", "unseen")
    ] == pytest.approx([7, 2, 1], 1e-4)
    assert likelihoods["often twice common OFTEN"] / likelihoods[
        "once once common once"
    ] == pytest.approx(7 * 2 * 7, 1e-4)
    assert sum(likelihoods[word] for word in [*counts, "unseen"]) == pytest.approx(
        1, abs=1e-4
    )
    for row in actual:
        log_probs = small_model.log_probabilities(
            pa.array([row["text"]], pa.string())
        ).values
        assert (row["n_words"], row["log_likelihood"]) == (
            len(log_probs),
            pytest.approx(log_probs.sum(), abs=1e-4),
        )


def test_empty_input(spark):
    untrained_model = train_masked_model(make_df(spark, []), steps_per_epoch=1)
    assert score_texts(make_df(spark, []), untrained_model).isEmpty()
    assert score_texts(
        make_df(spark, [(1, "a b")]), untrained_model
    ).first().log_likelihood == pytest.approx(0, abs=1e-4)
