"""Tests for the log-bilinear language model's gradient, normalisation and scoring."""

import math
from collections import Counter

import numpy as np
import pytest

from rowferry.llm import queries
from rowferry.llm.language_model import (
    TrainingConfig,
    score_texts,
    train_language_model,
)
from rowferry.llm.log_bilinear import LogBilinear
from tests.llm.corpora import (
    lower_ascii,
    generate_prose,
    split_words,
    with_edge_case_rows,
)


@pytest.fixture
def network():
    model = LogBilinear(np.array([0.4, 0.3, 0.2, 0.1]), context=2, dimensions=3)
    model.weights = np.random.default_rng(1).normal(size=len(model.weights))
    return model


def tokenize(text):
    return [*split_words(lower_ascii(text)), None]


def test_probabilities_sum_to_one_in_every_context(network):
    for context in [(0, 0), (3, 1), (network.start, network.start)]:
        lift = np.exp(network.log_lift(np.array([context] * 4), np.arange(4)))
        assert lift @ network.prior == pytest.approx(1, abs=1e-6)


def test_gradient_matches_finite_differences_of_contrastive_log_likelihood(network):
    rng = np.random.default_rng(2)
    contexts = rng.integers(5, size=(70, 2))
    targets = rng.integers(4, size=70)
    noise = rng.integers(4, size=(2, 5))

    def log_likelihood():
        inputs, projection, outputs, biases = network._parameters()
        odds = (
            np.exp(inputs[contexts].reshape(70, -1) @ projection @ outputs.T + biases.T)
            / 5
        )
        data_probs = odds / (1 + odds)
        return sum(
            math.log(data_probs[n, targets[n]])
            + np.log(1 - data_probs[n, noise[n // 64]]).sum()
            for n in range(70)
        )

    analytic_grad = network.gradient(contexts, targets, noise)
    numeric_grad = []
    baseline = log_likelihood()
    for index in range(len(analytic_grad)):
        network.weights[index] += 1e-6
        numeric_grad.append((log_likelihood() - baseline) / 1e-6)
        network.weights[index] -= 1e-6
    assert analytic_grad == pytest.approx(numeric_grad, abs=1e-2)


@pytest.mark.parametrize("max_broadcast", [20, 2**20])
def test_counts_and_unigram_scores_match_python_reference(corpus, max_broadcast):
    train_rows = with_edge_case_rows(
        [(n, generate_prose(n, 50).title()) for n in range(30)]
    )
    rows = [*train_rows, (50, generate_prose(50, 80)), (51, "never seen THE")]
    model = train_language_model(
        corpus(train_rows), TrainingConfig(rounds=1, max_broadcast=max_broadcast)
    )
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert len(model.common.value) <= max_broadcast
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id or -1,
                len(token_counts),
                sum(count > 0 for count in token_counts),
                score,
            )
        )
    scored = score_texts(corpus(rows), model).collect()
    actual = [
        (row.doc_id or -1, row.n_tokens, row.n_known, row.unigram_score)
        for row in scored
    ]
    assert np.allclose(sorted(actual), sorted(expected), rtol=1e-10)
    assert all(-math.inf < row.score < 0 for row in scored)


def test_scores_are_independent_of_broadcast_limit(corpus, large_tables):
    rows = [(n, generate_prose(n, 300)) for n in range(30)]
    train_docs = corpus(rows)
    eval_docs = corpus(
        [*rows, (50, generate_prose(50, 80)), (51, "unseen"), (52, None)]
    )

    def compute_scores(max_broadcast):
        config = TrainingConfig(own_symbols=50, rounds=2, max_broadcast=max_broadcast)
        scored = score_texts(eval_docs, train_language_model(train_docs, config))
        return [row.score for row in sorted(scored.collect())]

    expected = pytest.approx(compute_scores(2**20), rel=1e-7)
    assert compute_scores(20) == expected
    assert compute_scores(0) == expected


def test_model_learns_word_order(corpus):
    train_docs = corpus((n, "one two three four five " * 40) for n in range(200))
    eval_docs = corpus([(1, "one two three four five"), (2, "one five four three two")])
    scores = score_texts(eval_docs, train_language_model(train_docs)).orderBy("doc_id")
    in_order, shuffled = scores.collect()
    assert in_order.unigram_score == pytest.approx(shuffled.unigram_score)
    assert in_order.score > in_order.unigram_score + 1 > shuffled.score + 2


def test_model_trained_on_empty_corpus_gives_unknown_tokens_probability_one(corpus):
    scored = score_texts(corpus([(1, "any words")]), train_language_model(corpus([])))
    assert list(scored.first()) == pytest.approx([1, 3, 0, 0, 0])


def test_model_outperforms_count_baseline_on_held_out_sample_data(spark, data_dir):
    held_out = queries.lm_scoring(spark, data_dir).filter("held_out").collect()
    assert sum(row.score for row in held_out) > 0.98 * sum(
        row.base_score for row in held_out
    )
