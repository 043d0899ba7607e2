"""Test WindowNetwork's numerical correctness and language model scoring of held-out texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from daybeam.llm.language_model import TrainingParams, fit_language_model, score_texts
from daybeam.llm.queries import pseudo_likelihoods
from daybeam.llm.window_network import WindowNetwork
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column, make_documents

TINY_NETWORK = WindowNetwork(window=2, embedding=3, hidden=4, branching=3)


@pytest.fixture
def weights():
    size = len(TINY_NETWORK.initial_weights(np.ones(9), 0))
    return np.random.default_rng(16).normal(size=size)


def generate_sentences(rng, count):
    """Generate synthetic phrases in which only the first and last words predict each other."""
    return " ".join(f"open{n} of close{n}" for n in rng.choices(range(8), k=count))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(17)
    texts = [f"{generate_sentences(rng, 40)} rare{i}" for i in range(600)]
    params = TrainingParams(WindowNetwork(branching=8), listed_words=100, batch=256)
    return fit_language_model(
        make_documents(spark, [*texts, None, ""]).repartition(3), params
    )


def test_probabilities_sum_to_one_without_leaking_masked_symbol(weights):
    log_probs = [
        TINY_NETWORK.log_probabilities(
            weights, np.array([9, 4, masked, 0, 7]), np.array([2])
        )[0]
        for masked in range(9)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1) and np.std(log_probs) > 0.1


def test_gradient_matches_finite_differences(weights):
    symbols = np.array([9, 9, 4, 0, 7, 4, 4, 8, 2, 9, 9])
    positions = np.arange(2, 9)
    gradient = np.zeros_like(weights)
    baseline = TINY_NETWORK.log_probabilities(
        weights, symbols, positions, gradient
    ).sum()
    perturbed = weights + 1e-6 * np.eye(len(weights))
    numerical_gradient = [
        (baseline - TINY_NETWORK.log_probabilities(row, symbols, positions).sum())
        / 1e-6
        for row in perturbed
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-3)


def test_counts_include_out_of_vocabulary_words(model):
    vocabulary = model.vocabulary
    n_suffixes = model.network.n_symbols // 4
    assert vocabulary.symbol_counts.sum() == pytest.approx(600 * 121 + n_suffixes)
    entries = vocabulary.entries(pa.array(["of", "rare599", "never seen"]))
    assert vocabulary.counts[entries].tolist() == [600 * 40, 1, 1]


def test_scores_use_exact_word_counts_regardless_of_vocabulary_size(spark):
    words = [f"w{i}ing" for i in range(60) for _ in range(1 + i // 4)]
    random.Random(20).shuffle(words)
    train_texts = [" ".join(words[i : i + 40]) for i in range(0, len(words), 40)]
    eval_texts = [
        *train_texts,
        train_texts[0],
        "w0ing",
        "w30ing w30ing",
        "unseening",
        "",
        None,
    ]
    corpus = make_documents(spark, train_texts).coalesce(1)
    docs = make_documents(spark, eval_texts)
    small_vocab_df, full_vocab_df = (
        score_texts(
            docs,
            fit_language_model(
                corpus, TrainingParams(TINY_NETWORK, listed_words=size, rounds=1)
            ),
        )
        for size in (2, 100)
    )
    counts = Counter(words)
    total = len(words) + TINY_NETWORK.n_symbols // 4
    unigram_probs = [
        [counts.get(word, 1) / total for word in (text or "").split()]
        for text in eval_texts
    ]
    expected = [np.log(row).sum() for row in unigram_probs]
    assert collect_column(small_vocab_df, "unigram_log_likelihood") == pytest.approx(
        expected
    )
    assert small_vocab_df.columns == full_vocab_df.columns
    for column in ("n_tokens", "log_likelihood", "pseudo_perplexity"):
        assert collect_column(small_vocab_df, column) == pytest.approx(
            collect_column(full_vocab_df, column)
        )


def test_predicts_held_out_words_from_bidirectional_context(spark, model):
    rng = random.Random(18)
    fluent = generate_sentences(rng, 100)
    shuffled = " ".join(rng.sample(fluent.split(), 300))
    scored_df = score_texts(make_documents(spark, [fluent, shuffled]), model)
    # A unidirectional model has perplexity >= 2: a third of the words are a 1-in-8 guess.
    assert collect_column(scored_df, "pseudo_perplexity")[0] < 1.3
    assert collect_column(scored_df, "pseudo_perplexity")[1] > 20
    assert np.ptp(collect_column(scored_df, "unigram_log_likelihood")) < 1e-6


def test_score_covers_full_text_and_is_independent_of_other_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_sentences(random.Random(19), 100_000)]
    scored_df = score_texts(make_documents(spark, texts).coalesce(1), model)
    individual_scores = [
        model.score(pa.array([text or ""]))["log_likelihood"][0] for text in texts
    ]
    assert collect_column(scored_df, "log_likelihood") == pytest.approx(
        individual_scores, rel=1e-4
    )
    assert collect_column(scored_df, "n_tokens") == [
        len((text or "").encode().split()) for text in texts
    ]
    assert np.isfinite(individual_scores).all()


def test_blank_texts_have_null_perplexity_and_existing_scores_are_overwritten(
    spark, model
):
    docs = make_df(
        spark, "text string, N_TOKENS string", [(None, "x"), (" ", "x"), (" ", "x")]
    )
    scored_df = score_texts(docs, model)
    assert (
        collect_sorted_rows(
            scored_df, "n_tokens", "log_likelihood", "pseudo_perplexity"
        )
        == [(0, 0, None)] * 3
    )


def test_model_outperforms_unigram_baseline_on_sample_corpus(spark, sample_dir):
    scores = pseudo_likelihoods(spark, sample_dir).toPandas()
    assert (scores["log_likelihood"] > scores["unigram_log_likelihood"]).mean() > 0.9
