"""Test that the masked LM is normalised, uses bidirectional context, and ranks held-out text above shuffled text."""

import random
import string
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.masked_lm import (
    TrainingConfig,
    score_documents,
    count_tokens,
    train_masked_model,
)
from skyledger.llm.tokens import tokenise
from skyledger.llm.window_network import NetworkConfig, WindowNetwork
from tests.llm.corpus import (
    documents,
    create_documents_with_ids,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support.results import collect_rows, collect_values


def generate_markov_text(seed, length=120):
    """Generate tokens from a Markov chain in which each of 30 words has two possible successors."""
    rng, words = random.Random(seed), [seed % 30]
    while len(words) < length:
        words.append((words[-1] * 7 + rng.choice([1, 12])) % 30)
    return [f"w{word}" for word in words]


@pytest.fixture(scope="module")
def model(spark):
    corpus = documents(
        spark, *(" ".join(generate_markov_text(seed)) for seed in range(600))
    ).coalesce(2)
    return train_masked_model(
        corpus, NetworkConfig(classes=24), TrainingConfig(mask_rate=0.5, batch_size=128)
    )


def test_gradient_matches_finite_differences():
    config = NetworkConfig(
        radius=1, inputs=7, embedding=2, hidden=3, classes=4, groups=2
    )
    n_weights = len(WindowNetwork.untrained(config, np.zeros(8), 0).weights)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=n_weights)
    batch = (rng.integers(5, size=(9, 2)), np.arange(9) % 8)

    def loss(perturbed_weights):
        return (
            -WindowNetwork(config, perturbed_weights).log_probabilities(*batch).mean()
        )

    numerical_grad = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in np.eye(n_weights) * 1e-6
    ]
    embedding_ids, embedding_grad, shared_grad = WindowNetwork(
        config, weights
    ).gradient(*batch)
    gradient = WindowNetwork(config, np.zeros(n_weights))
    gradient.embeddings[embedding_ids], gradient.shared[:] = embedding_grad, shared_grad
    assert gradient.weights == pytest.approx(numerical_grad, abs=1e-7)


def test_counts_tokens_across_all_documents(spark):
    counts = count_tokens(documents(spark, "The cat, the CAT.", None, "the dog..."))
    assert Counter(collect_values(counts, "count")) == Counter([3, 2, 1, 1, 4])


def test_held_out_texts_score_far_above_their_shuffles(spark, model):
    held_out = [generate_markov_text(seed) for seed in range(1000, 1020)]
    shuffled = [random.Random(1).sample(words, len(words)) for words in held_out]
    scored = score_documents(
        documents(spark, *map(" ".join, held_out + shuffled)), model
    ).orderBy("doc_id")
    perplexities = collect_values(scored, "pseudo_perplexity")
    # A unidirectional model cannot reach a perplexity below 2 on this corpus.
    assert max(perplexities[:20]) < 2 and min(perplexities[20:]) > 30


def test_held_out_texts_score_far_above_their_shuffles_with_default_config(spark):
    corpus = documents(
        spark, *(" ".join(generate_markov_text(seed, 1200)) for seed in range(600))
    ).coalesce(2)
    test_held_out_texts_score_far_above_their_shuffles(
        spark, train_masked_model(corpus)
    )


def test_every_position_is_a_training_target(spark):
    # Each word is context for one position only, so its embedding is updated only if that position is a target.
    corpus = documents(
        spark, *(f"left{pair} right{pair}" for pair in range(200))
    ).coalesce(1)
    untrained, trained = (
        train_masked_model(
            corpus, training=TrainingConfig(min_count=1, passes=passes, batch_size=1)
        ).predictor
        for passes in (0, 1)
    )
    is_updated = (
        WindowNetwork(trained.shape, trained.weights - untrained.weights)
        .embeddings[:400]
        .any(axis=1)
    )
    # The output layers are zero-initialised, so no gradient reaches the embeddings on the first step.
    assert is_updated.sum() == 399


@pytest.mark.parametrize(
    "training",
    [TrainingConfig(), TrainingConfig(vocabulary_size=4200)],
    ids=["own", "hashed"],
)
def test_learns_minority_language_word_order_in_imbalanced_corpus(spark, training):
    minority = [generate_markov_text(seed, 30) for seed in range(300)]
    frequent = [f"h{word}" for word in range(4200)]
    repeats = max(Counter(word for words in minority for word in words).values()) + 1
    majority = documents(
        spark,
        *(" ".join(frequent[start:] + frequent[:start]) for start in range(repeats)),
    )
    model = train_masked_model(
        majority.union(documents(spark, *map(" ".join, minority))).coalesce(1),
        training=training,
    )
    held_out = [generate_markov_text(seed) for seed in range(1000, 1020)]
    shuffled = [random.Random(1).sample(words, len(words)) for words in held_out]
    scored = score_documents(
        documents(spark, *map(" ".join, held_out + shuffled)), model
    ).orderBy("doc_id")
    perplexities = collect_values(scored, "pseudo_perplexity")
    assert 2 * max(perplexities[:20]) < min(perplexities[20:])


def test_log_likelihood_sums_over_all_masked_tokens(spark, model):
    words = [*generate_markov_text(7, 5000), "unseen", "w3"]
    vocabulary = model.predictor.vocabulary
    config = model.predictor.shape
    token_ids = vocabulary.hashes.get_indexer(
        tokenise(pa.array(words)).hashes.view(np.int64)
    )
    padding = [config.inputs - 1] * 2
    inputs = [
        *padding,
        *(token_id if token_id >= 0 else config.inputs - 2 for token_id in token_ids),
        *padding,
    ]
    contexts = np.array(
        [inputs[i : i + 2] + inputs[i + 3 : i + 5] for i in range(len(words))]
    )
    network = WindowNetwork(config, model.predictor.weights)
    expected = (
        network.log_probabilities(contexts, vocabulary.classes[token_ids])
        + vocabulary.log_shares[token_ids]
    ).sum()
    scored = score_documents(
        documents(spark, "w1 w2", " ".join(words), "w5").coalesce(1), model
    ).filter("doc_id = 1")
    assert collect_rows(scored, "n_tokens", "log_likelihood") == [
        (len(words), pytest.approx(expected, rel=1e-5))
    ]

    class_log_probs = network.log_probabilities(
        contexts[[9] * len(vocabulary.classes)], vocabulary.classes
    )
    assert np.exp(class_log_probs + vocabulary.log_shares).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_out_of_vocabulary_tokens_keep_exact_counts(spark):
    counts = Counter(a=9, b=5, c=5, d=5, e=3, f=2, g=1)
    # An untrained network predicts each class's corpus frequency. The vocabulary cutoff falls between tied counts.
    unigram_model = train_masked_model(
        documents(spark, *counts.elements()),
        training=TrainingConfig(vocabulary_size=3, passes=0),
    )
    assert sorted(collect_values(unigram_model.rare_counts, "count")) == [1, 2, 3, 5]

    texts = [*counts, "unseen", "a e e f unseen g"]
    expected = [
        sum(np.log(counts.get(word, 1) / (counts.total() + 1)) for word in text.split())
        for text in texts
    ]
    scored = score_documents(documents(spark, *texts), unigram_model).orderBy("doc_id")
    assert collect_values(scored, "log_likelihood") == pytest.approx(expected, rel=1e-5)


def test_scores_every_edge_case_row(spark):
    df = with_conflicting_columns(
        create_documents_with_ids(spark, make_edge_case_rows())
    )
    scored = score_documents(
        df, train_masked_model(df, training=TrainingConfig(vocabulary_size=500))
    )
    scores = collect_rows(scored.orderBy(scored.doc_id.asc_nulls_last()))
    assert scores[:3] == [(doc_id, 0, 0.0, None) for doc_id in range(3)]
    assert [
        (score[0], count) for score, count in Counter(scores).items() if count > 1
    ] == [(4, 2)]
    assert len(scores) == len(make_edge_case_rows())
    assert all(1 < perplexity < 1e6 for *_, perplexity in scores[3:])


def test_model_trained_on_empty_corpus_has_perplexity_one(spark):
    empty_model = train_masked_model(documents(spark))
    assert score_documents(documents(spark), empty_model).isEmpty()
    assert collect_values(
        score_documents(documents(spark, "a b"), empty_model), "pseudo_perplexity"
    ) == [pytest.approx(1)]


@pytest.mark.parametrize("undivided", [2, 4])
def test_single_token_classes_skip_group_layer_with_exact_gradient(undivided):
    config = NetworkConfig(
        radius=1,
        inputs=5,
        embedding=3,
        hidden=3,
        classes=4,
        groups=2,
        undivided=undivided,
    )
    n_weights = len(WindowNetwork.untrained(config, np.zeros(8), 0).weights)
    rng = np.random.default_rng(1)
    weights = rng.normal(size=n_weights)
    batch = (rng.integers(5, size=(9, 2)), np.arange(9) * 3 % 8)
    WindowNetwork(config, weights).group_bias[:, :undivided] = np.nan

    def loss(perturbed_weights):
        return (
            -WindowNetwork(config, perturbed_weights).log_probabilities(*batch).mean()
        )

    numerical_grad = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in np.eye(n_weights) * 1e-6
    ]
    embedding_ids, embedding_grad, shared_grad = WindowNetwork(
        config, weights
    ).gradient(*batch)
    gradient = WindowNetwork(config, np.zeros(n_weights))
    gradient.lower_embeddings(embedding_ids, -embedding_grad)
    gradient.shared[:] = shared_grad
    assert gradient.weights == pytest.approx(numerical_grad, abs=1e-7)


def test_skipping_group_layer_for_single_token_classes_preserves_probabilities(spark):
    corpus = documents(
        spark, *(" the ".join(generate_markov_text(seed)) for seed in range(20))
    )
    predictor = train_masked_model(
        corpus, NetworkConfig(classes=4), TrainingConfig(passes=1)
    ).predictor
    config = predictor.shape
    targets = predictor.vocabulary.classes
    contexts = np.random.default_rng(0).integers(config.inputs, size=(len(targets), 4))
    optimised, baseline = (
        WindowNetwork(cfg, predictor.weights)
        for cfg in (config, replace(config, undivided=0))
    )
    assert config.undivided == 1
    assert optimised.log_probabilities(contexts, targets) == pytest.approx(
        baseline.log_probabilities(contexts, targets), abs=1e-5
    )


@pytest.mark.parametrize("shift", [-200, 200])
def test_extreme_logits_do_not_overflow_or_underflow(shift):
    network = WindowNetwork.untrained(
        NetworkConfig(inputs=1, classes=4, groups=2), np.zeros(8), 0
    )
    network.class_bias += shift
    network.group_bias += shift
    network.hidden_bias += shift
    log_probs = network.log_probabilities(np.zeros((8, 4), int), np.arange(8))
    assert log_probs == pytest.approx([np.log(1 / 8)] * 8, abs=1e-5)


def test_only_ascii_punctuation_is_split_into_separate_tokens():
    characters = list(map(chr, range(256)))
    counts = tokenise(
        pa.array([f"a{character}b" for character in characters]), split_punctuation=True
    ).counts
    assert (
        "".join(character for character, count in zip(characters, counts) if count == 3)
        == string.punctuation
    )
