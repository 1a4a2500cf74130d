import math
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablewarden.llm import lm_scoring
from tablewarden.llm.arrays import lengths_to_offsets
from tablewarden.llm.attention import (
    AttentionModel,
    ModelConfig,
    Trainer,
    add_slopes,
    forward,
    zero_weights_like,
)
from tablewarden.llm.lm_scoring import score_corpus
from tablewarden.llm.token_tree import (
    PROFILE_COLUMNS,
    assign_leaves,
    exp_in_place,
    get_profile_indices,
)
from tablewarden.session import temporary_settings
from tests.llm.texts import make_edge_case_documents, random_prose, words_of
from tests.support import assert_same_rows, collect_rows

VOCAB_SIZE = 12


def untrained(config=ModelConfig()):
    index_in_class, token_class = np.divmod(np.arange(VOCAB_SIZE + 1), config.classes)
    return AttentionModel.untrained(
        np.full(VOCAB_SIZE + 1, 10.0),
        token_class * config.leaves + index_in_class % config.leaves,
        config,
    )


def make_random_model(config=ModelConfig(classes=3, leaves=2), dtype=np.float32):
    model = untrained(config)
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.5, initial.shape).astype(dtype)
        for name, initial in model.weights.items()
    }
    return replace(model, weights=weights)


def compute_log_probs(model, *sequences):
    return model.token_log_probabilities(
        np.concatenate(sequences).astype(int),
        lengths_to_offsets(list(map(len, sequences))),
    )


def test_gradients_match_finite_differences():
    config = ModelConfig(width=3, classes=4, leaves=3, context=5, stride=3)
    rng = np.random.default_rng(2)
    weights = make_random_model(config, np.float64).weights
    inputs = rng.integers(VOCAB_SIZE, size=(6, 5))
    leaves = rng.integers(12, size=(6, 3))
    loss_mask = rng.random((6, 3)) < 0.8

    def compute_loss(name, idx, delta):
        perturbed = {**weights, name: weights[name].copy()}
        perturbed[name][idx] += delta
        return (
            -forward(perturbed, inputs, leaves, config).choice.log_probabilities()
            @ loss_mask.ravel()
        )

    grads = zero_weights_like(weights)
    add_slopes(grads, weights, inputs, leaves, loss_mask, config)
    for name, grad in grads.items():
        numerical_grad = [
            (compute_loss(name, idx, 1e-6) - compute_loss(name, idx, -1e-6)) / 2e-6
            for idx in np.ndindex(grad.shape)
        ]
        assert grad.ravel() == pytest.approx(numerical_grad, abs=1e-6)


def test_clipped_attention_scores_have_zero_gradient():
    model = make_random_model()
    rng = np.random.default_rng(2)
    weights = {**model.weights, "query": 1e9 * model.weights["query"]}
    grads = zero_weights_like(model.weights)
    inputs = rng.integers(VOCAB_SIZE, size=(6, 16))
    leaves = rng.integers(6, size=(6, 12))
    add_slopes(grads, weights, inputs, leaves, np.ones((6, 12), bool), model.shape)
    assert grads["embedding"].any() and not grads["query"].any()


@pytest.mark.parametrize(
    "shape",
    [ModelConfig(), ModelConfig(context=4, stride=4), ModelConfig(context=7, stride=1)],
)
def test_windows_score_each_token_and_eos_exactly_once(shape):
    sequences = [
        np.arange(length) % VOCAB_SIZE for length in (0, 1, 11, 12, 13, 0, 24, 100)
    ]
    tokens, loss_mask = untrained(shape).windows(
        np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    )
    assert tokens[:, -shape.stride :][loss_mask].tolist() == [
        token for sequence in sequences for token in (*sequence, VOCAB_SIZE)
    ]


@pytest.mark.parametrize("length", [0, 5, 12, 30])
def test_next_token_probabilities_sum_to_one(length):
    model = make_random_model()
    prefix = np.arange(length) % VOCAB_SIZE
    next_log_probs = [
        compute_log_probs(model, np.append(prefix, token))[length]
        for token in range(VOCAB_SIZE)
    ]
    assert np.exp(
        [*next_log_probs, compute_log_probs(model, prefix)[length]]
    ).sum() == pytest.approx(1, abs=1e-5)


def test_attention_is_causal_and_spans_windows_but_not_documents():
    model = make_random_model()
    sequence = np.arange(40) % VOCAB_SIZE
    perturbed = np.where(np.arange(40) == 21, 0, sequence)
    before = compute_log_probs(model, sequence)
    after = compute_log_probs(model, sequence[:7], perturbed)[8:]
    assert after[:21] == pytest.approx(before[:21], abs=1e-5)
    assert after[24] != pytest.approx(before[24], abs=1e-5)


def reference_log_probs(model, token_ids):
    """Yield each token's log probability in double precision, conditioned on the preceding tokens in its window."""

    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum()

    config = model.shape
    weights = {name: values.astype(float) for name, values in model.weights.items()}
    padded_ids = [
        *[len(model.token_leaf) - 1] * (config.overlap + 1),
        *token_ids,
        len(model.token_leaf) - 1,
    ]
    for position in range(len(token_ids) + 1):
        *context, token = padded_ids[
            position - position % config.stride : position + config.overlap + 2
        ]
        embedded = weights["embedding"][context] + weights["position"][: len(context)]
        state = embedded[-1] + softmax(embedded[-1] @ weights["query"] @ embedded.T) @ (
            embedded @ weights["value"]
        )
        state = np.append(
            state
            + np.maximum(state @ weights["to_hidden"], 0) @ weights["from_hidden"],
            1,
        )
        token_class, leaf = divmod(int(model.token_leaf[token]), config.leaves)
        probability = (
            softmax(weights["class"] @ state)[token_class]
            * softmax(weights["leaf"][token_class] @ state)[leaf]
        )
        yield math.log(probability) + model.log_share[token]


def test_scores_match_reference_forward_pass_regardless_of_partitioning(
    spark, table, tokenizer, monkeypatch
):
    rng = Random(8)
    models = []
    train = lm_scoring._trained
    rows = [
        (doc_id, random_prose(rng, rng.randrange(80), "ff").lower())
        for doc_id in range(400)
    ]
    monkeypatch.setattr(lm_scoring, "_LEAST_SHARD_TOKENS", 4000)
    monkeypatch.setattr(
        lm_scoring, "_trained", lambda *args: models.append(train(*args)) or models[-1]
    )

    def compute_scores(n_partitions):
        docs_df = table(rows, "doc_id long, text string").repartition(n_partitions)
        with temporary_settings(
            spark,
            {"spark.sql.execution.arrow.maxRecordsPerBatch": str(640 // n_partitions)},
        ):
            return dict(
                collect_rows(
                    score_corpus(docs_df, tokenizer, col("doc_id") < 20).select(
                        "doc_id", "score"
                    )
                )
            )

    scores = compute_scores(1)
    assert compute_scores(4) == pytest.approx(scores, rel=1e-6) and compute_scores(
        32
    ) == pytest.approx(scores, rel=1e-6)
    assert (
        len(
            {
                b"".join(values.tobytes() for values in model.weights.values())
                for model in models
            }
        )
        == 1
    )
    for doc_id, ids in enumerate(
        tokenizer.encode_texts(
            pa.array(f" {text}" for _, text in rows[:40])
        ).to_pylist()
    ):
        assert scores[doc_id] == pytest.approx(
            sum(reference_log_probs(models[0], ids)) / math.log(10), rel=1e-5
        )


def test_attention_learns_dependencies_beyond_previous_token():
    rng, model = np.random.default_rng(3), untrained()
    sequences = [np.tile(rng.integers(VOCAB_SIZE, size=3), 20) for _ in range(600)]
    trainer = Trainer(model)
    for _ in range(30):
        trainer.learn(np.concatenate(sequences[50:]), lengths_to_offsets([60] * 550))
    assert compute_log_probs(
        replace(model, weights=trainer.weights), *sequences[:50]
    ).mean() > -0.5 * math.log(VOCAB_SIZE)


def count_profiles(sequences):
    indices = get_profile_indices(
        np.concatenate(sequences),
        lengths_to_offsets(list(map(len, sequences))),
        VOCAB_SIZE,
    )
    return np.bincount(indices, minlength=(VOCAB_SIZE + 1) * PROFILE_COLUMNS).reshape(
        VOCAB_SIZE + 1, -1
    )


def test_profiles_count_bigrams_including_eos():
    profiles = count_profiles([[], [3, 4, 4], [], [4]])
    counts = {
        (token, prev_token): profiles[token, prev_token]
        for token, prev_token in np.argwhere(profiles).tolist()
    }
    assert counts == {
        (VOCAB_SIZE, VOCAB_SIZE): 2,
        (3, VOCAB_SIZE): 1,
        (4, 3): 1,
        (4, 4): 1,
        (VOCAB_SIZE, 4): 2,
        (4, VOCAB_SIZE): 1,
    }


def test_tokens_with_same_predecessors_share_a_class():
    rng = np.random.default_rng(6)
    probabilities = [0.4, 0.2, 0.15, 0.1, 0.1, 0.05]
    sequences = [2 * rng.choice(6, 500, p=probabilities) + i % 2 for i in range(40)]
    token_class = (
        assign_leaves(count_profiles(sequences), classes=2, leaves=3)[:VOCAB_SIZE] // 3
    )
    assert sorted([token_class[0::2].tolist(), token_class[1::2].tolist()]) == [
        [0] * 6,
        [1] * 6,
    ]


def test_exp_in_place_is_accurate_and_does_not_overflow():
    values = np.linspace(-40, 40, 3000, dtype=np.float32).reshape(10, 20, 15)
    exp_values = values.copy()
    extremes = np.float32([-1e9, 0, 1e9])
    assert exp_in_place(exp_values).size == 0 and exp_values / np.exp(
        values
    ) == pytest.approx(1)
    assert exp_in_place(extremes).tolist() == [0, 2] and 0 < extremes.prod() < math.inf


def reference_unigram_scores(rows, is_held_out):
    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in [*words_of(text), None]
    )
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*words_of(text), None]]
        score = sum(
            math.log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        yield doc_id, is_held_out(doc_id), len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), score


@pytest.mark.parametrize(("common_words", "every"), [(10**6, 3), (20, 3), (20, 1)])
def test_unigram_baseline_matches_brute_force(crowded, tokenizer, common_words, every):
    rng = Random(4)
    rows = [
        *make_edge_case_documents(),
        *(
            (doc_id, random_prose(rng, 60, "bb").upper() + " </s>")
            for doc_id in range(100, 160)
        ),
    ]
    rows = [row for row in rows if every > 1 or row[0] is not None]
    scored_df = score_corpus(
        crowded(rows), tokenizer, col("doc_id") % every == 0, common_words=common_words
    )
    expected = reference_unigram_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % every == 0
    )
    assert_same_rows(scored_df.drop("score", "n_subwords"), expected)
    assert all(
        -math.inf < score < 0 for (score,) in collect_rows(scored_df.select("score"))
    )


def test_held_out_text_scores_higher_than_shuffled_text(crowded, tokenizer):
    rng = Random(5)
    word_classes = [
        ["the", "a"],
        ["red", "old", "big"],
        ["cat", "dog", "man"],
        ["runs", "sits"],
    ]
    texts = [
        [rng.choice(word_class) for word_class in word_classes * 100]
        for _ in range(1500)
    ]
    rows = [*enumerate(map(" ".join, texts)), (-1, " ".join(rng.sample(texts[0], 400)))]
    scored_df = (
        score_corpus(crowded(rows), tokenizer, col("doc_id") <= 0)
        .filter("held_out")
        .orderBy("doc_id")
    )
    shuffled, ordered = scored_df.collect()
    assert shuffled.base_score == pytest.approx(ordered.base_score)
    assert ordered.score > 0.7 * ordered.base_score > shuffled.score


def test_model_outperforms_baseline_on_multilingual_held_out_texts(crowded, tokenizer):
    rng = Random(7)
    lexicons = [
        sorted(set(words_of(random_prose(rng, 40, language))))
        for language in ("aa", "bb", "cc", "ff")
    ]
    rows = [
        (doc_id, " ".join(rng.choices(lexicons[doc_id % 4], k=300)))
        for doc_id in range(4000)
    ]
    scored_df = score_corpus(crowded(rows), tokenizer, col("doc_id") < 200).filter(
        "held_out"
    )
    score, base_score = scored_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base_score
