"""Tests for the attention network, its training on Spark, and unigram scoring."""

import math
import tracemalloc
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.builders import get_query_plan, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_tables,
    make_df,
    generate_text,
    table,
    words_of,
)
from tracemill.llm import attention, language_model, word_counts
from tracemill.llm.attention import START_ID, Architecture, Network, Windows
from tracemill.llm.language_model import (
    BIGRAM_PRIOR_COUNT,
    score_texts,
    spelled_once,
    train_language_model,
)
from tracemill.llm.queries import language_model_scores
from tracemill.llm.words import split_words
from tracemill.sources.scratch import save

SMALL_ARCHITECTURE = Architecture(inputs=7, width=4, hidden=5, classes=6, stride=3)
OFFSETS = np.array([0, 1, 4, 15, 21])


@pytest.fixture(
    params=[(np.exp, 1.0), (np.exp2, math.log2(math.e))], ids=["nats", "bits"]
)
def example(request, monkeypatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    for name, value in zip(("_POWER", "_UNIT"), request.param):
        monkeypatch.setattr(f"tracemill.llm.attention.{name}", value)
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.7, len(SMALL_ARCHITECTURE.initial_parameters(0)))
    return (
        parameters,
        rng.integers(1, SMALL_ARCHITECTURE.inputs, OFFSETS[-1]),
        rng.integers(0, SMALL_ARCHITECTURE.classes, OFFSETS[-1]),
    )


def test_batched_windows_match_per_token_attention(example):
    parameters, inputs, targets = example
    weights = SMALL_ARCHITECTURE.named(parameters)
    expected = []
    for start, stop in zip(OFFSETS, OFFSETS[1:]):
        for position in range(stop - start):
            context_start = (
                max(position // SMALL_ARCHITECTURE.stride - 1, 0)
                * SMALL_ARCHITECTURE.stride
            )
            context = weights.embedding[
                [START_ID, *inputs[start : start + position]][context_start:]
            ]
            attention = np.exp(
                context @ (context[-1] @ weights.query)
                + weights.distance_bias[0, : len(context)][::-1]
            )
            hidden = weights.from_token @ context[-1] + weights.from_context @ (
                attention @ context / attention.sum()
            )
            logits = weights.output @ np.maximum(hidden + weights.hidden_bias[:, 0], 0)
            expected.append(
                logits[targets[start + position]] - np.log(np.exp(logits).sum())
            )
    actual = Network(SMALL_ARCHITECTURE, parameters).log_probabilities(
        Windows.over(inputs, targets, OFFSETS, SMALL_ARCHITECTURE.stride)
    )
    assert actual == pytest.approx(expected)


def test_gradient_matches_finite_differences(example):
    parameters, inputs, targets = example
    windows = Windows.over(inputs, targets, OFFSETS, SMALL_ARCHITECTURE.stride)

    def compute_loss(params: np.ndarray) -> float:
        return -Network(SMALL_ARCHITECTURE, params).log_probabilities(windows).mean()

    numerical_gradient = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    assert Network(SMALL_ARCHITECTURE, parameters).gradient(windows) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


@pytest.mark.parametrize("at_once", [1, 3])
def test_probabilities_are_independent_of_batch_size(example, monkeypatch, at_once):
    parameters, inputs, targets = example
    windows = Windows.over(inputs, targets, OFFSETS, SMALL_ARCHITECTURE.stride)
    expected = Network(SMALL_ARCHITECTURE, parameters).log_probabilities(windows)
    monkeypatch.setattr(attention, "_WINDOWS_AT_ONCE", at_once)
    assert Network(SMALL_ARCHITECTURE, parameters).log_probabilities(
        windows
    ) == pytest.approx(expected, rel=1e-12)


def test_training_step_reuses_activation_buffers():
    architecture = Architecture()
    tokens = np.arange(2048)
    windows = Windows.over(
        tokens % 1000, tokens % 60, np.array([0, len(tokens)]), architecture.stride
    )
    network = Network(architecture, architecture.initial_parameters(0))
    first = network.gradient(windows).copy()
    tracemalloc.start()
    second, (_, peak_bytes) = network.gradient(windows), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        np.array_equal(first, second)
        and peak_bytes < len(tokens) * architecture.width * first.itemsize
    )


def test_each_text_is_tokenised_once_for_training_and_scoring(
    spark, tmp_path, monkeypatch
):
    tokenised_count = spark.sparkContext.accumulator(0)

    def split_words_spy(texts):
        tokenised_count.add(len(texts))
        return split_words(texts)

    monkeypatch.setattr(language_model, "split_words", split_words_spy)
    sf_dir = write_tables(
        tmp_path, documents=table((seed, generate_text(seed, 30)) for seed in range(40))
    )
    assert (
        len(language_model_scores(spark, sf_dir).collect())
        == tokenised_count.value
        == 40
    )


def test_pretokenised_texts_produce_same_model_and_scores(spark, tmp_path):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(seed % 30, 60) for seed in range(40))]
        ),
        (None, "one"),
    ]
    docs = save(make_df(spark, rows), f"{tmp_path}/docs")
    model = train_language_model(docs, seed=3)
    with spelled_once(docs, seed=3) as tokenised_df:
        retrained_model = train_language_model(
            tokenised_df, word_counts.count_words(docs), seed=3
        )
        assert np.array_equal(retrained_model.parameters, model.parameters)
        assert collect_sorted_tuples(
            score_texts(tokenised_df, model)
        ) == collect_sorted_tuples(score_texts(docs, model).drop("text"))
        with pytest.raises(ValueError, match="another tokenizer"):
            score_texts(tokenised_df, replace(model, tokenizer=b""))
    assert not tokenised_df.storageLevel.useDisk


def test_model_learns_non_adjacent_word_dependencies(spark):
    rng = Random(0)
    pairs = {"cat": "milk", "dog": "bone", "bird": "seed", "fish": "water"}

    def make_text(food_by_animal: dict[str, str]) -> str:
        return " ".join(
            f"{animal} wants some {food_by_animal[animal]}"
            for animal in rng.choices(list(food_by_animal), k=50)
        )

    model = train_language_model(
        make_df(spark, [(doc_id, make_text(pairs)) for doc_id in range(5000)]), epochs=2
    )
    swapped = dict(zip(pairs, reversed(pairs.values())))
    correct_row, swapped_row = (
        score_texts(
            make_df(spark, [(1, make_text(pairs)), (2, make_text(swapped))]), model
        )
        .orderBy("doc_id")
        .collect()
    )
    # Guessing only the animal gives a perplexity of 4 ** (1/4). Guessing its food as well would raise that to 2.
    assert correct_row.perplexity < 1.7 and swapped_row.perplexity > 3
    assert np.bincount(model.class_of, np.exp(model.log_share)) == pytest.approx(1)


def test_within_class_probabilities_match_bigram_counts_and_sum_to_one(spark):
    texts = [*(generate_text(seed, 200) for seed in range(20)), *EDGE_CASE_TEXTS]
    model = train_language_model(make_df(spark, enumerate(texts)), epochs=0)
    encoded_words = SentencePieceProcessor(model_proto=model.tokenizer).encode(
        sum(map(words_of, texts), [])
    )
    bigram_counts = Counter(pair for ids in encoded_words for pair in zip(ids, ids[1:]))
    all_ids = np.arange(len(model.class_of))
    for previous_id in {
        model.end_id,
        *(first for (first, _), _ in bigram_counts.most_common(20)),
    }:
        weights = BIGRAM_PRIOR_COUNT * np.exp(model.log_share) + [
            bigram_counts[previous_id, id_] for id_ in all_ids.tolist()
        ]
        actual = np.exp(model.log_within_classes(model.input_of[previous_id], all_ids))
        np.testing.assert_allclose(
            actual,
            weights / np.bincount(model.class_of, weights)[model.class_of],
            rtol=1e-4,
        )
        assert np.bincount(model.class_of, actual) == pytest.approx(1, rel=1e-4)


def test_untrained_model_scores_edge_case_rows_independently(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000)]),
        (None, "ONE"),
        (3, "one"),
    ]
    model = train_language_model(make_df(spark, []))
    scored_rows = score_texts(
        make_df(spark, rows, clashing="score perplexity"), model
    ).collect()
    scores = {row.text: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        -math.inf < score < 0 for score in scores.values()
    )
    assert [scores[""], scores[" \t\n"], scores["ONE"]] == pytest.approx(
        [scores[None], scores[None], scores["one"]]
    )


@pytest.mark.parametrize(
    "training",
    [[], [*EDGE_CASE_TEXTS[::2], *(generate_text(seed, 80) for seed in (1, 1, 2, 3))]],
)
def test_unigram_scores_match_reference_with_few_common_words(
    spark, monkeypatch, training
):
    monkeypatch.setattr(word_counts, "COMMON_WORDS", 5)
    counts = Counter(token for text in training for token in [*words_of(text), None])
    total = counts.total() + 0.5 * (len(counts) + 1)
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(4, 500)]))
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*words_of(text), None]]
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(n > 0 for n in token_counts),
                sum(math.log10((n + 0.5) / total) for n in token_counts),
            )
        )

    actual_counts = word_counts.count_words(
        make_df(spark, enumerate(training), clashing="word n")
    )
    assert (actual_counts.n_tokens, actual_counts.n_distinct) == (
        counts.total(),
        len(counts),
    )
    assert collect_sorted_tuples(
        word_counts.compute_unigram_scores(make_df(spark, rows), actual_counts)
    ) == list(map(pytest.approx, expected))


def test_rare_word_count_join_avoids_sort(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = make_df(session, [(1, generate_text(1, 20))])
    assert "Sort" not in get_query_plan(
        word_counts.compute_unigram_scores(docs, word_counts.count_words(docs))
    )


def test_held_out_perplexity_is_close_to_training_perplexity(spark, data_root):
    sums = (
        language_model_scores(spark, f"{data_root}/sf0.01")
        .toPandas()
        .groupby("held_out")
        .sum()
    )
    train_perplexity, held_out_perplexity = 10 ** (-sums.score / sums.n_subwords)
    assert held_out_perplexity < min(1.1 * train_perplexity, 85)
    assert (
        sums.n_known[False] == sums.n_tokens[False]
        and sums.n_known[True] < sums.n_tokens[True]
    )
