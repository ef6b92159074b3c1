"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence from its words and their stems, and the scores are combined with noisy-or:
``P(toxic) = 1 - (1 - leak) * product(1 - P(sentence))``. Labels are document-level. Training identifies the sentences
that explain each label, and the leak term accounts for labels that no sentence explains. A sentence without evidence
scores exactly 0, so length alone never makes a document toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    struct,
    xxhash64,
)

from tracemill.llm.adam import Adam
from tracemill.llm.arrays import (
    count_values,
    flatten_lists,
    flatten_strings,
    make_list_array,
    offsets_to_parent_indices,
    find_run_offsets,
)
from tracemill.llm.tasks import (
    Columns,
    map_partitions,
    slice_text_batches,
    with_computed_columns,
)
from tracemill.llm.words import (
    WHITESPACE_AND_PUNCTUATION,
    DictionaryEncodedWords,
    split_words,
)
from tracemill.sources.scratch import materialize

THRESHOLD = 0.3

# Prefix lengths used as word features. A trailing space marks the word's end, so longer prefixes match the whole word.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 9, 32)

# The evidence at which a sentence has about a 50% probability of being toxic.
EVIDENCE_OFFSET = 6.0

# With many candidate features, some reach this log-likelihood ratio with the label by chance.
CHANCE_LOG_LIKELIHOOD_RATIO = 9.0

# Possibly spurious features get an L1 penalty towards 0. Significant ones get a weak L2 penalty towards a positive
# prior weight; otherwise an insult that only co-occurs with others in the training data would be explained away.
_CHANCE_PENALTY = 1.0
_PRIOR_WEIGHT = 1.5
_PRIOR_PULL = 0.1

# Pseudo-count for the leak prior, equivalent to observing one wrong label in this many.
_PRIOR_LABELS = 100

_ENDS_SENTENCE = bytes(byte in b".!?\n" for byte in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters. A sentence's evidence is the sum of the `weights` of its `features`. `leak` is in log-odds."""

    features: pa.StringArray
    weights: np.ndarray
    leak: float


class Sentences(NamedTuple):
    """The sentences in a batch of texts that contain at least one word.

    `bounds` holds per-text sentence offsets, `word_bounds` per-sentence offsets into `words`, and `spans` byte ranges.
    """

    words: DictionaryEncodedWords
    bounds: np.ndarray
    word_bounds: np.ndarray
    spans: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_chars: int = 10**8,
    max_features: int = 1024,
) -> ToxicityModel:
    """Train a model on the ``text`` of the `docs` whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    The model is fitted on a hash-based sample of at most `max_examples` whole documents and `max_chars` characters in
    total. Feature selection runs in Spark and keeps the `max_features` features most associated with the label.
    Null ids and labels are ignored, conflicting labels resolve to toxic, and documents are deduplicated by id. With no
    toxic examples, the model scores everything near 0.
    """
    examples = _sample_examples(docs, labels, max_examples, max_chars)
    features, llr_scores = _select_features(examples, max_features)

    def extract_features(texts: pa.Array) -> tuple:
        sentences = split_sentences(texts)
        sentence_idx, feature_idx = _find_feature_occurrences(sentences, features)
        offsets = np.searchsorted(sentence_idx, sentences.bounds)
        local_sentence_idx = (
            sentence_idx - sentences.bounds[offsets_to_parent_indices(offsets)]
        )
        return make_list_array(local_sentence_idx, offsets), make_list_array(
            feature_idx, offsets
        )

    bags = with_computed_columns(
        examples, ["text"], extract_features, "sentence array<int>, feature array<int>"
    )
    return ToxicityModel(
        features,
        *_fit_noisy_or(bags.drop("text").toArrow().sort_by("doc_id"), llr_scores),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each ``text``, adding ``score``, ``predicted`` (1 if the score is at least `threshold`) and ``offending``.

    ``offending`` lists the sentences that individually reach the threshold, each with its ``score`` and its ``start``
    and ``stop`` offsets in code points. Existing columns with these three names are replaced. Null or wordless texts
    score the leak probability. Rows are scored independently, including duplicates. Empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> tuple:
        sentences = split_sentences(texts)
        sentence_idx, feature_idx = _find_feature_occurrences(sentences, model.features)
        hazards = _sentence_hazard(
            np.bincount(sentence_idx, model.weights[feature_idx], len(sentences.spans))
        )
        scores = -np.expm1(
            -_hazard(model.leak)
            - np.bincount(
                offsets_to_parent_indices(sentences.bounds), hazards, len(texts)
            )
        )
        return (
            scores,
            (scores >= threshold).astype(np.int32),
            _locate_toxic_sentences(texts, sentences, -np.expm1(-hazards), threshold),
        )

    schema = "score double, predicted int, offending array<struct<start: long, stop: long, score: double>>"
    return with_computed_columns(docs, ["text"], score_batch, schema)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, with all columns unchanged."""
    scored = score_toxicity(
        docs.select("text", struct("*").alias("row")), model, threshold
    )
    return scored.filter("predicted = 0").select("row.*")


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences at full stops, exclamation marks, question marks, newlines and text boundaries."""
    words, (data, text_offsets) = split_words(
        texts, WHITESPACE_AND_PUNCTUATION
    ), flatten_strings(texts)
    is_split = np.append(True, np.frombuffer(data.translate(_ENDS_SENTENCE), bool))
    is_split[text_offsets] = True
    split_points = np.flatnonzero(is_split)
    first_word_idx = np.searchsorted(words.starts, split_points)
    non_empty = np.flatnonzero(np.diff(first_word_idx))
    spans = np.column_stack([split_points[non_empty], split_points[non_empty + 1]])
    word_offsets = np.append(first_word_idx[non_empty], len(words.codes))
    return Sentences(
        words,
        np.searchsorted(split_points[non_empty], text_offsets),
        word_offsets,
        spans,
    )


def _extract_stems(vocabulary: pa.Array) -> Iterator[pa.Array]:
    terminated_words = pc.binary_join_element_wise(pc.utf8_lower(vocabulary), " ", "")
    return (
        pc.utf8_slice_codeunits(terminated_words, 0, length) for length in STEM_LENGTHS
    )


def _find_feature_occurrences(
    sentences: Sentences, features: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence index, feature index) pairs in ascending order, as two parallel arrays."""
    words = sentences.words
    stride = max(len(features), 1)
    vocab_features = np.column_stack(
        [
            pc.index_in(stems, features).fill_null(-1)
            for stems in _extract_stems(words.vocabulary)
        ]
    )
    positions = np.flatnonzero((vocab_features.max(axis=1) >= 0)[words.codes])
    sentence_idx = np.searchsorted(sentences.word_bounds, positions, "right") - 1
    feature_idx = vocab_features[words.codes[positions]]
    return np.divmod(
        count_values((sentence_idx[:, None] * stride + feature_idx)[feature_idx >= 0])[
            0
        ],
        stride,
    )


def _locate_toxic_sentences(
    texts: pa.Array, sentences: Sentences, scores: np.ndarray, threshold: float
) -> pa.ListArray:
    (data, text_offsets), toxic_idx = flatten_strings(texts), np.flatnonzero(
        scores >= threshold
    )
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 0b10)
    byte_offsets = np.column_stack(
        [
            text_offsets[offsets_to_parent_indices(sentences.bounds)[toxic_idx]],
            sentences.spans[toxic_idx],
        ]
    )
    text_start, start, stop = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
    ).T
    spans = pa.StructArray.from_arrays(
        [start - text_start, stop - text_start, scores[toxic_idx]],
        ["start", "stop", "score"],
    )
    return make_list_array(spans, np.searchsorted(toxic_idx, sentences.bounds))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_chars: int
) -> DataFrame:
    sort_keys = xxhash64("doc_id"), "doc_id"
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs, "doc_id", "left_semi")
    )
    sampled_labels = matched_labels.orderBy(*sort_keys).limit(max_examples)
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    unique_docs = labelled_docs.groupBy("doc_id", "toxic").agg(
        coalesce(F.max("text"), lit("")).alias("text")
    )
    examples = materialize(
        unique_docs.withColumns({"draw": sort_keys[0], "chars": F.length("text")}),
        "examples",
    )
    candidates = sorted(
        examples.select("draw", "chars").filter(col("chars") <= max_chars).collect()
    )
    selected_hashes = [
        row.draw
        for row, cum_chars in zip(
            candidates, accumulate(row.chars for row in candidates)
        )
        if cum_chars <= max_chars
    ]
    return examples.filter(
        (col("chars") <= max_chars)
        & (col("draw") <= max(selected_hashes, default=None))
    )


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[pa.StringArray, np.ndarray]:
    """Return the top features overrepresented in toxic examples and their log-likelihood ratios, highest first."""

    def count_features(batches: Iterator[Columns]) -> Iterator[tuple]:
        for texts, labels in slice_text_batches(batches):
            words = split_words(texts, WHITESPACE_AND_PUNCTUATION)
            stems = pa.concat_arrays(
                list(_extract_stems(words.vocabulary))
            ).dictionary_encode()
            codes = (
                stems.indices.to_numpy()
                .astype(np.int64)
                .reshape(len(STEM_LENGTHS), len(words.vocabulary))
            )
            word_text_keys, _ = count_values(
                words.codes * np.int64(len(texts))
                + offsets_to_parent_indices(words.bounds)
            )
            word_idx, text_idx = np.divmod(word_text_keys, len(texts))
            stem_idx, text_idx = np.divmod(
                count_values((codes[:, word_idx] * len(texts) + text_idx).ravel())[0],
                len(texts),
            )
            yield stems.dictionary, np.diff(find_run_offsets(stem_idx)), np.bincount(
                stem_idx, labels.to_numpy()[text_idx]
            )

    n_examples, n_toxic = examples.agg(count("*"), count_if(col("toxic") == 1)).first()
    if n_toxic in (0, n_examples):
        return pa.array([], pa.string()), np.zeros(0)
    partial_counts = map_partitions(
        examples.select("text", "toxic"),
        count_features,
        "feature string, n long, toxic double",
    )
    feature_stats = partial_counts.groupBy("feature").agg(
        F.sum("n").alias("n"), (F.sum("toxic") / F.sum("n")).alias("share")
    )
    rate = col("share")
    base_rate = n_toxic / n_examples
    kl_divergence = rate * log(rate / base_rate) + coalesce(
        (1 - rate) * log((1 - rate) / (1 - base_rate)), lit(0)
    )
    scored = feature_stats.filter(rate > base_rate).withColumn(
        "ratio", col("n") * kl_divergence
    )
    top_features = (
        scored.filter(col("ratio") >= CHANCE_LOG_LIKELIHOOD_RATIO / 3)
        .orderBy(desc("ratio"), "feature")
        .take(max_features)
    )
    return pa.array([row.feature for row in top_features], pa.string()), np.array(
        [row.ratio for row in top_features]
    )


def _fit_noisy_or(
    bags: pa.Table, llr_scores: np.ndarray, steps: int = 400
) -> tuple[np.ndarray, float]:
    """Fit non-negative feature weights and the leak term by maximising the penalised likelihood of the labels."""
    is_toxic = bags["toxic"].to_numpy() == 1
    (local_sentence_idx, offsets), (feature_idx, _) = (
        flatten_lists(bags[name].combine_chunks()) for name in ("sentence", "feature")
    )
    example_idx = offsets_to_parent_indices(offsets)
    sentence_offsets = find_run_offsets(example_idx << 32 | local_sentence_idx)
    sentence_idx = offsets_to_parent_indices(sentence_offsets)
    example_idx = example_idx[sentence_offsets[:-1]]

    parameters = np.append(np.full(len(llr_scores), _PRIOR_WEIGHT), -4.0)
    signal_prob = _logistic(llr_scores - CHANCE_LOG_LIKELIHOOD_RATIO)
    weights = parameters[:-1]
    optimiser = Adam(parameters)
    for step in range(steps):
        evidence = np.bincount(sentence_idx, weights[feature_idx], len(example_idx))
        doc_hazards = _hazard(parameters[-1]) + np.bincount(
            example_idx, _sentence_hazard(evidence), len(is_toxic)
        )
        hazard_grad = np.where(
            is_toxic, np.exp(-doc_hazards) / np.expm1(-doc_hazards), 1.0
        )
        weight_grad = np.bincount(
            feature_idx,
            (hazard_grad[example_idx] * _logistic(evidence - EVIDENCE_OFFSET))[
                sentence_idx
            ],
            len(llr_scores),
        )
        prior_grad = (1 - signal_prob) * _CHANCE_PENALTY + signal_prob * _PRIOR_PULL * (
            weights - _PRIOR_WEIGHT
        )
        leak_grad = (hazard_grad.sum() + _PRIOR_LABELS) * _logistic(parameters[-1]) - 1
        optimiser.step(
            np.append(weight_grad + prior_grad, leak_grad), 0.3 * (1 - step / steps)
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])


def _sentence_hazard(evidence: np.ndarray) -> np.ndarray:
    return _hazard(evidence - EVIDENCE_OFFSET) - _hazard(-EVIDENCE_OFFSET)


def _logistic(logits: np.ndarray | float) -> np.ndarray:
    return -np.expm1(-_hazard(logits))


def _hazard(logits: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to the hazard ``-log(1 - p)``. Hazards are additive under noisy-or."""
    return np.logaddexp(0, logits)
