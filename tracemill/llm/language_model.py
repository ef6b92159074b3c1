"""Score texts with a causal self-attention language model trained on the corpus itself.

Each text is split into words, ASCII-lowercased, encoded as SentencePiece subwords and terminated with an EOS token. A
softmax over the full vocabulary would cost a hundred times the rest of the network, so the output is factored by class:
``P(subword | context) = P(class | context) * P(subword | class, previous subword)``. The network predicts the first
factor, and the second is estimated from counts over all training text.

Training reads every training token once per epoch. In each phase, every task trains a model replica on its partition,
and Spark averages the replicas' parameters (local SGD).
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from sentencepiece import SentencePieceProcessor

from tracemill.llm.adam import Adam
from tracemill.llm.arrays import (
    flatten_lists,
    flatten_strings,
    offsets_to_parent_indices,
    slice_by_size,
    make_string_array,
)
from tracemill.llm.attention import START_ID, Architecture, Network, Windows, row_by_row
from tracemill.llm.subwords import (
    SENTENCEPIECE_FILE,
    read_tokenizer,
    sentencepiece_encoder,
)
from tracemill.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_partitions,
    with_computed_columns,
)
from tracemill.llm.word_counts import WordCounts, count_words
from tracemill.llm.words import split_words
from tracemill.sources.scratch import materialize

# ((start, stop), learning rate) for each phase of an epoch, as ranges over 16 hash buckets of documents. Replicas that
# start from random weights diverge quickly, so the first phases are short.
TRAINING_PHASES = (((0, 1), 0.03), ((1, 5), 0.02), ((5, 16), 0.01))

# Additive smoothing for subword counts, so that subwords unseen in training have non-zero probability.
SMOOTHING = 0.01

# Weight of the in-class unigram prior for each previous subword, as a number of observed bigrams.
BIGRAM_PRIOR_COUNT = 5.0

_TRAINING_WINDOWS = 128

_ENCODING_COLUMN = "_spelling"


@dataclass(frozen=True)
class LanguageModel:
    """The `tokenizer`, each subword's input id, class and in-class unigram probability, and the network weights.

    `log_lift` is the bigram adjustment to that probability, indexed by the previous and current input ids. `log_total`
    is the normalizing constant for the adjusted probabilities, indexed by previous input id and class.
    """

    tokenizer: bytes
    end_id: int
    input_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray
    log_lift: np.ndarray
    log_total: np.ndarray
    architecture: Architecture
    parameters: np.ndarray

    def windows(self, encodings: pa.Array) -> tuple[Windows, np.ndarray, np.ndarray]:
        """Return the context windows, flattened subword ids and per-text offsets for a batch of `encodings`."""
        (data, byte_offsets), id_type = flatten_strings(encodings), np.min_scalar_type(
            len(self.input_of)
        )
        ids = np.frombuffer(data, id_type).astype(np.intp)
        offsets = byte_offsets // id_type.itemsize
        inputs = self.input_of.take(ids)
        targets = self.class_of.take(ids)
        return (
            Windows.over(inputs, targets, offsets, self.architecture.stride),
            ids,
            offsets,
        )

    def log_within_classes(
        self, prev_input_ids: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return the in-class log-probability of each subword in `ids`, conditioned on the previous input id."""
        log_lifts = self.log_lift.take(
            prev_input_ids * self.architecture.inputs + self.input_of.take(ids)
        )
        log_lifts -= self.log_total.take(
            prev_input_ids * self.architecture.classes + self.class_of.take(ids)
        )
        return self.log_share.take(ids) + log_lifts


@contextmanager
def spelled_once(
    docs: DataFrame, epochs: int = 1, seed: int = 0, model_path: str | None = None
) -> Iterator[DataFrame]:
    """Yield `docs` with ``text`` replaced by its subword encoding, persisted to executor disk until the context exits.

    Scoring accepts the result in place of raw text and skips tokenization. So does training, provided it is given the
    same arguments and the word counts of the original texts.
    """
    encoded_df = _with_encoding(
        docs, read_tokenizer(model_path, SENTENCEPIECE_FILE), range(seed, seed + epochs)
    )
    cached_df = encoded_df.drop("text").persist(StorageLevel.DISK_ONLY)
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def train_language_model(
    docs: DataFrame,
    word_counts: WordCounts | None = None,
    architecture: Architecture = Architecture(),
    epochs: int = 1,
    seed: int = 0,
    model_path: str | None = None,
) -> LanguageModel:
    """Train a model on the full ``text`` of every row in `docs`. Pass `word_counts` to avoid recomputing them.

    Null text is treated as empty, and rows are not deduplicated. Empty input returns an untrained model that still
    produces valid probabilities. The result depends on `seed` and on how the documents are partitioned.
    """
    tokenizer = read_tokenizer(model_path, SENTENCEPIECE_FILE)
    processor = SentencePieceProcessor(model_proto=tokenizer)
    vocab_size = len(processor)
    end_id = processor.eos_id()
    bigrams_df = _count_subword_bigrams(
        word_counts or count_words(docs), tokenizer, vocab_size, end_id
    )
    unigram_counts = (
        _sum_to_dense_vector(
            bigrams_df.selectExpr("subword AS slot", "n AS value"), vocab_size
        )
        + SMOOTHING
    )
    is_word_start = np.array(
        [processor.id_to_piece(id_).startswith("▁") for id_ in range(vocab_size)]
    )
    input_ids = _assign_input_ids(unigram_counts, is_word_start, architecture.inputs)
    class_ids = _assign_classes(
        unigram_counts, is_word_start, end_id, architecture.classes
    )
    prob_tables = _estimate_in_class_probs(
        bigrams_df.filter(col("previous") != end_id),
        unigram_counts,
        input_ids,
        class_ids,
        architecture,
    )
    parameters = architecture.initial_parameters(seed)
    model = LanguageModel(
        tokenizer, end_id, input_ids, class_ids, *prob_tables, architecture, parameters
    )
    encoded_df = _with_encoding(docs, tokenizer, range(seed, seed + epochs))
    for epoch in range(epochs):
        bucket = col(_ENCODING_COLUMN)[f"sixteenth_{seed + epoch}"]
        for (start, stop), learning_rate in TRAINING_PHASES:
            model = _train_and_average(
                model,
                encoded_df.filter(bucket.between(start, stop - 1)),
                learning_rate,
                seed,
            )
    return model


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``score`` (the log10 probability of the full ``text``), ``n_subwords`` and per-subword ``perplexity``.

    Existing columns with those names are replaced. Null or blank text is scored as a single EOS token. Rows are scored
    independently, including duplicates, and empty input gives empty output.
    """

    def score_batch(encodings: pa.Array) -> tuple:
        windows, ids, offsets = model.windows(encodings)
        with row_by_row():
            class_log_probs = Network(
                model.architecture, model.parameters
            ).log_probabilities(windows)
        in_class_log_probs = model.log_within_classes(
            windows.inputs[:, model.architecture.stride :][windows.real], ids
        )
        doc_log_probs = np.add.reduceat(
            class_log_probs + in_class_log_probs, offsets[:-1]
        )
        lengths = np.diff(offsets)
        return doc_log_probs / np.log(10), lengths, np.exp(-doc_log_probs / lengths)

    encoded_df = _with_encoding(docs, model.tokenizer)
    schema = "score double, n_subwords long, perplexity double"
    return with_computed_columns(
        encoded_df, [f"{_ENCODING_COLUMN}.ids"], score_batch, schema
    ).drop(_ENCODING_COLUMN)


def _with_encoding(
    docs: DataFrame, tokenizer: bytes, seeds: Iterable[int] = ()
) -> DataFrame:
    """Tokenize ``text`` into the encoding struct column, unless that column already exists.

    The struct holds the subword ``ids`` (including EOS) packed as bytes, the text's ``size`` in bytes, and its hash
    bucket (0-15) for each epoch seed.
    """
    metadata = {"tokenizer": xxhash.xxh3_64_hexdigest(tokenizer)}
    if _ENCODING_COLUMN in docs.columns:
        if docs.schema[_ENCODING_COLUMN].metadata != metadata:
            raise ValueError("These texts were spelled with another tokenizer.")
        return docs
    processor = SentencePieceProcessor(model_proto=tokenizer)
    id_type = np.min_scalar_type(len(processor))
    end_id = processor.eos_id()

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts)
        ids, offsets = sentencepiece_encoder(tokenizer).ids(
            words.vocabulary, words.codes, words.bounds
        )
        ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        return [make_string_array(ids, offsets * id_type.itemsize).view(pa.binary())]

    buckets = (
        pmod(xxhash64(lit(seed), "text"), lit(16)).alias(f"sixteenth_{seed}")
        for seed in seeds
    )
    encoding = struct(
        col(_ENCODING_COLUMN).alias("ids"),
        zeroifnull(octet_length("text")).alias("size"),
        *buckets,
    )
    encoded_df = with_computed_columns(
        docs, ["text"], encode_batch, f"{_ENCODING_COLUMN} binary"
    )
    return encoded_df.withColumn(_ENCODING_COLUMN, encoding).withMetadata(
        _ENCODING_COLUMN, metadata
    )


def _count_subword_bigrams(
    word_counts: WordCounts, tokenizer: bytes, size: int, end_id: int
) -> DataFrame:
    """Return the count ``n`` of each (``previous``, ``subword``) bigram, encoding each distinct word only once.

    EOS serves as the previous subword at the start of a word. Entries that encode to no subwords are counted as EOS.
    """

    def count_partition(batches: Iterator[Columns]) -> Iterator[tuple]:
        for words, counts in batches:
            ids, offsets = flatten_lists(sentencepiece_encoder(tokenizer).spell(words))
            frequencies = counts.to_numpy()
            has_subwords = np.diff(offsets) > 0
            prev_ids = np.roll(ids, 1).astype(np.int64)
            prev_ids[offsets[:-1][has_subwords]] = end_id
            bigram_keys, inverse = np.unique(prev_ids * size + ids, return_inverse=True)
            yield *np.divmod(bigram_keys, size), np.bincount(
                inverse, frequencies[offsets_to_parent_indices(offsets)]
            )
            yield [end_id], [end_id], [float(frequencies[~has_subwords].sum())]

    partial_counts_df = map_partitions(
        word_counts.table, count_partition, "previous int, subword int, n double"
    )
    return materialize(
        partial_counts_df.groupBy("previous", "subword").agg(F.sum("n").alias("n")),
        "pairs",
    )


def _estimate_in_class_probs(
    bigrams_df: DataFrame,
    unigram_counts: np.ndarray,
    input_ids: np.ndarray,
    class_ids: np.ndarray,
    architecture: Architecture,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate `log_share`, `log_lift` and `log_total`. Bigrams are aggregated by input id to bound the table size."""
    n_inputs = architecture.inputs

    def key_by_input_ids(batches: Iterator[Columns]) -> Iterator[tuple]:
        for prev_ids, ids, counts in batches:
            yield input_ids[prev_ids.to_numpy()] * n_inputs + input_ids[
                ids.to_numpy()
            ], counts

    bigram_counts = _sum_to_dense_vector(
        map_partitions(bigrams_df, key_by_input_ids, "slot int, value double"),
        n_inputs**2,
    ).reshape(n_inputs, n_inputs)
    in_class_probs = unigram_counts / np.bincount(class_ids, unigram_counts)[class_ids]
    prob_mass = np.full((n_inputs, architecture.classes), 1e-30)
    np.add.at(prob_mass, (input_ids, class_ids), in_class_probs)
    lifts = BIGRAM_PRIOR_COUNT + bigram_counts / prob_mass.sum(axis=1)
    return (
        np.log(in_class_probs),
        np.log(lifts).astype(np.float32),
        np.log(lifts @ prob_mass).astype(np.float32),
    )


def _assign_input_ids(
    unigram_counts: np.ndarray, is_word_start: np.ndarray, size: int
) -> np.ndarray:
    """Give frequent subwords unique input ids. Bucket the rest into the last quarter of ids, split by `is_word_start`."""
    ranks = np.argsort(np.argsort(-unigram_counts, kind="stable")) + START_ID + 1
    n_shared = size // 4
    return np.where(
        ranks < size - n_shared,
        ranks,
        size - n_shared + (2 * ranks + is_word_start) % n_shared,
    ).astype(np.int32)


def _assign_classes(
    unigram_counts: np.ndarray, is_word_start: np.ndarray, end_id: int, size: int
) -> np.ndarray:
    """Bin word-initial and continuation subwords into separate classes by frequency. Class 0 is reserved for EOS."""
    class_ids = np.zeros(len(unigram_counts), np.int32)
    for mask, bins in zip(
        (is_word_start, ~is_word_start), np.array_split(np.arange(1, size), 2)
    ):
        remaining = np.setdiff1d(np.flatnonzero(mask), end_id)
        remaining = remaining[np.argsort(-unigram_counts[remaining], kind="stable")]
        for bin_idx, class_id in enumerate(bins):
            class_ids[remaining] = class_id
            cum_counts = np.cumsum(unigram_counts[remaining])
            remaining = remaining[
                max(
                    np.searchsorted(
                        cum_counts,
                        cum_counts[-1:].sum() / (len(bins) - bin_idx),
                        "right",
                    ),
                    1,
                ) :
            ]
    return class_ids


def _train_and_average(
    model: LanguageModel, encoded_df: DataFrame, learning_rate: float, seed: int
) -> LanguageModel:
    """Train one replica per partition and average their parameters, weighted by the number of training windows."""

    def train_partition(batches: Iterator[Columns]) -> Iterator[tuple]:
        parameters = model.parameters.copy()
        rng = np.random.default_rng(seed)
        n_windows = 0
        network = Network(model.architecture, parameters)
        optimizer = Adam(parameters)
        for encodings in (
            ids[rows]
            for ids, sizes in batches
            for rows in slice_by_size(sizes.to_numpy(), SLICE_BYTES)
        ):
            windows, *_ = model.windows(encodings)
            shuffled = rng.permutation(len(windows.opens))
            with row_by_row():
                for batch in windows.take(shuffled).batches(_TRAINING_WINDOWS):
                    optimizer.step(network.gradient(batch), learning_rate)
            n_windows += len(shuffled)
        if n_windows:
            yield np.arange(len(parameters) + 1), np.append(parameters, 1.0) * n_windows

    train_df = encoded_df.select(f"{_ENCODING_COLUMN}.ids", f"{_ENCODING_COLUMN}.size")
    sums = _sum_to_dense_vector(
        map_partitions(train_df, train_partition, "slot int, value double"),
        len(model.parameters) + 1,
    )
    return (
        replace(model, parameters=(sums[:-1] / sums[-1]).astype(np.float32))
        if sums[-1]
        else model
    )


def _sum_to_dense_vector(entries_df: DataFrame, size: int) -> np.ndarray:
    """Sum ``value`` by ``slot`` and collect the result as a dense vector of length `size`."""
    slots, sums = entries_df.groupBy("slot").sum("value").toArrow().columns
    return np.bincount(slots.to_numpy(), sums.to_numpy(), size)
