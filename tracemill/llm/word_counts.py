"""Exact corpus word counts and unigram baseline scores for language model evaluation."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    lit,
    log10,
    octet_length,
    when,
)

from tracemill.llm.arrays import count_values, offsets_to_parent_indices
from tracemill.llm.tasks import Columns, map_partitions, slice_text_batches
from tracemill.llm.words import split_words_flat, split_words
from tracemill.sources.scratch import IterationCheckpoints

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

# Number of most frequent words sent to every task. Any other word accounts for under 1/100,000 of all tokens, so it
# cannot be a hot join key.
COMMON_WORDS = 100_000
_MAX_COMMON_WORD_LENGTH = 100

_MAX_PENDING_BYTES = 32 << 20


@dataclass(frozen=True)
class WordCounts:
    """A `table` of each ``word`` and its count ``n``, along with the total and distinct token counts."""

    table: DataFrame
    n_tokens: int
    n_distinct: int


def count_words(docs: DataFrame) -> WordCounts:
    """Count the words in ``text``, split on ASCII whitespace and ASCII-lowercased, plus one `END_TOKEN` per row."""

    def count_partition(batches: Iterator[Columns]) -> Iterator[list]:
        pending = []
        for (texts,) in slice_text_batches(batches):
            words = split_words(texts)
            pending.append(
                pa.table({"word": words.vocabulary, "n": np.bincount(words.codes)})
            )
            pending.append(pa.table({"word": [END_TOKEN], "n": [len(texts)]}))
            if sum(part.nbytes for part in pending) > _MAX_PENDING_BYTES:
                yield _merge_partial_counts(pending)
                pending = []
        if pending:
            yield _merge_partial_counts(pending)

    partial_counts = map_partitions(
        docs.select("text"), count_partition, "word string, n long"
    )
    # Each task has already pre-aggregated its counts, so repartition first to skip Spark's map-side aggregation.
    counts = (
        partial_counts.repartition("word").groupBy("word").agg(F.sum("n").alias("n"))
    )
    table, totals = IterationCheckpoints("words").advance(
        counts, F.sum("n").alias("tokens")
    )
    return WordCounts(table, totals["tokens"] or 0, totals["rows"])


def compute_unigram_scores(
    docs: DataFrame, counts: WordCounts, smoothing: float = 0.5
) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score`` (log10 probability) per ``doc_id``.

    `smoothing` is added to every count, including that of a single unknown word. Common words are looked up map-side,
    and only the rest are joined with the counts. A null text contributes only `END_TOKEN`, and rows with the same id
    are summed.
    """
    short_words = counts.table.filter(octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    common = (
        short_words.orderBy(col("word") != END_TOKEN, desc("n"), "word")
        .limit(COMMON_WORDS)
        .toArrow()
    )
    common_words = common["word"].combine_chunks()
    common_counts = np.append(common["n"].to_numpy(), 0)
    common_log_counts = np.log10(common_counts + smoothing)
    end_count = common_counts[0]

    def look_up_common_words(batches: Iterator[Columns]) -> Iterator[tuple]:
        for texts, doc_ids in slice_text_batches(batches):
            words, offsets, _ = split_words_flat(texts)
            ranks = pc.index_in(words, common_words).fill_null(-1).to_numpy()
            text_idx = offsets_to_parent_indices(offsets)
            is_common = ranks >= 0
            rare_idx = np.flatnonzero(ranks < 0)
            n_common = np.diff(offsets - np.searchsorted(rare_idx, offsets))
            log_sums = (
                np.bincount(text_idx, common_log_counts[ranks] * is_common, len(texts))
                + common_log_counts[0]
            )
            yield doc_ids, pa.nulls(len(texts), pa.string()), n_common + 1, n_common + (
                end_count > 0
            ), log_sums
            encoded = words.take(rare_idx).dictionary_encode()
            keys, rare_counts = count_values(
                text_idx[rare_idx] << 32 | encoded.indices.to_numpy()
            )
            null_columns = pa.nulls(len(keys), pa.int64()), pa.nulls(
                len(keys), pa.float64()
            )
            yield doc_ids.take(keys >> 32), encoded.dictionary.take(
                keys & 2**32 - 1
            ), rare_counts, *null_columns

    schema = "doc_id long, word string, uses long, known long, logs double"
    occurrences = map_partitions(
        docs.select("text", col("doc_id").cast("long")), look_up_common_words, schema
    )
    # Salt the common-word summary rows with per-document join keys to avoid skew. These keys never match a word.
    salted = occurrences.withColumn(
        "word", coalesce("word", concat_ws(" ", lit(" "), "doc_id"))
    )
    # Each task has far fewer count rows than occurrence rows, so a shuffle hash join is cheaper than a sort-merge join.
    joined = salted.join(counts.table.hint("shuffle_hash"), "word", "left").fillna(
        0, "n"
    )
    n_known = coalesce("known", when(col("n") > 0, col("uses")).otherwise(0))
    log_sums = coalesce("logs", col("uses") * log10(col("n") + smoothing))
    log_total = float(np.log10(counts.n_tokens + smoothing * (counts.n_distinct + 1)))
    return joined.groupBy("doc_id").agg(
        F.sum("uses").alias("n_tokens"),
        F.sum(n_known).alias("n_known"),
        (F.sum(log_sums) - F.sum("uses") * log_total).alias("base_score"),
    )


def _merge_partial_counts(partial_counts: list[pa.Table]) -> list[pa.Array]:
    sums = (
        pa.concat_tables(partial_counts)
        .group_by("word", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return [sums[name].combine_chunks() for name in ("word", "n_sum")]
