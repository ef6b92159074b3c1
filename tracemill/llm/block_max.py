"""BM25 top-k search over inverted index shards using block-max WAND (Ding and Suel, 2011).

Each query tracks a threshold, the score of its k-th best document so far, and fully scores a document only if two upper
bounds reach it: the sum of the maximum scores of the posting lists that may contain it (the WAND pivot test), and then
the sum of those lists' maximum scores in the document's block. The threshold rises as better documents are found.

Advancing cursors one posting at a time would be far too slow in Python, so both tests are vectorized across documents.
Short lists, averaging at most one posting per block, are scored first, with exact scores in place of block maxima. Long
lists are never traversed per query; they are only probed for the documents that pass both tests.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracemill.llm.arrays import (
    lengths_to_offsets,
    count_values,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from tracemill.llm.words import WHITESPACE_AND_PUNCTUATION, hash_strings, split_words

BLOCK_SIZE = 8

# Floating-point summation order differs between shards. Round scores to this precision so ties are consistent.
DECIMALS = 6

_SCORE_TOLERANCE = 10.0**-DECIMALS


class Postings(NamedTuple):
    """A forward index: `terms` and their `counts`, grouped by document, plus the document `lengths`."""

    terms: np.ndarray
    counts: np.ndarray
    n_terms: np.ndarray
    lengths: np.ndarray


def build_postings(texts: pa.Array) -> Postings:
    """Count terms per document. Terms are hashes of lowercased words, split on ASCII whitespace and punctuation."""
    words = split_words(pc.utf8_lower(texts), WHITESPACE_AND_PUNCTUATION)
    keys, counts = count_values(
        offsets_to_parent_indices(words.bounds) << 32 | words.codes
    )
    terms = hash_strings(words.vocabulary).view(np.int64)[keys & 2**32 - 1]
    n_terms = np.bincount(keys >> 32, minlength=len(texts))
    return Postings(terms, counts.astype(np.int32), n_terms, np.diff(words.bounds))


class Shard(NamedTuple):
    """An inverted index shard: sorted `terms`, with their posting lists concatenated in `documents` and `counts`.

    Documents are numbered in length order, so each block holds similar documents and its upper bounds are tight.
    """

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray
    documents: np.ndarray
    counts: np.ndarray

    @classmethod
    def invert(cls, doc_ids: np.ndarray, batches: Sequence[Postings]) -> "Shard":
        terms, counts, n_terms, lengths = map(np.concatenate, zip(*batches))
        by_length = np.argsort(lengths, kind="stable")
        posting_order = concat_ranges(
            lengths_to_offsets(n_terms)[by_length], n_terms[by_length]
        )
        terms = terms[posting_order]
        counts = counts[posting_order]
        by_term = np.argsort(terms, kind="stable")
        terms, counts = terms[by_term], counts[by_term]
        documents = np.repeat(
            np.arange(len(lengths), dtype=np.int32), n_terms[by_length]
        )[by_term]
        offsets = find_run_offsets(terms)
        return cls(
            doc_ids[by_length],
            lengths[by_length],
            terms[offsets[:-1]],
            np.diff(offsets),
            documents,
            counts,
        )


class QueryBatch(NamedTuple):
    """Encoded queries. Query ``i`` has the terms ``codes[bounds[i]:bounds[i + 1]]``, which index the sorted `vocabulary` and `idf`."""

    ids: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: np.ndarray
    idf: np.ndarray


class Bm25(NamedTuple):
    k1: float
    b: float
    mean_length: float

    def saturations(self, shard: Shard) -> np.ndarray:
        """Return the BM25 term frequency component of each posting, before IDF weighting."""
        norms = self.k1 * (1 - self.b + self.b * shard.lengths / self.mean_length)
        return shard.counts * (self.k1 + 1) / (shard.counts + norms[shard.documents])


class ScoredPostingLists:
    """A shard's posting lists for a query batch, with per-posting scores and upper bounds for the long lists."""

    def __init__(self, shard: Shard, queries: QueryBatch, bm25: Bm25):
        term_indices = np.searchsorted(shard.terms, queries.vocabulary)
        found = np.append(shard.terms, 0)[term_indices] == queries.vocabulary
        starts = lengths_to_offsets(shard.frequencies)[term_indices]
        lengths = np.append(shard.frequencies, 0)[term_indices] * found
        self._shard = shard
        self._scores = bm25.saturations(shard)
        self._scores[concat_ranges(starts, lengths)] *= np.repeat(queries.idf, lengths)

        n_blocks = -(-len(shard.doc_ids) // BLOCK_SIZE)
        is_long = lengths > n_blocks
        self._starts = starts
        self._short_lengths = np.where(is_long, 0, lengths)
        self._columns = np.where(is_long, np.cumsum(is_long) - 1, -1)
        self.long_lists = np.zeros((n_blocks * BLOCK_SIZE, is_long.sum()))
        for column, term_slice in enumerate(
            map(slice, starts[is_long], (starts + lengths)[is_long])
        ):
            self.long_lists[shard.documents[term_slice], column] = self._scores[
                term_slice
            ]
        self.block_maxima = (
            self.long_lists.reshape(n_blocks, BLOCK_SIZE, is_long.sum())
            .max(axis=1)
            .T.copy()
        )
        self.list_maxima = self.block_maxima.max(axis=1)

    def short_scores(self, codes: np.ndarray) -> np.ndarray:
        """Return each document's partial score from the short posting lists for the given term `codes`."""
        postings = concat_ranges(self._starts[codes], self._short_lengths[codes])
        return np.bincount(
            self._shard.documents[postings],
            self._scores[postings],
            len(self._shard.doc_ids),
        )

    def long_columns(self, codes: np.ndarray) -> np.ndarray:
        columns = self._columns[codes]
        return columns[columns >= 0]


class Searcher:
    """Tracks the top `k` documents per query across the shards searched so far. Unfilled slots have a score of 0."""

    def __init__(self, queries: QueryBatch, k: int, bm25: Bm25):
        self.queries, self.k, self.bm25 = queries, k, bm25
        self.doc_ids = np.zeros((len(queries.ids), k), np.int64)
        self.scores = np.zeros((len(queries.ids), k))
        self.fully_scored = 0

    def search(self, shard: Shard) -> None:
        posting_lists = ScoredPostingLists(shard, self.queries, self.bm25)
        for query_idx, codes in enumerate(
            np.split(self.queries.codes, self.queries.bounds[1:-1])
        ):
            self._search_lists(query_idx, codes, posting_lists, shard.doc_ids)

    def _search_lists(
        self,
        query_idx: int,
        codes: np.ndarray,
        posting_lists: ScoredPostingLists,
        doc_ids: np.ndarray,
    ) -> None:
        partial_scores = posting_lists.short_scores(codes)
        long_columns = posting_lists.long_columns(codes)
        pivots = np.flatnonzero(
            partial_scores
            > self._floor(query_idx) - posting_lists.list_maxima[long_columns].sum()
        )
        upper_bounds = (
            partial_scores[pivots]
            + posting_lists.block_maxima[long_columns].sum(axis=0)[pivots // BLOCK_SIZE]
        )
        batch_size = 4 * self.k
        while (is_candidate := upper_bounds > self._floor(query_idx)).any():
            pivots = pivots[is_candidate]
            upper_bounds = upper_bounds[is_candidate]
            # Start with the highest partial scores, as those documents are the most likely to raise the threshold.
            order = np.argpartition(
                -partial_scores[pivots], min(batch_size, len(pivots) - 1)
            )
            batch_docs = pivots[order[:batch_size]]
            remaining = order[batch_size:]
            scores = partial_scores[batch_docs] + posting_lists.long_lists[
                batch_docs[:, None], long_columns
            ].sum(axis=1)
            self._admit(query_idx, doc_ids[batch_docs], scores.round(DECIMALS))
            pivots = pivots[remaining]
            upper_bounds = upper_bounds[remaining]
            batch_size = 8 * batch_size

    def _floor(self, query_idx: int) -> float:
        """Return the pruning threshold, just below the k-th best score because a tied document may still win on id."""
        return max(self.scores.item(query_idx, -1) - _SCORE_TOLERANCE, 0)

    def _admit(self, query_idx: int, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        self.fully_scored += len(scores)
        meets_threshold = scores >= self.scores[query_idx, -1]
        doc_ids = np.append(self.doc_ids[query_idx], doc_ids[meets_threshold])
        scores = np.append(self.scores[query_idx], scores[meets_threshold])
        top_k = np.lexsort((doc_ids, -scores))[: self.k]
        self.doc_ids[query_idx], self.scores[query_idx] = doc_ids[top_k], scores[top_k]
