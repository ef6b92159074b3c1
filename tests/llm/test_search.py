"""Tests for BM25 search against brute-force scoring of every query-document pair."""

import math
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text
from tracemill.llm.arrays import lengths_to_offsets
from tracemill.llm.block_max import Bm25, QueryBatch, Searcher, Shard, build_postings
from tracemill.llm.search import build_index, search

QUERY_SCHEMA = "query_id long, text string"


def count_terms(text: str | None) -> Counter:
    return Counter(
        re.findall(
            f"[^{re.escape(string.whitespace + string.punctuation)}]+",
            (text or "").lower(),
        )
    )


def brute_force_search(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    doc_term_counts = [
        (doc_id, count_terms(text)) for doc_id, text in docs if doc_id is not None
    ]
    doc_frequencies = Counter(term for _, terms in doc_term_counts for term in terms)
    idf = {
        term: math.log(1 + (len(doc_term_counts) - n + 0.5) / (n + 0.5))
        for term, n in doc_frequencies.items()
    }
    mean_length = sum(terms.total() for _, terms in doc_term_counts) / len(
        doc_term_counts
    )

    def score(query_terms: Counter, terms: Counter) -> float:
        norm = 1.2 * (0.25 + 0.75 * terms.total() / mean_length)
        return round(
            sum(
                idf[term] * terms[term] * 2.2 / (terms[term] + norm)
                for term in query_terms & terms
            ),
            6,
        )

    matches = []
    for query_id, query_terms in sorted(
        (query_id, count_terms(text)) for query_id, text in queries
    ):
        top_k = sorted(
            (-score(query_terms, terms), doc_id) for doc_id, terms in doc_term_counts
        )[:k]
        matches += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return matches


def test_ranking_matches_brute_force_across_shards_and_query_batches(spark, tmp_path):
    texts = [
        *(generate_text(seed, 3 + seed % 60) for seed in range(300)),
        *EDGE_CASE_TEXTS,
        *[generate_text(7, 10)] * 20,
        generate_text(0, 50_000),
    ]
    docs = [*enumerate(texts, -5), (3, texts[8]), (None, texts[0])]
    queries = list(
        enumerate([*texts[::10], *EDGE_CASE_TEXTS, "unheard", texts[-1], texts[7]], -2)
    )
    index = build_index(
        make_df(spark, docs, clashing="terms score").repartition(7),
        str(tmp_path),
        shard_postings=100,
    )
    result_df = search(
        index,
        make_df(spark, [*queries, queries[1], (None, "one")], QUERY_SCHEMA, "n batch"),
        k=5,
        batch_terms=600,
    )

    assert index.n_shards == 7
    assert collect_sorted_tuples(result_df) == [
        pytest.approx(match, abs=2e-6) for match in brute_force_search(docs, queries, 5)
    ]


def test_pruning_skips_most_documents_without_changing_top_k():
    docs = [(seed, generate_text(seed, 20 + seed % 100)) for seed in range(2000)]
    queries = [(seed, generate_text(5000 + seed, 12)) for seed in range(20)]
    shard = Shard.invert(
        np.arange(2000), [build_postings(pa.array([text for _, text in docs]))]
    )
    query_postings = build_postings(pa.array([text for _, text in queries]))
    doc_frequencies = shard.frequencies
    idf = np.log1p((2000 - doc_frequencies + 0.5) / (doc_frequencies + 0.5))
    term_indices = np.searchsorted(shard.terms, query_postings.terms)
    query_batch = QueryBatch(
        np.arange(20),
        lengths_to_offsets(query_postings.n_terms),
        term_indices,
        shard.terms,
        idf,
    )
    searcher = Searcher(query_batch, 10, Bm25(1.2, 0.75, shard.lengths.mean()))
    searcher.search(shard)

    assert searcher.doc_ids.ravel().tolist() == [
        doc_id for _, _, doc_id, _ in brute_force_search(docs, queries, 10)
    ]
    assert searcher.fully_scored < 0.25 * len(docs) * len(queries)


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")], [(1, "other")]])
def test_returns_no_results_when_query_terms_are_not_indexed(spark, tmp_path, docs):
    assert search(
        build_index(make_df(spark, docs), str(tmp_path)),
        make_df(spark, [(1, "word")], QUERY_SCHEMA),
    ).isEmpty()
