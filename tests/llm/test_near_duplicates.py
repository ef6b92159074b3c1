"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.builders import collect_sorted_tuples
from tests.comparison import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text, words_of
from tracemill.llm import near_duplicates
from tracemill.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tracemill.llm.odd_sketch import (
    Screen,
    estimate_similarity,
    compute_minhashes,
    build_odd_sketches,
)
from tracemill.llm.queries import near_duplicate_documents
from tracemill.plans.plain_sql import load_sql


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def make_overlapping_corpus() -> list[tuple]:
    rng = Random(3)
    base = generate_text(1, 120).split()
    variants = []
    for _ in range(60):
        words = list(rng.choice([base, base, *variants[-4:]]))
        for position in rng.sample(range(120), rng.randint(1, 4)):
            words[position] = f"edit{rng.random()}"
        variants.append(words)
    chain = [
        make_numbered_words("link", start, start + 60) for start in range(0, 60, 3)
    ]
    # Sharing 17 of 20 shingles exactly meets the Jaccard threshold; 28 of 33 falls just below it.
    borderline = [
        make_numbered_words("at", 0, 21),
        make_numbered_words("at", 0, 24),
        make_numbered_words("under", 0, 32),
        make_numbered_words("under", 0, 37),
    ]
    short = ["a b", "A  B", "b a", "a b c d e", "a a a a a", "a a a a a a a", "É", "é"]
    long = [generate_text(2, 30_000), generate_text(2, 29_000)]
    texts = [
        *map(" ".join, variants),
        *[" ".join(base)] * 40,
        *chain,
        *borderline,
        *short,
        *long,
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -20))


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    words_by_doc = {doc_id: words_of(text) for doc_id, text in rows}
    shingles = {
        doc_id: {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
        for doc_id, words in words_by_doc.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 85 * len(
            shingles[a] | shingles[b]
        ):
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id in shingles
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_clusters_match_brute_force(spark, request, monkeypatch, crowded):
    if crowded:
        request.getfixturevalue("small_limits")
        monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 4)
    rows = make_overlapping_corpus()
    docs = make_df(
        spark, [*rows, *rows[:9], (None, "a b")], clashing="bands leader salt"
    )
    assert collect_sorted_tuples(
        cluster_near_duplicates(docs, 0.85).drop("n_rows")
    ) == brute_force_clusters(rows)


def test_large_group_just_below_threshold_skips_blockwise_comparison(
    spark, monkeypatch
):
    rng, texts = Random(4), []
    for i in range(500):
        words = make_numbered_words("word", 0, 100).split()
        words[rng.randrange(5, 45)] = words[rng.randrange(55, 95)] = f"edit{i}"
        texts += [" ".join(words), " ".join(words[:-1])][: 1 + (i < 30)]
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(
        near_duplicates,
        "_last_seats",
        lambda unresolved: pytest.fail("Strays were left."),
    )
    rows = list(enumerate(texts))
    assert collect_sorted_tuples(
        cluster_near_duplicates(make_df(spark, rows), 0.85).drop("n_rows")
    ) == brute_force_clusters(rows)


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rows = [
        (5, generate_text(1, 100)),
        (2, generate_text(1, 98)),
        (2, generate_text(1, 98)),
        (3, None),
        (4, None),
        (None, "x"),
        (6, "x"),
    ]
    docs = make_df(spark, rows, clashing="kept n_rows").select(
        "kept", "text", "doc_id", "n_rows"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (2,),
        (3,),
        (4,),
        (6,),
    ]


def test_empty_input_produces_empty_output(spark):
    assert drop_near_duplicates(make_df(spark, [])).isEmpty()


def test_sample_corpus_result_matches_reference_sql(spark, sample_dir):
    sql = load_sql("tracemill.llm", "near_duplicate_documents")
    assert_matches_sql(near_duplicate_documents(spark, sample_dir), sql, sample_dir)


@pytest.mark.parametrize(
    ("similarity", "error"), [(0.8, 0.035), (0.9, 0.025), (0.98, 0.012), (1.0, 0)]
)
def test_sketch_error_decreases_as_similarity_increases(similarity, error):
    unions = np.random.default_rng(0).integers(0, 2**64, (300, 1000), np.uint64)
    n_exclusive = round(500 * (1 - similarity))
    left, right = (
        compute_minhashes(list(sets))
        for sets in (unions[:, n_exclusive:], unions[:, : 1000 - n_exclusive])
    )
    estimates = estimate_similarity(build_odd_sketches(left), build_odd_sketches(right))
    candidate_filter = Screen.for_threshold(similarity)

    assert (
        estimates.mean() == pytest.approx(similarity, abs=0.005)
        and estimates.std() <= error
    )
    assert (
        estimates.min()
        >= candidate_filter.least_estimate
        > similarity - 5 * error - 0.025
    )
    assert (
        (candidate_filter.band_keys(left) == candidate_filter.band_keys(right))
        .any(axis=1)
        .all()
    )
