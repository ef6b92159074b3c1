"""Tests for winnowing in Spark expressions against a rolling-hash reference implementation."""

import re
from random import Random

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.builders import get_query_plan, collect_sorted_tuples
from tests.llm.corpus import make_df, generate_text
from tracemill.llm.winnowing import (
    CHARACTER_UNIT_PATTERN,
    format_fingerprints,
    jaccard_similarity,
    shared_positions,
    winnow,
    with_fingerprints,
)

PAIR_SCHEMA = "left string, right string"


def reference_winnow(words: list[str], k: int, window: int) -> list[tuple[int, int]]:
    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> 64 - bits) % 2**64

    word_hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words] + [
        0
    ] * (k - len(words))
    rolling_hash, kgram_hashes = 0, []
    for pos, word_hash in enumerate(word_hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ word_hash
            ^ (rotate_left(word_hashes[pos - k], k) if pos >= k else 0)
        )
        kgram_hashes.append(rolling_hash >> 9)
    candidates = [
        (kgram_hash, -pos) for pos, kgram_hash in enumerate(kgram_hashes[k - 1 :])
    ]
    window_minima = dict.fromkeys(
        min(candidates[start : start + window])
        for start in range(max(len(candidates) - window + 1, 1))
    )
    return [(kgram_hash, -neg_pos) for kgram_hash, neg_pos in window_minima if words]


@pytest.mark.parametrize(("k", "window"), [(5, 8), (1, 1), (7, 3), (2, 13)])
def test_fingerprints_are_rightmost_minima_of_rolling_hashes(spark, k, window):
    texts_with_ties = ["same " * 40, " ".join(Random(0).choices("ab", k=200))]
    texts = [
        None,
        "",
        " \n",
        "Upper\tCASE  É",
        *texts_with_ties,
        *(generate_text(1, word_count) for word_count in [*range(1, 16), 20_000]),
    ]
    result_df = with_fingerprints(
        make_df(spark, [(None, text) for text in texts * 2], clashing="fingerprints"),
        k,
        window,
    )
    rows = result_df.collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert [
            tuple(fingerprint) for fingerprint in row.fingerprints
        ] == reference_winnow((row.text or "").lower().split(), k, window)
    assert not re.search("Python|Exchange|Generate", get_query_plan(result_df))


def test_always_locates_shared_passage_at_guarantee_threshold(spark):
    def make_words(prefix: str, count: int) -> list[str]:
        return [f"{prefix}{i}" for i in range(count)]

    passages = {shift: make_words(f"shared{shift}-", 5 + 8 - 1) for shift in range(100)}
    rows = [
        (
            make_words("a", 3) + passage + make_words("b", 9),
            make_words("c", shift) + passage,
            shift,
        )
        for shift, passage in passages.items()
    ]
    texts = [(" ".join(left), " ".join(right), shift) for left, right, shift in rows]
    pairs_df = make_df(spark, texts, f"{PAIR_SCHEMA}, shift int")
    fingerprints_df = pairs_df.withColumns(
        {side: winnow(col(side)) for side in ("left", "right")}
    )
    for shift, matches in fingerprints_df.select(
        "shift", shared_positions(col("left"), col("right"))
    ).collect():
        assert {match.right - match.left for match in matches} == {shift - 3}


def test_jaccard_similarity_reflects_text_overlap(spark):
    text_a = generate_text(1, 1000)
    text_b = generate_text(2, 1000)
    rows = [
        (text_a, text_a.upper()),
        (None, ""),
        (text_a, None),
        (text_a, text_b),
        (text_a, f"{generate_text(1, 500)} {generate_text(2, 500)}"),
    ]
    similarities = (
        make_df(spark, rows, PAIR_SCHEMA)
        .select(jaccard_similarity(winnow(col("left")), winnow(col("right"))))
        .collect()
    )
    assert [value for (value,) in similarities] == [
        1,
        1,
        0,
        0,
        pytest.approx(1 / 3, abs=0.04),
    ]


def test_default_tokenization_matches_character_tokenization_for_chinese(spark):
    pairs_df = make_df(spark, [("漢字漢字文本", "漢 字漢 字文本")], PAIR_SCHEMA)
    word_fingerprints = winnow(col("left"), 2, 1)
    char_fingerprints = winnow(col("right"), 2, 1, CHARACTER_UNIT_PATTERN)
    ((left, right),) = collect_sorted_tuples(
        pairs_df.select(
            format_fingerprints(word_fingerprints).alias("left"),
            format_fingerprints(char_fingerprints).alias("right"),
        )
    )
    assert left == right and re.fullmatch(r"([0-9A-F]+)@0 \w+@1 \1@2 \w+@3 \w+@4", left)
    assert with_fingerprints(make_df(spark, [])).isEmpty()
