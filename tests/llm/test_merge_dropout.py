"""Tests that SentencePiece encoding matches the library without dropout, varies with dropout, and is always lossless."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.builders import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text
from tracemill.llm import merge_dropout
from tracemill.llm.merge_dropout import (
    SPACE_MARKER,
    decode_pieces,
    encode_pieces,
    load_pieces,
)
from tracemill.llm.subwords import SENTENCEPIECE_FILE, read_tokenizer

MODEL = read_tokenizer(None, SENTENCEPIECE_FILE)
REFERENCE_PROCESSOR = SentencePieceProcessor(model_proto=MODEL)
TEXTS = [
    *(text or "" for text in EDGE_CASE_TEXTS),
    generate_text(1, 300),
    " " * 700,
    "a" * 3001,
    generate_text(2, 200).replace(" ", ""),
]


def encode(texts: list[str], dropout: float, key: int = 0) -> list[list[int]]:
    return (
        load_pieces(MODEL)
        .encode(texts, np.full(len(texts), key << 40, np.uint64), dropout)
        .to_pylist()
    )


def test_ids_match_sentencepiece_without_dropout():
    texts = [text.replace(SPACE_MARKER, "") for text in TEXTS]
    assert encode(texts, 0.0) == REFERENCE_PROCESSOR.encode(texts)


@given(
    st.lists(st.text() | st.text("the \n\u2581"), min_size=1, max_size=4),
    st.floats(0, 1),
)
@settings(database=None, deadline=None)
def test_sentencepiece_decodes_any_segmentation_to_original_text(texts, dropout):
    assert [REFERENCE_PROCESSOR.decode(ids) for ids in encode(texts, dropout)] == texts


def test_scan_and_heap_implementations_drop_same_merges(monkeypatch):
    monkeypatch.setattr(merge_dropout, "_LONGEST_SCANNED_RUN", 10**6)
    scan_ids = encode(TEXTS, 0.3)
    monkeypatch.setattr(merge_dropout, "_LONGEST_SCANNED_RUN", 0)
    assert [encode([text], 0.3)[0] for text in TEXTS] == scan_ids


def test_chunking_long_texts_does_not_change_ids(monkeypatch):
    unchunked_ids = encode(TEXTS, 0.3)
    monkeypatch.setattr(merge_dropout, "_CHARACTERS_AT_ONCE", 7)
    assert encode(TEXTS, 0.3) == unchunked_ids


def test_merges_are_dropped_at_configured_rate():
    # Each word has exactly one candidate merge: its leading space with its letter.
    (ids,) = encode([" ".join("a" * 10_000)], 0.25)
    assert len(ids) - 10_000 == pytest.approx(2500, abs=150)
    assert len(encode(["unmerged"], 1.0)[0]) == len(" unmerged")
    assert (
        len({tuple(encode(["internationally"], 0.2, key)[0]) for key in range(50)}) > 10
    )


def test_rows_round_trip_regardless_of_partitioning(spark):
    rows = [
        *enumerate([None, *TEXTS, generate_text(3, 40_000)]),
        (9, TEXTS[8]),
        (None, "one"),
    ]
    docs = make_df(spark, rows, clashing="ids n_tokens lossless")
    encoded_df = encode_pieces(docs)
    expected_df = make_df(spark, [(doc_id, text or "") for doc_id, text in rows])

    assert collect_sorted_tuples(
        decode_pieces(encoded_df.drop("text")), "doc_id", "text"
    ) == collect_sorted_tuples(expected_df)
    assert encoded_df.filter("NOT lossless OR n_tokens != size(ids)").isEmpty()
    assert (
        collect_sorted_tuples(encode_pieces(docs.repartition(2)))
        == collect_sorted_tuples(encoded_df)
        != collect_sorted_tuples(encode_pieces(docs, seed=1))
    )
    assert encode_pieces(make_df(spark, [])).isEmpty()


def test_decode_handles_special_ids_invalid_ids_and_partial_utf8(spark):
    word_ids = REFERENCE_PROCESSOR.encode("word")
    lead_byte_id = REFERENCE_PROCESSOR.piece_to_id("<0xC3>")
    ids_df = make_df(
        spark,
        [(None,), ([1, *word_ids, None, -7, 10**6, 2],), ([lead_byte_id],)],
        "ids array<int>",
    )
    assert collect_sorted_tuples(decode_pieces(ids_df), "text") == [
        ("",),
        ("word",),
        ("\ufffd",),
    ]
