"""Tests for word and subword tokenization."""

import os
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, words_of
from tracemill.llm import subwords
from tracemill.llm.tasks import slice_text_batches
from tracemill.llm.words import split_words

TOKENIZER_DEFINITION = subwords.read_tokenizer(None, subwords.BYTE_BPE_FILE)
TOKENIZER = Tokenizer.from_buffer(TOKENIZER_DEFINITION)
TOKENIZER.encode_special_tokens = True

TRICKY_TEXTS = st.lists(
    st.none() | st.text("aSt1.'!  \n\n\t\r\x0b\x1c\x85\xa0\u2003é漢", max_size=20),
    max_size=5,
)


def encode_to_id_lists(texts: list[str | None]) -> list[list[int]]:
    ids, offsets = subwords.encode_byte_bpe(
        TOKENIZER_DEFINITION, pa.array(texts, pa.string())
    )
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


def threads_started_by_encoding(text: str) -> int:
    threads_before = len(os.listdir("/proc/self/task"))
    encode_to_id_lists([text])
    return len(os.listdir("/proc/self/task")) - threads_before


@given(TRICKY_TEXTS)
@settings(database=None, deadline=None)
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    assert [
        flat_words[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ] == list(map(words_of, texts))


@given(TRICKY_TEXTS)
@settings(database=None, deadline=None, max_examples=1000)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_to_id_lists(texts) == [
        TOKENIZER.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_encoding_starts_no_threads_with_parallelism_enabled(monkeypatch):
    monkeypatch.setenv("RAYON_NUM_THREADS", "64")
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "true")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        assert (
            pool.submit(threads_started_by_encoding, generate_text(1, 500)).result()
            == 0
        )


def test_encoding_ignores_saved_truncation_and_padding():
    fixed_length_tokenizer = Tokenizer.from_buffer(TOKENIZER_DEFINITION)
    text = generate_text(1, 200)
    fixed_length_tokenizer.enable_truncation(16)
    fixed_length_tokenizer.enable_padding(length=16)
    ids, _ = subwords.encode_byte_bpe(
        fixed_length_tokenizer.to_str().encode(), pa.array([text])
    )
    assert ids.tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(subwords, "MOST_CACHED_BYTES", 300)
    for text in [
        *filter(None, EDGE_CASE_TEXTS),
        generate_text(1, 500),
        generate_text(2, 500),
        "x" * 5000,
    ]:
        assert encode_to_id_lists([text]) == [
            TOKENIZER.encode(text, add_special_tokens=False).ids
        ]


def test_cache_lookup_scans_only_candidate_words(monkeypatch):
    words = [
        *map(str, range(5000)),
        "",
        *(f"the same {middle} at both ends" for middle in "abc"),
    ]
    word_to_id = {word: i for i, word in enumerate(words)}
    encoder = subwords.CachedWordEncoder(
        lambda batch: [[word_to_id[word]] for word in batch]
    )
    original_index_in = pc.index_in
    scan_sizes = []

    def encode(batch: list[str]) -> list[int]:
        return encoder.ids(
            pa.array(batch), np.arange(len(batch)), np.array([0, len(batch)])
        )[0].tolist()

    encode(words[:-1])
    monkeypatch.setattr(
        pc,
        "index_in",
        lambda values, value_set: scan_sizes.append(len(values))
        or original_index_in(values, value_set),
    )
    assert encode([words[-1], "7", words[-2], ""]) == [5003, 7, 5002, 5000]
    assert 0 < sum(scan_sizes) < 10


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        subwords.byte_bpe_encoder(subwords.read_tokenizer(None, "word_bpe_49k.json"))


def test_slicing_limits_batch_size_without_splitting_texts():
    texts = pa.array(["ab", None, "cd", "much too long", "e", "f"])
    batches = [columns[0].to_pylist() for columns in slice_text_batches([[texts]], 4)]
    assert batches == [["ab", None, "cd"], ["much too long"], ["e", "f"]]
