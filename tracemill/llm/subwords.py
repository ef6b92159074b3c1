"""Wrappers around public tokenizers that speed up encoding with a per-worker cache of distinct words.

Tokenizers are sent to tasks as serialized bytes, so executors do not need access to the tokenizer file.
"""

import os
import string
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tracemill.llm.arrays import (
    lengths_to_offsets,
    flatten_strings,
    make_list_array,
    mix64,
    make_string_array,
)

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

# Enough for about 800,000 words.
MOST_CACHED_BYTES = 32 << 20

_IDS_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 8192
_BUCKET_BITS = 21

# Byte classes. Classes >= `_OTHER_SCRIPT` start a non-whitespace character. `_OTHER_SCRIPT` covers all UTF-8 lead
# bytes except those of the blocks that contain Unicode whitespace.
_BLANK, _LINE_BREAK, _OTHER_SCRIPT, _PUNCTUATION, _ALPHANUMERIC = range(1, 6)
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[[ord(" "), ord("\n")]] = _BLANK, _LINE_BREAK
_BYTE_CLASSES[np.r_[0xC3:0xE1, 0xE4:0xF5]] = _OTHER_SCRIPT
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION
_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC


def read_tokenizer(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer file at `path`, or `default_name` under TOKENIZER_DIR if no path is given."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


class CachedWordEncoder:
    """Caches the token ids that `encode` returns for each word, evicting the least frequently used words when full."""

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]]):
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._spellings = pa.array([], _IDS_TYPE)
        self._needed = np.zeros(0, np.int32)
        self._buckets = np.zeros(0, np.int32)

    def ids(
        self, vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text token offsets of dictionary-encoded texts.

        `codes` index into a `vocabulary` of distinct words, and `offsets` delimit the texts within `codes`.
        """
        vocabulary = vocabulary.cast(pa.string())
        buckets = _hash_to_buckets(vocabulary)
        is_requested = np.zeros(1 << _BUCKET_BITS, bool)
        is_requested[buckets] = True
        # Most cached words are not requested, so prefilter by hash bucket to avoid string comparisons.
        candidates = np.flatnonzero(is_requested.take(self._buckets))
        vocab_indices = (
            pc.index_in(self._words.take(candidates), vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = candidates[vocab_indices >= 0]
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._needed[hits] += 1
        self._learn(vocabulary.take(misses), buckets[misses])
        encoded = self._spellings.take(cache_indices.take(codes))
        while self._words.nbytes + self._spellings.nbytes > MOST_CACHED_BYTES:
            retained = np.sort(
                np.argsort(self._needed, kind="stable")[len(self._needed) // 4 + 1 :]
            )
            self._words, self._spellings = self._words.take(
                retained
            ), self._spellings.take(retained)
            self._needed, self._buckets = (
                self._needed[retained],
                self._buckets[retained],
            )
        return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[offsets].astype(
            np.int64
        )

    def spell(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, bypassing the cache. Use this for words that will not recur."""
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        batches = (
            word_list[start : start + _WORDS_PER_CALL]
            for start in range(0, len(word_list), _WORDS_PER_CALL)
        )
        return pa.chunked_array(
            [pa.array(self._encode(batch), _IDS_TYPE) for batch in batches], _IDS_TYPE
        ).combine_chunks()

    def _learn(self, words: pa.Array, buckets: np.ndarray) -> None:
        encodings = pa.concat_arrays([self._spellings, self.spell(words)])
        self._words, self._spellings = pa.concat_arrays([self._words, words]), encodings
        self._needed, self._buckets = np.pad(self._needed, (0, len(words))), np.append(
            self._buckets, buckets
        )


def encode_byte_bpe(
    definition: bytes, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode `texts` with a byte-level BPE tokenizer and return the token ids and per-text offsets.

    Null texts produce no tokens. Special token strings are encoded as ordinary text.
    """
    data, text_offsets = flatten_strings(texts)
    split_points = _find_safe_split_points(data, text_offsets)
    words = make_string_array(data, split_points).dictionary_encode()
    return byte_bpe_encoder(definition).ids(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(split_points, text_offsets),
    )


@lru_cache(maxsize=1)
def byte_bpe_encoder(definition: bytes) -> CachedWordEncoder:
    tokenizer = Tokenizer.from_buffer(definition)
    pre_tokenizer = tokenizer.pre_tokenizer
    splits_words = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if tokenizer.normalizer or not splits_words:
        raise ValueError(
            "Expected a byte-level BPE tokenizer without a normaliser or a prefix space."
        )
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: list[str]) -> pa.ListArray:
        # Avoid batch encoding, which uses one thread per machine core, each with its own cache and heap.
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(words)
        )
        return make_list_array(
            np.array(encoding.ids, np.int32), lengths_to_offsets(lengths)
        )

    return CachedWordEncoder(encode)


@lru_cache(maxsize=1)
def sentencepiece_encoder(model: bytes) -> CachedWordEncoder:
    processor = SentencePieceProcessor(model_proto=model)
    return CachedWordEncoder(lambda words: processor.encode(words, num_threads=1))


def _hash_to_buckets(words: pa.Array) -> np.ndarray:
    """Hash the first and last eight bytes of each word to a bucket id of `_BUCKET_BITS` bits."""
    data, offsets = flatten_strings(words)
    byte_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    lengths = np.minimum(np.diff(offsets), 8)
    masks = np.array([256**length - 1 for length in range(9)], np.uint64)[lengths]
    hashes = mix64(
        mix64(byte_windows[offsets[:-1]] & masks)
        + (byte_windows[offsets[1:] - lengths] & masks)
    )
    return (hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32)


def _find_safe_split_points(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return `text_offsets` plus the offsets where the byte-level pre-tokenizer splits regardless of context.

    These are before a space followed by non-whitespace, between an alphanumeric character and punctuation, and after a
    single newline surrounded by non-whitespace.
    """
    classes = np.frombuffer(data.translate(_BYTE_CLASSES.tobytes()) + b"\0", np.uint8)
    is_split = np.append(
        (classes[:-1] == _BLANK) & (classes[1:] >= _OTHER_SCRIPT), False
    )
    is_split[text_offsets - 1] = False
    is_split[1:] |= (classes[:-1] == _ALPHANUMERIC) & (classes[1:] == _PUNCTUATION)
    is_split[2:] |= (
        (classes[:-2] >= _PUNCTUATION)
        & (classes[1:-1] == _LINE_BREAK)
        & (classes[2:] >= _OTHER_SCRIPT)
    )
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
