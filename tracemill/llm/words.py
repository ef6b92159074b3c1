"""Word tokenisation utilities for Spark expressions and Arrow batches."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from tracemill.llm.arrays import lengths_to_offsets, flatten_strings, make_string_array

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

WHITESPACE = string.whitespace.encode()
WHITESPACE_AND_PUNCTUATION = WHITESPACE + string.punctuation.encode()

_LOWERCASE_TABLE = bytes(range(256)).lower()


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """Dictionary-encoded words for a batch of texts.

    The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``, so per-word computations only need
    to run once per `vocabulary` entry. `starts` holds each word's byte offset in the concatenated texts.
    """

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE
) -> DictionaryEncodedWords:
    """Split on ASCII `separators`, lowercase A-Z and dictionary-encode the words. Null texts yield no words."""
    words, bounds, starts = split_words_flat(texts, separators)
    encoded = words.dictionary_encode()
    return DictionaryEncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), bounds, starts
    )


def split_words_flat(
    texts: pa.Array, separators: bytes = WHITESPACE
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Tokenise like `split_words`, returning ``(words, bounds, starts)`` without the cost of dictionary encoding."""
    data, offsets = flatten_strings(texts)
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    prev_in_word = in_word[:-1]
    curr_in_word = in_word[1:]
    is_start = curr_in_word & ~prev_in_word
    is_end = prev_in_word & ~curr_in_word
    is_start[offsets], is_end[offsets] = curr_in_word[offsets], prev_in_word[offsets]
    starts = np.flatnonzero(is_start)
    words = make_string_array(
        data.translate(_LOWERCASE_TABLE, separators),
        lengths_to_offsets(np.flatnonzero(is_end) - starts),
    )
    return words, np.searchsorted(starts, offsets), starts


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    binaries = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, binaries), np.uint64, len(strings))
