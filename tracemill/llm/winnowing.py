"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only native Spark expressions.

A rolling hash is computed for each k-gram of units, and the minimum of each `window` of consecutive hashes is selected,
with ties going to the rightmost. Texts that share `k + window - 1` consecutive units always share a fingerprint.

Both steps aggregate sliding windows over an array by repeatedly doubling the window length, which costs
log k + log window operations per unit. No explode or shuffle is needed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_position,
    array_union,
    coalesce,
    col,
    concat_ws,
    element_at,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

# Whitespace-delimited words. Chinese and Japanese do not separate words with spaces, so each character is a unit.
WORD_UNIT_PATTERN = r"[^\s\x{2E80}-\x{9FFF}]+|\S"
CHARACTER_UNIT_PATTERN = r"\S"

# Number of low bits that store a hash's distance from the window's right end while computing window minima.
_DISTANCE_BITS = 8


def with_fingerprints(
    docs: DataFrame, k: int = 5, window: int = 8, unit_pattern: str = WORD_UNIT_PATTERN
) -> DataFrame:
    """Add or replace the ``fingerprints`` column by applying `winnow` to ``text``.

    Rows are fingerprinted independently, including duplicates. Empty input produces empty output.
    """
    return docs.withColumn("fingerprints", winnow(col("text"), k, window, unit_pattern))


def winnow(
    text: Column, k: int = 5, window: int = 8, unit_pattern: str = WORD_UNIT_PATTERN
) -> Column:
    """Return a text's fingerprints in order, each a 55-bit ``hash`` and the zero-based ``position`` of its first unit.

    Units are the matches of `unit_pattern` in the lowercased text. A text too short for one k-gram or one window gets a
    single fingerprint. A null or blank text gets none.
    """
    if not (1 <= k < 64 and 1 <= window < 2**_DISTANCE_BITS):
        raise ValueError("k must be from 1 to 63, and window from 1 to 255.")
    units = regexp_extract_all(lower(coalesce(text, lit(""))), lit(unit_pattern), 0)
    kgram_hashes = _fold_sliding_windows(
        transform(units, lambda unit: xxhash64(unit)), k, _combine_rolling_hashes
    )
    shift = _DISTANCE_BITS
    shifted_hashes = transform(
        kgram_hashes, lambda h: shiftleft(shiftrightunsigned(h, shift + 1), shift)
    )
    minima = _fold_sliding_windows(
        shifted_hashes,
        window,
        lambda left, right, right_length: least(left + right_length, right),
    )
    return _let(
        minima, lambda window_minima: _deduplicate_minima(window_minima, window)
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' fingerprint hashes, or 1 if both are empty."""
    left_hashes = left["hash"]
    right_hashes = right["hash"]
    similarity = try_divide(
        F.size(array_intersect(left_hashes, right_hashes)),
        F.size(array_union(left_hashes, right_hashes)),
    )
    return coalesce(similarity, lit(1.0))


def shared_positions(left: Column, right: Column) -> Column:
    """Return the first position of each shared hash in the ``left`` and ``right`` texts."""

    def find_first_position(fingerprints: Column, shared_hash: Column) -> Column:
        return element_at(
            fingerprints, array_position(fingerprints["hash"], shared_hash).cast("int")
        )["position"]

    def make_position_pair(shared_hash: Column) -> Column:
        return struct(
            find_first_position(left, shared_hash).alias("left"),
            find_first_position(right, shared_hash).alias("right"),
        )

    return transform(array_intersect(left["hash"], right["hash"]), make_position_pair)


def format_fingerprints(fingerprints: Column) -> Column:
    """Format fingerprints as space-separated ``HASH@position`` pairs, with a hexadecimal hash and decimal position."""
    return array_join(
        transform(fingerprints, lambda fp: concat_ws("@", F.hex(fp.hash), fp.position)),
        " ",
    )


def _combine_rolling_hashes(left: Column, right: Column, right_length: int) -> Column:
    """Combine the cyclic polynomial hashes of two adjacent sequences, rotating `left` by one bit per appended unit."""
    rotated = shiftleft(left, right_length).bitwiseOR(
        shiftrightunsigned(left, 64 - right_length)
    )
    return rotated.bitwiseXOR(coalesce(right, lit(0).cast("long")))


def _fold_sliding_windows(
    values: Column, length: int, combine: Callable[[Column, Column, int], Column]
) -> Column:
    """Fold each sliding window of `length` values, or the whole array if it is shorter.

    `combine` receives null for a window that starts past the end of the array.
    """

    def extend_windows(
        prefixes: Column, prefix_size: int, suffixes: Column, suffix_size: int
    ) -> Column:
        aligned_suffixes = F.slice(suffixes, prefix_size + 1, F.size(suffixes))
        return zip_with(
            prefixes,
            aligned_suffixes,
            lambda prefix, suffix: combine(prefix, suffix, suffix_size),
        )

    def fold(elements: Column, size: int) -> Column:
        if size == 1:
            return elements
        if size % 2:
            return extend_windows(fold(elements, size - 1), size - 1, elements, 1)
        return _let(
            fold(elements, size // 2),
            lambda halves: extend_windows(halves, size // 2, halves, size // 2),
        )

    def fold_full_windows(elements: Column) -> Column:
        return F.slice(
            fold(elements, length), 1, greatest(F.size(elements) - length + 1, lit(1))
        )

    return _let(values, fold_full_windows)


def _deduplicate_minima(minima: Column, window: int) -> Column:
    """Convert window minima to fingerprints, dropping any that the previous window also selected.

    A repeated minimum has the same hash as the previous one and an encoded distance that is larger by one.
    """

    def to_fingerprint(minimum: Column, start: Column) -> Column:
        position = (
            start + (window - 1) - minimum.bitwiseAND(2**_DISTANCE_BITS - 1).cast("int")
        )
        fingerprint = struct(
            shiftright(minimum, _DISTANCE_BITS).alias("hash"),
            position.alias("position"),
        )
        return when(~get(minima, start - 1).eqNullSafe(minimum - 1), fingerprint)

    return array_compact(transform(minima, to_fingerprint))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once no matter how often `body` references it."""
    return transform(array(value), body)[0]
