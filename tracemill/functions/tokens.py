"""Parsers for packet cells.

A cell holds one comma-separated token per nested header, outermost first. Every parser ignores ASCII
whitespace around a token and returns null for invalid input, so a malformed cell never fails a job. Spark's
casts are too permissive (they accept ``NaN``, ``1d`` and control characters), so tokens are validated by regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    conv,
    explode,
    lit,
    regexp_extract,
    replace,
    rpad,
    split,
    substring_index,
    when,
)

from tracemill.schema import ADDRESS_FIELDS

_PLAIN_DIGITS = r"\A\d{1,9}+\z"
_NUMERAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_HEX_WORD = r"(?:0[xX])?([0-9a-fA-F]{1,8})"
_DOTTED_QUAD = r"\.".join([r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"] * 4)
_EPOCH_SECONDS = r"\d{1,10}(?:\.\d{1,9})?"
_MAX_INT = 2**31 - 1


def _anchor_with_whitespace(pattern: str) -> str:
    return rf"\A\s*{pattern}\s*\z"


def tokens(cell: Column) -> Column:
    """Split a cell into untrimmed tokens: null for a null cell, ``['']`` for ``''``, ``['6', '']`` for ``6,``."""
    # Nearly all cells hold a single token, and wrapping it in an array is far cheaper than splitting.
    return when(~cell.contains(","), array(cell)).otherwise(split(cell, ","))


def first_token(cell: Column) -> Column:
    """Return the token of the outermost header."""
    return substring_index(cell, ",", 1)


def number(token: Column) -> Column:
    """Parse a decimal number as a finite double, normalising ``-0`` to 0."""
    value = token.cast("double")
    fast_path = when(token.rlike(_PLAIN_DIGITS), token.cast("int").cast("double"))
    return fast_path.when(
        token.rlike(_anchor_with_whitespace(_NUMERAL)),
        when(F.abs(value) < float("inf"), value + 0.0),
    )


def whole_number(token: Column) -> Column:
    """Parse a number as an int, or return null unless it is an integer between 0 and 2147483647."""
    value = token.cast("double")
    is_valid = value.between(0, _MAX_INT) & (value % 1 == 0)
    fast_path = when(token.rlike(_PLAIN_DIGITS), token.cast("int"))
    return fast_path.when(
        token.rlike(_anchor_with_whitespace(_NUMERAL)),
        when(is_valid, value.cast("int")),
    )


def hex_word(token: Column) -> Column:
    """Parse one to eight hexadecimal digits, with an optional ``0x`` prefix, as a long."""
    return conv(
        regexp_extract(token, _anchor_with_whitespace(_HEX_WORD), 1), 16, 10
    ).cast("long")


def address(token: Column) -> Column:
    """Parse a dotted-quad IPv4 address into its 32-bit integer value."""

    def octets(text: Column, count: int) -> Column:
        return substring_index(text, ".", count)

    parts = (
        octets(token, 1),
        octets(octets(token, 2), -1),
        octets(octets(token, -2), 1),
        octets(token, -1),
    )
    a, b, c, d = (part.cast("long") for part in parts)
    return when(
        token.rlike(_anchor_with_whitespace(_DOTTED_QUAD)),
        ((a * 256 + b) * 256 + c) * 256 + d,
    )


def microseconds(cell: Column) -> Column:
    """Parse epoch seconds with an optional fraction, truncating to whole microseconds without using floats."""
    # Capture tools write ten digits and at least six decimal places, so the fast path just drops the decimal point.
    fast_path = when(
        cell.rlike(r"\A\d{10}+\.\d{6,9}+\z"),
        replace(cell.substr(1, 17), lit(".")).cast("long"),
    )
    seconds = substring_index(cell, ".", 1).cast("long")
    fraction = rpad(regexp_extract(cell, r"\.(\d+)", 1), 6, "0").cast("long")
    return fast_path.when(
        cell.rlike(_anchor_with_whitespace(_EPOCH_SECONDS)),
        seconds * 1_000_000 + fraction,
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so Spark does not inline it into every filter and join that uses it."""
    return explode(array(expr))


def parse_field_value(field: Column, token: Column) -> Column:
    """Parse the token as a double, using the parser for the column named in `field`."""
    return (
        when(field == "tcp_flags", hex_word(token).cast("double"))
        .when(field.isin(*ADDRESS_FIELDS), address(token).cast("double"))
        .otherwise(number(token))
    )
