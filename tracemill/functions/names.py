"""Trace ids and the names derived from them.

A trace id is the trace's start time, ``YYYYMMDDHHMM``. Ledgers identify a trace by its table name, ``a<trace_id>a``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    nullif,
    regexp_extract,
    split,
    substring,
    substring_index,
    try_element_at,
)

DAY_LENGTH = 8
MONTH_LENGTH = 6


def trace_date(trace_id: Column | str = "trace_id") -> Column:
    return substring(trace_id, 1, DAY_LENGTH).alias("trace_date")


def trace_month(trace_id: Column | str = "trace_id") -> Column:
    return substring(trace_id, 1, MONTH_LENGTH).alias("trace_month")


def is_trace_id(name: Column) -> Column:
    return name.rlike(r"\A\d{12}\z")


def table_name(trace_id: Column | str = "trace_id") -> Column:
    return concat(lit("a"), trace_id, lit("a")).alias("table_name")


def extract_trace_id(name: Column | str = "table_name") -> Column:
    """Extract the trace id from a table name, or return null if the name is malformed."""
    return nullif(regexp_extract(name, r"(?s)\Aa(.+)a\z", 1), lit("")).alias("trace_id")


def file_name(path: Column | str = "file_path") -> Column:
    return substring_index(path, "/", -1)


def folder_name(path: Column | str = "file_path") -> Column:
    """Return the name of the path's parent directory, or null if it has none."""
    return try_element_at(split(path, "/"), lit(-2))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(text, lit(" \t\n\x0b\x0c\r"))
