"""Test helpers for building synthetic documents."""

import re
from collections.abc import Iterable
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracemill.llm.words import WORD_PATTERN

DOCUMENT_SCHEMA = "doc_id long, text string"

VOCABULARY = [
    "".join(syllables)
    for syllables in product("ba ke lo mi nu ra so ti".split(), repeat=3)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "  Mixed CASE,\tÉtÉ\r\n\r\nand  gaps  ",
    "no\u00a0break\u2003here\x1c \u3000x \x00",
    "漢字かな \U0001f600\U0001f9ea e\u0301 \u2581mark",
    "<|endoftext|> <s> </s> <unk> it's 1,000.5",
]


def generate_text(seed: int, n_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        rng.choices(
            VOCABULARY, [1 / rank for rank in range(1, len(VOCABULARY) + 1)], k=n_words
        )
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def table(rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = DOCUMENT_SCHEMA,
    clashing: str = "",
) -> DataFrame:
    """Build a DataFrame, adding a dummy column for each space-separated name in `clashing` to test name collisions."""
    extra_columns = dict.fromkeys(clashing.split(), create_map(lit("extra"), lit(1)))
    return (
        spark.createDataFrame(table(rows, schema))
        .coalesce(3)
        .withColumns(extra_columns)
    )


def write_tables(directory: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, directory / f"{name}.parquet")
    return str(directory)
