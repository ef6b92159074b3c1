"""Exact top-k BM25 search over a sharded inverted index.

Each task indexes its own partition, so postings are never shuffled and frequent terms do not become hot keys. Shards
are scored with corpus-wide statistics, which makes their scores comparable and the merged ranking exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    explode,
    inline,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tracemill.llm.arrays import lengths_to_offsets, flatten_lists, make_list_array
from tracemill.llm.block_max import Bm25, QueryBatch, Searcher, Shard, build_postings
from tracemill.llm.tasks import (
    Columns,
    map_partitions,
    slice_text_batches,
    with_computed_columns,
)
from tracemill.operators.ordering import (
    with_block_id,
    top_n_per_group,
    with_running_sums,
)
from tracemill.sources.scratch import materialize, new_scratch_path
from tracemill.sources.tables import Table

# A task reuses its score thresholds across shards. More shards prune better, but lose more work if an executor fails.
MAX_SHARDS_PER_TASK = 16

_SHARD_SCHEMA = """doc_ids array<long>, lengths array<long>, terms array<long>, frequencies array<int>,
    documents array<int>, counts array<int>"""
_MATCH_SCHEMA = "query_id long, doc_id long, score double"


@dataclass(frozen=True)
class SearchIndex:
    """A persisted index: `shards` (one row per shard), per-term document `frequencies`, and corpus totals."""

    shards: DataFrame
    frequencies: DataFrame
    n_shards: int
    n_documents: int
    n_words: int

    @classmethod
    def open(cls, spark: SparkSession, index_dir: str) -> "SearchIndex":
        shards = spark.read.parquet(f"{index_dir}/shards")
        totals = shards.selectExpr(
            "count(*)",
            "sum(size(lengths))",
            "sum(aggregate(lengths, 0L, (a, b) -> a + b))",
        )
        return cls(
            shards,
            spark.read.parquet(f"{index_dir}/frequencies"),
            *(total or 0 for total in totals.first()),
        )


def build_index(
    docs: DataFrame, index_dir: str, shard_postings: int = 1_500_000
) -> SearchIndex:
    """Index each document's full ``text`` in a new `index_dir`, flushing a shard once it reaches `shard_postings`.

    Text that is null or has no words counts as a document but never matches. Duplicate rows are indexed separately.
    Rows with a null ``doc_id`` and any other columns are ignored. Empty input produces an empty index.
    """

    def build_shards(batches: Iterator[Columns]) -> Iterator[list]:
        doc_ids, chunks = [], []
        for texts, ids in slice_text_batches(batches):
            doc_ids.append(ids.to_numpy().copy())
            chunks.append(build_postings(texts))
            if (
                sum(len(chunk.terms) + len(chunk.lengths) for chunk in chunks)
                >= shard_postings
            ):
                yield _shard_to_row(Shard.invert(np.concatenate(doc_ids), chunks))
                doc_ids, chunks = [], []
        if chunks:
            yield _shard_to_row(Shard.invert(np.concatenate(doc_ids), chunks))

    spark = docs.sparkSession
    texts = docs.select("text", col("doc_id").cast("long")).filter("doc_id IS NOT NULL")
    map_partitions(texts, build_shards, _SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    ).parquet(f"{index_dir}/shards")
    shard_terms = spark.read.parquet(f"{index_dir}/shards").select(
        inline(arrays_zip("terms", "frequencies"))
    )
    doc_freqs = shard_terms.groupBy(col("terms").alias("term")).agg(
        F.sum("frequencies").alias("frequency")
    )
    doc_freqs.write.parquet(f"{index_dir}/frequencies")
    return SearchIndex.open(spark, index_dir)


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    batch_terms: int = 2_000_000,
) -> DataFrame:
    """Return the top `k` documents (``rank``, ``doc_id``, ``score``) for the full ``text`` of each ``query_id``.

    Each distinct query term contributes ``ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b *
    length / mean length))``. Scores have six decimal places, zero scores are dropped, and ties go to the smaller id.
    Queries are broadcast in batches of at most `batch_terms` terms plus one query.

    Queries with a null id, null text or no words return no results. For duplicate ids, the lexicographically largest
    text is used.
    """
    spark = queries.sparkSession
    batches = _batch_queries(queries, batch_terms)
    matches = Table(
        spark, new_scratch_path(spark, "matches"), StructType.fromDDL(_MATCH_SCHEMA)
    )
    for batch in batches.sections() if index.n_words else []:
        bm25 = Bm25(k1, b, index.n_words / index.n_documents)
        _search_shards(
            index,
            _load_weighted_queries(batches.read([batch]), index),
            k,
            bm25,
            matches,
        )
    top_matches = top_n_per_group(
        matches.read(), ["query_id"], k, desc("score"), "doc_id"
    )
    return top_matches.select(
        "query_id", col("position").alias("rank"), "doc_id", "score"
    )


def _shard_to_row(shard: Shard) -> list[pa.Array]:
    return [make_list_array(values, np.array([0, len(values)])) for values in shard]


def _batch_queries(queries: DataFrame, batch_terms: int) -> Table:
    """Write each ``query_id`` and its distinct ``terms`` to a scratch table partitioned by ``batch``."""

    def extract_distinct_terms(texts: pa.Array) -> tuple:
        postings = build_postings(texts)
        return (
            make_list_array(postings.terms, lengths_to_offsets(postings.n_terms)),
            postings.n_terms,
        )

    spark = queries.sparkSession
    texts = queries.groupBy(col("query_id").cast("long").alias("query_id")).agg(
        F.max("text").alias("text")
    )
    parsed = with_computed_columns(
        texts.filter("query_id IS NOT NULL"),
        ["text"],
        extract_distinct_terms,
        "terms array<long>, n long",
    )
    blocked = materialize(
        with_block_id(parsed.drop("text"), spark_partition_id()), "queries"
    ).filter("n > 0")
    batched = with_running_sums(blocked, [], "query_id", "n")
    batched = batched.selectExpr(
        "query_id", "terms", f"(cum_n - n) div {batch_terms} AS batch"
    )
    table = Table(spark, new_scratch_path(spark, "batches"), batched.schema, ["batch"])
    table.append(batched)
    return table


def _load_weighted_queries(batch: DataFrame, index: SearchIndex) -> QueryBatch:
    query_table = batch.toArrow()
    terms, offsets = flatten_lists(query_table["terms"].combine_chunks())
    vocabulary, codes = np.unique(terms, return_inverse=True)
    query_terms = batch.select(explode("terms").alias("term")).distinct()
    indexed_terms = index.frequencies.join(query_terms, "term", "left_semi").toArrow()
    doc_freqs = np.zeros(len(vocabulary))
    doc_freqs[np.searchsorted(vocabulary, indexed_terms["term"].to_numpy())] = (
        indexed_terms["frequency"].to_numpy()
    )
    idf = np.log1p((index.n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return QueryBatch(
        query_table["query_id"].to_numpy(),
        offsets,
        codes.astype(np.int32),
        vocabulary,
        idf,
    )


def _search_shards(
    index: SearchIndex, queries: QueryBatch, k: int, bm25: Bm25, matches: Table
) -> None:
    """Search all shards and append each task's top `k` documents per query to `matches`."""
    sc = matches.spark.sparkContext
    broadcast_queries = sc.broadcast(queries)

    def search_partition(batches: Iterator[Columns]) -> Iterator[tuple]:
        searcher = Searcher(broadcast_queries.value, k, bm25)
        for columns in batches:
            for row in zip(*columns):
                searcher.search(Shard(*(cell.values.to_numpy() for cell in row)))
        is_match = searcher.scores > 0
        yield np.repeat(searcher.queries.ids, is_match.sum(axis=1)), searcher.doc_ids[
            is_match
        ], searcher.scores[is_match]

    n_partitions = max(sc.defaultParallelism, index.n_shards // MAX_SHARDS_PER_TASK)
    try:
        matches.append(
            map_partitions(
                index.shards.coalesce(n_partitions), search_partition, _MATCH_SCHEMA
            )
        )
    finally:
        broadcast_queries.destroy()
