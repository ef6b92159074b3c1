"""Build a training stream from raw documents: filter toxicity, deduplicate, mix sources and tokenise.

Each stage takes the Spark session, the previous stage's output and the data directory. Texts are never truncated.
All stages except the last pass every input column through unchanged, regardless of its name. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tracemill.llm.merge_dropout import encode_pieces
from tracemill.llm.near_duplicates import drop_near_duplicates
from tracemill.llm.queries import build_standard_mix
from tracemill.llm.toxicity import drop_toxic, train_toxicity
from tracemill.llm.words import word_count
from tracemill.sources.scratch import materialize
from tracemill.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``sf_dir`` and drop the rows it flags.

    Rows are classified independently, and null or empty texts are kept. If there are no toxic labels, all rows are kept.
    """
    model = train_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, with one row for each time the standard mix samples a document.

    Documents with no words are never sampled. Null counts as its own source, and duplicate rows are sampled separately.
    """
    stream, _ = build_standard_mix(
        docs.selectExpr("doc_id", "source", "struct(*) AS document"),
        word_count("document.text"),
    )
    return stream.select("document.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece IDs with merge dropout.

    Null or empty texts produce no tokens, and duplicate rows get identical token IDs.
    """
    return encode_pieces(docs).select("doc_id", "source", "n_tokens", "lossless", "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
