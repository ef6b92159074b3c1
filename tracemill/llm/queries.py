"""Queries that run the operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    crc32,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from tracemill.llm.chat import format_conversations, text_parts
from tracemill.llm.language_model import score_texts, spelled_once, train_language_model
from tracemill.llm.merge_dropout import encode_pieces
from tracemill.llm.mixing import Mix, mix_sources
from tracemill.llm.near_duplicates import cluster_near_duplicates
from tracemill.llm.search import build_index, search
from tracemill.llm.token_files import read_token_files, write_token_files
from tracemill.llm.toxicity import score_toxicity, train_toxicity
from tracemill.llm.url_filter import Rule, classify_urls
from tracemill.llm.winnowing import with_fingerprints
from tracemill.llm.word_counts import count_words, compute_unigram_scores
from tracemill.llm.words import word_count
from tracemill.operators.ordering import with_row_number
from tracemill.operators.skew import lookup_join
from tracemill.sources.scratch import materialize, new_scratch_path
from tracemill.sources.tables import read_table

# Assigned to sources round-robin. The schedules integrate to 5, 2 and 1: the first starts high and decays, the second
# peaks mid-training, and the third ramps up at the end.
SCHEDULES = ([7.0, 5.0, 3.0], [1.0, 3.0, 1.0], [0.0, 0.5, 3.0])

SITE_RULES = (
    Rule("net/", "block"),
    Rule("example.net/en/", "allow"),
    Rule("example.com/de/", "block"),
    Rule("org/fr/", "allow"),
)

# Words that flag a host as spam when delimited by dots or hyphens. Site rules take precedence.
SPAM_WORDS = ("betting", "casino", "pills", "porn", "viagra", "xxx")
SPAM_RULES = tuple(
    Rule(f"{prefix}{word}{delimiter}*", "block", priority=-1)
    for word in SPAM_WORDS
    for prefix in ("", "*-")
    for delimiter in ".-"
)


def build_standard_mix(docs: DataFrame, token_count: Column) -> Mix:
    """Sample 1.5x the corpus, capped at two epochs per source, assigning `SCHEDULES` round-robin by source name."""
    sources = with_row_number(
        docs.select("source").distinct(), [], asc_nulls_last("source")
    )
    schedule = get(
        array(*map(lit, SCHEDULES)),
        ((col("position") - 1) % len(SCHEDULES)).cast("int"),
    )
    return mix_sources(
        docs,
        sources.select("source", schedule.alias("schedule")),
        token_count,
        budget=1.5,
        max_epochs=2,
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and ``positions`` in the standard mix, with its source's target."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    stream, targets = build_standard_mix(doc_sizes, col("size"))
    positions = sort_array(collect_list("position")).alias("positions")
    sample_stats = (
        materialize(stream, "stream")
        .groupBy("doc_id")
        .agg(F.sum("size").alias("taken"), positions)
    )
    join_key = struct("source").alias("key")
    doc_targets = lookup_join(
        doc_sizes.select("*", join_key),
        targets.select(join_key, "source_size", "target"),
        ["key"],
    )
    doc_stats = doc_targets.join(sample_stats, "doc_id", "left").fillna(0, "taken")
    return doc_stats.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def best_matching_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top 10 matches in the corpus for every 50th document, using its full text as the query."""
    docs = read_table(spark, data_dir, "documents")
    queries = docs.filter("doc_id % 50 = 0").selectExpr("doc_id AS query_id", "text")
    return search(
        build_index(docs, output_dir or new_scratch_path(spark, "index")), queries
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences. 25% of labels are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "offending"
    )


def sampled_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% BPE dropout, and check the round trip by decoding."""
    return encode_pieces(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens", "lossless", "ids"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the word unigram and attention models. 20% of documents are ``held_out`` from both."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(1, 5)
    counts = count_words(docs.filter(~held_out))
    with spelled_once(docs) as tokenized:
        scores = materialize(
            score_texts(
                tokenized, train_language_model(tokenized.filter(~held_out), counts)
            ),
            "scores",
        )
    return scores.join(compute_unigram_scores(docs, counts), "doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(counts.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
        "perplexity",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a Jaccard similarity threshold of 0.85."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    ).drop("n_rows")


def packed_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files with end token id 0, then read back each one's location and checksum."""
    token_dir = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), token_dir, end_id=0)
    return read_token_files(spark, token_dir, with_ids=False)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict with the site ``rule`` or ``spam_pattern`` that determined it."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), SITE_RULES + SPAM_RULES
    )
    is_site_rule = col("rule").isin([rule.pattern for rule in SITE_RULES])
    site_rule, spam_pattern = (
        when(condition, col("rule")) for condition in (is_site_rule, ~is_site_rule)
    )
    verdicts = classified.withColumns({"rule": site_rule, "spam_pattern": spam_pattern})
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "spam_pattern")


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask, using ``text`` if there is no ``parts`` column."""
    turns = read_table(spark, data_dir, "conversations")
    if "parts" not in turns.columns:
        turns = turns.withColumn("parts", text_parts(col("text")))
    return format_conversations(turns)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowing fingerprints and their positions."""
    return with_fingerprints(read_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprints"
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold
