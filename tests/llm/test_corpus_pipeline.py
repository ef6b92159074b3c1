"""End-to-end tests for the corpus pipeline, from raw documents to a tokenised mix. The insult is synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import write_tables, generate_text, table
from tracemill.llm.merge_dropout import decode_pieces
from tracemill.sources.scratch import materialize
from tracemill.sources.tables import read_table

# The last two columns deliberately collide with column names the stages use internally.
DOCUMENT_SCHEMA = "doc_id long, text string, source string, score string, size string"
LABEL_SCHEMA = "doc_id long, toxic int"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 100) for doc_id in range(100)} | {
        100: None,
        101: "",
    }
    toxic = {
        doc_id: f"{generate_text(doc_id, 90)}. You grobz!" for doc_id in range(200, 240)
    }
    duplicates = {
        300: clean[0],
        301: generate_text(1, 97),
        302: generate_text(1, 97).upper(),
    }
    texts = clean | toxic | duplicates
    rows = [
        (doc_id, text, ("a", "b", None)[doc_id % 3], "own", "own")
        for doc_id, text in texts.items()
    ]
    labels = table(
        [(doc_id, int(doc_id in toxic)) for doc_id in texts if doc_id % 2], LABEL_SCHEMA
    )
    sf_dir = write_tables(
        tmp_path, documents=table([*rows, rows[5]], DOCUMENT_SCHEMA), labels=labels
    )

    results = [read_table(spark, sf_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], sf_dir), name))
    _, non_toxic, deduplicated, mixed, encoded = (
        Counter(row.doc_id for row in result.collect()) for result in results
    )

    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    assert non_toxic.keys() == (clean | duplicates).keys()
    assert deduplicated == Counter(clean.keys())
    assert (
        max(mixed.values()) == 2 and abs(mixed.total() - 150) <= 1 and encoded == mixed
    )
    assert all(
        row.text == texts[row.doc_id] for row in decode_pieces(results[-1]).collect()
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    sf_dir = write_tables(
        tmp_path, documents=table([], DOCUMENT_SCHEMA), labels=table([], LABEL_SCHEMA)
    )
    assert corpus_pipeline.run(spark, sf_dir).isEmpty()
