"""Tests for learning sentence-level toxicity from document-level labels. The insults are made up for the tests."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text
from tracemill.llm.queries import toxicity_scores
from tracemill.llm.toxicity import (
    EVIDENCE_OFFSET,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tracemill.sources.tables import read_table

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_sentences(seed: int, count: int) -> list[str]:
    return [f"{generate_text(1000 * seed + i, 8)}." for i in range(count)]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = Random(1)
    docs = []
    labels = [(None, 1), (1, None), (1, 0), (9999, 1)]
    for doc_id in range(400):
        sentences = generate_sentences(doc_id, rng.randint(1, 20))
        is_toxic = doc_id % 5 == 0
        if is_toxic:
            sentences.insert(
                rng.randrange(len(sentences)),
                f"{generate_text(doc_id, 3)} grobz{rng.choice('abcdefghij')}!",
            )
        docs.append((doc_id, " ".join(sentences)))
        labels.append((doc_id, int(is_toxic or doc_id % 133 == 1)))
    docs_df = make_df(
        spark,
        [*docs, *docs[:10], *enumerate(EDGE_CASE_TEXTS, 396), (None, "grobz")],
        clashing="toxic draw chars",
    )
    return train_toxicity(
        docs_df, make_df(spark, labels, LABEL_SCHEMA, clashing="text")
    )


def test_sentence_scores_combine_by_noisy_or(spark):
    model = ToxicityModel(
        pa.array(["bad "]), np.array([EVIDENCE_OFFSET]), leak=np.log(1 / 9)
    )
    expected_spans = (0, 9), (25, 31)
    (row,) = score_toxicity(
        make_df(spark, [(1, "Bad, bad! Fine... badge?\nso BAD")]), model
    ).collect()
    assert row.score == pytest.approx(1 - 0.9 * 0.5 * 0.5, abs=0.002)
    assert [tuple(span) for span in row.offending] == [
        pytest.approx((*span, 0.5), abs=0.002) for span in expected_spans
    ]


def test_locates_unseen_insult_variant_at_end_of_long_text(spark, model):
    clean_text = "Ça 漢字 \U0001f600. " + " ".join(generate_sentences(999, 3000))
    insult = " You GROBZLING!"
    scored_rows = score_toxicity(
        make_df(spark, [(1, clean_text), (2, clean_text + insult)]).coalesce(1), model
    ).collect()
    assert [row.predicted for row in scored_rows] == [0, 1]
    assert [
        [row.text[span.start : span.stop] for span in row.offending]
        for row in scored_rows
    ] == [[], [insult]]


def test_drop_toxic_preserves_edge_case_rows_and_schema(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    docs_df = make_df(spark, [*rows, (None, "grobza")], clashing="score predicted row")
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(
        filtered_df, "doc_id", "text"
    ) == collect_sorted_tuples(make_df(spark, rows))
    assert score_toxicity(make_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs_df = make_df(spark, [(1, "grobza"), (2, None)])
    assert collect_sorted_tuples(
        score_toxicity(
            docs_df, train_toxicity(docs_df, make_df(spark, labels, LABEL_SCHEMA))
        ),
        "predicted",
    ) == [(0,), (0,)]


def test_precision_and_recall_on_held_out_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    held_out_df = (
        toxicity_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .filter("held_out")
    )
    true_positives, predicted_positives, actual_positives = held_out_df.agg(
        *map(F.sum, (col("predicted") * col("toxic"), "predicted", "toxic"))
    ).first()
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / actual_positives > 0.85
    )
