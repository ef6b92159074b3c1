"""Shared training helpers: trace-level folds, and model persistence so that scoring always uses the saved model."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tracemill.operators.ordering import with_row_number

NUM_FOLDS = 3


def with_folds(traces: DataFrame) -> DataFrame:
    """Assign each trace (one row each) a ``fold`` round-robin by ascending id, so no trace spans train and test."""
    fold = ((col("position") - 1) % NUM_FOLDS).cast("int")
    return (
        with_row_number(traces, [], "trace_id")
        .withColumn("fold", fold)
        .drop("position")
    )


def assign_holdout(packets: DataFrame) -> DataFrame:
    """Return each ``trace_id`` with a ``held_out`` flag, set for every third trace in id order."""
    folds = with_folds(packets.select("trace_id").distinct())
    return folds.select("trace_id", (col("fold") == NUM_FOLDS - 1).alias("held_out"))


def assemble_features(expressions: Sequence[str]) -> Column:
    """Build the ``features`` vector column from non-null numeric SQL expressions."""
    values = ", ".join(f"double({expression})" for expression in expressions)
    return array_to_vector(expr(f"array({values})")).alias("features")


def fit_and_reload(
    estimator: Estimator, train_df: DataFrame, path: str
) -> Model | None:
    """Fit a model, save it to a new `path` and return the reloaded model, or None if `train_df` is empty."""
    if train_df.isEmpty():
        return None
    model = estimator.fit(train_df)
    model.save(path)
    return type(model).load(path)
