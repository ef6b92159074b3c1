"""Classify traces from their feature vectors, using analysts' verdicts as training labels."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from tracemill.plans.features.extraction import trace_feature_vectors
from tracemill.plans.features.matrix import get_unanimous_verdicts
from tracemill.plans.features.trends import SCALE_INVARIANT_FEATURES
from tracemill.plans.learning.training import (
    NUM_FOLDS,
    assemble_features,
    fit_and_reload,
    with_folds,
)
from tracemill.sources.scratch import save, new_scratch_path
from tracemill.sources.tables import read_table

# Normal traffic is nearly symmetric between its two directions; scans and floods break that symmetry.
_LOG_RATIO_FEATURES = [
    "ln((num_ip_src + 1d) / (num_ip_dst + 1d))",
    "ln((num_tcp_srcport + 1d) / (num_tcp_dstport + 1d))",
    "ln((num_udp_srcport + 1d) / (num_udp_dstport + 1d))",
    "entropy_tcp_srcport - entropy_tcp_dstport",
    "entropy_udp_srcport - entropy_udp_dstport",
    "avg_tcp_srcport - avg_tcp_dstport",
    "avg_udp_srcport - avg_udp_dstport",
]


def cross_validate_verdicts(
    vectors: DataFrame, labels: DataFrame, output_dir: str
) -> DataFrame:
    """Predict each trace's verdict with a random forest trained only on the other folds.

    Writes a model per fold, the out-of-fold ``predictions`` and the ``confusion`` matrix.
    """
    feature_exprs = [
        f"coalesce({expression}, 0)"
        for expression in SCALE_INVARIANT_FEATURES + _LOG_RATIO_FEATURES
    ]
    trace_features = vectors.select("trace_id", assemble_features(feature_exprs))
    traces = with_folds(
        trace_features.join(get_unanimous_verdicts(labels), "trace_id", "left")
    )

    @inheritable_thread_target(vectors.sparkSession)
    def predict_fold(fold: int) -> DataFrame:
        train_df = traces.filter((col("fold") != fold) & isnotnull("verdict"))
        test_df = traces.filter(col("fold") == fold)
        indexer = StringIndexer(
            inputCol="verdict", outputCol="label", stringOrderType="alphabetAsc"
        )
        forest = RandomForestClassifier(numTrees=100, maxDepth=6, seed=1)
        model = fit_and_reload(
            Pipeline(stages=[indexer, forest]), train_df, f"{output_dir}/model_{fold}"
        )
        if model is None:
            return test_df.withColumn("predicted", lit(None).cast("string"))
        indexer_model, classifier = model.stages
        predicted_label = lit(indexer_model.labels)[col("prediction").cast("int")]
        return classifier.transform(test_df).select(
            *test_df.columns, predicted_label.alias("predicted")
        )

    with ThreadPoolExecutor(NUM_FOLDS) as pool:
        fold_results = reduce(
            DataFrame.unionByName, pool.map(predict_fold, range(NUM_FOLDS))
        )
    predictions = save(
        fold_results.select("trace_id", "fold", "verdict", "predicted"),
        f"{output_dir}/predictions",
    )
    save(predictions.groupBy("verdict", "predicted").count(), f"{output_dir}/confusion")
    return predictions


def classify_traces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a verdict for every trace, including unlabelled ones."""
    vectors = trace_feature_vectors(spark, data_dir)
    labels = read_table(spark, data_dir, "trace_labels")
    return cross_validate_verdicts(
        vectors, labels, output_dir or new_scratch_path(spark, "trace_classifier")
    )
