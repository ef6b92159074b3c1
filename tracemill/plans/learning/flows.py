"""Detect attack flows with a model trained on anomaly labels.

A single packet of a scan or flood looks benign; the signal is the number of similar flows that share a host.
Each flow's features therefore combine its own packet statistics with the sizes of its peer groups. Addresses and
trace ids are only used as grouping keys, never as features.
"""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tracemill.functions.aggregates import sum_columns, volume_aggregates
from tracemill.functions.traffic import SECOND_US, time_bucket
from tracemill.operators.properties import ENDPOINTS, PORTS, parse_packet_properties
from tracemill.operators.skew import lookup_join
from tracemill.plans.detection.labels import cut_into_segments, in_segments
from tracemill.plans.learning.training import (
    assemble_features,
    fit_and_reload,
    assign_holdout,
)
from tracemill.plans.traffic.flows import FLOW_KEY
from tracemill.sources.scratch import (
    IterationCheckpoints,
    materialize,
    materialize_counted,
    save,
    new_scratch_path,
)
from tracemill.sources.tables import read_packets, read_table

# Flows in a peer group share a trace, protocol, flags and start minute, plus these columns.
_PEER_GROUP_KEYS = {
    "same_source": ["source"],
    "same_destination": ["destination"],
    "same_hosts": [*ENDPOINTS],
}
_FEATURE_EXPRESSIONS = [
    "packets",
    "bytes / packets",
    "seconds",
    "packets / seconds",
    "protocol",
    "flags",
    *PORTS,
    *_PEER_GROUP_KEYS,
]


def build_flow_features(packets: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per `FLOW_KEY` with the model's input columns and the ``is_attack`` label."""
    traffic = materialize(
        parse_packet_properties(
            packets,
            *PORTS,
            "time_us",
            "size",
            "flags",
            required=[*ENDPOINTS, "protocol"],
        )
        .groupBy(*FLOW_KEY, time_bucket(SECOND_US).alias("second"))
        .agg(*volume_aggregates(), bit_or("flags").alias("flags")),
        "traffic",
    )
    attack_traffic = in_segments(traffic, cut_into_segments(labels).segments).select(
        *FLOW_KEY, "segment"
    )
    flows = materialize(
        traffic.unionByName(attack_traffic, allowMissingColumns=True)
        .fillna(0, list(PORTS))
        .groupBy(*FLOW_KEY)
        .agg(
            *sum_columns("packets", "bytes"),
            expr("coalesce(bit_or(flags), 0) AS flags"),
            expr("coalesce(min(second) div 60, -1) AS minute"),
            expr("coalesce(max(second) - min(second), 0) + 1 AS seconds"),
            expr("count(segment) > 0 AS is_attack"),
        ),
        "flows",
    )
    group_keys = {
        name: _peer_group_key(key_columns)
        for name, key_columns in _PEER_GROUP_KEYS.items()
    }
    # Count all three peer group types in one pass. Most flows are in singleton groups, which are not worth storing.
    memberships = flows.select(explode(array(*group_keys.values())).alias("crowd"))
    group_sizes, n_groups = materialize_counted(
        memberships.groupBy("crowd").count().filter("count > 1"), "crowds"
    )
    for name, group_key in group_keys.items():
        keyed_flows = flows.withColumn("crowd", group_key)
        flows = lookup_join(
            keyed_flows, group_sizes.toDF("crowd", name), ["crowd"], "left", n_groups
        ).fillna(1, name)
    return flows.drop("crowd")


def score_holdout_flows(
    packets: DataFrame, labels: DataFrame, output_dir: str, sample_size: int = 500_000
) -> DataFrame:
    """Train a random forest on two thirds of the traces and ``score`` all flows in the held-out third.

    If there are more than `sample_size` training flows, about that many are sampled by hash. Writes the
    ``model``, the ``scores`` and their ``quality`` metrics against the held-out labels.
    """
    flow_features = lookup_join(
        build_flow_features(packets, labels), assign_holdout(packets), ["trace_id"]
    )
    flows, metrics = IterationCheckpoints("described").advance(
        flow_features, count_if(~col("held_out")).alias("seen")
    )
    flows = flows.select("*", assemble_features(_FEATURE_EXPRESSIONS))
    is_sampled = ~col("held_out") & (
        pmod(xxhash64(*FLOW_KEY), lit(max(metrics["seen"], 1))) < sample_size
    )
    train_df = flows.filter(is_sampled).select(
        "features", col("is_attack").cast("double").alias("label")
    )
    # Regression on 0/1 labels gives a probability, and still works if the training traces contain no attacks.
    forest = RandomForestRegressor(
        numTrees=20, maxDepth=8, minInstancesPerNode=5, predictionCol="score", seed=1
    )
    model = fit_and_reload(forest, train_df, f"{output_dir}/model")

    test_df = flows.filter("held_out")
    scored = (
        model.transform(test_df) if model else test_df.withColumn("score", lit(0.0))
    )
    predictions = scored.selectExpr(
        *FLOW_KEY, "packets", "is_attack", "score", "score >= 0.5 AS predicted"
    )
    scores = save(predictions, f"{output_dir}/scores")
    save(evaluate_scores(scores), f"{output_dir}/quality")
    return scores


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and the precision, recall and F1 of the attack class."""
    labelled = scores.select("score", col("is_attack").cast("double").alias("label"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    roc_auc = None if labelled.isEmpty() else evaluator.evaluate(labelled)
    true_positives = "count_if(is_attack AND predicted)"
    return scores.agg(
        count("*").alias("flows"),
        lit(roc_auc).cast("double").alias("roc_area"),
        expr(f"try_divide({true_positives}, count_if(predicted)) AS precision"),
        expr(f"try_divide({true_positives}, count_if(is_attack)) AS recall"),
        expr(
            f"try_divide(2 * {true_positives}, count_if(predicted) + count_if(is_attack)) AS f1"
        ),
    )


def _peer_group_key(key_columns: list[str]) -> Column:
    endpoints = (
        col(name) if name in key_columns else lit(None).cast("long").alias(name)
        for name in ENDPOINTS
    )
    return struct("trace_id", "minute", "protocol", "flags", *endpoints)


def classify_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the flow model and score the flows of the held-out traces."""
    packets = read_packets(spark, data_dir)
    labels = read_table(spark, data_dir, "anomaly_labels")
    return score_holdout_flows(
        packets, labels, output_dir or new_scratch_path(spark, "flow_classifier")
    )
