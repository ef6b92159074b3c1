"""Export feature vectors as a numeric matrix, and identify redundant and discriminative features."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    isnotnull,
    least,
    lit,
    posexplode,
    row_number,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import ArrayType

from tracemill.functions.aggregates import MIN_STDDEV, z_score, total
from tracemill.plans.features.extraction import trace_feature_vectors
from tracemill.schema import FEATURE_SCHEMA, PERCENTS
from tracemill.sources.scratch import materialize, save, new_scratch_path
from tracemill.sources.tables import read_table, create_string_df

# Scalar quantitative features. Most-used ports and addresses are excluded because they are categorical.
MAGNITUDE_FEATURES = sorted(
    n for n in FEATURE_SCHEMA.names if not n.startswith(("percentiles_", "most_used_"))
)


def flatten(vectors: DataFrame) -> DataFrame:
    """Flatten vectors to ``trace_id`` and 249 doubles: the scalar features, and percentiles named like ``p05_ip_len``."""
    columns = []
    for feature in FEATURE_SCHEMA:
        if isinstance(feature.dataType, ArrayType):
            field = feature.name.removeprefix("percentiles_")
            columns += [
                f"{feature.name}[{i}] AS p{p:02}_{field}"
                for i, p in enumerate(PERCENTS)
            ]
        else:
            columns.append(f"double({feature.name}) AS {feature.name}")
    return vectors.selectExpr("trace_id", *columns)


def unpivot_features(
    matrix: DataFrame, features: list[str], *id_columns: str
) -> DataFrame:
    """Unpivot `features` into rows of `id_columns`, ``feature`` and ``value``, casting values to double."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in features)
    return matrix.selectExpr(
        *id_columns, f"stack({len(features)}, {stack_args}) AS (feature, value)"
    )


def export_matrix(vectors: DataFrame, output_dir: str) -> DataFrame:
    """Write the flattened ``matrix`` as CSV and each feature's mean and standard deviation as the ``scaling`` table.

    Returns every matrix entry with its z-score ``z``.
    """
    matrix = flatten(materialize(vectors, "vectors"))
    matrix.write.csv(f"{output_dir}/matrix", header=True)
    values = unpivot_features(matrix, matrix.columns[1:], "trace_id")
    scaling = values.groupBy("feature").agg(
        avg("value").alias("mean"), stddev_pop("value").alias("deviation")
    )
    z = z_score(col("value"), col("mean"), col("deviation"))
    # The scaling table is small enough to broadcast: one row per feature, 249 in total.
    scaled = values.join(broadcast(save(scaling, f"{output_dir}/scaling")), "feature")
    return scaled.select("trace_id", "feature", "value", z.alias("z"))


def correlate_features(vectors: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of `MAGNITUDE_FEATURES` over traces where both are non-null.

    Each task partially aggregates its traces into a fixed set of 4,950 pairs, so the cost is linear in the trace count.
    """
    rows = _append_null_vector(vectors).selectExpr(
        f"array({', '.join(f'double({name})' for name in MAGNITUDE_FEATURES)}) AS vector"
    )
    pairs = (
        rows.select("vector", posexplode("vector").alias("second", "y"))
        .select(
            "second",
            "y",
            posexplode(F.slice("vector", 1, col("second"))).alias("first", "x"),
        )
        .withColumns(
            {"x": when(isnotnull("y"), col("x")), "y": when(isnotnull("x"), col("y"))}
        )
    )
    stddev_x = stddev_pop("x")
    stddev_y = stddev_pop("y")
    trace_count = count("x")
    is_valid = (trace_count >= 3) & (least(stddev_x, stddev_y) >= MIN_STDDEV)
    correlations = pairs.groupBy("first", "second").agg(
        trace_count.alias("traces"),
        when(is_valid, covar_pop("x", "y") / (stddev_x * stddev_y)).alias(
            "correlation"
        ),
    )
    names = lit(MAGNITUDE_FEATURES)
    return correlations.select(
        names[col("first")].alias("feature_a"),
        names[col("second")].alias("feature_b"),
        "traces",
        "correlation",
    )


def get_unanimous_verdicts(labels: DataFrame) -> DataFrame:
    """Return the ``verdict`` of each trace that has exactly one distinct verdict."""
    verdicts = labels.groupBy("trace_id").agg(
        F.min("verdict").alias("verdict"), F.max("verdict").alias("other")
    )
    return verdicts.filter(col("verdict") == col("other")).drop("other")


def rank_by_separation(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    """Rank `MAGNITUDE_FEATURES` by ``separation``: the fraction of variance explained by the verdict (eta squared)."""
    labelled = _append_null_vector(vectors).join(
        get_unanimous_verdicts(labels), "trace_id", "left"
    )
    value = when(isnotnull("verdict"), col("value"))
    verdict_stats = (
        unpivot_features(labelled, MAGNITUDE_FEATURES, "verdict")
        .groupBy("feature", "verdict")
        .agg(
            count(value).alias("n"),
            avg(value).alias("mean"),
            var_pop(value).alias("variance"),
        )
    )
    n = col("n")
    mean = col("mean")
    feature_window = Window.partitionBy("feature")
    overall_mean = try_divide(
        F.sum(n * mean).over(feature_window), F.sum(n).over(feature_window)
    )
    centred = verdict_stats.withColumn("offset", mean - overall_mean)
    ss_between = F.sum(n * F.pow("offset", 2))
    ss_within = F.sum(n * col("variance"))
    has_variance = sqrt(try_divide(ss_between + ss_within, F.sum(n))) >= MIN_STDDEV
    scores = centred.groupBy("feature").agg(
        total(n).alias("traces"),
        when(has_variance, ss_between / (ss_between + ss_within)).alias("separation"),
    )
    # An unpartitioned window is safe here: it sorts one row per feature, 100 in total.
    rank_window = Window.orderBy(F.round("separation", 6).desc_nulls_last(), "feature")
    return scores.withColumn("position", row_number().over(rank_window))


def _append_null_vector(vectors: DataFrame) -> DataFrame:
    """Append an all-null vector, which aggregates ignore, so every feature gets a row even for empty input."""
    null_row = create_string_df(vectors.sparkSession, trace_id=[None])
    return vectors.unionByName(null_row, allowMissingColumns=True)


def export_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the traces' features for tools outside the cluster."""
    vectors = trace_feature_vectors(spark, data_dir)
    return export_matrix(
        vectors, output_dir or new_scratch_path(spark, "feature_matrix")
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant features."""
    return correlate_features(trace_feature_vectors(spark, data_dir))


def rank_features_by_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by how well they separate the trace classes labelled by analysts."""
    vectors = trace_feature_vectors(spark, data_dir)
    return rank_by_separation(vectors, read_table(spark, data_dir, "trace_labels"))
