"""Unsupervised clustering of source hosts by traffic behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct, count_if, lit, log1p

from tracemill.functions.aggregates import volume_aggregates
from tracemill.functions.traffic import is_syn
from tracemill.operators.properties import parse_packet_properties
from tracemill.plans.learning.training import assemble_features
from tracemill.sources.scratch import (
    materialize,
    materialize_counted,
    save,
    new_scratch_path,
)
from tracemill.sources.tables import read_packets

BEHAVIOUR_FEATURES = ("packets", "bytes", "peers", "ports", "opening")


def profile_senders(packets: DataFrame) -> DataFrame:
    """Compute the five `BEHAVIOUR_FEATURES` counts for each ``source`` over the whole archive."""
    return (
        parse_packet_properties(
            packets, "destination", "dst_port", "size", "flags", required=["source"]
        )
        .groupBy("source")
        .agg(
            *volume_aggregates(),
            count_distinct("destination").alias("peers"),
            count_distinct("dst_port").alias("ports"),
            count_if(is_syn()).alias("opening"),
        )
    )


def cluster_senders(
    packets: DataFrame, centroids_path: str, n_clusters: int = 6
) -> DataFrame:
    """Add a k-means ``cluster`` over log(1 + count) to the `profile_senders` output, and write centroids and sizes.

    Floods produce millions of senders with identical counts, so k-means runs on distinct points weighted by frequency.
    """
    hosts = materialize(profile_senders(packets), "senders")
    features = assemble_features([f"log1p({name})" for name in BEHAVIOUR_FEATURES])
    points, n_points = materialize_counted(
        hosts.groupBy(*BEHAVIOUR_FEATURES).count(), "points"
    )
    if n_points < 2:
        assignments = hosts.withColumn("cluster", lit(0))
    else:
        kmeans = KMeans(
            k=n_clusters,
            weightCol="count",
            predictionCol="cluster",
            maxIter=100,
            seed=1,
        )
        assignments = (
            kmeans.fit(points.select(features, "count"))
            .transform(hosts.select("*", features))
            .drop("features")
        )
    centroid_columns = (
        avg(log1p(name)).alias(f"log_{name}") for name in BEHAVIOUR_FEATURES
    )
    save(
        assignments.groupBy("cluster").agg(
            count("*").alias("hosts"), *centroid_columns
        ),
        centroids_path,
    )
    return assignments


def cluster_hosts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group all senders into six clusters, such as servers, clients, scanners and single-packet sources."""
    return cluster_senders(
        read_packets(spark, data_dir), output_dir or new_scratch_path(spark, "centres")
    )
