"""Evaluate the rule-based detectors against the analysts' anomaly labels."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, explode, expr, lit

from tracemill.functions.traffic import SECOND_US, is_syn, time_bucket
from tracemill.operators.properties import parse_packet_properties
from tracemill.plans.detection.labels import (
    PLACES,
    cut_into_segments,
    in_segments,
    label_attacks,
)
from tracemill.plans.detection.signatures import (
    find_flooded_hosts,
    find_pinged_hosts,
    find_scanners,
)
from tracemill.schema import PROTOCOLS
from tracemill.sources.scratch import materialize
from tracemill.sources.tables import read_packets, read_table, create_string_df

ATTACKS = ("syn_flood", "port_scan", "net_scan", "udp_reflection", "ping_flood")

# Detector name -> (function, packet type, host column, minute expression). The last three identify an alarm's packets.
DETECTORS = {
    "scan_sources": (find_scanners, "opening", "source", "-1L"),
    "syn_flood_targets": (find_flooded_hosts, "opening", "destination", "minute_sec"),
    "ping_flood_targets": (find_pinged_hosts, "icmp", "destination", "minute_sec"),
}

_ALARM_KEY = ["detector", "trace_id", "host", "minute"]


def assess_detectors(packets: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute ``precision``, ``recall`` and the underlying counts per ``detector`` and ``attack`` type.

    An alarm matches a label if the label covers at least one of the alarm's packets. Labels that cover no packets
    are ignored. The detectors run without access to the labels.
    """
    alarm_dfs = (
        detect(packets)
        .selectExpr(f"'{name}'", "trace_id", host, minute)
        .toDF(*_ALARM_KEY)
        for name, (detect, _, host, minute) in DETECTORS.items()
    )
    alarms = materialize(reduce(DataFrame.union, alarm_dfs), "alarms")

    derived = {
        "opening": is_syn(),
        "icmp": col("protocol") == PROTOCOLS["icmp"],
        "second": time_bucket(SECOND_US),
    }
    parsed = parse_packet_properties(
        packets, *PLACES, "time_us", "protocol", "flags"
    ).withColumns(derived)
    segments, label_segments = cut_into_segments(labels)
    hits = materialize(
        in_segments(parsed.select("trace_id", *PLACES, *derived).distinct(), segments),
        "hits",
    )
    label_hits = label_segments.join(
        hits.select("trace_id", "segment").distinct(), ["trace_id", "segment"]
    )
    label_hits = materialize(
        label_hits.join(label_attacks(labels), ["label_id", "trace_id"]), "covering"
    )

    stack_args = ", ".join(
        f"'{name}', {kind}, {host}, {minute}"
        for name, (_, kind, host, minute) in DETECTORS.items()
    )
    matches = (
        hits.withColumn("minute_sec", expr("second div 60 * 60"))
        .selectExpr(
            "trace_id",
            "segment",
            f"stack({len(DETECTORS)}, {stack_args}) AS (detector, watched, host, minute)",
        )
        .filter("watched")
        .distinct()
        .join(alarms, _ALARM_KEY)
        .join(label_hits, ["trace_id", "segment"])
        .groupBy("detector", "attack")
        .agg(
            count_distinct("trace_id", "host", "minute").alias("matched_alarms"),
            count_distinct("trace_id", "label_id").alias("found_labels"),
        )
    )
    label_counts = label_hits.groupBy("attack").agg(
        count_distinct("trace_id", "label_id").alias("labels")
    )
    count_cols = ["alarms", "matched_alarms", "labels", "found_labels"]
    return (
        create_string_df(packets.sparkSession, detector=DETECTORS)
        .withColumn("attack", explode(lit(list(ATTACKS))))
        .join(
            alarms.groupBy("detector").agg(count("*").alias("alarms")),
            "detector",
            "left",
        )
        .join(label_counts, "attack", "left")
        .join(matches, ["detector", "attack"], "left")
        .fillna(0, count_cols)
        .selectExpr(
            "detector",
            "attack",
            *count_cols,
            "try_divide(matched_alarms, alarms) AS precision",
            "try_divide(found_labels, labels) AS recall",
        )
    )


def evaluate_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision and recall of the scan and flood detectors against the analysts' labels."""
    return assess_detectors(
        read_packets(spark, data_dir), read_table(spark, data_dir, "anomaly_labels")
    )
