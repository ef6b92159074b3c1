"""Unsupervised anomaly event detection using a voting ensemble of simple detectors.

The detectors monitor *channels*: a combination of host, role (source or destination) and traffic type (SYN, UDP
or ICMP). Each detector alone is prone to false positives: popular servers always have many peers, downloads look
like bursts, and asymmetric routing hides many replies on a backbone link. Alarms in adjacent time slots are
therefore sessionised, and a session of any size becomes an event only if at least two detectors agree.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    nullif,
    size,
    struct,
    when,
)

from tracemill.functions.aggregates import most_frequent_value, total, sum_columns
from tracemill.functions.traffic import (
    SECOND_US,
    format_ipv4,
    is_syn_ack,
    is_syn,
    time_bucket,
)
from tracemill.operators.properties import ENDPOINTS, PORTS, parse_packet_properties
from tracemill.operators.sessions import with_session
from tracemill.operators.skew import lookup_join
from tracemill.schema import PROTOCOLS
from tracemill.sources.scratch import materialize
from tracemill.sources.tables import read_packets

SLOT_US = 20 * SECOND_US

# Alarm condition of each detector, evaluated per channel and slot. A burst is a Poisson log-likelihood ratio of at
# least 10 against the channel's mean rate in the trace. An attack spanning the whole trace sets that baseline itself,
# so outliers are measured against other hosts: ``typical`` is the geometric mean over all slots of that traffic type.
DETECTORS = {
    "burst": "packets > usual AND packets * ln(packets / usual) - (packets - usual) >= 10",
    "spread": "contacts >= 8 AND contacts >= 3 * usual",
    "unanswered": "unanswered >= 4 AND unanswered >= 0.7 * packets",
    "outlier": "usual >= 10 * typical",
}

_CONTACT_KEY = ["trace_id", "traffic", "slot", *ENDPOINTS, "port"]
_CHANNEL_KEY = ["trace_id", "traffic", "role", "host"]


def find_events(packets: DataFrame) -> DataFrame:
    """Return one row per event with its time range, likely ``kind``, volume, hosts, ports and triggered ``detectors``.

    ``src_ip``, ``dst_ip`` and the service ``port`` are set when one value accounts for most of the event's packets,
    so each row resembles an analyst's label. ``sources``, ``destinations`` and ``ports`` are distinct counts.
    """
    contacts = materialize(_aggregate_contacts(packets), "contacts")
    host_contacts = contacts.selectExpr(
        "*", "stack(2, 'source', source, 'destination', destination) AS (role, host)"
    )
    candidates = lookup_join(
        host_contacts, _find_event_slots(host_contacts), [*_CHANNEL_KEY, "slot"]
    )

    # Source and destination often both trigger an event. Deduplicate by assigning each contact to the larger one.
    largest_event = F.max(
        struct("event_packets", "role", "host", "session", "detectors")
    ).alias("event")
    event_contacts = candidates.groupBy(*contacts.columns).agg(largest_event)
    return _summarise_events(event_contacts)


def _aggregate_contacts(packets: DataFrame) -> DataFrame:
    """Aggregate traffic by slot, source, destination and service port, and flag whether it was ``answered``."""
    parsed = parse_packet_properties(
        packets, *PORTS, "size", "flags", required=["time_us", *ENDPOINTS, "protocol"]
    )
    protocol = col("protocol")
    traffic_type = (
        when(is_syn() | is_syn_ack(), "syn")
        .when(protocol == PROTOCOLS["udp"], "udp")
        .when(protocol == PROTOCOLS["icmp"], "icmp")
    )
    port = (
        when(is_syn(), col("dst_port"))
        .when(is_syn_ack(), col("src_port"))
        .otherwise(least(*PORTS))
    )
    monitored = parsed.filter(traffic_type.isNotNull())
    monitored = monitored.withColumns(
        {"traffic": traffic_type, "port": port, "slot": time_bucket(SLOT_US)}
    )

    # Count each packet as sent in its own direction and as a reply in the reverse one. For TCP, the flags decide which.
    bidirectional = monitored.selectExpr(
        *(name for name in monitored.columns if name not in ENDPOINTS),
        "stack(2, source, destination, true, destination, source, false) AS (source, destination, sent)",
    ).filter(coalesce(col("sent") == is_syn(), lit(True)))
    return (
        bidirectional.groupBy(*_CONTACT_KEY)
        .agg(
            expr("count_if(sent) AS packets"),
            expr("sum(size) FILTER (WHERE sent) AS bytes"),
            expr("min(time_us) FILTER (WHERE sent) AS first_us"),
            expr("max(time_us) FILTER (WHERE sent) AS last_us"),
            expr("bool_or(NOT sent) AS answered"),
        )
        .filter("packets > 0")
    )


def _find_event_slots(host_contacts: DataFrame) -> DataFrame:
    """Return the channel slots that belong to an event, with the event's ``session`` number, size and detectors."""
    slots = host_contacts.groupBy(*_CHANNEL_KEY, "slot").agg(
        *sum_columns("packets"),
        count("*").alias("contacts"),
        total(when(~col("answered"), col("packets"))).alias("unanswered"),
        *_time_range_aggregates(),
    )
    slot_counts = slots.groupBy("trace_id").agg(count_distinct("slot").alias("slots"))
    baselines = slots.groupBy("trace_id", "traffic").agg(
        exp(avg(log("packets"))).alias("typical")
    )
    # A channel has one row per slot, so these window partitions stay small even for the busiest host.
    alarms = (
        lookup_join(
            slots, baselines.join(slot_counts, "trace_id"), ["trace_id", "traffic"]
        )
        .withColumn(
            "usual",
            F.sum("packets").over(Window.partitionBy(*_CHANNEL_KEY)) / col("slots"),
        )
        .withColumns(
            {f"{name}_alarm": expr(condition) for name, condition in DETECTORS.items()}
        )
        .filter(" OR ".join(f"{name}_alarm" for name in DETECTORS))
    )
    window = Window.partitionBy(*_CHANNEL_KEY, "session")
    votes = array_compact(
        array(
            *(when(bool_or(f"{name}_alarm").over(window), name) for name in DETECTORS)
        )
    )
    return (
        with_session(alarms, _CHANNEL_KEY, SLOT_US)
        .withColumns(
            {"event_packets": F.sum("packets").over(window), "detectors": votes}
        )
        .select(*_CHANNEL_KEY, "slot", "session", "event_packets", "detectors")
        .filter(size("detectors") >= 2)
    )


def _summarise_events(event_contacts: DataFrame) -> DataFrame:
    """Summarise each event's contacts, aggregating by source, by destination and by port in a single pass."""
    keys = ["trace_id", "traffic", "event"]
    dimensions = [*ENDPOINTS, "port"]
    counts = event_contacts.groupingSets(
        [[*keys, dimension] for dimension in dimensions], *keys, *dimensions
    ).agg(*sum_columns("packets", "bytes"), *_time_range_aggregates())
    total_packets, total_bytes = (
        total(when(isnotnull("source"), col(name))) for name in ("packets", "bytes")
    )

    def majority_value(dimension: str) -> Column:
        max_packets = F.max(when(isnotnull(dimension), col("packets")))
        return when(
            2 * max_packets > total_packets, most_frequent_value(dimension, "packets")
        )

    num_sources, num_destinations, num_ports = (
        count(dimension) for dimension in dimensions
    )
    traffic_type = col("traffic")
    attack_type = (
        when(num_destinations > 3 * greatest(num_sources, num_ports), "net_scan")
        .when(num_ports > 3 * num_sources, "port_scan")
        .when(traffic_type == "syn", "syn_flood")
        .when(traffic_type == "icmp", "ping_flood")
        .when(num_sources > 3 * num_destinations, "udp_reflection")
        .otherwise("udp_flood")
    )
    return (
        counts.groupBy(*keys)
        .agg(
            *_time_range_aggregates(),
            attack_type.alias("kind"),
            nullif(format_ipv4(majority_value("source")), lit("")).alias("src_ip"),
            nullif(format_ipv4(majority_value("destination")), lit("")).alias("dst_ip"),
            majority_value("port").alias("port"),
            num_sources.alias("sources"),
            num_destinations.alias("destinations"),
            num_ports.alias("ports"),
            total_packets.alias("packets"),
            total_bytes.alias("bytes"),
        )
        .withColumn("detectors", col("event.detectors"))
        .drop("traffic", "event")
    )


def _time_range_aggregates() -> list[Column]:
    return [F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us")]


def discover_anomaly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidate anomaly labels for unlabelled traffic."""
    return find_events(read_packets(spark, data_dir))
