"""Registry of the jobs that the CLI can run by name."""

from tracemill.plans.detection.baselines import clipped_baselines
from tracemill.plans.detection.evaluation import evaluate_detectors
from tracemill.plans.detection.events import discover_anomaly_events
from tracemill.plans.detection.labels import labelled_traffic
from tracemill.plans.detection.minutes import (
    minute_entropy_alerts,
    minute_subspace_anomalies,
)
from tracemill.plans.detection.signatures import (
    ping_flood_targets,
    scan_sources,
    syn_flood_targets,
)
from tracemill.plans.detection.spoofing import source_hop_counts, udp_reflection_victims
from tracemill.plans.distributions.address_index import address_index
from tracemill.plans.distributions.any_table import (
    profile_numeric_columns,
    profile_text_columns,
)
from tracemill.plans.distributions.drift import distribution_drift
from tracemill.plans.distributions.frequencies import (
    field_entropy,
    protocol_frequencies,
    tcp_flag_words,
    top_ports_and_addresses,
    value_frequencies,
)
from tracemill.plans.distributions.rollups import (
    archive_percentiles,
    distinct_counts_rollup,
    field_moments_rollup,
)
from tracemill.plans.features.extraction import (
    extract_features_with_ledger,
    extract_pending_features,
    extract_trace_features,
    trace_feature_vectors,
    upsert_trace_features,
)
from tracemill.plans.features.matrix import (
    export_feature_matrix,
    feature_correlations,
    rank_features_by_verdict,
)
from tracemill.plans.features.periods import daily_features, minute_features
from tracemill.plans.features.setup import create_feature_schema_and_day_tables
from tracemill.plans.features.trends import feature_baseline_alerts, traffic_mix_trend
from tracemill.plans.features.upkeep import (
    backfill_new_features,
    refresh_redelivered_features,
)
from tracemill.plans.graph.hosts import hops_from_attackers, host_components, host_rank
from tracemill.plans.ingest.archive import (
    archive_reconciliation,
    discover_new_traces,
    ledger_status,
)
from tracemill.plans.ingest.daily_counts import merge_daily_value_counts
from tracemill.plans.ingest.retention import archive_old_traces
from tracemill.plans.learning.flows import classify_flows
from tracemill.plans.learning.forecast import forecast_minute_packets
from tracemill.plans.learning.hosts import cluster_hosts
from tracemill.plans.learning.traces import classify_traces
from tracemill.plans.quality.capture import capture_order_check, repeated_packets
from tracemill.plans.quality.cells import cell_quality_report, flag_consistency_check
from tracemill.plans.sketches.address_counts import (
    approx_address_entropy,
    approx_heavy_hitters,
)
from tracemill.plans.sketches.address_sets import (
    approx_day_overlap,
    approx_distinct_addresses,
)
from tracemill.plans.sketches.percentiles import approx_field_percentiles
from tracemill.plans.sketches.sampling import sampled_volume_estimates
from tracemill.plans.traffic.flows import (
    flow_records,
    flow_size_distribution,
    tcp_handshake_times,
)
from tracemill.plans.traffic.headers import header_layers, typed_packet_table
from tracemill.plans.traffic.hosts import (
    address_churn,
    host_profiles,
    subnet_traffic_matrix,
)
from tracemill.plans.traffic.patterns import (
    frequent_header_patterns,
    heavy_source_prefixes,
)
from tracemill.plans.traffic.services import service_profiles
from tracemill.plans.traffic.similarity import similar_traces
from tracemill.plans.traffic.timing import (
    interarrival_profile,
    peak_throughput,
    traffic_self_similarity,
)
from tracemill.streaming.anomaly_scores import track_anomaly_scores
from tracemill.streaming.deduplication import store_distinct_packets
from tracemill.streaming.traffic import (
    track_fanout,
    track_field_profiles,
    track_sessions,
    track_window_traffic,
)

# Batch jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.
REPORTS = {
    query.__name__: query
    for query in (
        merge_daily_value_counts,
        discover_new_traces,
        ledger_status,
        archive_old_traces,
        archive_reconciliation,
        create_feature_schema_and_day_tables,
        trace_feature_vectors,
        extract_trace_features,
        extract_features_with_ledger,
        extract_pending_features,
        upsert_trace_features,
        refresh_redelivered_features,
        backfill_new_features,
        daily_features,
        minute_features,
        export_feature_matrix,
        feature_correlations,
        rank_features_by_verdict,
        traffic_mix_trend,
        feature_baseline_alerts,
        value_frequencies,
        protocol_frequencies,
        field_entropy,
        top_ports_and_addresses,
        tcp_flag_words,
        address_index,
        field_moments_rollup,
        archive_percentiles,
        distinct_counts_rollup,
        profile_numeric_columns,
        profile_text_columns,
        distribution_drift,
        cell_quality_report,
        flag_consistency_check,
        repeated_packets,
        capture_order_check,
        header_layers,
        typed_packet_table,
        similar_traces,
        address_churn,
        host_profiles,
        subnet_traffic_matrix,
        interarrival_profile,
        peak_throughput,
        traffic_self_similarity,
        service_profiles,
        heavy_source_prefixes,
        frequent_header_patterns,
        flow_records,
        flow_size_distribution,
        tcp_handshake_times,
        minute_entropy_alerts,
        minute_subspace_anomalies,
        scan_sources,
        syn_flood_targets,
        ping_flood_targets,
        udp_reflection_victims,
        source_hop_counts,
        labelled_traffic,
        evaluate_detectors,
        clipped_baselines,
        discover_anomaly_events,
        approx_field_percentiles,
        approx_distinct_addresses,
        approx_day_overlap,
        approx_heavy_hitters,
        approx_address_entropy,
        sampled_volume_estimates,
        host_components,
        host_rank,
        hops_from_attackers,
        classify_traces,
        classify_flows,
        cluster_hosts,
        forecast_minute_packets,
    )
}

# Streaming jobs. Each takes a packet stream, its own directory and an optional interval, and returns a `LiveTable`.
LIVE_TABLES = {
    "window_traffic": track_window_traffic,
    "field_profiles": track_field_profiles,
    "distinct_packets": store_distinct_packets,
    "sessions": track_sessions,
    "fanout_alerts": track_fanout,
    "anomaly_scores": track_anomaly_scores,
}
