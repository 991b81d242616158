"""Jobs that profile and analyse the archived traffic."""

from pyspark.sql import DataFrame, SparkSession

from threatlens.functions.times import is_recent, get_max_timestamp
from threatlens.ingest.decode import with_event_time
from threatlens.plans import inputs
from threatlens.sources.commits import publish_table
from threatlens.sources.workspace import new_folder
from threatlens.traffic import (
    beacons,
    floods,
    logins,
    networks,
    profiles,
    sketches,
    windows,
)


def ip_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the live monitor's per-IP window statistics over the archive."""
    return windows.compute_ip_window_stats(inputs.read_archive(spark, data_dir))


def window_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the event-time window table from older events, then merge in the last hour's arrivals."""
    logs = inputs.read_archive(spark, data_dir)
    events = with_event_time(logs)
    in_last_hour = is_recent("received_at", 3600, get_max_timestamp(logs))
    table = windows.WindowStatsTable(spark, new_folder(spark, "window-stats"))
    table.merge(events.filter(~in_last_hour), "history")
    table.merge(events.filter(in_last_hour), "last-hour")
    return table.read()


def network_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IP and path entropy per sliding window. Floods concentrate traffic, which lowers entropy."""
    return windows.compute_window_entropy(inputs.read_archive(spark, data_dir))


def source_ip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source IP's traffic and threat history for investigations."""
    return profiles.build_source_profiles(inputs.read_scored_archive(spark, data_dir))


def endpoint_threat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report threat activity and service health per endpoint."""
    return profiles.build_endpoint_report(inputs.read_scored_archive(spark, data_dir))


def top_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten source IPs by threat count in each five-minute window."""
    return profiles.rank_top_threat_sources(inputs.read_scored_archive(spark, data_dir))


def subnet_threat_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic and threats by /24, /16, /8 and grand total, to identify malicious IP ranges."""
    return profiles.aggregate_by_subnet(inputs.read_scored_archive(spark, data_dir))


def brute_force_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of five or more failed logins from a single IP."""
    return logins.brute_force_bursts(inputs.read_archive(spark, data_dir))


def login_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely account takeovers: successful logins shortly after five or more failures."""
    suspicious_logins = logins.detect_logins_after_failures(
        inputs.read_archive(spark, data_dir)
    )
    return suspicious_logins.select(
        "log_id",
        "source_ip",
        "received_at",
        "n_failures",
        "first_failure_at",
        "last_failure_at",
    )


def find_periodic_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that request a path at regular intervals, and report how often the live model flags them."""
    return beacons.detect_periodic_clients(inputs.read_scored_archive(spark, data_dir))


def traffic_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect floods by comparing each server's ten-second request count with its trailing five-minute baseline."""
    return floods.detect_traffic_spikes(inputs.read_archive(spark, data_dir))


def distributed_attack_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect coordinated attacks in which multiple source IPs target the same server."""
    return floods.detect_coordinated_attacks(
        inputs.read_scored_archive(spark, data_dir)
    )


def approx_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per server and minute, and estimate distinct source IP counts from the sketches."""
    source_sketches = publish_table(
        sketches.build_source_sketches(inputs.read_archive(spark, data_dir)),
        new_folder(spark, "sketches"),
    )
    return sketches.estimate_distinct_sources(source_sketches)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency and response size percentiles per server and five-minute window."""
    return sketches.estimate_service_quantiles(inputs.read_archive(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IPs, paths and user agents that each account for roughly 0.5% or more of the traffic."""
    return sketches.find_heavy_hitters(inputs.read_archive(spark, data_dir))


def injection_crews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster injection attackers by shared payloads."""
    return networks.injection_crews(inputs.read_archive(spark, data_dir))


def suspicion_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from known attackers through shared user agents, to find unlabelled bots."""
    return networks.propagate_risk_scores(inputs.read_archive(spark, data_dir))
