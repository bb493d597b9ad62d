"""Batch jobs over the raw trip feed (``trip_lines``) and the zone lookup.

The feed is cleansed once per job by ``classify_feed``; the step queries
are views of that classification.  The Q1/Q2 batch jobs recompute the
borough state and outflow anomaly documents over the whole feed with no
late-data loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import cleanse, flows, quality, windows
from tripflow.params import DEFAULT, FlowParams
from tripflow.plans.trips import zones
from tripflow.session import pinned
from tripflow.sinks import documents
from tripflow.sources.feed import decode_feed
from tripflow.sources.tables import read_table
from tripflow.sources.zones import zone_scan
from tripflow.functions.text import record_key


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_lines")


def classified(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return cleanse.classify_feed(feed(spark, folder), zones(spark, folder), params)


def accepted_events(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Feed records passing every check, typed, with day and borough."""
    return cleanse.accepted(classified(spark, folder, params))


def feed_decode(spark: SparkSession, folder: str) -> DataFrame:
    return decode_feed(feed(spark, folder))


def header_filter(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return cleanse.header_filter(feed(spark, folder), params)


def tokenise_arity(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return cleanse.tokenise_arity(feed(spark, folder), params)


def known_locations(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return cleanse.known_locations(classified(spark, folder, params))


def parse_events(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return cleanse.parse_events(classified(spark, folder, params))


def cleanse_rejects(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return cleanse.rejected(classified(spark, folder, params))


def reject_summary(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return quality.reject_summary(classified(spark, folder, params))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_lines(feed(spark, folder))


def unknown_locations(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return cleanse.unknown_locations(feed(spark, folder), zones(spark, folder), params)


def record_keys(spark: SparkSession, folder: str) -> DataFrame:
    lines = feed(spark, folder).where(F.col("line").isNotNull())
    return lines.select("record_offset", record_key(F.col("line")).alias("key"))


def landed_events(classified_feed: DataFrame, identity=("record_offset",)) -> DataFrame:
    """Accepted records in the landing layout of the typed event table."""
    return cleanse.accepted(classified_feed).select(
        *identity,
        "trip_id",
        "start_stop",
        "ts",
        "day",
        "location_id",
        "borough",
        "passenger_count",
        "trip_distance",
        "payment_type",
        "amount",
        "vendor_id",
    )


def feed_landing(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return landed_events(classified(spark, folder, params))


def borough_state_from_events(events: DataFrame, with_document: bool = False) -> DataFrame:
    """Q1 over accepted events: hourly flows -> running totals -> documents."""
    return documents.state_documents(flows.running_totals(flows.hourly_flows(events)), with_document)


def outflow_anomalies_from_events(events: DataFrame, params: FlowParams, with_document: bool = False) -> DataFrame:
    """Q2 over accepted events: hourly flows -> sliding windows -> threshold -> documents."""
    slid = windows.sliding_imbalance(flows.hourly_flows(events), params.window_hours)
    return documents.anomaly_documents(windows.outflow_anomalies(slid, params.threshold), with_document)


def borough_state_batch(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return borough_state_from_events(accepted_events(spark, folder, params))


def outflow_anomaly_batch(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return outflow_anomalies_from_events(accepted_events(spark, folder, params), params)


def arrival_delay_quantiles(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    delays = quality.publish_delays(accepted_events(spark, folder, params))
    return windows.value_quantiles(delays, "borough", "delay_ms", count_name="events", value_name="delay_at_q")


def kept_events(events: DataFrame, *extra: str) -> DataFrame:
    """The columns that flows and lateness need, parsed once for jobs that read them several times."""
    return pinned(events.select("published_at", "record_offset", "ts", "borough", "start_stop", "passenger_count", *extra))


def watermark_lateness(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return quality.watermark_lateness(kept_events(accepted_events(spark, folder, params)), params)


def late_repair_documents(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    events = kept_events(accepted_events(spark, folder, params))
    return quality.late_repair(borough_state_from_events(events), quality.watermark_lateness(events, params))


def delay_quantile_trend(spark: SparkSession, folder: str, params: FlowParams = DEFAULT, days: int = 7) -> DataFrame:
    """Delay quantiles over every trailing week, to see when the watermark delay no longer fits."""
    # One row per borough and day, small at any input size.
    return quality.delay_trend(pinned(quality.delay_summaries(accepted_events(spark, folder, params))), days)


def flow_versions(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Every version of each hourly flow as publish days were loaded."""
    return flows.flow_versions(flows.flow_additions(accepted_events(spark, folder, params)))


def zone_correction_restatement(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    """State documents that the zone lookup's corrections change, add or remove.

    Both lookups hold the same location keys, so the same records pass the
    checks.  They are counted by location once; each lookup then adds the
    small hourly rows of its boroughs.
    """
    scanned = zone_scan(read_table(spark, folder, "zone_lines"))
    before = scanned.groupBy("location_key").agg(F.min_by("borough", "line_no").alias("borough"))
    after = zones(spark, folder).select("location_key", "borough")
    events = accepted_events(spark, folder, params).withColumnRenamed("location_text", "location_key")
    hourly = pinned(flows.hourly_flows(events, keys=("location_key",)))

    def state(lookup: DataFrame) -> DataFrame:
        by_borough = flows.merge_flows(hourly.join(lookup, "location_key"), keys=("borough", "day", "hour", "hour_start"))
        return documents.state_documents(flows.running_totals(by_borough), with_document=False)

    return documents.restatement(state(before), state(after))
