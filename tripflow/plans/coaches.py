"""Batch jobs over the coach feed (``coach_lines``), whose crowds set off outflow alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import cleanse, flows, quality, trip_ends, windows
from tripflow.params import ANOMALY_INDEX, DEFAULT, STATE_INDEX, FlowParams
from tripflow.plans.feed import kept_events
from tripflow.plans.trips import zones
from tripflow.session import pinned
from tripflow.sinks import documents
from tripflow.sources.tables import read_table


def coach_events(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Coach records passing every check of the trip feed."""
    return cleanse.accepted(cleanse.classify_feed(read_table(spark, folder, "coach_lines"), zones(spark, folder), params))


def anomaly_top_zones(spark: SparkSession, folder: str, params: FlowParams = DEFAULT, places: int = 3) -> DataFrame:
    """The zones that drive each outflow alert, so that taxis can be sent there."""
    events = coach_events(spark, folder, params).withColumnRenamed("location_text", "location_key")
    # One row per zone and hour, so the kept table is small at any input size.
    hourly = pinned(flows.hourly_flows(events, keys=("borough", "location_key")))
    alerts = windows.outflow_anomalies(windows.sliding_imbalance(hourly, params.window_hours), params.threshold)
    by_zone = windows.sliding_imbalance(hourly, params.window_hours, keys=("borough", "location_key"))
    leading = windows.leading_zones(alerts, by_zone, places)
    named = leading.join(zones(spark, folder).select("location_key", "zone"), "location_key")
    return named.select("borough", "start", "stop", "place", "location_key", "zone", "net_people", "diff")


def late_repair_anomalies(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Anomaly documents to send again or withdraw because of late events."""
    order = ("published_at", "topic_partition", "record_offset")
    events = kept_events(coach_events(spark, folder, params), "topic_partition")
    hourly = pinned(flows.hourly_flows(quality.marked_late(events, params, order), keys=("borough", "late")))
    true = windows.sliding_imbalance(hourly, params.window_hours)
    published = windows.sliding_imbalance(hourly.where(~F.col("late")), params.window_hours)
    repairs = quality.late_alert_repair(true, published, params.threshold)
    return documents.anomaly_documents(repairs, with_document=False, extra=("action",)).select(
        "doc_id", "action", "borough", "start", "stop", "arriving_people_count", "departing_people_count", "diff"
    )


def alert_settings_backtest(
    spark: SparkSession,
    folder: str,
    params: FlowParams = DEFAULT,
    window_hours=(1, 2, 4, 8, 24, 168),
    thresholds=(1000, 2500, 5000, 10000),
    delays_s=(6, 60, 600, 3600, 14400),
) -> DataFrame:
    """Right, missed and false alerts under many settings, to choose those of the streaming job."""
    order = ("published_at", "topic_partition", "record_offset")
    events = kept_events(coach_events(spark, folder, params), "topic_partition")
    marked = quality.marked_late(events, params.with_(watermark_delay_ms=0), order)
    delays = sorted(delays_s)
    passed = sum((F.coalesce(F.col("over_ms") >= d * 1000, F.lit(False)).cast("int") for d in delays), F.lit(0))
    hourly = flows.hourly_flows(marked.withColumn("passed", passed), keys=("borough", "passed"))
    counts = marked.groupBy("borough", "hour_start", passed.alias("passed")).agg(F.count(F.lit(1)).alias("events"))
    diff = (F.col("departing_people_count") - F.col("arriving_people_count")).alias("diff")
    classed = pinned(hourly.select("borough", "hour_start", "passed", diff).join(counts, ["borough", "hour_start", "passed"]))
    return windows.alert_backtest(classed, delays, window_hours, thresholds)


def alert_destinations(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Where the crowd behind each outflow episode goes, and when it arrives."""
    events = pinned(coach_events(spark, folder, params).select("trip_id", "start_stop", "ts", "location_id", "passenger_count", "borough"))
    alerts = windows.outflow_anomalies(windows.sliding_imbalance(flows.hourly_flows(events), params.window_hours), params.threshold)
    return windows.episode_destinations(windows.anomaly_episodes(alerts), trip_ends.paired_trips(events))


def search_documents(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    """State and anomaly documents of the coach feed, each with the index it belongs in."""
    # One row per borough and hour, small at any input size.
    hourly = pinned(flows.hourly_flows(coach_events(spark, folder, params)))
    state = documents.state_documents(flows.running_totals(hourly))
    slid = windows.sliding_imbalance(hourly, params.window_hours)
    alerts = documents.anomaly_documents(windows.outflow_anomalies(slid, params.threshold))
    named = [docs.select(F.lit(name).alias("index_name"), "doc_id", "document") for name, docs in ((STATE_INDEX, state), (ANOMALY_INDEX, alerts))]
    return named[0].unionByName(named[1])
