"""Batch jobs over the typed trip-event table and the zone lookup.

Each job takes the session and the folder holding the tables
(``trip_events``, ``zone_lines``) and returns its result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import cleanse, flows, forecast, quality, trip_ends, windows
from tripflow.params import DEFAULT, FlowParams
from tripflow.session import pinned
from tripflow.sinks import documents
from tripflow.sources import zones as zone_source
from tripflow.sources.tables import read_table


def zones(spark: SparkSession, folder: str) -> DataFrame:
    """The resolved zone lookup (one row per location key)."""
    return zone_source.zones_from_lines(read_table(spark, folder, "zone_lines"))


def zone_scan(spark: SparkSession, folder: str) -> DataFrame:
    return zone_source.zone_scan(read_table(spark, folder, "zone_lines"))


def zone_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    return zones(spark, folder)


def zone_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return zone_source.zone_conflicts(zone_scan(spark, folder))


def borough_enrich(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.borough_enrich(read_table(spark, folder, "trip_events"), zones(spark, folder))


def day_range(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return cleanse.day_range(read_table(spark, folder, "trip_events"), params)


def valid_events(spark: SparkSession, folder: str, params: FlowParams = DEFAULT, with_zone: bool = False) -> DataFrame:
    """Typed events with no null field, a known location and an accepted day."""
    return cleanse.valid_trip_events(read_table(spark, folder, "trip_events"), zones(spark, folder), params, with_zone)


def hourly_flows(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return flows.hourly_flows(valid_events(spark, folder, params))


def kept_hourly_flows(spark: SparkSession, folder: str, params: FlowParams) -> DataFrame:
    """Hourly flows computed once, for jobs that read them several times.

    One row per borough and hour, so the kept table is small at any input size.
    """
    return pinned(hourly_flows(spark, folder, params))


def hourly_flows_nonzero(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return flows.hourly_flows(valid_events(spark, folder, params), nonzero_arrivals=True)


def zone_hourly_flows(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Hourly flows per location; borough and zone ride along as group keys
    (they depend on the location alone)."""
    events = valid_events(spark, folder, params, with_zone=True)
    return flows.hourly_flows(events, keys=("location_id", "borough", "zone"))


def running_totals(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return flows.running_totals(hourly_flows(spark, folder, params))


def daily_borough_totals(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return flows.daily_totals(hourly_flows(spark, folder, params))


def sliding_imbalance(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return windows.sliding_imbalance(hourly_flows(spark, folder, params), params.window_hours)


def outflow_anomalies(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return windows.outflow_anomalies(sliding_imbalance(spark, folder, params), params.threshold)


def anomaly_episodes(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return windows.anomaly_episodes(outflow_anomalies(spark, folder, params))


def anomaly_threshold_quantiles(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return windows.value_quantiles(
        sliding_imbalance(spark, folder, params), "borough", "diff", count_name="windows", value_name="diff_at_q"
    )


def approx_distinct_trips(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return quality.distinct_trips(valid_events(spark, folder, params))


def borough_day_summary(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    hourly = kept_hourly_flows(spark, folder, params)
    return windows.borough_day_summary(
        flows.daily_totals(hourly), windows.sliding_imbalance(hourly, params.window_hours), params.threshold
    )


def outflow_baseline_anomalies(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return forecast.baseline_anomalies(kept_hourly_flows(spark, folder, params))


def borough_hour_profile(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Typical flows per borough, weekday and hour, the baseline of alerts and forecasts."""
    return forecast.hour_profile(hourly_flows(spark, folder, params))


def borough_trip_flows(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Daily trips, people and travel time from each borough to each other."""
    return trip_ends.borough_pairs(trip_ends.paired_trips(valid_events(spark, folder, params)))


def hourly_outflow_forecast(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return forecast.hourly_forecast(kept_hourly_flows(spark, folder, params))


def forecast_accuracy(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return forecast.forecast_accuracy(hourly_outflow_forecast(spark, folder, params))


def state_documents(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return documents.state_documents(running_totals(spark, folder, params))


def anomaly_documents(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    return documents.anomaly_documents(outflow_anomalies(spark, folder, params))


def bulk_payloads(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    hourly = kept_hourly_flows(spark, folder, params)
    state = documents.state_documents(flows.running_totals(hourly))
    alerts = windows.outflow_anomalies(windows.sliding_imbalance(hourly, params.window_hours), params.threshold)
    return documents.bulk_payloads(state, documents.anomaly_documents(alerts))
