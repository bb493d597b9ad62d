"""Batch jobs over the trip archive (``archive_lines``): header skipping,
replay order, keyed publishing and the history backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import cleanse
from tripflow.params import DEFAULT, FlowParams
from tripflow.plans.feed import borough_state_from_events, outflow_anomalies_from_events
from tripflow.plans.trips import zones
from tripflow.sources import archive
from tripflow.sources.tables import read_table

FEEDER_DEFAULT_SKIP = 5
DOCUMENTED_SKIP = 0


def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_lines")


def archive_header_skip(spark: SparkSession, folder: str, skip: int = FEEDER_DEFAULT_SKIP) -> DataFrame:
    return archive.skip_file_headers(archive_lines(spark, folder), skip)


def archive_order(spark: SparkSession, folder: str) -> DataFrame:
    ordered = archive.replay_order(archive_lines(spark, folder).select("file_path", "line_no"))
    return ordered.select("seq", "file_path", "line_no")


def archive_publish(spark: SparkSession, folder: str, skip: int = DOCUMENTED_SKIP) -> DataFrame:
    return archive.keyed_records(archive_lines(spark, folder), skip)


def archive_events(spark: SparkSession, folder: str, params: FlowParams = DEFAULT, skip: int = DOCUMENTED_SKIP):
    """Archive lines after the skip, cleansed like the feed, accepted only."""
    lines = archive.skip_file_headers(archive_lines(spark, folder), skip)
    as_feed = lines.select(
        F.concat_ws(":", "file_path", F.col("line_no").cast("string")).alias("record_offset"), "line"
    )
    return cleanse.accepted(cleanse.classify_feed(as_feed, zones(spark, folder), params))


def history_backfill(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    """State documents over the whole archive as one batch (nothing is late)."""
    return borough_state_from_events(archive_events(spark, folder, params))


def history_backfill_anomalies(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Anomaly documents over the whole archive, written alongside the backfill."""
    return outflow_anomalies_from_events(archive_events(spark, folder, params), params)
