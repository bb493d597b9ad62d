"""Runnable batch jobs: compute, then write to indices, tables or the topic.

Each job returns what it wrote (or counts), so callers can log or verify.
Index writes go through an index writer (``FolderIndex`` or ``BulkIndex``)
keyed by doc_id, so re-running a job overwrites its documents.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import cleanse, flows, quality
from tripflow.operators import index as index_ops
from tripflow.params import ANOMALY_INDEX, DEFAULT, MEASURES, STATE_INDEX, FlowParams
from tripflow.plans import archive, coaches, feed, index, partials, trips
from tripflow.sinks import documents
from tripflow.sinks.tables import append_new, upsert_by_key
from tripflow.sinks.topic import SegmentTopic
from tripflow.sources.tables import read_table


def _epoch(epoch: int | None) -> int:
    return int(time.time() * 1000) if epoch is None else epoch


def _with_state_json(docs: DataFrame) -> DataFrame:
    t = F.date_format("day", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    body = F.to_json(F.struct(F.col("borough"), t.alias("day"), *[F.col(m) for m in MEASURES]))
    return docs.withColumn("document", body)


def _with_anomaly_json(docs: DataFrame) -> DataFrame:
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
    body = F.to_json(
        F.struct(
            F.date_format("start", fmt).alias("start"),
            F.date_format("stop", fmt).alias("stop"),
            "borough",
            "arriving_people_count",
            "departing_people_count",
            "diff",
        )
    )
    return docs.withColumn("document", body)


def publish_borough_state(spark: SparkSession, folder: str, index_writer, params: FlowParams = DEFAULT, epoch=None):
    """Q1 as a batch: state documents over the whole feed into nyc-state."""
    docs = _with_state_json(feed.borough_state_batch(spark, folder, params))
    index_writer.write(docs, STATE_INDEX, _epoch(epoch))
    return docs


def publish_outflow_anomalies(spark: SparkSession, folder: str, index_writer, params: FlowParams = DEFAULT, epoch=None):
    """Q2 as a batch: anomaly documents over the whole feed into nyc-anomaly."""
    docs = _with_anomaly_json(feed.outflow_anomaly_batch(spark, folder, params))
    index_writer.write(docs, ANOMALY_INDEX, _epoch(epoch))
    return docs


def backfill_history(spark: SparkSession, folder: str, index_writer, params: FlowParams = DEFAULT, epoch=None):
    """State and anomaly documents over the whole archive, into both indices."""
    epoch = _epoch(epoch)
    state = _with_state_json(archive.history_backfill(spark, folder, params))
    alerts = _with_anomaly_json(archive.history_backfill_anomalies(spark, folder, params))
    index_writer.write(state, STATE_INDEX, epoch)
    index_writer.write(alerts, ANOMALY_INDEX, epoch)
    return state, alerts


def publish_late_repairs(spark: SparkSession, folder: str, index_writer, params: FlowParams = DEFAULT, epoch=None):
    """Re-send the state documents a 6-second watermark would have got wrong."""
    docs = _with_state_json(feed.late_repair_documents(spark, folder, params))
    index_writer.write(docs, STATE_INDEX, _epoch(epoch))
    return docs


def publish_alert_repairs(spark: SparkSession, folder: str, index_writer, params: FlowParams = DEFAULT, epoch=None):
    """Send the coach feed's alerts that late events changed again, and withdraw false ones."""
    docs = _with_anomaly_json(coaches.late_repair_anomalies(spark, folder, params))
    index_writer.write(docs, ANOMALY_INDEX, _epoch(epoch))
    return docs


def publish_zone_corrections(spark: SparkSession, folder: str, index_writer, params: FlowParams = DEFAULT, epoch=None):
    """Re-send the state documents that corrections to the zone lookup change, and withdraw those without events."""
    docs = _with_state_json(feed.zone_correction_restatement(spark, folder, params))
    index_writer.write(docs, STATE_INDEX, _epoch(epoch))
    return docs


def _load_day(spark: SparkSession, folder: str, day: dt.date, path: str, summary, params: FlowParams) -> None:
    """Write ``summary`` of the events published on ``day`` as that day's part of the table at ``path``."""
    begin = F.to_timestamp(F.lit(day.isoformat()))
    lines = feed.feed(spark, folder).where((F.col("published_at") >= begin) & (F.col("published_at") < begin + F.expr("INTERVAL 24 HOURS")))
    events = cleanse.accepted(cleanse.classify_feed(lines, trips.zones(spark, folder), params))
    summary(events).drop("publish_day").write.mode("overwrite").parquet(f"{path}/publish_day={day.isoformat()}")


def load_flow_day(spark: SparkSession, folder: str, day: dt.date, path: str, params: FlowParams = DEFAULT) -> None:
    """Add one publish day to a version table of hourly flows; loading it again changes nothing.

    The table keeps what each day adds.  ``flows.flow_versions`` gives its versions.
    """
    _load_day(spark, folder, day, path, flows.flow_additions, params)


def load_delay_day(spark: SparkSession, folder: str, day: dt.date, path: str, params: FlowParams = DEFAULT) -> None:
    """Store one publish day's delay summaries, from which ``quality.delay_trend`` answers any range of days."""
    _load_day(spark, folder, day, path, quality.delay_summaries, params)


def merge_into_state_index(spark: SparkSession, folder: str, index_writer, params: FlowParams = DEFAULT, epoch=None):
    """Write the merged state documents (fresh over existing) back by doc_id."""
    merged = _with_state_json(index.state_index_upsert(spark, folder, params))
    index_writer.write(merged.drop("origin"), STATE_INDEX, _epoch(epoch))
    return merged


def merge_into_anomaly_index(spark: SparkSession, folder: str, index_writer, params: FlowParams = DEFAULT, epoch=None):
    """Write the merged anomaly documents (fresh over existing) back by doc_id."""
    merged = _with_anomaly_json(index.anomaly_index_upsert(spark, folder, params))
    index_writer.write(merged.drop("origin"), ANOMALY_INDEX, _epoch(epoch))
    return merged


def land_feed(spark: SparkSession, folder: str, events_path: str, quarantine_path: str, params: FlowParams = DEFAULT):
    """Land accepted records (partitioned by day) and quarantine the rejects.

    Idempotent by record_offset: records already landed are not appended
    again.  Returns (events added, rejects added).
    """
    classified = feed.classified(spark, folder, params)
    events = feed.landed_events(classified)
    rejects = classified.where(F.col("reason").isNotNull()).select("record_offset", "reason", "line")
    added = append_new(events, events_path, ["day", "record_offset"], partition_by=["day"])
    quarantined = append_new(rejects, quarantine_path, ["record_offset"])
    return added, quarantined


def upsert_flow_table(spark: SparkSession, folder: str, table_path: str) -> None:
    """Upsert shard-merged hourly flows into a flow table keyed by borough, day and hour."""
    merged = partials.partials_upsert(spark, folder)
    upsert_by_key(merged, table_path, ["borough", "day", "hour"], partition_by="day")


def quarantine_invalid_actions(spark: SparkSession, folder: str, path: str) -> int:
    """Keep index actions whose source is not one JSON object aside, with their text."""
    actions = read_table(spark, folder, "index_actions")
    parsed = index_ops.parse_sources(actions).where(~F.col("valid")).select("action_seq")
    invalid = actions.join(parsed, "action_seq", "left_semi")
    return append_new(invalid, path, ["action_seq"])


def replay_archive(spark: SparkSession, folder: str, topic: SegmentTopic, skip: int = archive.DOCUMENTED_SKIP) -> str:
    """Publish the archive to the trip topic as keyed records in replay order."""
    return topic.publish(archive.archive_publish(spark, folder, skip))


def bulk_requests(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Bulk request bodies of the batch state and anomaly documents."""
    state = _with_state_json(feed.borough_state_batch(spark, folder, params))
    alerts = _with_anomaly_json(feed.outflow_anomaly_batch(spark, folder, params))
    return documents.bulk_payloads(state, alerts)
