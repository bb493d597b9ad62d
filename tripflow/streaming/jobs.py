"""Structured Streaming jobs over the trip feed.

The feed stream (``record_offset``, ``published_at``, ``line`` and an
optional ``end_of_feed`` flag) is cleansed with the batch classification,
enriched against a zone snapshot taken once at start, and watermarked on
event time (6 s) after cleansing, so rejected and out-of-range records
never move the watermark.

* Hourly flows: a one-hour tumbling window per borough and day, emitted
  once when the watermark passes the hour's end (append mode).
* Running totals: a second, chained aggregate over the hourly rows: a
  24-hour window sliding by one hour per borough and day.  With the day in
  the key, the window ending right after hour h holds exactly the day's
  hours up to h; it is kept only when hour h itself has a row.  State stays
  in the JVM state store and expires with the watermark.
* Sliding imbalance: a D-hour window sliding by one hour, chained on the
  hourly rows (panes), never on single events.

A finite replay ends with an end-of-feed control record; it enters the
aggregation with an event time far in the future and no borough, which
moves the watermark past every open window so all of them close.  Its
own windows never close and are never emitted.

Every job writes through a checkpoint, so a restart resumes from the
committed offsets and state: no record is read twice and no on-time event
is lost.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.cleanse import EVENT_COLUMNS, classify_feed
from tripflow.operators.flows import hourly_rows, hourly_window_flows
from tripflow.operators.windows import outflow_anomalies, sliding_imbalance
from tripflow.params import ANOMALY_INDEX, DEFAULT, MEASURES, STATE_INDEX, FlowParams
from tripflow.plans.feed import landed_events
from tripflow.sinks.documents import anomaly_documents, state_documents

# What tells a record from all others when several topics are read together.
TOPIC_IDENTITY = ("topic", "topic_partition", "record_offset", "published_at")

# Event time given to the end-of-feed control record.
FEED_END_TIME = dt.datetime(2999, 1, 1)


def zone_snapshot(zones: DataFrame) -> DataFrame:
    """The zone lookup read once at start (reliable checkpoint of a small table)."""
    return zones.checkpoint(eager=True)


def counted_events(lines: DataFrame, zones: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """Accepted events plus end-of-feed markers, watermarked on event time."""
    classified = classify_feed(lines, zones, params)
    kept = classified.where(F.col("reason").isNull())
    events = kept.select(
        F.when(~F.col("is_marker"), F.col("borough")).alias("borough"),
        "start_stop",
        "passenger_count",
        F.when(F.col("is_marker"), F.lit(FEED_END_TIME)).otherwise(F.col("ts")).alias("ts"),
    )
    return events.withWatermark("ts", params.watermark_delay)


def hourly_stream(lines: DataFrame, zones: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """Windowed hourly flows of the feed (keeps ``window`` for chaining)."""
    return hourly_window_flows(counted_events(lines, zones, params))


def running_totals_stream(hourly: DataFrame) -> DataFrame:
    """Running since-midnight totals chained on windowed hourly flows."""
    day_window = F.window("window", "24 hours", "1 hour")
    rolled = hourly.groupBy("borough", "day", day_window.alias("w")).agg(
        *[F.sum(m).cast("bigint").alias(m) for m in MEASURES],
        F.max("window.start").alias("last_hour"),
    )
    ends_here = rolled.where(F.col("last_hour") == F.col("w.end") - F.expr("INTERVAL 1 HOUR"))
    return ends_here.select(
        "borough", "day", F.hour("last_hour").alias("hour"), F.col("last_hour").alias("hour_start"), *MEASURES
    )


def sliding_stream(hourly: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    return sliding_imbalance(hourly, params.window_hours, time_col="window")


def late_drop_counts_stream(lines: DataFrame, zones: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """Events counted per borough and hour by a watermarked run."""
    events = counted_events(lines, zones, params)
    grouped = events.groupBy("borough", F.window("ts", "1 hour")).agg(F.count(F.lit(1)).alias("counted_events"))
    return grouped.select("borough", F.col("window.start").alias("hour_start"), "counted_events")


# --- query starters -------------------------------------------------------------


@contextmanager
def state_partitions(spark, partitions: int | None):
    """Start a query with ``partitions`` shuffle (and state) partitions.

    A streaming query fixes its state partition count at its first start
    and records it in the checkpoint.  Borough-hour state is small at any
    input size (the map-side partial aggregates feed it), so a few
    partitions avoid committing many near-empty state stores per batch.
    The session setting is restored once the query has started.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


# Default state partitions of the trip-flow streaming jobs.
STATE_PARTITIONS = 2


def _file_sink(frame: DataFrame, path: str, checkpoint: str, trigger: dict, partitions) -> StreamingQuery:
    writer = frame.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    with state_partitions(frame.sparkSession, partitions):
        return writer.trigger(**trigger).start(path)


def start_batches(writer, deliver: Callable[[DataFrame, int, str], None], trigger: dict) -> StreamingQuery:
    """Start a stream that hands each micro-batch to ``deliver(batch, epoch, run)``.

    ``run`` is the query id kept in the checkpoint: the same after a restart,
    another with a fresh checkpoint, where epochs begin at 0 again.
    """
    run: Future[str] = Future()
    query = writer.foreachBatch(lambda batch, epoch: deliver(batch, epoch, run.result())).trigger(**trigger).start()
    run.set_result(str(query.id))
    return query


def start_index_delivery(frame: DataFrame, index, index_name: str, checkpoint: str, trigger: dict, partitions) -> StreamingQuery:
    def deliver(batch: DataFrame, epoch: int, run: str) -> None:
        index.write(batch, index_name, epoch, run)

    writer = frame.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    with state_partitions(frame.sparkSession, partitions):
        return start_batches(writer, deliver, trigger)


AVAILABLE_NOW = {"availableNow": True}


def start_hourly_flows(lines, zones, path, checkpoint, params=DEFAULT, trigger=AVAILABLE_NOW, partitions=STATE_PARTITIONS) -> StreamingQuery:
    """Hourly borough flows to a Parquet folder, each hour emitted once."""
    return _file_sink(hourly_rows(hourly_stream(lines, zones, params)), path, checkpoint, trigger, partitions)


def start_running_totals(lines, zones, path, checkpoint, params=DEFAULT, trigger=AVAILABLE_NOW, partitions=STATE_PARTITIONS) -> StreamingQuery:
    """Running since-midnight totals per hourly row to a Parquet folder."""
    frame = running_totals_stream(hourly_stream(lines, zones, params))
    return _file_sink(frame, path, checkpoint, trigger, partitions)


def start_sliding_imbalance(lines, zones, path, checkpoint, params=DEFAULT, trigger=AVAILABLE_NOW, partitions=STATE_PARTITIONS) -> StreamingQuery:
    """Sliding-window imbalance (before any threshold) to a Parquet folder."""
    frame = sliding_stream(hourly_stream(lines, zones, params), params)
    return _file_sink(frame, path, checkpoint, trigger, partitions)


def start_late_drop_counts(lines, zones, path, checkpoint, params=DEFAULT, trigger=AVAILABLE_NOW, partitions=STATE_PARTITIONS) -> StreamingQuery:
    return _file_sink(late_drop_counts_stream(lines, zones, params), path, checkpoint, trigger, partitions)


def start_borough_state(lines, zones, index, checkpoint, params=DEFAULT, trigger=AVAILABLE_NOW, partitions=STATE_PARTITIONS) -> StreamingQuery:
    """Q1: running borough state documents into the state index."""
    docs = state_documents(running_totals_stream(hourly_stream(lines, zones, params)))
    return start_index_delivery(docs, index, STATE_INDEX, checkpoint, trigger, partitions)


def start_outflow_anomalies(lines, zones, index, checkpoint, params=DEFAULT, trigger=AVAILABLE_NOW, partitions=STATE_PARTITIONS) -> StreamingQuery:
    """Q2: outflow anomaly documents into the anomaly index."""
    alerts = outflow_anomalies(sliding_stream(hourly_stream(lines, zones, params), params), params.threshold)
    return start_index_delivery(anomaly_documents(alerts), index, ANOMALY_INDEX, checkpoint, trigger, partitions)


def start_dual_output(
    lines: DataFrame,
    zones: DataFrame,
    index,
    checkpoint_root: str,
    window_hours: int,
    threshold: int,
    params: FlowParams = DEFAULT,
    trigger=AVAILABLE_NOW,
    partitions=STATE_PARTITIONS,
) -> list[StreamingQuery]:
    """The streaming entry point: both document families from one cleansed feed.

    One cleansing definition feeds two queries, each with its own
    checkpoint (``state`` and ``anomaly`` under ``checkpoint_root``).  Each
    query keeps its own offsets and watermark, so they may disagree on a
    borderline late event.  D shapes the stored windows: changing it needs
    a fresh checkpoint.
    """
    params = params.with_(window_hours=window_hours, threshold=threshold)
    snapshot = zone_snapshot(zones)
    return [
        start_borough_state(lines, snapshot, index, f"{checkpoint_root}/state", params, trigger, partitions),
        start_outflow_anomalies(lines, snapshot, index, f"{checkpoint_root}/anomaly", params, trigger, partitions),
    ]


def start_console_tap(frame: DataFrame, rows: int = 20, output_mode: str = "append", trigger=None) -> StreamingQuery:
    """Print a stream's micro-batches to the console, for debugging."""
    writer = frame.writeStream.format("console").outputMode(output_mode).option("numRows", rows)
    return (writer.trigger(**trigger) if trigger else writer).start()


def landing_rows(classified: DataFrame, identity=("record_offset",)) -> DataFrame:
    """What the event table and the quarantine keep of classified records.

    A batch is held while both are written, so tokens and accepted lines,
    which neither table has, are left out before.
    """
    line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    return classified.select(*identity, *EVENT_COLUMNS, "day", "borough", "is_marker", "reason", line)


def start_feed_landing(
    lines: DataFrame,
    zones: DataFrame,
    events_path: str,
    quarantine_path: str,
    checkpoint: str,
    params: FlowParams = DEFAULT,
    trigger=AVAILABLE_NOW,
    on_batch: Callable[[int], None] | None = None,
    identity=("record_offset",),
) -> StreamingQuery:
    """Land accepted events (partitioned by day) and quarantine rejects.

    ``identity`` names the columns both tables keep of a record, such as
    TOPIC_IDENTITY where ``lines`` come from several topics or partitions.

    One classification per micro-batch feeds both tables.  Each batch is
    written under its run and epoch, overwriting on replay, so a restart
    neither loses nor repeats records.  A fresh checkpoint is a new run: it
    keeps what earlier runs landed, and lands a feed it reads again once more.
    No watermark: nothing is dropped as late.
    """
    classified = classify_feed(lines, zones, params)

    def land(batch: DataFrame, epoch: int, run: str) -> None:
        batch.persist()
        try:
            landed_events(batch, identity).write.mode("overwrite").partitionBy("day").parquet(f"{events_path}/run={run}/epoch={epoch}")
            rejects = batch.where(F.col("reason").isNotNull()).select(*identity, "reason", "line")
            rejects.write.mode("overwrite").parquet(f"{quarantine_path}/run={run}/epoch={epoch}")
        finally:
            batch.unpersist()
        if on_batch:
            on_batch(epoch)

    writer = landing_rows(classified, identity).writeStream.option("checkpointLocation", checkpoint)
    return start_batches(writer, land, trigger)

