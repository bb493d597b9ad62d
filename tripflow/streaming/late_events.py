"""Hourly flows of a topic's on-time events, with the late ones kept for repair.

Spark's own watermark drops late events without a trace.  This job counts the
on-time events and appends the late ones to a repair table, so together they
are all events, each once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from tripflow.operators.cleanse import EVENT_COLUMNS, accepted, classify_feed
from tripflow.operators.flows import hourly_flows, merge_flows
from tripflow.operators.fronts import IDLE_MS, Fronts, follow_fronts
from tripflow.params import DEFAULT, FlowParams
from tripflow.streaming.jobs import AVAILABLE_NOW, start_batches

FRONTS = "topic_partition int, front bigint, last bigint, watermark bigint"


def _stored_fronts(spark: SparkSession, path: str) -> Fronts:
    rows = spark.read.schema(FRONTS).parquet(path).collect()  # one per partition
    return Fronts({r.topic_partition: (r.front, r.last) for r in rows}, rows[0].watermark if rows else None)


def start_late_capture(
    lines: DataFrame,
    zones: DataFrame,
    folder: str,
    checkpoint: str,
    params: FlowParams = DEFAULT,
    idle_ms: int = IDLE_MS,
    trigger=AVAILABLE_NOW,
    on_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Late events into ``folder/late``, hourly flows of the others into ``folder/flows``.

    ``lines`` is one topic with its ``topic_partition``.  A micro-batch must
    hold records published after those of the batches before it; within a batch
    they may have any order.  Each batch writes under its run and epoch and
    leaves the partitions' fronts for the next one, so a batch that is run again
    after a failure overwrites its own output and starts from the same fronts.
    """
    classified = classify_feed(lines, zones, params)

    def capture(batch: DataFrame, epoch: int, run: str) -> None:
        spark = batch.sparkSession
        place = lambda table, number: f"{folder}/{table}/run={run}/epoch={number}"
        before = _stored_fronts(spark, place("fronts", epoch - 1)) if epoch else Fronts()
        events = accepted(batch).select("topic_partition", "record_offset", "published_at", "borough", *EVENT_COLUMNS, "day")
        judged, after = follow_fronts(events, before, params.watermark_delay_ms, idle_ms)
        judged.where("late").drop("late", "published_at").write.mode("overwrite").parquet(place("late", epoch))
        hourly_flows(judged.where(~F.col("late"))).write.mode("overwrite").parquet(place("flows", epoch))
        rows = [(partition, *front, after.watermark) for partition, front in after.partitions.items()]
        spark.createDataFrame(rows, FRONTS).coalesce(1).write.mode("overwrite").parquet(place("fronts", epoch))
        if on_batch:
            on_batch(epoch)

    return start_batches(classified.writeStream.option("checkpointLocation", checkpoint), capture, trigger)


def captured_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly flows of the on-time events, added up over the micro-batches."""
    return merge_flows(spark.read.parquet(f"{folder}/flows"), keys=("borough", "day", "hour", "hour_start"))


def captured_late(spark: SparkSession, folder: str) -> DataFrame:
    """The late events, each with the watermark that had passed its hour."""
    return spark.read.parquet(f"{folder}/late").select("topic_partition", "record_offset", "watermark", "borough", *EVENT_COLUMNS, "day")
