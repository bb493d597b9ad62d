"""The watermark over partitions against a walk over the events one by one."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tripflow.operators.flows import hourly_flows
from tripflow.operators.fronts import follow_fronts
from tripflow.params import MEASURES
from tripflow.plans import coaches, trips
from tripflow.sources.feed import TOPIC_SCHEMA, read_topic_files
from tripflow.sources.tables import read_table
from tripflow.streaming import late_events
from tripflow.streaming.jobs import zone_snapshot

HOUR = dt.timedelta(hours=1)


def walked(events) -> dict:
    """(partition, offset) -> (watermark, late), event by event."""
    fronts, latest, watermark, found = {}, {}, None, {}
    for e in sorted(events, key=lambda e: (e.published_at, e.topic_partition, e.record_offset)):
        hour_end = e.ts.replace(minute=0, second=0, microsecond=0) + HOUR
        found[e.topic_partition, e.record_offset] = (watermark, watermark is not None and hour_end <= watermark)
        fronts[e.topic_partition] = max(e.ts, fronts.get(e.topic_partition, e.ts))
        latest[e.topic_partition] = e.published_at
        mark = min(front for p, front in fronts.items() if e.published_at - latest[p] <= HOUR) - dt.timedelta(seconds=6)
        watermark = mark if watermark is None else max(mark, watermark)
    return found


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def events(spark, folder):
    return coaches.coach_events(spark, folder).select("topic_partition", "record_offset", "published_at", "ts", "borough", "start_stop", "passenger_count").checkpoint()


def test_watermark_in_blocks_and_batches(events):
    want = walked(events.collect())
    assert any(late for _, late in want.values())
    cut = dt.datetime(2018, 11, 20)
    first, fronts = follow_fronts(events.where(F.col("published_at") < cut), blocks=5)
    nothing, same = follow_fronts(events.where("false"), fronts)
    assert nothing.isEmpty() and same == fronts
    second, _ = follow_fronts(events.where(F.col("published_at") >= cut), fronts, blocks=3)
    got = {(r.topic_partition, r.record_offset): (r.watermark, r.late) for r in first.unionByName(second).collect()}
    assert got == want


def test_stream_keeps_every_event_once(spark, folder, events, scratch):
    lines = read_table(spark, folder, "coach_lines").select(
        F.lit("coaches").alias("topic"), F.col("topic_partition").alias("partition"), F.col("record_offset").alias("offset"),
        F.col("published_at").alias("timestamp"), F.col("line").cast("binary").alias("value"),
    )
    spark.createDataFrame([], TOPIC_SCHEMA).write.parquet(f"{scratch}/feed")
    zones = zone_snapshot(trips.zones(spark, folder))
    failures = []

    def fail_once(epoch: int) -> None:
        if epoch == 1 and not failures:
            failures.append(epoch)
            raise RuntimeError("stopped between write and commit")

    start = lambda: late_events.start_late_capture(read_topic_files(spark, f"{scratch}/feed"), zones, f"{scratch}/out", f"{scratch}/ckpt", on_batch=fail_once)
    days = [dt.datetime(2018, 1, 1), dt.datetime(2018, 11, 15), dt.datetime(2018, 12, 10), dt.datetime(2020, 1, 1)]
    for begin, end in zip(days, days[1:]):
        lines.where((F.col("timestamp") >= begin) & (F.col("timestamp") < end)).write.mode("append").parquet(f"{scratch}/feed")
        try:
            start().awaitTermination()
        except StreamingQueryException:
            start().awaitTermination()
    assert failures == [1]

    late = {(r.topic_partition, r.record_offset): r.watermark for r in late_events.captured_late(spark, f"{scratch}/out").collect()}
    assert late == {key: watermark for key, (watermark, is_late) in walked(events.collect()).items() if is_late}
    flows = late_events.captured_flows(spark, f"{scratch}/out").unionByName(hourly_flows(late_events.captured_late(spark, f"{scratch}/out")))
    total = lambda rows: {(r.borough, r.hour_start): r[2:] for r in rows.groupBy("borough", "hour_start").agg(*[F.sum(m).alias(m) for m in MEASURES]).collect()}
    assert total(flows) == total(hourly_flows(events))
