"""Streaming jobs over a small made-up feed, one segment per micro-batch.

Departures from one borough; passenger counts are powers of two, so a sum
shows which events were counted.  The watermark is the greatest event time
of earlier micro-batches minus 6 s; an event is dropped once its hour has
closed.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import write_segments, zone_lines
from tripflow.operators.cleanse import classify_feed
from tripflow.params import DEFAULT
from tripflow.plans import coaches, trips
from tripflow.sinks.index import FolderIndex
from tripflow.sources.feed import FEED_SCHEMA, TOPIC_SCHEMA, read_feed_segments, read_topic_files
from tripflow.sources.zones import zones_from_lines
from tripflow.streaming import jobs


def line(trip: int, ts: str, people: int) -> str:
    return f"{trip},0,2018-11-{ts},1,{people},1.0,1,5.0,1"


SEGMENTS = [
    [line(1, "01T10:10:00.000Z", 1), line(2, "01T10:50:00.000Z", 2)],
    [line(3, "01T11:00:05.000Z", 4)],
    [line(4, "01T11:00:05.500Z", 8)],
    [line(5, "01T10:05:00.000Z", 16)],
    [line(6, "01T11:00:06.000Z", 32)],
    [line(7, "01T10:20:00.000Z", 64)],
    [line(8, "01T10:30:00.000Z", 128)],
    [line(9, "02T00:10:00.000Z", 256)],
]

H10, H11, NEXT0 = dt.datetime(2018, 11, 1, 10), dt.datetime(2018, 11, 1, 11), dt.datetime(2018, 11, 2, 0)


@pytest.fixture
def zones(spark):
    return jobs.zone_snapshot(zones_from_lines(zone_lines(spark, ["LocationID,Borough,Zone,service_zone", "1,North,Harbor,Inner"])))


def departing(spark, path):
    rows = spark.read.parquet(path).collect()
    return {r.hour_start: r.departing_people_count for r in rows}


def run(spark, zones, scratch, start, pieces):
    """Publish the segments piece by piece, running the job to exhaustion each time."""
    shown = 0
    for n, cut in enumerate(pieces):
        last = n == len(pieces) - 1
        write_segments(f"{scratch}/feed", SEGMENTS[shown:cut], first_offset=100 * n, end_of_feed=last)
        shown = cut
        start(read_feed_segments(spark, f"{scratch}/feed")).awaitTermination()


def test_hourly_one_run(spark, zones, scratch):
    run(spark, zones, scratch, lambda lines: jobs.start_hourly_flows(lines, zones, f"{scratch}/out", f"{scratch}/ckpt"), [8])
    # The borderline row (64) arrives in the batch right after the one that
    # closed hour 10, which still filters with the older watermark.
    assert departing(spark, f"{scratch}/out") == {H10: 83, H11: 44, NEXT0: 256}


def test_hourly_restart_keeps_the_watermark(spark, zones, scratch):
    run(spark, zones, scratch, lambda lines: jobs.start_hourly_flows(lines, zones, f"{scratch}/out", f"{scratch}/ckpt"), [5, 8])
    assert departing(spark, f"{scratch}/out") == {H10: 19, H11: 44, NEXT0: 256}


def test_running_totals_one_run_and_restart(spark, zones, scratch):
    run(spark, zones, scratch, lambda lines: jobs.start_running_totals(lines, zones, f"{scratch}/a", f"{scratch}/ca"), [8])
    assert departing(spark, f"{scratch}/a") == {H10: 83, H11: 127, NEXT0: 256}


def test_running_totals_restart(spark, zones, scratch):
    run(spark, zones, scratch, lambda lines: jobs.start_running_totals(lines, zones, f"{scratch}/b", f"{scratch}/cb"), [7, 8])
    assert departing(spark, f"{scratch}/b") == {H10: 83, H11: 127, NEXT0: 256}


def test_state_documents_into_index(spark, zones, scratch):
    index = FolderIndex(f"{scratch}/index")
    run(spark, zones, scratch, lambda lines: jobs.start_borough_state(lines, zones, index, f"{scratch}/ckpt"), [3, 8])
    docs = {r.doc_id: r.departing_people_count for r in index.current(spark, "nyc-state").collect()}
    assert docs == {
        "state|North|2018-11-01T10:00:00.000Z": 83,
        "state|North|2018-11-01T11:00:00.000Z": 127,
        "state|North|2018-11-02T00:00:00.000Z": 256,
    }


def test_sliding_windows_from_hourly_rows(spark, zones, scratch):
    params = DEFAULT.with_(window_hours=2)
    run(
        spark,
        zones,
        scratch,
        lambda lines: jobs.start_sliding_imbalance(lines, zones, f"{scratch}/out", f"{scratch}/ckpt", params),
        [8],
    )
    got = {r.start: r.departing_people_count for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {
        dt.datetime(2018, 11, 1, 9): 83,
        H10: 127,
        H11: 44,
        dt.datetime(2018, 11, 1, 23): 256,
        NEXT0: 256,
    }


def test_late_drop_counts(spark, zones, scratch):
    run(spark, zones, scratch, lambda lines: jobs.start_late_drop_counts(lines, zones, f"{scratch}/out", f"{scratch}/ckpt"), [8])
    counted = {r.hour_start: r.counted_events for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert counted == {H10: 4, H11: 3, NEXT0: 1}


def test_feed_landing_survives_restart(spark, zones, scratch):
    def start(lines):
        return jobs.start_feed_landing(lines, zones, f"{scratch}/events", f"{scratch}/quarantine", f"{scratch}/ckpt")

    segments = [["event_type,x"] + SEGMENTS[0], SEGMENTS[1], ["bad line"]]
    write_segments(f"{scratch}/feed", segments[:2], end_of_feed=False)
    start(read_feed_segments(spark, f"{scratch}/feed")).awaitTermination()
    write_segments(f"{scratch}/feed", segments[2:], first_offset=50, end_of_feed=True)
    start(read_feed_segments(spark, f"{scratch}/feed")).awaitTermination()
    events = spark.read.parquet(f"{scratch}/events")
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert sorted(r.trip_id for r in events.collect()) == [1, 2, 3]
    assert sorted((r.reason, r.line) for r in quarantine.collect()) == [("arity", "bad line"), ("header", "event_type,x")]


def test_landing_holds_only_what_its_tables_keep(spark, zones):
    feed = spark.createDataFrame([(0, SEGMENTS[0][0]), (1, "bad line"), (2, None)], "record_offset bigint, line string")
    held = jobs.landing_rows(classify_feed(feed, zones))
    assert not {"tokens", "location_text"} & set(held.columns)
    assert {(r.record_offset, r.reason, r.line) for r in held.collect()} == {(0, None, None), (1, "arity", "bad line"), (2, "null", None)}


def test_fresh_checkpoint_keeps_what_has_landed(spark, zones, scratch):
    for i in (0, 1):
        write_segments(f"{scratch}/feed{i}", SEGMENTS[i : i + 1], first_offset=50 * i)
        lines = read_feed_segments(spark, f"{scratch}/feed{i}")
        jobs.start_feed_landing(lines, zones, f"{scratch}/events", f"{scratch}/quarantine", f"{scratch}/ckpt{i}").awaitTermination()
    assert sorted(r.trip_id for r in spark.read.parquet(f"{scratch}/events").collect()) == [1, 2, 3]


def test_batch_stopped_between_write_and_commit_is_not_repeated(spark, zones, scratch):
    class StopsOnce(FolderIndex):
        stopped = False

        def write(self, docs, *where):
            super().write(docs, *where)
            if not self.stopped and not docs.isEmpty():
                self.stopped = True
                raise RuntimeError("stopped after the write")

    index = StopsOnce(f"{scratch}/index")
    start = lambda lines: jobs.start_borough_state(lines, zones, index, f"{scratch}/ckpt")
    with pytest.raises(StreamingQueryException):
        run(spark, zones, scratch, start, [8])
    start(read_feed_segments(spark, f"{scratch}/feed")).awaitTermination()
    stored = [r.doc_id for r in spark.read.parquet(index.path("nyc-state")).collect()]
    assert len(stored) == len(set(stored)) == 3


def test_topics_with_equal_offsets_land_once(spark, zones, scratch):
    def publish(topic, partition, offset, text):
        # As a broker keeps it: the value is bytes.
        row = (topic, partition, offset, dt.datetime(2018, 11, 1), bytearray(text, "utf-8") if text is not None else None)
        spark.createDataFrame([row], TOPIC_SCHEMA).write.mode("append").parquet(f"{scratch}/{topic}")

    stops = iter([True])

    def stop_once(epoch):
        if next(stops, False):
            raise RuntimeError("stopped after the write")

    def start():
        lines = read_topic_files(spark, f"{scratch}/trips", f"{scratch}/coaches")
        return jobs.start_feed_landing(lines, zones, f"{scratch}/events", f"{scratch}/refused", f"{scratch}/ckpt", on_batch=stop_once, identity=jobs.TOPIC_IDENTITY)

    good = SEGMENTS[0][0]
    for place in (("trips", 0, 7), ("coaches", 0, 7), ("coaches", 1, 7)):
        publish(*place, good)
    with pytest.raises(StreamingQueryException):
        start().awaitTermination()
    publish("coaches", 0, 8, "bad line")
    publish("trips", 0, 8, None)
    publish("coaches", 1, 8, good)
    start().awaitTermination()
    landed = [(r.topic, r.topic_partition, r.record_offset) for r in spark.read.parquet(f"{scratch}/events").collect()]
    assert sorted(landed) == [("coaches", 0, 7), ("coaches", 1, 7), ("coaches", 1, 8), ("trips", 0, 7)]
    refused = {(r.topic, r.topic_partition, r.record_offset): (r.reason, r.line) for r in spark.read.parquet(f"{scratch}/refused").collect()}
    assert refused == {("coaches", 0, 8): ("arity", "bad line"), ("trips", 0, 8): ("null", None)}


def test_streamed_alerts_equal_the_batch(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    feed = spark.read.parquet(f"{folder}/coach_lines.parquet").select("record_offset", "published_at", "line")
    # All in one micro-batch, so that no event is late.
    feed.withColumn("end_of_feed", F.lit(False)).coalesce(1).write.parquet(f"{scratch}/feed")
    spark.createDataFrame([(None, None, None, True)], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    index = FolderIndex(f"{scratch}/index")
    jobs.start_dual_output(read_feed_segments(spark, f"{scratch}/feed"), trips.zones(spark, folder), index, f"{scratch}/ckpt", 4, 5000)
    for query in spark.streams.active:
        query.awaitTermination()
    expected = {(r.index_name, r.doc_id): r.document for r in coaches.search_documents(spark, folder).collect()}
    found = {(name, r.doc_id): r.document for name in ("nyc-state", "nyc-anomaly") for r in index.current(spark, name).collect()}
    assert found == expected and sum(name == "nyc-anomaly" for name, _ in found) > 10


def test_console_tap_prints_batches(spark, zones, scratch):
    write_segments(f"{scratch}/feed", SEGMENTS[:1])
    lines = read_feed_segments(spark, f"{scratch}/feed")
    query = jobs.start_console_tap(lines.select("record_offset", "line"), trigger={"availableNow": True})
    query.awaitTermination()
    progress = query.recentProgress
    assert "Console" in progress[0]["sink"]["description"]
    assert sum(p["numInputRows"] for p in progress) == 3
