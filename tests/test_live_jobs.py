"""The trip table, early alerts and the archive handover against walks over the events one by one."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import write_segments, zone_lines
from tripflow.operators.crossings import WINDOWS, follow_windows
from tripflow.plans import coaches, trips
from tripflow.sinks.index import FolderIndex
from tripflow.sources.feed import read_feed_segments
from tripflow.sources.zones import zones_from_lines
from tripflow.streaming import handover, jobs, trip_table

HOUR = dt.timedelta(hours=1)
ORDER = ("published_at", "topic_partition", "record_offset")


@pytest.fixture
def zones(spark):
    return jobs.zone_snapshot(zones_from_lines(zone_lines(spark, ["LocationID,Borough,Zone,service_zone", "1,North,Harbor,Inner", "2,South,Park,Outer"])))


@pytest.mark.parametrize("folder, hours, threshold", [("sf0.001", 4, 5000), ("sf0.001", 1, 60), ("odd", 4, 700)])
def test_windows_are_raised_at_the_first_message(spark, data_root, folder, hours, threshold):
    events = coaches.coach_events(spark, os.path.join(data_root, folder)).select(*ORDER, "borough", "ts", "start_stop", "passenger_count").checkpoint()
    diffs, raised = defaultdict(int), {}
    for e in sorted(events.collect(), key=lambda e: e[:3]):
        for back in range(hours):
            window = e.borough, e.ts.replace(minute=0, second=0, microsecond=0) - back * HOUR
            diffs[window] += {0: e.passenger_count, 1: -e.passenger_count}.get(e.start_stop, 0)
            if diffs[window] > threshold:
                raised.setdefault(window, (e.published_at, diffs[window]))
    assert raised

    windows = spark.createDataFrame([], WINDOWS)
    cuts = [dt.datetime(2018, 1, 1), dt.datetime(2018, 11, 12), dt.datetime(2018, 12, 3), dt.datetime(2020, 1, 1)]
    for begin, end in zip(cuts, cuts[1:]):
        part = events.where((F.col("published_at") >= F.lit(begin)) & (F.col("published_at") < F.lit(end)))
        windows = follow_windows(part, windows, ORDER, hours, threshold).checkpoint()
    rows = windows.collect()
    assert {(r.borough, r.start): r.diff for r in rows} == dict(diffs)
    assert {(r.borough, r.start): (r.raised_at, r.raised_diff) for r in rows if r.raised_at} == raised


def end(trip, code, ts, place, people=1):
    return f"{trip},{code},2018-11-{ts}:00.000Z,{place},{people},1.5,1,5.0,1"


def test_trip_table_waits_for_the_other_end(spark, zones, scratch):
    first = [end(1, 0, "01T10:00", 1), end(2, 1, "01T11:00", 2, 4), end(3, 0, "01T10:30", 1), end(4, 2, "01T10:30", 1), "junk", None]
    later = [end(1, 1, "20T10:30", 2, 3), end(1, 0, "01T09:00", 2), end(2, 0, "01T11:20", 1), end(3, 0, "01T10:30", 1)]
    found = []
    for n, segment in enumerate([first, later, first + later]):
        write_segments(f"{scratch}/feed", [segment], first_offset=100 * n, end_of_feed=False)
        trip_table.start_trip_table(read_feed_segments(spark, f"{scratch}/feed"), zones, f"{scratch}/trips", f"{scratch}/ckpt").awaitTermination()
        rows = trip_table.trip_table(spark, f"{scratch}/trips").collect()
        found.append({r.trip_id: (r.status, r.from_borough, r.to_borough, r.passenger_count, r.duration_ms) for r in rows})
        assert len(rows) == len(found[-1])
    assert found[0] == {1: ("no_arrival", "North", None, 1, None), 2: ("no_departure", None, "South", 4, None), 3: ("no_arrival", "North", None, 1, None)}
    days = 19 * 86_400_000
    assert found[1] == {1: ("complete", "North", "South", 3, days + 1_800_000), 2: ("complete", "North", "South", 4, -1_200_000), 3: found[0][3]}
    assert found[2] == found[1]  # lines published again change nothing


def test_feed_continues_the_archives_totals(spark, data_root, zones, scratch):
    at = lambda day, hour, minute=0: dt.datetime(2018, 11, day, hour, minute, tzinfo=dt.timezone.utc)
    # People are powers of two, so a sum tells which events it holds.
    old = [(at(1, 9), "North", 1), (at(2, 8), "North", 2), (at(2, 10, 10), "North", 4), (at(2, 10, 40), "North", 8), (at(2, 9), "South", 16)]
    archive = spark.createDataFrame([(ts, borough, 0, people) for ts, borough, people in old], "ts timestamp, borough string, start_stop int, passenger_count int")
    segments = [[end(1, 0, "02T10:10", 1, 32), end(2, 0, "02T10:30", 1, 64)], [end(3, 0, "02T12:00", 1, 128), end(4, 0, "03T00:10", 1, 256)]]
    index = FolderIndex(f"{scratch}/index")
    for n, segment in enumerate(segments):
        write_segments(f"{scratch}/feed", [segment], first_offset=100 * n, end_of_feed=n == 1)
        lines = read_feed_segments(spark, f"{scratch}/feed")
        # A second seed would count this event too.
        events = archive if n == 0 else archive.union(archive.limit(1))
        handover.start_after_archive(lines, zones, events, at(2, 10, 30), index, f"{scratch}/job").awaitTermination()
    found = {r.doc_id[6:-11]: r.departing_people_count for r in index.current(spark, "nyc-state").collect()}
    assert found == {
        "North|2018-11-01T09": 1, "North|2018-11-02T08": 2, "North|2018-11-02T10": 2 + 4 + 64, "North|2018-11-02T12": 2 + 4 + 64 + 128,
        "North|2018-11-03T00": 256, "South|2018-11-02T09": 16,
    }
