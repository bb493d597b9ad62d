"""Write jobs: round trips through tables, the topic and a folder index."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tripflow.operators import cleanse, flows, quality
from tripflow.params import MEASURES
from tripflow.plans import archive, feed, partials, publish
from tripflow.sinks.index import FolderIndex
from tripflow.sinks.topic import SegmentTopic
from tripflow.sources.tables import read_table
from tripflow.sources.zones import zone_scan


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_land_feed_is_idempotent(spark, folder, scratch):
    events, quarantine = f"{scratch}/events", f"{scratch}/quarantine"
    first = publish.land_feed(spark, folder, events, quarantine)
    again = publish.land_feed(spark, folder, events, quarantine)
    assert first[0] > 0 and again == (0, 0)
    landed = spark.read.parquet(events).select(*feed.feed_landing(spark, folder).columns)
    assert same(landed, feed.feed_landing(spark, folder))
    assert same(spark.read.parquet(quarantine), feed.cleanse_rejects(spark, folder))
    assert len(glob.glob(f"{events}/day=*")) > 1


def test_flow_table_upsert_replaces_by_key(spark, folder, scratch):
    path = f"{scratch}/flows"
    publish.upsert_flow_table(spark, folder, path)
    publish.upsert_flow_table(spark, folder, path)
    want = partials.partials_upsert(spark, folder)
    assert same(spark.read.parquet(path).select(*want.columns), want)

    from tripflow.sinks.tables import upsert_by_key

    one = want.orderBy("borough", "day", "hour").limit(1).withColumn("arrivals_count", F.lit(-1).cast("bigint"))
    upsert_by_key(one, path, ["borough", "day", "hour"], partition_by="day")
    table = spark.read.parquet(path)
    assert table.count() == want.count()
    assert table.where(F.col("arrivals_count") == -1).count() == 1


def test_archive_replay_keeps_sequence_order(spark, folder, scratch):
    topic = SegmentTopic(f"{scratch}/topic", records_per_segment=100)
    path = publish.replay_archive(spark, folder, topic)
    files = sorted(glob.glob(f"{path}/part-*.parquet"))
    assert len(files) > 1
    seqs = [s for f in files for s in pq.read_table(f, columns=["seq"]).column("seq").to_pylist()]
    assert seqs == list(range(1, len(seqs) + 1))
    assert len(seqs) == archive.archive_lines(spark, folder).count()


def test_state_documents_round_trip_through_the_index(spark, folder, scratch):
    idx = FolderIndex(f"{scratch}/index")
    publish.publish_borough_state(spark, folder, idx, epoch=1)
    publish.publish_borough_state(spark, folder, idx, epoch=2)
    stored = idx.current(spark, "nyc-state")
    want = feed.borough_state_batch(spark, folder)
    assert same(stored.select(*want.columns), want)
    docs = {r.doc_id: r.document for r in stored.collect()}
    assert all(d.startswith('{"borough":') for d in docs.values())


def test_backfill_writes_both_indices(spark, folder, scratch):
    idx = FolderIndex(f"{scratch}/index")
    state, _ = publish.backfill_history(spark, folder, idx, epoch=1)
    assert same(idx.current(spark, "nyc-state").select(*state.columns), state)


def test_merged_state_index_keeps_existing_documents(spark, folder, scratch):
    idx = FolderIndex(f"{scratch}/index")
    merged = publish.merge_into_state_index(spark, folder, idx, epoch=1)
    stored = idx.current(spark, "nyc-state")
    assert stored.count() == merged.count()
    assert merged.where(F.col("origin") == "index").count() > 0


def test_flow_versions_load_day_by_day(spark, folder, scratch):
    published = feed.feed(spark, folder).select(F.to_date("published_at").alias("d"))
    days = sorted(r.d for r in published.where("d between '2018-11-01' and '2018-11-05'").distinct().collect())
    for day in [*days, days[1]]:
        publish.load_flow_day(spark, folder, day, f"{scratch}/flows")
    got = flows.flow_versions(spark.read.parquet(f"{scratch}/flows"))
    events = feed.accepted_events(spark, folder).where(F.to_date("published_at").isin(days))
    assert same(got, flows.flow_versions(flows.flow_additions(events)))
    current = got.where("valid_to is null").select("borough", "hour_start", *MEASURES)
    assert same(current, flows.hourly_flows(events).select(*current.columns))


def test_delay_trend_from_stored_days(spark, folder, scratch):
    days = [dt.date(2018, 11, d) for d in (3, 4, 5, 8)]
    for day in days:
        publish.load_delay_day(spark, folder, day, f"{scratch}/delays")
    events = quality.publish_delays(feed.accepted_events(spark, folder)).select("borough", F.to_date("published_at").alias("day"), "delay_ms").collect()
    rows = quality.delay_trend(spark.read.parquet(f"{scratch}/delays"), days=4).collect()
    assert {r.publish_day for r in rows} == set(days)
    for r in rows:
        begin = r.publish_day - dt.timedelta(days=3)
        delays = [e.delay_ms for e in events if e.borough == r.borough and e.day in days and begin <= e.day <= r.publish_day]
        assert len(delays) == r.events and r.delay_at_q in delays
        assert sum(d < r.delay_at_q for d in delays) <= (r.q + 0.002) * len(delays)
        assert sum(d <= r.delay_at_q for d in delays) >= (r.q - 0.002) * len(delays)


def test_zone_corrections_mend_the_index(spark, folder, scratch):
    idx = FolderIndex(f"{scratch}/index")
    first_line = F.row_number().over(Window.partitionBy("location_key").orderBy("line_no"))
    old = zone_scan(read_table(spark, folder, "zone_lines")).withColumn("n", first_line).where("n = 1")
    events = cleanse.accepted(cleanse.classify_feed(feed.feed(spark, folder), old))
    idx.write(feed.borough_state_from_events(events, with_document=True), "nyc-state", 1)
    publish.publish_zone_corrections(spark, folder, idx, epoch=2)
    want = feed.borough_state_batch(spark, folder)
    assert same(idx.current(spark, "nyc-state").select(*want.columns), want)
