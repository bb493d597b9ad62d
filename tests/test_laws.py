"""Laws the jobs obey, checked on the smallest data folder and on
brute-force restatements for the queries without reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tripflow.operators import flows, partials, windows
from tripflow.params import MEASURES
from tripflow.plans import archive, feed, trips


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_last_running_row_equals_daily_totals(spark, folder):
    running = trips.running_totals(spark, folder)
    last = running.groupBy("borough", "day").agg(F.max_by(F.struct(*MEASURES), "hour_start").alias("m"))
    last = last.select("borough", "day", *[F.col(f"m.{m}").alias(m) for m in MEASURES])
    daily = trips.daily_borough_totals(spark, folder).drop("hours")
    assert last.exceptAll(daily).count() == 0 and daily.exceptAll(last).count() == 0


def test_sliding_sums_are_window_hours_times_hourly_sums(spark, folder):
    hourly = trips.hourly_flows(spark, folder).agg(F.sum("arriving_people_count"), F.sum("departing_people_count")).first()
    slid = trips.sliding_imbalance(spark, folder).agg(F.sum("arriving_people_count"), F.sum("departing_people_count")).first()
    assert slid[0] == 4 * hourly[0] and slid[1] == 4 * hourly[1]


@pytest.mark.parametrize("hours", [1, 4, 168])
def test_stretches_unfold_to_the_sliding_windows(spark, folder, hours):
    people = ("arriving_people_count", "departing_people_count")
    hourly = trips.hourly_flows(spark, folder)
    each = F.explode(F.expr("sequence(start, until - INTERVAL 1 HOUR, INTERVAL 1 HOUR)")).alias("start")
    got = windows.sliding_stretches(hourly, hours, people).select("borough", each, *people)
    want = windows.sliding_imbalance(hourly, hours).select(*got.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_merging_subsets_first_gives_the_same_rows(spark, folder):
    raw = spark.read.parquet(f"{folder}/flow_partials.parquet")
    whole = partials.merge_partials(raw).drop("partials")
    left, right = raw.where(F.col("partial_id") % 3 == 0), raw.where(F.col("partial_id") % 3 != 0)
    staged = flows.merge_flows(partials.merge_partials(left).drop("partials"), partials.merge_partials(right).drop("partials"))
    assert staged.exceptAll(whole).count() == 0 and whole.exceptAll(staged).count() == 0


def test_older_redelivery_changes_nothing(spark, folder):
    raw = spark.read.parquet(f"{folder}/flow_partials.parquet")
    first = raw.orderBy("partial_id").limit(1)
    stale = first.withColumn("partial_id", F.col("partial_id") + 10**9).withColumn(
        "computed_at", F.col("computed_at") - F.expr("INTERVAL 1 DAY")
    ).withColumn("arrivals_count", F.col("arrivals_count") + 1000)
    before = partials.partials_upsert(raw)
    after = partials.partials_upsert(raw.unionByName(stale))
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_archive_order_has_no_gaps(spark, folder):
    seq = archive.archive_order(spark, folder)
    n = spark.read.parquet(f"{folder}/archive_lines.parquet").count()
    stats = seq.agg(F.min("seq"), F.max("seq"), F.count_distinct("seq")).first()
    assert tuple(stats) == (1, n, n)
    names = [r.file_path for r in seq.where(F.col("line_no") == 1).orderBy("seq").collect()]
    assert names == sorted(names)


def test_every_record_is_accepted_or_rejected_once(spark, folder):
    total = spark.read.parquet(f"{folder}/trip_lines.parquet").count()
    accepted = feed.feed_landing(spark, folder).count()
    rejected = feed.cleanse_rejects(spark, folder).count()
    assert accepted + rejected == total


def test_reject_summary_balances_publish_days(spark, folder):
    lines = spark.read.parquet(f"{folder}/trip_lines.parquet")
    per_day = lines.groupBy(F.to_date("published_at").alias("d")).count()
    rejected = feed.reject_summary(spark, folder).groupBy(F.col("publish_day").alias("d")).agg(F.sum("records").alias("r"))
    landed = feed.accepted_events(spark, folder).groupBy(F.to_date("published_at").alias("d")).agg(F.count(F.lit(1)).alias("a"))
    joined = per_day.join(rejected, "d", "left").join(landed, "d", "left").fillna(0)
    assert joined.where(F.col("count") != F.col("r") + F.col("a")).count() == 0


def test_record_keys_match_the_string_hash(spark, folder):
    from tests.test_functions import java_hash

    keys = {r.record_offset: r.key for r in feed.record_keys(spark, folder).collect()}
    lines = {r.record_offset: r.line for r in spark.read.parquet(f"{folder}/trip_lines.parquet").collect()}
    assert keys == {o: str(java_hash(t)) for o, t in lines.items() if t is not None}


def test_archive_publish_follows_replay_order(spark, folder):
    from tests.test_functions import java_hash

    records = archive.archive_publish(spark, folder).orderBy("seq").collect()
    lines = spark.read.parquet(f"{folder}/archive_lines.parquet").orderBy("file_path", "line_no").collect()
    assert [r.value for r in records] == [r.line for r in lines]
    assert [r.key for r in records] == [str(java_hash(r.line)) for r in lines]
    assert [r.seq for r in records] == list(range(1, len(lines) + 1))


def test_quantiles_within_rank_error(spark, folder):
    windows = trips.sliding_imbalance(spark, folder).select("borough", "diff").collect()
    by_borough: dict[str, list[int]] = {}
    for r in windows:
        by_borough.setdefault(r.borough, []).append(r.diff)
    for r in trips.anomaly_threshold_quantiles(spark, folder).collect():
        values = by_borough[r.borough]
        n = len(values)
        assert r.windows == n
        below = sum(v < r.diff_at_q for v in values)
        at_or_below = sum(v <= r.diff_at_q for v in values)
        assert below <= (r.q + 0.01) * n and at_or_below >= (r.q - 0.01) * n


def test_distinct_trip_estimates_within_error(spark, folder):
    events = trips.valid_events(spark, folder)
    exact = {
        (r.borough, r.day): (r.e, r.t)
        for r in events.groupBy("borough", "day").agg(F.count(F.lit(1)).alias("e"), F.count_distinct("trip_id").alias("t")).collect()
    }
    for r in trips.approx_distinct_trips(spark, folder).collect():
        e, t = exact[(r.borough, r.day)]
        assert r.events == e
        assert abs(r.trips - t) <= max(0.05 * t, 2)


def test_arrival_delay_quantiles_within_rank_error(spark, folder):
    events = feed.accepted_events(spark, folder)
    delays: dict[str, list[int]] = {}
    for r in events.select("borough", (F.unix_millis("published_at") - F.unix_millis("ts")).alias("d")).collect():
        delays.setdefault(r.borough, []).append(r.d)
    for r in feed.arrival_delay_quantiles(spark, folder).collect():
        values = delays[r.borough]
        n = len(values)
        assert r.events == n
        assert sum(v < r.delay_at_q for v in values) <= (r.q + 0.01) * n
        assert sum(v <= r.delay_at_q for v in values) >= (r.q - 0.01) * n


def test_forecast_is_the_trailing_mean_of_the_same_hour(spark, folder):
    hourly = trips.hourly_flows(spark, folder).collect()
    history = {(r.borough, r.day, r.hour): r.departing_people_count for r in hourly}
    first_day = {}
    for r in hourly:
        first_day[r.borough] = min(first_day.get(r.borough, r.day), r.day)
    import datetime as dt

    for r in trips.hourly_outflow_forecast(spark, folder).limit(200).collect():
        days = min(7, (r.forecast_day - first_day[r.borough]).days)
        total = sum(history.get((r.borough, r.forecast_day - dt.timedelta(days=k), r.hour), 0) for k in range(1, 8))
        assert r.history_days == days
        assert abs(r.departing_people_forecast - total / days) < 1e-9


def test_forecast_accuracy_matches_a_direct_computation(spark, folder):
    rows = [r for r in trips.hourly_outflow_forecast(spark, folder).collect() if r.actual_departing is not None]
    by_borough: dict[str, list] = {}
    for r in rows:
        by_borough.setdefault(r.borough, []).append(r)
    got = {r.borough: r for r in trips.forecast_accuracy(spark, folder).collect()}
    assert set(got) == set(by_borough)
    for borough, items in by_borough.items():
        n = len(items)
        mae = sum(abs(r.departing_people_forecast - r.actual_departing) for r in items) / n
        bias = sum(r.departing_people_forecast - r.actual_departing for r in items) / n
        assert got[borough].hours == n
        assert abs(got[borough].departing_mae - mae) < 1e-9 and abs(got[borough].departing_bias - bias) < 1e-9


def test_reject_reasons_use_the_known_vocabulary(spark, folder):
    from tripflow.params import REJECT_REASONS

    seen = {r.reason for r in feed.cleanse_rejects(spark, folder).select("reason").distinct().collect()}
    assert seen <= set(REJECT_REASONS) and "header" in seen
