"""Sliding-window passenger imbalance and outflow anomalies.

Windows are ``[start, start + D hours)`` on every whole UTC hour, sliding by
one hour.  They are built from hourly rows, not events (pane
pre-aggregation): each hourly row lands in D windows, so the expansion is D
times the small hourly table rather than D times the event stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sliding_imbalance(hourly: DataFrame, window_hours: int, time_col: str = "hour_start", keys=("borough",)) -> DataFrame:
    """Arriving and departing people per ``keys`` and sliding window.

    ``time_col`` is ``hour_start`` for batch hourly rows, or the ``window``
    struct of streaming hourly rows (chained windows keep the watermark).
    """
    w = F.window(time_col, f"{window_hours} hours", "1 hour")
    grouped = hourly.groupBy(*keys, w.alias("w")).agg(
        F.sum("arriving_people_count").cast("bigint").alias("arriving_people_count"),
        F.sum("departing_people_count").cast("bigint").alias("departing_people_count"),
    )
    return grouped.select(
        *keys,
        F.col("w.start").alias("start"),
        F.col("w.end").alias("stop"),
        "arriving_people_count",
        "departing_people_count",
        (F.col("departing_people_count") - F.col("arriving_people_count")).alias("diff"),
    )


def sliding_stretches(hourly: DataFrame, window_hours: int | Column, measures, keys=("borough",)) -> DataFrame:
    """Sums of ``measures`` over sliding windows, one row per stretch of equal windows.

    An hourly row joins the sum at the first window that reaches it and leaves
    after the last, so the cost doesn't grow with the window's length.  The
    windows of a stretch start on each hour from ``start`` to before ``until``
    and all hold at least one hourly row.  ``window_hours`` may be a column.
    """
    hours = window_hours if isinstance(window_hours, Column) else F.lit(window_hours)
    change = lambda at, sign: F.struct(at.alias("start"), F.lit(sign).alias("sign"))
    joins = F.col("hour_start") - F.make_dt_interval(hours=hours - 1)
    leaves = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
    changes = hourly.select(*keys, *measures, F.inline(F.array(change(joins, 1), change(leaves, -1))))
    steps = changes.groupBy(*keys, "start").agg(F.sum("sign").alias("_rows"), *[F.sum(F.col(m) * F.col("sign")).alias(m) for m in measures])
    order = Window.partitionBy(*keys).orderBy("start")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [F.sum(m).over(so_far).cast("bigint").alias(m) for m in measures]
    return steps.select(*keys, "start", F.lead("start").over(order).alias("until"), F.sum("_rows").over(so_far).alias("_rows"), *sums).where("_rows > 0").drop("_rows")


def outflow_anomalies(windows: DataFrame, threshold: int) -> DataFrame:
    """Windows whose signed outflow ``diff`` is strictly greater than ``threshold``."""
    return windows.where(F.col("diff") > threshold)


def leading_zones(alerts: DataFrame, zone_windows: DataFrame, places: int = 3) -> DataFrame:
    """The ``places`` zones of each alert's borough with the greatest net outflow.

    ``zone_windows`` has the same windows per borough and ``location_key``.
    Only zones with more departing than arriving people count; ties go to the
    location key that comes first.
    """
    zones = zone_windows.where("diff > 0").select("borough", "start", "location_key", F.col("diff").alias("net_people"))
    driving = alerts.select("borough", "start", "stop", "diff").join(zones, ["borough", "start"])
    order = Window.partitionBy("borough", "start").orderBy(F.desc("net_people"), "location_key")
    placed = driving.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places)
    return placed.select("borough", "start", "stop", "place", "location_key", "net_people", "diff")


def anomaly_episodes(anomalies: DataFrame) -> DataFrame:
    """Merge each borough's alerting windows whose starts follow hour by hour.

    Gaps-and-islands over the (small) anomaly table: consecutive hourly
    starts share ``epoch_hour - row_number``.
    """
    order = Window.partitionBy("borough").orderBy("start")
    island = F.floor(F.unix_seconds("start") / 3600) - F.row_number().over(order)
    return (
        anomalies.withColumn("island", island)
        .groupBy("borough", "island")
        .agg(
            F.min("start").alias("first_start"),
            F.max("stop").alias("last_stop"),
            F.count(F.lit(1)).alias("windows"),
            F.max("diff").cast("bigint").alias("peak_diff"),
        )
        .drop("island")
    )


def value_quantiles(
    rows: DataFrame,
    key: str,
    value: str,
    probabilities=(0.5, 0.9, 0.99, 0.999),
    count_name: str = "n",
    value_name: str = "value_at_q",
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of ``value`` per ``key``, one row per key and q.

    ``percentile_approx`` keeps a mergeable sketch per key (partial
    aggregation), returns actual values, and has rank error 1/accuracy.
    """
    qs = F.array(*[F.lit(float(q)) for q in probabilities])
    agg = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(value, qs, accuracy).alias("_vals"),
    )
    zipped = agg.select(key, count_name, F.explode(F.arrays_zip(qs.alias("q"), F.col("_vals").alias("v"))).alias("z"))
    return zipped.select(
        key,
        F.col("z.q").alias("q"),
        count_name,
        F.col("z.v").cast("bigint").alias(value_name),
    )


def borough_day_summary(daily: DataFrame, windows: DataFrame, threshold: int) -> DataFrame:
    """Daily totals with the day's sliding windows (by start day) and alerts."""
    per_day = windows.groupBy("borough", F.to_date("start").alias("day")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if(F.col("diff") > threshold).alias("alert_windows"),
        F.max("diff").cast("bigint").alias("max_diff"),
    )
    joined = daily.join(per_day, ["borough", "day"], "left")
    return joined.select(
        "borough",
        "day",
        "arrivals_count",
        "departures_count",
        "arriving_people_count",
        "departing_people_count",
        F.coalesce("windows", F.lit(0)).cast("bigint").alias("windows"),
        F.coalesce("alert_windows", F.lit(0)).cast("bigint").alias("alert_windows"),
        F.col("max_diff"),
    )


def alert_backtest(classed: DataFrame, delays_s, window_hours, thresholds) -> DataFrame:
    """True, missed and false alerts under every combination of settings.

    ``classed`` has hourly rows with ``passed``, the number of ``delays_s``
    (ascending) under which their events are late, ``events`` and ``diff``.  A
    window is a true alert when all its events exceed the threshold, and a
    published one when those that aren't late do.
    """
    options = lambda name, values: F.explode(F.array(*[F.lit(v) for v in values])).alias(name)
    by_delay = classed.select("*", F.posexplode(F.array(*[F.lit(d).cast("bigint") for d in delays_s])).alias("place", "delay_s"))
    late = F.col("passed") > F.col("place")
    hourly = by_delay.groupBy("borough", "hour_start", "delay_s").agg(
        F.sum("diff").alias("all_people"), F.sum(F.when(~late, F.col("diff")).otherwise(0)).alias("seen_people")
    )
    late_events = by_delay.groupBy("delay_s").agg(F.sum(F.when(late, F.col("events")).otherwise(0)).alias("late_events"))
    stretches = sliding_stretches(hourly.select("*", options("window_hours", window_hours)), F.col("window_hours"), ("all_people", "seen_people"), ("borough", "delay_s", "window_hours"))
    judged = stretches.select("*", options("threshold", thresholds))
    true, published = F.col("all_people") > F.col("threshold"), F.col("seen_people") > F.col("threshold")
    starts = ((F.unix_seconds("until") - F.unix_seconds("start")) / 3600).cast("bigint")
    windows = lambda which: F.sum(F.when(which, starts).otherwise(0))
    setting = ["window_hours", "threshold", "delay_s"]
    counted = judged.groupBy(*setting).agg(windows(true).alias("true_alerts"), windows(true & ~published).alias("missed_alerts"), windows(~true & published).alias("false_alerts"))

    # Every setting has a row, also where the feed has no event.
    settings = classed.sparkSession.range(1).select(options("window_hours", window_hours))
    settings = settings.select("*", options("threshold", thresholds)).withColumn("threshold", F.col("threshold").cast("bigint"))
    settings = settings.select("*", options("delay_s", delays_s)).withColumn("delay_s", F.col("delay_s").cast("bigint"))
    counts = ["late_events", "true_alerts", "missed_alerts", "false_alerts"]
    return settings.join(late_events, "delay_s", "left").join(counted, setting, "left").select(*setting, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def episode_destinations(episodes: DataFrame, trips: DataFrame) -> DataFrame:
    """Trips and people of each outflow episode by borough and hour of arrival.

    ``trips`` has the ``departure`` and ``arrival`` of each trip.  Windows
    begin and end on whole hours, so an episode holds a trip exactly when it
    holds the hour of its departure: trips are counted by hours first and meet
    the episodes on equal hours.
    """
    hour = lambda end: F.date_trunc("hour", f"{end}.ts")
    moves = trips.groupBy(
        F.col("departure.borough").alias("borough"), hour("departure").alias("left_in"), F.col("arrival.borough").alias("to_borough"), hour("arrival").alias("arrival_hour")
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("departure.passenger_count").cast("bigint").alias("people"))
    hours = F.explode(F.expr("sequence(first_start, last_stop - INTERVAL 1 HOUR, INTERVAL 1 HOUR)"))
    joined = episodes.select("borough", "first_start", "last_stop", hours.alias("left_in")).join(moves, ["borough", "left_in"])
    keys = ["borough", "first_start", "last_stop", "to_borough", "arrival_hour"]
    return joined.groupBy(*keys).agg(F.sum("trips").cast("bigint").alias("trips"), F.sum("people").cast("bigint").alias("people"))
