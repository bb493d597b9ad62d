"""Hourly borough flows, running daily totals and daily summaries.

A flow counts, per borough and clock hour, arriving and departing trip
ends and the passengers they carry.  Aggregation is partial before the
shuffle (map-side combine), so a dominant borough or location costs one
partial row per task and hour, not a hot reducer.  Running totals work on
the small hourly table, never on events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.params import ARRIVAL, DEPARTURE, MEASURES


def flow_measures(start_stop: Column, passengers: Column, nonzero_arrivals: bool = False) -> list[Column]:
    """The four measures as aggregate expressions.

    Arrivals are code 1 (or, with ``nonzero_arrivals``, every code but 0);
    departures are code 0.  Other codes add nothing but still form a group.
    """
    arriving = (start_stop != DEPARTURE) if nonzero_arrivals else (start_stop == ARRIVAL)
    departing = start_stop == DEPARTURE
    return [
        F.count_if(arriving).alias("arrivals_count"),
        F.count_if(departing).alias("departures_count"),
        F.sum(F.when(arriving, passengers).otherwise(0)).cast("bigint").alias("arriving_people_count"),
        F.sum(F.when(departing, passengers).otherwise(0)).cast("bigint").alias("departing_people_count"),
    ]


def hourly_flows(events: DataFrame, nonzero_arrivals: bool = False, keys=("borough",)) -> DataFrame:
    """Flows per ``keys`` and UTC hour holding events (batch).

    Input: events with ``ts``, ``start_stop``, ``passenger_count`` and the
    key columns.  Output: keys, day, hour, hour_start and the four measures.
    """
    hour_start = F.date_trunc("hour", F.col("ts")).alias("hour_start")
    grouped = events.groupBy(*keys, hour_start).agg(
        *flow_measures(F.col("start_stop"), F.col("passenger_count"), nonzero_arrivals)
    )
    return grouped.select(
        *keys,
        F.to_date("hour_start").alias("day"),
        F.hour("hour_start").alias("hour"),
        "hour_start",
        *MEASURES,
    )


def hourly_window_flows(events: DataFrame, nonzero_arrivals: bool = False) -> DataFrame:
    """Flows per borough, UTC day and one-hour tumbling ``window``.

    The streaming form: the ``window`` struct carries the event-time
    watermark into chained aggregations.  Also valid on batch input.
    """
    return events.groupBy("borough", F.to_date("ts").alias("day"), F.window("ts", "1 hour")).agg(
        *flow_measures(F.col("start_stop"), F.col("passenger_count"), nonzero_arrivals)
    )


def hourly_rows(window_flows: DataFrame) -> DataFrame:
    """Project windowed flows to the hourly-flow columns."""
    return window_flows.select(
        "borough",
        "day",
        F.hour("window.start").alias("hour"),
        F.col("window.start").alias("hour_start"),
        *MEASURES,
    )


def running_totals(hourly: DataFrame, order_col: str = "hour_start") -> DataFrame:
    """Since-midnight running sums of the four measures, one row per hourly row.

    The frame is the borough-day's rows up to and including this one; the
    day in the partition key resets totals at midnight.  Empty hours are
    not filled.
    """
    frame = (
        Window.partitionBy("borough", "day")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    keep = [c for c in hourly.columns if c not in MEASURES]
    return hourly.select(*keep, *[F.sum(m).over(frame).cast("bigint").alias(m) for m in MEASURES])


def daily_totals(hourly: DataFrame) -> DataFrame:
    """Per borough and day: the four measures summed and the hourly row count."""
    return hourly.groupBy("borough", "day").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in MEASURES],
        F.count(F.lit(1)).alias("hours"),
    )


def merge_flows(*partials: DataFrame, keys=("borough", "day", "hour")) -> DataFrame:
    """Merge partial flows by adding measures per key (order-independent)."""
    stacked = partials[0]
    for more in partials[1:]:
        stacked = stacked.unionByName(more)
    return stacked.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES])


def flow_additions(events: DataFrame) -> DataFrame:
    """What each publish day's events add to the hourly flows."""
    return hourly_flows(events.withColumn("publish_day", F.to_date("published_at")), keys=("borough", "publish_day"))


def flow_versions(additions: DataFrame) -> DataFrame:
    """Every version of each hourly flow, with the days it holds from and up to.

    ``valid_to`` is the day the next version begins, null for the current one.
    A version appears for each day that adds events, even if no measure changes.
    """
    order = Window.partitionBy("borough", "hour_start").orderBy("publish_day")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return additions.select(
        "borough",
        "hour_start",
        F.col("publish_day").alias("valid_from"),
        F.lead("publish_day").over(order).alias("valid_to"),
        *[F.sum(m).over(so_far).cast("bigint").alias(m) for m in MEASURES],
    )
