"""The moment at which a sliding window's outflow first exceeds a threshold.

A window alerts at one message, so its events have to be followed in publish
order.  Only few of them are: each window is first stepped through by publish
minute, from sums that combine before the shuffle, and only the minutes in
which it could cross the threshold are followed event by event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.params import ARRIVAL, DEPARTURE
from tripflow.session import pinned

WINDOWS = "borough string, start timestamp, diff bigint, raised_at timestamp, raised_diff bigint"


def _hours(first: Column, last: Column) -> Column:
    return F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))


def follow_windows(events: DataFrame, windows: DataFrame, order, window_hours: int, threshold: int) -> DataFrame:
    """``windows`` after ``events``: borough, start, diff, raised_at and raised_diff.

    ``windows`` holds what earlier events led to and may be empty; ``order``
    begins with published_at and gives the events' order.  ``diff`` is
    departing minus arriving people so far.  ``raised_at`` is the publish time
    of the first event after which it exceeded ``threshold`` and
    ``raised_diff`` its value then; both stay null until that happens and never
    change afterwards, even if the diff falls again.
    """
    people = F.when(F.col("start_stop") == DEPARTURE, F.col("passenger_count")).when(F.col("start_stop") == ARRIVAL, -F.col("passenger_count"))
    moves = events.select("borough", F.date_trunc("hour", "ts").alias("hour_start"), F.date_trunc("minute", "published_at").alias("minute"), *order, F.coalesce(people, F.lit(0)).cast("bigint").alias("people"))
    panes = moves.groupBy("borough", "hour_start", "minute").agg(F.sum("people").alias("net"), F.sum(F.greatest("people", F.lit(0))).alias("rise"))
    reach = F.make_dt_interval(hours=F.lit(window_hours - 1))
    in_windows = panes.select("borough", F.explode(_hours(F.col("hour_start") - reach, F.col("hour_start"))).alias("start"), "minute", "net", "rise")
    steps = pinned(in_windows.groupBy("borough", "start", "minute").agg(F.sum("net").alias("net"), F.sum("rise").alias("rise")))

    along = Window.partitionBy("borough", "start").orderBy("minute")
    earlier = F.coalesce(F.sum("net").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    waiting = steps.join(windows, ["borough", "start"], "left").where("raised_at is null")
    walked = waiting.select("borough", "start", "minute", "rise", (F.coalesce("diff", F.lit(0)) + earlier).alias("before"))
    # Once a minute has ended above the threshold, later ones don't matter.
    highest = F.max("before").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    possible = walked.withColumn("highest", highest).where((F.col("highest") <= threshold) & (F.col("before") + F.col("rise") > threshold))

    places = possible.select("borough", "start", "minute", "before", F.explode(_hours(F.col("start"), F.col("start") + reach)).alias("hour_start"))
    inside = Window.partitionBy("borough", "start", "minute").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = moves.join(places, ["borough", "hour_start", "minute"]).withColumn("diff", F.col("before") + F.sum("people").over(inside))
    first = F.min(F.struct(*order, "diff")).alias("first")
    raised = running.where(F.col("diff") > threshold).groupBy("borough", "start").agg(first)

    added = steps.groupBy("borough", "start").agg(F.sum("net").alias("diff")).join(raised, ["borough", "start"], "left")
    added = added.select("borough", "start", "diff", F.col("first.published_at").alias("raised_at"), F.col("first.diff").alias("raised_diff"))
    return windows.unionByName(added).groupBy("borough", "start").agg(
        F.sum("diff").alias("diff"), F.max("raised_at").alias("raised_at"), F.max("raised_diff").alias("raised_diff")
    )
