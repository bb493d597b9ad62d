"""Outflow alerts raised by the very message that pushes a window over the threshold.

The windowed job publishes an alert once its window has closed, hours later.
This one keeps the running difference of every window instead, so an alert can
go out with the micro-batch that causes it, and later tells whether it held.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.cleanse import accepted, classify_feed
from tripflow.operators.crossings import WINDOWS, follow_windows
from tripflow.params import DEFAULT, FlowParams
from tripflow.session import pinned
from tripflow.streaming.jobs import AVAILABLE_NOW, start_batches

# Topics published at the same instant follow each other by name.
ORDER = ("published_at", "topic", "topic_partition", "record_offset")


def start_early_alerts(
    lines: DataFrame,
    zones: DataFrame,
    folder: str,
    params: FlowParams = DEFAULT,
    trigger=AVAILABLE_NOW,
    on_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Alerts into ``folder/alerts``, a sub-folder for each micro-batch that may raise some.

    ``lines`` is one or more topics; a micro-batch must hold records published
    after those of the batches before it.  No event is late.  The job's
    checkpoint and the running state of all windows, one row per borough and
    hour, lie in ``folder`` too.  A batch that runs again after a failure starts
    from the state before it and overwrites its own output.
    """
    classified = classify_feed(lines, zones, params)

    def watch(batch: DataFrame, epoch: int, _run: str) -> None:
        spark = batch.sparkSession
        place = lambda table, number: f"{folder}/{table}/epoch={number}"
        before = spark.read.schema(WINDOWS).parquet(place("windows", epoch - 1)) if epoch else spark.createDataFrame([], WINDOWS)
        events = pinned(accepted(batch).select(*ORDER, "borough", "ts", "start_stop", "passenger_count"))
        after = pinned(follow_windows(events, before, ORDER, params.window_hours, params.threshold))
        known = before.where("raised_at is not null").select("borough", "start")
        fresh = after.where("raised_at is not null").join(known, ["borough", "start"], "left_anti")
        fresh.select("borough", "start", "raised_at", "raised_diff").write.mode("overwrite").parquet(place("alerts", epoch))
        after.coalesce(1).write.mode("overwrite").parquet(place("windows", epoch))
        if on_batch:
            on_batch(epoch)

    return start_batches(classified.writeStream.option("checkpointLocation", f"{folder}/checkpoint"), watch, trigger)


def raised_alerts(spark: SparkSession, folder: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Every alert raised so far, with its window's present difference and whether the alert holds."""
    stored = spark.read.parquet(f"{folder}/windows")
    latest = stored.agg(F.max("epoch")).first()[0]
    stop = F.col("start") + F.make_dt_interval(hours=F.lit(params.window_hours))
    return stored.where((F.col("epoch") == latest) & F.col("raised_at").isNotNull()).select(
        "borough", "start", stop.alias("stop"), "raised_at", "raised_diff", F.col("diff").alias("final_diff"), (F.col("diff") > params.threshold).alias("held")
    )
