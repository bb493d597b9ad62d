"""A table of trips that grows with the live feed.

A trip's two ends may be published far apart and in any order.  Keyed state,
kept on disk and never expired, holds the first departure and the first arrival
of each trip, so a lone end waits for its partner however long and repeated
lines change nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.cleanse import accepted, classify_feed
from tripflow.params import ARRIVAL, DEFAULT, DEPARTURE, FlowParams
from tripflow.streaming.jobs import AVAILABLE_NOW, start_batches

_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession):
    """Start a query whose state is kept by RocksDB; the session setting is restored afterwards."""
    before = spark.conf.get(_STORE, None)
    spark.conf.set(_STORE, _ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(_STORE, before) if before else spark.conf.unset(_STORE)


def trip_ends(events: DataFrame) -> DataFrame:
    """(trip_id, departure, arrival): the first of each in publish order, null where there is none yet."""
    end = F.struct("published_at", "record_offset", "ts", "location_id", "borough", "passenger_count", "trip_distance", "amount")
    first = lambda code: F.min(F.when(F.col("start_stop") == code, end))
    ends = events.where(F.col("start_stop").isin(DEPARTURE, ARRIVAL))
    return ends.groupBy("trip_id").agg(first(DEPARTURE).alias("departure"), first(ARRIVAL).alias("arrival"))


def start_trip_table(
    lines: DataFrame,
    zones: DataFrame,
    folder: str,
    checkpoint: str,
    params: FlowParams = DEFAULT,
    trigger=AVAILABLE_NOW,
    on_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Keep the ends of every trip in ``folder``; read them with ``trip_table``.

    Each micro-batch writes the trips it touched under its run and epoch, and
    overwrites them when it runs again after a failure.
    """
    ends = trip_ends(accepted(classify_feed(lines, zones, params)))

    def keep(batch: DataFrame, epoch: int, run: str) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/run={run}/epoch={epoch}")
        if on_batch:
            on_batch(epoch)

    writer = ends.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    with state_on_disk(lines.sparkSession):
        return start_batches(writer, keep, trigger)


def trip_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trip with at least one end, and which end it lacks.

    Passengers, distance and amount are those of the arrival, or of the
    departure while there is no arrival.  ``duration_ms`` is negative when the
    arrival is earlier than the departure.
    """
    # A later version of an end can only be an earlier record, so the minimum is the current one.
    trips = spark.read.parquet(folder).groupBy("trip_id").agg(F.min("departure").alias("departure"), F.min("arrival").alias("arrival"))
    status = F.when(F.col("arrival").isNull(), "no_arrival").when(F.col("departure").isNull(), "no_departure").otherwise("complete")
    last = F.coalesce("arrival", "departure")
    return trips.select(
        "trip_id",
        status.alias("status"),
        F.col("departure.ts").alias("departed_at"),
        F.col("arrival.ts").alias("arrived_at"),
        F.col("departure.location_id").alias("from_location_id"),
        F.col("departure.borough").alias("from_borough"),
        F.col("arrival.location_id").alias("to_location_id"),
        F.col("arrival.borough").alias("to_borough"),
        *[last[name].alias(name) for name in ("passenger_count", "trip_distance", "amount")],
        (F.unix_millis("arrival.ts") - F.unix_millis("departure.ts")).alias("duration_ms"),
    )
