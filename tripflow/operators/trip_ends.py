"""Trips put together from their departure and arrival events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.params import ARRIVAL, DEPARTURE


def paired_trips(events: DataFrame) -> DataFrame:
    """(trip_id, departure, arrival) of every trip that has both ends in order.

    Of several departures (or arrivals) the earliest holds, then the one with
    the least location and passenger count, so repeated events change nothing.
    The minimum is taken before the shuffle, so a trip id on very many events
    costs one row per task.
    """
    end = F.struct("ts", "location_id", "passenger_count", "borough")
    trips = events.groupBy("trip_id").agg(
        F.min(F.when(F.col("start_stop") == DEPARTURE, end)).alias("departure"),
        F.min(F.when(F.col("start_stop") == ARRIVAL, end)).alias("arrival"),
    )
    return trips.where(F.col("departure.ts") <= F.col("arrival.ts"))


def borough_pairs(trips: DataFrame) -> DataFrame:
    """Trips, people and mean minutes per departure day and pair of boroughs."""
    micros = F.unix_micros("arrival.ts") - F.unix_micros("departure.ts")
    return trips.groupBy(
        F.to_date("departure.ts").alias("day"),
        F.col("departure.borough").alias("from_borough"),
        F.col("arrival.borough").alias("to_borough"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("departure.passenger_count").cast("bigint").alias("people"),
        (F.avg(micros) / 60_000_000).alias("mean_minutes"),
    )
