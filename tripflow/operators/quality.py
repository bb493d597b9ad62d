"""Feed-quality and monitoring aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.ordered import max_before
from tripflow.params import DEFAULT, FlowParams


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Distinct non-null line texts held by two or more records."""
    return (
        lines.where(F.col("line").isNotNull())
        .groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
        )
        .where(F.col("copies") >= 2)
    )


def reject_summary(classified: DataFrame) -> DataFrame:
    """Rejected records per reason and UTC publish day."""
    rejected = classified.where(F.col("reason").isNotNull())
    return rejected.groupBy("reason", F.to_date("published_at").alias("publish_day")).agg(
        F.count(F.lit(1)).alias("records")
    )


def publish_delays(events: DataFrame) -> DataFrame:
    """Accepted events with ``delay_ms`` = published_at - ts in milliseconds."""
    return events.withColumn("delay_ms", F.unix_millis("published_at") - F.unix_millis("ts"))


def distinct_trips(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per borough and day: exact event count and estimated distinct trips.

    HyperLogLog++ sketches merge across tasks, so a dominant borough-day
    costs one sketch per task, not a shuffle of its trip ids.
    """
    return events.groupBy("borough", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("trip_id", rsd).alias("trips"),
    )


def marked_late(events: DataFrame, params: FlowParams = DEFAULT, order=("published_at", "record_offset")) -> DataFrame:
    """Events with ``hour_start``, ``late`` and ``over_ms``, how far the watermark passed their hour.

    An event's watermark is the greatest event time among events strictly
    earlier in publish order, minus the watermark delay; an event is late
    when its hour ends at or before it.
    """
    hour_start = F.date_trunc("hour", F.col("ts"))
    over_ms = F.unix_millis("seen_max") - params.watermark_delay_ms - F.unix_millis(hour_start) - 3_600_000
    ordered = max_before(events, list(order), "ts", "seen_max")
    marked = ordered.withColumn("hour_start", hour_start).withColumn("over_ms", over_ms).drop("seen_max")
    return marked.withColumn("late", F.coalesce(F.col("over_ms") >= 0, F.lit(False)))


def watermark_lateness(events: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """Per borough and UTC hour: events, those late against a watermark, and
    the greatest amount by which a late event's watermark passed its hour."""
    marked = marked_late(events.select("record_offset", "published_at", "ts", "borough"), params)
    return marked.groupBy("borough", "hour_start").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if("late").alias("late_events"),
        F.coalesce(F.max(F.when(F.col("late"), F.col("over_ms"))), F.lit(0)).cast("bigint").alias("max_delay_ms"),
    )


def late_alert_repair(true: DataFrame, published: DataFrame, threshold: int) -> DataFrame:
    """Alerting windows that late events changed, with the action that mends each.

    ``true`` has the sliding windows over all events, ``published`` those over
    the events a watermark let through; a window absent there counts as 0.
    ``action`` is index for an alert to send again and delete for a false one.
    """
    people = ("arriving_people_count", "departing_people_count")
    seen = published.select("borough", "start", *[F.col(p).alias(f"seen_{p}") for p in people])
    both = true.join(seen, ["borough", "start"], "left").fillna(0, [f"seen_{p}" for p in people])
    changed = (F.col(people[0]) != F.col(f"seen_{people[0]}")) | (F.col(people[1]) != F.col(f"seen_{people[1]}"))
    seen_diff = F.col(f"seen_{people[1]}") - F.col(f"seen_{people[0]}")
    kept = both.where(changed & ((F.col("diff") > threshold) | (seen_diff > threshold)))
    return kept.select(*true.columns, F.when(F.col("diff") > threshold, "index").otherwise("delete").alias("action"))


def late_repair(state_docs: DataFrame, lateness: DataFrame) -> DataFrame:
    """State documents from the earliest affected hour of each borough-day on.

    Later running totals of an affected day change too, so every document
    of that day at or after its first affected hour is re-sent.
    """
    first = (
        lateness.where(F.col("late_events") > 0)
        .groupBy("borough", F.to_date("hour_start").alias("d"))
        .agg(F.min("hour_start").alias("first_affected"))
    )
    docs = state_docs.withColumn("d", F.to_date("day"))
    joined = docs.join(first, ["borough", "d"])
    kept = joined.where(F.col("day") >= F.col("first_affected"))
    return kept.select(*state_docs.columns)


# Sketch size: ranks are off by less than 0.001 in practice, at some 70 KB a summary.
DELAY_SKETCH_K = 4000


def delay_summaries(events: DataFrame) -> DataFrame:
    """One row per borough and publish day: ``events`` and a mergeable sketch of their delays."""
    publish_day = F.to_date("published_at").alias("publish_day")
    return publish_delays(events).groupBy("borough", publish_day).agg(
        F.count(F.lit(1)).alias("events"), F.kll_sketch_agg_bigint("delay_ms", F.lit(DELAY_SKETCH_K)).alias("delays")
    )


def delay_trend(summaries: DataFrame, days: int = 7, probabilities=(0.5, 0.9, 0.99)) -> DataFrame:
    """Delay quantiles over the ``days`` days up to each day that has a summary.

    Each summary is handed to the days whose range holds it and merged there;
    events aren't read again.
    """
    ahead = F.posexplode(F.sequence(F.col("publish_day"), F.date_add("publish_day", days - 1))).alias("ahead", "day")
    merged = summaries.select("borough", "events", "delays", ahead).groupBy("borough", F.col("day").alias("publish_day")).agg(
        F.min("ahead").alias("ahead"), F.sum("events").cast("bigint").alias("events"), F.kll_merge_agg_bigint("delays", F.lit(DELAY_SKETCH_K)).alias("delays")
    )
    at = lambda q: F.struct(F.lit(float(q)).alias("q"), F.col("events"), F.kll_sketch_get_quantile_bigint("delays", F.lit(float(q))).alias("delay_at_q"))
    return merged.where("ahead = 0").select("borough", "publish_day", F.inline(F.array(*[at(q) for q in probabilities])))
