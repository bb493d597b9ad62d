"""Hourly partial flows emitted by worker shards.

Partials are mergeable: adding them per borough, day and hour gives the
hourly flow.  A shard may re-deliver a partial with revised counts; under
upsert semantics only its latest delivery stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.params import MEASURES

LABELS = ("borough", "day", "hour")


def typed_labels(partials: DataFrame) -> DataFrame:
    """Labels typed: ``day`` as a date, ``hour`` as an integer 0-23."""
    return partials.withColumn("day", F.try_to_date(F.col("day"), "yyyy-MM-dd")).withColumn(
        "hour", F.col("hour").try_cast("int")
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Add every partial per label (re-deliveries included) and count them."""
    return (
        typed_labels(partials)
        .groupBy(*LABELS)
        .agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES], F.count(F.lit(1)).alias("partials"))
    )


def standing_partials(partials: DataFrame) -> DataFrame:
    """Per shard and label, the delivery with the latest computed_at
    (ties: greatest partial_id)."""
    typed = typed_labels(partials)
    latest = F.max_by(F.struct(*MEASURES), F.struct("computed_at", "partial_id"))
    return (
        typed.groupBy("shard", *LABELS)
        .agg(latest.alias("m"))
        .select("shard", *LABELS, *[F.col(f"m.{m}").alias(m) for m in MEASURES])
    )


def partials_upsert(partials: DataFrame) -> DataFrame:
    """Sum the standing partial of every shard per label; count the shards."""
    return (
        standing_partials(partials)
        .groupBy(*LABELS)
        .agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES], F.count(F.lit(1)).alias("shards"))
    )
