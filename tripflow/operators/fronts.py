"""A watermark over a topic whose partitions run at different speeds.

Each partition has a front, the greatest event time it has delivered.  The
watermark follows the slowest partition, so no event counts as late only
because another partition ran ahead; a partition that has delivered nothing for
a while is idle and holds nothing back.

The watermark moves with every event, in publish order, however the events are
spread over tasks and micro-batches: fronts are scanned inside sorted blocks,
and one row per block carries them from block to block.  What one batch hands
to the next is a row per partition.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.ordered import BEFORE, BLOCK, POSITION, sorted_blocks
from tripflow.session import pinned

ORDER = ("published_at", "topic_partition", "record_offset")
IDLE_MS = 3_600_000
HOUR_MICROS = 3_600_000_000


@dataclass(frozen=True)
class Fronts:
    """Where a topic's partitions stand, in microseconds since 1970.

    ``partitions`` maps a partition to its front and the publish time of its
    latest event; ``watermark`` is the greatest reached so far.
    """

    partitions: dict[int, tuple[int, int]] = field(default_factory=dict)
    watermark: int | None = None


def _latest(column: Column, window, carried: Column) -> Column:
    """The maximum so far; coalesce and greatest skip what is missing."""
    return F.greatest(F.max(column).over(window), carried)


def follow_fronts(events: DataFrame, fronts: Fronts = Fronts(), delay_ms: int = 6000, idle_ms: int = IDLE_MS, blocks: int | None = None) -> tuple[DataFrame, Fronts]:
    """Events with their ``watermark`` and whether they are ``late``, and the fronts after them.

    ``events`` have topic_partition, record_offset, published_at and ts, and
    come after all those that led to ``fronts``.  An event's watermark is the
    greatest one reached before it (null for the very first); it is late when
    its UTC hour had ended by then.
    """
    placed = sorted_blocks(events, ORDER, blocks)
    ts, published = F.unix_micros("ts"), F.unix_micros("published_at")
    # One row per partition reaches the driver.
    tops = {r.topic_partition: (r.front, r.last) for r in placed.groupBy("topic_partition").agg(F.max(ts).alias("front"), F.max(published).alias("last")).collect()}
    known = sorted(fronts.partitions.keys() | tops.keys())
    if not tops:
        return events.withColumn("watermark", F.lit(None).cast("timestamp")).withColumn("late", F.lit(False)), fronts

    of = lambda partition, value: F.when(F.col("topic_partition") == partition, value)
    scans = {f"_{name}{i}": (of(p, value), fronts.partitions.get(p, (None, None))[at]) for i, p in enumerate(known) for at, (name, value) in enumerate((("front", ts), ("last", published)))}
    # One row per block, safe to broadcast.
    per_block = placed.groupBy(BLOCK).agg(*[F.max(value).alias(name) for name, (value, _) in scans.items()])
    earlier = Window.orderBy(BLOCK).rowsBetween(*BEFORE)
    carried = per_block.select(BLOCK, *[_latest(F.col(name), earlier, F.lit(start).cast("bigint")).alias(f"{name}_before") for name, (_, start) in scans.items()])

    inside = Window.partitionBy(BLOCK).orderBy(POSITION)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = placed.join(F.broadcast(carried), BLOCK).select(*placed.columns, *[_latest(value, so_far, F.col(f"{name}_before")).alias(name) for name, (value, _) in scans.items()])
    awake = [F.when(published - F.col(f"_last{i}") <= idle_ms * 1000, F.col(f"_front{i}")) for i in range(len(known))]
    marked = scanned.select(*placed.columns, (F.array_min(F.array(*awake)) - delay_ms * 1000).alias("_mark"))
    marked = pinned(marked.withColumn("_seen", F.max("_mark").over(inside.rowsBetween(*BEFORE))))

    highest = marked.groupBy(BLOCK).agg(F.max("_mark").alias("_highest"))
    reached = highest.select(BLOCK, _latest(F.col("_highest"), earlier, F.lit(fronts.watermark).cast("bigint")).alias("_reached"))
    watermark = F.greatest("_seen", "_reached")
    hour_end = F.unix_micros(F.date_trunc("hour", "ts")) + HOUR_MICROS
    judged = marked.join(F.broadcast(reached), BLOCK).select(*events.columns, F.timestamp_micros(watermark).alias("watermark"), F.coalesce(hour_end <= watermark, F.lit(False)).alias("late"))

    merged = {p: tuple(max(pair) for pair in zip(tops.get(p, fronts.partitions.get(p)), fronts.partitions.get(p, tops.get(p)))) for p in known}
    top = highest.agg(F.max("_highest")).first()[0]
    return judged, Fronts(merged, top if fronts.watermark is None else max(top, fronts.watermark))
