"""Start the live borough state job where the archive ends.

Archive events before the handover and feed events from it on are counted
together, each once: the archive's state documents go into the index first, and
its totals since midnight are added to those that the feed reaches on that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.flows import daily_totals, hourly_flows, hourly_window_flows, running_totals
from tripflow.params import DEFAULT, MEASURES, STATE_INDEX, FlowParams
from tripflow.session import pinned
from tripflow.sinks.documents import state_documents
from tripflow.sinks.tables import read_if_present
from tripflow.streaming.jobs import AVAILABLE_NOW, STATE_PARTITIONS, counted_events, running_totals_stream, start_index_delivery


def seed_state(archive: DataFrame, handover: dt.datetime, index, folder: str) -> DataFrame:
    """Totals of the handover's day per borough, from archive events before the handover.

    The first call also writes the archive's state documents to the index and
    the totals to ``folder``.  Later calls, after a restart, only read them.  A
    call that was interrupted is repeated in full and overwrites its documents.
    """
    spark = archive.sparkSession
    seeded = read_if_present(spark, folder)
    if seeded is not None:
        return seeded
    # One row per borough and hour, small at any input size.
    hourly = pinned(hourly_flows(archive.where(F.col("ts") < F.lit(handover))))
    index.write(state_documents(running_totals(hourly)), STATE_INDEX, 0, "archive")
    today = daily_totals(hourly.where(F.col("day") == F.lit(handover.astimezone(dt.timezone.utc).date())))
    today.select("borough", "day", *MEASURES).coalesce(1).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def start_after_archive(
    lines: DataFrame,
    zones: DataFrame,
    archive: DataFrame,
    handover: dt.datetime,
    index,
    folder: str,
    params: FlowParams = DEFAULT,
    trigger=AVAILABLE_NOW,
    partitions=STATE_PARTITIONS,
) -> StreamingQuery:
    """Running borough state documents of archive and feed into the state index.

    ``archive`` has cleansed events with their borough; ``handover`` carries its
    time zone.  The seed and the checkpoint lie in ``folder``.  If the
    handover is inside an hour, the feed's document of that hour replaces the
    archive's and holds both.
    """
    seed = seed_state(archive, handover, index, f"{folder}/seed").select("borough", "day", *[F.col(m).alias(f"seed_{m}") for m in MEASURES])
    # Earlier events still move the watermark, as in a job without an archive.
    events = counted_events(lines, zones, params).where(F.col("ts") >= F.lit(handover))
    totals = running_totals_stream(hourly_window_flows(events)).join(F.broadcast(seed), ["borough", "day"], "left")
    summed = [(F.col(m) + F.coalesce(f"seed_{m}", F.lit(0))).alias(m) for m in MEASURES]
    docs = state_documents(totals.select("borough", "day", "hour", "hour_start", *summed))
    return start_index_delivery(docs, index, STATE_INDEX, f"{folder}/checkpoint", trigger, partitions)
