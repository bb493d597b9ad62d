"""Cleansing of the trip feed and of typed trip events.

The feed carries one CSV line per record.  A record is accepted when it
passes, in order: not null, not a header, exactly nine fields, a known
location, well-formed fields, and an event day inside the accepted range.
``classify_feed`` runs all checks in one pass (one broadcast join against
the zone lookup, no shuffle) and names the first failing check; every step
query is a filter or projection of that one plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.parse import strict_decimal, strict_int, wire_time
from tripflow.functions.text import feed_fields
from tripflow.params import DEFAULT, FlowParams
from tripflow.sources.zones import zone_dimension

EVENT_COLUMNS = (
    "trip_id",
    "start_stop",
    "ts",
    "location_id",
    "passenger_count",
    "trip_distance",
    "payment_type",
    "amount",
    "vendor_id",
)


def _day_start(day: dt.date) -> Column:
    return F.lit(dt.datetime(day.year, day.month, day.day)).cast("timestamp_ntz").cast("timestamp")


def in_day_range(ts: Column, params: FlowParams) -> Column:
    """``ts`` falls on a UTC day from first_day to last_day, both whole.

    Written as a timestamp range so it reaches the Parquet scan as a pushed
    filter.  Uses the session zone, which the jobs pin to UTC.
    """
    after_last = params.last_day + dt.timedelta(days=1)
    return (ts >= _day_start(params.first_day)) & (ts < _day_start(after_last))


def typed_fields(tokens: Column) -> list[Column]:
    """The nine wire fields parsed strictly, in wire order; null = malformed."""
    tok = [F.get(tokens, i) for i in range(9)]
    return [
        strict_int(tok[0], "bigint").alias("trip_id"),
        strict_int(tok[1]).alias("start_stop"),
        wire_time(tok[2]).alias("ts"),
        strict_int(tok[3]).alias("location_id"),
        strict_int(tok[4]).alias("passenger_count"),
        strict_decimal(tok[5]).alias("trip_distance"),
        strict_int(tok[6]).alias("payment_type"),
        strict_decimal(tok[7]).alias("amount"),
        strict_int(tok[8]).alias("vendor_id"),
    ]


def computed_once(df: DataFrame, keep, *columns: Column) -> DataFrame:
    """``keep`` plus ``columns``, evaluated once per row.

    The columns come out of a one-row generator, which Catalyst does not
    inline: a filter that follows reads them instead of copying their
    (costly) expressions into both the filter and the projection.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def header_filter(lines: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """Records whose line is present and does not start with the header prefix."""
    line = F.col("line")
    return lines.where(line.isNotNull() & ~line.startswith(params.header_prefix)).select(
        "record_offset", "line"
    )


def tokenise_arity(lines: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """Header-filtered records split into fields, keeping exactly nine."""
    tokens = computed_once(header_filter(lines, params), ["record_offset"], feed_fields(F.col("line")).alias("tokens"))
    return tokens.where(F.size("tokens") == 9)


def classify_feed(lines: DataFrame, zones: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """Every feed record with its typed fields, borough and rejection reason.

    Input columns: ``record_offset``, ``line`` and any others (kept).  An
    optional boolean ``end_of_feed`` marks control records that are neither
    events nor rejects.  Adds ``tokens``, the nine typed fields, ``day``,
    ``borough``, ``location_text`` and ``reason`` (null when accepted).
    """
    line = F.col("line")
    marker = F.coalesce(F.col("end_of_feed"), F.lit(False)) if "end_of_feed" in lines.columns else F.lit(False)
    dim = zone_dimension(zones).withColumnRenamed("location_key", "_zone_key")
    base = lines.withColumn("is_marker", marker).withColumn("tokens", feed_fields(line))
    base = base.withColumn("location_text", F.get(F.col("tokens"), 3))
    joined = base.join(dim, base["location_text"] == dim["_zone_key"], "left")
    # Parse once, so the rejection filter and the projection that follow
    # read the parsed columns instead of each re-parsing the tokens.
    typed = computed_once(joined, ["*"], *typed_fields(F.col("tokens")))
    parsed_ok = F.lit(True)
    for name in EVENT_COLUMNS:
        parsed_ok = parsed_ok & F.col(name).isNotNull()
    reason = (
        F.when(F.col("is_marker"), F.lit(None))
        .when(line.isNull(), F.lit("null"))
        .when(line.startswith(params.header_prefix), F.lit("header"))
        .when(F.size("tokens") != 9, F.lit("arity"))
        .when(F.col("_zone_key").isNull(), F.lit("unknown_location"))
        .when(~parsed_ok, F.lit("malformed"))
        .when(~in_day_range(F.col("ts"), params), F.lit("out_of_range"))
    )
    out = typed.withColumn("day", F.to_date("ts")).withColumn("reason", reason).drop("_zone_key")
    if params.on_error == "fail":
        # The reason is malformed only after the zone join matched, so a bad
        # record at an unknown location is still rejected quietly.
        failing = F.concat(F.lit("malformed feed record at offset "), F.col("record_offset").cast("string"))
        out = out.where(F.when(F.col("reason") == "malformed", F.raise_error(failing)).otherwise(F.lit(True)))
    return out


def accepted(classified: DataFrame) -> DataFrame:
    """Records that pass every check."""
    return classified.where(F.col("reason").isNull() & ~F.col("is_marker"))


def rejected(classified: DataFrame) -> DataFrame:
    """Records failing a check: record_offset, reason, line as published."""
    return classified.where(F.col("reason").isNotNull()).select("record_offset", "reason", "line")


def known_locations(classified: DataFrame) -> DataFrame:
    """Nine-field records whose location field is a zone key (exact text)."""
    passed = F.col("reason").isNull() | F.col("reason").isin("malformed", "out_of_range")
    return classified.where(passed & ~F.col("is_marker")).select("record_offset", "line")


def parse_events(classified: DataFrame) -> DataFrame:
    """Known-location records with well-formed fields, typed; no day filter."""
    passed = F.col("reason").isNull() | (F.col("reason") == "out_of_range")
    return classified.where(passed & ~F.col("is_marker")).select("record_offset", *EVENT_COLUMNS, "day")


def unknown_locations(lines: DataFrame, zones: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """Per location text of nine-field records that no zone key equals:
    the number of records and the first publish time."""
    base = lines.where(F.col("line").isNotNull() & ~F.col("line").startswith(params.header_prefix))
    base = computed_once(base, ["published_at"], feed_fields(F.col("line")).alias("tokens"))
    base = base.where(F.size("tokens") == 9)
    base = base.select("published_at", F.get(F.col("tokens"), 3).alias("location_text"))
    dim = zone_dimension(zones, ("location_key",))
    unknown = base.join(dim, base["location_text"] == dim["location_key"], "left_anti")
    return unknown.groupBy("location_text").agg(
        F.count(F.lit(1)).alias("lines"), F.min("published_at").alias("first_published")
    )


# --- typed trip events -------------------------------------------------------


def day_range(events: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """Typed events whose UTC day lies in the accepted range, plus ``day``."""
    kept = events.where(in_day_range(F.col("ts"), params))
    return kept.select(*EVENT_COLUMNS, F.to_date("ts").alias("day"))


def borough_enrich(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Typed events at a known location, with the zone's borough attached.

    The location id is matched as its decimal text; a null id never
    matches.  Many-to-one, so repeated events stay repeated.
    """
    dim = zone_dimension(zones)
    joined = events.join(dim, events["location_id"].cast("string") == dim["location_key"], "inner")
    return joined.select(*[events[c] for c in EVENT_COLUMNS], dim["borough"])


def valid_trip_events(
    events: DataFrame, zones: DataFrame, params: FlowParams = DEFAULT, with_zone: bool = False
) -> DataFrame:
    """Typed events with no null field, a known location and an accepted day.

    Returns the nine event columns plus ``day`` and ``borough`` (and
    ``zone`` when ``with_zone``).  Null checks and the day range are plain
    predicates on scan columns, so they are pushed into the Parquet scan.
    """
    complete = F.lit(True)
    for name in EVENT_COLUMNS:
        complete = complete & F.col(name).isNotNull()
    kept = events.where(complete & in_day_range(F.col("ts"), params))
    cols = ("location_key", "borough", "zone") if with_zone else ("location_key", "borough")
    dim = zone_dimension(zones, cols)
    joined = kept.join(dim, kept["location_id"].cast("string") == dim["location_key"], "inner")
    extra = [dim["zone"]] if with_zone else []
    return joined.select(*[kept[c] for c in EVENT_COLUMNS], F.to_date(kept["ts"]).alias("day"), dim["borough"], *extra)
