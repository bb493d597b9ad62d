"""The zone lookup: location id text -> borough, zone and service zone.

The lookup arrives as CSV lines (``line_no``, ``line``).  Lines are parsed
with CSV quoting, the header is dropped, and a location key listed on
several lines resolves to its last line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.text import csv_fields
from tripflow.operators.joins import bounded_broadcast

HEADER_FIRST_FIELD = "LocationID"
ZONE_COLUMNS = ("location_key", "borough", "zone", "service_zone")


def zone_scan(zone_lines: DataFrame) -> DataFrame:
    """Typed zone rows, one per data line; the header is left out.

    A data line without exactly four fields fails the job: the check is a
    filter predicate, so it runs whatever columns a caller keeps.
    """
    fields = zone_lines.select("line_no", csv_fields(F.col("line")).alias("f"))
    data = fields.where(F.get(F.col("f"), 0) != F.lit(HEADER_FIRST_FIELD))
    checked = data.where(
        F.when(
            F.size("f") != 4,
            F.raise_error(F.concat(F.lit("zone line without four fields: line "), F.col("line_no").cast("string"))),
        ).otherwise(F.lit(True))
    )
    return checked.select(
        F.col("line_no").cast("int").alias("line_no"),
        *[F.get(F.col("f"), i).alias(name) for i, name in enumerate(ZONE_COLUMNS)],
    )


def zone_last_wins(zone_rows: DataFrame) -> DataFrame:
    """One row per location key: the fields of its greatest line_no."""
    latest = F.max_by(F.struct(*ZONE_COLUMNS[1:]), F.col("line_no"))
    return (
        zone_rows.groupBy("location_key")
        .agg(latest.alias("z"))
        .select("location_key", "z.borough", "z.zone", "z.service_zone")
    )


def zone_conflicts(zone_rows: DataFrame) -> DataFrame:
    """Location keys listed on two or more lines, and the borough kept."""
    return (
        zone_rows.groupBy("location_key")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.count_distinct("borough").alias("boroughs"),
            F.max_by("borough", "line_no").alias("kept_borough"),
        )
        .where(F.col("lines") >= 2)
    )


def zones_from_lines(zone_lines: DataFrame) -> DataFrame:
    """The resolved zones, ready to join: scanned, last line wins."""
    return zone_last_wins(zone_scan(zone_lines))


def zone_dimension(zones: DataFrame, columns=("location_key", "borough")) -> DataFrame:
    """The join side of the zone lookup, broadcast after a size check."""
    return bounded_broadcast(zones.select(*columns))
