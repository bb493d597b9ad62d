"""The trip archive: a folder of CSV files replayed into the trip topic.

Lines are addressed by (``file_path``, ``line_no``).  The feeder replays
files in name order (compared by code values, so ``slice-10`` precedes
``slice-2``) and lines in file order, optionally skipping the first N
lines of every file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.text import record_key
from tripflow.operators.joins import bounded_broadcast
from tripflow.operators.ordered import global_sequence
from tripflow.session import pinned


def read_archive_folder(spark: SparkSession, folder: str, skip: int = 0, recursive: bool = False) -> DataFrame:
    """Lines of the files in ``folder``: seq, file_path, line_no, line.

    Lines end with a newline, a carriage return or both, and lose that
    ending.  ``line_no`` counts from 1 in each file, ``seq`` over all files in
    name order.  The first ``skip`` lines of every file are left out and not
    counted in ``seq``.  ``recursive`` reads the folders below as well.

    Files of any size are read in splits, several tasks to a file.  A line's
    number follows from its place in the split and the lines of the splits
    before, so lines are neither sorted nor shuffled; the table of splits has
    one row for each.
    """
    files = spark.read.option("recursiveFileLookup", str(recursive).lower()).text(folder)
    # Ids rise along each split, since one task reads it from start to end.
    lines = files.select(
        F.col("_metadata.file_path").alias("uri"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"), F.monotonically_increasing_id().alias("id")
    )
    splits = lines.groupBy("uri", "block").agg(F.min("id").alias("first_id"), F.count("*").alias("lines"))
    splits = splits.withColumn("file_path", F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B"))))
    earlier = Window.unboundedPreceding, -1
    before = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(*earlier)), F.lit(0))
    splits = splits.withColumn("before", before("lines", Window.partitionBy("uri").orderBy("block")))
    skipped = F.least(F.greatest(F.lit(skip) - F.col("before"), F.lit(0)), F.col("lines"))
    splits = splits.withColumn("skipped", skipped).withColumn("kept", F.col("lines") - F.col("skipped"))
    splits = splits.withColumn("first_seq", before("kept", Window.orderBy("file_path", "block"))).drop("lines", "kept")
    place = F.col("id") - F.col("first_id") + 1
    numbered = lines.join(bounded_broadcast(pinned(splits)), ["uri", "block"]).where(place > F.col("skipped"))
    return numbered.select((F.col("first_seq") + place - F.col("skipped")).alias("seq"), "file_path", (F.col("before") + place).alias("line_no"), "line")


def skip_file_headers(lines: DataFrame, skip: int) -> DataFrame:
    """Lines after the first ``skip`` of their file; nothing else is filtered."""
    return lines.where(F.col("line_no") > skip).select("file_path", "line_no", "line")


def replay_order(lines: DataFrame, blocks: int | None = None) -> DataFrame:
    """Add ``seq``: 1-based position in replay order, without gaps."""
    return global_sequence(lines, ["file_path", "line_no"], "seq", blocks)


def keyed_records(lines: DataFrame, skip: int = 0, blocks: int | None = None) -> DataFrame:
    """The records the feeder publishes: seq, key (string hash), value (line)."""
    ordered = replay_order(skip_file_headers(lines, skip), blocks)
    return ordered.select("seq", record_key(F.col("line")).alias("key"), F.col("line").alias("value"))


def folder_records(spark: SparkSession, folder: str, skip: int = 0, recursive: bool = False) -> DataFrame:
    """The records the feeder publishes from a folder of files: seq, key, value."""
    lines = read_archive_folder(spark, folder, skip, recursive)
    return lines.select("seq", record_key(F.col("line")).alias("key"), F.col("line").alias("value"))
