"""Table writers: idempotent appends and key upserts on Parquet folders."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def append_new(rows: DataFrame, path: str, keys, partition_by=()) -> int:
    """Append the rows whose ``keys`` are not in the table yet; returns rows added.

    Running the same load twice leaves one row per key.  When the table is
    partitioned, put the partition columns in ``keys`` so the lookup of
    existing keys only touches the partitions the new rows fall in.
    """
    spark = rows.sparkSession
    existing = read_if_present(spark, path)
    fresh = rows if existing is None else rows.join(existing.select(*keys), list(keys), "left_anti")
    fresh = fresh.checkpoint(eager=True)
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return fresh.count()


def upsert_by_key(rows: DataFrame, path: str, keys, partition_by: str) -> None:
    """Replace rows with the same ``keys``, keep every other row.

    Only the ``partition_by`` partitions that receive new rows are
    rewritten (dynamic partition overwrite).  The merged partitions are
    materialised with a reliable checkpoint first, because a table cannot
    be overwritten while it is being read.
    """
    spark = rows.sparkSession
    existing = read_if_present(spark, path)
    merged = rows
    if existing is not None:
        touched = rows.select(partition_by).distinct()
        kept = existing.join(touched, partition_by, "left_semi").join(rows.select(*keys), list(keys), "left_anti")
        merged = rows.unionByName(kept.select(*rows.columns))
    merged = merged.checkpoint(eager=True)
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        merged.write.mode("overwrite").partitionBy(partition_by).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
