"""Batch jobs over shard partial flows (``flow_partials``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import flows, partials
from tripflow.sources.tables import read_table


def flow_partials(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flow_partials")


def merge_partials(spark: SparkSession, folder: str) -> DataFrame:
    return partials.merge_partials(flow_partials(spark, folder))


def partials_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return partials.partials_upsert(flow_partials(spark, folder))


def running_totals_from_partials(spark: SparkSession, folder: str) -> DataFrame:
    merged = partials_upsert(spark, folder)
    return flows.running_totals(merged.drop("shards"), order_col="hour")
