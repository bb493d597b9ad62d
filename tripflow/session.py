"""Session settings the jobs rely on, and shared scratch locations."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Days and hours of events are UTC days and hours; date and hour
    extraction in Spark follows the session zone, so every job entry point
    calls this first.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  On a cluster it must be a shared file system,
    so a missing setting is an error there; a local-mode session (one
    machine) without one gets a fresh folder of its own.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        # Executors of local-cluster[...] may not share a folder.
        if not root and (context.master == "local" or context.master.startswith("local[")):
            root = tempfile.mkdtemp(prefix="run-")
        if not root:
            raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared folder")
        context.setCheckpointDir(root)
        root = context.getCheckpointDir()
    return root.rstrip("/")


def pinned(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Spark deletes the copy once nothing refers to it when the session sets
    ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
