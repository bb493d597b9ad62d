"""The command line runs jobs in the current Spark application."""

from __future__ import annotations

import os

from tripflow.__main__ import main
from tripflow.plans import feed, trips
from tripflow.sinks.index import FolderIndex


def test_query_command_writes_the_result(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    main(["query", "hourly_flows", "--folder", folder, "--out", f"{scratch}/hourly"])
    got = spark.read.parquet(f"{scratch}/hourly")
    want = trips.hourly_flows(spark, folder)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_state_batch_command_fills_the_index(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    main(["state-batch", "--folder", folder, "--index", f"{scratch}/index"])
    stored = FolderIndex(f"{scratch}/index").current(spark, "nyc-state")
    assert stored.count() == feed.borough_state_batch(spark, folder).count()
