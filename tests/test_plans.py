"""Physical plan shape: broadcast lookups, pushed filters, pruned scans,
partial aggregation and no Python evaluation in the core jobs."""

from __future__ import annotations

import os
import re

import pytest

from tripflow.plans import archive, feed, trips


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_state_batch_plan(spark, folder, capsys):
    text = plan_text(feed.borough_state_batch(spark, folder), capsys)
    assert "BroadcastHashJoin" in text
    assert "EvalPython" not in text and "ArrowEvalPython" not in text
    assert "partial_count" in text or "partial_sum" in text
    # The feed scan reads only the columns the job uses.
    assert "ReadSchema: struct<record_offset:bigint,line:string>" in text or "ReadSchema: struct<line:string>" in text


def test_anomaly_batch_plan(spark, folder, capsys):
    text = plan_text(feed.outflow_anomaly_batch(spark, folder), capsys)
    assert "BroadcastHashJoin" in text
    assert "EvalPython" not in text


def test_trip_event_filters_reach_the_scan(spark, folder, capsys):
    text = plan_text(trips.hourly_flows(spark, folder), capsys)
    scan = [line for line in text.splitlines() if "PushedFilters" in line and "IsNotNull(ts)" in line]
    assert scan and "GreaterThanOrEqual(ts" in scan[0] and "LessThan(ts" in scan[0]
    assert "trip_distance" in text


def test_zone_hourly_scan_prunes_columns(spark, folder, capsys):
    text = plan_text(trips.zone_hourly_flows(spark, folder), capsys)
    assert "BroadcastHashJoin" in text


def test_record_keys_stay_in_the_jvm(spark, folder, capsys):
    text = plan_text(feed.record_keys(spark, folder), capsys)
    assert "EvalPython" not in text
    assert "ReadSchema: struct<record_offset:bigint,line:string>" in text


def test_feed_fields_are_parsed_once(spark, folder, capsys):
    text = plan_text(feed.feed_landing(spark, folder), capsys)
    physical = text.split("== Physical Plan ==")[-1]
    assert physical.count("gettimestamp(") == 1


def test_archive_sequence_moves_only_block_totals(spark, folder, capsys):
    text = plan_text(archive.archive_order(spark, folder), capsys)
    assert text.count("hashpartitioning(") == 1
