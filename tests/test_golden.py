"""Golden batch fixture: a tiny zone lookup and feed with every defect class.

All rows are made up for the test.  Parameters: days 2018-11-01 to
2018-12-31, D = 2 hours, L = 4 people.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tests.support import feed_lines, zone_lines
from tripflow.operators import cleanse, flows, windows
from tripflow.params import DEFAULT
from tripflow.sources.zones import zone_scan, zones_from_lines

ZONES = [
    "LocationID,Borough,Zone,service_zone",
    "1,North,Harbor,Inner",
    "2,North,Market,Inner",
    "3, South ,Airport,Outer",
    "4,North,Old,Outer",
    "4,South,New,Outer",
]

LINES = [
    "event_type,a,b,1,c,d,e,f,g",
    "1,0,2018-11-01T00:00:00.000Z,1,2,0.0,1,0.0,1",
    "2,0,2018-11-01T00:59:59.999Z,2,3,0.0,2,0.0,2",
    "1,1,2018-11-01T01:00:00.000Z,3,2,4.5,1,18.3,1",
    "2,1,2018-11-01T01:10:00.000Z,1,3,1.2,2,7.0,2",
    "3,2,2018-11-01T03:30:00.000Z,1,5,0.0,1,0.0,1",
    "4,0,2018-11-01T23:45:00.000Z,1,4,0.0,1,0.0,1",
    "5,0,2018-11-02T00:05:00.000Z,2,1,0.0,1,0.0,2",
    "4,1,2018-11-02T00:15:00.000Z,4,4,6.0,1,22.5,1,,",
    "6,0,2018-12-31T23:59:59.999Z,3,6,0.0,1,0.0,1",
    "7,0,2019-01-01T00:00:00.000Z,1,1,0.0,1,0.0,1",
    "8,0,2018-10-31T23:59:59.999Z,1,1,0.0,1,0.0,1",
    "9,0,2018-11-01T00:10:00.000Z,99,oops,0.0,1,0.0,1",
    "10,0,2018-11-01T00:10:00.000Z,01,1,0.0,1,0.0,1",
    "11,0,2018-11-01T00:10:00.000Z,1,1,0.0,1,0.0,",
    "12,0,2018-11-01T00:10:00.000Z,1,1,0.0,1,0.0,1,x",
]

PARAMS = DEFAULT.with_(window_hours=2, threshold=4)


def h(day: int, hour: int, month: int = 11, year: int = 2018) -> dt.datetime:
    return dt.datetime(year, month, day, hour)


HOURLY = {
    ("North", h(1, 0)): (0, 2, 0, 5),
    ("North", h(1, 1)): (1, 0, 3, 0),
    ("North", h(1, 3)): (0, 0, 0, 0),
    ("North", h(1, 23)): (0, 1, 0, 4),
    ("North", h(2, 0)): (0, 1, 0, 1),
    ("South", h(1, 1)): (1, 0, 2, 0),
    ("South", h(2, 0)): (1, 0, 4, 0),
    ("South", h(31, 23, 12)): (0, 1, 0, 6),
}

RUNNING = {
    ("North", h(1, 0)): (0, 2, 0, 5),
    ("North", h(1, 1)): (1, 2, 3, 5),
    ("North", h(1, 3)): (1, 2, 3, 5),
    ("North", h(1, 23)): (1, 3, 3, 9),
    ("North", h(2, 0)): (0, 1, 0, 1),
    ("South", h(1, 1)): (1, 0, 2, 0),
    ("South", h(2, 0)): (1, 0, 4, 0),
    ("South", h(31, 23, 12)): (0, 1, 0, 6),
}

SLIDING = {
    ("North", h(31, 23, 10)): (0, 5, 5),
    ("North", h(1, 0)): (3, 5, 2),
    ("North", h(1, 1)): (3, 0, -3),
    ("North", h(1, 2)): (0, 0, 0),
    ("North", h(1, 3)): (0, 0, 0),
    ("North", h(1, 22)): (0, 4, 4),
    ("North", h(1, 23)): (0, 5, 5),
    ("North", h(2, 0)): (0, 1, 1),
    ("South", h(1, 0)): (2, 0, -2),
    ("South", h(1, 1)): (2, 0, -2),
    ("South", h(1, 23)): (4, 0, -4),
    ("South", h(2, 0)): (4, 0, -4),
    ("South", h(31, 22, 12)): (0, 6, 6),
    ("South", h(31, 23, 12)): (0, 6, 6),
}


@pytest.fixture(scope="module")
def events(spark):
    zones = zones_from_lines(zone_lines(spark, ZONES))
    classified = cleanse.classify_feed(feed_lines(spark, LINES), zones, PARAMS)
    return classified


def measures(rows):
    return {
        (r.borough, r.hour_start): (r.arrivals_count, r.departures_count, r.arriving_people_count, r.departing_people_count)
        for r in rows
    }


def test_zone_scan_trims_and_keeps_repeats(spark):
    rows = zone_scan(zone_lines(spark, ZONES)).orderBy("line_no").collect()
    assert [r.location_key for r in rows] == ["1", "2", "3", "4", "4"]
    assert rows[2].borough == "South"


def test_zone_last_line_wins(spark):
    zones = {r.location_key: r.borough for r in zones_from_lines(zone_lines(spark, ZONES)).collect()}
    assert zones == {"1": "North", "2": "North", "3": "South", "4": "South"}


def test_cleansing_counts(events):
    reasons = {r.record_offset: r.reason for r in events.select("record_offset", "reason").collect()}
    assert reasons[0] == "header"
    assert {o for o, r in reasons.items() if r == "arity"} == {14, 15}
    assert {o for o, r in reasons.items() if r == "unknown_location"} == {12, 13}
    assert {o for o, r in reasons.items() if r == "out_of_range"} == {10, 11}
    assert sum(r is None for r in reasons.values()) == 9


def test_hourly_flows(events):
    assert measures(flows.hourly_flows(cleanse.accepted(events)).collect()) == HOURLY


def test_nonzero_rule_changes_only_other_codes(events):
    got = measures(flows.hourly_flows(cleanse.accepted(events), nonzero_arrivals=True).collect())
    want = dict(HOURLY)
    want[("North", h(1, 3))] = (1, 0, 5, 0)
    assert got == want


def test_running_totals(events):
    assert measures(flows.running_totals(flows.hourly_flows(cleanse.accepted(events))).collect()) == RUNNING


def test_running_totals_match_streaming_form(events):
    hourly = flows.hourly_window_flows(cleanse.accepted(events))
    from tripflow.streaming.jobs import running_totals_stream

    assert measures(running_totals_stream(hourly).collect()) == RUNNING


def test_sliding_windows_and_threshold(events):
    slid = windows.sliding_imbalance(flows.hourly_flows(cleanse.accepted(events)), PARAMS.window_hours)
    got = {
        (r.borough, r.start): (r.arriving_people_count, r.departing_people_count, r.diff) for r in slid.collect()
    }
    assert got == SLIDING
    assert all(r.stop - r.start == dt.timedelta(hours=2) for r in slid.collect())
    alerts = {(r.borough, r.start) for r in windows.outflow_anomalies(slid, PARAMS.threshold).collect()}
    assert alerts == {("North", h(31, 23, 10)), ("North", h(1, 23)), ("South", h(31, 22, 12)), ("South", h(31, 23, 12))}
    lower = {(r.borough, r.start) for r in windows.outflow_anomalies(slid, 3).collect()}
    assert ("North", h(1, 22)) in lower and ("South", h(1, 23)) not in lower


def test_state_document_text(events):
    from tripflow.sinks.documents import state_documents

    running = flows.running_totals(flows.hourly_flows(cleanse.accepted(events)))
    doc = {r.doc_id: r.document for r in state_documents(running).collect()}
    assert doc["state|North|2018-11-01T01:00:00.000Z"] == (
        '{"borough":"North","day":"2018-11-01T01:00:00.000Z","arrivals_count":1,"departures_count":2,'
        '"arriving_people_count":3,"departing_people_count":5}'
    )


def test_anomaly_episodes_merge_consecutive_windows(events):
    slid = windows.sliding_imbalance(flows.hourly_flows(cleanse.accepted(events)), PARAMS.window_hours)
    episodes = windows.anomaly_episodes(windows.outflow_anomalies(slid, PARAMS.threshold)).collect()
    got = {(r.borough, r.first_start): (r.last_stop, r.windows, r.peak_diff) for r in episodes}
    assert got == {
        ("North", h(31, 23, 10)): (h(1, 1), 1, 5),
        ("North", h(1, 23)): (h(2, 1), 1, 5),
        ("South", h(31, 22, 12)): (dt.datetime(2019, 1, 1, 1), 2, 6),
    }


def test_fail_mode_raises_on_malformed_known_location(spark):
    zones = zones_from_lines(zone_lines(spark, ZONES))
    strict = PARAMS.with_(on_error="fail")
    unknown_only = feed_lines(spark, [LINES[1], LINES[12]])
    assert cleanse.accepted(cleanse.classify_feed(unknown_only, zones, strict)).count() == 1
    bad = feed_lines(spark, [LINES[1], "1,0,2018-11-01T00:00:00.000Z,1,oops,0.0,1,0.0,1"])
    with pytest.raises(Exception, match="malformed feed record"):
        cleanse.classify_feed(bad, zones, strict).count()


def test_zone_line_without_four_fields_fails_the_load(spark):
    from tripflow.sources.zones import zone_scan

    with pytest.raises(Exception, match="zone line without four fields"):
        zone_scan(zone_lines(spark, [*ZONES, "5,East,Pier"])).count()
    rows = zone_scan(zone_lines(spark, [*ZONES, '5,"East","Pier","Outer"'])).where("location_key = '5'").collect()
    assert rows[0].borough == "East"
