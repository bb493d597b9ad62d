"""Index log replay, JSON source parsing, upserts and bulk delivery.

All documents and replies are made up for the test, including the
deliberately broken JSON sources.
"""

from __future__ import annotations

import datetime as dt

import pytest
from tripflow.sinks.documents import bulk_bodies
from tripflow.sinks.delivery import BulkIndexError, item_statuses, settle
from tripflow.sinks.index import FolderIndex

STATE = '{"borough":"North","day":"2018-11-01T01:00:00.000Z","arrivals_count":1,"departures_count":2,"arriving_people_count":3,"departing_people_count":5}'
INDENTED = '{\n "departures_count": "2",\n "borough": "North",\n "day": "2018-11-01T01:00:00.000Z",\n "arrivals_count": 7\n}'
CUT = '{"borough":"North","day":"2018-11-01T0'
ANOMALY = '{"start":"2018-11-01T00:00:00.000Z","stop":"2018-11-01T04:00:00.000Z","borough":"North","arriving_people_count":1,"departing_people_count":9000,"diff":8999}'


@pytest.fixture
def actions(spark):
    rows = [
        (1, "nyc-state", None, STATE),
        (2, "nyc-state", None, STATE),
        (3, "nyc-state", "state|North|2018-11-01T01:00:00.000Z", INDENTED),
        (4, "nyc-state", "state|North|2018-11-01T01:00:00.000Z", STATE),
        (5, "nyc-state", None, CUT),
        (6, "nyc-anomaly", None, ANOMALY),
        (7, "nyc-state", None, "[1, 2]"),
        (8, "nyc-state", None, '{"borough":"North","day":"2018-11-01T01:00:00.000Z"} trailing'),
        (9, "nyc-state", None, '{"borough":"East","arrivals_count":{"x":1},"departures_count":1.5}'),
    ]
    return spark.createDataFrame(rows, "action_seq bigint, index_name string, doc_id string, source string")


def test_bulk_bodies(spark):
    docs = spark.createDataFrame([("state|N|T", '{"a":1}')], "doc_id string, document string")
    body = bulk_bodies(docs, "nyc-state").first().body
    assert body == '{"index":{"_index":"nyc-state","_id":"state|N|T"}}\n{"a":1}\n'


def test_bulk_requests_are_batched_and_checked():
    sent = []

    def transport(body):
        sent.append(body)
        return {"errors": False, "items": [{"index": {"status": 201}}] * body.count("\n")}

    bodies = [(name, f"{name}\n") for name in "abc"]
    assert list(settle(bodies, transport, 2, 3, 0)) == [("a", 1, 201), ("b", 1, 201), ("c", 1, 201)]
    assert sent == ["a\nb\n", "c\n"]

    def invalid(body):
        return {"errors": True, "items": [{"index": {"error": {"type": "mapper_parsing_exception"}}}]}

    assert list(settle(bodies[:1], invalid, 1, 3, 0)) == [("a", 1, 400)]


def test_folder_index_keeps_the_last_write_of_each_document(spark, scratch):
    idx = FolderIndex(f"{scratch}/index")

    def write(rows, *where):
        idx.write(spark.createDataFrame(rows, "doc_id string, n bigint"), "nyc-state", *where)
        return {r.doc_id: r.n for r in idx.current(spark, "nyc-state").collect()}

    write([("a", 1), ("b", 1)], 0, "first")
    write([("a", 5)], 1, "first")
    assert write([("a", 2)], 1, "first") == {"a": 2, "b": 1}
    assert spark.read.parquet(idx.path("nyc-state")).count() == 3  # the replayed epoch replaced its rows
    assert write([("c", 1)], 0, "second") == {"a": 2, "b": 1, "c": 1}
    assert write([("a", 7)], 1_700_000_000_000) == {"a": 7, "b": 1, "c": 1}  # a backfill
    assert write([("a", 9)], 2, "first") == {"a": 9, "b": 1, "c": 1}


def test_http_transport_builds_bulk_requests(monkeypatch):
    from tripflow.sinks import index as index_sink

    sent = {}

    class Reply:
        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

        def read(self):
            return b'{"errors": false, "items": [{"index": {"status": 201}}]}'

    def fake_urlopen(request, timeout):
        sent["url"], sent["body"], sent["type"] = request.full_url, request.data, request.get_header("Content-type")
        return Reply()

    monkeypatch.setattr(index_sink.urllib.request, "urlopen", fake_urlopen)
    transport = index_sink.HttpTransport("http://search.example:9200/")
    assert list(settle([(1, '{"index":{}}\n{"a":1}\n')], transport, 1, 1, 0)) == [(1, 1, 201)]
    assert sent == {"url": "http://search.example:9200/_bulk", "body": b'{"index":{}}\n{"a":1}\n', "type": "application/x-ndjson"}


def test_bulk_replies_are_checked_item_by_item():
    assert item_statuses({"errors": False, "items": [{"index": {"status": 429}}, {"delete": {"status": 404}}]}, 2) == [429, 404]
    for reply in ({"items": [{"index": {"status": 201}}]}, {"error": "unavailable", "status": 503}):
        with pytest.raises(BulkIndexError):
            item_statuses(reply, 2)
