"""Delivery of documents until each is settled, and withdrawals."""

from __future__ import annotations

import json
import os

import pytest

from tripflow.plans import coaches, publish
from tripflow.sinks.delivery import deliver
from tripflow.sinks.index import BulkIndex, BulkIndexError, FolderIndex


class BusyService:
    """A made-up service: ids that end in 7 are invalid, and id n is refused n % 3 times."""

    def __init__(self):
        self.times: dict[str, int] = {}

    def __call__(self, body: str) -> dict:
        answers = []
        for line in body.split("\n"):
            action = json.loads(line) if line else {}
            for kind in {"index", "delete"} & set(action):
                name = action[kind]["_id"]
                self.times[name] = self.times.get(name, 0) + 1
                status = 400 if name.endswith("7") else 429 if self.times[name] <= int(name) % 3 else 404 if kind == "delete" else 201
                answers.append({kind: {"_id": name, "status": status}})
        return {"items": answers}


@pytest.fixture
def docs(spark):
    rows = [("a" if i % 2 else "b", str(i), json.dumps({"i": i}), "delete" if i == 12 else None) for i in range(40)]
    return spark.createDataFrame(rows, "index_name string, doc_id string, document string, action string").repartition(3)


@pytest.mark.parametrize("docs_per_request", [1, 7, 500])
def test_every_document_is_settled(docs, docs_per_request):
    rows = {int(r.doc_id): r for r in deliver(docs, BusyService(), docs_per_request, pause=0).collect()}
    assert len(rows) == 40 and rows[12].status == 404 and rows[12].action == "delete"
    for i, r in rows.items():
        assert r.index_name == ("a" if i % 2 else "b") and r.document == json.dumps({"i": i})
        assert (r.attempts, r.status) == ((1, 400) if i % 10 == 7 else (i % 3 + 1, 404 if i == 12 else 201))


def test_a_service_that_stays_busy_ends_the_attempts(docs):
    rows = deliver(docs, BusyService(), 10, most_attempts=2, pause=0).where("status = 429").collect()
    assert sorted(int(r.doc_id) for r in rows) == [i for i in range(40) if i % 3 == 2 and i % 10 != 7]


def test_documents_that_are_not_taken_are_quarantined(spark, docs, scratch):
    index = BulkIndex(BusyService(), 5, quarantine=f"{scratch}/refused", pause=0)
    index.write(docs, "nyc-state", 3, "run")
    refused = spark.read.parquet(f"{scratch}/refused/nyc-state/run=run/epoch=3").collect()
    assert sorted(r.doc_id for r in refused) == ["17", "27", "37", "7"]
    with pytest.raises(BulkIndexError):
        BulkIndex(BusyService(), 5, pause=0).write(docs, "nyc-state")


def test_withdrawn_documents_leave_the_folder_index(spark, scratch):
    index = FolderIndex(f"{scratch}/index")
    write = lambda rows: index.write(spark.createDataFrame(rows, "doc_id string, n int, action string"), "nyc-anomaly")
    current = lambda: {r.doc_id: r.n for r in index.current(spark, "nyc-anomaly").collect()}
    write([("a", 1, None), ("b", 2, "index")])
    write([("a", None, "delete"), ("never", None, "delete")])
    assert current() == {"b": 2} and index.current(spark, "nyc-anomaly").columns == ["doc_id", "n"]
    write([("a", 3, "index")])
    assert current() == {"a": 3, "b": 2}


def test_alert_repairs_mend_the_index(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    index = FolderIndex(f"{scratch}/index")
    repairs = coaches.late_repair_anomalies(spark, folder)
    # The index as a late-dropping job left it: false alerts, and nothing else that needs repair.
    false_alerts = repairs.where("action = 'delete'").drop("action")
    index.write(publish._with_anomaly_json(false_alerts), "nyc-anomaly")
    publish.publish_alert_repairs(spark, folder, index)
    right = {r.doc_id for r in coaches.search_documents(spark, folder).where("index_name = 'nyc-anomaly'").collect()}
    held = {r.doc_id for r in index.current(spark, "nyc-anomaly").collect()}
    assert false_alerts.count() > 0 and held == {r.doc_id for r in repairs.where("action = 'index'").collect()} and held <= right
