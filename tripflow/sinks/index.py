"""Index writers: where state and anomaly documents are delivered.

Two writers share one interface, ``write(docs, index_name, epoch, run)``:

* ``FolderIndex`` keeps an index as Parquet under ``folder/<index>/``, one
  sub-folder per run and epoch (a stream's id and micro-batch number; a batch
  write is a run of its own).  A replayed epoch overwrites its own sub-folder
  and no other run's; the current view keeps the latest write of each doc_id.
* ``BulkIndex`` sends bulk requests to a search service through a
  transport callable, from the executors, until every document is settled.

Both key documents by doc_id, so a re-sent document overwrites.  Documents may
carry an action: ``delete`` withdraws the document from the index.
"""

from __future__ import annotations

import json
import time
import urllib.request
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sinks.delivery import BulkIndexError, deliver, failed


class FolderIndex:
    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def path(self, index_name: str) -> str:
        return f"{self.folder}/{index_name}"

    def write(self, docs: DataFrame, index_name: str, epoch: int = 0, run: str | None = None) -> None:
        deleted = F.coalesce(F.col("action") == "delete", F.lit(False)) if "action" in docs.columns else F.lit(False)
        stamped = docs.withColumn("deleted", deleted).drop("action").withColumn("written_at", F.lit(time.time_ns()))
        stamped.write.mode("overwrite").parquet(f"{self.path(index_name)}/run={run or uuid.uuid4()}/epoch={int(epoch)}")

    def current(self, spark: SparkSession, index_name: str) -> DataFrame:
        """The documents the index holds: per doc_id, the one written last, unless that withdrew it."""
        stored = spark.read.parquet(self.path(index_name))
        fields = [c for c in stored.columns if c not in ("doc_id", "written_at", "run", "epoch")]
        latest = stored.groupBy("doc_id").agg(F.max_by(F.struct(*fields), F.col("written_at")).alias("d"))
        return latest.where("not d.deleted").select("doc_id", *[F.col(f"d.{c}").alias(c) for c in fields if c != "deleted"])


class HttpTransport:
    """POST a bulk body to ``<base_url>/_bulk`` and return the decoded reply.

    Picklable, so executors can use it; every request carries the NDJSON
    content type the bulk endpoint expects.
    """

    def __init__(self, base_url: str, timeout: float = 30.0, headers: dict | None = None):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout
        self.headers = dict(headers or {})

    def request(self, body: str) -> urllib.request.Request:
        headers = {"Content-Type": "application/x-ndjson", **self.headers}
        return urllib.request.Request(f"{self.base_url}/_bulk", data=body.encode("utf-8"), headers=headers, method="POST")

    def __call__(self, body: str) -> dict:
        with urllib.request.urlopen(self.request(body), timeout=self.timeout) as reply:
            return json.loads(reply.read().decode("utf-8"))


class BulkIndex:
    """Deliver documents with bulk requests from the executors.

    ``transport(body) -> reply`` posts one request body to the ``_bulk``
    endpoint and returns the decoded JSON reply; it must be picklable.
    Documents that the service doesn't take go to the folder ``quarantine``
    with their status, a sub-folder per index, run and epoch; without one they
    fail the write.
    """

    def __init__(self, transport: Callable[[str], dict], docs_per_request: int = 500, quarantine: str | None = None, most_attempts: int = 20, pause: float = 1.0):
        self.transport = transport
        self.docs_per_request = docs_per_request
        self.quarantine = quarantine
        self.most_attempts = most_attempts
        self.pause = pause

    def write(self, docs: DataFrame, index_name: str, epoch: int = 0, run: str | None = None) -> None:
        answers = deliver(docs.withColumn("index_name", F.lit(index_name)), self.transport, self.docs_per_request, self.most_attempts, self.pause)
        refused = answers.where(failed())
        if self.quarantine:
            refused.write.mode("overwrite").parquet(f"{self.quarantine}/{index_name}/run={run or uuid.uuid4()}/epoch={int(epoch)}")
        elif first := refused.first():
            raise BulkIndexError(f"{refused.count()} documents were not taken, first: {first.doc_id} with status {first.status}")
