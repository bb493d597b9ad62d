"""Deliver documents to a search service until each of them is settled.

Documents go out in bulk requests from the executors that hold them.  A bulk
reply answers item by item.  Refused items (the service is busy) are sent again
with the next documents, so the set that waits shrinks with every request;
accepted and invalid ones are final.  What comes back is a table with the last
answer to every document, from which the invalid ones can be quarantined.
"""

from __future__ import annotations

import json
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.session import pinned
from tripflow.sinks.documents import bulk_bodies

BUSY = (429, 502, 503, 504)
SETTLED = "index_name string, doc_id string, document string, action string, attempts int, status int"


class BulkIndexError(RuntimeError):
    pass


def item_statuses(reply: dict, sent: int) -> list[int]:
    """The status of every item of a bulk reply, which must answer all ``sent`` items.

    The reply's own error flag is not relied on; an item with an error and no
    status counts as invalid.
    """
    items = reply.get("items")
    if items is None or len(items) != sent:
        raise BulkIndexError(f"bulk request failed: {json.dumps(reply)[:500]}")
    answers = [next(iter(item.values())) for item in items]
    return [int(answer.get("status", 400 if answer.get("error") else 200)) for answer in answers]


def settle(bodies: Iterable, transport: Callable[[str], dict], docs_per_request: int, most_attempts: int, pause: float) -> Iterator[tuple]:
    """(entry, attempts, status) for each entry of ``bodies``, pairs of anything and its request body.

    A request that holds refused items alone waits ``pause`` seconds, and
    twice as long each time in a row.
    """
    fresh, refused, waits = iter(bodies), deque(), 0
    while True:
        request = [refused.popleft() for _ in range(min(len(refused), docs_per_request))]
        repeated = len(request)
        request += [(entry, 0) for entry in islice(fresh, docs_per_request - repeated)]
        if not request:
            return
        waits = waits + 1 if repeated == len(request) else 0
        if waits:
            time.sleep(min(60.0, pause * 2 ** (waits - 1)))
        statuses = item_statuses(transport("".join(entry[1] for entry, _ in request)), len(request))
        for (entry, attempts), status in zip(request, statuses):
            if status in BUSY and attempts + 1 < most_attempts:
                refused.append((entry, attempts + 1))
            else:
                yield entry[0], attempts + 1, status


def deliver(
    docs: DataFrame, transport: Callable[[str], dict], docs_per_request: int = 500, most_attempts: int = 20, pause: float = 1.0
) -> DataFrame:
    """Send documents and return the last answer to each.

    ``docs`` has index_name, doc_id and document, one row per document, and
    may have action: ``index`` stores the document, ``delete`` withdraws it.
    ``transport(body)`` posts one bulk request and returns the decoded reply;
    it must be picklable.  Adds attempts, how often a document was sent, and
    status; one still refused after ``most_attempts`` keeps its refusal.  How
    many documents share a request, and in which order, changes no result.  A
    task that is run again sends its documents again, which overwrites them.
    """
    action = F.coalesce("action", F.lit("index")) if "action" in docs.columns else F.lit("index")
    rows = bulk_bodies(docs.withColumn("action", action), F.col("index_name"), "document", "action")

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("index_name", "doc_id", "document", "action")
        entries = ((row, row["body"]) for batch in batches for row in batch.to_pylist())
        settled = settle(entries, transport, docs_per_request, most_attempts, pause)
        while done := list(islice(settled, 10_000)):
            columns = [[row[name] for row, _, _ in done] for name in names] + [[attempts for _, attempts, _ in done], [status for _, _, status in done]]
            kinds = [pa.string()] * 4 + [pa.int32()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[*names, "attempts", "status"])

    # Kept at once: reading the result again must not send again.
    return pinned(rows.mapInArrow(sent, SETTLED))


def failed() -> Column:
    """Whether a document of ``deliver`` was not taken; deleting what isn't there is no failure."""
    return ~F.col("status").between(200, 299) & ~((F.col("action") == "delete") & (F.col("status") == 404))
