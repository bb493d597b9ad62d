"""Search documents for the state and anomaly indices, and bulk bodies.

Documents carry stable ids derived from their content, so a re-sent
document overwrites instead of duplicating:
``state|BOROUGH|HOURSTART`` and ``anomaly|BOROUGH|START|STOP``, times
written ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.parse import format_wire_time
from tripflow.params import ANOMALY_INDEX, MEASURES, STATE_INDEX


def state_documents(running: DataFrame, with_document: bool = True) -> DataFrame:
    """One state document per running-total row; ``day`` is the hour start."""
    t = format_wire_time(F.col("hour_start"))
    cols = [
        F.concat(F.lit("state|"), F.col("borough"), F.lit("|"), t).alias("doc_id"),
        F.col("borough"),
        F.col("hour_start").alias("day"),
        *[F.col(m) for m in MEASURES],
    ]
    if with_document:
        doc = F.to_json(F.struct(F.col("borough"), t.alias("day"), *[F.col(m) for m in MEASURES]))
        cols.append(doc.alias("document"))
    return running.select(*cols)


def anomaly_documents(anomalies: DataFrame, with_document: bool = True, extra=()) -> DataFrame:
    """One anomaly document per alerting window, with any ``extra`` columns."""
    s = format_wire_time(F.col("start"))
    e = format_wire_time(F.col("stop"))
    people = ("arriving_people_count", "departing_people_count", "diff")
    cols = [
        F.concat(F.lit("anomaly|"), F.col("borough"), F.lit("|"), s, F.lit("|"), e).alias("doc_id"),
        "borough",
        "start",
        "stop",
        *people,
        *extra,
    ]
    if with_document:
        doc = F.to_json(F.struct(s.alias("start"), e.alias("stop"), F.col("borough"), *[F.col(p) for p in people]))
        cols.append(doc.alias("document"))
    return anomalies.select(*cols)


def bulk_bodies(docs: DataFrame, index_name: str | Column, *extra: str) -> DataFrame:
    """One bulk request body per document: action line, document, newline.

    Where ``docs`` has an action column, ``delete`` gives the action line
    alone, which withdraws the document.
    """
    index = F.lit(index_name) if isinstance(index_name, str) else index_name
    target = F.struct(index.alias("_index"), F.col("doc_id").alias("_id"))
    body = F.concat(F.to_json(F.struct(target.alias("index"))), F.lit("\n"), F.col("document"), F.lit("\n"))
    if "action" in docs.columns:
        body = F.when(F.col("action") == "delete", F.concat(F.to_json(F.struct(target.alias("delete"))), F.lit("\n"))).otherwise(body)
    return docs.select(index.alias("index_name"), "doc_id", *extra, body.alias("body"))


def bulk_payloads(state_docs: DataFrame, anomaly_docs: DataFrame) -> DataFrame:
    """Bulk bodies for both indices, one document per request."""
    return bulk_bodies(state_docs, STATE_INDEX).unionByName(bulk_bodies(anomaly_docs, ANOMALY_INDEX))


def restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Actions that turn an index holding the state documents ``before`` into one holding ``after``.

    Equal documents need none.  ``action`` is index for a new or changed
    document and delete, with null counts, for one that is gone.
    """
    old = before.select("doc_id", F.struct("borough", "day", *MEASURES).alias("old"))
    new = after.select("doc_id", F.struct("borough", "day", *MEASURES).alias("new"))
    changed = old.join(new, "doc_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    action = F.when(F.col("new").isNull(), "delete").otherwise("index").alias("action")
    own = [F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in ("borough", "day")]
    return changed.select("doc_id", action, *own, *[F.col(f"new.{m}").alias(m) for m in MEASURES])
