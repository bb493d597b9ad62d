"""Reference SQL (DuckDB dialect) for the index jobs of ``index.py``."""

from __future__ import annotations

from tripflow.plans.feed_sql import classified_cte
from tripflow.plans.trips_sql import (
    ANOMALY_DOC_SELECT,
    RUNNING_CTE,
    STATE_DOC_SELECT,
    ZONES_CTE,
    _with,
    hourly_cte,
    sliding_cte,
)

CURRENT_CTE = """
current_docs AS (
  SELECT action_seq, index_name, doc_id, source FROM index_actions WHERE doc_id IS NULL
  UNION ALL
  SELECT action_seq, index_name, doc_id, source FROM (
    SELECT *, row_number() OVER (PARTITION BY index_name, doc_id ORDER BY action_seq DESC) AS rn
    FROM index_actions WHERE doc_id IS NOT NULL
  ) WHERE rn = 1
)"""


def _time(field: str) -> str:
    v = f"json_extract_string(vsource, '$.{field}')"
    return (
        rf"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\.[0-9]{{3}}Z') "
        f"THEN try_strptime({v}, '%Y-%m-%dT%H:%M:%S.%gZ') AT TIME ZONE 'UTC' END"
    )


def _count(field: str) -> str:
    v = f"trim(json_extract_string(vsource, '$.{field}'))"
    return f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END"


_COUNTS = ("arrivals_count", "departures_count", "arriving_people_count", "departing_people_count", "diff")

PARSED_CTE = f"""
validity AS (
  SELECT *, CASE WHEN coalesce(json_valid(source), false) THEN json_type(source) = 'OBJECT' ELSE false END AS valid FROM index_actions
),
checked AS (
  SELECT *, CASE WHEN valid THEN source END AS vsource FROM validity
),
parsed AS (
  SELECT action_seq, index_name, doc_id, valid,
         json_extract_string(vsource, '$.borough') AS borough,
         CASE WHEN valid THEN {_time("day")} END AS day,
         CASE WHEN valid THEN {_time("start")} END AS start,
         CASE WHEN valid THEN {_time("stop")} END AS stop,
         {", ".join(f"CASE WHEN valid THEN {_count(c)} END AS {c}" for c in _COUNTS)}
  FROM checked
)"""

DEDUP_CTE = """
with_ids AS (
  SELECT c.action_seq, c.index_name, c.source,
         CASE WHEN c.index_name = 'nyc-state'
              THEN 'state|' || p.borough || '|' || strftime(p.day AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ')
              WHEN c.index_name = 'nyc-anomaly'
              THEN 'anomaly|' || p.borough || '|' || strftime(p.start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ')
                   || '|' || strftime(p.stop AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ')
         END AS content_id
  FROM current_docs c JOIN parsed p ON c.action_seq = p.action_seq
  WHERE p.valid
),
dedup AS (
  SELECT index_name, content_id, max(action_seq) AS action_seq, arg_max(source, action_seq) AS source,
         CAST(count(*) AS BIGINT) AS copies
  FROM with_ids WHERE content_id IS NOT NULL GROUP BY index_name, content_id
)"""

INDEX_CURRENT_DOCS_SQL = "WITH" + CURRENT_CTE + " SELECT * FROM current_docs"

INDEX_DOC_PARSE_SQL = "WITH" + PARSED_CTE + " SELECT * FROM parsed"

INDEX_REPLAY_DEDUP_SQL = _with(CURRENT_CTE, PARSED_CTE, DEDUP_CTE) + " SELECT * FROM dedup"

STATE_INDEX_UPSERT_SQL = _with(CURRENT_CTE, PARSED_CTE, DEDUP_CTE, ZONES_CTE, classified_cte(), hourly_cte(), RUNNING_CTE) + f""",
fresh AS ({STATE_DOC_SELECT} FROM running),
existing AS (
  SELECT d.content_id AS doc_id, p.borough, p.day, p.arrivals_count, p.departures_count,
         p.arriving_people_count, p.departing_people_count
  FROM dedup d JOIN parsed p ON d.action_seq = p.action_seq WHERE d.index_name = 'nyc-state'
)
SELECT *, 'feed' AS origin FROM fresh
UNION ALL
SELECT *, 'index' AS origin FROM existing WHERE doc_id NOT IN (SELECT doc_id FROM fresh)"""

ANOMALY_INDEX_UPSERT_SQL = _with(CURRENT_CTE, PARSED_CTE, DEDUP_CTE, ZONES_CTE, classified_cte(), hourly_cte(), sliding_cte()) + f""",
fresh AS ({ANOMALY_DOC_SELECT} FROM sliding WHERE diff > 5000),
existing AS (
  SELECT d.content_id AS doc_id, p.borough, p.start, p.stop, p.arriving_people_count,
         p.departing_people_count, p.diff
  FROM dedup d JOIN parsed p ON d.action_seq = p.action_seq WHERE d.index_name = 'nyc-anomaly'
)
SELECT *, 'feed' AS origin FROM fresh
UNION ALL
SELECT *, 'index' AS origin FROM existing WHERE doc_id NOT IN (SELECT doc_id FROM fresh)"""

STATE_INDEX_AUDIT_SQL = _with(CURRENT_CTE, PARSED_CTE, DEDUP_CTE, ZONES_CTE, classified_cte(), hourly_cte(), RUNNING_CTE) + f""",
fresh AS ({STATE_DOC_SELECT} FROM running),
held AS (
  SELECT d.content_id AS doc_id, d.copies, p.*  EXCLUDE (doc_id)
  FROM dedup d JOIN parsed p ON d.action_seq = p.action_seq WHERE d.index_name = 'nyc-state'
),
judged AS (
  SELECT coalesce(f.doc_id, h.doc_id) AS doc_id,
         CASE WHEN h.doc_id IS NULL THEN 'missing' WHEN f.doc_id IS NULL THEN 'surplus'
              WHEN (h.arrivals_count, h.departures_count, h.arriving_people_count, h.departing_people_count)
                   IS DISTINCT FROM (f.arrivals_count, f.departures_count, f.arriving_people_count, f.departing_people_count)
              THEN 'different'
              WHEN h.copies > 1 THEN 'duplicated' END AS finding,
         coalesce(h.copies, 0) AS copies,
         h.arrivals_count - f.arrivals_count AS arrivals_gap, h.departures_count - f.departures_count AS departures_gap,
         h.arriving_people_count - f.arriving_people_count AS arriving_people_gap,
         h.departing_people_count - f.departing_people_count AS departing_people_gap
  FROM fresh f FULL JOIN held h ON f.doc_id = h.doc_id
)
SELECT * FROM judged WHERE finding IS NOT NULL"""
