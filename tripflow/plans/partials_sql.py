"""Reference SQL (DuckDB dialect) for the shard-partial jobs of ``partials.py``."""

from __future__ import annotations

_MEASURE_SUMS = """
       CAST(sum(arrivals_count) AS BIGINT) AS arrivals_count,
       CAST(sum(departures_count) AS BIGINT) AS departures_count,
       CAST(sum(arriving_people_count) AS BIGINT) AS arriving_people_count,
       CAST(sum(departing_people_count) AS BIGINT) AS departing_people_count"""

_TYPED = """
typed AS (
  SELECT *, TRY_CAST(day AS DATE) AS d, TRY_CAST(hour AS INTEGER) AS h FROM flow_partials
)"""

_UPSERTED = _TYPED + """,
standing AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY shard, borough, d, h ORDER BY computed_at DESC, partial_id DESC) AS rn
    FROM typed
  ) WHERE rn = 1
),
upserted AS (
  SELECT borough, d AS day, h AS hour,""" + _MEASURE_SUMS + """,
         CAST(count(*) AS BIGINT) AS shards
  FROM standing GROUP BY borough, d, h
)"""

MERGE_PARTIALS_SQL = "WITH" + _TYPED + """
SELECT borough, d AS day, h AS hour,""" + _MEASURE_SUMS + """,
       CAST(count(*) AS BIGINT) AS partials
FROM typed GROUP BY borough, d, h"""

PARTIALS_UPSERT_SQL = "WITH" + _UPSERTED + " SELECT * FROM upserted"

RUNNING_TOTALS_FROM_PARTIALS_SQL = "WITH" + _UPSERTED + """
SELECT borough, day, hour,
       CAST(sum(arrivals_count) OVER w AS BIGINT) AS arrivals_count,
       CAST(sum(departures_count) OVER w AS BIGINT) AS departures_count,
       CAST(sum(arriving_people_count) OVER w AS BIGINT) AS arriving_people_count,
       CAST(sum(departing_people_count) OVER w AS BIGINT) AS departing_people_count
FROM upserted
WINDOW w AS (PARTITION BY borough, day ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
