"""Reference SQL (DuckDB dialect) for the trip-feed jobs of ``feed.py``."""

from __future__ import annotations

from tripflow.params import MEASURES
from tripflow.plans.trips_sql import (
    ANOMALY_DOC_SELECT,
    RUNNING_CTE,
    STATE_DOC_SELECT,
    ZONES_CTE,
    _with,
    flow_measures,
    hourly_cte,
    sliding_cte,
)

_INT = "'[+-]?[0-9]+'"
_DEC = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"
_TIME = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z'"


def _int(i: int, sql_type: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match(tok[{i}], {_INT}) THEN TRY_CAST(tok[{i}] AS {sql_type}) END"


def _dec(i: int) -> str:
    return f"CASE WHEN regexp_full_match(tok[{i}], {_DEC}) THEN TRY_CAST(tok[{i}] AS DOUBLE) END"


def classified_cte(source: str = "trip_lines", offset: str = "record_offset", published: str = "published_at") -> str:
    """Every feed record with typed fields, borough and its first failed check."""
    return rf"""
tokens AS (
  SELECT {offset} AS record_offset, {published} AS published_at, line,
         CASE WHEN line IS NOT NULL THEN string_split(regexp_replace(line, ',+$', ''), ',') END AS tok
  FROM {source}
),
typed AS (
  SELECT t.*, z.location_key AS zkey, z.borough,
         {_int(1, "BIGINT")} AS trip_id,
         {_int(2)} AS start_stop,
         CASE WHEN regexp_full_match(tok[3], {_TIME}) THEN try_strptime(tok[3], '%Y-%m-%dT%H:%M:%S.%gZ') END AS uts,
         {_int(4)} AS location_id,
         {_int(5)} AS passenger_count,
         {_dec(6)} AS trip_distance,
         {_int(7)} AS payment_type,
         {_dec(8)} AS amount,
         {_int(9)} AS vendor_id
  FROM tokens t LEFT JOIN zones z ON t.tok[4] = z.location_key
),
classified AS (
  SELECT *, uts AT TIME ZONE 'UTC' AS ts, CAST(uts AS DATE) AS day,
         CASE WHEN line IS NULL THEN 'null'
              WHEN starts_with(line, 'event_type') THEN 'header'
              WHEN len(tok) <> 9 THEN 'arity'
              WHEN zkey IS NULL THEN 'unknown_location'
              WHEN trip_id IS NULL OR start_stop IS NULL OR uts IS NULL OR location_id IS NULL
                   OR passenger_count IS NULL OR trip_distance IS NULL OR payment_type IS NULL
                   OR amount IS NULL OR vendor_id IS NULL THEN 'malformed'
              WHEN CAST(uts AS DATE) NOT BETWEEN DATE '2018-11-01' AND DATE '2018-12-31' THEN 'out_of_range'
         END AS reason
  FROM typed
),
accepted AS (SELECT * FROM classified WHERE reason IS NULL),
valid AS (SELECT * FROM accepted)"""


EVENT_COLUMNS = "trip_id, start_stop, ts, location_id, passenger_count, trip_distance, payment_type, amount, vendor_id"

FEED_DECODE_SQL = "SELECT record_offset, published_at, line FROM trip_lines WHERE line IS NOT NULL"

HEADER_FILTER_SQL = """
SELECT record_offset, line FROM trip_lines
WHERE line IS NOT NULL AND NOT starts_with(line, 'event_type')"""

TOKENISE_ARITY_SQL = """
SELECT record_offset, tok AS tokens FROM (
  SELECT record_offset, string_split(regexp_replace(line, ',+$', ''), ',') AS tok FROM trip_lines
  WHERE line IS NOT NULL AND NOT starts_with(line, 'event_type')
) WHERE len(tok) = 9"""

KNOWN_LOCATIONS_SQL = _with(ZONES_CTE, classified_cte()) + """
SELECT record_offset, line FROM classified WHERE reason IS NULL OR reason IN ('malformed', 'out_of_range')"""

PARSE_EVENTS_SQL = _with(ZONES_CTE, classified_cte()) + f"""
SELECT record_offset, {EVENT_COLUMNS}, day FROM classified WHERE reason IS NULL OR reason = 'out_of_range'"""

CLEANSE_REJECTS_SQL = _with(ZONES_CTE, classified_cte()) + """
SELECT record_offset, reason, line FROM classified WHERE reason IS NOT NULL"""

REJECT_SUMMARY_SQL = _with(ZONES_CTE, classified_cte()) + """
SELECT reason, CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS publish_day, CAST(count(*) AS BIGINT) AS records
FROM classified WHERE reason IS NOT NULL GROUP BY ALL"""

DUPLICATE_LINES_SQL = """
SELECT line, CAST(count(*) AS BIGINT) AS copies, min(record_offset) AS first_offset, max(record_offset) AS last_offset
FROM trip_lines WHERE line IS NOT NULL GROUP BY line HAVING count(*) >= 2"""

UNKNOWN_LOCATIONS_SQL = _with(ZONES_CTE) + """,
shaped AS (
  SELECT published_at, string_split(regexp_replace(line, ',+$', ''), ',') AS tok FROM trip_lines
  WHERE line IS NOT NULL AND NOT starts_with(line, 'event_type')
)
SELECT tok[4] AS location_text, CAST(count(*) AS BIGINT) AS lines, min(published_at) AS first_published
FROM shaped WHERE len(tok) = 9 AND tok[4] NOT IN (SELECT location_key FROM zones)
GROUP BY tok[4]"""

FEED_LANDING_SQL = _with(ZONES_CTE, classified_cte()) + """
SELECT record_offset, trip_id, start_stop, ts, day, location_id, borough, passenger_count, trip_distance,
       payment_type, amount, vendor_id
FROM accepted"""

BOROUGH_STATE_BATCH_SQL = (
    _with(ZONES_CTE, classified_cte(), hourly_cte(), RUNNING_CTE) + STATE_DOC_SELECT + " FROM running"
)

OUTFLOW_ANOMALY_BATCH_SQL = (
    _with(ZONES_CTE, classified_cte(), hourly_cte(), sliding_cte())
    + ANOMALY_DOC_SELECT
    + " FROM sliding WHERE diff > 5000"
)

# Watermark of an event: greatest event time strictly earlier in publish
# order, minus 6 seconds; late when its hour ends at or before it.
WATERMARK_LATENESS_SQL = _with(ZONES_CTE, classified_cte()) + """,
marked AS (
  SELECT borough, date_trunc('hour', uts) AS hour_utc,
         max(uts) OVER (ORDER BY published_at, record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 6 SECOND AS wm
  FROM accepted
),
judged AS (
  SELECT borough, hour_utc, coalesce(wm >= hour_utc + INTERVAL 1 HOUR, false) AS late,
         epoch_ms(wm) - epoch_ms(hour_utc + INTERVAL 1 HOUR) AS over_ms
  FROM marked
)
SELECT borough, hour_utc AT TIME ZONE 'UTC' AS hour_start, CAST(count(*) AS BIGINT) AS events,
       CAST(count_if(late) AS BIGINT) AS late_events,
       CAST(coalesce(max(CASE WHEN late THEN over_ms END), 0) AS BIGINT) AS max_delay_ms
FROM judged GROUP BY borough, hour_utc"""

LATE_REPAIR_DOCUMENTS_SQL = _with(ZONES_CTE, classified_cte(), hourly_cte(), RUNNING_CTE) + """,
marked AS (
  SELECT borough, date_trunc('hour', uts) AS hour_utc,
         max(uts) OVER (ORDER BY published_at, record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 6 SECOND AS wm
  FROM accepted
),
first_affected AS (
  SELECT borough, CAST(hour_utc AS DATE) AS d, min(hour_utc) AT TIME ZONE 'UTC' AS first_hour
  FROM marked WHERE wm >= hour_utc + INTERVAL 1 HOUR GROUP BY borough, CAST(hour_utc AS DATE)
),
docs AS (""" + STATE_DOC_SELECT + """ FROM running)
SELECT docs.* FROM docs JOIN first_affected f
  ON docs.borough = f.borough AND CAST(docs.day AT TIME ZONE 'UTC' AS DATE) = f.d AND docs.day >= f.first_hour"""

FLOW_VERSIONS_SQL = _with(ZONES_CTE, classified_cte()) + f""",
added AS (
  SELECT borough, date_trunc('hour', uts) AT TIME ZONE 'UTC' AS hour_start,
         CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS valid_from,{flow_measures()}
  FROM accepted GROUP BY ALL
)
SELECT borough, hour_start, valid_from, lead(valid_from) OVER w AS valid_to, {", ".join(f"CAST(sum({m}) OVER w AS BIGINT) AS {m}" for m in MEASURES)}
FROM added WINDOW w AS (PARTITION BY borough, hour_start ORDER BY valid_from)"""

# State documents under the first and under the last line of each location key.
ZONE_CORRECTION_RESTATEMENT_SQL = _with(ZONES_CTE, classified_cte()) + f""",
lookups AS (
  SELECT location_key, 'before' AS side, arg_min(borough, line_no) AS borough FROM zone_rows GROUP BY location_key
  UNION ALL SELECT location_key, 'after', borough FROM zones
),
flows AS (
  SELECT side, l.borough, date_trunc('hour', uts) AS h,{flow_measures()}
  FROM accepted a JOIN lookups l ON a.tok[4] = l.location_key GROUP BY ALL
),
docs AS (
  SELECT side, 'state|' || borough || '|' || strftime(h, '%Y-%m-%dT%H:%M:%S.%gZ') AS doc_id, borough, h AT TIME ZONE 'UTC' AS day,
         {", ".join(f"CAST(sum({m}) OVER w AS BIGINT) AS {m}" for m in MEASURES)}
  FROM flows WINDOW w AS (PARTITION BY side, borough, CAST(h AS DATE) ORDER BY h)
),
a AS (SELECT * FROM docs WHERE side = 'after'), b AS (SELECT * FROM docs WHERE side = 'before')
SELECT doc_id, CASE WHEN a.side IS NULL THEN 'delete' ELSE 'index' END AS action, coalesce(a.borough, b.borough) AS borough,
       coalesce(a.day, b.day) AS day, {", ".join(f"a.{m}" for m in MEASURES)}
FROM a FULL JOIN b USING (doc_id)
WHERE ({", ".join(f"a.{m}" for m in MEASURES)}) IS DISTINCT FROM ({", ".join(f"b.{m}" for m in MEASURES)})"""
