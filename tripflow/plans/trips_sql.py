"""Reference SQL (DuckDB dialect) for the trip-event jobs of ``trips.py``.

Each constant states, over the tables registered as views under their
names, what the job of the same name returns.  Tests run both and compare.
Times are computed as UTC wall clock and returned as instants.
"""

from __future__ import annotations

# The zone lookup: CSV fields (quotes removed, low characters trimmed),
# header dropped, last line per location key wins.
ZONES_CTE = r"""
zone_fields AS (
  SELECT line_no,
         list_transform(
           regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: regexp_replace(
                  CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"')
                       THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END,
                  '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
  FROM zone_lines
),
zone_rows AS (
  SELECT CAST(line_no AS INTEGER) AS line_no, f[1] AS location_key, f[2] AS borough,
         f[3] AS zone, f[4] AS service_zone
  FROM zone_fields WHERE f[1] <> 'LocationID'
),
zones AS (
  SELECT location_key, arg_max(borough, line_no) AS borough, arg_max(zone, line_no) AS zone,
         arg_max(service_zone, line_no) AS service_zone
  FROM zone_rows GROUP BY location_key
)"""

# Typed events with no null field, a known location and an accepted UTC day.
VALID_EVENTS_CTE = r"""
valid AS (
  SELECT e.*, z.borough, z.zone, e.ts AT TIME ZONE 'UTC' AS uts
  FROM trip_events e JOIN zones z ON CAST(e.location_id AS VARCHAR) = z.location_key
  WHERE e.trip_id IS NOT NULL AND e.start_stop IS NOT NULL AND e.ts IS NOT NULL
    AND e.location_id IS NOT NULL AND e.passenger_count IS NOT NULL AND e.trip_distance IS NOT NULL
    AND e.payment_type IS NOT NULL AND e.amount IS NOT NULL AND e.vendor_id IS NOT NULL
    AND CAST(e.ts AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2018-11-01' AND DATE '2018-12-31'
)"""


def flow_measures(arrival: str = "start_stop = 1") -> str:
    return f"""
       CAST(count_if({arrival}) AS BIGINT) AS arrivals_count,
       CAST(count_if(start_stop = 0) AS BIGINT) AS departures_count,
       CAST(sum(CASE WHEN {arrival} THEN passenger_count ELSE 0 END) AS BIGINT) AS arriving_people_count,
       CAST(sum(CASE WHEN start_stop = 0 THEN passenger_count ELSE 0 END) AS BIGINT) AS departing_people_count"""


def hourly_cte(source: str = "valid", arrival: str = "start_stop = 1") -> str:
    return f"""
hourly AS (
  SELECT borough, CAST(date_trunc('hour', uts) AS DATE) AS day, CAST(hour(uts) AS INTEGER) AS hour,
         date_trunc('hour', uts) AT TIME ZONE 'UTC' AS hour_start,{flow_measures(arrival)}
  FROM {source} GROUP BY borough, date_trunc('hour', uts), hour(uts)
)"""


RUNNING_CTE = """
running AS (
  SELECT borough, day, hour, hour_start,
         CAST(sum(arrivals_count) OVER w AS BIGINT) AS arrivals_count,
         CAST(sum(departures_count) OVER w AS BIGINT) AS departures_count,
         CAST(sum(arriving_people_count) OVER w AS BIGINT) AS arriving_people_count,
         CAST(sum(departing_people_count) OVER w AS BIGINT) AS departing_people_count
  FROM hourly
  WINDOW w AS (PARTITION BY borough, day ORDER BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""


def sliding_cte(window_hours: int = 4) -> str:
    return f"""
sliding AS (
  SELECT borough, hour_start - to_hours(CAST(i AS BIGINT)) AS start,
         hour_start - to_hours(CAST(i AS BIGINT)) + to_hours({window_hours}) AS stop,
         CAST(sum(arriving_people_count) AS BIGINT) AS arriving_people_count,
         CAST(sum(departing_people_count) AS BIGINT) AS departing_people_count,
         CAST(sum(departing_people_count) - sum(arriving_people_count) AS BIGINT) AS diff
  FROM hourly, range({window_hours}) t(i)
  GROUP BY borough, hour_start - to_hours(CAST(i AS BIGINT))
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


STATE_DOC_SELECT = """
SELECT 'state|' || borough || '|' || strftime(hour_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS doc_id,
       borough, hour_start AS day, arrivals_count, departures_count, arriving_people_count, departing_people_count"""

STATE_DOC_JSON = """,
       '{"borough":' || to_json(borough) || ',"day":"' || strftime(hour_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ')
       || '","arrivals_count":' || arrivals_count || ',"departures_count":' || departures_count
       || ',"arriving_people_count":' || arriving_people_count
       || ',"departing_people_count":' || departing_people_count || '}' AS document"""

ANOMALY_DOC_SELECT = """
SELECT 'anomaly|' || borough || '|' || strftime(start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') || '|'
       || strftime(stop AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS doc_id,
       borough, start, stop, arriving_people_count, departing_people_count, diff"""

ANOMALY_DOC_JSON = """,
       '{"start":"' || strftime(start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') || '","stop":"'
       || strftime(stop AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') || '","borough":' || to_json(borough)
       || ',"arriving_people_count":' || arriving_people_count || ',"departing_people_count":'
       || departing_people_count || ',"diff":' || diff || '}' AS document"""

ZONE_SCAN_SQL = _with(ZONES_CTE) + "SELECT line_no, location_key, borough, zone, service_zone FROM zone_rows"

ZONE_LAST_WINS_SQL = _with(ZONES_CTE) + "SELECT location_key, borough, zone, service_zone FROM zones"

ZONE_CONFLICTS_SQL = _with(ZONES_CTE) + """
SELECT location_key, CAST(count(*) AS BIGINT) AS lines, min(line_no) AS first_line_no,
       max(line_no) AS last_line_no, CAST(count(DISTINCT borough) AS BIGINT) AS boroughs,
       arg_max(borough, line_no) AS kept_borough
FROM zone_rows GROUP BY location_key HAVING count(*) >= 2"""

BOROUGH_ENRICH_SQL = _with(ZONES_CTE) + """
SELECT e.trip_id, e.start_stop, e.ts, e.location_id, e.passenger_count, e.trip_distance,
       e.payment_type, e.amount, e.vendor_id, z.borough
FROM trip_events e JOIN zones z ON CAST(e.location_id AS VARCHAR) = z.location_key"""

DAY_RANGE_SQL = """
SELECT trip_id, start_stop, ts, location_id, passenger_count, trip_distance, payment_type, amount, vendor_id,
       CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day
FROM trip_events
WHERE CAST(ts AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2018-11-01' AND DATE '2018-12-31'"""

HOURLY_FLOWS_SQL = _with(ZONES_CTE, VALID_EVENTS_CTE, hourly_cte()) + "SELECT * FROM hourly"

HOURLY_FLOWS_NONZERO_SQL = (
    _with(ZONES_CTE, VALID_EVENTS_CTE, hourly_cte(arrival="start_stop <> 0")) + "SELECT * FROM hourly"
)

ZONE_HOURLY_FLOWS_SQL = _with(ZONES_CTE, VALID_EVENTS_CTE) + f"""
SELECT location_id, borough, zone, CAST(date_trunc('hour', uts) AS DATE) AS day,
       CAST(hour(uts) AS INTEGER) AS hour, date_trunc('hour', uts) AT TIME ZONE 'UTC' AS hour_start,{flow_measures()}
FROM valid GROUP BY location_id, borough, zone, date_trunc('hour', uts), hour(uts)"""

RUNNING_TOTALS_SQL = _with(ZONES_CTE, VALID_EVENTS_CTE, hourly_cte(), RUNNING_CTE) + "SELECT * FROM running"

DAILY_BOROUGH_TOTALS_SQL = _with(ZONES_CTE, VALID_EVENTS_CTE, hourly_cte()) + """
SELECT borough, day, CAST(sum(arrivals_count) AS BIGINT) AS arrivals_count,
       CAST(sum(departures_count) AS BIGINT) AS departures_count,
       CAST(sum(arriving_people_count) AS BIGINT) AS arriving_people_count,
       CAST(sum(departing_people_count) AS BIGINT) AS departing_people_count,
       CAST(count(*) AS BIGINT) AS hours
FROM hourly GROUP BY borough, day"""

SLIDING_IMBALANCE_SQL = _with(ZONES_CTE, VALID_EVENTS_CTE, hourly_cte(), sliding_cte()) + "SELECT * FROM sliding"

OUTFLOW_ANOMALIES_SQL = (
    _with(ZONES_CTE, VALID_EVENTS_CTE, hourly_cte(), sliding_cte()) + "SELECT * FROM sliding WHERE diff > 5000"
)

ANOMALY_EPISODES_SQL = _with(ZONES_CTE, VALID_EVENTS_CTE, hourly_cte(), sliding_cte()) + """,
alerts AS (
  SELECT *, epoch(start) // 3600 - row_number() OVER (PARTITION BY borough ORDER BY start) AS island
  FROM sliding WHERE diff > 5000
)
SELECT borough, min(start) AS first_start, max(stop) AS last_stop, CAST(count(*) AS BIGINT) AS windows,
       CAST(max(diff) AS BIGINT) AS peak_diff
FROM alerts GROUP BY borough, island"""

BOROUGH_DAY_SUMMARY_SQL = _with(ZONES_CTE, VALID_EVENTS_CTE, hourly_cte(), sliding_cte()) + """,
daily AS (
  SELECT borough, day, CAST(sum(arrivals_count) AS BIGINT) AS arrivals_count,
         CAST(sum(departures_count) AS BIGINT) AS departures_count,
         CAST(sum(arriving_people_count) AS BIGINT) AS arriving_people_count,
         CAST(sum(departing_people_count) AS BIGINT) AS departing_people_count
  FROM hourly GROUP BY borough, day
),
per_day AS (
  SELECT borough, CAST(start AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS windows,
         count_if(diff > 5000) AS alert_windows, max(diff) AS max_diff
  FROM sliding GROUP BY borough, CAST(start AT TIME ZONE 'UTC' AS DATE)
)
SELECT d.borough, d.day, arrivals_count, departures_count, arriving_people_count, departing_people_count,
       CAST(coalesce(windows, 0) AS BIGINT) AS windows, CAST(coalesce(alert_windows, 0) AS BIGINT) AS alert_windows,
       CAST(max_diff AS BIGINT) AS max_diff
FROM daily d LEFT JOIN per_day p ON d.borough = p.borough AND d.day = p.day"""

OUTFLOW_BASELINE_ANOMALIES_SQL = _with(ZONES_CTE, VALID_EVENTS_CTE, hourly_cte()) + """,
rows AS (
  SELECT borough, hour_start, hour, isodow(day) AS weekday, day,
         CAST(departing_people_count - arriving_people_count AS BIGINT) AS net
  FROM hourly
),
profile AS (
  SELECT borough, weekday, hour, avg(net) AS mean, stddev_pop(net) AS std, CAST(count(*) AS HUGEINT) AS n,
         CAST(sum(net) AS HUGEINT) AS s, sum(CAST(net AS HUGEINT) * net) AS ss
  FROM rows WHERE day BETWEEN DATE '2018-11-01' AND DATE '2018-11-30'
  GROUP BY borough, weekday, hour
)
SELECT r.borough, r.hour_start, r.net, p.mean, p.std, (r.net - p.mean) / p.std AS z
FROM rows r JOIN profile p ON r.borough = p.borough AND r.weekday = p.weekday AND r.hour = p.hour
WHERE r.day BETWEEN DATE '2018-12-01' AND DATE '2018-12-31' AND p.n >= 2 AND p.n * p.ss - p.s * p.s > 0
  AND p.n * r.net - p.s > 0 AND (p.n * r.net - p.s) * (p.n * r.net - p.s) > 9 * (p.n * p.ss - p.s * p.s)"""

STATE_DOCUMENTS_SQL = (
    _with(ZONES_CTE, VALID_EVENTS_CTE, hourly_cte(), RUNNING_CTE) + STATE_DOC_SELECT + STATE_DOC_JSON + " FROM running"
)

ANOMALY_DOCUMENTS_SQL = (
    _with(ZONES_CTE, VALID_EVENTS_CTE, hourly_cte(), sliding_cte())
    + ANOMALY_DOC_SELECT
    + ANOMALY_DOC_JSON
    + " FROM sliding WHERE diff > 5000"
)

BULK_PAYLOADS_SQL = _with(ZONES_CTE, VALID_EVENTS_CTE, hourly_cte(), RUNNING_CTE, sliding_cte()) + f""",
state AS ({STATE_DOC_SELECT}{STATE_DOC_JSON} FROM running),
anomaly AS ({ANOMALY_DOC_SELECT}{ANOMALY_DOC_JSON} FROM sliding WHERE diff > 5000),
docs AS (
  SELECT 'nyc-state' AS index_name, doc_id, document FROM state
  UNION ALL SELECT 'nyc-anomaly', doc_id, document FROM anomaly
)
SELECT index_name, doc_id,
       '{{"index":{{"_index":"' || index_name || '","_id":' || to_json(doc_id) || '}}}}' || chr(10) || document || chr(10) AS body
FROM docs"""

BOROUGH_HOUR_PROFILE_SQL = _with(ZONES_CTE, VALID_EVENTS_CTE, hourly_cte()) + """
SELECT borough, CAST(isodow(day) AS INTEGER) AS weekday, hour, CAST(count(*) AS BIGINT) AS training_hours,
       avg(arriving_people_count) AS mean_arriving, avg(departing_people_count) AS mean_departing,
       stddev_pop(departing_people_count - arriving_people_count) AS std_net
FROM hourly WHERE day BETWEEN DATE '2018-11-01' AND DATE '2018-11-30'
GROUP BY borough, isodow(day), hour"""

BOROUGH_TRIP_FLOWS_SQL = _with(ZONES_CTE, VALID_EVENTS_CTE) + """,
ends AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id, start_stop ORDER BY ts, location_id, passenger_count) AS n
  FROM valid WHERE start_stop IN (0, 1)
)
SELECT CAST(d.uts AS DATE) AS day, d.borough AS from_borough, a.borough AS to_borough, CAST(count(*) AS BIGINT) AS trips,
       CAST(sum(d.passenger_count) AS BIGINT) AS people, avg(epoch_us(a.uts) - epoch_us(d.uts)) / 60000000 AS mean_minutes
FROM ends d JOIN ends a ON d.trip_id = a.trip_id AND d.start_stop = 0 AND a.start_stop = 1 AND d.n = 1 AND a.n = 1
WHERE a.ts >= d.ts GROUP BY ALL"""
