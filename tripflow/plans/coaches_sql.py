"""Reference SQL (DuckDB dialect) for the coach-feed jobs of ``coaches.py``."""

from __future__ import annotations

from tripflow.plans.feed_sql import classified_cte
from tripflow.plans.trips_sql import ZONES_CTE, _with, hourly_cte, sliding_cte

ANOMALY_TOP_ZONES_SQL = _with(ZONES_CTE, classified_cte("coach_lines"), hourly_cte(), sliding_cte()) + """,
by_zone AS (
  SELECT a.borough, a.start, a.stop, a.diff, e.tok[4] AS location_key,
         CAST(sum(CASE start_stop WHEN 0 THEN passenger_count WHEN 1 THEN -passenger_count ELSE 0 END) AS BIGINT) AS net_people
  FROM sliding a JOIN valid e ON e.borough = a.borough AND e.ts >= a.start AND e.ts < a.stop
  WHERE a.diff > 5000
  GROUP BY ALL
),
placed AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY borough, start ORDER BY net_people DESC, location_key) AS INTEGER) AS place
  FROM by_zone WHERE net_people > 0
)
SELECT p.borough, p.start, p.stop, p.place, p.location_key, z.zone, p.net_people, p.diff
FROM placed p JOIN zones z ON p.location_key = z.location_key WHERE p.place <= 3"""

# Offsets count per partition; partition and offset together order records published at one instant.
LATE_REPAIR_ANOMALIES_SQL = _with(
    ZONES_CTE, classified_cte("coach_lines", "topic_partition * 1000000000000 + record_offset")
) + """,
marked AS (
  SELECT *, coalesce(max(uts) OVER (ORDER BY published_at, record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - INTERVAL 6 SECOND >= date_trunc('hour', uts) + INTERVAL 1 HOUR, false) AS late
  FROM accepted
),
counted AS (
  SELECT borough, date_trunc('hour', uts) - to_hours(CAST(k AS INTEGER)) AS s,
         CAST(sum(CASE WHEN start_stop = 1 THEN passenger_count ELSE 0 END) AS BIGINT) AS arriving,
         CAST(sum(CASE WHEN start_stop = 0 THEN passenger_count ELSE 0 END) AS BIGINT) AS departing,
         sum(CASE WHEN start_stop = 1 AND NOT late THEN passenger_count ELSE 0 END) AS seen_arriving,
         sum(CASE WHEN start_stop = 0 AND NOT late THEN passenger_count ELSE 0 END) AS seen_departing
  FROM marked, range(4) r(k) GROUP BY 1, 2
)
SELECT 'anomaly|' || borough || '|' || strftime(s, '%Y-%m-%dT%H:%M:%S.%gZ') || '|'
         || strftime(s + INTERVAL 4 HOUR, '%Y-%m-%dT%H:%M:%S.%gZ') AS doc_id,
       CASE WHEN departing - arriving > 5000 THEN 'index' ELSE 'delete' END AS action, borough,
       s AT TIME ZONE 'UTC' AS start, (s + INTERVAL 4 HOUR) AT TIME ZONE 'UTC' AS stop,
       arriving AS arriving_people_count, departing AS departing_people_count, departing - arriving AS diff
FROM counted
WHERE (arriving <> seen_arriving OR departing <> seen_departing)
  AND (departing - arriving > 5000 OR seen_departing - seen_arriving > 5000)"""

ALERT_SETTINGS_BACKTEST_SQL = _with(
    ZONES_CTE, classified_cte("coach_lines", "topic_partition * 1000000000000 + record_offset")
) + """,
marked AS (
  SELECT borough, date_trunc('hour', uts) AS h,
         CASE start_stop WHEN 0 THEN passenger_count WHEN 1 THEN -passenger_count ELSE 0 END AS people,
         max(uts) OVER (ORDER BY published_at, record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM accepted
),
judged AS (
  SELECT borough, h, delay_s, count(*) AS events, sum(people) AS people,
         coalesce(seen - to_seconds(delay_s) >= h + INTERVAL 1 HOUR, false) AS late
  FROM marked, (SELECT unnest([6, 60, 600, 3600, 14400]) AS delay_s) GROUP BY ALL
),
slid AS (
  SELECT borough, delay_s, window_hours, h - to_hours(k) AS s, sum(people) AS diff,
         sum(CASE WHEN late THEN 0 ELSE people END) AS seen_diff
  FROM judged, (SELECT unnest([1, 2, 4, 8, 24, 168]) AS window_hours), (SELECT unnest(range(168)) AS k)
  WHERE k < window_hours GROUP BY ALL
),
late_events AS (SELECT delay_s, sum(CASE WHEN late THEN events ELSE 0 END) AS late_events FROM judged GROUP BY ALL)
SELECT CAST(window_hours AS INTEGER) AS window_hours, CAST(threshold AS BIGINT) AS threshold, CAST(delay_s AS BIGINT) AS delay_s,
       CAST(any_value(late_events) AS BIGINT) AS late_events, count_if(diff > threshold)::BIGINT AS true_alerts,
       count_if(diff > threshold AND seen_diff <= threshold)::BIGINT AS missed_alerts,
       count_if(diff <= threshold AND seen_diff > threshold)::BIGINT AS false_alerts
FROM slid JOIN late_events USING (delay_s), (SELECT unnest([1000, 2500, 5000, 10000]) AS threshold)
GROUP BY window_hours, threshold, delay_s"""

ALERT_DESTINATIONS_SQL = _with(ZONES_CTE, classified_cte("coach_lines"), hourly_cte(), sliding_cte()) + """,
alerts AS (
  SELECT *, epoch(start) // 3600 - row_number() OVER (PARTITION BY borough ORDER BY start) AS island
  FROM sliding WHERE diff > 5000
),
episodes AS (SELECT borough, min(start) AS first_start, max(stop) AS last_stop FROM alerts GROUP BY borough, island),
ends AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id, start_stop ORDER BY ts, location_id, passenger_count) AS n
  FROM valid WHERE start_stop IN (0, 1)
)
SELECT e.borough, e.first_start, e.last_stop, a.borough AS to_borough, date_trunc('hour', a.uts) AT TIME ZONE 'UTC' AS arrival_hour,
       CAST(count(*) AS BIGINT) AS trips, CAST(sum(d.passenger_count) AS BIGINT) AS people
FROM episodes e JOIN ends d ON d.borough = e.borough AND d.ts >= e.first_start AND d.ts < e.last_stop AND d.start_stop = 0 AND d.n = 1
JOIN ends a ON a.trip_id = d.trip_id AND a.start_stop = 1 AND a.n = 1 AND a.ts >= d.ts
GROUP BY ALL"""
