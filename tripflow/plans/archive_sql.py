"""Reference SQL (DuckDB dialect) for the archive jobs of ``archive.py``."""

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

ARCHIVE_HEADER_SKIP_SQL = "SELECT file_path, line_no, line FROM archive_lines WHERE line_no > 5"

ARCHIVE_ORDER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY file_path, line_no) AS BIGINT) AS seq, file_path, line_no
FROM archive_lines"""

HISTORY_BACKFILL_SQL = (
    _with(
        ZONES_CTE,
        classified_cte("archive_lines", "file_path || ':' || CAST(line_no AS VARCHAR)", "NULL::TIMESTAMPTZ"),
        hourly_cte(),
        RUNNING_CTE,
    )
    + STATE_DOC_SELECT
    + " FROM running"
)

HISTORY_BACKFILL_ANOMALIES_SQL = (
    _with(
        ZONES_CTE,
        classified_cte("archive_lines", "file_path || ':' || CAST(line_no AS VARCHAR)", "NULL::TIMESTAMPTZ"),
        hourly_cte(),
        sliding_cte(),
    )
    + ANOMALY_DOC_SELECT
    + " FROM sliding WHERE diff > 5000"
)
