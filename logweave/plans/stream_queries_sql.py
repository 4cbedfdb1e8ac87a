"""Reference SQL (DuckDB dialect) for the streaming jobs whose final result is exact.

A finished stream must equal these batch results whatever the micro-batch
boundaries: the classified lines, the deduplicated lines, the running word
and corrupt counts, and the late requests.
"""

from logweave.plans.log_queries_sql import CORRUPT_LINE_COUNT_SQL, LOG_CTES, REDELIVERY_DEDUP_SQL
from logweave.plans.word_queries_sql import WORD_COUNT_SQL

# Every distinct line once: parsed columns for valid lines, line and error for corrupt ones.
CLASSIFIED_LINES_SQL = LOG_CTES + """
SELECT line_id, server, host, ts, method, resource, status, bytes,
       CAST(NULL AS VARCHAR) AS line, CAST(NULL AS VARCHAR) AS error
FROM requests
UNION ALL
SELECT line_id, server, NULL, CAST(NULL AS TIMESTAMP), NULL, NULL, CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), line, error
FROM quarantine"""

STREAM_DEDUP_SQL = REDELIVERY_DEDUP_SQL
RUNNING_WORD_COUNT_SQL = WORD_COUNT_SQL
RUNNING_CORRUPT_COUNT_SQL = CORRUPT_LINE_COUNT_SQL

# Requests whose UTC day had been passed by an earlier arrival (watermark delay 0).
LATE_REQUESTS_SQL = LOG_CTES + """,
arrivals AS (
    SELECT DISTINCT line_id, server, ts, collected_at AT TIME ZONE 'UTC' AS collected_at
    FROM classified WHERE error IS NULL
),
seen AS (
    SELECT *, max(ts) OVER (ORDER BY collected_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_ts
    FROM arrivals
)
SELECT line_id, server, ts, collected_at, seen_ts FROM seen
WHERE seen_ts >= CAST(ts AS DATE) + INTERVAL 1 DAY"""

TOP_HOSTS_PER_DAY_SQL = LOG_CTES + """,
counts AS (SELECT CAST(ts AS DATE) AS day, host, count(*) AS requests FROM requests GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, host) AS rank FROM counts)
SELECT day, rank, host, requests FROM ranked WHERE rank <= 20
"""

STREAM_STATUS_COUNTS_SQL = LOG_CTES + """
SELECT CAST(ts AS DATE) AS day, status, CAST(status // 100 AS INTEGER) AS status_class, count(*) AS requests
FROM requests GROUP BY 1, 2
"""
