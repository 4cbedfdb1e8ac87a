"""Reference SQL (DuckDB dialect) for ``visit_queries``, by plain scans over each host's requests."""

from logweave.plans.log_queries_sql import LOG_CTES

SESSION_CTES = LOG_CTES + """,
steps AS (
    SELECT host, ts, line_id, resource,
           coalesce(ts - lag(ts) OVER w >= INTERVAL 30 MINUTE, true) AS opens,
           lead(resource) OVER w AS to_resource, lead(ts) OVER w AS to_ts
    FROM requests WINDOW w AS (PARTITION BY host ORDER BY ts, line_id)
),
sessions AS (
    SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY host ORDER BY ts, line_id) AS session FROM steps
)
"""

HOST_SESSION_LENGTHS_SQL = SESSION_CTES + """
SELECT host, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS requests,
       CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS duration_s
FROM sessions GROUP BY host, session
"""

PAGE_TRANSITIONS_SQL = SESSION_CTES + """
SELECT resource AS from_resource, to_resource, count(*) AS transitions, count(DISTINCT host) AS hosts
FROM steps WHERE to_ts - ts < INTERVAL 30 MINUTE GROUP BY 1, 2
"""

VISITOR_RETENTION_SQL = LOG_CTES + """,
days AS (SELECT DISTINCT host, CAST(ts AS DATE) AS day FROM requests),
cohorts AS (SELECT host, day, min(day) OVER (PARTITION BY host) AS first_day FROM days),
counted AS (SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS visitors FROM cohorts GROUP BY 1, 2)
SELECT c.first_day, c.days_later, c.visitors, c.visitors / f.visitors AS share
FROM counted c JOIN counted f ON f.first_day = c.first_day AND f.days_later = 0
"""

RESOURCE_ERROR_HOTSPOTS_SQL = LOG_CTES + """,
counts AS (
    SELECT floor(epoch(ts) / (30 * 86400)) AS p, resource, count(*) AS errors FROM requests WHERE status >= 500 GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY errors DESC, resource) AS rank FROM counts)
SELECT 'from ' || strftime(DATE '1970-01-01' + CAST(30 * p AS INTEGER), '%Y-%m-%d')
       || ' to ' || strftime(DATE '1970-01-01' + CAST(30 * p + 30 AS INTEGER), '%Y-%m-%d') AS period,
       rank, resource, errors
FROM ranked WHERE rank <= 20
"""

AGENT_TRAFFIC_SQL = LOG_CTES + r""",
tails AS (
    SELECT DISTINCT f.line_id, f.bytes_text, f.tail_has_space AND regexp_matches(f.bytes_text, '(?s)^[^ ]+ "[^"]*" ".*"$') AS combined
    FROM fields f
),
agents AS (
    SELECT r.*, CASE WHEN combined THEN regexp_extract(bytes_text, '(?s)^[^ ]+ "[^"]*" "(.*)"$', 1) END AS agent,
           CASE WHEN NOT combined THEN bytes
                WHEN regexp_matches(split_part(bytes_text, ' ', 1), '^[+-]?[0-9]+$')
                THEN coalesce(try_cast(split_part(bytes_text, ' ', 1) AS BIGINT), 0) ELSE 0 END AS sent
    FROM requests r JOIN tails USING (line_id)
)
SELECT agent, count(*) AS requests, count(DISTINCT host) AS hosts, count(*) FILTER (status >= 500) AS errors, CAST(sum(sent) AS BIGINT) AS bytes
FROM agents GROUP BY agent
"""
