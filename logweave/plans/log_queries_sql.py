"""Reference SQL (DuckDB dialect) for the log analyses, used to test them.

The SQL re-states the parse rules with regular expressions over the raw
``access_log`` table, independently of the Spark parser, and each constant
computes the same result as the function of the same name in
``log_queries``. Timestamps are UTC instants without a zone.
"""

# Shared steps: strip one trailing CR, parse, classify, and keep one row per line_id.
LOG_CTES = r"""
WITH scan AS (
    SELECT line_id, server, collected_at,
           CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
    FROM access_log
),
cut AS (
    SELECT *,
           regexp_extract(line, '^([^ ]*) ', 1) AS host_text,
           regexp_extract(line, '^[^\[\]]*\[([^\]]*)\]', 1) AS time_text,
           regexp_matches(line, '^[^\[\]]*\[[^\]]*\]') AS has_time,
           regexp_matches(line, '^[^"]*"[^"]*"') AS has_request,
           rtrim(regexp_extract(line, '(?s)^[^"]*"([^"]*)"', 1), ' ') AS request,
           regexp_extract(line, '(?s)^[^"]*"[^"]*"(.*)$', 1) AS tail
    FROM scan
),
fields AS (
    SELECT *,
           string_split(request, ' ') AS words,
           strpos(tail, ' ') > 0 AS tail_has_space,
           regexp_matches(tail, '(?s)^[^ ]* [^ ]* .') AS tail_ok,
           regexp_extract(tail, '(?s)^[^ ]* ([^ ]*) ', 1) AS status_text,
           regexp_extract(tail, '(?s)^[^ ]* [^ ]* (.*)$', 1) AS bytes_text,
           CASE WHEN regexp_matches(time_text, '^[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$')
                THEN try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' END AS ts_parsed
    FROM cut
),
classified AS (
    SELECT line_id, server, collected_at, line,
           CASE WHEN line IS NULL OR strpos(line, ' ') = 0 THEN 'no_host'
                WHEN NOT has_time THEN 'no_timestamp'
                WHEN NOT has_request THEN 'no_request'
                WHEN len(words) < 2 THEN 'short_request'
                WHEN tail_has_space AND NOT tail_ok THEN 'short_tail'
                WHEN ts_parsed IS NULL THEN 'bad_timestamp'
           END AS error,
           host_text AS host, ts_parsed AS ts, words[1] AS method, words[2] AS resource,
           CASE WHEN tail_has_space AND regexp_matches(status_text, '^[+-]?[0-9]+$')
                THEN coalesce(try_cast(status_text AS INTEGER), 0) ELSE 0 END AS status,
           CASE WHEN tail_has_space AND regexp_matches(bytes_text, '^[+-]?[0-9]+$')
                THEN coalesce(try_cast(bytes_text AS BIGINT), 0) ELSE 0 END AS bytes,
           CASE WHEN tail_has_space AND regexp_matches(left(bytes_text, length(bytes_text) - 1), '^[+-]?[0-9]+$')
                THEN coalesce(try_cast(left(bytes_text, length(bytes_text) - 1) AS INTEGER), 0) ELSE 0 END AS legacy_bytes,
           right(time_text, 5) AS "offset"
    FROM fields
),
requests AS (
    SELECT DISTINCT line_id, server, host, ts, method, resource, status, bytes
    FROM classified WHERE error IS NULL
),
quarantine AS (
    SELECT DISTINCT line_id, server, line, error FROM classified WHERE error IS NOT NULL
),
daily AS (
    SELECT CAST(ts AS DATE) AS day, count(*) AS requests FROM requests GROUP BY 1
),
daily_visitors AS (
    SELECT CAST(ts AS DATE) AS day, count(DISTINCT host) AS visitors FROM requests GROUP BY 1
),
errors_per_period AS (
    SELECT 'from ' || strftime(DATE '1970-01-01' + CAST(30 * p AS INTEGER), '%Y-%m-%d')
           || ' to ' || strftime(DATE '1970-01-01' + CAST(30 * p + 30 AS INTEGER), '%Y-%m-%d') AS period,
           errors
    FROM (SELECT floor(epoch(ts) / (30 * 86400)) AS p, count(*) AS errors
          FROM requests WHERE status >= 500 GROUP BY 1)
),
bursts AS (
    SELECT host, date_trunc('second', ts) AS window_start, count(*) AS requests
    FROM requests GROUP BY 1, 2 HAVING count(*) >= 10
)
"""

LOG_SCAN_SQL = LOG_CTES + "SELECT line_id, server, line, collected_at AT TIME ZONE 'UTC' AS collected_at FROM scan"

LOG_INGEST_SQL = LOG_CTES + "SELECT * FROM requests"

LOG_INGEST_LEGACY_BYTES_SQL = LOG_CTES + """
SELECT DISTINCT line_id, server, host, ts, method, resource, status, legacy_bytes AS bytes
FROM classified WHERE error IS NULL"""

LOG_QUARANTINE_SQL = LOG_CTES + "SELECT * FROM quarantine"

REDELIVERY_DEDUP_SQL = """
SELECT DISTINCT line_id, server, log_file, line, collected_at AT TIME ZONE 'UTC' AS collected_at FROM access_log"""

SERVER_ERROR_ROWS_SQL = LOG_CTES + "SELECT * FROM requests WHERE status >= 500"

REQUESTS_PER_DAY_SQL = LOG_CTES + "SELECT day, requests FROM daily"

UNIQUE_VISITORS_PER_DAY_SQL = LOG_CTES + "SELECT day, visitors FROM daily_visitors"

SERVER_ERRORS_PER_PERIOD_SQL = LOG_CTES + "SELECT period, errors FROM errors_per_period"

REQUEST_BURSTS_SQL = LOG_CTES + "SELECT host, window_start, requests FROM bursts"

SUSPICIOUS_HOSTS_SQL = LOG_CTES + "SELECT DISTINCT host FROM bursts"

AVG_REQUESTS_PER_DAY_SQL = LOG_CTES + """
SELECT CAST(CASE WHEN count(*) > 0 THEN sum(requests) // count(*) END AS BIGINT) AS avg_requests FROM daily"""

UNIQUE_VISITOR_RANGE_SQL = LOG_CTES + """
SELECT CAST(min(visitors) AS BIGINT) AS min_visitors, CAST(max(visitors) AS BIGINT) AS max_visitors FROM daily_visitors"""

CORRUPT_LINE_COUNT_SQL = LOG_CTES + "SELECT count(*) AS corrupt_lines FROM quarantine"

TRAFFIC_REPORT_SQL = LOG_CTES + """
SELECT 'avg_requests_per_day' AS metric, CAST(NULL AS VARCHAR) AS period,
       CAST(CASE WHEN count(*) > 0 THEN sum(requests) // count(*) END AS VARCHAR) AS value FROM daily
UNION ALL SELECT 'min_daily_visitors', NULL, CAST(min(visitors) AS VARCHAR) FROM daily_visitors
UNION ALL SELECT 'max_daily_visitors', NULL, CAST(max(visitors) AS VARCHAR) FROM daily_visitors
UNION ALL SELECT 'suspicious_hosts', NULL, coalesce(string_agg(host, ', ' ORDER BY host COLLATE C), '')
          FROM (SELECT DISTINCT host FROM bursts)
UNION ALL SELECT 'corrupt_lines', NULL, CAST(count(*) AS VARCHAR) FROM quarantine
UNION ALL SELECT 'server_errors', period, CAST(errors AS VARCHAR) FROM errors_per_period"""

CORRUPT_REASON_COUNTS_SQL = LOG_CTES + "SELECT server, error, count(*) AS lines FROM quarantine GROUP BY 1, 2"

INGEST_RECONCILIATION_SQL = LOG_CTES + """
SELECT server, CAST(sum(n) AS BIGINT) AS rows, count(*) AS lines,
       count(*) FILTER (WHERE error IS NULL) AS valid, count(*) FILTER (WHERE error IS NOT NULL) AS corrupt,
       CAST(sum(n) - count(*) AS BIGINT) AS copies, count(*) FILTER (WHERE line IS NULL) AS null_lines
FROM (SELECT server, line_id, count(*) AS n, any_value(error) AS error, any_value(line) AS line
      FROM classified GROUP BY 1, 2)
GROUP BY 1"""

UNKNOWN_SERVER_LINES_SQL = """
SELECT server, count(DISTINCT line_id) AS lines, min(collected_at) AT TIME ZONE 'UTC' AS first_collected,
       max(collected_at) AT TIME ZONE 'UTC' AS last_collected
FROM access_log WHERE server NOT IN (SELECT server FROM log_servers) GROUP BY 1"""

RETIRED_SERVER_LINES_SQL = LOG_CTES + """
SELECT r.server, count(*) AS requests, min(r.ts) AS first_ts, max(r.ts) AS last_ts
FROM requests r JOIN log_servers s ON r.server = s.server
WHERE s.retired_at IS NOT NULL AND r.ts >= s.retired_at AT TIME ZONE 'UTC'
GROUP BY 1"""

OFFSET_AUDIT_SQL = LOG_CTES + """
SELECT o.server, o."offset", count(*) AS requests, min(o.ts) AS first_ts, max(o.ts) AS last_ts,
       any_value(o."offset" = s.utc_offset) AS registered
FROM (SELECT DISTINCT line_id, server, "offset", ts FROM classified WHERE error IS NULL) o
LEFT JOIN log_servers s ON o.server = s.server
GROUP BY 1, 2"""

ARRIVAL_LAG_PER_SERVER_SQL = LOG_CTES + """
SELECT server, count(*) AS requests,
       quantile_disc(lag, 0.5) AS p50_lag_s, quantile_disc(lag, 0.99) AS p99_lag_s, max(lag) AS max_lag_s
FROM (SELECT DISTINCT line_id, server,
             (epoch_us(collected_at) - epoch_us(ts AT TIME ZONE 'UTC')) / 1e6 AS lag
      FROM classified WHERE error IS NULL)
GROUP BY 1"""

REQUESTS_PER_SITE_DAY_SQL = LOG_CTES + """
SELECT s.site, CAST(r.ts AS DATE) AS day, count(*) AS requests, count(DISTINCT r.host) AS visitors
FROM requests r LEFT JOIN log_servers s ON r.server = s.server GROUP BY 1, 2"""

REQUESTS_PER_SERVER_DAY_SQL = LOG_CTES + """
SELECT server, CAST(ts AS DATE) AS day, count(*) AS requests FROM requests GROUP BY 1, 2"""

UNIQUE_VISITORS_PER_PERIOD_SQL = LOG_CTES + """
SELECT 'from ' || strftime(DATE '1970-01-01' + CAST(30 * p AS INTEGER), '%Y-%m-%d')
       || ' to ' || strftime(DATE '1970-01-01' + CAST(30 * p + 30 AS INTEGER), '%Y-%m-%d') AS period,
       visitors, requests
FROM (SELECT floor(epoch(ts) / (30 * 86400)) AS p, count(DISTINCT host) AS visitors, count(*) AS requests
      FROM requests GROUP BY 1)"""

UNIQUE_VISITORS_TOTAL_SQL = LOG_CTES + "SELECT count(DISTINCT host) AS visitors FROM requests"

REQUESTS_PER_HOUR_SQL = LOG_CTES + """
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS requests, count(*) FILTER (WHERE status >= 500) AS errors
FROM requests GROUP BY 1"""

SERVER_ERRORS_PER_DAY_SQL = LOG_CTES + """
SELECT server, CAST(ts AS DATE) AS day, count(*) AS errors FROM requests WHERE status >= 500 GROUP BY 1, 2"""

STATUS_COUNTS_PER_DAY_SQL = LOG_CTES + """
SELECT CAST(ts AS DATE) AS day, status, count(*) AS requests FROM requests GROUP BY 1, 2"""

BYTES_PER_DAY_SQL = LOG_CTES + """
SELECT CAST(ts AS DATE) AS day, CAST(sum(bytes) AS BIGINT) AS bytes, count(*) AS requests,
       count(*) FILTER (WHERE bytes = 0) AS zero_byte_requests
FROM requests GROUP BY 1"""

ERROR_RATE_PER_DAY_SQL = LOG_CTES + """
SELECT CAST(ts AS DATE) AS day, count(*) AS requests, count(*) FILTER (WHERE status >= 500) AS errors,
       count(*) FILTER (WHERE status >= 500) / count(*) AS error_rate
FROM requests GROUP BY 1"""

NEW_VISITORS_PER_DAY_SQL = LOG_CTES + """
SELECT v.day, v.visitors, coalesce(f.new_visitors, 0) AS new_visitors
FROM daily_visitors v
LEFT JOIN (SELECT CAST(first_ts AS DATE) AS day, count(*) AS new_visitors
           FROM (SELECT host, min(ts) AS first_ts FROM requests GROUP BY 1) GROUP BY 1) f ON v.day = f.day"""

METHOD_COUNTS_SQL = LOG_CTES + """
SELECT method, count(*) AS requests, count(DISTINCT host) AS visitors FROM requests GROUP BY 1"""

PEAK_SECOND_PER_DAY_SQL = LOG_CTES + """
SELECT CAST(second AS DATE) AS day, max(n) AS peak_requests, arg_min(second, struct_pack(neg := -n, s := second)) AS peak_second
FROM (SELECT date_trunc('second', ts) AS second, count(*) AS n FROM requests GROUP BY 1)
GROUP BY 1"""

BURST_ALERTS_PER_DAY_SQL = LOG_CTES + """
SELECT CAST(window_start AS DATE) AS day, count(*) AS alerts, count(DISTINCT host) AS hosts,
       CAST(sum(requests) AS BIGINT) AS requests
FROM bursts GROUP BY 1"""

BURST_EPISODES_SQL = LOG_CTES + """
SELECT host, min(window_start) AS start, max(window_start) + INTERVAL 1 SECOND AS "end",
       CAST(count(*) AS INTEGER) AS seconds, CAST(sum(requests) AS BIGINT) AS requests
FROM (SELECT *, epoch(window_start) - row_number() OVER (PARTITION BY host ORDER BY window_start) AS run FROM bursts)
GROUP BY host, run"""

HOST_DAILY_ACTIVITY_SQL = LOG_CTES + """
SELECT host, CAST(ts AS DATE) AS day, count(*) AS requests, count(*) FILTER (WHERE status >= 500) AS errors,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM requests GROUP BY 1, 2"""

HOST_PEAK_SECOND_SQL = LOG_CTES + """
SELECT host, CAST(sum(n) AS BIGINT) AS requests, max(n) AS peak_requests,
       arg_min(second, struct_pack(neg := -n, s := second)) AS peak_second
FROM (SELECT host, date_trunc('second', ts) AS second, count(*) AS n FROM requests GROUP BY 1, 2)
GROUP BY 1"""

TOP_HOSTS_SQL = LOG_CTES + """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, host COLLATE C) AS INTEGER) AS rank, host, requests,
       requests / (SELECT count(*) FROM requests) AS share
FROM (SELECT host, count(*) AS requests FROM requests GROUP BY 1)
QUALIFY rank <= 20"""

TOP_RESOURCES_SQL = LOG_CTES + """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, resource COLLATE C) AS INTEGER) AS rank, resource, requests, visitors
FROM (SELECT resource, count(*) AS requests, count(DISTINCT host) AS visitors FROM requests GROUP BY 1)
QUALIFY rank <= 20"""

LABELLED_HOST_TRAFFIC_SQL = LOG_CTES + """
SELECT l.host, l.label, coalesce(t.requests, 0) AS requests, coalesce(t.active_days, 0) AS active_days,
       coalesce(b.alerts, 0) AS alerts, coalesce(p.peak_requests, 0) AS peak_requests
FROM host_labels l
LEFT JOIN (SELECT host, count(*) AS requests, count(DISTINCT CAST(ts AS DATE)) AS active_days FROM requests GROUP BY 1) t
       ON l.host = t.host
LEFT JOIN (SELECT host, count(*) AS alerts FROM bursts GROUP BY 1) b ON l.host = b.host
LEFT JOIN (SELECT host, max(n) AS peak_requests
           FROM (SELECT host, date_trunc('second', ts), count(*) AS n FROM requests GROUP BY 1, 2) GROUP BY 1) p
       ON l.host = p.host"""

BURST_RULE_VS_LABELS_SQL = LOG_CTES + """
SELECT label, host IN (SELECT host FROM bursts) AS flagged, count(*) AS hosts FROM host_labels GROUP BY 1, 2"""

RESOURCE_WORD_COUNT_SQL = LOG_CTES + """
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(lower(resource), '[a-z0-9_]+')) AS word FROM requests)
GROUP BY 1"""

TEXT_EXPORT_SQL = LOG_CTES + "SELECT CAST(visitors AS VARCHAR) AS line FROM daily_visitors"

# Days more than three population standard deviations from the mean of all days.
DAILY_REQUEST_ANOMALIES_SQL = LOG_CTES + """,
stats AS (
    SELECT day, requests, avg(requests) OVER () AS m, stddev_pop(requests) OVER () AS s, count(*) OVER () AS n
    FROM daily
)
SELECT day, requests, (requests - m) / s AS z FROM stats
WHERE n >= 2 AND s > 0 AND abs(requests - m) > 3 * s"""
