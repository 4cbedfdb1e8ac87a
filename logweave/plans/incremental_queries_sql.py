"""Reference SQL (DuckDB dialect) for the incremental loads: one load of everything."""

from logweave.plans.log_queries_sql import LOG_CTES, LOG_INGEST_SQL, REQUESTS_PER_DAY_SQL

LOADED_REQUESTS_SQL = LOG_INGEST_SQL
UPSERTED_DAILY_COUNTS_SQL = REQUESTS_PER_DAY_SQL
REQUESTS_BY_DAY_SQL = LOG_CTES + "SELECT *, CAST(ts AS DATE) AS day FROM requests"

