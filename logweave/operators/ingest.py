"""Ingest: split delivered lines into typed requests and quarantined lines.

Redelivered copies share a line_id and are identical, so the parse runs on
every delivered row and the copies are removed afterwards, on the narrow
parsed columns only. Because copies are identical, removing them is a
``distinct`` over those columns: a hash aggregate with no buffers, combined
map-side, so copies that meet in one task never cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.parse import classify_lines

REQUEST_COLUMNS = ["line_id", "server", "host", "ts", "method", "resource", "status", "bytes"]
QUARANTINE_COLUMNS = ["line_id", "server", "line", "error"]
CLASSIFIED_COLUMNS = REQUEST_COLUMNS + ["line", "error"]


def classify(lines: DataFrame) -> DataFrame:
    """Every delivered row, parsed, copies included."""
    return classify_lines(lines.select("line_id", "server", "collected_at", "line"))


def classified_rows(lines: DataFrame) -> DataFrame:
    """Every row of ``lines``: valid ones carry parsed columns, corrupt ones line and error."""
    c = classify(lines)
    return c.select(*REQUEST_COLUMNS, F.when(c.error.isNotNull(), c.line).alias("line"), "error")


def classified_log(lines: DataFrame) -> DataFrame:
    """As ``classified_rows``, but one row per line_id."""
    return classified_rows(lines).distinct()


def requests(lines: DataFrame, columns: list[str] | None = None, dedup: bool = True) -> DataFrame:
    """Parsed requests: one row per valid line_id.

    ``columns`` narrows the output before copies are removed, so the shuffle
    carries only what the caller needs. With ``dedup=False`` copies stay,
    which is exact and cheaper for results that copies cannot change, such
    as distinct hosts or earliest times.
    """
    columns = REQUEST_COLUMNS if columns is None else columns
    keep = columns if "line_id" in columns or not dedup else ["line_id", *columns]
    rows = classify(lines).where(F.col("error").isNull()).select(*keep)
    if dedup:
        rows = rows.distinct().select(*columns)
    return rows


def log_ingest(lines: DataFrame) -> DataFrame:
    """Typed requests under the lenient parse rules; corrupt lines are left out."""
    return requests(lines)


def log_ingest_legacy_bytes(lines: DataFrame) -> DataFrame:
    """As log_ingest, but with legacy byte counts.

    The legacy reading drops the last character of the byte field and needs
    a 32-bit value, so 1839 gives 183 and a one-character field gives 0.
    """
    c = classify(lines).where(F.col("error").isNull())
    return c.select(*REQUEST_COLUMNS[:-1], F.col("legacy_bytes").alias("bytes")).distinct()


def log_quarantine(lines: DataFrame) -> DataFrame:
    """Every corrupt line_id once, with the reason its parse failed."""
    return classify(lines).where(F.col("error").isNotNull()).select(*QUARANTINE_COLUMNS).distinct()


def server_error_rows(reqs: DataFrame, floor: int = 500) -> DataFrame:
    """Requests whose status is ``floor`` or more, with no upper bound."""
    return reqs.where(F.col("status") >= floor)
