"""The log job on plain text files, and checks of single lines that tables of real logs do not hold."""

from __future__ import annotations

import datetime as dt

import pytest

from logweave.operators import servers
from logweave.plans import log_job, stream_queries

# Made up for the test: 12 equal requests in one second, one server error, an empty and a broken line.
LINES = ['a - - [01/Jul/2031:00:00:01 +0000] "GET /x HTTP/1.0" 200 5'] * 12 + [
    'b - - [02/Jul/2031:00:00:01 +0000] "GET /y HTTP/1.0" 503 5\r',
    "",
    "broken",
]
WANT = {"corrupt_lines": "2", "suspicious_hosts": "a", "avg_requests_per_day": "6"}


def _report(df) -> dict:
    return {r["metric"]: r["value"] for r in df.collect()}


def test_text_file_and_stream_give_hand_counted_report(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "one.log").write_bytes("\n".join(LINES[:7]).encode() + b"\n")
    assert stream_queries.run_text_stream_analysis(spark, str(folder), str(tmp_path / "s"), "5 days", ended=False) is None
    (folder / "two.log").write_bytes("\n".join(LINES[7:]).encode() + b"\n")
    batch = _report(log_job.run_text_log_analysis(spark, str(folder), str(tmp_path / "b")))
    assert WANT.items() <= batch.items()
    assert _report(stream_queries.run_text_stream_analysis(spark, str(folder), str(tmp_path / "s"), "5 days")) == batch


def test_reconciliation_fails_on_a_line_both_parsed_and_quarantined(spark):
    ts = dt.datetime(2031, 7, 1)
    rows = [("s", 1, ts, "x", None), ("s", 1, None, "x", "no_host")]
    df = spark.createDataFrame(rows, "server string, line_id long, ts timestamp, line string, error string")
    assert servers.ingest_reconciliation(df.limit(1)).first()["valid"] == 1
    with pytest.raises(Exception, match="neither parsed nor quarantined"):
        servers.ingest_reconciliation(df).collect()
