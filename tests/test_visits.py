"""Sessions, paths and agents on hand-made requests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logweave.operators import ingest, visits

MIDNIGHT = dt.datetime(2031, 7, 2, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def reqs(spark):
    # Made up for the test: seconds from midnight, host and resource.
    rows = [
        (-600, "a", "/1"), (-1, "a", "/2"), (0, "a", "/3"), (1799, "a", "/3"), (3599, "a", "/4"), (3599, "a", "/5"),
        (5398, "a", ""), (0, "A", "/1"), (900, "b", "/1"), (2699, "b", "/2"), (90_000, "b", "/2"),
    ]
    table = spark.createDataFrame([(i, MIDNIGHT + dt.timedelta(seconds=s), h, r) for i, (s, h, r) in enumerate(rows)],
                                  "line_id long, ts timestamp, host string, resource string")
    return table.repartition(3)


def test_a_gap_of_exactly_half_an_hour_splits(reqs):
    start = F.unix_seconds("first_ts") - int(MIDNIGHT.timestamp())
    got = {(r.host, r.start): (r.requests, r.duration_s) for r in visits.host_sessions(reqs).withColumn("start", start).collect()}
    assert got == {("a", -600): (4, 2399), ("a", 3599): (3, 1799), ("A", 0): (1, 0), ("b", 900): (2, 1799), ("b", 90_000): (1, 0)}


def test_paths_stay_within_a_host_and_a_session(reqs):
    got = {(r.from_resource, r.to_resource): (r.transitions, r.hosts) for r in visits.page_transitions(reqs).collect()}
    assert got == {("/1", "/2"): (2, 2), ("/2", "/3"): (1, 1), ("/3", "/3"): (1, 1), ("/4", "/5"): (1, 1), ("/5", ""): (1, 1)}
    assert visits.page_transitions(reqs.limit(0)).count() == 0


def test_agents_are_read_from_the_end_of_the_line(spark):
    # Made-up tails of log lines after the status.
    tails = {
        '5 "-" "Mozilla/5.0 (X11; "quoted" part)"': ('Mozilla/5.0 (X11; "quoted" part)', 5), '7 "http://a b" ""': ("", 7),
        '- "-" "-"\r': ("-", 0), '9  "-" "two blanks"': (None, 0), "12": (None, 12), '3 "a" "b" ': (None, 0), '+4 "a" " b  c "': (" b  c ", 4),
    }
    lines = [(i, "s", None, f'h - - [01/Jul/2031:12:00:00 +0000] "GET / HTTP/1.0" 200 {t}') for i, t in enumerate(tails)]
    table = spark.createDataFrame(lines, "line_id long, server string, collected_at timestamp, line string")
    got = {r.line_id: (r.agent, r.agent_bytes) for r in ingest.requests(table, ["line_id", "agent", "agent_bytes"]).collect()}
    assert got == dict(enumerate(tails.values()))
