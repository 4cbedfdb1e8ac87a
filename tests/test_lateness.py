"""The stepwise running maximum behind late requests equals a plain scan in arrival order."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from logweave.operators.lateness import late_requests

BASE = dt.datetime(2031, 7, 1)


def _rows(n: int, seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        arrived = BASE + dt.timedelta(seconds=rnd.choice([rnd.randint(0, 5 * 86400), 3600]))
        skew = dt.timedelta(seconds=rnd.randint(-2 * 86400, 3 * 86400))
        rows.append((i * 7 % (n + 3), f"s{i % 3}", arrived + skew, arrived))
    return rows


def _brute(rows, delay_s: int):
    order = sorted(rows, key=lambda r: (r[3], r[0]))
    seen, late = None, {}
    for line_id, server, ts, arrived in order:
        day_end = dt.datetime(ts.year, ts.month, ts.day) + dt.timedelta(days=1, seconds=delay_s)
        if seen is not None and seen >= day_end:
            late[line_id] = (line_id, server, ts, arrived, seen)
        seen = ts if seen is None else max(seen, ts)
    return late


@pytest.mark.parametrize("seed", [1, 3])
@pytest.mark.parametrize("delay_s", [0, 7200])
@pytest.mark.parametrize("bulk", [False, True])
def test_matches_scan(spark, seed, delay_s, bulk):
    """``bulk`` lets most rows arrive in the same instant."""
    rows = _rows(400, seed)
    if bulk:
        rows = [(i, s, ts, arrived if i % 9 == 0 else BASE + dt.timedelta(days=2)) for i, s, ts, arrived in rows]
    df = spark.createDataFrame(rows, "line_id long, server string, ts timestamp, collected_at timestamp")
    got = {r["line_id"]: tuple(r) for r in late_requests(df, delay_s).collect()}
    assert got == _brute(rows, delay_s)


def test_larger_delay_never_adds_rows(spark):
    rows = _rows(300, seed=5)
    df = spark.createDataFrame(rows, "line_id long, server string, ts timestamp, collected_at timestamp")
    counts = [late_requests(df, d).count() for d in (0, 3600, 86400, 5 * 86400)]
    assert counts == sorted(counts, reverse=True)
    assert counts[-1] == 0
