"""Sketch-based queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logweave.operators import ingest
from logweave.plans import log_queries
from logweave.sources import tables


@pytest.fixture(scope="module")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_visitors_within_three_sigma(spark, medium):
    est = {r["day"]: r["visitors"] for r in log_queries.approx_unique_visitors_per_day(spark, medium).collect()}
    exact = {r["day"]: r["visitors"] for r in log_queries.unique_visitors_per_day(spark, medium).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= max(2, 0.03 * n), day


def test_heavy_hitters_have_every_frequent_host_with_exact_counts(spark, medium):
    reqs = ingest.requests(tables.access_log(spark, medium), ["host"])
    counts = {r["host"]: r["n"] for r in reqs.groupBy("host").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    got = {r["host"]: r["requests"] for r in log_queries.approx_top_hosts(spark, medium).collect()}
    frequent = {h for h, n in counts.items() if h is not None and n >= 0.01 * total}
    assert frequent <= set(got)
    for host, n in got.items():
        assert n == counts[host] and n >= 0.005 * total


def test_byte_quantiles_have_small_rank_error(spark, medium):
    reqs = ingest.requests(tables.access_log(spark, medium), ["ts", "bytes"]).withColumn("day", F.to_date("ts"))
    got = log_queries.approx_bytes_quantiles(spark, medium)
    ranks = (
        reqs.join(got, "day")
        .groupBy("day")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("bytes") <= F.col("p50")).alias("le50"),
            F.count_if(F.col("bytes") < F.col("p50")).alias("lt50"),
        )
        .collect()
    )
    for r in ranks:
        assert r["lt50"] <= 0.5 * r["n"] + 1 and r["le50"] >= 0.5 * r["n"] - 1, r


@pytest.mark.parametrize(
    "approximate, exact, key, measure, share",
    [
        (log_queries.approx_top_resources, log_queries.top_resources, "resource", "requests", 0.01),
    ],
)
def test_frequent_values_have_exact_counts(spark, medium, approximate, exact, key, measure, share):
    got = {r[key]: r[measure] for r in approximate(spark, medium).collect()}
    counts = {r[key]: r[measure] for r in exact(spark, medium).collect()}
    if key == "resource":
        total = ingest.requests(tables.access_log(spark, medium), [key]).count()
    else:
        total = sum(counts.values())
    frequent = {v: n for v, n in counts.items() if n >= share * total}
    assert frequent and frequent.items() <= got.items()
    assert all(n >= share / 2 * total for n in got.values())
