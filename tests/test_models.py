"""Learned analyses: bot scores on held-out hosts, cluster coverage, forecasts of held-out days."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logweave.operators import ingest, models
from logweave.plans import model_queries
from logweave.sources import tables


@pytest.fixture(scope="module")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


def roc_area(scored: list[tuple[float, bool]]) -> float:
    """Chance that a bot scores above a human; ties count half."""
    bots, humans = ([s for s, is_bot in scored if is_bot == kind] for kind in (True, False))
    return sum((b > h) + (b == h) / 2 for b in bots for h in humans) / (len(bots) * len(humans))


def test_bot_score_ranks_held_out_hosts_like_their_peak(spark, data_root):
    large = os.path.join(data_root, "sf0.1")
    reqs = ingest.requests(tables.access_log(spark, large), ["host", "ts", "status"])
    data = models.labelled(models.host_features(reqs), tables.host_labels(spark, large)).cache()
    fold = F.abs(F.hash("host")) % 5
    by_score, by_peak = [], []
    for held in range(5):
        test = data.where(fold == held)
        scores = models.bot_scores(models.fit_bot_model(data.where(fold != held)), test)
        for r in scores.join(test.select("host", "label", "peak_requests"), "host").collect():
            by_score.append((r["score"], r["label"] == 1.0))
            by_peak.append((r["peak_requests"], r["label"] == 1.0))
    data.unpersist()
    assert roc_area(by_score) >= roc_area(by_peak) - 0.02


def test_forecast_of_held_out_days(spark):
    """A made-up series with a trend and busy weekdays: the days after it are known."""
    first = dt.date(2031, 7, 1)
    days = [first + dt.timedelta(days=i) for i in range(42)]
    series = {d: 1000 + 10 * i + (300 if d.weekday() < 5 else 0) for i, d in enumerate(days)}
    known = spark.createDataFrame([(d, series[d]) for d in days[:35]], "day date, requests long")
    got = {r["day"]: r["forecast_requests"] for r in models.daily_forecast(known, 7).collect()}
    assert got == pytest.approx({d: series[d] for d in days[35:]}, rel=1e-3)


def test_every_host_gets_one_cluster(spark, medium):
    got = model_queries.host_profile_clusters(spark, medium, k=4)
    hosts = ingest.requests(tables.access_log(spark, medium), ["host"]).select("host").distinct().count()
    assert got.count() == hosts == got.select("host").distinct().count()
    assert {r["cluster"] for r in got.select("cluster").distinct().collect()} <= set(range(4))


def test_forecast_covers_the_days_after_the_log(spark, medium):
    got = model_queries.daily_request_forecast(spark, medium, horizon=7).orderBy("day").collect()
    last = ingest.requests(tables.access_log(spark, medium), ["ts"]).agg(F.max(F.to_date("ts"))).first()[0]
    assert [r["day"] for r in got] == [last + dt.timedelta(days=i) for i in range(1, 8)]
    assert [r["days_ahead"] for r in got] == list(range(1, 8))
    assert all(r["forecast_requests"] >= 0 for r in got)
