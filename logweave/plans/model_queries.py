"""Learned analyses over the access log: bot scores, host clusters and a daily forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import ingest, models, traffic
from logweave.session import shared_dir, use_utc
from logweave.sources import tables


def _features(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    shared_dir(spark)
    reqs = ingest.requests(tables.access_log(spark, root), ["host", "ts", "status"])
    return models.host_features(reqs)


def bot_host_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Bot score in [0, 1] for every host, learned from analyst labels and traffic features."""
    features = _features(spark, root).checkpoint(eager=True)
    model = models.fit_bot_model(models.labelled(features, tables.host_labels(spark, root)))
    return models.bot_scores(model, features)


def host_profile_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Hosts grouped into ``k`` traffic-profile clusters by k-means."""
    return models.host_clusters(_features(spark, root).checkpoint(eager=True), k)


def daily_request_forecast(spark: SparkSession, root: str, horizon: int = 7) -> DataFrame:
    """Forecast of requests per UTC day for the ``horizon`` days after the log ends."""
    use_utc(spark)
    shared_dir(spark)
    reqs = ingest.requests(tables.access_log(spark, root), ["ts"])
    return models.daily_forecast(traffic.requests_per_day(reqs).checkpoint(eager=True), horizon)
