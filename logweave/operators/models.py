"""Learned views of the traffic: host features, a bot score, host clusters, a daily forecast.

Features come from two hash aggregates: requests per host and clock second,
then per host. Both combine map-side, so the dominant crawler is summed
inside each task before its rows meet. Models are Spark ML estimators
trained on one row per labelled host (or per day), and applied to every
host as ordinary column expressions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.timebuckets import utc_day, utc_second
from logweave.operators.traffic import BURST_THRESHOLD, ERROR_FLOOR

FEATURES = [
    "log_requests",
    "log_peak_requests",
    "log_active_seconds",
    "log_active_days",
    "requests_per_second",
    "burst_seconds",
    "error_share",
    "client_error_share",
]


def host_features(reqs: DataFrame) -> DataFrame:
    """One row per host: request volume, burstiness, spread over time and error shares."""
    per_second = reqs.groupBy("host", utc_second("ts").alias("second")).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("status") >= ERROR_FLOOR).alias("server_errors"),
        F.count_if((F.col("status") >= 400) & (F.col("status") < ERROR_FLOOR)).alias("client_errors"),
    )
    per_host = per_second.groupBy("host").agg(
        F.sum("n").alias("requests"),
        F.max("n").alias("peak_requests"),
        F.count("*").alias("active_seconds"),
        F.count_distinct(utc_day("second")).alias("active_days"),
        F.count_if(F.col("n") >= BURST_THRESHOLD).alias("burst_seconds"),
        F.sum("server_errors").alias("server_errors"),
        F.sum("client_errors").alias("client_errors"),
    )
    return per_host.select(
        "host",
        "requests",
        "peak_requests",
        F.log1p("requests").alias("log_requests"),
        F.log1p("peak_requests").alias("log_peak_requests"),
        F.log1p("active_seconds").alias("log_active_seconds"),
        F.log1p("active_days").alias("log_active_days"),
        (F.col("requests") / F.col("active_seconds")).alias("requests_per_second"),
        F.log1p("burst_seconds").alias("burst_seconds"),
        (F.col("server_errors") / F.col("requests")).alias("error_share"),
        (F.col("client_errors") / F.col("requests")).alias("client_error_share"),
    )


def _assembled(features: list[str]) -> list:
    return [
        VectorAssembler(inputCols=features, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
    ]


def labelled(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Hosts with both traffic and a verdict; ``label`` is 1.0 for bot."""
    verdicts = labels.select("host", F.when(F.col("label") == "bot", 1.0).otherwise(0.0).alias("label"))
    return features.join(verdicts, "host")


def fit_bot_model(training: DataFrame, reg: float = 0.01):
    """Fit the bot score with both labels weighing the same in total.

    Otherwise the share of bots among the labelled hosts would shift every
    score, and scores of models fitted on different hosts could not be compared.
    """
    rows, bots = training.agg(F.count("*"), F.sum("label")).first()
    share = F.when(F.col("label") == 1.0, float(bots or 0)).otherwise(float(rows - (bots or 0)))
    weighted = training.withColumn("weight", F.lit(rows / 2) / share)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=reg, maxIter=200)
    return Pipeline(stages=[*_assembled(FEATURES), lr]).fit(weighted)


def bot_scores(model, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select("host", vector_to_array("probability")[1].alias("score"))


def host_clusters(features: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 1000, tol: float = 1e-6) -> DataFrame:
    """K-means over the standardized host features, run until centres move less than ``tol``.

    Fails if they still move after ``max_iter`` rounds, rather than return
    clusters that have not settled.
    """
    kmeans = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter, tol=tol)
    model = Pipeline(stages=[*_assembled(FEATURES), kmeans]).fit(features)
    if model.stages[-1].summary.numIter >= max_iter:
        raise RuntimeError(f"clusters have not settled after {max_iter} rounds")
    return model.transform(features).select("host", F.col("cluster").cast("int"), "requests", "peak_requests")


def daily_forecast(daily: DataFrame, horizon: int = 7) -> DataFrame:
    """Requests for the ``horizon`` days after the last day: a linear trend plus a weekday effect.

    Trained on the daily table (one row per day with traffic); the future
    days are generated from the last day with ``sequence``.
    """
    def shaped(df: DataFrame) -> DataFrame:
        return df.withColumn("t", F.unix_date("day").cast("double")).withColumn(
            "weekday", (F.dayofweek("day") - 1).cast("double")
        )

    stages = [
        OneHotEncoder(inputCols=["weekday"], outputCols=["weekday_vec"], dropLast=True),
        VectorAssembler(inputCols=["t", "weekday_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="requests", regParam=0.0),
    ]
    train = shaped(daily.select("day", F.col("requests").cast("double")))
    model = Pipeline(stages=stages).fit(train)
    last = daily.agg(F.max("day").alias("last"))
    future = last.select(
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("day")
    ).where(F.col("day").isNotNull())
    predicted = model.transform(shaped(future))
    return predicted.select(
        "day",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_requests"),
        F.row_number().over(Window.orderBy("day")).alias("days_ahead"),
    )
