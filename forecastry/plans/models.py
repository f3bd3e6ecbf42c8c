"""Learned models with Spark MLlib: climate clusters, rain occurrence, next-day maximum.

Features are built with DataFrame aggregates; training runs MLlib's
distributed estimators. Supervised models are fitted on 80% of the rows with an outcome and
score every row, with ``held_out`` marking the 20% they never saw, so quality
can be measured on held-out rows. The split hashes each row's key, so it is
the same however often a partition is recomputed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastry.functions.time import epoch_to_date, epoch_to_iso
from forecastry.plans import latest as lt
from forecastry.plans.observations import forecast_items
from forecastry.storage import shared_root

SEED = 42


HELD_OUT_TENTHS = 2


def _split(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``held_out`` for about 20% of the rows, chosen by a hash of their key."""
    return df.withColumn("held_out", F.pmod(F.xxhash64(*keys), F.lit(10)) < HELD_OUT_TENTHS)


def _training_input(df: DataFrame) -> DataFrame:
    """Checkpoint model input to the shared folder.

    Estimators pass over their input many times (imputer, scaler, every
    optimiser iteration); the checkpoint computes the features once and cuts
    the lineage, so a lost executor reloads a block instead of recomputing
    the feature pipeline.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def location_climate(snapshots: DataFrame) -> DataFrame:
    """Per location: mean and spread of observed temperature, mean humidity, wind and rain."""
    obs = lt.observed_values(snapshots)
    return obs.groupBy("lat", "lng").agg(
        F.avg("temp").alias("temp_mean"), F.stddev_pop("temp").alias("temp_sd"),
        F.avg("humidity").cast("double").alias("humidity_mean"), F.avg("wind_speed").alias("wind_mean"),
        F.avg("rain").alias("rain_mean"), F.count("*").alias("hours"))


CLIMATE_FEATURES = ["temp_mean", "temp_sd", "humidity_mean", "wind_mean", "rain_mean"]


def climate_clusters(snapshots: DataFrame, k: int = 6) -> DataFrame:
    """Locations grouped by observed climate with k-means on standardised summaries."""
    feats = _training_input(location_climate(snapshots))
    imputed = [f"{c}_f" for c in CLIMATE_FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=CLIMATE_FEATURES, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster", maxIter=50),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select("lat", "lng", F.col("cluster").cast("int").alias("cluster"),
                                         "hours", *CLIMATE_FEATURES)


def _linear_margin(features: str, coefficients, intercept: float) -> F.Column:
    """intercept + coefficients . features, as a column expression over the assembled vector.

    Scoring with the fitted numbers keeps the work inside whole-stage codegen
    and keeps the fitted estimator (and its training summary, which refers to
    the session) out of every task closure.
    """
    values = vector_to_array(F.col(features))
    terms = [values[i] * F.lit(float(w)) for i, w in enumerate(coefficients.toArray()) if w != 0.0]
    margin = F.lit(float(intercept))
    for term in terms:
        margin = margin + term
    return margin


RAIN_FEATURES = ["lead", "f_pop", "f_rain", "f_temp", "f_humidity", "f_clouds", "f_dew_point", "f_wind_speed"]


def rain_occurrence_classifier(snapshots: DataFrame) -> DataFrame:
    """Logistic-regression probability of rain for every forecast hour, also of hours still to come.

    ``observed_rain`` is null for hours without an observation; those take no
    part in the fit.
    """
    feats = forecast_items(snapshots).select(
        "lat", "lng", "dt_epoch", F.col("lead").cast("double").alias("lead"), "f_pop", "f_rain", "f_temp",
        *[F.col(c).cast("double").alias(c) for c in ("f_humidity", "f_clouds")], "f_dew_point", "f_wind_speed")
    outcome = lt.observed_values(snapshots).select("lat", "lng", "dt_epoch",
                                            (F.col("rain") > 0).cast("double").alias("label"))
    data = _training_input(_split(feats.join(outcome, ["lat", "lng", "dt_epoch"], "left"),
                                  ["lat", "lng", "dt_epoch"]))
    imputed = [f"{c}_f" for c in RAIN_FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=RAIN_FEATURES, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.0),
    ])
    model = pipeline.fit(data.where(~F.col("held_out") & F.col("label").isNotNull()))
    logistic = model.stages[-1]
    scored = PipelineModel(model.stages[:-1]).transform(data)
    margin = _linear_margin("features", logistic.coefficients, logistic.intercept)
    return scored.select("lat", "lng", epoch_to_iso("dt_epoch").alias("dt"), F.col("lead").cast("int").alias("lead"),
                         (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("rain_probability"),
                         (F.col("label") > 0).alias("observed_rain"), "held_out")


DAY_FEATURES = ["temp_max", "temp_min", "temp_mean", "humidity_mean", "wind_mean", "rain_total", "hours"]


def next_day_max_temp_model(snapshots: DataFrame) -> DataFrame:
    """Linear regression of a location's next-day observed maximum from its observed day.

    The last day of each location has a prediction too; its ``next_day_max``
    is null and takes no part in the fit.
    """
    obs = lt.observed_values(snapshots).withColumn("date", epoch_to_date("dt_epoch"))
    days = obs.groupBy("lat", "lng", "date").agg(
        F.max("temp").alias("temp_max"), F.min("temp").alias("temp_min"), F.avg("temp").alias("temp_mean"),
        F.avg("humidity").cast("double").alias("humidity_mean"), F.avg("wind_speed").alias("wind_mean"),
        F.sum("rain").alias("rain_total"), F.count("*").cast("double").alias("hours"))
    nxt = days.select("lat", "lng", F.date_sub("date", 1).alias("date"), F.col("temp_max").alias("label"))
    data = _training_input(_split(days.join(nxt, ["lat", "lng", "date"], "left"), ["lat", "lng", "date"]))
    imputed = [f"{c}_f" for c in DAY_FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=DAY_FEATURES, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.0),
    ])
    model = pipeline.fit(data.where(~F.col("held_out") & F.col("label").isNotNull()))
    linear = model.stages[-1]
    scored = PipelineModel(model.stages[:-1]).transform(data)
    return scored.select(
        "lat", "lng", "date", F.col("temp_max").alias("today_max"), F.col("label").alias("next_day_max"),
        _linear_margin("features", linear.coefficients, linear.intercept).alias("predicted_next_day_max"),
        "held_out")
