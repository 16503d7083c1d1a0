"""Models trained on the report archive with Spark ML."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.operators.approaches import with_landings
from touchdown.operators.learn import held_out, null_aware_features
from touchdown.operators.sessions import archive_reports, with_event_time
from touchdown.plans import common
from touchdown.settings import run_dir

GROUND_FEATURES = ["baro_altitude", "geo_altitude", "velocity", "vertical_rate"]
ETA_FEATURES = ["baro_altitude", "geo_altitude", "velocity", "vertical_rate", "heading", "latitude", "longitude"]


def on_ground_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Tell ground from airborne reports by altitude and motion; predictions for the held-out reports.

    A logistic regression on null-aware features is trained on reports whose
    batch number is not divisible by 10 and saved; the other reports are
    scored with ``p_ground`` and ``predicted`` (p_ground >= 0.5).
    """
    reports = archive_reports(common.state_vectors(spark, tables_dir))
    data = null_aware_features(reports, GROUND_FEATURES).withColumn("label", F.col("on_ground").cast("double"))
    test = held_out(data)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-4).fit(data.where(~test))
    model.write().overwrite().save(model_dir or run_dir(spark, "on-ground-model"))
    scored = model.transform(data.where(test)).withColumn("p_ground", vector_to_array("probability")[1])
    return scored.select("msg_seq", "pos", "on_ground", "p_ground", (F.col("p_ground") >= 0.5).alias("predicted"))


def eta_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airborne reports of landing sessions before the landing, with seconds left to touchdown."""
    landed = with_landings(with_event_time(common.state_vectors(spark, tables_dir)))
    left = F.col("landing._t") - F.col("_t")
    return landed.where(~F.col("on_ground") & (left > 0)).withColumn("actual_s", left / F.lit(1_000_000.0))


def landing_eta_regression(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predict the time left until landing from an airborne report; predictions for held-out examples.

    Gradient-boosted trees with absolute loss (so they fit the median, the
    best constant under mean absolute error) are trained on examples whose
    batch number is not divisible by 10 and saved.
    """
    data = null_aware_features(eta_examples(spark, tables_dir), ETA_FEATURES).cache()
    test = held_out(data)
    gbt = GBTRegressor(featuresCol="features", labelCol="actual_s", lossType="absolute", maxIter=25, maxDepth=5, seed=7)
    model = gbt.fit(data.where(~test))
    model.write().overwrite().save(model_dir or run_dir(spark, "landing-eta-model"))
    scored = model.transform(data.where(test))
    return scored.select("msg_seq", "pos", "actual_s", F.col("prediction").alias("predicted_s"))
