"""Cancellation risk: learn from past bookings which get cancelled, score every current booking.

Training and scoring are distributed MLlib stages (feature assembly,
standardization and a logistic regression fitted with tree aggregation).
Features describe the booking, its timing and its listing; none is derived
from the booking status.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.expressions import is_cancelled, is_confirmed, total_booking_amount, ts_literal
from stratum.operators.incremental import latest_per_key
from stratum.plans.layers import raw_logs, run_load_ts
from stratum.session import scratch_path

NUMERIC = ["nights_booked", "booking_amount", "cleaning_fee", "service_fee", "price_per_night", "accommodates"]


def _num(c: str) -> list:
    """log1p of a non-negative count or amount, 0 when missing, plus a missing flag."""
    x = F.col(c).cast("double")
    return [
        F.coalesce(F.log1p(F.greatest(x, F.lit(0.0))), F.lit(0.0)).alias(f"f_{c}"),
        x.isNull().cast("double").alias(f"m_{c}"),
    ]


def booking_features(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per current booking: its label (1 cancelled, 0 confirmed, else NULL) and features."""
    current = latest_per_key(bookings, "booking_id")
    listing_now = latest_per_key(listings, "listing_id").select(
        F.col("listing_id").alias("_lid"), "price_per_night", "accommodates"
    )
    j = current.join(listing_now, current["listing_id"] == listing_now["_lid"], "left")
    label = F.when(is_cancelled(), F.lit(1.0)).when(is_confirmed(), F.lit(0.0))
    lead = F.datediff(F.to_date("created_at"), F.to_date("booking_date")).cast("double")
    total = total_booking_amount().cast("double")
    cols = [
        "booking_id",
        "created_at",
        label.alias("label"),
        F.coalesce(F.sign(lead) * F.log1p(F.abs(lead)), F.lit(0.0)).alias("f_lead"),
        F.col("booking_date").isNull().cast("double").alias("m_lead"),
        F.coalesce(F.log1p(F.greatest(total, F.lit(0.0))), F.lit(0.0)).alias("f_total"),
        F.coalesce(F.hour("booking_date").cast("double"), F.lit(0.0)).alias("f_hour"),
        F.col("_lid").isNull().cast("double").alias("m_listing"),
    ]
    for c in NUMERIC:
        cols.extend(_num(c))
    return j.select(*cols)


def fit_and_score(features: DataFrame, train_until) -> DataFrame:
    """Fit on labeled bookings last delivered at or before ``train_until``; score every booking."""
    inputs = [c for c in features.columns if c.startswith(("f_", "m_"))]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]
    )
    train = features.where(F.col("label").isNotNull() & (F.col("created_at") <= ts_literal(train_until)))
    model = pipeline.fit(train)
    scored = model.transform(features)
    return scored.select("booking_id", vector_to_array("probability")[1].alias("risk"))


def cancellation_risk_model(spark: SparkSession, folder: str, train_run_id: int = 54) -> DataFrame:
    """Cancellation probability for every current booking, trained on bookings up to one run."""
    raw = raw_logs(spark, folder)
    # Stored once: scaling, fitting and scoring each read the features.
    path = scratch_path(spark, "risk-features")
    booking_features(raw["bookings"], raw["listings"]).write.parquet(path)
    return fit_and_score(spark.read.parquet(path), run_load_ts(spark, folder, train_run_id))


def roc_auc(scored: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of ``risk`` against ``label`` (distributed evaluation)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = scored.join(labels, "booking_id").where(F.col("label").isNotNull())
    return BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(data)
