"""Late-delivery risk model: predict at order time whether a line will arrive late.

A Spark ML pipeline (string indexing, one-hot encoding, logistic regression)
trained on earlier batches and applied to later ones. Only facts known when
the order is placed are features; real shipping days, delivery status, the
shipping date and the label itself never are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.session import reliable_checkpoint

# Order-time attributes used as categories.
CATEGORICAL = ("shipping_mode", "market", "order_region", "order_country", "category_name",
               "department_name", "type", "customer_segment", "scheduled_days", "order_weekday",
               "order_month", "mode_and_days")
LABEL = "late_delivery_risk"
# Staged columns the features and label are built from.
MODEL_INPUTS = ("late_delivery_risk", "shipping_mode", "market", "order_region", "order_country",
                "category_name", "department_name", "type", "customer_segment",
                "days_for_shipment_scheduled", "order_date_dateorders", "order_item_quantity")


def order_time_features(lines: DataFrame) -> DataFrame:
    """Features known when an order is placed, as strings and numbers."""
    order_ts = F.col("order_date_dateorders")
    return lines.select(
        "order_item_id", "extracted_at", F.col(LABEL).cast("double").alias("label"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("?")).alias(c)
          for c in ("shipping_mode", "market", "order_region", "order_country", "category_name",
                    "department_name", "type", "customer_segment")],
        F.coalesce(F.col("days_for_shipment_scheduled").cast("string"), F.lit("?")).alias("scheduled_days"),
        F.coalesce(F.dayofweek(order_ts).cast("string"), F.lit("?")).alias("order_weekday"),
        F.coalesce(F.month(order_ts).cast("string"), F.lit("?")).alias("order_month"),
        F.concat_ws("|", F.coalesce(F.col("shipping_mode"), F.lit("?")),
                    F.coalesce(F.col("days_for_shipment_scheduled").cast("string"), F.lit("?")))
        .alias("mode_and_days"),
        F.coalesce(F.col("order_item_quantity").cast("double"), F.lit(0.0)).alias("quantity"))


def late_risk_pipeline() -> Pipeline:
    """Index and one-hot encode the categories, then fit a regularised logistic regression."""
    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["quantity"],
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def train_and_score(lines: DataFrame, split_at: dt.datetime,
                    model_path: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit on lines delivered before ``split_at``; score labelled lines delivered after it.

    The fitted pipeline is saved to ``model_path`` when given, for reuse. Every step of
    the training reads the features again, so they are computed once and kept.
    """
    features = reliable_checkpoint(order_time_features(lines).where(F.col("label").isNotNull()))
    train = features.where(F.col("extracted_at") < F.lit(split_at))
    scored_rows = features.where(F.col("extracted_at") >= F.lit(split_at))
    fitted = late_risk_pipeline().fit(train)
    if model_path:
        fitted.write().save(model_path)
    scored = fitted.transform(scored_rows).select(
        "order_item_id", vector_to_array("probability")[1].alias("late_probability"), "label")
    return fitted, scored
