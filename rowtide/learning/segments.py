"""Segment buyers with k-means on recency, frequency and monetary value (RFM)."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.defaults import LANDED_AS_OF
from rowtide.functions.times import timestamp_literal
from rowtide.operators.versions import current_rows
from rowtide.runtime import materialize, resolve_output_folder
from rowtide.shop import ORDER_FACT_COLUMNS, ORDERS
from rowtide.sources.dataset import read_raw

RFM_FEATURES = ("recency_days", "orders", "spend_cents")

# Stop retrying once within-cluster variance is at most this fraction of the total variance.
GOOD_FIT_THRESHOLD = 0.35
MAX_FIT_ATTEMPTS = 4


def build_buyer_profiles(order_log: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each buyer's `RFM_FEATURES` from current orders placed at or before `as_of`."""
    last_order_date = F.max("created_at").cast("date")
    return (
        current_rows(order_log, ORDERS, ORDER_FACT_COLUMNS)
        .filter(
            F.col("customer_id").isNotNull()
            & (F.col("created_at") <= timestamp_literal(as_of))
        )
        .groupBy("customer_id")
        .agg(
            F.datediff(timestamp_literal(as_of).cast("date"), last_order_date).alias(
                "recency_days"
            ),
            F.count("*").alias("orders"),
            F.greatest(F.sum("total_cents"), F.lit(0)).alias("spend_cents"),
        )
    )


def _with_feature_vector(profiles: DataFrame) -> DataFrame:
    # Log-transform the features so that a few high-volume buyers do not dominate the scaling.
    return profiles.withColumn(
        "point", array_to_vector(F.array(*map(F.log1p, RFM_FEATURES)))
    )


def train(profiles: DataFrame, num_segments: int) -> PipelineModel:
    """Fit the scaler and the k-means model.

    Bad initialization can waste clusters on outliers, so a poor fit is retried with a new seed.
    """
    features = _with_feature_vector(profiles)
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True).fit(
        features
    )
    models = []
    for seed in range(1, MAX_FIT_ATTEMPTS + 1):
        kmeans = KMeans(
            k=num_segments, predictionCol="segment", maxIter=30, tol=0.02, seed=seed
        )
        models.append(kmeans.fit(scaler.transform(features)))
        if (
            models[-1].summary.trainingCost
            <= GOOD_FIT_THRESHOLD * len(RFM_FEATURES) * features.count()
        ):
            break
    return PipelineModel(
        [scaler, min(models, key=lambda model: model.summary.trainingCost)]
    )


def assign(profiles: DataFrame, model: PipelineModel) -> DataFrame:
    """Add each buyer's `segment`. For new buyers, pass the model from `PipelineModel.load`."""
    return model.transform(_with_feature_vector(profiles)).select(
        *profiles.columns, "segment"
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = LANDED_AS_OF,
    segments: int = 5,
) -> DataFrame:
    """Cluster buyers into segments and save the fitted pipeline as `segment_model` under `target`."""
    profiles = materialize(
        build_buyer_profiles(read_raw(spark, data_dir, ORDERS), as_of), "buyers"
    )
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    model = train(profiles, segments)
    model.write().overwrite().save(
        f"{resolve_output_folder(spark, target)}/segment_model"
    )
    return assign(profiles, model)
