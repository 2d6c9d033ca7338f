"""Predict order cancellations with logistic regression on order value and time of day."""

from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.defaults import CURRENT_MONTH
from rowtide.functions.times import timestamp_literal
from rowtide.operators.frames import create_labels_df, union_all
from rowtide.operators.skew import find_hot_keys, lookup_join
from rowtide.runtime import materialize, resolve_output_folder
from rowtide.shop import ORDERS
from rowtide.sources.dataset import read_raw
from rowtide.sources.saved_table import publish
from rowtide.specs import DELETE, INSERT

CANCELLATION_WINDOW = timedelta(days=7)
_HOURS_PER_BAND = 3
_RISK_BINS = 10_000


def labelled_orders(order_log: DataFrame) -> DataFrame:
    """Label each order's first insert by whether it was deleted within the cancellation window."""
    order_log = order_log.filter(F.col("id").isNotNull())
    source_ts = F.col("_source_ts")
    cents = F.col("total_cents")
    placed_orders = (
        order_log.filter(F.col("_op") == INSERT)
        .groupBy("id")
        .agg(F.min(F.struct(source_ts, cents.isNull(), cents)).alias("insert"))
        .select(
            "id", F.col("insert._source_ts").alias("placed_at"), "insert.total_cents"
        )
    )
    deletes = order_log.filter(F.col("_op") == DELETE).select("id", source_ts)
    cancellations = (
        lookup_join(
            deletes.distinct(),
            placed_orders,
            ["id"],
            "inner",
            find_hot_keys(deletes, ["id"]),
        )
        .filter(
            source_ts.between(
                F.col("placed_at"), F.col("placed_at") + CANCELLATION_WINDOW
            )
        )
        .select("id", F.lit(True).alias("cancelled"))
        .distinct()
    )
    return placed_orders.join(cancellations, "id", "left").fillna({"cancelled": False})


def _build_feature_vector() -> Column:
    cents = F.col("total_cents")
    hour_band = F.floor(F.hour("placed_at") / _HOURS_PER_BAND)
    features = [
        F.log1p(F.greatest(cents, F.lit(0))),
        F.coalesce(cents <= 0, F.lit(True)),
        *(hour_band.eqNullSafe(index) for index in range(24 // _HOURS_PER_BAND)),
    ]
    return array_to_vector(F.array(*(feature.cast("double") for feature in features)))


def train(examples: DataFrame) -> GeneralizedLinearRegressionModel:
    """Fit the model, adding one dummy example per class to handle empty or single-class input."""
    dummy_examples = create_labels_df(
        examples.sparkSession, [{"cancelled": False}, {"cancelled": True}]
    )
    training_data = union_all([examples, dummy_examples]).select(
        _build_feature_vector().alias("features"),
        F.col("cancelled").cast("double").alias("label"),
    )
    # With so few features, iteratively reweighted least squares needs far fewer passes than L-BFGS.
    return GeneralizedLinearRegression(family="binomial", regParam=1e-2, tol=1e-2).fit(
        training_data
    )


def score(orders: DataFrame, model_path: str) -> DataFrame:
    """Add a `risk` column using the saved model. Requires `placed_at` and `total_cents`."""
    model = GeneralizedLinearRegressionModel.load(model_path).setPredictionCol("risk")
    return model.transform(orders.withColumn("features", _build_feature_vector())).drop(
        "features"
    )


def compute_auc(scored: DataFrame) -> DataFrame:
    """Return one row with order counts and the ROC AUC, approximated from binned risk scores."""
    bins = scored.groupBy(F.floor(F.col("risk") * _RISK_BINS).alias("bin")).agg(
        F.count_if("cancelled").alias("cancelled"),
        F.count_if(~F.col("cancelled")).alias("kept"),
    )
    negatives_below = F.sum("kept").over(Window.orderBy("bin")) - F.col("kept") / 2
    return bins.withColumn("wins", F.col("cancelled") * negatives_below).agg(
        (F.sum("cancelled") + F.sum("kept")).alias("orders"),
        F.sum("cancelled").alias("cancelled"),
        F.try_divide(
            F.try_divide(F.sum("wins"), F.sum("cancelled")), F.sum("kept")
        ).alias("auc"),
    )


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    score_from: datetime = CURRENT_MONTH,
) -> DataFrame:
    """Score the cancellation risk of orders placed at or after `score_from`.

    Training data ends one cancellation window before `score_from` to avoid label leakage. The model
    and its evaluation metrics on the scored orders are saved under `target`.
    """
    output_dir = resolve_output_folder(spark, target)
    placed_at = F.col("placed_at")
    model_path = f"{output_dir}/cancellation_model"
    orders = materialize(
        labelled_orders(read_raw(spark, data_dir, ORDERS)), "labelled-orders"
    )
    model = train(
        orders.filter(placed_at < timestamp_literal(score_from - CANCELLATION_WINDOW))
    )
    model.write().overwrite().save(model_path)
    scored = score(
        orders.filter(placed_at >= timestamp_literal(score_from)), model_path
    ).drop("total_cents")
    scored = publish(scored, output_dir, "cancellation_risk")
    publish(compute_auc(scored), output_dir, "cancellation_risk_quality")
    return scored
