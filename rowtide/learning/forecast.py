"""Top-down forecast of daily revenue per city.

Most cities have too few orders to estimate their own trend or weekly seasonality. Both are fitted
globally, as a linear trend over weekly totals and each weekday's share of weekly revenue, and the
forecast is allocated to cities by revenue share. All history is used, with time-decayed weights.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.money import sum_or_zero
from rowtide.operators.versions import current_rows
from rowtide.runtime import materialize, resolve_output_folder
from rowtide.shop import CUSTOMERS, ORDER_FACT_COLUMNS, ORDERS
from rowtide.sources.dataset import read_raw
from rowtide.sources.saved_table import publish

FIRST_FORECAST_DAY = date(2025, 4, 16)
HALF_LIFE_WEEKS = 8
BASELINE_DAYS = 28


def city_daily_revenue(order_log: DataFrame, customer_log: DataFrame) -> DataFrame:
    """Sum current order revenue by city and date, pre-aggregating per customer before the join."""
    customer_cities = current_rows(customer_log, CUSTOMERS, ["city"]).dropna(
        subset=["city"]
    )
    return (
        current_rows(order_log, ORDERS, ORDER_FACT_COLUMNS)
        .groupBy("customer_id", F.col("created_at").cast("date").alias("date"))
        .agg(F.sum("total_cents").alias("cents"))
        .join(
            customer_cities.select(F.col("id").alias("customer_id"), "city"),
            "customer_id",
        )
        .groupBy("city", "date")
        .agg(sum_or_zero("cents").alias("cents"))
    )


def forecast(
    daily_revenue: DataFrame,
    first_day: date,
    days: int,
    half_weight_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return `forecast_cents` for `days` days from `first_day`, for each city with prior revenue.

    A week that is `half_weight_weeks` old has weight 0.5. Weights decay with the fourth power of
    age, so they never reach zero, but an order misdated by decades cannot distort the trend.
    """
    day_offset = F.datediff("date", F.lit(first_day))
    cents = F.col("cents").cast("double")
    week = F.col("week").cast("double")
    weight = F.col("weight")
    history = (
        daily_revenue.filter(F.col("date") < first_day)
        .withColumn("week", F.floor(day_offset / 7))
        .withColumn("weight", 1 / (1 + (week / half_weight_weeks) ** 4))
    )

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(weight * value), F.sum(weight))

    weekday_totals = (
        sum_or_zero(F.when(F.pmod(day_offset, 7) == d, cents)) for d in range(7)
    )
    weekly_revenue = history.groupBy("week", "weight").agg(
        F.sum(cents).alias("cents"), F.array(*weekday_totals).alias("days")
    )
    covariance = weighted_mean(week * cents) - weighted_mean(week) * weighted_mean(
        cents
    )
    slope = F.try_divide(
        covariance, weighted_mean(week * week) - weighted_mean(week) ** 2
    )
    global_model = weekly_revenue.agg(
        F.struct(
            F.sum(weight * cents).alias("cents"),
            weighted_mean(week).alias("mean_week"),
            weighted_mean(cents).alias("level"),
            F.coalesce(F.when(F.count("*") > 1, slope), F.lit(0.0)).alias("slope"),
            F.array(*(F.sum(weight * F.col("days")[d]) for d in range(7))).alias(
                "weekdays"
            ),
        )
    )

    step, params = F.col("step"), F.col("shop")
    week_total = params["level"] + params["slope"] * (
        F.floor(step / 7) - params["mean_week"]
    )
    weekday_share = F.try_divide(params["weekdays"][step % 7], params["cents"])
    estimate = week_total * weekday_share * F.try_divide(cents, params["cents"])
    return (
        history.groupBy("city")
        .agg(F.sum(weight * cents).alias("cents"))
        .withColumn("shop", global_model.scalar())
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .select(
            "city",
            F.date_add(F.lit(first_day), step).alias("date"),
            F.greatest(estimate, F.lit(0.0)).alias("forecast_cents"),
        )
    )


def evaluate_forecast(
    forecasts: DataFrame, daily_revenue: DataFrame, first_day: date
) -> DataFrame:
    """Compute the mean absolute error of daily totals for the model and a trailing-mean baseline."""
    recent_revenue = daily_revenue.filter(
        F.datediff(F.lit(first_day), "date").between(1, BASELINE_DAYS)
    )
    baseline = recent_revenue.agg(sum_or_zero("cents") / BASELINE_DAYS).scalar()
    actual = F.col("actual")
    return (
        forecasts.groupBy("date")
        .agg(
            F.sum("actual_cents").alias("actual"),
            F.sum("forecast_cents").alias("forecast"),
        )
        .withColumn("baseline", baseline)
        .agg(
            F.avg(F.abs(F.col("forecast") - actual)).alias("model_error_cents"),
            F.avg(F.abs(F.col("baseline") - actual)).alias("baseline_error_cents"),
        )
    )


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_day: date = FIRST_FORECAST_DAY,
    days: int = 14,
    half_weight_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Publish daily revenue forecasts and actuals per city, along with error metrics."""
    output_dir = resolve_output_folder(spark, target)
    logs = (read_raw(spark, data_dir, spec) for spec in (ORDERS, CUSTOMERS))
    daily_revenue = materialize(city_daily_revenue(*logs), "city-days")
    forecasts_with_actuals = (
        forecast(daily_revenue, first_day, days, half_weight_weeks)
        .join(daily_revenue, ["city", "date"], "left")
        .select(
            "city",
            "date",
            F.coalesce("cents", F.lit(0)).alias("actual_cents"),
            "forecast_cents",
        )
    )
    forecasts = publish(forecasts_with_actuals, output_dir, "revenue_forecast")
    publish(
        evaluate_forecast(forecasts, daily_revenue, first_day),
        output_dir,
        "revenue_forecast_quality",
    )
    return forecasts
