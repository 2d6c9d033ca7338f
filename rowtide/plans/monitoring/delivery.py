"""CDC delivery metrics: replays, late and out-of-order changes, outages and bursts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.defaults import LANDED_AS_OF
from rowtide.functions.folds import MIN
from rowtide.functions.money import sum_or_zero
from rowtide.functions.times import hour_start, millis_between, timestamp_literal
from rowtide.operators.frames import union_all
from rowtide.operators.timeline import Timeline
from rowtide.shop import CAPTURED_TABLES
from rowtide.sources.dataset import read_change_metadata

FIRST_EVALUATED_HOUR = datetime(2025, 1, 30)


def replay_and_lateness_report(
    spark: SparkSession, data_dir: str, late_after: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count replayed, late and out-of-order changes per raw table and commit date.

    A replay duplicates an id, LSN and operation within the day. A change is late if it was sent
    more than `late_after` after its commit, and out of order (`overtaken_rows`) if a newer change
    for the same id was sent first.
    """
    log = read_change_metadata(spark, data_dir, CAPTURED_TABLES)
    log = log.withColumn("day", F.col("_source_ts").cast("date"))
    key_columns = ["raw_table", "id"]
    order_columns = ["_source_lsn", "_event_ts"]
    timeline = Timeline(log, key_columns, order_columns)
    is_late = F.col("_event_ts") > F.col("_source_ts") + F.lit(late_after)
    deliveries = (
        timeline.gather(log)
        .groupBy(*key_columns, *order_columns, "_op", "day")
        .agg(F.count("*").alias("copies"), F.count_if(is_late).alias("late"))
    )

    has_id_and_lsn = F.col("id").isNotNull() & F.col("_source_lsn").isNotNull()
    # Subsequent rows with the same LSN were sent no earlier, so they never flag a row as out of order.
    is_out_of_order = has_id_and_lsn & (F.col("newer_sent") < F.col("_event_ts"))
    counts = {
        "row_count": F.sum("copies"),
        "replays": F.when(has_id_and_lsn, F.sum("copies") - 1),
        "late_rows": F.sum("late"),
        "overtaken_rows": F.sum(F.when(is_out_of_order, F.col("copies"))),
    }
    return (
        timeline.scan(deliveries, after={"newer_sent": (MIN, F.col("_event_ts"))})
        .groupBy(*key_columns, "_source_lsn", "_op", "day")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("raw_table", "day")
        .agg(*(sum_or_zero(name).alias(name) for name in counts))
    )


def approx_latency_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate daily commit-to-capture latency percentiles with relative error `rank_error`."""
    latency = millis_between(F.col("_source_ts"), F.col("_event_ts"))
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = F.percentile_approx(
        "latency", list(percentiles.values()), int(1 / rank_error)
    )
    return (
        read_change_metadata(spark, data_dir, CAPTURED_TABLES)
        .filter(F.col("_event_ts").isNotNull())
        .select(
            "raw_table",
            F.col("_source_ts").cast("date").alias("day"),
            latency.alias("latency"),
        )
        .groupBy("raw_table", "day")
        .agg(
            F.count("*").alias("row_count"),
            F.max("latency").alias("max_ms"),
            estimates.alias("p"),
        )
        .withColumns(
            {name: F.col("p")[index] for index, name in enumerate(percentiles)}
        )
        .drop("p")
    )


def change_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    start: datetime = FIRST_EVALUATED_HOUR,
    end: datetime = LANDED_AS_OF,
    baseline_days: int = 28,
    tolerance: float = 5.0,
) -> DataFrame:
    """Classify each raw table's hourly change volume as burst, drop or normal.

    Each hour is compared with the median for the same hour on the preceding days. The threshold is
    `tolerance` times the median absolute deviation (MAD), which is robust to a single past outage.
    """
    start = start.replace(minute=0, second=0, microsecond=0)
    baseline_start = start - timedelta(days=baseline_days)
    num_hours = (end - baseline_start) // timedelta(hours=1)
    hour_spine = spark.range(num_hours).select(
        F.explode(F.lit([spec.raw_name for spec in CAPTURED_TABLES])).alias(
            "raw_table"
        ),
        F.timestamp_add("HOUR", "id", timestamp_literal(baseline_start)).alias(
            "hour_start"
        ),
    )
    event_ts = F.col("_event_ts")
    changes = (
        read_change_metadata(spark, data_dir, CAPTURED_TABLES)
        .filter(
            (event_ts >= timestamp_literal(baseline_start))
            & (
                event_ts
                < timestamp_literal(baseline_start + timedelta(hours=num_hours))
            )
        )
        .withColumn("hour_start", hour_start(event_ts))
    )
    hourly_counts = (
        union_all([hour_spine, changes])
        .groupBy("raw_table", "hour_start")
        .agg(F.count("_event_ts").alias("changes"))
    )

    same_hour_window = Window.partitionBy("raw_table", F.hour("hour_start")).orderBy(
        "hour_start"
    )
    baseline = F.collect_list("changes").over(
        same_hour_window.rowsBetween(-baseline_days, -1)
    )
    deviations = F.transform("baseline", lambda count: F.abs(count - F.col("expected")))
    residual = F.col("changes") - F.col("expected")
    threshold = tolerance * F.greatest("spread", F.lit(1.0))
    anomaly_type = F.when(residual > threshold, "burst").when(
        -residual > threshold, "drop"
    )
    return (
        hourly_counts.withColumn("baseline", baseline)
        .filter(F.col("hour_start") >= timestamp_literal(start))
        .withColumn("expected", _median(F.col("baseline"), baseline_days))
        .withColumn("spread", _median(deviations, baseline_days))
        .withColumn("finding", anomaly_type.otherwise("normal"))
        .drop("baseline")
    )


def _median(values: Column, length: int) -> Column:
    sorted_values = F.sort_array(values)
    return (sorted_values[(length - 1) // 2] + sorted_values[length // 2]) / 2
