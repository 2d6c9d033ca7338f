"""Top-k lists and exact percentiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.folds import SUM
from rowtide.functions.money import widen_to_decimal
from rowtide.operators.frames import join_null_safe
from rowtide.operators.timeline import Timeline
from rowtide.runtime import materialize


def top_n(df: DataFrame, n: int, *order_by: Column) -> DataFrame:
    """Return the first `n` rows by `order_by`, with a 1-based `position` column prepended.

    Each task keeps only its local top rows, and the window processes at most `n` rows.
    """
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(n).select(position, "*")


def compute_exact_stats(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute the `count`, `mean` and exact percentiles of a non-null integer column per group.

    Percentile p is the smallest value that at least p percent of the group do not exceed. Spark's
    built-in exact percentile holds a whole group in one task's memory; this implementation uses a
    cumulative count over the group's histogram, distributed across tasks.
    """
    histogram_df = materialize(
        df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_n")), "histogram"
    )
    totals_df = histogram_df.groupBy(*group_cols).agg(
        F.sum("_n").alias("count"),
        (
            F.sum(widen_to_decimal(F.col(value_col)) * F.col("_n")).cast("double")
            / F.sum("_n")
        ).alias("mean"),
    )
    cumulative_df = Timeline(histogram_df, group_cols, [value_col]).scan(
        histogram_df, before={"_below": (SUM, F.col("_n"))}
    )
    cumulative_count = F.coalesce("_below", F.lit(0)) + F.col("_n")
    percentile_exprs = (
        F.min(
            F.when(cumulative_count * 100 >= F.col("count") * percent, F.col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    )
    joined_df = join_null_safe(cumulative_df, totals_df, group_cols, "inner")
    return joined_df.groupBy(*group_cols, "count", "mean").agg(*percentile_exprs)
