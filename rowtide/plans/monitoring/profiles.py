"""Raw table profiling with fixed-size sketches, which avoids shuffling distinct values."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions.sketches import distinct_sketch
from rowtide.functions.structs import named_struct
from rowtide.operators.frames import union_all
from rowtide.shop import CAPTURED_TABLES
from rowtide.sources.dataset import read_raw


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per column in one pass."""
    profiles = (
        named_struct(
            column_name=F.lit(name),
            row_count=F.count("*"),
            null_count=F.count("*") - F.count(name),
            est_distinct=F.hll_sketch_estimate(distinct_sketch(F.col(name))),
        )
        for name in df.columns
    )
    return df.agg(F.array(*profiles).alias("columns")).select(F.inline("columns"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts for every column of the raw tables."""
    return union_all(
        profile_columns(read_raw(spark, data_dir, spec)).select(
            F.lit(spec.raw_name).alias("raw_table"), "*"
        )
        for spec in CAPTURED_TABLES
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the keys that account for at least `min_share` of their table's changes.

    A frequent-items sketch selects a small candidate set with no false negatives. A second pass
    counts only those candidates, so the reported counts are exact.
    """

    def match_candidate_keys(log: DataFrame) -> DataFrame:
        # The sketch keeps at most 2 / min_share ids, which bounds the broadcast size.
        sketch = log.select("id").freqItems(["id"], support=min_share / 2)
        candidates = F.broadcast(
            sketch.select(F.explode("id_freqItems").alias("candidate"))
        )
        joined = log.join(candidates, F.col("id") == F.col("candidate"), "left")
        return joined.select(F.col("candidate").alias("id"))

    counts = (
        union_all(
            match_candidate_keys(read_raw(spark, data_dir, spec)).withColumn(
                "raw_table", F.lit(spec.raw_name)
            )
            for spec in CAPTURED_TABLES
        )
        .groupBy("raw_table", "id")
        .agg(F.count("*").alias("est_changes"))
        .withColumn(
            "table_rows", F.sum("est_changes").over(Window.partitionBy("raw_table"))
        )
    )
    is_hot = F.col("id").isNotNull() & (
        F.col("est_changes") / F.col("table_rows") >= min_share
    )
    return counts.filter(is_hot).select("raw_table", "id", "table_rows", "est_changes")
