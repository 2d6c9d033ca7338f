from pyspark.sql import functions as F

from rowtide.llm.frames import with_group_count


def test_group_counts_are_exact_for_hot_and_regular_keys(spark):
    key = F.when(F.col("id") < 3000, -1).otherwise(F.floor(F.col("id") / 2))
    result_df = with_group_count(
        spark.range(9000).withColumn("key", key), "rows", ["key"]
    )
    assert (
        "BroadcastHashJoin" in result_df._jdf.queryExecution().executedPlan().toString()
    )
    actual = sorted((row["id"], row["rows"]) for row in result_df.collect())
    assert actual == [(n, 3000 if n < 3000 else 2) for n in range(9000)]
