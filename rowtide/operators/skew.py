"""Hot key detection and salted joins for skewed data.

A guest account, a best seller or an order in a retry loop can make up a third of a table. Adaptive
query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, which is
not the case for a side just aggregated to one row per key. Hot keys are therefore salted explicitly.

Which keys are treated as hot affects only how work is distributed, never the result.
"""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.runtime import estimate_size_bytes

# Session config key for the minimum number of rows per split.
MIN_ROWS_PER_SPLIT_CONF = "spark.rowtide.skew.minRowsPerShare"
DEFAULT_MIN_ROWS_PER_SPLIT = 50_000

_SPLITS_PER_PARTITION = 4
_MAX_SPLITS = 16_384
_SAMPLES_PER_SPLIT = 16
_BYTES_PER_SPLIT_POINT = 20


def key_hash(keys: Sequence[str]) -> Column:
    """Hash any key columns to one bigint. A collision only causes a cold key to be split too."""
    return F.xxhash64(F.lit(0), *keys)


def composite_sort_key(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return F.struct(key_hash(keys).alias("_key"), *order_by)


@dataclass(frozen=True)
class HotKeys:
    """Sorted split points that divide hot keys into splits of roughly equal size."""

    cuts: Sequence[dict] = ()

    def __bool__(self) -> bool:
        return bool(self.cuts)

    def holds(self, keys: Sequence[str]) -> Column:
        """Return whether a row's key is hot."""
        return key_hash(keys).isin(sorted({point["_key"] for point in self.cuts}))

    def shares(self, keys: Sequence[str]) -> Column:
        """Return the number of splits for a row's key, which is 1 unless the key is hot."""
        points_per_key = Counter(point["_key"] for point in self.cuts)
        lookup = F.from_json(F.lit(json.dumps(points_per_key)), "map<string,int>")
        return F.when(
            self.holds(keys), lookup[key_hash(keys).cast("string")] + 1
        ).otherwise(1)


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    min_share: int | None = None,
) -> HotKeys:
    """Detect hot keys by dividing a sample of `df`, sorted by key and `order_by`, into equal splits.

    A key with at least two split points is hot. This counts and samples `df`, so pass a cheap
    DataFrame with a representative key distribution, such as the raw log behind a deduplicated
    table. At most `_MAX_SPLITS` split points are collected.
    """
    spark = df.sparkSession
    min_share = min_share or int(
        spark.conf.get(MIN_ROWS_PER_SPLIT_CONF, str(DEFAULT_MIN_ROWS_PER_SPLIT))
    )
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    sort_keys_df = df.select(composite_sort_key(keys, order_by).alias("point"))
    if estimate_size_bytes(sort_keys_df) < min_share * _BYTES_PER_SPLIT_POINT:
        return HotKeys()
    row_count = df.count()
    num_splits = min(
        row_count // min_share, num_partitions * _SPLITS_PER_PARTITION, _MAX_SPLITS
    )
    if num_splits < 3:
        return HotKeys()

    sample_size = min(row_count, num_splits * _SAMPLES_PER_SPLIT)
    stride = sample_size // num_splits
    sample_df = sort_keys_df.sample(sample_size / row_count, seed=0)
    split_points_expr = F.filter(
        F.sort_array(F.collect_list("point")), lambda _, i: i % stride == 0
    )
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    split_points = json.loads(
        sample_df.agg(F.to_json(split_points_expr, json_options)).first()[0]
    )
    points_per_key = Counter(point["_key"] for point in split_points)
    return HotKeys(
        [point for point in split_points if points_per_key[point["_key"]] > 1]
    )


def lookup_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to distribute them across tasks.

    The salt is a hash of the fact row, so it is deterministic across task retries. Only the
    dimension rows of hot keys are replicated, once per salt value.
    """
    if not hot_keys:
        return fact_df.join(dimension_df, list(join_keys), how)
    num_splits = hot_keys.shares(join_keys)
    salt = F.pmod(F.hash(*fact_df.columns), num_splits)
    exploded_salt = F.explode(F.sequence(F.lit(0), num_splits - 1))
    return (
        fact_df.withColumn("_salt", salt)
        .join(
            dimension_df.withColumn("_salt", exploded_salt), [*join_keys, "_salt"], how
        )
        .drop("_salt")
    )
