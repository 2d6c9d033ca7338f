"""Recommend products based on each buyer's category affinity.

A product's score is the probability that the buyer's next purchase is in its category, times its
share of that category's buyers. The probability is estimated from the buyer's purchase history,
smoothed toward the global distribution.

The ranking within a category is the same for all buyers. A buyer's exact top products can therefore
be taken from the top of a few product groups: one per category they have bought from, plus a global
group. This avoids scoring each buyer against the full catalogue.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.defaults import CURRENT_MONTH
from rowtide.functions.text import normalize_text
from rowtide.functions.times import timestamp_literal
from rowtide.operators.frames import union_all
from rowtide.operators.skew import find_hot_keys, lookup_join
from rowtide.operators.timeline import Timeline
from rowtide.operators.versions import current_rows
from rowtide.runtime import materialize, resolve_output_folder
from rowtide.shop import ORDER_FACT_COLUMNS, ORDER_ITEMS, ORDERS, PRODUCTS
from rowtide.sources.dataset import read_raw
from rowtide.sources.saved_table import publish

# Weight of the global distribution in each buyer's affinity, as a pseudo-count of purchases.
PRIOR_PURCHASES = 4.0
_GLOBAL_GROUP = ""
_RANK_BLOCK_SIZE = 256


def purchases(
    order_log: DataFrame, item_log: DataFrame, product_log: DataFrame
) -> DataFrame:
    """Return one row per buyer and product, with its `category` and first order timestamp."""
    orders = (
        current_rows(order_log, ORDERS, ORDER_FACT_COLUMNS)
        .select(F.col("id").alias("order_id"), "customer_id", "created_at")
        .dropna()
    )
    products = current_rows(product_log, PRODUCTS, ["category"]).select(
        F.col("id").alias("product_id"),
        normalize_text(F.col("category")).alias("category"),
    )
    items = current_rows(item_log, ORDER_ITEMS, ["product_id"]).select(
        "id", "order_id", "product_id"
    )
    for join_key, lookup in (("order_id", orders), ("product_id", products)):
        items = lookup_join(
            items, lookup, [join_key], "inner", find_hot_keys(item_log, [join_key])
        )
    return items.groupBy("customer_id", "product_id", "category").agg(
        F.min("created_at").alias("first_at")
    )


def _explode_product_groups(purchase_history: DataFrame) -> DataFrame:
    groups = F.array_compact(F.array(F.lit(_GLOBAL_GROUP), "category"))
    return purchase_history.withColumn("shelf", F.explode(groups))


def _rank_products_by_group(purchase_history: DataFrame) -> DataFrame:
    """Rank each group's products by buyer count, with 1-based `place` and `share` of the total."""
    counts = (
        _explode_product_groups(purchase_history)
        .groupBy("shelf", "product_id")
        .agg(F.count("*").alias("buyers"))
    )
    counts = materialize(counts.withColumn("fewer", -F.col("buyers")), "shelves")
    totals = counts.groupBy("shelf").agg(F.sum("buyers").alias("total"))
    ranked = Timeline(counts, ["shelf"], ["fewer", "product_id"]).numbered(
        counts, "place"
    )
    with_totals = lookup_join(
        ranked, totals, ["shelf"], "inner", find_hot_keys(counts, ["shelf"])
    )
    return with_totals.withColumn("share", F.col("buyers") / F.col("total"))


def candidates(purchase_history: DataFrame, count: int) -> DataFrame:
    """Return unpurchased candidates covering each buyer's top `count` by `score` and by `buyers`.

    For each group, fetch the top `count` products plus one per product the buyer already owns in
    it. Large rank ranges, such as the guest account's, are split across tasks to avoid skew.
    """
    start_rank = F.col("first")
    max_rank = F.col("owned") + count
    rank_blocks = (
        _explode_product_groups(purchase_history)
        .groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("owned"))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANK_BLOCK_SIZE)))
        )
        .repartition("customer_id", "first")
    )
    ranks = F.explode(
        F.sequence(start_rank, F.least(start_rank + _RANK_BLOCK_SIZE - 1, max_rank))
    )
    buyer_ranks = materialize(rank_blocks, "shelf-visits").withColumn("place", ranks)
    join_keys = ["shelf", "place"]
    # The optimizer's size estimate ignores the explode, so it would broadcast `buyer_ranks`.
    ranked_products = _rank_products_by_group(purchase_history).hint("merge")
    matches = lookup_join(
        buyer_ranks,
        ranked_products,
        join_keys,
        "inner",
        find_hot_keys(buyer_ranks, join_keys),
    )

    affinity_score = F.when(
        F.col("shelf") != _GLOBAL_GROUP, F.col("owned") * F.col("share")
    ).otherwise(0)
    prior_score = PRIOR_PURCHASES * F.col("buyers") / max(purchase_history.count(), 1)
    owned_products = purchase_history.select(
        "customer_id", "product_id", F.lit(True).alias("is_owned")
    )
    return (
        union_all(
            [matches.withColumn("score", affinity_score + prior_score), owned_products]
        )
        .groupBy("customer_id", "product_id")
        .agg(*(F.max(name).alias(name) for name in ("score", "buyers", "is_owned")))
        .filter(F.col("is_owned").isNull())
        .drop("is_owned")
    )


def select_top_candidates(scored: DataFrame, score_col: str, count: int) -> DataFrame:
    """Return each buyer's top `count` candidates. Spark pushes a partial limit below the shuffle."""
    position = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc(score_col), "product_id")
    )
    ranked = scored.select("customer_id", position.alias("position"), "product_id")
    return ranked.filter(F.col("position") <= count)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    learn_until: datetime = CURRENT_MONTH,
    count: int = 10,
) -> DataFrame:
    """Publish the top `count` products that each buyer has not purchased yet, ranked by score.

    Training uses only purchases before `learn_until`. The number of hits (recommendations purchased
    since then) is also published, for both the model and a best-seller baseline.
    """
    output_dir = resolve_output_folder(spark, target)
    logs = (read_raw(spark, data_dir, spec) for spec in (ORDERS, ORDER_ITEMS, PRODUCTS))
    purchase_history = materialize(purchases(*logs), "purchases")
    is_training = F.col("first_at") < timestamp_literal(learn_until)
    scored = materialize(
        candidates(purchase_history.filter(is_training), count), "candidates"
    )
    recommendations = publish(
        select_top_candidates(scored, "score", count),
        output_dir,
        "product_recommendations",
    )

    model_and_baseline = union_all(
        [
            recommendations.withColumn("is_model", F.lit(True)),
            select_top_candidates(scored, "buyers", count),
        ]
    )
    hits = model_and_baseline.join(
        purchase_history.filter(~is_training), ["customer_id", "product_id"]
    ).agg(
        F.count("is_model").alias("model_hits"),
        F.count_if(F.col("is_model").isNull()).alias("baseline_hits"),
    )
    publish(hits, output_dir, "product_recommendations_quality")
    return recommendations
