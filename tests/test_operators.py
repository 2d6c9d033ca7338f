"""Compare the generic operators with brute-force Python, with and without hot-key splitting."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowtide.functions.folds import MIN, SUM
from rowtide.operators.components import connected_components
from rowtide.operators.itemsets import find_frequent_itemsets
from rowtide.operators.ranking import compute_exact_stats
from rowtide.operators.skew import find_hot_keys, lookup_join
from rowtide.operators.timeline import Timeline, as_of_join
from rowtide.operators.versions import (
    cleaned_rows,
    current_rows,
    get_latest_rows,
    resolve_latest_state,
)
from rowtide.shop import ORDERS
from tests.support import assert_same_rows, change, make_df, collect_sorted_tuples


@pytest.fixture(params=["spark", "as_if_large"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def skewed_rows():
    """About half of the rows have the key "hot" and a tenth have a null key."""
    rng = random.Random(3)
    keys = ["hot"] * 5 + [None, *"abcd"]
    return [
        {
            "key": rng.choice(keys),
            "at": rng.randint(0, 30),
            "n": n,
            "value": rng.choice([None, n % 17]),
        }
        for n in range(600)
    ]


SKEWED_SCHEMA = "key string, at bigint, n bigint, value bigint"


def test_deletes_are_ignored_or_applied(spark):
    log_df = make_df(
        spark,
        [
            change(1, 5, "d"),
            change(1, 4, status="deleted later"),
            change(2, 5, "d"),
            change(2, 5, status="same position"),
            change(3, 6, "c", status="back again"),
            change(3, 5, "d"),
            change(3, None, status="no position"),
            change(3, 9, None, status="no operation"),
            change(4, 1, "d"),
            change(None, 1, status="no id"),
        ],
        ORDERS.raw_schema,
    )
    assert collect_sorted_tuples(current_rows(log_df, ORDERS), "id", "status") == [
        (3, "back again")
    ]
    assert collect_sorted_tuples(
        cleaned_rows(log_df.union(log_df), ORDERS), "id", "status"
    ) == [
        (None, "no id"),
        (1, "deleted later"),
        (2, "same position"),
        (3, "back again"),
    ]
    with pytest.raises(ValueError, match="deletes must be"):
        resolve_latest_state(log_df, ORDERS, "keep")


def test_get_latest_rows_is_idempotent(spark, skewed_rows):
    latest_df = get_latest_rows(
        make_df(spark, skewed_rows, SKEWED_SCHEMA), ["key"], ["at", "n"]
    )
    assert_same_rows(get_latest_rows(latest_df, ["key"], ["at", "n"]), latest_df)


def test_timeline_aggregates_preceding_and_following_rows(session, skewed_rows):
    df = make_df(session, skewed_rows, SKEWED_SCHEMA)
    result_df = Timeline(df, ["key"], ["at", "n"]).scan(
        df,
        before={"total": (SUM, F.col("value"))},
        after={"least": (MIN, F.col("value"))},
    )

    def build_expected_row(row):
        group = [
            r for r in skewed_rows if r["key"] == row["key"] and r["value"] is not None
        ]
        before = [
            r["value"] for r in group if (r["at"], r["n"]) < (row["at"], row["n"])
        ]
        after = [r["value"] for r in group if (r["at"], r["n"]) > (row["at"], row["n"])]
        return row | {
            "total": sum(before) if before else None,
            "least": min(after, default=None),
        }

    assert_same_rows(result_df, [build_expected_row(row) for row in skewed_rows])


def test_hot_key_is_spread_across_partitions(as_if_large):
    session = as_if_large.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    key = F.when(F.col("id") < 36_000, -1).otherwise(F.col("id")).alias("key")
    df = session.range(40_000).select(key, F.lit(7).alias("at"), "id")

    numbered_df = Timeline(df, ["key"], ["at", "id"], min_share=100).numbered(df, "n")
    hot_keys = find_hot_keys(df, ["key"], min_share=100)
    joined_df = lookup_join(
        df, df.groupBy("key").agg(F.count("*").alias("n")), ["key"], "left", hot_keys
    )
    for result in (numbered_df, joined_df):
        partitions = (
            result.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("n"))
            .collect()
        )
        assert max(partition[1] for partition in partitions) < 12_000
        assert max(partition[2] for partition in partitions) == 36_000


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(as_if_large, skewed_rows, how):
    fact_df = make_df(as_if_large, skewed_rows, SKEWED_SCHEMA)
    dim_rows = [
        {"key": key, "name": f"name of {key}"} for key in ("hot", "a", "z", None)
    ]
    dim_df = make_df(as_if_large, dim_rows, "key string, name string")
    hot_keys = find_hot_keys(fact_df, ["key"])
    assert hot_keys
    assert_same_rows(
        lookup_join(fact_df, dim_df, ["key"], how, hot_keys),
        fact_df.join(dim_df, "key", how),
    )


def test_as_of_join_returns_max_value_at_or_before_probe(session, skewed_rows):
    probes = skewed_rows[:400]
    versions = skewed_rows[400:]
    joined_df = as_of_join(
        make_df(session, probes, "key string, at bigint, n bigint"),
        make_df(session, versions, "key string, at bigint, value bigint"),
        key="key",
        position="at",
        value="value",
        probe_id="n",
    )

    def build_expected_row(probe):
        candidates = [
            v
            for v in versions
            if v["key"] and v["key"] == probe["key"] and v["at"] <= probe["at"]
        ]
        return probe | {
            "value": max(
                (v["value"] for v in candidates if v["value"] is not None), default=None
            )
        }

    assert_same_rows(joined_df, [build_expected_row(probe) for probe in probes])


def test_exact_percentiles(session, skewed_rows):
    stats_df = compute_exact_stats(
        make_df(session, skewed_rows, SKEWED_SCHEMA), ["key"], "at", {"p90": 90}
    )
    expected = []
    for key in {row["key"] for row in skewed_rows}:
        values = sorted(row["at"] for row in skewed_rows if row["key"] == key)
        p90 = values[-(-len(values) * 9 // 10) - 1]
        expected.append(
            {
                "key": key,
                "count": len(values),
                "mean": sum(values) / len(values),
                "p90": p90,
            }
        )
    assert_same_rows(stats_df, expected)


def test_connected_components_of_long_chain_star_and_pairs(as_if_large):
    expected = [list(range(1000)), list(range(2000, 2500)), [-5, -6], [3000, 3001]]
    chain, star, *pairs = expected
    edges = [
        *itertools.pairwise(chain),
        *((star[-1], n) for n in star),
        *pairs,
        *pairs,
        (9000, 9000),
    ]
    edges_df = make_df(
        as_if_large, ({"a": a, "b": b} for a, b in edges), "a bigint, b bigint"
    )
    result_df = (
        connected_components(edges_df).groupBy("component").agg(F.collect_list("node"))
    )
    assert sorted(sorted(row[1]) for row in result_df.collect()) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize("min_baskets, max_size", [(1, 2), (3, 3), (5, 4)])
def test_itemsets_do_not_truncate_wide_baskets(as_if_large, min_baskets, max_size):
    rng = random.Random(5)
    baskets = [rng.sample(range(9), rng.randint(1, 5)) for _ in range(80)]
    baskets += [rng.sample(range(24), rng.randint(17, 22)) for _ in range(6)]
    basket_items = [
        {"basket": n, "item": item}
        for n, items in enumerate(baskets)
        for item in [*items, items[0], None]
    ]
    counts = Counter(
        itemset
        for items in baskets
        for size in range(1, max_size + 1)
        for itemset in itertools.combinations(sorted(items), size)
    )

    def compute_lift(itemset):
        return (
            counts[itemset]
            / len(baskets)
            / math.prod(counts[(i,)] / len(baskets) for i in itemset)
        )

    expected = [
        {"items": list(itemset), "baskets": count, "lift": compute_lift(itemset)}
        for itemset, count in counts.items()
        if len(itemset) > 1 and count >= min_baskets
    ]
    basket_items = make_df(as_if_large, basket_items, "basket bigint, item bigint")
    assert_same_rows(
        find_frequent_itemsets(basket_items, min_baskets, max_size, block_sets=4),
        expected,
    )


@pytest.mark.parametrize("baskets, width, items", [(10, 1500, 10_000), (80, 20, 100)])
def test_pair_counts_are_exact_for_few_huge_or_many_wide_baskets(
    spark, baskets, width, items
):
    rng = random.Random(6)
    transactions = [
        set(rng.sample(range(items), width)) | {-1, -2} for _ in range(baskets)
    ]
    basket_ids = {
        i: {n for n, basket in enumerate(transactions) if i in basket}
        for i in range(-2, items)
    }
    frequent = [item for item, ids in basket_ids.items() if len(ids) >= 5]
    counts = (
        ([a, b], len(basket_ids[a] & basket_ids[b]))
        for a, b in itertools.combinations(frequent, 2)
    )
    basket_items = (
        {"basket": n, "item": item}
        for n, basket in enumerate(transactions)
        for item in basket
    )
    basket_items = make_df(spark, basket_items, "basket bigint, item bigint")
    pairs_df = find_frequent_itemsets(
        basket_items, min_baskets=5, max_size=2, block_sets=16
    )
    assert collect_sorted_tuples(pairs_df, "items", "baskets") == [
        pair for pair in counts if pair[1] >= 5
    ]
