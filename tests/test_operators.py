"""Test generic operators against brute-force results on the small-data and skew code paths."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, floor, spark_partition_id, when

from indicator_mart.operators.components import connected_components
from indicator_mart.operators.keys import (
    first_per_key,
    last_per_key,
    with_surrogate_keys,
)
from indicator_mart.operators.ranking import with_descending_rank
from indicator_mart.operators.sheets import tidy_wide_table
from indicator_mart.operators.skew import join_lookup, salt_buckets_per_key
from indicator_mart.storage import stage
from tests.builders import KEY_HEADERS
from tests.comparing import collect_sorted_rows


@pytest.fixture
def crowded(spark):
    """Return 30,000 skewed rows: a third with hot key 7, a sixth with null keys, the rest uniform."""
    row_id = col("id")
    key = when(row_id < 10_000, 7).when(row_id >= 15_000, row_id % 3000)
    return spark.range(30_000).select("id", key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(1, 3000, 2).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )


@pytest.mark.usefixtures("large_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(crowded, lookup, how):
    salted_df = join_lookup(crowded, lookup, ["key"], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        crowded.join(lookup, "key", how)
    )


@pytest.mark.usefixtures("large_cluster")
def test_salted_join_splits_hot_key_across_partitions(spark, crowded, lookup):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = join_lookup(crowded, lookup, ["key"], "left")
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in collect_sorted_rows(
                joined_df.select(spark_partition_id())
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(partition_sizes.values()) < 7500


def test_uniform_and_empty_inputs_are_not_salted(spark):
    assert salt_buckets_per_key(spark.range(100_000), ["id"]) is None
    assert salt_buckets_per_key(spark.range(0), ["id"]) is None


def test_lookup_is_broadcast_only_when_known_to_be_small(spark, crowded, lookup):
    def has_broadcast_hint(lookup_df) -> bool:
        plan = (
            join_lookup(crowded, lookup_df, ["key"])
            ._jdf.queryExecution()
            .optimizedPlan()
        )
        return "strategy=broadcast" in plan.toString()

    assert has_broadcast_hint(stage(lookup))
    assert not has_broadcast_hint(spark.range(10**9).toDF("key"))


def test_deduplication_preserves_null_values(spark):
    df = spark.createDataFrame(
        [("a", 1, 2, None), ("a", 1, 3, 5), ("a", 2, 1, 6), ("b", 9, 9, 7)],
        "k string, t int, n int, v int",
    )
    assert collect_sorted_rows(first_per_key(df, ["k"], ["t", "n"]), "k", "v") == [
        ("a", None),
        ("b", 7),
    ]
    assert collect_sorted_rows(last_per_key(df, ["k"], ["t", "n"]), "k", "v") == [
        ("a", 6),
        ("b", 7),
    ]


def test_surrogate_keys_are_unique_nearly_dense_and_independent_of_partitioning(spark):
    keys = spark.range(50_000).toDF("key")
    rows_with_ids = collect_sorted_rows(
        with_surrogate_keys(keys, ["key"], "id", above=100)
    )
    ids = {surrogate_id for surrogate_id, _ in rows_with_ids}
    assert len(ids) == 50_000
    assert 100 < min(ids) and max(ids) < 60_000
    assert (
        collect_sorted_rows(
            with_surrogate_keys(keys.repartition(3), ["key"], "id", above=100)
        )
        == rows_with_ids
    )


@pytest.mark.usefixtures("large_cluster")
def test_tied_scores_share_rank_and_leave_gaps(spark):
    rng = Random(1)
    rows = [
        (n, n % 2, rng.choice([100.0, round(rng.uniform(-3, 3), 1)]))
        for n in range(400)
    ]
    expected = [
        (n, 1 + sum(p == part and s > score for _, p, s in rows), 200)
        for n, part, score in rows
    ]
    scores = spark.createDataFrame(rows, "n int, part int, score double")
    ranked_df = with_descending_rank(scores, ["part"], "score", floor("score"))
    assert collect_sorted_rows(ranked_df, "n", "rank", "n_ranked") == expected


@pytest.mark.usefixtures("large_cluster")
def test_connected_components_on_long_chain_hub_and_cycle(spark):
    chain = Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        *[(3000, 3001), (3001, 3002), (3002, 3000), (3002, 3000), (4000, 4000)],
    ]
    expected = {
        **dict.fromkeys(chain, 0),
        **dict.fromkeys([*range(1000, 1200), 2000], 1000),
        **dict.fromkeys([3000, 3001, 3002], 3000),
    }
    components = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_rows(components) == sorted(expected.items())


def test_mixed_type_wide_table_is_unpivoted_by_column_name(spark):
    rows = [(" OI (*)", "I", 0.0, "NA", "x", 9), ("(*) nota", None, 1.0, "2", "x", 9)]
    wide_df = spark.createDataFrame(rows).toDF(
        *KEY_HEADERS, "2015-01", "2015-02", "2015-02", "Obs."
    )
    assert collect_sorted_rows(tidy_wide_table(wide_df, "SMP", 2015)) == [
        ("2015-01", "OI", "SMP", "I", "0.0")
    ]
