"""Tests that skew-safe operators match reference implementations and distribute hot keys evenly."""

import random
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgermatch.operators import ordered
from ledgermatch.operators.choose import (
    earliest_per_group,
    latest_per_group,
    top_n_per_group,
)
from ledgermatch.operators.components import find_connected_components
from ledgermatch.operators.joins import broadcast_if_small, lookup_join, salted_join
from ledgermatch.operators.ordered import (
    last_non_null,
    next_row,
    previous_row,
    row_number,
    running_sum,
    with_window_measures,
)
from ledgermatch.operators.similar import PATTERN_COLUMNS, explode_edit_patterns
from ledgermatch.operators.skew import hot_key_condition
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.tables import create_literal_df
from tests.support.rows import get_executed_plan, collect_tuples


def make_skewed_df(spark, num_rows):
    """Build a DataFrame with half its rows keyed `hot`, a quarter null and the rest spread over 100 keys."""
    key = F.when(F.col("id") % 2 == 0, "hot").when(
        F.col("id") % 4 == 1, (F.col("id") % 400).cast("string")
    )
    value = F.when(F.col("id") % 97 < 3, F.col("id"))
    return spark.range(num_rows, numPartitions=16).select(
        "id", key.alias("key"), value.alias("value")
    )


def largest_partition_share(df):
    sizes = [
        size
        for _, size in df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_only_keys_exceeding_partition_share_are_hot(spark, sliced_spark, session_with):
    df = make_skewed_df(sliced_spark, 2000)
    assert collect_tuples(
        df.filter(hot_key_condition(df, ["key"])).select("key").distinct()
    ) == [("hot",), (None,)]
    assert hot_key_condition(df, ["id"]) is None
    assert hot_key_condition(make_skewed_df(spark, 2000), ["key"]) is None
    assert (
        hot_key_condition(
            make_skewed_df(
                session_with({"spark.ledgermatch.smallGroupRows": "-1"}), 2000
            ),
            ["key"],
        )
        is None
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_window_measures_match_native_window_functions(sliced_spark, by):
    df = make_skewed_df(sliced_spark, 300)
    order_by = [F.xxhash64("id").desc()]
    window = Window.partitionBy(*by).orderBy(*order_by)
    expected = df.select(
        "*",
        F.row_number().over(window),
        F.sum(F.coalesce("value", F.lit(0))).over(window),
        F.last("value", ignorenulls=True).over(window),
        F.lag("value").over(window),
        F.lead("id").over(window),
    )
    measures = {
        "place": row_number(),
        "sum": running_sum("value"),
        "known": last_non_null("value"),
        "before": previous_row("value"),
        "after": next_row("id"),
    }
    actual = with_window_measures(df, by, order_by, **measures)
    actual = actual.withColumns(
        {"before": F.col("before.value"), "after": F.col("after.id")}
    )
    assert collect_tuples(actual) == collect_tuples(expected)


def test_window_measures_distribute_duplicate_rows_across_partitions(
    sliced_spark, monkeypatch
):
    partition_shares = []

    def materialize_spy(df):
        partition_shares.append(largest_partition_share(df))
        return materialize(df)

    monkeypatch.setattr(ordered, "materialize", materialize_spy)
    duplicates = sliced_spark.range(4000, numPartitions=16).select(
        F.lit("hot").alias("key"), F.lit(1).alias("value")
    )
    numbered = with_window_measures(duplicates, ["key"], ["value"], place=row_number())
    assert collect_tuples(numbered, "place") == [
        (row_num,) for row_num in range(1, 4001)
    ]
    assert partition_shares[0] < 0.25


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_native_join_and_distributes_hot_key(sliced_spark, how):
    df = make_skewed_df(sliced_spark, 4000)
    totals = df.filter("id < 200").groupBy("key").agg(F.sum("id").alias("total"))
    joined = salted_join(df, totals, ["key"], how)
    assert collect_tuples(joined) == collect_tuples(
        df.join(totals, "key", how), "id key value total"
    )
    assert largest_partition_share(joined.filter("total > 0")) < 0.5


def test_salted_join_matches_keys_of_different_types(sliced_spark):
    df = sliced_spark.range(100, numPartitions=8).select(F.lit(7).alias("key"))
    assert (
        salted_join(df, sliced_spark.range(10).toDF("key"), ["key"], "inner").count()
        == 100
    )


def test_aqe_splits_skewed_lookup_join_against_aggregate(session_with):
    session = session_with(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    df = make_skewed_df(session, 40_000)
    joined = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert {row["count"] for row in joined.collect()} == {20_000, 10_000, 100}
    assert "skew=true" in get_executed_plan(joined)


def test_broadcast_depends_on_measured_size(session_with):
    session = session_with({"spark.ledgermatch.largestBroadcastBytes": "1000"})
    small_df = session.range(10)
    large_df = session.range(1000)
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(large_df) is large_df


def test_latest_and_earliest_rank_null_lowest(spark):
    rows = [("a", None, "x"), ("a", 1, "y"), ("a", 2, None), (None, 5, "z")]
    df = create_literal_df(spark, rows, "k string, n int, v string")
    assert collect_tuples(latest_per_group(df, ["k"], ["n"])) == [
        ("a", 2, None),
        (None, 5, "z"),
    ]
    assert collect_tuples(earliest_per_group(df, ["k"], ["n"])) == [
        ("a", None, "x"),
        (None, 5, "z"),
    ]


def test_top_n_limits_rows_before_shuffle_and_supports_large_n(sliced_spark):
    df = make_skewed_df(sliced_spark, 4000)
    top_2 = top_n_per_group(df, ["key"], [F.desc("id")], 2, "rank")
    assert "Partial" in get_executed_plan(
        top_2
    ) and "WindowGroupLimit" in get_executed_plan(top_2)
    assert collect_tuples(top_2.filter("key = 'hot'"), "rank id") == [
        (1, 3998),
        (2, 3996),
    ]
    top_1500 = top_n_per_group(df, ["key"], ["id"], 1500, "rank").filter("key = 'hot'")
    assert collect_tuples(top_1500, "rank id") == [(n + 1, 2 * n) for n in range(1500)]


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path_nodes = rng.sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((350, n) for n in range(300, 400)),
        (999, 999),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(130)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_tuples(
            find_connected_components(
                create_literal_df(spark, edges, "one int, other int")
            )
        )
        == expected
    )


def test_strings_share_pattern_iff_edit_distance_is_one(spark):
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé\U0001f600", repeat=length)
    ]

    def is_one_edit_apart(shorter, longer):
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    patterns = explode_edit_patterns(
        create_literal_df(spark, [(text,) for text in texts], "text string"), "text"
    )
    groups = (
        patterns.groupBy(*PATTERN_COLUMNS)
        .agg(F.collect_set("text").alias("texts"))
        .collect()
    )
    matched_pairs = {
        frozenset(pair) for group in groups for pair in combinations(group.texts, 2)
    }
    assert matched_pairs == {
        frozenset(pair) for pair in combinations(texts, 2) if is_one_edit_apart(*pair)
    }
