"""Operators that spread skewed keys across tasks, and the query plans that rely on them."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id, when

from foliowalk.operators.components import connected_components
from foliowalk.operators.holdings import with_purchase_price
from foliowalk.operators.ordering import (
    PARTITION_ID_COLUMN,
    sort_into_partitions,
    with_lag,
    with_rank,
    with_running_sums,
)
from foliowalk.operators.skew import join_lookup, replicate_rows
from foliowalk.plans import inputs
from foliowalk.plans.catalog import QUERIES
from foliowalk.storage.workspace import literal_table
from tests.support import (
    assert_rows_equal,
    configured,
    executed_plan,
    collect_sorted_rows,
)

NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
GROUPS = {
    key: sorted(random.Random(key).sample(range(-5000, 5000), size))
    for key, size in {"crowded": 900, "lone": 1, "small": 30, "": 70}.items()
}


@pytest.fixture
def sliced(spark, many_slices):
    rows = [
        (key, value) for key, values in GROUPS.items() for value in reversed(values)
    ]
    return sort_into_partitions(
        literal_table(spark, rows, "key string, value bigint"), ["key"], ["value"]
    )


def test_skewed_group_spans_multiple_partitions(sliced):
    assert (
        sliced.groupBy(PARTITION_ID_COLUMN).count().agg(F.max("count")).first()[0] < 250
    )


def test_rank_is_correct_across_partitions(sliced):
    expected = [
        (key, x, rank, len(values))
        for key, values in GROUPS.items()
        for rank, x in enumerate(values, 1)
    ]
    assert_rows_equal(
        collect_sorted_rows(
            with_rank(sliced, ["key"]), "key", "value", "rank", "group_size"
        ),
        expected,
    )


def test_lag_is_correct_across_partitions(sliced):
    expected = [
        (key, *pair)
        for key, values in GROUPS.items()
        for pair in zip(values, [None, *values])
    ]
    assert_rows_equal(
        collect_sorted_rows(with_lag(sliced, ["key"], "value", "previous")), expected
    )


def test_running_sums_are_correct_across_partitions(sliced):
    expected = [
        (key, *pair)
        for key, values in GROUPS.items()
        for pair in zip(values, accumulate(values))
    ]
    assert_rows_equal(
        collect_sorted_rows(
            with_running_sums(sliced, ["key"], {"total": col("value")})
        ),
        expected,
    )


def test_replicate_rows_distributes_large_count_across_tasks(spark):
    counts = literal_table(
        spark, [(1, 30_001), (2, 1), (3, 0), (4, -2), (5, None)], "key int, n int"
    )
    replicated = replicate_rows(counts, "key", "n", "number", first=1)
    summary = replicated.groupBy("key").agg(
        count("*"), count_distinct("number"), F.min("number"), F.max("number")
    )
    assert collect_sorted_rows(summary) == [
        (1, 30_001, 30_001, 1, 30_001),
        (2, 1, 1, 1, 1),
    ]
    assert (
        replicated.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 9000
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(spark, how):
    skewed_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", when(col("id") % 3 > 0, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(60_000).groupBy((col("id") % 30_000).alias("key")).count()
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, NO_AUTO_BROADCAST | skew_join_conf):
        assert "skew=true" in executed_plan(
            join_lookup(skewed_df, lookup_df, "key", how)
            .groupBy("key")
            .agg(F.max(F.hash("*")))
        )


@pytest.mark.parametrize(
    "name", ["top_holders", "worst_trials", "sample_trials", "monthly_bars"]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, awkward_dir, name):
    with configured(spark, NO_AUTO_BROADCAST):
        plan = executed_plan(QUERIES[name](spark, awkward_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_filter_period_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(QUERIES["filter_period"](spark, awkward_dir))
    assert (
        "GreaterThanOrEqual(trade_date,2018-03-01)" in plan
        and "LessThanOrEqual(trade_date,2018-03-31)" in plan
    )
    assert "loaded_at" not in plan


def test_purchase_price_lookup_shuffles_price_history_once(spark, awkward_dir):
    holdings, _, prices = inputs.portfolios(spark, awkward_dir)
    with configured(spark, NO_AUTO_BROADCAST):
        plan = executed_plan(with_purchase_price(holdings, prices))
    semi_join_input_plan = plan.partition("LeftSemi")[2].partition("FileScan")[0]
    assert (
        "max_by(price" in semi_join_input_plan
        and semi_join_input_plan.count("Exchange") == 1
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(20, 50)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (9, 9),
    ]
    expected = (
        [(node, 100) for node in range(101, 160)]
        + [(node, 20) for node in range(21, 51)]
        + [(2, 1), (3, 1)]
    )
    assert_rows_equal(
        collect_sorted_rows(
            connected_components(literal_table(spark, edges, "a int, b int"))
        ),
        expected,
    )
