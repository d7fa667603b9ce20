"""Tests that large-scale plans stay exact and balanced when a hot key has a third of the rows."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sendback.operators.lookups import Lookup, join_lookups
from sendback.operators.ordering import running_totals, with_rank
from sendback.operators.sizing import (
    measure,
    small_input_bytes,
    small_table_threshold_bytes,
)
from sendback.plans.exploration.customers import one_time_buyer_rate
from tests.comparing import assert_same_rows

N_ROWS = 30_000
N_TASKS = 16


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which key 0 and the null key each have a third of the rows.

    Adaptive query execution is disabled so that shuffle partitions are not coalesced.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", N_TASKS)
    return session.range(N_ROWS).selectExpr(
        "id AS order_item_id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END AS key",
        "IF(id % 7 = 0, NULL, CAST(id * 7919 % 50 AS STRING)) AS text",
    )


def collect_and_assert_balanced(df):
    """Collect `df` and assert that its rows are spread roughly evenly across partitions."""
    collected_rows = df.withColumn("task", F.spark_partition_id()).collect()
    rows_per_partition = Counter(row.task for row in collected_rows)
    assert len(rows_per_partition) == N_TASKS
    assert max(rows_per_partition.values()) < 2.5 * N_ROWS / N_TASKS
    return [row[:-1] for row in collected_rows]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_distributes_hot_keys(rows, how):
    lookup_df = (
        rows.filter("key < 600").groupBy(F.col("key").cast("int").alias("key")).count()
    )
    joined_df = join_lookups(rows, Lookup.of(lookup_df, ["key"]), how=how)
    expected_df = rows.join(lookup_df, "key", how).select(*joined_df.columns)
    assert_same_rows(collect_and_assert_balanced(joined_df), expected_df.collect())


@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals_distribute_large_groups(rows, by):
    order_by = [F.col("text"), -F.col("order_item_id")]
    amount = F.col("order_item_id") % 5
    window = Window.partitionBy(*by)
    running_sum = F.sum(amount).over(window.orderBy(*order_by))
    group_sum = F.sum(amount).over(window)
    expected_df = rows.select("*", running_sum, group_sum)
    totals_df = running_totals(rows, by, order_by, {"amount": amount})
    assert_same_rows(collect_and_assert_balanced(totals_df), expected_df.collect())


def test_rank_planning_scales_to_many_shuffle_partitions(rows):
    session = rows.sparkSession.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", 20_000)
    ranked_df = with_rank(session.range(50), [], ["id"], "rank")
    assert sorted(ranked_df.collect()) == [(i, i + 1) for i in range(50)]


def test_join_strategy_depends_on_measured_size(spark):
    lookup_df = spark.range(1)
    threshold_bytes = small_table_threshold_bytes(spark)
    strategies = [
        Lookup(lookup_df, ["id"], factor * threshold_bytes).strategy
        for factor in (1, 10, 1_000)
    ]
    assert strategies == ["broadcast", "shuffle_hash", "merge"]


def test_large_lookup_is_not_shuffled_for_small_input(spark, capsys):
    small_df = spark.range(5).selectExpr("id AS order_item_id", "30 * id AS key")
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS score")
    joined_df = join_lookups(small_df, Lookup(lookup_df, ["key"], n_bytes=10**12))
    assert [row.score for row in sorted(joined_df.collect())] == [
        0,
        -30,
        -60,
        -90,
        None,
    ]
    joined_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_small_input_threshold_applies_to_combined_size(spark):
    n_rows = small_table_threshold_bytes(spark) // 10
    first_df = spark.range(n_rows)
    second_df = spark.range(n_rows, 2 * n_rows)
    assert small_input_bytes(first_df.union(first_df)) == 8 * n_rows
    assert small_input_bytes(first_df.union(second_df)) is None


def test_measure_reports_uncompressed_size(rows):
    measured = measure(rows.select(F.repeat(F.lit("x"), 1_000).alias("text")))
    assert measured.n_rows == N_ROWS
    assert measured.n_bytes > 1_000 * N_ROWS


def test_scans_prune_unused_columns(spark, shop, capsys):
    one_time_buyer_rate(spark, shop).explain("formatted")
    assert "ReadSchema: struct<user_id:bigint,returned:int>" in capsys.readouterr().out
