"""Large feature tables are joined in one shuffle, and their wide rows are never sorted."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from sendback.operators import lookups
from sendback.operators.lookups import Lookup, join_lookups
from sendback.plans.features.model_tables import build_feature_rows
from sendback.sources.tables import write_table
from tests import made_up
from tests.comparing import assert_matches_definition, assert_same_rows


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_order_line_shuffles(df, capsys) -> int:
    """Count the shuffles of order lines in the plan, excluding shuffles of aggregates."""
    df.explain("formatted")
    return len(
        re.findall(r"\) Exchange\nInput .*order_item_id", capsys.readouterr().out)
    )


def test_basket_and_price_joins_share_one_shuffle(spark_at_scale, tmp_path, capsys):
    folder = made_up.write_tables(tmp_path, **made_up.make_evenly_distributed_tables())
    features_df = build_feature_rows(spark_at_scale, folder)
    assert count_order_line_shuffles(features_df, capsys) == 1
    assert "SortMergeJoin" not in get_physical_plan(features_df)
    assert_matches_definition(features_df, folder, "build_features")


@pytest.mark.parametrize(
    "day, is_even", [("nullif(id % 50, 7)", True), ("sign(id % 9)", False)]
)
def test_join_is_salted_only_when_shared_key_is_skewed(spark_at_scale, day, is_even):
    df = spark_at_scale.range(2_000).selectExpr(
        "id % 1500 AS order_item_id",
        f"{day} AS day",
        "nullif(id % 7, 3) AS a",
        "id % 11 AS b",
    )
    lookup_dfs = {
        key: df.groupBy(key, "day").count().toDF(key, "day", f"n_{key}") for key in "ab"
    }
    large_lookups = (
        Lookup.of(lookup_df, [key, "day"]) for key, lookup_df in lookup_dfs.items()
    )
    joined_df = join_lookups(df, *large_lookups, shared_key="day")
    expected_df = df.join(lookup_dfs["a"], ["a", "day"], "left").join(
        lookup_dfs["b"], ["b", "day"], "left"
    )
    assert ("_salt" not in get_physical_plan(joined_df)) == is_even
    assert_same_rows(
        joined_df.collect(), expected_df.select(*joined_df.columns).collect()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_large_lookup_uses_more_partitions_instead_of_sort_merge_join(
    spark_at_scale, how
):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    df = spark_at_scale.range(900).selectExpr("id AS order_item_id", key_expr)
    lookup_df = spark_at_scale.range(500).selectExpr("INT(id) AS key", "-id AS score")
    joined_df = join_lookups(
        df, Lookup(lookup_df, ["key"], 20 * lookups._TASK_BYTES), how=how
    )
    assert (
        "SortMergeJoin" not in get_physical_plan(joined_df)
        and joined_df.rdd.getNumPartitions() == 20
    )
    expected_df = df.join(lookup_df, "key", how).select(*joined_df.columns)
    assert_same_rows(joined_df.collect(), expected_df.collect())


def test_partitioned_write_uses_concurrent_writers_and_restores_conf(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def record_conf_and_write(*args, **kwargs):
        writer_limits.append(int(session.conf.get(conf_key)))
        original_parquet(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_conf_and_write)
    df = session.range(10).selectExpr("id", "INT(id % 2) AS known")
    assert_same_rows(
        write_table(df, str(tmp_path / "t"), ["known"]).collect(), df.collect()
    )
    assert writer_limits[0] >= 2 and session.conf.get(conf_key, None) is None
