"""A bucketed lookup is joined without being shuffled, and hot keys do not skew the partitions."""

import pytest
from pyspark.sql import functions as F

from sendback.operators.lookups import Lookup, join_lookups
from tests.comparing import assert_same_rows

BUCKET_KEYS = ["user_id", "day"]


@pytest.fixture(scope="module")
def saved(spark_at_scale, tmp_path_factory) -> Lookup:
    path = str(tmp_path_factory.mktemp("lookup") / "it's here")
    lookup_df = spark_at_scale.range(1, 4_000).selectExpr(
        "id AS user_id", "id % 2 AS day", "-id AS n"
    )
    Lookup.stored(lookup_df, BUCKET_KEYS).save(path)
    return Lookup.load(spark_at_scale, path)


@pytest.fixture(scope="module")
def lines(spark_at_scale):
    """Skewed order lines: a third share a matched key, a third an unmatched key, and one is null."""
    user_expr = (
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN 0 ELSE nullif(id, 2) END AS user_id"
    )
    return spark_at_scale.range(6_000).selectExpr(
        "id AS order_item_id", user_expr, "user_id % 2 AS day"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_bucketed_join_matches_plain_join(saved, lines, how):
    joined_df = join_lookups(lines, saved, how=how)
    expected_df = lines.join(saved.table, BUCKET_KEYS, how).select(*joined_df.columns)
    assert_same_rows(joined_df.collect(), expected_df.collect())


def test_bucketed_join_shuffles_only_order_lines_without_skew(
    spark_at_scale, saved, lines
):
    joined_df = join_lookups(lines, saved)
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    (shuffle,) = [
        node for node in plan.splitlines() if "Exchange hashpartitioning" in node
    ]
    assert "order_item_id" in shuffle and "Bucketed: true" in plan
    partition_sizes = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("n"))
        .collect()
    )
    assert len(partition_sizes) == saved.n_buckets and max(
        row[1] for row in partition_sizes
    ) < 1.3 * 6_000 / len(partition_sizes)
    assert [
        table for table in spark_at_scale.catalog.listTables() if not table.isTemporary
    ] == []
