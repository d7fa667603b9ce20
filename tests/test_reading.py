"""Tests that jobs limit input scans and that small batches skip most of a large table."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from sendback.operators.encoding import Encoding, LevelScores
from sendback.operators.lookups import filter_by_keys
from sendback.plans.exploration.overview import explore_order_lines
from sendback.plans.features import feature_tables, feature_updates
from sendback.sources.tables import create_literal_df, write_table
from tests import made_up
from tests.comparing import assert_matches_definition

EXPLORATION_REPORTS = (
    "column_profile",
    "numeric_summary",
    "quality_violations",
    "histogram_compare",
    "daily_series",
    "split_price_stats",
    "item_price_distributions",
    "top_customers",
    "key_overlap",
    "return_rate_by_value",
    "category_cardinality",
    "information_value",
    "iv_threshold_sweep",
)


def count_scanned_rows(spark, action, path: str) -> int:
    """Run `action` and return the total rows scanned from `path`, per Spark's SQL metrics."""
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    status_store = spark._jsparkSession.sharedState().statusStore()
    wait_for_listeners = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty

    def get_last_execution_id() -> int:
        wait_for_listeners()
        return status_store.executionsList().last().executionId()

    spark.range(1).count()
    first_execution_id = get_last_execution_id() + 1
    action()
    total_rows = 0
    for execution_id in range(first_execution_id, get_last_execution_id() + 1):
        metrics_text = status_store.executionMetrics(execution_id).toString()
        metric_values = dict(re.findall(r"(\d+) -> (\d[\d,]*)", metrics_text))
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan") and path in node.desc():
                metrics = {metric.name(): metric for metric in as_java(node.metrics())}
                accumulator_id = str(metrics["number of output rows"].accumulatorId())
                total_rows += int(
                    metric_values.get(accumulator_id, "0").replace(",", "")
                )
    return total_rows


@pytest.fixture(scope="module")
def watched(spark):
    """Return a session that forces large-scale query plans and shows untruncated scan paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    session.conf.set("parquet.page.row.count.limit", "500")
    return session


def test_build_features_scans_input_four_times(watched, awkward):
    def run_build():
        feature_tables.build_features(watched, awkward)

    assert count_scanned_rows(watched, run_build, f"{awkward}/known_lines") == 4 * 900


def test_small_change_feed_updates_only_affected_lines(either_spark, tmp_path):
    dates = [made_up.START_DATE + timedelta(n) for n in range(5)]
    lines = [
        made_up.make_line(
            n,
            user_id=n % 7,
            item_id=2 * (n % 11),
            order_date=dates[n % 5],
            item_price=n,
        )
        for n in range(200)
    ]
    price_update = made_up.make_update_message(1, 0, lines[3] | {"item_price": 999.0})
    void_update = made_up.make_update_message(2, 0, lines[8], voided=True)
    data_dir = made_up.write_tables(
        tmp_path,
        known_lines=lines,
        unknown_lines=lines,
        line_updates=[price_update, void_update],
    )
    refreshed_df = feature_updates.refresh_features(either_spark, data_dir)
    assert_matches_definition(refreshed_df, data_dir, "refresh_features")


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_filter_by_keys_skips_pages_of_sorted_table(watched, tmp_path, kind):
    keys_df = watched.range(0, 200_000, 1, 2).select(
        F.col("id").cast(kind).alias("key")
    )
    stored_df = write_table(
        keys_df.sortWithinPartitions("key"), str(tmp_path / "state")
    )
    ids_df = create_literal_df(
        watched, zip([5, 70_000, 70_001, 199_999, -3, None]), "key long"
    )
    lookup_keys_df = ids_df.select(ids_df.key.cast(kind))
    matched_rows = []

    def run_lookup():
        matched_rows.extend(
            filter_by_keys(stored_df, lookup_keys_df, ["key"]).collect()
        )

    assert 0 < count_scanned_rows(watched, run_lookup, str(tmp_path)) < 5_000
    assert sorted(int(row.key) for row in matched_rows) == [5, 70_000, 70_001, 199_999]


def test_small_batch_scans_subset_of_saved_scores(watched, tmp_path):
    known_df = watched.range(0, 200_000, 1, 2).selectExpr(
        "id AS order_item_id", "id % 120000 AS user_id", "INT(id % 3 = 0) AS returned"
    )
    Encoding("woe", ("user_id",), thresholds=2).fit(known_df).save(str(tmp_path))
    scores = LevelScores.load(watched, str(tmp_path))
    scored_rows = []
    lines = [(1, 6), (2, 79_999), (3, 100_000), (4, None)]
    batch_df = create_literal_df(watched, lines, "order_item_id long, user_id long")

    def score_batch():
        scored_rows.extend(
            scores.needed_by(batch_df).transform(batch_df, counted=True).collect()
        )

    assert 0 < count_scanned_rows(watched, score_batch, str(tmp_path)) < 10_000
    assert sorted(scored_rows) == sorted(
        scores.transform(batch_df, counted=True).collect()
    )
