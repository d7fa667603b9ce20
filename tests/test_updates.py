"""Tests that stored tables converge however the change feed is batched, ordered or replayed."""

from datetime import timedelta
from pathlib import Path

import pytest

from sendback import Inputs
from sendback.operators import features
from sendback.operators.cleaning import union_inputs
from sendback.operators.features import for_models
from sendback.plans.encodings import woe_maps
from sendback.plans.features import feature_tables, feature_updates
from sendback.plans.features.model_tables import read_model_tables
from sendback.plans.ingestion.line_updates import merge_line_updates
from sendback.sources.tables import read_table
from sendback.sources.versions import get_current_version_path
from tests import made_up
from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    assert_same_table,
    run_sql_definition,
)


def get_table_size_bytes(version_path: str | Path) -> int:
    return sum(
        path.stat().st_size for path in Path(version_path).glob("*/part=*/*.parquet")
    )


@pytest.fixture
def deliveries(awkward, tmp_path):
    """Return three change feed batches: the newer half, the older half and a full replay."""
    change_feed = sorted(
        made_up.make_edge_case_tables()["line_updates"],
        key=lambda row: row["changed_at"],
    )
    halves = {
        "newer": change_feed[len(change_feed) // 2 :],
        "older": change_feed[: len(change_feed) // 2],
    }
    for name, rows in halves.items():
        made_up.write_rows(tmp_path / name, "line_updates", rows)
    return [
        *(Inputs(awkward, line_updates=str(tmp_path / name)) for name in halves),
        awkward,
    ]


def test_incremental_woe_map_matches_full_refresh(spark, awkward, deliveries, tmp_path):
    output_dir = str(tmp_path / "map")
    woe_maps.woe_map(spark, awkward, output_dir)
    for batch in deliveries:
        updated_df = woe_maps.update_woe_map(spark, batch, output_dir)
    assert updated_df.filter("NOT woe <=> old_woe").isEmpty()
    expected = (
        run_sql_definition(awkward, "refresh_woe_map")
        .drop_columns("old_woe")
        .drop_null()
    )
    assert_same_table(updated_df.drop("old_woe").toArrow(), expected)


def test_woe_map_retracts_superseded_updates(spark, awkward, deliveries, tmp_path):
    output_dir, (newer_batch, older_batch, _) = str(tmp_path / "map"), deliveries
    woe_maps.refresh_woe_map(spark, older_batch, output_dir)
    updated_df = (
        woe_maps.update_woe_map(spark, newer_batch, output_dir).drop("old_woe").dropna()
    )
    expected = (
        run_sql_definition(awkward, "refresh_woe_map")
        .drop_columns("old_woe")
        .drop_null()
    )
    assert_same_table(updated_df.toArrow(), expected)


def test_incremental_feature_tables_match_full_refresh(
    spark, awkward, deliveries, tmp_path
):
    output_dir = str(tmp_path / "features")
    feature_tables.build_features(spark, awkward, output_dir)
    for batch in deliveries:
        updated_df = feature_updates.update_feature_tables(spark, batch, output_dir)
    assert_matches_definition(updated_df, awkward, "refresh_features")
    version_path = get_current_version_path(
        spark, feature_tables.variant_root(output_dir)
    )
    stored_df = union_inputs(*read_model_tables(spark, version_path))
    assert_same_table(stored_df.toArrow(), for_models(updated_df).toArrow())
    assert get_table_size_bytes(version_path) == 0


def test_small_update_is_atomic_and_rewrites_few_shards(spark, tmp_path, monkeypatch):
    lines = [
        made_up.make_line(n, user_id=n // 2, item_id=2 * (n % 400), item_price=n)
        for n in range(4_000)
    ]
    price_update = made_up.make_update_message(1, 0, lines[3] | {"item_price": 1.0})
    void_update = made_up.make_update_message(2, 0, lines[8], voided=True)
    tables = {"known_lines": lines, "unknown_lines": lines[1_000:]}
    baseline_dir = made_up.write_tables(tmp_path / "quiet", **tables)
    output_dir = str(tmp_path / "out")
    updates_dir = made_up.write_tables(
        tmp_path / "fed", **tables, line_updates=[price_update, void_update]
    )
    feature_updates.refresh_features(spark, baseline_dir, output_dir, n_shards=32)
    root = feature_tables.variant_root(output_dir)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(feature_updates, "for_models", lambda _: 1 / 0)
        feature_updates.update_feature_tables(spark, updates_dir, output_dir)
    unchanged_df = feature_updates.read_feature_table(
        spark, get_current_version_path(spark, root)
    )
    assert_matches_definition(unchanged_df, baseline_dir, "refresh_features")

    updated_df = feature_updates.update_feature_tables(spark, updates_dir, output_dir)
    assert_matches_definition(updated_df, updates_dir, "refresh_features")
    (v0_path,) = Path(root).glob("v0-*")
    assert (
        0
        < get_table_size_bytes(get_current_version_path(spark, root))
        < get_table_size_bytes(v0_path) / 8
    )


def test_large_update_does_not_materialize_stored_features(
    spark_at_scale, tmp_path, monkeypatch
):
    tables = made_up.make_evenly_distributed_tables()
    materialized_cols = []
    real_materialize = features.materialize
    change_feed = [
        made_up.make_update_message(
            n, 0, line | {"item_price": 99.0}, voided=n % 9 == 0
        )
        for n, line in enumerate(tables["known_lines"][::3])
    ]
    data_dir = made_up.write_tables(tmp_path, **tables, line_updates=change_feed)
    output_dir = f"{tmp_path}/out"
    monkeypatch.setattr(
        features,
        "materialize",
        lambda df: materialized_cols.extend(df.columns) or real_materialize(df),
    )
    refreshed_df = feature_updates.refresh_features(
        spark_at_scale, data_dir, output_dir, n_shards=4
    )
    assert_matches_definition(refreshed_df, data_dir, "refresh_features")
    assert "item_price" in materialized_cols and "rel_pfreq" not in materialized_cols

    feature_updates.update_feature_tables(spark_at_scale, data_dir, output_dir)
    assert (
        get_table_size_bytes(
            get_current_version_path(
                spark_at_scale, feature_tables.variant_root(output_dir)
            )
        )
        == 0
    )


def test_new_trading_day_shifts_window_frames_of_unchanged_items(spark, tmp_path):
    new_line = made_up.make_line(
        9_000, order_date=made_up.START_DATE + timedelta(50), user_id=9_000
    )
    tables = made_up.make_edge_case_tables() | {
        "line_updates": [made_up.make_update_message(1, 0, new_line)]
    }
    data_dir = made_up.write_tables(tmp_path, **tables)
    refreshed_df = feature_updates.refresh_features(spark, data_dir)
    assert_matches_definition(refreshed_df, data_dir, "refresh_features")


def test_merge_line_updates_is_idempotent(spark, awkward, tmp_path):
    output_dir = str(tmp_path)
    first_df = merge_line_updates(spark, awkward, output_dir)
    merged_inputs = Inputs(
        awkward,
        known_lines=f"{get_current_version_path(spark, output_dir)}/known_lines.parquet",
    )
    second_df = merge_line_updates(spark, merged_inputs, output_dir)
    assert_same_rows(
        second_df.drop("origin").collect(), first_df.drop("origin").collect()
    )


def test_saved_woe_map_scores_new_lines(spark, awkward, tmp_path):
    fitted_df = woe_maps.woe_map(spark, awkward, str(tmp_path)).filter(
        "feature = 'item_color'"
    )
    woe_by_level = dict(fitted_df.select("level", "woe").collect())
    unknown_df = read_table(spark, awkward, "unknown_lines")
    scored_rows = (
        woe_maps.load_woe_map(spark, str(tmp_path))
        .transform(unknown_df, counted=False)
        .collect()
    )
    assert all(
        row.woe_item_color == woe_by_level.get(row.item_color, 0) for row in scored_rows
    )
