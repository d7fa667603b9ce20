"""Jobs that write feature tables shuffle order lines once, with or without category encodings."""

import pyarrow.parquet as pq
import pytest

from sendback.plans.features import feature_tables, model_tables
from tests import made_up
from tests.comparing import assert_same_table
from tests.test_large_joins import count_order_line_shuffles


@pytest.mark.parametrize(
    "encoding", [model_tables.LOG_ODDS_ENCODING, model_tables.MEAN_ENCODING]
)
def test_user_and_item_encodings_share_one_shuffle(
    spark, spark_at_scale, encoding, tmp_path, capsys
):
    folder = made_up.write_tables(tmp_path, **made_up.make_evenly_distributed_tables())
    id_encoding = encoding.of_features(["user_id", "item_id"])
    features_df = model_tables.build_feature_rows(
        spark_at_scale, folder, encoding=id_encoding
    )
    assert count_order_line_shuffles(features_df, capsys) == 1
    expected_df = feature_tables.publish_feature_tables(
        spark, folder, encoding=id_encoding
    ).full
    assert_same_table(features_df.toArrow(), expected_df.toArrow())


def test_full_and_model_tables_use_zstd_compression(spark, awkward, tmp_path):
    feature_tables.build_features(spark, awkward, str(tmp_path))
    for table_name in ("full", "model_tables"):
        footers = map(
            pq.read_metadata, tmp_path.glob(f"**/{table_name}/known=*/part-*.parquet")
        )
        assert {footer.row_group(0).column(0).compression for footer in footers} == {
            "ZSTD"
        }
