"""Category encodings are joined to a large design matrix without an extra shuffle."""

from sendback.plans.encodings.folds import blended_woe, design_matrix
from tests import made_up
from tests.test_large_joins import count_order_line_shuffles


def test_design_matrix_does_not_shuffle_reloaded_model_tables(
    spark, spark_at_scale, tmp_path, capsys
):
    folder = made_up.write_tables(tmp_path, **made_up.make_evenly_distributed_tables())
    design_df = design_matrix(spark_at_scale, folder)
    expected_df = blended_woe(spark, folder)
    assert count_order_line_shuffles(design_df, capsys) == 0
    assert sorted(design_df.select(*expected_df.columns).collect()) == sorted(
        expected_df.collect()
    )
