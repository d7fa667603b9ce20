"""Tests that measuring a large table materializes it only if it is not already materialized."""

from sendback.operators.sizing import measure
from sendback.sources.scratch import materialize


def test_measure_reuses_materialized_table(spark_at_scale):
    materialized_df = materialize(spark_at_scale.range(100))
    measured = measure(materialized_df)
    assert set(measured.table.inputFiles()) == set(materialized_df.inputFiles())
    assert (measured.n_rows, measured.n_bytes) == (100, 1_600)

    measured_subset = measure(materialized_df.filter("id < 10"))
    assert set(measured_subset.table.inputFiles()).isdisjoint(
        materialized_df.inputFiles()
    )
    assert measured_subset.n_rows == 10
