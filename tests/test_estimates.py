"""Approximate reports match the exact results within their documented error bounds."""

import duckdb
import numpy as np
import pytest

from sendback.plans.evaluation import past_models
from sendback.plans.exploration import comparisons, profiles
from tests import made_up
from tests.comparing import (
    SQL_DEFINITIONS,
    assert_same_rows,
    run_sql_definition,
    run_sql,
)


@pytest.fixture(scope="module")
def diverse(tmp_path_factory):
    """A dataset with enough distinct values to exceed the capacity of every sketch."""
    folder = made_up.write_tables(
        tmp_path_factory.mktemp("diverse"), known_lines=[made_up.make_line(0)]
    )
    with duckdb.connect() as connection:
        connection.sql(
            f"""CREATE TABLE lines AS SELECT line.* REPLACE (
                    i AS order_item_id, if(i % 3 = 0, 0, i) AS user_id,
                    i % (1 + i % 900) AS item_id,
                    exp(hash(i) % 100000 / 1e4) AS item_price,
                    (hash(i) % 7 < i % 5)::INT AS returned,
                    user_dob + (i % 9000)::INT AS user_dob)
                FROM '{folder}/known_lines.parquet' AS line, range(150000) AS numbers(i)"""
        )
        table_queries = {
            "known_lines": "FROM lines WHERE order_item_id < 100000",
            "unknown_lines": "SELECT * EXCLUDE (returned) FROM lines WHERE order_item_id >= 70000",
            "past_scores": """SELECT order_item_id, 'model' AS model_name,
                (order_item_id % 5 + ln(item_price)) / 15 AS probability FROM lines""",
        }
        for name, sql in table_queries.items():
            connection.sql(sql).write_parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(params=["awkward", "diverse", "uniform"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_cardinality(spark, folder):
    exact = run_sql(
        folder,
        f"""SELECT CASE known WHEN 1 THEN 'known' WHEN 0 THEN 'unknown' ELSE 'both' END AS scope,
                   feature, [count(level), count(DISTINCT level)] AS counts
            FROM ({SQL_DEFINITIONS["pooled_levels"]}) GROUP BY feature, ROLLUP (known)""",
    )
    counts = {
        (row["scope"], row["feature"]): row["counts"] for row in exact.to_pylist()
    }
    estimates = profiles.approx_cardinality(spark, folder).collect()
    assert len(estimates) == 21
    for row in estimates:
        n_non_null, n_distinct = counts.get((row.scope, row.feature), (0, 0))
        assert row.n_filled == n_non_null
        assert row.n_levels == pytest.approx(n_distinct, rel=0.02)


def test_key_overlap(spark, folder):
    exact = {
        row["feature"]: row
        for row in run_sql_definition(folder, "key_overlap").to_pylist()
    }
    estimates = comparisons.approx_key_overlap(spark, folder).collect()
    assert len(estimates) == 3
    for row in estimates:
        expected = exact[row.feature]
        union_size = expected["n_known"] + expected["n_unknown"] - expected["n_shared"]
        assert row.n_shared == pytest.approx(
            expected["n_shared"], abs=0.03 * union_size
        )
        assert 0 <= row.n_shared <= min(row.n_known, row.n_unknown)
        assert row.overlap_share == (
            row.n_shared / row.n_unknown if row.n_unknown else None
        )


def test_quartiles(spark, folder):
    measures = (
        run_sql_definition(folder, "scoped_measures")
        .to_pandas()
        .groupby(["scope", "measure"])
        .x
    )
    estimates = profiles.approx_quartiles(spark, folder).collect()
    assert len(estimates) == 36
    for row in estimates:
        values = measures.get_group((row.scope, row.measure)).dropna()
        p = row.quartile / 4
        assert row.n_values == len(values)
        assert (row.estimate is None) == values.empty
        if not values.empty:
            assert (values < row.estimate).sum() <= (p + 0.001) * len(values) + 1
            assert (values <= row.estimate).sum() >= (p - 0.001) * len(values) - 1


def test_frequent_values(spark, folder):
    exact = run_sql(
        folder,
        f"""WITH texts AS (SELECT delivery_date::TEXT AS delivery_date, user_dob::TEXT AS user_dob,
                                  user_reg_date::TEXT AS user_reg_date,
                                  user_id::TEXT AS user_id, item_id::TEXT AS item_id
                           FROM ({SQL_DEFINITIONS["aligned_lines"]}))
            SELECT name, value, count(*) FROM (UNPIVOT texts ON COLUMNS(*))
            GROUP BY ALL HAVING 200 * count(*) >= (SELECT count(*) FROM known_lines)""",
    )
    actual = profiles.approx_frequent_values(spark, folder).collect()
    assert_same_rows(actual, [list(row.values()) for row in exact.to_pylist()])


def test_roc_auc(either_spark, folder):
    exact = [
        list(row.values())
        for row in run_sql_definition(folder, "roc_auc_by_model").to_pylist()
    ]
    assert_same_rows(
        past_models.approx_roc_auc(either_spark, folder).collect(), exact, 0.002
    )


@pytest.mark.parametrize(
    ("report", "definition", "curve"),
    [
        (comparisons.density_compare, "exact_density_curves", ["measure", "known"]),
        (
            comparisons.item_price_density,
            "exact_item_price_curves",
            ["item_id", "known"],
        ),
    ],
)
@pytest.mark.parametrize("data", ["shop", "awkward", "extreme"])
def test_density_curves(either_spark, request, data, report, definition, curve):
    folder = request.getfixturevalue(data)
    estimated, exact = (
        table.to_pandas().set_index([*curve, "grid_point"]).sort_index()
        for table in (
            report(either_spark, folder).toArrow(),
            run_sql_definition(folder, definition),
        )
    )
    assert estimated.index.equals(exact.index)
    np.testing.assert_allclose(
        estimated.drop(columns="density"), exact.drop(columns="density")
    )
    peaks = exact.density.groupby(curve).transform("max")
    assert ((estimated.density - exact.density).abs() <= 0.003 * peaks).all()
