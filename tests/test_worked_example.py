"""Tests of features and scores against hand-calculated values for ten synthetic order lines."""

from dataclasses import replace
from datetime import date

import pytest

from sendback import Inputs, ShopRules
from sendback.operators.encoding import Encoding
from sendback.operators.features import FeatureOptions
from sendback.plans.encodings.evidence import information_value
from sendback.plans.features import feature_tables, line_features, price_features
from sendback.plans.lines import read_combined
from sendback.sources.schemas import UNKNOWN_LINES_SCHEMA
from sendback.sources.versions import get_current_version_path
from tests.comparing import assert_same_rows

HEADER = ",".join(UNKNOWN_LINES_SCHEMA.names)

KNOWN_LINES_CSV = f"""{HEADER},return
1,2016-04-01,2016-04-03,4,m,gold,101,10.0,1,Mrs,1970-01-01,A,2015-02-17,1
2,2016-04-01,2016-04-05,5,l,red,101,30.0,1,Mrs,1970-01-01,A,2015-02-17,1
3,2016-04-01,,6,unsized,?,102,30.0,1,Mrs,1970-01-01,A,2015-02-17,0
4,2016-04-02,1994-12-31,4,m,floral,101,50.0,2,Mr,1900-11-21,B,2016-04-03,0
5,2016-06-25,2016-06-28,8,38,red,102,0.0,3,Company,,A,2016-06-01,0
6,2016-06-26,2016-06-27,6,unsized,dark navy,102,20.0,1,Mrs,1970-01-01,A,2015-02-17,1
7,2016-07-09,2016-07-19,8,38,red,102,0.0,4,Family,1949-11-21,B,2016-04-01,0
8,2016-07-10,2016-07-12,6,unsized,red,102,40.0,2,Mr,1900-11-21,B,2016-04-03,0
"""

UNKNOWN_LINES_CSV = f"""{HEADER}
9,2016-08-01,2016-08-06,4,xl,blue,3,15.0,5,not reported,1990-06-15,C,2016-08-01
10,2016-08-02,,1,m,red,1,20.0,1,Mrs,1970-01-01,A,2015-02-17
"""


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("example")
    (data_dir / "known.csv").write_text(KNOWN_LINES_CSV)
    (data_dir / "unknown.csv").write_text(UNKNOWN_LINES_CSV)
    return Inputs(
        known_lines=f"{data_dir}/known.csv", unknown_lines=f"{data_dir}/unknown.csv"
    )


@pytest.fixture(scope="module")
def tables(spark, source):
    return feature_tables.publish_feature_tables(spark, source)


def test_feature_values(tables):
    feature_cols = (
        "orderday age clt delivery_time rel_pfreq most_exp_item solo_purchase".split()
    )
    ratio_cols = ["mean_ref_price", "rolling_mean_ref_price"]
    features_df = tables.full.select("order_item_id", *feature_cols, *ratio_cols)
    # Line 10 verifies the window frame: seven calendar days would give 20 / 20, and a frame
    # over only the item's own sales would give 20 / 30.
    assert_same_rows(
        features_df.collect(),
        [
            (1, 0, 46.0, 410, 2.0, 1 / 2, 0, 0, 10 / 27.5, 10 / 20),
            (2, 0, 46.0, 410, 4.0, 1 / 2, 1, 0, 30 / 27.5, 30 / 20),
            (3, 0, 46.0, 410, None, 1 / 2, 1, 0, 1.0, 1.0),
            (4, 1, 46.0, 0, 3.0, 1 / 1, 1, 1, 50 / 27.5, 50 / 35),
            (5, 2, 46.0, 25, 3.0, 1 / 26, 1, 1, 0.0, 0.0),
            (6, 3, 47.0, 496, 1.0, 2 / 88, 1, 1, 20 / 30, 20 / 25),
            (7, 4, 67.0, 100, 10.0, 1 / 101, 1, 1, 0.0, 0.0),
            (8, 5, 46.0, 99, 2.0, 2 / 100, 1, 1, 40 / 30, 40 / 30),
            (9, 6, 26.0, 1, 5.0, 1 / 2, 1, 1, 1.0, 1.0),
            (10, 7, 47.0, 533, None, 3 / 125, 1, 1, 20 / 27.5, 20 / 35),
        ],
    )


def test_model_tables_split_by_input_drop_dates_and_use_float32(tables):
    assert (tables.known.count(), tables.unknown.count()) == (8, 2)
    assert tables.known.dtypes == tables.unknown.dtypes
    assert len(tables.known.columns) == 32
    assert {dtype for _, dtype in tables.known.dtypes} == {
        "bigint",
        "int",
        "float",
        "string",
    }


@pytest.mark.parametrize(
    ("method", "scores"),
    [
        ("mean", [2 / 3, 1 / 3, 0.0, 0.5]),
        ("log_odds", [-0.693147, 0.693147, 4.595120, 0.0]),
        ("woe", [-1.2040, 0.1823, 3.6889, 0.0]),
    ],
)
def test_item_encoding_scores(spark, source, method, scores):
    combined_df = read_combined(spark, source)
    encoding = Encoding(method, ("item_id",))
    scored_df = encoding.fit(combined_df).transform(combined_df, counted=True)
    item_scores_df = scored_df.select(
        "item_id", encoding.score_columns["item_id"]
    ).distinct()
    assert_same_rows(item_scores_df.collect(), enumerate(scores, start=1), 1e-6)


def test_information_values(spark, source):
    report_df = information_value(
        spark, source, ["item_id", "user_id", "item_size"], correction=0.01
    )
    assert_same_rows(
        report_df.select("feature", "iv", "iv_rank").collect(),
        [
            ("user_id", 3.961360, 1),
            ("item_size", 2.724687, 2),
            ("item_id", 2.049580, 3),
        ],
        1e-6,
    )


def test_feature_options_and_shop_rules_are_applied(spark, source):
    rules = ShopRules(
        summer_sale=(date(2016, 8, 1), date(2016, 8, 31)), titles=("Company",)
    )
    options = FeatureOptions(aggregates=("max",), window=1)
    full_df = feature_tables.build_features(
        spark, replace(source, rules=rules), options=options
    )
    assert full_df.columns[-3:] == [
        "title_company",
        "max_ref_price",
        "rolling_max_ref_price",
    ]
    lines = full_df.orderBy("order_item_id").collect()
    assert [row.summer_sale for row in lines] == [0] * 8 + [1, 1]
    assert [row.rolling_max_ref_price for row in lines] == [
        1 / 3,
        1,
        1,
        1,
        0,
        1,
        0,
        1,
        1,
        1,
    ]


def test_inferred_title_indicators_match_feature_table(spark, source, tables):
    indicators_df = line_features.title_indicators(spark, source)
    assert len(indicators_df.columns) == 6
    assert_same_rows(
        indicators_df.collect(), tables.full.select(*indicators_df.columns).collect()
    )


def test_price_matrix_writes_date_axis_and_long_format(spark, source, tmp_path):
    price_features.item_price_matrix(spark, source, str(tmp_path), aggregate="mean")
    version_path = get_current_version_path(spark, str(tmp_path))
    date_axis = [
        day for _, day in sorted(spark.read.parquet(f"{version_path}/dates").collect())
    ]
    cells_df = spark.read.parquet(f"{version_path}/cells")
    assert cells_df.count() == 4 * 8
    assert_same_rows(
        cells_df.filter("item_id = 1").drop("item_id").collect(),
        zip(date_axis, [20.0, 50.0, None, None, None, None, None, 20.0]),
    )
