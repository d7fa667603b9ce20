"""Tests of reports against hand-calculated results for small synthetic datasets."""

from datetime import timedelta
from math import log

import pytest

from sendback.plans.encodings import encoded_lines, evidence
from sendback.plans.exploration import comparisons
from sendback.plans.features import line_features, price_features
from tests import made_up
from tests.comparing import assert_same_rows


def date_at_offset(n_days):
    return made_up.START_DATE + timedelta(n_days)


@pytest.fixture
def data(tmp_path):
    """Return a factory that writes input tables from per-line overrides of the default line."""

    def write_dataset(known, unknown=()):
        known_lines, unknown_lines = (
            [
                made_up.make_line(line_id, **overrides)
                for line_id, overrides in enumerate(lines)
            ]
            for lines in (known, unknown)
        )
        return made_up.write_tables(
            tmp_path, known_lines=known_lines, unknown_lines=unknown_lines
        )

    return write_dataset


def test_binning_splits_distinct_values_and_enforces_min_bin_size(spark, data):
    # With 20 lines the minimum bin size is 2. Three or four bins would isolate the price 3.
    prices = [1.0] * 10 + [2.0, 3.0] + [4.0] * 2 + [9.0] * 5 + [None]
    data_dir = data([{"item_price": price} for price in prices])
    bins_df = (
        evidence.bin_count_search(spark, data_dir)
        .filter("measure = 'item_price'")
        .drop("measure")
    )
    assert_same_rows(
        bins_df.collect(), [(0, 2, 1.0, 3.0, 12, 2.0), (1, 2, 4.0, 9.0, 7, 6.5)]
    )
    binned_rows = sorted(evidence.bin_numeric(spark, data_dir).collect())
    assert [row.binned_item_price for row in binned_rows] == [2.0] * 12 + [6.5] * 7 + [
        None
    ]


def test_iv_sweep_merges_rare_levels_with_literal_misc(spark, data):
    labels_by_color = {"a": [1, 1, 1, 0], "b": [0, 0], "misc": [1, 0]}
    data_dir = data(
        [
            {"item_color": c, "returned": y}
            for c in labels_by_color
            for y in labels_by_color[c]
        ]
    )
    sweep_df = evidence.iv_threshold_sweep(spark, data_dir).filter(
        "feature = 'item_color'"
    )
    # The shares of kept and returned lines are (1/4, 3/4) for a, (1/2, 0) for b and equal for misc.
    # Merging b and misc gives (3/4, 1/4), which contributes the same IV as a.
    iv_a = round(log(3), 4) / 2
    iv_b = round(log(0.5 / 0.00001), 4) / 2
    steps = [(3, iv_a + iv_b)] * 2 + [(2, 2 * iv_a)] * 2 + [(1, 0.0)] * 26
    expected = [
        (threshold, *step, threshold == 5)
        for threshold, step in enumerate(steps, start=1)
    ]
    assert_same_rows(sweep_df.drop("feature").collect(), expected)


def test_rolling_prices_use_trading_days_and_fill_forward_and_backward(spark, data):
    filler_lines = [
        {"order_date": date_at_offset(2 * n), "item_id": 100, "item_price": None}
        for n in range(11)
    ]
    sales = [(1, 10.0), (1, 30.0), (2, 5.0)]
    data_dir = data(
        filler_lines
        + [
            {"order_date": date_at_offset(2 * n), "item_price": price}
            for n, price in sales
        ]
    )
    grid_df = price_features.filled_rolling_prices(spark, data_dir)
    rolling_prices = [
        row[-3:] for row in sorted(grid_df.filter("item_id = 1").collect())
    ]
    assert rolling_prices == [
        (20, 30, True),
        (20, 30, False),
        *[(12.5, 30, False)] * 6,
        (5, 5, False),
        *[(5, 5, True)] * 2,
    ]
    assert {row[-3:] for row in grid_df.filter("item_id = 49").collect()} == {
        (None, None, True)
    }


def test_daily_series_moving_average_spans_seven_trading_days(spark, data):
    known = [
        {"order_date": date_at_offset(3 * n), "item_price": 10.0 + n} for n in range(8)
    ]
    known.append({"order_date": date_at_offset(21), "item_price": 20.0})
    unlabelled_row, *labelled_rows = sorted(
        comparisons.daily_series(spark, data(known, [{}])).collect()
    )
    assert unlabelled_row == (0, date_at_offset(0), 0, 1, 0.0, None, None, None, None)
    assert_same_rows(
        [row[2:] for row in labelled_rows[5:]],
        [
            (5, 1, 0.5, 1.0, None, None, None),
            (6, 1, 0.6, 0.0, 1.0, 2.1 / 7, 3 / 7),
            (7, 2, 0.85, 0.5, 8 / 7, 2.95 / 7, 3.5 / 7),
        ],
    )


def test_histograms_share_bin_edges_and_have_unit_area(spark, data):
    known, unknown = (
        [{"item_price": p} for p in prices]
        for prices in ([0.0, 1.9, 2.0, None], [100.0])
    )
    bins = comparisons.histogram_compare(spark, data(known, unknown)).collect()
    price_bins = [row[1:] for row in bins if row.measure == "item_price"]
    assert len(price_bins) == 100 and "age" not in {row.measure for row in bins}
    assert_same_rows(
        [row for row in price_bins if row[3]],
        [(1, 0, 0.0, 2, 1 / 3), (1, 1, 2.0, 1, 1 / 6), (0, 49, 98.0, 1, 1 / 2)],
    )


def test_id_alignment_selects_mapping_with_matching_distribution(spark, data):
    known = [
        {"item_id": item_id, "item_price": 10.0 * item_id} for item_id in (4, 5, 6, 6)
    ]
    unknown = [
        {"item_id": item_id, "brand_id": 1, "item_price": 50.0} for item_id in (1, 2)
    ]
    assert_same_rows(
        comparisons.id_alignment_check(spark, data(known, unknown)).collect(),
        [
            ("brand_id", "same", 0, 1.0, None, False),
            ("brand_id", "minus_100", 1, 0.0, 2.5, True),
            ("item_id", "same", 0, 1.0, None, False),
            ("item_id", "half", 1, 0.5, 5.0, False),
            ("item_id", "half_minus_1", 2, 0.0, 7.5, True),
        ],
    )


@pytest.mark.parametrize(
    "n_rare, n_misc, score, coverage",
    [
        (0, 0, 0.0, "n_unseen"),
        (1, 0, log(0.01 / (1 / 6)), "n_unseen"),
        (1, 1, 0.0, "n_rare"),
        (1, 3, log((3 / 8) / (1 / 6)), "n_rare"),
        (1, 10, log((10 / 15) / (1 / 6)), "n_covered"),
    ],
)
def test_literal_misc_value_gets_merged_level_score(
    spark, data, n_rare, n_misc, score, coverage
):
    # Five red lines are kept and five returned. Rare colours are returned; literal "misc" is kept.
    known = [{}] * 10 + [{"item_color": "rare", "returned": 1}] * n_rare
    known += [{"item_color": "misc", "returned": 0}] * n_misc
    data_dir = data(known, [{"item_color": "misc"}, {"item_color": None}])
    scored_df = encoded_lines.woe_encode_lines(spark, data_dir).filter("known = 0")
    assert [row.woe_item_color for row in sorted(scored_df.collect())] == [
        round(score, 4),
        0,
    ]
    # Coverage depends on the raw value's own line count, regardless of the level it maps to.
    color_coverage = (
        encoded_lines.scoring_coverage(spark, data_dir)
        .filter("feature = 'item_color'")
        .first()
    )
    assert color_coverage[coverage] == color_coverage.n_null == 1


def test_return_history_uses_only_earlier_order_dates(spark, data):
    known = [
        {"returned": 1},
        {"returned": 0},
        {"order_date": date_at_offset(3), "returned": 1},
    ]
    unknown = [{"order_date": date_at_offset(1), "item_id": 7}]
    unknown += [{"order_date": date_at_offset(9), "item_id": 1, "user_id": 2}]
    assert_same_rows(
        line_features.return_history(spark, data(known, unknown)).collect(),
        [
            (1, 0, None, 0, 0.5, 0, 0.5),
            (1, 1, None, 0, 0.5, 0, 0.5),
            (0, 0, 1, 2, 0.5, 0, 0.5),
            (1, 2, 2, 2, 0.5, 2, 0.5),
            (0, 1, None, 0, 0.5, 3, 2 / 3),
        ],
    )


def test_title_indicator_column_names_are_sanitized_and_unique(spark, data):
    data_dir = data(
        [{"user_title": title} for title in ("Co", "Dr.", "Mr", "mr", "mr 2")]
    )
    indicators_df = line_features.title_indicators(spark, data_dir)
    assert indicators_df.columns[2:] == [
        "title_dr_",
        "title_mr",
        "title_mr_2",
        "title_mr_2_2",
    ]
    assert [row[2:] for row in sorted(indicators_df.collect())] == [
        tuple(int(col_index == row_index - 1) for col_index in range(4))
        for row_index in range(5)
    ]


def test_long_format_one_hot_supports_high_cardinality_titles(spark, data):
    data_dir = data([{"user_title": f"T {i:05}"} for i in range(12_000)])
    flag_rows = (
        line_features.title_one_hot(spark, data_dir)
        .filter("order_item_id = 11999")
        .collect()
    )
    assert len(flag_rows) == 11_999
    assert [row.column_name for row in flag_rows if row.flag] == ["title_t_11999"]
