"""Daily and rolling price aggregates share one shuffle on large tables."""

import pytest

from sendback.operators import prices
from sendback.operators.quantiles import value_counts
from sendback.operators.trading_days import day_numbers
from tests.comparing import assert_same_rows
from tests.test_large_joins import get_physical_plan


@pytest.mark.parametrize(
    "item, is_even", [("nullif(id % 401, 7)", True), ("sign(id % 9)", False)]
)
def test_price_levels_share_one_shuffle_unless_item_id_is_skewed(
    spark, spark_at_scale, item, is_even
):
    def compute_rolling_levels(session):
        lines_df = session.range(4_000).selectExpr(
            f"{item} AS item_id",
            "date_from_unix_date(INT(id DIV 500)) AS order_date",
            "nullif(id % 997, 3) / 4 AS item_price",
        )
        counts_df = value_counts(
            lines_df, prices.ITEM_DAY, "item_price", keep_empty=True
        )
        daily_df = prices.price_levels_from_counts(
            counts_df, prices.ITEM_DAY, together="item_id"
        )
        return prices.with_rolling_levels(daily_df, day_numbers(lines_df))

    at_scale_df = compute_rolling_levels(spark_at_scale)
    assert (
        get_physical_plan(at_scale_df).count("Exchange hashpartitioning(item_id") == 1
    ) == is_even
    assert_same_rows(at_scale_df.collect(), compute_rolling_levels(spark).collect())
