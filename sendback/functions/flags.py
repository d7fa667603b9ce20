"""Row-level 0/1 indicators for order lines."""

import re
from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql import functions as F

from sendback.shop import DEFAULT_SHOP_RULES, ShopRules


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def is_labelled() -> Column:
    """Return true for labelled rows in the union of labelled and unlabelled order lines."""
    return F.col("known") == 1


def is_delivered() -> Column:
    """Return true for order lines with a non-null delivery date, including placeholder dates."""
    return F.col("delivery_date").isNotNull()


def line_flag_columns(rules: ShopRules = DEFAULT_SHOP_RULES) -> dict[str, Column]:
    """Build flags for delivery anomalies, unsized items, the summer sale and predictive colours."""
    color = F.col("item_color")
    return {
        "dd_null": flag(~is_delivered()),
        "dd_1994": flag(
            F.year("delivery_date") == rules.placeholder_delivery_date.year
        ),
        "unsized_dummy": flag(F.col("item_size") == rules.unsized),
        "summer_sale": flag(F.col("order_date").between(*rules.summer_sale)),
        "color_keeper": flag(color.isin(list(rules.keeper_colors))),
        "color_returner": flag(color.isin(list(rules.returner_colors))),
    }


def indicator_columns(
    column: str, levels: Iterable[str], prefix: str
) -> dict[str, Column]:
    """One-hot encode ``column`` in the order of ``levels``, using names that need no quoting.

    Levels are lowercased, and non-alphanumeric characters are replaced with underscores. Name
    collisions are resolved with the first unused suffix: ``_2``, ``_3`` and so on.
    """
    indicators, used_names = {}, set()
    for level in levels:
        base_name = re.sub(r"\W", "_", f"{prefix}_{level.lower()}")
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        name = next(
            candidate for candidate in candidates if candidate.upper() not in used_names
        )
        used_names.add(name.upper())
        indicators[name] = flag(F.col(column) == level)
    return indicators
