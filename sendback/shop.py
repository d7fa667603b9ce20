"""Column constants, business rules and source system conventions for the shop."""

import json
from dataclasses import dataclass
from datetime import date
from typing import Any

LINE_ID = "order_item_id"
LABEL = "returned"

# Line ids are only unique within each input, so the combined key includes the ``known`` flag.
COMBINED_KEY = ("known", LINE_ID)

ID_CATEGORIES = ("user_id", "item_id", "brand_id")
SCORED_CATEGORIES = (
    "item_id",
    "user_id",
    "item_color",
    "item_size",
    "brand_id",
    "user_state",
)
CATEGORIES = (*SCORED_CATEGORIES, "user_title")


@dataclass(frozen=True)
class ShopRules:
    """Business rules for cleaning and feature engineering. Override them for another shop."""

    # The labelled source encodes item ids as (catalogue id + shift) * factor
    # and brand ids as catalogue id + shift.
    item_id_factor: int = 2
    item_id_shift: int = 1
    brand_id_shift: int = 100

    # Placeholder dates that the source systems use when the real date is unknown.
    placeholder_delivery_date: date = date(1994, 12, 31)
    default_birth_dates: tuple[date, ...] = (date(1900, 11, 21), date(1949, 11, 21))
    last_placeholder_birth_year: int = 1901

    # First day on which orders were recorded, and first and last day of the summer sale.
    observation_start: date = date(2016, 4, 1)
    summer_sale: tuple[date, date] = (date(2016, 6, 26), date(2016, 7, 9))

    # Size value used for one-size items.
    unsized: str = "unsized"

    # Colours with low and high return rates, respectively.
    keeper_colors: tuple[str, ...] = ("?", "gold", "mahagoni", "pallid")
    returner_colors: tuple[str, ...] = (
        "dark garnet",
        "champagner",
        "ingwer",
        "floral",
        "dark denim",
        "dark navy",
    )

    # Titles that are one-hot encoded in the feature tables; "Company" is the reference level.
    titles: tuple[str, ...] = ("Family", "Mr", "Mrs", "not reported")

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> "ShopRules":
        """Create rules from parsed JSON that overrides the defaults. Dates are ISO 8601 strings."""
        defaults = vars(cls())
        if unknown_keys := set(document) - set(defaults):
            raise ValueError(f"there are no shop rules {sorted(unknown_keys)}")
        return cls(
            **{
                name: _coerce_to_default_type(defaults[name], value)
                for name, value in document.items()
            }
        )

    def to_document(self) -> dict[str, Any]:
        """Serialize the rules to a JSON-compatible dict; the inverse of ``from_document``."""
        return json.loads(json.dumps(vars(self), default=date.isoformat))


def _coerce_to_default_type(default: Any, value: Any) -> Any:
    if isinstance(default, tuple):
        return tuple(_coerce_to_default_type(default[0], element) for element in value)
    return date.fromisoformat(value) if isinstance(default, date) else value


DEFAULT_SHOP_RULES = ShopRules()
