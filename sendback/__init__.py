"""Product return analytics for order lines, built on Apache Spark."""

from sendback.shop import ShopRules
from sendback.sources.tables import Inputs

__all__ = ["Inputs", "ShopRules"]
