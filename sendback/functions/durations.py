"""Raw durations for an order line. Placeholder dates are used as is, and nulls propagate."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365


def delivery_days() -> Column:
    """Return the number of days from order to delivery."""
    return F.datediff("delivery_date", "order_date")


def tenure_days() -> Column:
    """Return the number of days from the customer's registration to the order."""
    return F.datediff("order_date", "user_reg_date")


def customer_lifetime() -> Column:
    """Return tenure plus one day, as new customers are often registered the day after ordering."""
    return tenure_days() + 1


def age() -> Column:
    """Return the customer's age in years on the order date."""
    return F.datediff("order_date", "user_dob") / DAYS_PER_YEAR


def rounded_age() -> Column:
    """Return the customer's age rounded to the nearest year."""
    return F.rint(age()).cast("int")
