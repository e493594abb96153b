"""Expressions that extract amounts, products and other attributes from event ``properties``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.json_text import get_variant_field, string_value
from tallyhouse.policy import PURCHASE

MONEY = "decimal(38,6)"


def is_purchase() -> Column:
    """Check whether the event name is exactly ``purchase``."""
    return F.col("event_name") == PURCHASE


def purchase_amount() -> Column:
    """Extract a purchase's ``amount`` from a number or numeric string; null if it is missing.

    An invalid purchase amount fails the job, since skipping it would silently understate revenue.
    The value is extracted as a string first, because a variant cast would coerce ``true`` to 1.
    Non-purchase events are not parsed.
    """
    amount = get_variant_field(F.try_parse_json("properties"), "amount", "string")
    return F.when(is_purchase(), amount.cast(MONEY))


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of ``amount``, or zero if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0).cast(MONEY))


def string_property(name: str, json_column: str = "properties") -> Column:
    """Extract the top-level field ``name`` from ``json_column``; null unless it is a string."""
    return string_value(get_variant_field(F.try_parse_json(json_column), name))
