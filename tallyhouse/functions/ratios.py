"""Ratios of counts in decimal arithmetic: 23 of 160 is 14.38 percent, where doubles give 14.37."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_COUNT_TYPE = "decimal(19,0)"


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return ``numerator / denominator`` rounded half away from zero; null on division by zero."""
    return F.round(
        F.try_divide(numerator.cast(_COUNT_TYPE), denominator.cast(_COUNT_TYPE)), scale
    )


def percentage(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, which it must not exceed."""
    return rounded_ratio(numerator * 100, denominator, scale).cast(
        f"decimal({3 + scale},{scale})"
    )
