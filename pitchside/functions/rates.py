"""Per-match rates with the two rounding rules the warehouse uses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate_half_even(num: Column, den: Column) -> Column:
    """num / den in double arithmetic, rounded as rint(100 x) / 100 (halves to even); null for den 0."""
    return F.rint(F.try_divide(num.cast("double"), den.cast("double")) * 100.0) / 100.0


def rate_decimal(num: Column, den: Column, precision: int = 5, scale: int = 2) -> Column:
    """num / den as decimal(precision, scale), half-up; null when den is 0."""
    return F.try_divide(num.cast("decimal(20,0)"), F.nullif(den, F.lit(0))).cast(
        f"decimal({precision},{scale})"
    )


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is null or 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
