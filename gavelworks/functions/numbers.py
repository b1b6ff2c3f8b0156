"""Exact integer arithmetic for reported metrics that must be free of floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, try_divide


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def percent(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`; null if `whole` is zero or null.

    Rounds half up to one place using decimals. With floats, 23 of 80 would give 28.7, not 28.8.
    """
    percentage = try_divide(
        part.cast("decimal(19,0)") * 100, whole.cast("decimal(19,0)")
    )
    return F.round(percentage, 1)
