"""Integer arithmetic that stays exact beyond the 53-bit precision of a double."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column

# Wide enough to sum 64-bit integers without overflow.
WIDE_INTEGER = "decimal(38, 0)"


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide by a positive integer, rounding toward negative infinity."""
    dividend = as_column(dividend)
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def rounded_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``total / count`` rounded to an integer (half to even), or null if ``count`` is 0."""
    total = as_column(total)
    count = F.nullifzero(as_column(count))
    quotient = floor_div(total, count)
    midpoint_diff = 2 * F.pmod(total, count) - count
    return quotient + F.when(midpoint_diff > 0, 1).when(
        midpoint_diff == 0, F.pmod(quotient, F.lit(2))
    ).otherwise(0)


def array_sum_decimal(values: Column) -> Column:
    """Return the exact decimal sum of an array's non-null integers, or null if there are none."""
    return F.aggregate(values, F.lit(None).cast(WIDE_INTEGER), add_known)


def array_sum_long(values: Column) -> Column:
    """Return ``array_sum_decimal`` as a 64-bit integer, or null on overflow."""
    return array_sum_decimal(values).try_cast("bigint")


def add_known(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls like SQL SUM. Returns null if both are null."""
    return F.coalesce(left + right, left, right)
