"""Bucketing rows by binary search over sorted bounds, without a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_bucket_index(
    df: DataFrame,
    output_col: str,
    value: Column,
    bounds: Column,
    n_bounds: int,
    *,
    strictly: bool
) -> DataFrame:
    """Add ``output_col``, the number of ``bounds`` <= ``value`` (or < ``value`` if ``strictly``).

    ``bounds`` is a sorted array of at most ``n_bounds`` elements, the same for all rows.
    Null values get index 0.
    """
    index = F.col(output_col)
    df = df.withColumns({"_bounds": bounds, output_col: F.lit(0)})
    for power in reversed(range(n_bounds.bit_length())):
        bound = F.get("_bounds", index + (2**power - 1))
        is_past_bound = value > bound if strictly else value >= bound
        df = df.withColumn(
            output_col, F.when(is_past_bound, index + 2**power).otherwise(index)
        )
    return df.drop("_bounds")
