"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import lookup_small
from tallyworks.operators.ordered import running_aggregates_in_slices, total
from tallyworks.operators.skew import hot_group_predicate


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *aggregates: Column,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Group by the non-null ``keys``, adding ``median_<value_col>`` to the given aggregates.

    Spark's built-in median holds all of a group's distinct values in memory, so hot groups use
    distributed ranking to find the middle values instead.
    """
    output_col = f"median_{value_col}"
    is_hot = hot_group_predicate(df if sized_by is None else sized_by, keys)
    if is_hot is None:
        return df.groupBy(*keys).agg(*aggregates, F.median(value_col).alias(output_col))
    aggregated = df.groupBy(*keys).agg(
        *aggregates, F.median(F.when(~is_hot, F.col(value_col))).alias(output_col)
    )
    hot_medians = _median_by_rank(
        df.filter(is_hot & F.col(value_col).isNotNull()), keys, value_col
    )
    return (
        aggregated.join(hot_medians, list(keys), "left")
        .withColumn(output_col, F.coalesce(output_col, "_middle"))
        .drop("_middle")
    )


def _median_by_rank(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_equal"))
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("_equal").alias("_size"))
    n_below = F.zeroifnull("_below")
    ranked = running_aggregates_in_slices(
        value_counts, keys, [value_col], {"_below": total("_equal")}
    )
    return (
        lookup_small(ranked, group_sizes, keys)
        .filter(F.col("_size").between(2 * n_below, 2 * (n_below + F.col("_equal"))))
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("_middle"))
    )
