"""Top-k selection, globally or per group.

Spark applies a ``row_number`` filter before the shuffle, so each task shuffles at most ``k`` rows
per group, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with a 1-based rank in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= k)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the entire first row of each group. Unlike ``min_by``, this also orders nulls."""
    return top_per_group(rows, keys, order, 1).drop("place")


def top(rows: DataFrame, order: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order``, with a 1-based rank in ``place``."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(k).withColumn("place", row_number)
