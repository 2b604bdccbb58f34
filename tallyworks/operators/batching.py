"""Splitting a table into consecutive batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.bisection import with_bucket_index


def with_batch_number(df: DataFrame, order_col: str, n_batches: int) -> DataFrame:
    """Add a zero-based ``batch``, non-decreasing in ``order_col``, without a sort or shuffle.

    Batches are of similar size. Equal values share a batch, and nulls go into the first.
    """
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    upper_bounds = df.select(
        F.percentile_approx(order_col, quantiles, 100 * n_batches)
    ).scalar()
    return with_bucket_index(
        df, "batch", F.col(order_col), upper_bounds, n_batches - 1, strictly=True
    )
