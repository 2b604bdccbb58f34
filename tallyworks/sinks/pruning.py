"""Data-skipping predicates that limit a table scan to the data relevant to a batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.sinks.tables import BatchTable, ChangeTable

# Up to this size, a full table scan is cheaper than computing a pruning predicate.
SMALL_TABLE_SETTING = "spark.tallyworks.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 32 * 2**20

# Use equality predicates for up to this many distinct values, and range predicates beyond that.
MAX_LISTED_VALUES = 128


def pruning_predicate(
    batch: DataFrame, key_col: str, *tables: BatchTable | ChangeTable
) -> Column | None:
    """Return a filter covering the batch's ``key_col`` values, or None if all tables are small."""
    threshold_bytes = int(
        batch.sparkSession.conf.get(SMALL_TABLE_SETTING, str(DEFAULT_SMALL_TABLE_BYTES))
    )
    if not any(table.is_larger_than(threshold_bytes) for table in tables):
        return None
    exact_predicate = values_predicate(batch, key_col)
    return (
        ranges_predicate(batch, key_col) if exact_predicate is None else exact_predicate
    )


def values_predicate(batch: DataFrame, key_col: str) -> Column | None:
    """Return a predicate matching exactly the batch's non-null keys, or None if there are too many.

    On data sorted by ``key_col``, this reads one Parquet page per value. It uses OR-ed equalities
    because Spark widens a long ``IN`` list to a min/max range when pushing it down.
    """
    values = batch.select(key_col).dropna().distinct().take(MAX_LISTED_VALUES + 1)
    if len(values) > MAX_LISTED_VALUES:
        return None
    return _any_of([F.col(key_col) == value for (value,) in values])


def ranges_predicate(batch: DataFrame, key_col: str) -> Column:
    """Return a predicate of a few ranges that cover all of a batch's values in an integer column.

    If ``key_col`` increases as the table grows, Parquet statistics let the scan skip all but the
    newest files and those matching late-arriving rows. Values are bucketed by the logarithm of
    their distance from the maximum, which gives at most 46 ranges.
    """
    distance_from_max = batch.select(F.max(key_col)).scalar().cast("double") - F.col(
        key_col
    )
    bounds = (
        batch.filter(F.col(key_col).isNotNull())
        .select(key_col, F.ceil(F.log1p(distance_from_max)).alias("_band"))
        .groupBy("_band")
        .agg(F.min(key_col), F.max(key_col))
    )
    ranges = [F.col(key_col).between(low, high) for _, low, high in bounds.collect()]
    return _any_of(ranges)


def _any_of(conditions: list[Column]) -> Column:
    """OR the conditions as a balanced tree, since a long chain overflows the planner's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
