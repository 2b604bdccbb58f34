"""Streaming deduplication backed by Spark's state store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, however late duplicates arrive. Requires update output mode."""
    return deduplicate_by_key(stream, stream.columns)


def deduplicate_by_key(
    stream: DataFrame, keys: Sequence[str], order_by: Column | None = None
) -> DataFrame:
    """Emit each key once, in the first batch that contains it. Requires update output mode.

    Non-key columns come from the key's row with the lowest ``order_by`` value. Unlike
    ``dropDuplicates``, which keeps an arbitrary row and shuffles every duplicate, this combines
    duplicates map-side, before the shuffle. A key is new if all its rows share a batch timestamp.
    """
    return (
        _aggregate_min_rows(stream, keys, order_by)
        .filter("is_new")
        .select(stream.columns)
    )


def emit_min_row_updates(
    stream: DataFrame, keys: Sequence[str], order_by: Column
) -> DataFrame:
    """Like ``deduplicate_by_key``, but re-emit a key when a lower ``order_by`` value arrives.

    Re-emitted rows have ``is_new`` set to false.
    """
    min_row_batch_time = F.min_by("_batch_time", F.struct(order_by, "_batch_time"))
    is_updated = (min_row_batch_time == F.max("_batch_time")).alias("_is_fresh")
    updates = _aggregate_min_rows(stream, keys, order_by, is_updated).filter(
        "_is_fresh"
    )
    return updates.select(*stream.columns, "is_new")


def _aggregate_min_rows(
    stream: DataFrame, keys: Sequence[str], order_by: Column | None, *aggregates: Column
) -> DataFrame:
    value_exprs = [
        F.min_by(name, order_by).alias(name)
        for name in stream.columns
        if name not in keys
    ]
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    timestamped_stream = stream.withColumn("_batch_time", F.current_timestamp())
    return timestamped_stream.groupBy(*keys).agg(is_new, *value_exprs, *aggregates)
