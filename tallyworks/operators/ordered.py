"""Running aggregates over ordered groups of any size.

A window function processes each group in one task, which is fine for normal-sized groups. Hot
groups and globally ordered tables are instead range-partitioned into slices of similar size.
Each slice is windowed independently, then combined with the aggregates of the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column
from tallyworks.functions.numbers import add_known, floor_div
from tallyworks.operators.joins import lookup_small
from tallyworks.operators.skew import (
    GroupSizes,
    Transform,
    estimate_group_sizes,
    apply_with_single_shuffle,
    required_partitions,
)
from tallyworks.sinks.scratch import checkpoint

ROWS_PER_STRETCH = 10_000


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be combined."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def total(value: ColumnOrName) -> RunningAggregate:
    """Return a running sum of the non-null values."""
    return RunningAggregate(as_column(value), F.sum, add_known)


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Return a running maximum of the non-null values.

    For a struct whose leading fields are the ordering columns, this is the latest value.
    """
    return RunningAggregate(as_column(value), F.max, F.greatest)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    aggregates: Mapping[str, RunningAggregate],
    *,
    prepare: Transform = _identity,
) -> DataFrame:
    """Add aggregates over the preceding rows in each row's group, or null if there are none.

    ``order`` should be unique within a group, since ties cannot be split across slices. With no
    ``keys`` the whole table is one group. ``prepare`` runs first, for example to deduplicate. It
    must group by at least ``keys``, and shares the window's shuffle.
    """
    sizes = estimate_group_sizes(rows, keys) if keys else GroupSizes()

    def aggregate_in_slices(df: DataFrame) -> DataFrame:
        return running_aggregates_in_slices(
            prepare(df), keys, order, aggregates, n_rows=sizes.hot_rows
        )

    def aggregate_in_window(df: DataFrame) -> DataFrame:
        return _running_aggregates_in_window(prepare(df), keys, order, aggregates)

    if not keys:
        return aggregate_in_slices(rows)
    return apply_with_single_shuffle(
        rows, keys, aggregate_in_window, for_hot=aggregate_in_slices, sizes=sizes
    )


def with_position(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``position``, a zero-based global row number in the given ``order``."""
    numbered = with_running_aggregates(rows, [], order, {"position": total(F.lit(1))})
    return numbered.withColumn("position", F.zeroifnull("position"))


def with_rolling_aggregates(
    rows: DataFrame, n: int, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add arbitrary aggregates over the ``n`` preceding rows. Requires a ``position`` column.

    The table is windowed in chunks, each of which includes a copy of the ``n`` rows before it.
    """
    chunk_size = max(ROWS_PER_STRETCH, n)
    chunk_id = floor_div("position", chunk_size)
    target_chunks = F.sequence(chunk_id, floor_div(F.col("position") + n, chunk_size))
    frame = Window.partitionBy("_stretch").orderBy("position").rowsBetween(-n, -1)
    return (
        rows.withColumn("_stretch", F.explode(target_chunks))
        .withColumns({name: agg.over(frame) for name, agg in aggregates.items()})
        .filter(F.col("_stretch") == chunk_id)
        .drop("_stretch")
    )


def with_trailing_sums(
    rows: DataFrame,
    keys: Sequence[str],
    time: Column,
    lookback: int,
    columns: Mapping[str, Column],
    *,
    prepare: Transform = _identity,
) -> DataFrame:
    """Add per-group sums of integer columns from ``time - lookback`` to ``time``, inclusive.

    Spark recomputes a sliding frame for every row, which is quadratic for bursts of events. Each
    sum is instead the cumulative sum of values that entered the frame minus those that left it.
    ``time`` must be a non-null integer. See ``with_running_aggregates`` for ``prepare``.
    """
    sizes = estimate_group_sizes(rows, keys)

    def prepare_with_time(df: DataFrame) -> DataFrame:
        return prepare(df).withColumn("_time", time)

    return apply_with_single_shuffle(
        rows,
        keys,
        lambda normal_df: _trailing_sums_in_window(
            prepare_with_time(normal_df), keys, lookback, columns
        ),
        for_hot=lambda hot_df: _trailing_sums_in_slices(
            prepare_with_time(hot_df), keys, lookback, columns, sizes.hot_rows
        ),
        sizes=sizes,
    ).drop("_time")


def running_aggregates_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    aggregates: Mapping[str, RunningAggregate],
    *,
    n_rows: int = 0,
) -> DataFrame:
    """Compute ``with_running_aggregates`` by range partitioning, for large or hot groups.

    ``n_rows`` is an estimated row count, used to create enough slices to bound the size of each.
    """
    n_partitions = required_partitions(rows.sparkSession, n_rows)
    range_cols = [*keys, *order]
    partitioned = (
        rows.repartitionByRange(n_partitions, *range_cols)
        if n_partitions
        else rows.repartitionByRange(*range_cols)
    )
    # Range bounds are randomly sampled. Checkpoint so that both reads see the same slices.
    sliced = checkpoint(
        partitioned.withColumn(
            "_slice", F.struct(F.spark_partition_id().alias("_partition"), *keys)
        )
    )
    slice_aggregates = sliced.groupBy("_slice", *keys).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    preceding_slices = _preceding_window(keys, ["_slice"])
    prefix_cols = [
        agg.aggregate(name).over(preceding_slices).alias(name)
        for name, agg in aggregates.items()
    ]
    prefix_aggregates = slice_aggregates.select(
        "_slice", F.struct(*prefix_cols).alias("_carried")
    )
    combined_cols = {
        name: agg.combine(F.col("_carried")[name], F.col(name))
        for name, agg in aggregates.items()
    }
    local_aggregates = _running_aggregates_in_window(
        sliced, ["_slice"], order, aggregates
    )
    joined = lookup_small(local_aggregates, checkpoint(prefix_aggregates), ["_slice"])
    return joined.withColumns(combined_cols).drop("_slice", "_carried")


def _preceding_window(keys: Sequence[str], order: Sequence[ColumnOrName]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_aggregates_in_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    frame = _preceding_window(keys, order)
    return rows.withColumns(
        {name: agg.aggregate(agg.value).over(frame) for name, agg in aggregates.items()}
    )


def _trailing_sums_in_window(
    rows: DataFrame, keys: Sequence[str], lookback: int, columns: Mapping[str, Column]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("_time")
    cumulative_frame = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    expired_frame = window.rangeBetween(Window.unboundedPreceding, -lookback - 1)
    return rows.withColumns(
        {
            name: F.sum(value).over(cumulative_frame)
            - F.zeroifnull(F.sum(value).over(expired_frame))
            for name, value in columns.items()
        }
    )


def _trailing_sums_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    lookback: int,
    columns: Mapping[str, Column],
    n_rows: int,
) -> DataFrame:
    """Compute trailing sums with a sweep line.

    Each row emits add (+1), query (0) and remove (-1) events, applied in that order at equal times.
    """
    sign = F.col("_sign")
    events = rows.withColumn("_sign", F.explode(F.lit([1, 0, -1]))).withColumns(
        {
            "_at": F.col("_time") + F.when(sign < 0, lookback).otherwise(0),
            "_tie": F.xxhash64(*rows.columns),
        }
    )
    aggregates = {name: total(sign * value) for name, value in columns.items()}
    running_sums = running_aggregates_in_slices(
        events, keys, ["_at", sign.desc(), "_tie"], aggregates, n_rows=3 * n_rows
    )
    return running_sums.filter(sign == 0).drop("_sign", "_at", "_tie")
