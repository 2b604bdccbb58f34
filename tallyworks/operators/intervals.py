"""Operators that group overlapping intervals into runs and resolve overlaps by priority."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.ordered import total, with_running_aggregates


def with_run_number(
    intervals: DataFrame, key: str, start: str, effective_end: Column
) -> DataFrame:
    """Add ``run``, which numbers each key's contiguous runs of intervals (gaps and islands).

    An interval continues a run if it starts no later than the ``effective_end`` of an earlier one.
    Each key is sorted in one task, so pre-aggregate to one row per day or other calendar period.
    """
    window = Window.partitionBy(key).orderBy(start)
    max_previous_end = F.max(effective_end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_breaks", F.col(start) > max_previous_end)
        .withColumn("run", F.count_if("_breaks").over(window))
        .drop("_breaks")
    )


def resolve_overlaps(
    intervals: DataFrame, key: str, start: str, end: str, priority: Column
) -> DataFrame:
    """Find each key's highest-priority active interval after every start and end event.

    Intervals are half-open, ``[start, end)``, and a null end means unbounded. ``priority`` must be
    unique within a key. Returns ``key``, the event time ``at``, the event's sequence number
    ``step`` within the key, and ``winner``, the highest active priority or null. When events share
    a timestamp, the last step holds the final state.

    Uses a segment tree to avoid a self-join. Each interval is split into O(log n) aligned blocks of
    steps, each block keeps its highest priority, and each step reads its O(log n) enclosing blocks.
    """
    is_valid = F.col(start).isNotNull() & (
        F.col(end).isNull() | (F.col(end) > F.col(start))
    )
    events = intervals.filter(F.col(key).isNotNull() & is_valid).select(
        key, priority.alias("priority"), F.explode(F.array(start, end)).alias("at")
    )
    event_order = [F.asc_nulls_last("at"), "priority"]
    steps = with_running_aggregates(
        events, [key], event_order, {"step": total(F.lit(1))}
    )
    steps = steps.withColumn("step", F.zeroifnull("step") + 1)

    step_ranges = steps.groupBy(key, "priority").agg(
        F.min("step").alias("opens"), F.max("step").alias("closes")
    )
    block_priorities = (
        step_ranges.withColumn(
            "level", _explode_levels(F.col("closes") - F.col("opens"))
        )
        .withColumn(
            "block", F.explode(_covering_blocks(F.col("opens"), F.col("closes")))
        )
        .filter(F.col("block").isNotNull())
        .groupBy(key, "level", "block")
        .agg(F.max("priority").alias("winner"))
    )
    return (
        steps.filter(F.col("at").isNotNull())
        .select(key, "at", "step", _explode_levels(F.col("step")).alias("level"))
        .withColumn("block", _block_index(F.col("step")))
        .join(block_priorities, [key, "level", "block"], "left")
        .groupBy(key, "at", "step")
        .agg(F.max("winner").alias("winner"))
    )


def _explode_levels(size: Column) -> Column:
    """Generate one row per level whose block length, 2 ** level steps, is at most ``size``."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(size)) - 1))


def _block_index(step: Column) -> Column:
    return F.call_function("shiftright", step, F.col("level"))


def _covering_blocks(start_step: Column, end_step: Column) -> Column:
    """Return this level's blocks (at most two) that fit in the range while their parents do not."""
    start_block = _block_index(start_step - 1) + 1
    end_block = _block_index(end_step)
    return F.array(
        F.when(
            (start_block < end_block) & (start_block.bitwiseAND(1) == 1), start_block
        ),
        F.when(
            (start_block < end_block) & (end_block.bitwiseAND(1) == 1), end_block - 1
        ),
    )
