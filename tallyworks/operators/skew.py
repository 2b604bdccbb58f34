"""Data skew handling: detect groups too large for one task and distribute them across tasks."""

import logging
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.session import cached

HOT_ROWS_SETTING = "spark.tallyworks.hotGroupRows"
DEFAULT_HOT_ROWS = 100_000

TASK_ROWS_SETTING = "spark.tallyworks.rowsPerTask"
DEFAULT_TASK_ROWS = 400_000

# Up to this many hot groups are matched with an IN list. Beyond that, a bounded bitmap is used.
MAX_LISTED_GROUPS = 1_000
MAX_BITMAP_WORDS = 1 << 18

# Expected sample size for a group at the threshold, giving an estimation error of about 7%.
_SAMPLES_PER_HOT_GROUP = 200

# Assumed row size. A table under the threshold at this size is cheap for one task and not sampled.
_BYTES_PER_ROW = 32

Transform = Callable[[DataFrame], DataFrame]

log = logging.getLogger(__name__)


class GroupSizes(NamedTuple):
    """The hot group predicate, with estimated row counts for non-hot and hot groups."""

    hot: Column | None = None
    ordinary_rows: int = 0
    hot_rows: int = 0


def hot_group_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows in hot (oversized) groups, or None if there are none.

    Sizes are estimated from a small sample. They only select between two exact plans, so they never
    affect results. The predicate is never null, and applies to any table that has ``keys`` with
    the same types. The session setting ``spark.tallyworks.hotGroupRows`` is the threshold. All
    groups estimated to exceed it match; with very many, there are also a few false positives.
    """
    return estimate_group_sizes(df, keys).hot


def estimate_group_sizes(df: DataFrame, keys: Sequence[str]) -> GroupSizes:
    """Detect hot groups and estimate row counts from one sample. Tiny tables count as empty."""
    threshold = int(df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    if _estimated_bytes(df) < _BYTES_PER_ROW * threshold:
        return GroupSizes()
    min_samples = min(_SAMPLES_PER_HOT_GROUP, threshold)
    key_hash = F.xxhash64(*keys)
    is_oversized = F.col("count") >= min_samples
    sizes = (
        df.sample(min_samples / threshold, seed=0)
        .groupBy(key_hash.alias("group"))
        .count()
    )
    # All non-hot groups are aggregated under a null key, which sorts first.
    pooled_sizes = sizes.groupBy(
        F.when(is_oversized, F.col("group")).alias("hash")
    ).sum("count")
    sample_counts = dict(pooled_sizes.orderBy("hash").take(MAX_LISTED_GROUPS + 2))
    n_non_hot_rows = sample_counts.pop(None, 0) * threshold // min_samples
    if not sample_counts:
        return GroupSizes(None, n_non_hot_rows)
    log.info("splitting the hot groups of %s", ", ".join(keys))
    if len(sample_counts) <= MAX_LISTED_GROUPS:
        is_hot = key_hash.isin(list(sample_counts))
        n_hot_samples = sum(sample_counts.values())
    else:
        with cached(sizes.filter(is_oversized)) as oversized:
            is_hot, n_hot_samples = (
                _bitmap_contains(key_hash, oversized),
                oversized.agg(F.sum("count")).first()[0],
            )
    return GroupSizes(is_hot, n_non_hot_rows, n_hot_samples * threshold // min_samples)


def required_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return the partition count for ``spark.tallyworks.rowsPerTask``, or None if defaults suffice.

    Spark never exceeds the session's shuffle partition count, and coalesces partitions by
    compressed size. Rows take twenty times that size in a chain of aggregations and sorts.
    """
    n_partitions = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    guaranteed_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return n_partitions if n_partitions > guaranteed_partitions else None


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _bitmap_contains(key_hash: Column, hot_hashes: DataFrame) -> Column:
    """Test ``key_hash`` against a bitmap of ``hot_hashes``, in which about 1 bit in 64 is set."""
    words = [0] * min(hot_hashes.count(), MAX_BITMAP_WORDS)

    def locate_bit(hash_col: Column) -> tuple[Column, Column]:
        word_index = F.pmod(hash_col, F.lit(len(words)))
        return word_index.cast("int"), F.shiftrightunsigned(hash_col, 58).cast("int")

    word_index, bit_index = locate_bit(F.col("group"))
    bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index))
    for index, value in hot_hashes.groupBy(word_index).agg(bitmask).collect():
        words[index] = value
    # One string is constant-folded into an array; a list would be sent to the JVM item by item.
    bitmap = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")
    word_index, bit_index = locate_bit(key_hash)
    return F.bit_get(F.get(bitmap, word_index), bit_index) == 1


def apply_with_single_shuffle(
    df: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    *,
    for_hot: Transform | None = None,
    min_rows: int = 1,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Apply a multi-step ``transform``, shuffling non-hot groups only once.

    Every step must group by ``keys`` or a superset. Hot groups are shuffled once per step, after
    partial aggregation in each task. If a step needs a whole group in one task, pass an equivalent
    transform for hot groups as ``for_hot``. Set ``min_rows`` to filter out smaller groups early
    when they produce no output. The partition count scales with the input, based on ``sizes`` if
    given and on ``estimate_group_sizes`` otherwise.

    Spark never reuses a partitioning on a double column, so add a hash of such a key to ``keys``.
    """
    partition_keys = [
        name for name, dtype in df.select(*keys).dtypes if dtype != "double"
    ] or list(keys)
    is_hot, n_non_hot_rows, _ = sizes or estimate_group_sizes(df, keys)
    n_partitions = required_partitions(df.sparkSession, n_non_hot_rows)

    def transform_non_hot(groups: DataFrame) -> DataFrame:
        groups = (
            groups.repartition(n_partitions, *partition_keys)
            if n_partitions
            else groups.repartition(*partition_keys)
        )
        if min_rows > 1:
            with_size = groups.withColumn(
                "_size", F.count("*").over(Window.partitionBy(*partition_keys))
            )
            groups = with_size.filter(F.col("_size") >= min_rows).drop("_size")
        return transform(groups)

    if is_hot is None:
        return transform_non_hot(df)
    return transform_non_hot(df.filter(~is_hot)).unionByName(
        (for_hot or transform)(df.filter(is_hot))
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle during expensive per-row work.

    Spark splits files by compressed size, a poor proxy for the cost of parsing JSON or CSV text.
    An input that already has a partition per core, as any large one does, is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def salt_columns(df: DataFrame, is_hot: Column) -> tuple[Column, Column]:
    """Return the two salt columns for a salted join: one for ``df``, one for the lookup table.

    The first distributes hot rows across all partitions; the second replicates each hot key once
    per salt value. The first is a hash of the row, so task retries partition rows
    deterministically. Exact duplicates share a salt, so aggregate them into counts first.
    """
    n_salts = F.when(is_hot, get_shuffle_partitions(df.sparkSession)).otherwise(1)
    return F.pmod(F.hash(*df.columns), n_salts), F.explode(
        F.sequence(F.lit(0), n_salts - 1)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
