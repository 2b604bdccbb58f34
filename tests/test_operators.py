"""Test the generic operators against brute-force results under default and skew-aware plans."""

from collections import Counter
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from tallyworks.operators import ordered, spelling
from tallyworks.operators.batching import with_batch_number
from tallyworks.operators.intervals import resolve_overlaps
from tallyworks.operators.joins import (
    null_safe_semi_join,
    null_safe_anti_join,
    lookup_join,
    lookup_small,
    prepared_for_joins,
)
from tallyworks.operators.medians import aggregate_with_median
from tallyworks.operators.skew import (
    HOT_ROWS_SETTING,
    hot_group_predicate,
    apply_with_single_shuffle,
    repartition_across_cores,
)
from tallyworks.session import overridden
from tests.support.compare import assert_same_rows, get_query_plan, collect_rows
from tests.support.sessions import SKEW_PLAN_SETTINGS


@pytest.fixture(scope="module")
def events():
    """Return (id, key, time, value) rows with many tied times and values; a third have key 0."""
    rng = Random(7)
    keys = [0] * 200 + [None] * 5 + [rng.randrange(1, 250) for _ in range(400)]
    values = [None, -3, 0, 1, 1, 2, 50]
    return [
        (n, key, rng.randrange(40), rng.choice(values)) for n, key in enumerate(keys)
    ]


@pytest.fixture
def rows(spark, events):
    return spark.createDataFrame(
        events, "id bigint, key bigint, time bigint, value bigint"
    )


@pytest.fixture
def skewed(spark):
    """Yield 90,000 rows, a third with key 0, under settings that preserve all partitions."""
    settings = {
        **SKEW_PLAN_SETTINGS,
        HOT_ROWS_SETTING: "5000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings):
        id_col = F.col("id")
        yield spark.range(90_000).withColumn(
            "key", F.when(id_col % 3 == 0, 0).otherwise(id_col)
        )


def count_hot_key_tasks(df) -> int:
    partitioned_rows = collect_rows(
        df.select("key", F.spark_partition_id(), df.columns[-1])
    )
    return len({partition_id for key, partition_id, _ in partitioned_rows if key == 0})


def test_hot_group_predicate_matches_only_oversized_group(skewed):
    hot_df = skewed.filter(hot_group_predicate(skewed, ["key"]))
    assert collect_rows(hot_df.groupBy("key").count()) == [(0, 30_000)]
    assert hot_group_predicate(skewed, ["id"]) is None


def test_join_and_window_distribute_hot_key_across_tasks(spark, skewed):
    lookup_df = spark.range(90_000).select(
        F.col("id").alias("key"), F.lit("x").alias("name")
    )
    counts_df = ordered.with_running_aggregates(
        skewed, ["key"], ["id"], {"n": ordered.total(F.lit(1))}
    )
    assert count_hot_key_tasks(lookup_join(skewed, lookup_df, ["key"])) >= 4
    assert count_hot_key_tasks(counts_df) >= 4


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_matches_plain_join(spark, rows, both_plans, how):
    lookup_df = spark.createDataFrame(
        [(key, -key) for key in range(0, 250, 2)], "key long, x long"
    )
    assert_same_rows(
        lookup_join(rows, lookup_df, ["key"], how),
        collect_rows(rows.join(lookup_df, "key", how)),
    )


def test_prepared_dataframe_is_reusable_across_joins(spark, rows, both_plans):
    with prepared_for_joins(rows, "key") as join_with:
        for step in (2, 3):
            lookup_df = spark.range(0, 250, step).toDF("key")
            assert_same_rows(
                join_with(lookup_df), collect_rows(rows.join(lookup_df, "key"))
            )


def test_lookup_table_is_broadcast_only_within_row_limit(spark, rows):
    lookup_df = spark.range(10).select(
        F.col("id").alias("key"), F.lit("x").alias("name")
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        within_limit_df, over_limit_df = [
            lookup_small(rows, lookup_df, ["key"], max_rows) for max_rows in (10, 9)
        ]
        assert "Broadcast" in get_query_plan(
            within_limit_df
        ) and "Broadcast" not in get_query_plan(over_limit_df)
        assert_same_rows(within_limit_df, collect_rows(over_limit_df))


def test_null_safe_joins_match_null_keys(spark, rows, events):
    keys_df = spark.createDataFrame([(None,), (0,), (0,)], "key bigint")
    assert_same_rows(
        null_safe_semi_join(rows, keys_df), [row for row in events if not row[1]]
    )
    assert_same_rows(
        null_safe_anti_join(rows, keys_df), [row for row in events if row[1]]
    )


def test_single_shuffle_matches_direct_transform(rows, both_plans):
    def transform(df):
        return df.select("key", "value").distinct().groupBy("key").agg(F.sum("value"))

    assert_same_rows(
        apply_with_single_shuffle(rows, ["key"], transform),
        collect_rows(transform(rows)),
    )


def test_single_shuffle_supports_double_column_as_only_key(rows, both_plans):
    double_key_df = rows.withColumn("key", F.col("key") / 2)
    counts_df = apply_with_single_shuffle(
        double_key_df, ["key"], lambda df: df.groupBy("key").count()
    )
    assert_same_rows(counts_df, collect_rows(double_key_df.groupBy("key").count()))


def test_min_rows_pruning_preserves_large_groups(rows, both_plans):
    def transform(df):
        return df.groupBy("key").count().filter("count >= 2")

    assert_same_rows(
        apply_with_single_shuffle(rows, ["key"], transform, min_rows=2),
        collect_rows(transform(rows)),
    )


def test_repartitions_only_inputs_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    single_partition_df, parallel_df = [
        spark.range(100, numPartitions=n) for n in (1, cores)
    ]
    assert repartition_across_cores(single_partition_df).rdd.getNumPartitions() == cores
    assert repartition_across_cores(parallel_df) is parallel_df


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_cover_only_preceding_rows(rows, events, both_plans, keys):
    expected = []
    for row_id, key, time, _ in events:
        preceding = [
            value
            for other_id, other_key, other_time, value in events
            if (other_key == key or not keys)
            and (other_time, other_id) < (time, row_id)
            if value is not None
        ]
        expected.append(
            (
                row_id,
                sum(preceding) if preceding else None,
                max(preceding, default=None),
            )
        )
    aggregates = {"sum": ordered.total("value"), "max": ordered.running_max("value")}
    result_df = ordered.with_running_aggregates(rows, keys, ["time", "id"], aggregates)
    assert_same_rows(result_df.select("id", *aggregates), expected)


def test_trailing_sums_include_both_bounds_and_all_ties(rows, events, both_plans):
    expected = [
        (
            row_id,
            sum(other[1] == key and time - 3 <= other[2] <= time for other in events),
        )
        for row_id, key, time, _ in events
    ]
    result_df = ordered.with_trailing_sums(
        rows, ["key"], F.col("time"), 3, {"n": F.lit(1)}
    )
    assert_same_rows(result_df.select("id", "n"), expected)


def test_rolling_aggregates_span_chunk_boundaries(rows, events, hot_plans, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_STRETCH", 7)
    result_df = ordered.with_rolling_aggregates(
        ordered.with_position(rows, ["id"]), 5, {"sum": F.sum("time")}
    )
    times = [row[2] for row in events]
    expected = [
        (n, n, sum(times[max(n - 5, 0) : n]) if n else None) for n in range(len(times))
    ]
    assert_same_rows(result_df.select("id", "position", "sum"), expected)


def test_medians(rows, events, both_plans):
    values_by_key = {key: [] for _, key, _, _ in events if key is not None}
    for _, key, time, value in events:
        if key is not None and value is not None:
            values_by_key[key].append(value * time)
    keyed_df = rows.dropna(subset=["key"]).withColumn(
        "value", F.col("value") * F.col("time")
    )
    assert_same_rows(
        aggregate_with_median(keyed_df, ["key"], "value", F.count("value")),
        [
            (key, len(values), float(median(values)) if values else None)
            for key, values in values_by_key.items()
        ],
    )


def test_resolve_overlaps_selects_highest_priority_active_interval(spark, both_plans):
    rng = Random(11)
    intervals = [
        (rng.choice([1, 1, n]), rng.randrange(60), rng.choice([None, *range(60)]), n)
        for n in rng.sample(range(500), 150)
    ]
    df = spark.createDataFrame(intervals, "key int, start int, end int, rank int")
    changes = collect_rows(resolve_overlaps(df, "key", "start", "end", F.col("rank")))
    actual = {(key, time): top_rank for key, time, _, top_rank in sorted(changes)}
    valid_intervals = [row for row in intervals if row[2] is None or row[2] > row[1]]
    boundaries = {
        (key, time)
        for key, *endpoints, _ in valid_intervals
        for time in endpoints
        if time is not None
    }
    assert actual == {
        (key, time): max(
            (
                n
                for interval_key, start, end, n in valid_intervals
                if interval_key == key and start <= time < (end or 99)
            ),
            default=None,
        )
        for key, time in boundaries
    }


@pytest.mark.parametrize("piece_length", [2, 32])
def test_finds_highest_weight_neighbour_within_edit_distance_one(
    spark, monkeypatch, piece_length
):
    monkeypatch.setattr(spelling, "PIECE_LENGTH", piece_length)
    rng = Random(13)
    texts = {"".join(rng.choices("ab😀", k=rng.randrange(8))) for _ in range(300)}
    weights = {text: rng.randrange(20) for text in sorted(texts)}
    expected = []
    for text, weight in weights.items():
        splits = [
            (text[:n], text[n + n_deleted :])
            for n in range(len(text) + 1)
            for n_deleted in (0, 1)
        ]
        candidates = {
            left + inserted + right
            for left, right in splits
            for inserted in ["", *"ab😀"]
        }
        best = min(
            candidates & texts, key=lambda candidate: (-weights[candidate], candidate)
        )
        if best != text:
            expected.append((text, weight, best, weights[best]))
    df = spark.createDataFrame(weights.items(), "text string, weight bigint")
    assert_same_rows(spelling.find_best_neighbours(df, "text", "weight"), expected)


def test_batches_are_ordered_and_balanced(rows):
    assignments = sorted(
        collect_rows(with_batch_number(rows, "time", 4).select("time", "batch"))
    )
    batches = [batch for _, batch in assignments]
    assert batches == sorted(batches) and len(set(assignments)) == len(
        dict(assignments)
    )
    assert all(100 < size < 200 for size in Counter(batches).values())
