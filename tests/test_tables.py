"""Tests for table storage: idempotent batches, atomic writes and catalog publishing."""

import os
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql import functions as F

from tallyworks.files import Folder
from tallyworks.session import run_concurrently, overridden
from tallyworks.sinks import tables
from tallyworks.sinks.catalog import publish, read_published
from tallyworks.sinks.pruning import (
    SMALL_TABLE_SETTING,
    pruning_predicate,
    ranges_predicate,
)
from tallyworks.sinks.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    materialize_with_metrics,
    get_checkpoint_dir,
)
from tallyworks.sinks.tables import (
    BatchTable,
    ChangeTable,
    current_folders,
    superseded_folders,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.sessions import create_isolated_session

SCHEMA = "key string, n bigint"


def added_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


@pytest.fixture
def counts(spark, tmp_path):
    return BatchTable(spark, str(tmp_path), SCHEMA, merge=added_up)


def batch(spark, **counts_by_key):
    return spark.createDataFrame(counts_by_key.items(), SCHEMA).coalesce(1)


def make_failing_dataframe(spark):
    """Return a DataFrame whose evaluation fails after some tasks have written their output."""
    n = F.when(F.col("id") < 7, F.col("id")).otherwise(
        F.raise_error(F.lit("planned failure"))
    )
    return spark.range(8, numPartitions=8).select(F.lit("a").alias("key"), n.alias("n"))


def test_replayed_batch_is_skipped(spark, counts):
    assert counts.read().isEmpty()
    counts.write(batch(spark, a=1, b=2), 0)
    counts.write(batch(spark, a=10), 1)
    assert collect_rows(counts.write(batch(spark, a=99), 1)) == [("a", 10)]
    assert_same_rows(counts.read(), [("a", 11), ("b", 2)])


def test_out_of_order_batch_id_is_rejected(spark, counts):
    counts.write(batch(spark, a=1), 5)
    with pytest.raises(ValueError, match="older"):
        counts.write(batch(spark, a=1), 4)


def test_failed_write_leaves_table_unchanged(spark, counts):
    counts.write(batch(spark, a=1))
    for write_fn in (counts.write, counts.replace):
        with pytest.raises(Exception, match="planned failure"):
            write_fn(make_failing_dataframe(spark))
    assert collect_rows(counts.read()) == [("a", 1)]
    counts.write(batch(spark, a=2), 1)
    assert collect_rows(counts.read()) == [("a", 3)]


def test_read_is_isolated_from_later_writes(spark, counts):
    counts.write(batch(spark, a=1))
    snapshot_df = counts.read()
    counts.replace(batch(spark, b=5))
    assert (collect_rows(snapshot_df), collect_rows(counts.read())) == (
        [("a", 1)],
        [("b", 5)],
    )


def test_compaction_preserves_data_and_supersedes_old_folders(
    spark, counts, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDERS_PER_COMPACTION", 2)
    for batch_id in range(6):
        counts.write(batch(spark, a=batch_id), batch_id)
    current, superseded = [
        f(spark, counts.path) for f in (current_folders, superseded_folders)
    ]
    assert [os.path.basename(folder)[:11] for folder in current] == [
        "batches=0_3",
        "batches=4_5",
    ]
    assert len(superseded) == 7
    for folder in superseded:
        os.remove(f"{folder}/_SUCCESS")
    assert collect_rows(counts.write(batch(spark, a=99), 5)) == [("a", 5)]
    assert collect_rows(counts.read()) == [("a", 15)]


def test_compaction_sorts_rows_across_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FOLDERS_PER_COMPACTION", 2)
    table = BatchTable(spark, str(tmp_path), SCHEMA, merge=added_up, sorted_by="n")
    table.write(batch(spark, a=4, b=2))
    table.write(batch(spark, c=1, d=3))
    compacted_df = spark.read.parquet(*current_folders(spark, table.path))
    assert [n for _, n in collect_rows(compacted_df)] == [1, 2, 3, 4]


def test_listing_cost_per_write_stays_bounded_as_batches_accumulate(spark, tmp_path):
    def write_success_marker(path: str, **options) -> None:
        Path(path).mkdir(parents=True)
        Path(path, "_SUCCESS").touch()

    def list_and_count(folder: Folder, subdir: str) -> list[str]:
        names = os.listdir(tmp_path / subdir)
        listed_counts[-1] += len(names)
        return names

    mock_df, listed_counts = MagicMock(), []
    mock_df.select().write.option().parquet = write_success_marker
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    with patch.object(Folder, "names", list_and_count), patch.object(
        table, "_scan", lambda parts: mock_df
    ):
        for batch_id in range(1100):
            listed_counts.append(0)
            table.write(mock_df, batch_id)
    assert max(listed_counts[1000:]) <= 2 * max(listed_counts[:100])
    end_ids = [
        os.path.basename(f).split("_")[1] for f in current_folders(spark, table.path)
    ]
    assert (
        end_ids[:6] == ["255", "511", "767", "1023", "1039", "1055"]
        and len(end_ids) == 20
    )


def test_small_batch_lookup_prunes_parquet_pages_of_large_table(spark, tmp_path):
    session = create_isolated_session(spark, {SMALL_TABLE_SETTING: "0"})
    table = BatchTable(session, str(tmp_path), "id bigint", sorted_by="id")
    table.write(
        session.range(10**6, numPartitions=1).selectExpr("id * 7919 % 1000000 AS id")
    )
    matched_df = table.read(
        pruning_predicate(session.range(5, 10**6, 300_000), "id", table)
    )
    assert len(matched_df.collect()) == 4
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000


def test_folder_lists_names_with_special_characters(spark, tmp_path):
    assert Folder(spark, str(tmp_path)).names() == []
    for name in (names := ["a, b", "c\nd", "é 100%"]):
        (tmp_path / name).mkdir()
    assert Folder(spark, str(tmp_path)).names() == names


def test_change_table_applies_upserts_and_deletes(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path), SCHEMA, keys=["key"])
    table.write(batch(spark, a=1, b=2, c=3))
    table.write(batch(spark, a=0, b=0, d=4).withColumn("deleted", F.col("key") == "b"))
    assert_same_rows(table.read(), [("a", 0), ("c", 3), ("d", 4)])
    assert collect_rows(table.read(keys=batch(spark, b=0, c=0).select("key"))) == [
        ("c", 3)
    ]


def test_ranges_predicate_covers_batch_values_and_excludes_gaps(spark):
    values = [-(2**63), 17, *range(9_990, 10_000)]
    batch_df = spark.createDataFrame(
        [(value,) for value in [None, *values]], "id bigint"
    )
    predicate = ranges_predicate(batch_df, "id")
    assert batch_df.filter(predicate).count() == len(values)
    assert spark.range(10_000).filter(predicate).count() == len(values) - 1


def test_pruning_applies_only_to_large_tables(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    batch_df = spark.range(98, 100)
    table.write(spark.range(100))
    assert pruning_predicate(batch_df, "id", table) is None
    with overridden(spark, {SMALL_TABLE_SETTING: "100"}):
        assert table.read(pruning_predicate(batch_df, "id", table)).count() == 2


def test_publish_updates_catalog_only_after_successful_write(spark, tmp_path):
    folder = str(tmp_path / "it's here")
    with pytest.raises(FileNotFoundError):
        read_published(spark, "moving_name", folder)
    publish(batch(spark, a=1), "moving_name", folder)
    assert collect_rows(spark.table("moving_name")) == [("a", 1)]
    publish(batch(spark, b=2), "moving_name", folder)
    with pytest.raises(Exception, match="planned failure"):
        publish(make_failing_dataframe(spark), "moving_name", folder)
    assert collect_rows(spark.table("moving_name")) == [("b", 2)]
    assert collect_rows(read_published(spark, "moving_name", folder)) == [("b", 2)]


def test_publish_defaults_to_warehouse_dir(spark):
    publish(batch(spark, a=1), "lasting_name")
    (file,) = spark.table("lasting_name").inputFiles()
    assert spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:") in file


def test_publish_supports_relative_path(spark, tmp_path):
    publish(batch(spark, a=1), "relative_name", os.path.relpath(tmp_path))
    assert collect_rows(spark.table("relative_name")) == [("a", 1)]


def test_publish_rejects_schema_mismatch_with_existing_table(spark, tmp_path):
    publish(batch(spark, a=1), "taken_name", str(tmp_path / "first"))
    with pytest.raises(ValueError, match="other columns"):
        publish(spark.range(3), "taken_name", str(tmp_path / "second"))
    assert collect_rows(spark.table("taken_name")) == [("a", 1)]


def test_materialize_writes_to_configured_shared_folder(spark, tmp_path):
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {SHARED_FOLDER_SETTING: str(tmp_path)}):
            assert all(
                str(tmp_path) in file
                for file in materialize(spark.range(3)).inputFiles()
            )


def test_checkpoint_dir_requires_shared_folder_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize("size", [0, 100])
def test_metrics_are_collected_during_materialization(spark, size):
    df, metrics = materialize_with_metrics(
        spark.range(size).repartition(3), n=F.count("*")
    )
    assert metrics == {"n": size} and df.count() == size


def test_concurrent_actions_finish_before_error_is_raised(spark, counts):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: counts.write(batch(spark, a=1)))
    assert run_concurrently(spark, counts.read().count, lambda: "second") == [
        1,
        "second",
    ]
