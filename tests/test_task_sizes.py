"""Task count must scale with input size so that the size of each task stays bounded."""

import re
import tracemalloc
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tallyworks.cards import activity
from tallyworks.functions import addresses
from tallyworks.operators import ordered
from tallyworks.operators.skew import (
    HOT_ROWS_SETTING,
    TASK_ROWS_SETTING,
    estimate_group_sizes,
)
from tallyworks.payments import patterns, versions
from tallyworks.plans.user_sql import query_csv_folder
from tallyworks.sources.csv_exports import read_export
from tests.support.compare import assert_same_rows, get_query_plan
from tests.support.sessions import create_isolated_session
from tests.support.tables import at, make_dataframe


@pytest.fixture
def narrow(spark):
    """Return a session with two shuffle partitions and a target of 500 rows per task."""
    limits = {HOT_ROWS_SETTING: "100", TASK_ROWS_SETTING: "500"}
    return create_isolated_session(
        spark, {"spark.sql.shuffle.partitions": "2", **limits}
    )


@pytest.fixture
def n_slices():
    """Yield a function that returns the slice count of the most recently split hot groups."""
    with patch.object(
        ordered, "lookup_small", wraps=ordered.lookup_small
    ) as lookup_spy:
        yield lambda: lookup_spy.call_args.args[1].count()


def transactions(spark, n_rows: int, rows_per_card: int = 10) -> DataFrame:
    """Generate rows one second apart, with a pending and then a completed row for each id."""
    return spark.range(n_rows).selectExpr(
        "id DIV 2 AS id",
        f"id DIV {rows_per_card} AS card_id",
        "'Shop' AS merchant_name",
        "IF(id % 2 = 0, 'pending', 'completed') AS status",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-01-01 00:00:00') AS tx_date",
    )


def max_shuffle_partitions(df: DataFrame) -> int:
    return max(
        map(int, re.findall(r"hashpartitioning\(.*?, (\d+)\)", get_query_plan(df)))
    )


@pytest.mark.parametrize("n_hot", [0, 5, 1500])
def test_estimate_group_sizes_counts_hot_and_non_hot_rows(spark, hot_plans, n_hot):
    df = spark.range(4 * n_hot + 700).selectExpr(
        f"IF(id < {4 * n_hot}, id DIV 4, id) AS key"
    )
    assert estimate_group_sizes(df, ["key"])[1:] == (700, 4 * n_hot)


@pytest.mark.parametrize("n_rows", [2000, 6000])
def test_status_transitions_partition_count_scales_with_input(narrow, n_rows):
    result = versions.status_transitions(transactions(narrow, n_rows))
    assert max_shuffle_partitions(result) == n_rows // 500
    assert_same_rows(result, [("pending", "completed", n_rows // 2, 1.0, 1.0)])


@pytest.mark.parametrize("is_hot", [False, True])
def test_match_to_instances_partition_count_scales_with_input(narrow, n_slices, is_hot):
    tx_df = transactions(narrow, 3990, rows_per_card=3990 if is_hot else 10)
    card_instance = {"id": 7, "card_id": 0, "activation_date": at("2023-01-01")}
    result = activity.match_to_instances(
        tx_df, make_dataframe(narrow, "card_instance", [card_instance])
    )
    assert (n_slices() if is_hot else max_shuffle_partitions(result)) == 8
    expected = [("active", 3990)] if is_hot else [("active", 10), ("no_instance", 3980)]
    assert_same_rows(result.groupBy("verdict").count(), expected)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize(("name", "is_split"), [("a, b", True), ("a\nb", True)])
def test_large_csv_with_quoted_fields_is_split_into_partitions(
    spark, tmp_path, end, name, is_split
):
    session = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": "1k"}
    )
    path = tmp_path / "names.csv"
    path.write_text(
        end.join(["id,name", *(f'{id},"{name}"' for id in range(500))]), newline=""
    )
    df = read_export(session, str(path), "id long", multiline=True)
    assert (df.rdd.getNumPartitions() > 4) == is_split
    assert_same_rows(df, [(id, name) for id in range(500)])


def test_multiline_csv_preserves_whitespace_only_records(spark, tmp_path):
    path = tmp_path / "names.csv"
    path.write_text("name\na\n  \nb\n")
    assert_same_rows(
        read_export(spark, str(path), multiline=True), [("a",), ("  ",), ("b",)]
    )


def test_sql_on_large_csv_with_inferred_schema_uses_multiple_partitions(
    spark, tmp_path
):
    session = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": "1k"}
    )
    (tmp_path / "paid.csv").write_text(
        "id,amount\n" + "".join(f"{n},{n}.5\n" for n in range(600))
    )
    sql = "SELECT id, 2 * amount FROM paid"
    result = query_csv_folder(session, str(tmp_path), sql, multiline=True)
    assert result.rdd.getNumPartitions() > 4
    assert_same_rows(result, [(n, 2 * n + 1.0) for n in range(600)])


def test_velocity_alerts_partition_count_scales_with_input(narrow):
    result = patterns.velocity_alerts(transactions(narrow, 4000))
    assert max_shuffle_partitions(result) == 8
    assert_same_rows(
        result.select("id", "n_attempts"), [(id, 5) for id in range(4, 2000, 5)]
    )


def test_hot_card_slice_count_accounts_for_all_attempts(narrow, n_slices):
    result = patterns.velocity_alerts(transactions(narrow, 2000, rows_per_card=2000))
    assert n_slices() == 12
    expected = [(id, min(id + 1, 301)) for id in range(4, 1000)]
    assert_same_rows(result.select("id", "n_attempts"), expected)


def test_large_address_batch_is_decoded_in_bounded_memory():
    # Synthetic data: one address with a valid checksum among many invalid ones.
    invalid_addresses = [f"1{n:033}".replace("0", "z") for n in range(50_000)]
    batch = pa.array([*invalid_addresses, None, "3QJmnh ", invalid_addresses[0]])
    tracemalloc.start()
    try:
        result = addresses._inspect(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 << 20
    verdicts = [row and row["verdict"] for row in result.to_pylist()]
    assert verdicts == ["bad_checksum"] * len(invalid_addresses) + [
        None,
        "valid",
        "bad_checksum",
    ]
