"""Test that every query with a SQL definition returns the same rows as that definition.

Query plans must not contain Cartesian products, nested loop joins or row-at-a-time Python UDFs.
"""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tallyworks.definitions import list_definition_names, resolve_definition
from tallyworks.registry import all_queries
from tests.support.compare import assert_matches_sql
from tests.support.head_start import parametrize_queries

DEFINITIONS = {
    name: name for name in sorted(list_definition_names() & all_queries().keys())
}
DEFINITIONS["stream_card_lifecycle"] = "card_lifecycle"
DEFINITIONS["stream_block_completeness"] = "block_completeness"


def assert_scalable(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.fixture(scope="module", autouse=True)
def plans_checked_before_writing(spark):
    """Check plans before each write or checkpoint, since materializing truncates the lineage."""
    original_write = DataFrameWriter.parquet
    original_checkpoint = type(spark.range(0)).checkpoint

    def check_and_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        return original_write(writer, *args, **kwargs)

    def check_and_checkpoint(df):
        assert_scalable(df)
        return original_checkpoint(df)

    with (
        patch.object(DataFrameWriter, "parquet", check_and_write),
        patch.object(type(spark.range(0)), "checkpoint", check_and_checkpoint),
    ):
        yield


def test_cross_join_is_detected_before_write(spark, tmp_path):
    with pytest.raises(AssertionError):
        spark.range(2).crossJoin(spark.range(2).toDF("other")).write.parquet(
            str(tmp_path / "out")
        )


@parametrize_queries(*DEFINITIONS)
def test_query_matches_sql_definition(outcome, name):
    assert_matches_sql(
        outcome.rows, resolve_definition(DEFINITIONS[name]), outcome.data_dir
    )
    assert_scalable(outcome.result)


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError):
        resolve_definition("no_such_query")
