"""Test that large multiline CSV files split into bounded partitions without changing the rows."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from tallyworks.plans.user_sql import query_csv_folder
from tallyworks.sources.csv_exports import CSV_OPTIONS, read_export
from tallyworks.sources.csv_parts import read_multiline
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.sessions import create_isolated_session


@pytest.fixture
def small_splits(spark):
    return create_isolated_session(spark, {"spark.sql.files.maxPartitionBytes": "1k"})


def notes(ids: range) -> str:
    return "id,note\n" + "".join(f'{row_id},"two\nlines"\n' for row_id in ids)


@pytest.mark.parametrize("n_rows", [300, 900])
def test_sql_reads_bounded_partitions_regardless_of_file_size(
    small_splits, tmp_path, n_rows
):
    (tmp_path / "notes.csv").write_text(notes(range(n_rows)))
    sql = "SELECT *, spark_partition_id() AS task FROM notes"
    result_df = query_csv_folder(small_splits, str(tmp_path), sql, multiline=True)
    assert result_df.groupBy("task").count().agg(F.max("count")).first()[0] < 80
    assert_same_rows(
        result_df.drop("task"), [(row_id, "two\nlines") for row_id in range(n_rows)]
    )


@pytest.mark.parametrize(
    ("header", "end"),
    [
        ("a,b", "\n"),
        ("\ufeffa,b", "\r\n"),
        ("a,b", "\r"),
        ('"a\n""1""",b.c', "\n"),
        pytest.param("\n" * 1500 + "a,b", "\n", id="after empty lines"),
    ],
)
def test_split_read_matches_whole_file_read(small_splits, tmp_path, header, end):
    # Synthetic data: fields that look like records, and one field spanning several splits.
    rng = random.Random(1)
    fragments = [
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\n\n",
        " ",
        "é😀",
        "1,2\n",
        "a,b\n",
        "\ufeff",
    ]
    fields = [
        '"' + "".join(rng.choices(fragments, k=rng.randrange(8))) + '"'
        for _ in range(400)
    ]
    fields[201] = '"' + "3,4\n" * 900 + '"'
    records = [f"{a},{b}" for a, b in zip(fields[::2], fields[1::2])]
    path = tmp_path / "odd notes.csv"
    path.write_bytes(end.join([header, *records, "", "5,6"]).encode())
    expected_df = small_splits.read.options(**CSV_OPTIONS).csv(
        str(path), multiLine=True
    )
    actual_df = read_multiline(small_splits, str(path), CSV_OPTIONS)
    assert (
        actual_df.schema == expected_df.schema and actual_df.rdd.getNumPartitions() > 4
    )
    assert expected_df.count() == 201
    assert_same_rows(actual_df, collect_rows(expected_df))


def test_reads_folder_with_large_small_and_compressed_files(small_splits, tmp_path):
    files = {
        "shop=a/large 100%.csv": notes(range(300)).encode(),
        "shop=a/small.csv": notes(range(300, 305)).encode(),
        "shop=b/large.csv": notes(range(305, 600)).encode(),
        "shop=b/packed.csv.gz": gzip.compress(notes(range(600, 900)).encode(), 0),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    df = read_export(small_splits, str(tmp_path), multiline=True)
    assert df.rdd.getNumPartitions() > 8
    assert_same_rows(
        df,
        [(row_id, "two\nlines", "a" if row_id < 305 else "b") for row_id in range(900)],
    )


def test_whitespace_only_records_are_preserved_in_large_file(small_splits, tmp_path):
    (tmp_path / "names.csv").write_text("name\n" + "a\n  \n\n" * 1000)
    df = read_export(small_splits, str(tmp_path / "names.csv"), multiline=True)
    assert df.rdd.getNumPartitions() > 4
    assert_same_rows(df, [("a",), ("  ",)] * 1000)


# Synthetic data: intentionally malformed lines.
@pytest.mark.parametrize("line", ["1", "1,b,c", '1,"b'])
def test_malformed_line_in_later_split_fails_query(small_splits, tmp_path, line):
    (tmp_path / "notes.csv").write_text(f"{notes(range(300))}{line}\n2,fine\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        query_csv_folder(
            small_splits, str(tmp_path), "SELECT 1 FROM notes", multiline=True
        )
