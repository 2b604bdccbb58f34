"""Test that CSV schema inference uses every row and avoids an extra scan where possible."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyworks.functions.csv_text import matches_record_types, try_cast_field
from tallyworks.sources.csv_exports import read_export
from tests.support.compare import assert_same_rows
from tests.support.sessions import create_isolated_session, stages_of
from tests.support.tables import at

# Synthetic data, as are the malformed lines below. ROWS exceeds the schema inference sample size.
HEADER = "id,at,note\n"
ROWS = "1,2024-02-29 23:59:59,\n" * 1500


@pytest.mark.parametrize("multiline", [False, True])
def test_validation_and_inference_scan_simple_export_once(spark, tmp_path, multiline):
    session = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": "64k"}
    )
    rows = '1,"2.5","a, ""b""",2024-02-29 23:59:59,\n,,"",,\n\n' * 2000
    for name, header in [
        ("bare", "n,x,name,at,none"),
        ("quoted", '"n","x","name","at","none"'),
    ]:
        (tmp_path / f"{name}.csv").write_text(f"{header}\n{rows}")
    with stages_of(session) as stages:
        df = read_export(session, str(tmp_path), multiline=multiline)
    assert 12_000 < sum(stage.inputRecords() for stage in stages) < 14_000
    populated_row = (1, 2.5, 'a, "b"', at("2024-02-29 23:59:59"), None)
    assert_same_rows(df, [populated_row, (None,) * 5] * 4000)


@pytest.mark.parametrize("split_size", ["16k", "1m"])
@pytest.mark.parametrize(
    ("line", "types"),
    [
        (",,", ["int", "timestamp_ntz", "string"]),
        ("2147483647,,7", ["int", "timestamp_ntz", "int"]),
        ("2147483648,,", ["bigint", "timestamp_ntz", "string"]),
        ('"0.5",,', ["double", "timestamp_ntz", "string"]),
        ("1,2023-02-29 00:00:00,", ["int", "string", "string"]),
        ('1,,"\nx,y,z\n"', ["int", "timestamp_ntz", "string"]),
        (HEADER, ["string", "string", "string"]),
    ],
)
def test_schema_inference_includes_last_line(spark, tmp_path, split_size, line, types):
    session = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": split_size}
    )
    (tmp_path / "part.csv").write_text(HEADER + ROWS + line)
    df = read_export(session, str(tmp_path), multiline=True)
    assert [type_name for _, type_name in df.dtypes] == types


@pytest.mark.parametrize(
    "part",
    [
        HEADER + "1,",
        HEADER + "1,,,",
        HEADER + '1,,a"b',
        HEADER + " ",
        "1,,\n",
        "1,,\n" + HEADER,
    ],
)
def test_malformed_part_file_fails_fast(spark, tmp_path, part):
    (tmp_path / "large.csv").write_text(HEADER + ROWS)
    (tmp_path / "small.csv").write_text(part)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_export(spark, str(tmp_path), multiline=True)


@pytest.mark.parametrize("type_name", ["int", "bigint", "double", "timestamp_ntz"])
def test_fields_matching_type_pattern_are_castable(spark, type_name):
    numbers = [
        n + offset
        for n in (1, 2 * 10**9, 2**31, 9 * 10**18, 2**63)
        for offset in (-1, 0, 1)
    ]
    texts = [
        f"{sign}{n}{suffix}"
        for sign, n, suffix in product(["", "-", "+"], numbers, ["", ".5"])
    ]
    date_parts = product(
        [0, 4, 1900, 2000, 2100, *range(2010, 2030), 9999], range(14), range(33)
    )
    texts += [
        f"{year:04}-{month:02}-{day:02} 00:00:00" for year, month, day in date_parts
    ]
    texts += [
        f"2024-01-01 {h}:{m}:{s}" for h, m, s in product([23, 24], [59, 60], [59, 60])
    ]
    text_col = F.col("text")
    checks_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).select(
        matches_record_types(text_col, [type_name]),
        try_cast_field(text_col, type_name).isNotNull(),
    )
    assert {
        is_castable for matches_type, is_castable in checks_df.collect() if matches_type
    } == {True}
