"""Test column expressions against Python's built-in arithmetic and parsers."""

import csv
import json
from datetime import date
from fractions import Fraction
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworks.functions.csv_text import narrowest_type, split_fields
from tallyworks.functions.json_text import is_json_object
from tallyworks.functions.numbers import floor_div, rounded_mean
from tallyworks.functions.times import (
    epoch_to_date,
    days_between,
    seconds_between,
    epoch_to_timestamp,
)
from tests.support.compare import collect_rows
from tests.support.tables import at

FIELDS = st.lists(st.text('a ,"é😀\\', max_size=4), min_size=2, max_size=4)


def apply_to_texts(spark, column_fn, texts) -> list:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [value for (value,) in collect_rows(df.select(column_fn(F.col("text"))))]


def test_mean_rounds_half_to_even_beyond_double_precision(spark):
    pairs = list(
        product([*range(-9, 10), 2**62 + 1, 2**62 + 3, -(2**62) - 1], [1, 2, 3, 4])
    )
    df = spark.createDataFrame([*pairs, (5, 0), (None, 2)], "total bigint, n bigint")
    actual = collect_rows(df.select(rounded_mean("total", "n"), floor_div("total", 7)))
    expected = [(round(Fraction(total, n)), total // 7) for total, n in pairs]
    assert actual == [*expected, (None, 0), (None, None)]


def test_time_functions_ignore_session_time_zone(spark):
    # In the test time zone, the DST transition skips 02:00-03:00 on this date.
    df = spark.range(1).select(
        epoch_to_timestamp(F.lit(1_678_579_199)).alias("start"),
        epoch_to_timestamp(F.lit(1_678_588_200)).alias("end"),
    )
    duration_cols = [days_between("start", "end"), seconds_between("start", "end")]
    actual = collect_rows(df.select("end", *duration_cols, epoch_to_date(F.lit(-1))))
    assert actual == [(at("2023-03-12 02:30"), 1, 9001, date(1969, 12, 31))]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(FIELDS, min_size=1, max_size=40), st.sampled_from([csv.QUOTE_ALL, 0]))
def test_split_fields_round_trips_csv_writer_output(spark, rows, quoting):
    class EchoBuffer:
        write = str

    lines = map(
        csv.writer(EchoBuffer, quoting=quoting, lineterminator="").writerow, rows
    )
    assert apply_to_texts(spark, split_fields, lines) == rows


def test_split_fields_returns_null_for_malformed_quotes(spark):
    # Intentionally malformed lines.
    lines = ['"open,1', 'in"side,1', '"a"b,1', ' "a",1', '"a" ,1', '1,"']
    assert apply_to_texts(spark, split_fields, lines) == [None] * len(lines)


def test_split_fields_handles_a_million_quotes(spark):
    assert apply_to_texts(spark, split_fields, ['"' * 1_000_002 + ",x"]) == [
        ['"' * 500_000, "x"]
    ]


def test_infers_narrowest_type(spark):
    fields_by_type = {
        "int": ["0", "-0", "007", "2147483647", "-2147483648"],
        "bigint": ["2147483648", "-9223372036854775808"],
        "double": ["1.0", "-0.5", "9223372036854775808"],
        "timestamp": ["2024-02-29 23:59:59"],
        "string": [
            "+1",
            " 1",
            "1.",
            "1e3",
            "NaN",
            "٣",
            "2023-02-29 00:00:00",
            "2023-01-01",
        ],
        None: [""],
    }
    for expected, fields in fields_by_type.items():
        assert apply_to_texts(spark, narrowest_type, fields) == [expected] * len(fields)


def test_is_json_object_requires_single_complete_object(spark):
    valid_inputs = ["{}", ' \n{"a": [1, {"end": "x"}]}\t', json.dumps({"a": "}]"})]
    invalid_inputs = [
        None,
        "",
        "{",
        "{}x",
        "{}{}",
        "{},{}",
        "[{}]",
        "null",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    actual = apply_to_texts(spark, is_json_object, valid_inputs + invalid_inputs)
    assert actual == [True] * len(valid_inputs) + [False] * len(invalid_inputs)
