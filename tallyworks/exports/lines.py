"""Parse and validate raw lines from CSV exports.

The input has one row per line: ``drop_id`` (the directory), ``file_name``, ``line_no`` and
``line_text``. Lines are validated independently, so files can be of any size.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.functions.csv_text import split_fields, try_cast_field
from tallyworks.sinks.catalog import publish_all
from tallyworks.sinks.scratch import checkpoint
from tallyworks.sources.schemas import EXPORT_SCHEMAS, TABLE_SCHEMAS

HEADER_LINE = 1
FILE_KEY = ["drop_id", "file_name"]
QUARANTINE_SCHEMA = f"{TABLE_SCHEMAS['csv_lines']}, problem string"


def parse_lines(lines_df: DataFrame, table_name: str) -> DataFrame:
    """Parse the data lines of all ``<table_name>.csv`` files, adding ``problem`` and ``values``.

    ``problem`` is the first failed check: 'layout' (quoting or field count), 'number' or 'date'.
    It is null for valid lines. ``values`` is a struct of typed fields, or null for invalid lines.
    """
    indexed_columns = list(enumerate(StructType.fromDDL(EXPORT_SCHEMAS[table_name])))
    fields, values = F.col("fields"), F.col("values")

    def has_cast_error(*type_names: str) -> Column:
        return _any(
            (F.get(fields, index) != "") & values[column.name].isNull()
            for index, column in indexed_columns
            if column.dataType.simpleString() in type_names
        )

    typed_columns = [
        try_cast_field(F.get(fields, index), column.dataType.simpleString()).alias(
            column.name
        )
        for index, column in indexed_columns
    ]
    error_type = (
        F.when(~F.array_size(fields).eqNullSafe(len(indexed_columns)), "layout")
        .when(has_cast_error("bigint", "double"), "number")
        .when(has_cast_error("timestamp_ntz"), "date")
    )
    is_data_line = (F.col("line_no") != HEADER_LINE) & (F.col("line_text") != "")
    return (
        lines_df.filter((F.col("file_name") == f"{table_name}.csv") & is_data_line)
        .withColumn("fields", split_fields(F.col("line_text")))
        .withColumn("values", F.struct(*typed_columns))
        .withColumn("problem", error_type)
        .select(
            *lines_df.columns,
            "problem",
            F.when(F.isnull("problem"), values).alias("values"),
        )
    )


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid, typed rows from ``parse_lines`` with their directory and line number."""
    return parsed_df.filter(F.isnull("problem")).select(
        "drop_id", "line_no", "values.*"
    )


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines from ``parse_lines`` with their raw text and source location."""
    return parsed_df.filter(F.col("problem").isNotNull()).drop("values")


def validate_and_publish(
    lines_df: DataFrame, table_name: str, output_dir: str
) -> DataFrame:
    """Publish valid rows to ``csv_<table_name>`` and the rest to ``csv_<table_name>_quarantine``.

    Returns the source location, ``problem`` and parsed values of every data line.
    """
    parsed_df = checkpoint(parse_lines(lines_df, table_name))
    target = f"csv_{table_name}"
    publish_all(
        {
            target: get_valid_rows(parsed_df),
            f"{target}_quarantine": get_malformed_lines(parsed_df),
        },
        output_dir,
    )
    return parsed_df.select("drop_id", "line_no", "problem", "values.*")


def _any(conditions: Iterable[Column]) -> Column:
    return F.array_contains(F.array(F.lit(False), *conditions), True)
