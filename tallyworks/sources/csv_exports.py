"""Readers for the card issuer's CSV export files."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.files import Folder
from tallyworks.functions.csv_text import (
    matches_header,
    matches_record_types,
    is_well_quoted,
    narrowest_type,
    try_cast_field,
)
from tallyworks.session import run_concurrently
from tallyworks.sources.csv_parts import read_multiline
from tallyworks.sources.schemas import EXPORT_SCHEMAS

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Comma-delimited with a header row. Quotes are escaped by doubling and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIME_FORMAT,
    "timestampNTZFormat": TIME_FORMAT,
}

_STRICT_CSV_OPTIONS = {
    **CSV_OPTIONS,
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "enforceSchema": False,
    "columnPruning": False,
}

_NUMERIC_TYPES = ["int", "bigint", "double"]

# Rows sampled for type inference. The sample only affects which plan runs, never the result.
_INFERENCE_SAMPLE_ROWS = 1_000

# Matching a whole record against a regex uses stack space for every column.
_MAX_SAMPLED_COLUMNS = 200

# Each column's name and type. The type is None if every value in the column is empty.
_ColumnTypes = list[tuple[str, str | None]]


def read_export(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file or a folder of part files. A malformed line fails the job that reads it.

    The header determines the columns and their order. Columns in ``schema`` use its types and the
    rest are strings; without a schema, all types are inferred from all rows. Values must be in a
    format accepted by ``try_cast_field``, so ``NaN`` is not numeric. Invalid quoting raises
    immediately. ``multiline`` allows line breaks in quoted fields. Large files are split across
    tasks; if the export has such line breaks, they are first rewritten as part files in the shared
    folder.

    The scan that validates quoting also checks every line against the sampled types. A separate
    inference scan runs only if some line does not match them.
    """
    header_schema, sample_types = (
        _infer_sample_schema(spark, path) if schema is None else (None, [])
    )
    needs_multiline, types_match = _validate_lines(spark, path, multiline, sample_types)
    if needs_multiline:
        raw_df = read_multiline(spark, path, _STRICT_CSV_OPTIONS)
    else:
        raw_df = spark.read.options(**_STRICT_CSV_OPTIONS).csv(
            path, header_schema if types_match else None
        )
    if schema is None:
        inferred_types = sample_types if types_match else _infer_column_types(raw_df)
        columns = [(name, type_name or "string") for name, type_name in inferred_types]
    else:
        declared_fields = {
            field.name.lower(): field for field in StructType.fromDDL(schema)
        }
        resolved_fields = [
            declared_fields.get(field.name.lower(), field) for field in raw_df.schema
        ]
        columns = [
            (field.name, field.dataType.simpleString()) for field in resolved_fields
        ]
    return raw_df.select(
        [
            _cast_or_fail(text, *column)
            for text, column in zip(_quoted_columns(raw_df), columns)
        ]
    )


def read_export_folder(
    spark: SparkSession,
    folder: str,
    schemas: Mapping[str, str] = EXPORT_SCHEMAS,
    *,
    multiline: bool = False,
) -> dict[str, DataFrame]:
    """Read every ``*.csv`` in a folder as a typed DataFrame, keyed by file stem."""
    names = Folder(spark, folder).names()
    stems = [name.removesuffix(".csv") for name in names if name.endswith(".csv")]

    def read(stem: str) -> DataFrame:
        return read_export(
            spark, f"{folder}/{stem}.csv", schemas.get(stem), multiline=multiline
        )

    tables = run_concurrently(spark, *[partial(read, stem) for stem in stems])
    return dict(zip(stems, tables, strict=True))


def _quoted_columns(df: DataFrame) -> list[Column]:
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def _cast_or_fail(text: Column, name: str, type_name: str) -> Column:
    error_message = F.concat(
        F.lit(f"MALFORMED field: {name} is no {type_name}: "), text
    )
    cast_error = F.when(text != "", F.raise_error(error_message))
    return F.coalesce(try_cast_field(text, type_name), cast_error).alias(name)


def _infer_sample_schema(
    spark: SparkSession, path: str
) -> tuple[StructType, _ColumnTypes]:
    """Return the header schema and the column types inferred from the first rows.

    The read is permissive because no lines have been validated yet.
    """
    raw_df = spark.read.options(**CSV_OPTIONS).csv(path)
    is_too_wide = len(raw_df.columns) > _MAX_SAMPLED_COLUMNS
    return raw_df.schema, (
        [] if is_too_wide else _infer_column_types(raw_df, _INFERENCE_SAMPLE_ROWS)
    )


def _infer_column_types(df: DataFrame, n_rows: int | None = None) -> _ColumnTypes:
    """Infer the narrowest type for each column from all rows, or from the first ``n_rows``."""

    def find_common_type(types: set[str]) -> str | None:
        if types == {"timestamp"}:
            return "timestamp_ntz"
        return (
            max(types, key=_NUMERIC_TYPES.index, default=None)
            if types <= set(_NUMERIC_TYPES)
            else "string"
        )

    # Explode to one row per field so the generated code stays small for any number of columns.
    record = F.array([text.cast("string") for text in _quoted_columns(df)])
    fields_df = df.select(F.posexplode(record).alias("place", "field"))
    types_df = fields_df.select("place", narrowest_type(F.col("field")))
    seen_types = [set() for _ in df.columns]
    for index, type_name in (
        types_df.take(n_rows * len(seen_types))
        if n_rows
        else types_df.distinct().collect()
    ):
        seen_types[index].add(type_name)
    return [
        (name, find_common_type(types - {None}))
        for name, types in zip(df.columns, seen_types)
    ]


def _validate_lines(
    spark: SparkSession, path: str, multiline: bool, sample_types: _ColumnTypes
) -> tuple[bool, bool]:
    """Validate quoting on the raw lines, since Spark's parser accepts quotes in unquoted fields.

    A single line does not show whether it starts inside a quoted field. However, a line with an
    odd number of quotes must open or close a field, and the opening and closing lines must balance.

    Returns two flags. The first is whether the multiline parser is needed: either a field spans
    lines, or a whitespace-only line is a record, which Spark's single-line parser would skip. The
    second is whether every file contains only a header and valid records matching ``sample_types``.
    """
    line = F.col("value")
    is_complete, opens, closes, continues = (
        is_well_quoted(line, starts_open=starts_open, ends_open=ends_open)
        for starts_open in (False, True)
        for ends_open in (False, True)
    )
    is_blank = line.rlike(r"\A[\x00-\x20]++\z") if multiline else F.lit(False)
    is_irregular = (line.contains('"') & ~is_complete) | is_blank
    is_malformed = ~(opens | closes | continues) if multiline else line.isNotNull()
    predicates = [
        line.isNotNull(),
        is_malformed,
        opens & ~closes,
        closes & ~opens,
        opens & closes,
    ]
    lines_df = spark.read.text(path)
    # Partition columns do not appear in the raw lines, so skip the type check for partitioned input.
    if sample_types and len(lines_df.columns) == 1:
        types_match, *counts = _check_schema_and_count_lines(
            lines_df, sample_types, is_irregular, predicates
        )
    else:
        types_match = False
        counts = (
            lines_df.filter(is_irregular).select(*map(F.count_if, predicates)).first()
        )
    n_irregular, n_malformed, n_opening, n_closing, n_ambiguous = counts
    n_unmatched = abs(n_opening - n_closing)
    if n_malformed or n_unmatched > n_ambiguous or (n_unmatched + n_ambiguous) % 2:
        raise ValueError(f"MALFORMED line: {path} has quotes that enclose no field")
    return n_irregular > 0, bool(types_match) and not n_irregular


def _check_schema_and_count_lines(
    lines_df: DataFrame,
    sample_types: _ColumnTypes,
    is_irregular: Column,
    predicates: list[Column],
) -> Row:
    """Check the sampled types and count irregular lines in a single scan.

    Returns whether all files match ``sample_types``, followed by one count per predicate.
    """
    names, types = zip(*sample_types)
    line, line_id = F.col("value"), F.col("number")
    is_first_split = F.col("_metadata.file_block_start") == 0
    classified_df = lines_df.filter(line != "").select(
        # Later splits have no header, so they are grouped under a null key.
        F.when(is_first_split, F.col("_metadata.file_path")).alias("file"),
        F.monotonically_increasing_id().alias("number"),
        matches_header(line, names).alias("is_header"),
        matches_record_types(line, types).alias("is_record"),
        # The predicates are expensive, so keep the text of irregular lines only.
        F.when(is_irregular, line).alias("value"),
    )
    first_header_id = F.min(F.when(F.col("is_header"), line_id))
    last_mismatch_id = F.max(F.when(~F.col("is_record"), line_id))
    matches_schema = F.when(F.isnull("file"), last_mismatch_id.isNull()).otherwise(
        first_header_id.isNotNull()
        & (F.greatest(first_header_id, last_mismatch_id) == F.min(line_id))
    )
    counts = [
        F.count_if(predicate).alias(f"n_{index}")
        for index, predicate in enumerate(predicates)
    ]
    file_stats_df = classified_df.groupBy("file").agg(
        matches_schema.alias("fits"), *counts
    )
    totals = [F.zeroifnull(F.sum(f"n_{index}")) for index in range(len(predicates))]
    return file_stats_df.select(F.bool_and("fits"), *totals).first()
