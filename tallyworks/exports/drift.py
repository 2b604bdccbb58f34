"""Detect drift between CSV exports and the schemas their loaders expect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.exports.inference import COMPATIBLE_TYPES, infer_schemas
from tallyworks.exports.lines import FILE_KEY
from tallyworks.sources.schemas import EXPORT_SCHEMAS


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Return the column positions where a known export differs from its declared schema.

    ``drift`` is 'missing' or 'extra' if only one side has a column there, 'renamed' if the names
    differ, and 'retyped' if a value does not fit the declared type. Loaders read by position, so
    this flags files that they would reject or, worse, misread.
    """
    schemas = {
        f"{stem}.csv": _declared_columns(ddl) for stem, ddl in EXPORT_SCHEMAS.items()
    }
    known_lines = lines.filter(F.col("file_name").isin(list(schemas)))
    file_schema = F.coalesce(
        *[F.when(F.col("file_name") == name, cols) for name, cols in schemas.items()]
    )
    expected = (
        known_lines.select(FILE_KEY).distinct().select(*FILE_KEY, F.inline(file_schema))
    )
    is_type_mismatch = (F.col("n_filled") > 0) & ~F.array_contains(
        "holds", F.col("inferred_type")
    )
    drift = (
        F.when(F.isnull("column_name"), "missing")
        .when(F.isnull("expected_name"), "extra")
        .when(F.col("column_name") != F.col("expected_name"), "renamed")
        .when(is_type_mismatch, "retyped")
    )
    comparison_cols = ["expected_name", "column_name", "expected_type", "inferred_type"]
    return (
        expected.join(infer_schemas(known_lines), [*FILE_KEY, "column_no"], "full")
        .select(*FILE_KEY, "column_no", drift.alias("drift"), *comparison_cols)
        .filter(F.col("drift").isNotNull())
    )


def _declared_columns(ddl: str) -> Column:
    """Build an array with each column's position, name, type and compatible inferred types."""
    columns = []
    for position, field in enumerate(StructType.fromDDL(ddl), start=1):
        type_name = field.dataType.simpleString().removesuffix("_ntz")
        column_spec = {
            "column_no": position,
            "expected_name": field.name,
            "expected_type": type_name,
            "holds": COMPATIBLE_TYPES.get(type_name, [*COMPATIBLE_TYPES, "string"]),
        }
        columns.append(
            F.struct(*[F.lit(value).alias(key) for key, value in column_spec.items()])
        )
    return F.array(*columns)
