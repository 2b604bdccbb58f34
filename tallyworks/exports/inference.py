"""Infer the schemas of all CSV files at once to detect schema drift in exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.exports.lines import FILE_KEY, HEADER_LINE
from tallyworks.functions.csv_text import narrowest_type, split_fields

# Maps each column type, narrowest first, to the value types it can represent.
COMPATIBLE_TYPES = {
    "int": ["int"],
    "bigint": ["int", "bigint"],
    "double": ["int", "bigint", "double"],
    "timestamp": ["timestamp"],
}


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values of each column in the header.

    Lines whose field count differs from the header's are ignored. One aggregation counts values by
    field count, column and type and collects the header names, so no line is shuffled or reread.
    """
    field = F.col("field")
    is_header = F.col("line_no") == HEADER_LINE
    column_key = [*FILE_KEY, "width", "place"]
    counts = (
        lines.filter(F.col("file_name").endswith(".csv") & (F.col("line_text") != ""))
        .withColumn("fields", split_fields(F.col("line_text")))
        .withColumn("width", F.array_size("fields"))
        .select(
            *FILE_KEY,
            "line_no",
            "width",
            F.posexplode_outer("fields").alias("place", "field")
        )
        .groupBy(
            *column_key,
            F.when(is_header, field).alias("name"),
            narrowest_type(field).alias("of")
        )
        .agg(F.count_if(~is_header).alias("n"))
    )

    def count_values(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("n"))))

    n_filled = count_values(F.col("of").isNotNull())
    candidate_types = [
        F.when(
            (n_filled > 0) & (count_values(F.col("of").isin(value_types)) == n_filled),
            name,
        )
        for name, value_types in COMPATIBLE_TYPES.items()
    ]
    return (
        counts.groupBy(*column_key)
        .agg(
            (F.col("place") + 1).alias("column_no"),
            F.max("name").alias("column_name"),
            F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
            n_filled.alias("n_filled"),
            count_values(F.isnull("of")).alias("n_empty"),
        )
        .filter(F.col("column_name").isNotNull())
        .drop("width", "place")
    )
