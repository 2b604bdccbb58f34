"""Jobs that process raw CSV lines stored in a directory of Parquet tables.

Jobs that write tables put them under ``output_dir``, which defaults to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.exports.drift import detect_schema_drift
from tallyworks.exports.inference import infer_schemas
from tallyworks.exports.lines import validate_and_publish
from tallyworks.operators.skew import repartition_across_cores
from tallyworks.sinks.scratch import new_scratch_path
from tallyworks.sources.tables import read_table


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of every CSV file."""
    return infer_schemas(_lines(spark, data_dir))


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns that differ from each export's declared schema."""
    return detect_schema_drift(_lines(spark, data_dir))


def csv_tx_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all transaction exports and quarantine malformed lines."""
    lines_df = _lines(spark, data_dir)
    return validate_and_publish(
        lines_df,
        "transactions",
        output_dir or new_scratch_path(spark, "csv_transactions"),
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_across_cores(read_table(spark, data_dir, "csv_lines"))
