"""Parquet input readers with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.schemas import TABLE_SCHEMAS

# By default, Spark ignores files more than a week older than the newest file.
_UNLIMITED_FILE_AGE = "3650000d"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet``, optionally pruned to ``schema``."""
    return spark.read.schema(schema or TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_inbox_stream(
    spark: SparkSession, folder: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` recursively, oldest first, with no file age limit."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)
