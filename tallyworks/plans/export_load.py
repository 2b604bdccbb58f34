"""Load folders of CSV exports into typed tables. Each file is loaded in full or rejected."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.exports.lines import FILE_KEY, get_valid_rows, parse_lines
from tallyworks.operators.joins import lookup_join
from tallyworks.session import run_concurrently
from tallyworks.sinks.pruning import pruning_predicate
from tallyworks.sinks.scratch import checkpoint
from tallyworks.sinks.tables import BatchTable
from tallyworks.sources.schemas import EXPORT_SCHEMAS


def load(lines: DataFrame, output: str) -> DataFrame:
    """Load every valid file that is not already loaded, and return a summary row per file.

    A file with any malformed line is rejected and can be resubmitted. Each table records the
    source folder of its rows, so the load is idempotent, even after an interruption.
    """
    loads = [partial(_load_table, lines, stem, output) for stem in EXPORT_SCHEMAS]
    return reduce(DataFrame.union, run_concurrently(lines.sparkSession, *loads))


def loaded_table(spark: SparkSession, output: str, stem: str) -> BatchTable:
    """Return the target table for files named ``<stem>.csv``."""
    return BatchTable(
        spark,
        f"{output}/{stem}",
        f"drop_id bigint, line_no bigint, {EXPORT_SCHEMAS[stem]}",
    )


def _load_table(lines: DataFrame, stem: str, output: str) -> DataFrame:
    table = loaded_table(lines.sparkSession, output, stem)
    parsed = checkpoint(parse_lines(lines, stem))
    # List files from the raw lines so that header-only files are included.
    files = (
        lines.filter(F.col("file_name") == f"{stem}.csv").select(FILE_KEY).distinct()
    )
    drop_id_filter = pruning_predicate(files, "drop_id", table)

    def count_loaded_rows() -> DataFrame:
        return (
            table.read(drop_id_filter)
            .groupBy("drop_id")
            .agg(F.count("*").alias("n_loaded"))
        )

    file_stats = parsed.groupBy("drop_id").agg(
        F.count("*").alias("n_lines"),
        F.min(F.when(F.col("problem").isNotNull(), F.col("line_no"))).alias(
            "first_bad_line"
        ),
    )
    accepted = file_stats.filter(F.isnull("first_bad_line")).join(
        count_loaded_rows(), "drop_id", "left_anti"
    )
    table.write(lookup_join(get_valid_rows(parsed), accepted, ["drop_id"], "left_semi"))
    return (
        files.withColumn("table_name", F.lit(stem))
        .join(file_stats, "drop_id", "left")
        .join(count_loaded_rows(), "drop_id", "left")
        .fillna({"n_lines": 0, "n_loaded": 0})
    )
