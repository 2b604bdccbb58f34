"""Backfill a streaming job by replaying historical data in arrival order."""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyworks.files import Folder
from tallyworks.operators.batching import with_batch_number
from tallyworks.operators.skew import repartition_across_cores
from tallyworks.session import run_concurrently, overridden
from tallyworks.sinks.scratch import new_scratch_path
from tallyworks.sources.tables import read_table
from tallyworks.streaming.job import StreamJob

# Batch size in bytes on disk. Even small inputs use a few batches, to mimic a live stream.
BATCH_BYTES_SETTING = "spark.tallyworks.backfillBatchBytes"
DEFAULT_BYTES_PER_CORE = 64 * 2**20
MIN_BATCHES = 3

# The column that defines each table's arrival order.
ARRIVAL_ORDER_COLUMNS = {
    "card": "creation_date",
    "card_instance": "creation_date",
    "card_instance_shipping": "creation_date",
    "card_transactions": "tx_date",
    "block_pages": "fetch_id",
    "page_acks": "acked_at",
    "feed_responses": "response_id",
}

# Parsing dominates the cost for these tables, so each batch should have one file per core.
_RAW_TEXT_TABLES = {"feed_responses"}

# Only some tasks write each batch. Small row groups let all tasks read it in parallel.
_ROW_GROUP_BYTES = 2 * 2**20

# A task that writes to at most this many batches does not need to sort its rows first.
_MAX_OPEN_WRITERS = 8


def backfill(job: StreamJob, data_dir: str, batches: int | None = None) -> DataFrame:
    """Run ``job`` over its input tables in ``data_dir`` and return its result.

    The job restarts from its checkpoint for every batch, as it would on a schedule, and can then
    continue with live input. Historical data must come first, so a job that has already run is
    rejected. Unless ``batches`` is given, the batch count is derived from the batch size limit.
    """
    if job.has_run():
        raise ValueError(
            f"{job.output} is in use; a backfill needs a new output folder"
        )
    batches = batches or estimate_batch_count(job.spark, data_dir, job.inputs)
    for folders in iter_backfill_batches(job.spark, data_dir, job.inputs, batches):
        job.run(folders)
    return job.result()


def estimate_batch_count(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> int:
    """Estimate the number of batches needed to stay within the session's batch size limit."""
    default_bytes = DEFAULT_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    total_bytes = sum(
        Folder(spark, data_dir).size_of(f"{name}.parquet") for name in table_names
    )
    batch_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)))
    return max(MIN_BATCHES, math.ceil(total_bytes / batch_bytes))


def iter_backfill_batches(
    spark: SparkSession, data_dir: str, input_schemas: Mapping[str, str], batches: int
) -> Iterator[dict[str, str]]:
    """Split tables into batches and yield a mapping of table name to folder for each, in order.

    ``input_schemas`` maps each table name to the schema of the columns to include.
    """
    staging_dir = new_scratch_path(spark, "backfill")

    def write_batches(name: str) -> None:
        df = read_table(spark, data_dir, name, input_schemas[name])
        df = repartition_across_cores(df) if name in _RAW_TEXT_TABLES else df
        writer = with_batch_number(
            df, ARRIVAL_ORDER_COLUMNS[name], batches
        ).write.partitionBy("batch")
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            f"{staging_dir}/{name}"
        )

    with overridden(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_WRITERS)}
    ):
        run_concurrently(
            spark, *[partial(write_batches, name) for name in input_schemas]
        )
    for batch_id in range(batches):
        folders = {
            name: f"{staging_dir}/{name}/batch={batch_id}" for name in input_schemas
        }
        for folder in folders.values():
            Folder(spark, folder).create()
        yield folders
