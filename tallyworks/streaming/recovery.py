"""Fault injection to verify that records and totals are recoverable on the configured storage."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tallyworks.streaming.backfill import iter_backfill_batches
from tallyworks.streaming.records import BlockTotals

_INJECTED_FAILURE_MESSAGE = (
    "recovery drill: stopping between the records and their totals"
)


class _FailingBlockTotals(BlockTotals):
    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.store_records(batch, batch_id)
        raise InterruptedError(_INJECTED_FAILURE_MESSAGE)


def run_recovery_drill(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Backfill ``BlockTotals`` with a failure injected between writes, and return its output.

    The first batch succeeds. The second fails after writing its records but before its totals.
    A new job then resumes from the checkpoint and also processes the third batch.
    """
    inboxes = iter_backfill_batches(spark, data_dir, BlockTotals.inputs, batches=3)
    BlockTotals(spark, output).run(next(inboxes))
    try:
        _FailingBlockTotals(spark, output).run(next(inboxes))
    except StreamingQueryException as exc:
        if _INJECTED_FAILURE_MESSAGE not in str(exc):
            raise
    resumed_job = BlockTotals(spark, output)
    resumed_job.run(next(inboxes))
    return resumed_job.result()
