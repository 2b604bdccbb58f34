"""Base class for streaming jobs: query startup, checkpointing and idempotent batch writes."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyworks.files import Folder
from tallyworks.session import cached, run_concurrently, overridden
from tallyworks.sinks.tables import BatchTable, ChangeTable, MergeFunction
from tallyworks.sources.tables import read_inbox_stream

CHECKPOINT_DIR = "_progress"

# Duplicates can arrive arbitrarily late, so state can grow large. Keep it on disk, not on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming job that incrementally updates tables under ``output``.

    The checkpoint is stored alongside the tables. On restart, Spark replays the unfinished batch
    with the same batch ID; tables that already committed it skip it, and the others write it.

    Subclasses declare their ``inputs``, each with the schema of the required columns, and set
    ``rereads_batch`` if ``store`` scans a batch more than once.

    Jobs that depend on arrival order set ``ordered_by`` to the input's ordering column. The
    ``arrivals`` table then tracks its high-water mark in ``highest``, and ``n_out_of_order`` counts
    values that arrived in a later batch than a higher value. Each such batch logs a warning.
    """

    inputs: Mapping[str, str]
    rereads_batch = False
    ordered_by: str | None = None

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self.tables: dict[str, BatchTable | ChangeTable] = {}
        if self.ordered_by:
            schema = "highest bigint, n_out_of_order bigint"
            self.arrivals = self.table("arrivals", schema, _merge_arrival_stats)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams, one per entry in ``inputs``, into the stream to write."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on streams from any source.

        ``every`` is a trigger interval like '3 seconds'. If omitted, the query processes all
        available data and stops.
        """
        return self._start(self.prepare(*streams), every)

    def run(
        self,
        inbox: str | Mapping[str, str],
        *,
        every: str | None = None,
        max_files: int | None = None,
    ) -> None:
        """Process new files under ``<inbox>/<input>``, or under a given directory per input."""
        if isinstance(inbox, str):
            inbox = {name: f"{inbox}/{name}" for name in self.inputs}
        streams = [
            read_inbox_stream(self.spark, inbox[name], schema, max_files)
            for name, schema in self.inputs.items()
        ]
        query = self.start(*streams, every=every)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def has_run(self) -> bool:
        """Return whether any batch has been written under ``output``."""
        return any(table.next_batch() for table in self.tables.values())

    def table(
        self,
        name: str,
        schema: str,
        merge: MergeFunction | None = None,
        sorted_by: str | None = None,
    ) -> BatchTable:
        """Register a table that the job appends to or merges into."""
        path = f"{self.output}/{name}"
        table = BatchTable(self.spark, path, schema, merge=merge, sorted_by=sorted_by)
        self.tables[name] = table
        return table

    def change_table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        sorted_by: str | list[str] | None = None,
        layout: Sequence[str] = (),
    ) -> ChangeTable:
        """Register a table that supports upserts and deletes."""
        table = ChangeTable(
            self.spark, f"{self.output}/{name}", schema, keys, sorted_by, layout
        )
        self.tables[name] = table
        return table

    def _start(self, prepared_stream: DataFrame, every: str | None) -> StreamingQuery:
        # Without the checkpoint, batch IDs would restart at 0 and be skipped as already written.
        if not Folder(self.spark, self.output).holds(CHECKPOINT_DIR) and self.has_run():
            raise FileNotFoundError(
                f"{self.output} holds tables but has lost {CHECKPOINT_DIR}"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            prepared_stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output}/{CHECKPOINT_DIR}")
            .foreachBatch(self._handle)
            .trigger(**trigger)
        )
        with overridden(self.spark, self._missing_settings()):
            return writer.start()

    def _missing_settings(self) -> dict[str, str]:
        """Return defaults for unset session configs. A checkpoint retains its initial settings."""
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        defaults = {**_STATE_STORE_SETTINGS, **shuffle_settings}
        return {
            key: defaults[key]
            for key in defaults
            if self.spark.conf.get(key, None) is None
        }

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        if any(table.next_batch() > batch_id for table in self.tables.values()):
            # Replayed writes are skipped, but Spark only commits state if the whole batch is read.
            batch.write.format("noop").mode("append").save()
        # Stateful streams disable adaptive execution, but a micro-batch is a static DataFrame.
        with (
            overridden(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}),
            cached(batch) if self.rereads_batch or self.ordered_by else nullcontext(),
        ):
            steps = [self.store, self._watch_order] if self.ordered_by else [self.store]
            run_concurrently(
                self.spark, *[partial(step, batch, batch_id) for step in steps]
            )
        log.info("stored batch %d in %s", batch_id, self.output)

    def _watch_order(self, batch: DataFrame, batch_id: int) -> None:
        order_values = batch.select(F.col(self.ordered_by).alias("highest")).distinct()
        is_late = F.col("highest") < self.arrivals.read().select("highest").scalar()
        arrival_stats = _merge_arrival_stats(
            order_values.withColumn("n_out_of_order", is_late.cast("int"))
        )
        if n_late := self.arrivals.write(arrival_stats, batch_id).first()[
            "n_out_of_order"
        ]:
            log.warning(
                "%d values of %s came out of order in %s",
                n_late,
                self.ordered_by,
                self.output,
            )


def _merge_arrival_stats(rows: DataFrame) -> DataFrame:
    n_late = F.zeroifnull(F.sum("n_out_of_order"))
    return rows.agg(F.max("highest").alias("highest"), n_late.alias("n_out_of_order"))
