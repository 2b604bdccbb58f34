"""Timeout monitoring for the receiver's page acknowledgements."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.times import seconds_between
from tallyworks.ledger.handoff import match_confirmations, get_sent_pages
from tallyworks.session import run_concurrently
from tallyworks.sinks.pruning import pruning_predicate
from tallyworks.sources.schemas import PAGE_NUMERIC_SCHEMA, TABLE_SCHEMAS
from tallyworks.streaming.job import StreamJob

_SENT_PAGE_COLUMNS = ["fetch_id", "fetched_at", "n_sent"]


class AckTimeouts(StreamJob):
    """Match sent pages to their acknowledgements and alert once for each page that times out.

    Both streams advance a shared event-time clock, so pages alone are enough to detect an
    unresponsive receiver. A page is added to ``alerts`` once the clock passes its deadline, and
    removed if an acknowledgement timestamped within the deadline arrives late. Either stream may
    therefore run arbitrarily far ahead, and events may arrive in any order.
    """

    inputs = {
        "block_pages": PAGE_NUMERIC_SCHEMA,
        "page_acks": TABLE_SCHEMAS["page_acks"],
    }
    rereads_batch = True

    def __init__(self, spark: SparkSession, output: str, timeout_seconds: int = 60):
        super().__init__(spark, output)
        self.timeout_seconds = timeout_seconds
        page_schema = "fetch_id bigint, fetched_at timestamp_ntz"
        matched_schema = f"{page_schema}, n_sent int, confirmed_at timestamp_ntz"
        self.acks = self.table("acks", TABLE_SCHEMAS["page_acks"], sorted_by="fetch_id")
        self.pages = self.table(
            "pages", matched_schema, _merge_earliest_acks, sorted_by="fetch_id"
        )
        self.clock = self.table("clock", "time timestamp_ntz", _merge_max_event_time)
        self.waiting = self.table("waiting", matched_schema)
        self.alerts = self.change_table(
            "alerts", page_schema, ["fetch_id"], sorted_by="fetch_id"
        )

    def prepare(self, pages_df: DataFrame, acks_df: DataFrame) -> DataFrame:
        return get_sent_pages(pages_df).unionByName(acks_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        pages_df, acks_df = batch_df.dropna(subset=["n_sent"]), batch_df.dropna(
            subset=["acked_at"]
        )
        event_times_df = batch_df.select(
            F.coalesce("fetched_at", "acked_at").alias("time")
        )
        key_filter, acks_df, _ = run_concurrently(
            self.spark,
            lambda: pruning_predicate(batch_df, "fetch_id", self.acks, self.pages),
            lambda: self.acks.write(acks_df, batch_id),
            lambda: self.clock.write(_merge_max_event_time(event_times_df), batch_id),
        )
        matched_df = self.pages.write(
            self._match(pages_df.select(_SENT_PAGE_COLUMNS), acks_df, key_filter),
            batch_id,
        )

        candidates_df = _merge_earliest_acks(self.waiting.read().union(matched_df))
        pending_df = candidates_df.filter(F.isnull("confirmed_at"))
        is_timed_out = (
            seconds_between("fetched_at", self.clock.read().scalar())
            > self.timeout_seconds
        )
        confirmed_ids_df = matched_df.dropna(subset=["confirmed_at"]).select("fetch_id")
        resolved_alerts_df = self.alerts.read(
            key_filter, keys=confirmed_ids_df
        ).withColumn("deleted", F.lit(True))
        new_alerts_df = pending_df.filter(is_timed_out).withColumn(
            "deleted", F.lit(False)
        )
        # Both writes are idempotent, so they need no batch ID, which could conflict with ``finish``.
        self.alerts.write(
            resolved_alerts_df.union(new_alerts_df.select(resolved_alerts_df.columns))
        )
        self.waiting.replace(pending_df.filter(~is_timed_out))

    def finish(self) -> None:
        """Signal that no more acknowledgements will arrive, and alert on all pending pages."""
        pending_df = self.waiting.read()
        self.alerts.write(pending_df)
        self.waiting.replace(pending_df.limit(0))

    def result(self) -> DataFrame:
        return (
            self.pages.read()
            .drop("n_sent")
            .withColumn("timed_out", F.isnull("confirmed_at"))
        )

    def _match(
        self, pages_df: DataFrame, acks_df: DataFrame, key_filter: Column | None
    ) -> DataFrame:
        """Return the new pages and any stored pages confirmed by the new acknowledgements."""
        acked_pages_df = self.pages.read(
            key_filter, keys=acks_df.select("fetch_id").distinct()
        )
        sent_df = acked_pages_df.select(_SENT_PAGE_COLUMNS).union(pages_df).distinct()
        confirmed_df = match_confirmations(
            sent_df, self.acks.read(key_filter), self.timeout_seconds
        )
        return _merge_earliest_acks(
            confirmed_df.unionByName(pages_df, allowMissingColumns=True)
        )


def _merge_max_event_time(rows: DataFrame) -> DataFrame:
    return rows.agg(F.max("time").alias("time"))


def _merge_earliest_acks(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_SENT_PAGE_COLUMNS).agg(
        F.min("confirmed_at").alias("confirmed_at")
    )
