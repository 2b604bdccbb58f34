"""Sessionize a stream of card transactions that may arrive out of order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import floor_div
from tallyworks.functions.times import to_day, epoch_micros
from tallyworks.operators.intervals import with_run_number
from tallyworks.sinks.pruning import pruning_predicate
from tallyworks.streaming.job import StreamJob
from tallyworks.streaming.memory import deduplicate_stream


class CardSessions(StreamJob):
    """Maintain each card's sessions: sequences of transactions with no gap longer than ``idle``.

    Spark's session windows either need a watermark or rewrite every session in every batch. Here,
    a late event extends or merges stored sessions, and only changed sessions are written.

    Spark cannot prune Parquet pages on ``timestamp_ntz`` columns, so each session also stores a
    numeric ``end_hour``. Sessions that upcoming events may extend are clustered separately from
    the rest, so in-order events read only a few pages, regardless of how long the stream has run.
    """

    inputs = {"card_transactions": "card_id bigint, id bigint, tx_date timestamp_ntz"}
    rereads_batch = True

    def __init__(
        self, spark: SparkSession, output: str, idle: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, output)
        self.idle = idle
        self.sessions = self.change_table(
            "sessions",
            """card_id bigint, session_start timestamp_ntz, session_end timestamp_ntz,
            n_events bigint""",
            keys=["card_id", "session_start"],
            sorted_by=["is_recent", "card_id"],
            layout=["end_hour bigint", "is_recent boolean"],
        )

    def prepare(self, transactions: DataFrame) -> DataFrame:
        events = transactions.select("tx_date", "card_id", "id").dropna()
        return deduplicate_stream(events)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # This also materializes the batch cache, so the write's scans don't each try to populate it.
        hour_bounds = [
            _epoch_hour(agg_func("tx_date") - self.idle) for agg_func in (F.min, F.max)
        ]
        first_hour, last_hour = batch.select(hour_bounds).first()
        stored_sessions = self._within_reach(batch, first_hour)
        intervals = stored_sessions.withColumn("is_new", F.lit(False)).unionByName(
            self._bursts(batch)
        )
        runs = with_run_number(
            intervals, "card_id", "session_start", F.col("session_end") + self.idle
        )
        end_hour = _epoch_hour(F.col("session_end"))
        layout_columns = {"end_hour": end_hour, "is_recent": end_hour >= last_hour}
        self.sessions.write(_changes(runs).withColumns(layout_columns), batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _within_reach(self, events: DataFrame, first_hour: int | None) -> DataFrame:
        """Read stored sessions for the cards in ``events`` that end in ``first_hour`` or later.

        A session's end never decreases, so the filter cannot keep a row but drop its newer version.
        The time predicate prunes old files. If a late event forces them to be read, the card
        predicate prunes their Parquet pages.
        """
        # Files from earlier versions lack end_hour, so use it only to prune and filter on session_end.
        hour_predicate = F.isnull("end_hour") | (F.col("end_hour") >= first_hour)
        predicate = hour_predicate & (_epoch_hour(F.col("session_end")) >= first_hour)
        if (
            card_predicate := pruning_predicate(events, "card_id", self.sessions)
        ) is not None:
            predicate &= card_predicate
        return self.sessions.read(predicate, keys=events.select("card_id").distinct())

    def _bursts(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate each card's events into tumbling windows of length ``idle``.

        Events in one window always share a session. The number of rows per card is bounded by the
        time range, regardless of event volume.
        """
        time_bucket = floor_div(
            epoch_micros("tx_date"), self.idle // timedelta(microseconds=1)
        )
        return (
            events.groupBy("card_id", time_bucket.alias("cell"))
            .agg(
                F.min("tx_date").alias("session_start"),
                F.max("tx_date").alias("session_end"),
                F.count("*").alias("n_events"),
                F.lit(True).alias("is_new"),
            )
            .drop("cell")
        )


def _changes(runs: DataFrame) -> DataFrame:
    """Return a session upsert for each run with new events, and deletes for superseded sessions."""
    ordered_window = Window.partitionBy("card_id", "run").orderBy("session_start")
    run_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return runs.withColumns(
        {
            "session_end": F.max("session_end").over(run_window),
            "n_events": F.sum("n_events").over(run_window),
            "has_new": F.bool_or("is_new").over(run_window),
            "is_first": F.row_number().over(ordered_window) == 1,
            "deleted": F.col("session_start") > F.min("session_start").over(run_window),
        }
    ).filter(
        F.col("has_new") & (F.col("is_first") | (F.col("deleted") & ~F.col("is_new")))
    )


def _epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.unix_date(to_day(timestamp)).cast("bigint") * 24 + F.hour(timestamp)
