"""Transaction versions: conflicts, status transitions and latest-record selection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.times import days_between, seconds_between
from tallyworks.operators.ranking import first_per_group
from tallyworks.operators.skew import apply_with_single_shuffle
from tallyworks.payments.transactions import PENDING


def id_conflicts(transactions: DataFrame) -> DataFrame:
    """Return duplicate ids with their version count and conflicting columns."""
    return apply_with_single_shuffle(
        transactions, ["id"], _summarise_versions, min_rows=2
    ).filter(F.col("n_rows") > 1)


def status_transitions(transactions: DataFrame) -> DataFrame:
    """Count transitions between statuses, with their mean and maximum durations."""
    status_events = transactions.select("id", "status", "tx_date").dropna()
    return (
        apply_with_single_shuffle(status_events, ["id"], _moves)
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("n"),
            F.avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def current_rows(transactions: DataFrame) -> DataFrame:
    """Return the latest row for each id, preferring non-pending rows when timestamps tie.

    The remaining columns act as tiebreakers, so the result never depends on input order.
    """
    is_not_pending = ~F.col("status").eqNullSafe(PENDING)
    tiebreakers = [
        "status",
        "transaction_amount",
        "merchant_name",
        "transaction_currency",
        "card_id",
    ]
    order = [F.desc("tx_date"), is_not_pending.desc(), *map(F.desc, tiebreakers)]
    return first_per_group(transactions, ["id"], order)


def find_stale_pending(transactions: DataFrame, days: int = 7) -> DataFrame:
    """Find transactions pending for more than ``days`` as of the latest ``tx_date`` in the data.

    Each is an authorisation hold on the card's funds that the merchant has not captured.
    """
    as_of = transactions.select(F.max("tx_date")).scalar()
    return (
        current_rows(transactions)
        .withColumn("days_pending", days_between("tx_date", as_of))
        .filter((F.col("status") == PENDING) & (F.col("days_pending") > days))
        .drop("status")
    )


def _summarise_versions(transactions: DataFrame) -> DataFrame:
    value_columns = [name for name in transactions.columns if name != "id"]
    differing_columns = F.array(
        *[F.when(_has_conflicting_values(name), name) for name in value_columns]
    )
    return (
        transactions.groupBy("id", *value_columns)
        .agg(F.count("*").alias("n_copies"))
        .groupBy("id")
        .agg(
            F.sum("n_copies").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.array_compact(differing_columns).alias("differing_columns"),
        )
    )


def _moves(transactions: DataFrame) -> DataFrame:
    """Return each id's status transitions, with the ``seconds`` spent in the previous status.

    Only the earliest timestamp per id and status is kept, which bounds the rows per id by the
    number of statuses. When timestamps tie, 'pending' sorts first.
    """
    status_entries = transactions.groupBy("id", "status").agg(
        F.min("tx_date").alias("entered")
    )
    id_window = Window.partitionBy("id").orderBy(
        "entered", F.col("status") != PENDING, "status"
    )
    duration = seconds_between(F.lag("entered").over(id_window), "entered")
    return status_entries.select(
        F.lag("status").over(id_window).alias("from_status"),
        F.col("status").alias("to_status"),
        duration.cast("double").alias("seconds"),
    ).filter(F.col("from_status").isNotNull())


def _has_conflicting_values(column_name: str) -> Column:
    is_partially_null = F.count(column_name).between(1, F.count("*") - 1)
    return is_partially_null | (F.min(column_name) != F.max(column_name))
