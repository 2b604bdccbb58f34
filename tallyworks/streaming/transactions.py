"""Streaming jobs for card transactions. Rows may be out of order, duplicated or arbitrarily late."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.times import to_day
from tallyworks.operators import ranking
from tallyworks.operators.joins import null_safe_anti_join
from tallyworks.payments import spending
from tallyworks.payments.transactions import PAYMENT_KEY, completed
from tallyworks.payments.versions import current_rows
from tallyworks.rates.conversion import convert_at_current_rates
from tallyworks.sinks.catalog import publish
from tallyworks.sinks.pruning import pruning_predicate
from tallyworks.sources.schemas import TRANSACTION_SCHEMA
from tallyworks.streaming.job import StreamJob
from tallyworks.streaming.memory import deduplicate_stream

_MERCHANT_DAY_KEY = ["tx_day", "merchant_name", "status"]


class MerchantDailyCounts(StreamJob):
    """Maintain distinct transaction counts per day, merchant and status."""

    inputs = {
        "card_transactions": "id bigint, merchant_name string, status string, tx_date timestamp_ntz"
    }

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "tx_day date, merchant_name string, status string, n bigint"
        self.counts = self.table("counts", schema, _merge_daily_counts)

    def prepare(self, transactions: DataFrame) -> DataFrame:
        dated = transactions.withColumn("tx_day", to_day("tx_date")).dropna(
            subset=["tx_day"]
        )
        return deduplicate_stream(dated.select(*_MERCHANT_DAY_KEY, "id"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.write(
            _merge_daily_counts(batch.withColumn("n", F.lit(1))), batch_id
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class CardSpend(StreamJob):
    """Maintain total spend per card in dollars and publish ``live_top_spenders`` after each batch.

    Payments are converted on arrival and are not revalued if the job restarts with new rates.

    Refunds lower totals, so any card can move up the ranking. ``leaders`` therefore stores
    ``reserve`` cards beyond the published top ``k``, plus a floor row that is an upper bound for
    all unlisted cards. Each batch reads totals only for the cards it updates, unless enough
    leaders have dropped below the floor to require re-ranking all cards.
    """

    inputs = {
        "card_transactions": """id bigint, card_id bigint, status string,
            transaction_amount double, transaction_currency string, tx_date timestamp_ntz"""
    }

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rates: DataFrame,
        k: int = 10,
        reserve: int = 1_000,
    ):
        super().__init__(spark, output)
        self.rates = rates
        self.k = k
        self.reserve = reserve
        schema = "card_id bigint, n_payments bigint, n_unconverted bigint, total_spent double"
        self.totals = self.table(
            "totals", schema, _merge_card_spend, sorted_by="card_id"
        )
        self.leaders = self.table(
            "leaders", "card_id bigint, total_spent double, is_floor boolean"
        )

    def prepare(self, transactions: DataFrame) -> DataFrame:
        return deduplicate_stream(completed(transactions).select(PAYMENT_KEY))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch_totals = spending.totals(
            convert_at_current_rates(batch, self.rates), "card_id"
        )
        updated_keys = self.totals.write(batch_totals, batch_id).select("card_id")
        if (
            predicate := pruning_predicate(updated_keys, "card_id", self.totals)
        ) is not None:
            predicate |= F.isnull("card_id")
        updated_totals = self.totals.read(predicate, keys=updated_keys)
        unchanged_leaders = null_safe_anti_join(
            self.leaders.read(), updated_keys.withColumn("is_floor", F.lit(False))
        )
        top_k = self._lead_with(
            unchanged_leaders.unionByName(_to_leaderboard_rows(updated_totals))
        )
        if not top_k.filter("is_floor").isEmpty():
            top_k = self._lead_with(_to_leaderboard_rows(self.result()))
        publish(top_k.drop("is_floor"), "live_top_spenders", self.output)

    def result(self) -> DataFrame:
        return self.totals.read()

    def _lead_with(self, candidates: DataFrame) -> DataFrame:
        """Store the ranked candidates down to the existing or new floor; return the top ``k``."""
        order = [*spending.spend_ranking_order(), "is_floor"]
        max_rows = self.k + self.reserve + 1
        is_floor = F.col("is_floor") | (F.col("place") == max_rows)
        ranked = ranking.top(candidates, order, max_rows).withColumn(
            "is_floor", is_floor
        )
        preceding_rows = Window.orderBy("place").rowsBetween(
            Window.unboundedPreceding, -1
        )
        prior_floors = F.count_if("is_floor").over(preceding_rows)
        self.leaders.replace(
            ranked.withColumn("floors", prior_floors).filter(F.col("floors") == 0)
        )
        return self.leaders.read().orderBy(*order).limit(self.k)


class CurrentStatus(StreamJob):
    """Maintain the current version of each transaction, ignoring late-arriving older versions."""

    inputs = {"card_transactions": TRANSACTION_SCHEMA}

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.transactions = self.table("transactions", TRANSACTION_SCHEMA, current_rows)

    def prepare(self, transactions: DataFrame) -> DataFrame:
        return transactions

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.transactions.write(current_rows(batch), batch_id)

    def result(self) -> DataFrame:
        return self.transactions.read()


def _to_leaderboard_rows(totals: DataFrame) -> DataFrame:
    return totals.select("card_id", "total_spent", F.lit(False).alias("is_floor"))


def _merge_daily_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_MERCHANT_DAY_KEY).agg(F.sum("n").alias("n"))


def _merge_card_spend(rows: DataFrame) -> DataFrame:
    measures = ("n_payments", "n_unconverted", "total_spent")
    return rows.groupBy("card_id").agg(*[F.sum(name).alias(name) for name in measures])
