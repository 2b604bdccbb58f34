"""Incrementally update the card lifecycle table from four streams that may arrive out of order."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.cards.lifecycle import MILESTONES
from tallyworks.cards.shipping import SHIPPED
from tallyworks.session import run_concurrently
from tallyworks.sinks.pruning import pruning_predicate
from tallyworks.sinks.scratch import checkpoint
from tallyworks.sinks.tables import BatchTable
from tallyworks.sources.schemas import (
    CARD_SCHEMA,
    CARD_INSTANCE_SCHEMA,
    CARD_INSTANCE_SHIPPING_SCHEMA,
)
from tallyworks.streaming.job import StreamJob

_CARD_FACT_COLUMNS = [
    "is_known",
    "ordered_date",
    "first_instance",
    "activation_date",
    "first_used_date",
]
_INSTANCE_FACT_COLUMNS = ["card_id", "issued_date"]


class CardLifecycle(StreamJob):
    """Maintain each card's order, issue, activation and first-use timestamps.

    Every milestone is a minimum, so events can be aggregated per card and per card instance in
    any order, even before the card or instance record arrives. Each batch upserts affected cards.
    """

    inputs = {
        "card": CARD_SCHEMA,
        "card_instance": CARD_INSTANCE_SCHEMA,
        "card_instance_shipping": CARD_INSTANCE_SHIPPING_SCHEMA,
        "card_transactions": "card_id bigint, tx_date timestamp_ntz",
    }

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.card_facts = self.table(
            "card_facts",
            """card_id bigint, is_known boolean, ordered_date timestamp_ntz,
            first_instance struct<creation_date: timestamp_ntz, id: bigint>,
            activation_date timestamp_ntz, first_used_date timestamp_ntz""",
            _merge_card_facts,
            sorted_by="card_id",
        )
        self.instance_facts = self.table(
            "instance_facts",
            "card_instance_id bigint, card_id bigint, issued_date timestamp_ntz",
            _merge_instance_facts,
            sorted_by="card_instance_id",
        )
        schema = ", ".join(
            ["card_id bigint", *[f"{name} timestamp_ntz" for name in MILESTONES]]
        )
        self.lifecycle = self.change_table("lifecycle", schema, keys=["card_id"])

    def prepare(
        self,
        cards: DataFrame,
        instances: DataFrame,
        shipping: DataFrame,
        transactions: DataFrame,
    ) -> DataFrame:
        events = [
            cards.select(
                F.col("id").alias("card_id"),
                F.lit(True).alias("is_known"),
                F.col("creation_date").alias("ordered_date"),
            ),
            instances.select(
                "card_id",
                F.col("id").alias("card_instance_id"),
                "creation_date",
                "activation_date",
            ),
            shipping.filter(F.col("status") == SHIPPED).select(
                "card_instance_id", F.col("creation_date").alias("issued_date")
            ),
            transactions.select("card_id", F.col("tx_date").alias("first_used_date")),
        ]
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), events)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        facts = checkpoint(_aggregate_facts(batch))
        cards, instances = run_concurrently(
            self.spark,
            lambda: self.card_facts.write(_merge_card_facts(facts), batch_id),
            lambda: self.instance_facts.write(_merge_instance_facts(facts), batch_id),
        )
        affected_instances = _lookup_facts(
            self.instance_facts, instances, "card_instance_id"
        )
        affected_card_ids = (
            cards.select("card_id")
            .union(affected_instances.select("card_id"))
            .distinct()
        )
        current_cards = checkpoint(
            _lookup_facts(self.card_facts, affected_card_ids, "card_id")
            .filter("is_known")
            .withColumn("card_instance_id", F.col("first_instance.id"))
        )
        issue_dates = _lookup_facts(
            self.instance_facts, current_cards, "card_instance_id"
        )
        updates = current_cards.join(
            issue_dates, ["card_id", "card_instance_id"], "left"
        )
        self.lifecycle.write(updates, batch_id)

    def result(self) -> DataFrame:
        return self.lifecycle.read()


def _lookup_facts(table: BatchTable, df: DataFrame, key: str) -> DataFrame:
    """Read stored facts for the keys in ``df``, pruning Parquet pages that cannot contain them."""
    return table.read(pruning_predicate(df, key, table), keys=df.select(key).dropna())


def _aggregate_facts(events: DataFrame) -> DataFrame:
    """Aggregate a batch in a single pass to at most one row per card and two per card instance."""
    keys = ["card_id", "card_instance_id"]
    min_exprs = [F.min(name).alias(name) for name in events.columns if name not in keys]
    instance_id = F.col("card_instance_id")
    first_instance = F.when(
        instance_id.isNotNull(), F.struct("creation_date", instance_id.alias("id"))
    )
    return (
        events.groupBy(*keys)
        .agg(*min_exprs)
        .withColumn("first_instance", first_instance)
    )


def _merge_card_facts(facts: DataFrame) -> DataFrame:
    return _aggregate_min_by_key(facts, "card_id", _CARD_FACT_COLUMNS)


def _merge_instance_facts(facts: DataFrame) -> DataFrame:
    return _aggregate_min_by_key(facts, "card_instance_id", _INSTANCE_FACT_COLUMNS)


def _aggregate_min_by_key(facts: DataFrame, key: str, columns: list[str]) -> DataFrame:
    keyed_facts = facts.filter(F.col(key).isNotNull())
    return keyed_facts.groupBy(key).agg(*[F.min(name).alias(name) for name in columns])
