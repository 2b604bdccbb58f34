"""Purge cancelled cards past their retention period, along with all rows that reference them."""

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.cards.cancellation import get_cancelled_cards
from tallyworks.files import Folder
from tallyworks.functions.times import truncate_to_month
from tallyworks.operators.joins import lookup_join
from tallyworks.session import run_concurrently
from tallyworks.sinks.scratch import materialize
from tallyworks.sinks.tables import BatchTable, superseded_folders
from tallyworks.sources.schemas import CARD_TABLES, TABLE_SCHEMAS

log = logging.getLogger(__name__)


class CardStore:
    """The four card tables, stored under ``output``.

    Purging rewrites a table and deletes the previous version if this object wrote it. Versions
    from other runs are never deleted; ``leftovers`` lists them for the retention job.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.tables = {
            name: BatchTable(spark, f"{output}/{name}", TABLE_SCHEMAS[name])
            for name in CARD_TABLES
        }
        self._written_here: dict[str, str] = {}

    def load(self, *tables: DataFrame) -> None:
        """Write cards, instances, shipping events and transactions, skipping loaded tables."""
        named_tables = zip(CARD_TABLES, tables, strict=True)
        pending = [
            (name, df)
            for name, df in named_tables
            if not self.tables[name].next_batch()
        ]
        run_concurrently(
            self.spark, *[partial(self._replace, *table) for table in pending]
        )

    def erase_cancelled(self, as_of: date | None, retention_days: int = 365) -> None:
        """Delete cards cancelled more than ``retention_days`` before ``as_of``, if it is given.

        Instances are deleted last because they identify the expired cards, which lets a retry
        complete an interrupted purge.
        """
        instances = self.tables["card_instance"].read()
        age_days = F.datediff(
            F.lit(as_of).cast("date"), F.col("deactivation_date").cast("date")
        )
        expired_cards = materialize(
            get_cancelled_cards(instances)
            .filter(age_days > retention_days)
            .select("card_id")
            .dropna()
        )
        if not expired_cards.isEmpty():
            instance_ids = instances.join(expired_cards, "card_id", "left_semi").select(
                "id"
            )
            run_concurrently(
                self.spark,
                lambda: self._erase("card", expired_cards.toDF("id")),
                lambda: self._erase("card_transactions", expired_cards),
                lambda: self._erase(
                    "card_instance_shipping", instance_ids.toDF("card_instance_id")
                ),
            )
            self._erase("card_instance", expired_cards)
        for folder in self.leftovers():
            log.warning("%s is from another run and may still hold erased rows", folder)

    def leftovers(self) -> list[str]:
        """List the superseded table folders that must be deleted to complete a purge."""
        paths = [table.path for table in self.tables.values()]
        return [
            folder for path in paths for folder in superseded_folders(self.spark, path)
        ]

    def monthly_counts(self) -> DataFrame:
        """Return the row count ``n`` per ``table_name`` and ``row_month``."""

        def count_by_month(name: str) -> DataFrame:
            month = truncate_to_month(
                "tx_date" if name == "card_transactions" else "creation_date"
            )
            group_keys = F.lit(name).alias("table_name"), month.alias("row_month")
            return (
                self.tables[name]
                .read()
                .groupBy(*group_keys)
                .agg(F.count("*").alias("n"))
            )

        return reduce(DataFrame.union, map(count_by_month, CARD_TABLES))

    def _erase(self, name: str, keys: DataFrame) -> None:
        flagged = lookup_join(
            self.tables[name].read(), keys.withColumn("_due", F.lit(1)), keys.columns
        )
        if not flagged.dropna(subset=["_due"]).isEmpty():
            self._replace(name, flagged.filter(F.isnull("_due")))

    def _replace(self, name: str, df: DataFrame) -> None:
        previous_path = self._written_here.get(name)
        self._written_here[name] = self.tables[name].replace(df)
        if previous_path:
            parent, _, version = previous_path.rpartition("/")
            Folder(self.spark, parent).remove(version)


def purge(store: CardStore, as_of: date | None) -> DataFrame:
    """Purge cards expired by ``as_of`` and return monthly row counts per table before and after."""
    counts_before = materialize(store.monthly_counts()).withColumnRenamed(
        "n", "n_before"
    )
    store.erase_cancelled(as_of)
    return (
        counts_before.unionByName(store.monthly_counts(), allowMissingColumns=True)
        .groupBy("table_name", "row_month")
        .agg(
            F.sum("n_before").alias("n_before"),
            F.zeroifnull(F.sum("n")).alias("n_after"),
        )
    )
