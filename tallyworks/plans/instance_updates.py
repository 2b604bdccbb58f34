"""Upsert card instance updates and incrementally refresh the cancelled cards report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.cards.cancellation import get_cancelled_cards
from tallyworks.operators.joins import null_safe_semi_join
from tallyworks.operators.ranking import first_per_group
from tallyworks.sinks.scratch import checkpoint, materialize
from tallyworks.sinks.tables import BatchTable, ChangeTable
from tallyworks.sources.schemas import CARD_INSTANCE_SCHEMA

_REPORTED = ["deactivation_date", "creation_date", "n_days_active"]


class InstanceTable:
    """Versioned card instances, where the version with the highest ``update_id`` is current.

    Updates are full rows and may arrive out of order or more than once.
    """

    def __init__(self, spark: SparkSession, output: str):
        schema = f"{CARD_INSTANCE_SCHEMA}, last_update_id bigint"
        self.versions = BatchTable(
            spark, f"{output}/card_instance", schema, merge=_latest_versions
        )

    def start_from(self, instances: DataFrame) -> None:
        """Write the initial snapshot. Any update takes precedence over these rows."""
        self.versions.write(instances.withColumn("last_update_id", F.lit(None)))

    def apply(self, updates: DataFrame) -> None:
        """Atomically upsert ``updates`` by id."""
        self.versions.write(_latest_versions(_as_versions(updates)))

    def read(self) -> DataFrame:
        """Return the latest version of each instance."""
        return self.versions.read()


class CancelledCardsReport:
    """The stored cancelled cards report and its source table of card instances."""

    def __init__(self, spark: SparkSession, output: str):
        self.instances = InstanceTable(spark, output)
        self.report = ChangeTable(
            spark,
            f"{output}/cancelled_cards",
            """card_id bigint, deactivation_date timestamp_ntz, creation_date timestamp_ntz,
            n_days_active int""",
            keys=["card_id"],
        )

    def start_from(self, instances: DataFrame) -> None:
        """Write the initial snapshot of the instances and the report."""
        self.instances.start_from(instances)
        self.report.write(get_cancelled_cards(instances), batch_id=0)

    def refresh(self, updates: DataFrame) -> DataFrame:
        """Apply updates and return the report rows that were added, removed or changed.

        Only cards that an updated instance belongs or belonged to are recomputed. The report is
        written first, so a retry can still derive the affected cards from the old instances.
        """
        new_versions = _as_versions(updates)
        old_versions = self.instances.versions.read(
            keys=new_versions.select("id").distinct()
        )
        card_ids = materialize(
            old_versions.select("card_id")
            .union(new_versions.select("card_id"))
            .distinct()
        )
        related_instances = self.instances.versions.read(keys=card_ids.dropna())
        instance_ids = materialize(
            related_instances.select("id").union(new_versions.select("id")).distinct()
        )
        instances = _latest_versions(
            self.instances.versions.read(keys=instance_ids).unionByName(new_versions)
        )
        changes = checkpoint(
            _diff_reports(
                self.report.read(keys=card_ids),
                null_safe_semi_join(get_cancelled_cards(instances), card_ids),
            )
        )
        self.report.write(
            changes.select("card_id", "new.*", F.isnull("new").alias("deleted"))
        )
        self.instances.apply(updates)
        change_kind = F.when(F.isnull("old"), "added").when(F.isnull("new"), "removed")
        return changes.select(
            "card_id",
            change_kind.otherwise("changed").alias("change_kind"),
            *[
                F.col(f"{side}.{col_name}").alias(f"{side}_{col_name}")
                for col_name in ("deactivation_date", "n_days_active")
                for side in ("old", "new")
            ],
        )


def _as_versions(updates: DataFrame) -> DataFrame:
    return updates.drop("exported_at").withColumnRenamed("update_id", "last_update_id")


def _latest_versions(versions: DataFrame) -> DataFrame:
    return first_per_group(versions, ["id"], [F.desc_nulls_last("last_update_id")])


def _diff_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return cards whose report rows differ, with ``old`` and ``new`` structs (null if absent)."""
    before = old.select("card_id", F.struct(*_REPORTED).alias("old"))
    after = new.select("card_id", F.struct(*_REPORTED).alias("new"))
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("card_id")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter(~F.col("old").eqNullSafe(F.col("new")))
    )
